"""Reciprocal join: each scorecard beside the partner's scorecard of the same date.

Row R (rater ``iid``, partner ``pid``) is joined to every row S with
``S.iid = R.pid`` and ``S.pid = R.iid``. Unreciprocated rows keep NULL partner
columns; repeated rows multiply, as an equi-join does.

Scale notes. The join key is the date (an ordered pair of people), so no key
is hot: a pair holds at most a few repeated rows even when one event holds a
large share of all rows. Rows with a NULL partner can never match; sending
them through the join would hash every one of them to the same reducer, so
they bypass the join and are unioned back with NULL partner columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTNER_SUFFIX = "_partner"


def reciprocal_join(interactions: DataFrame, partner_columns: list[str], left_columns: list[str] | None = None,
                    rater: str = "iid", partner: str = "pid", suffix: str = PARTNER_SUFFIX,
                    flag: str | None = None, partners: DataFrame | None = None) -> DataFrame:
    """Left outer self-join on swapped keys.

    ``left_columns`` (default: all) are kept from R; ``partner_columns`` come
    from S with ``suffix`` appended. ``flag`` names an optional boolean column
    that is true when a reverse row was found. ``partners`` (default: the same
    table) supplies the reverse rows, e.g. a narrow store of them.
    """
    left_columns = list(left_columns or interactions.columns)
    for key in (rater, partner):
        if key not in left_columns:
            left_columns.append(key)
    left = interactions.select(*left_columns)
    right = ((interactions if partners is None else partners)
             .filter(F.col(partner).isNotNull() & F.col(rater).isNotNull())
             .select(F.col(rater).alias("_s_rater"), F.col(partner).alias("_s_partner"),
                     *[F.col(c).alias(c + suffix) for c in partner_columns]))
    if flag:
        right = right.withColumn(flag, F.lit(True))
    added = [c + suffix for c in partner_columns] + ([flag] if flag else [])

    matched = (left.filter(F.col(partner).isNotNull())
               .join(right, (F.col(partner) == F.col("_s_rater")) & (F.col(rater) == F.col("_s_partner")), "left")
               .drop("_s_rater", "_s_partner"))
    partner_types = dict(right.dtypes)
    unmatched = left.filter(F.col(partner).isNull()).select(
        *left_columns, *[F.lit(None).cast(partner_types[c]).alias(c) for c in added])
    out = matched.unionByName(unmatched)
    if flag:
        out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out
