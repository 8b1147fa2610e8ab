"""Roll scorecards up to one row per participant.

* ``received_means``: per rater, the mean of the partners' decisions (the
  share of partners who said yes, ``match_rate``) and of the ratings partners
  gave them. Needs the reciprocal join.
* ``first_non_null``: per rater, each survey answer independently from the
  first row, in partner order (NULL partner last), where it is not NULL.
* ``entity_summary``: both, joined on the participant key.

Plan shape: the reciprocal join only carries the key pair and seven partner
columns; the wide survey columns never cross a join. Both roll-ups aggregate on
the map side first, so a participant with many rows costs one partial row per
map task, and the final join on ``iid`` reuses the hash partitioning both
aggregates already produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet import schema
from duet.operators.pairs import reciprocal_join


def first_in_partner_order(c: str, partner: str = "pid") -> Column:
    """First non-null value of ``c`` ordered by ``partner`` ascending, NULL partner last.

    Rows of one partner that hold different values count with the smallest, false
    before true, so the result does not depend on the order of the rows.
    """
    return F.expr(f"min(CASE WHEN {c} IS NOT NULL THEN struct({partner} IS NULL AS last, {partner}, {c} AS value) END).value AS {c}")


def first_non_null(interactions: DataFrame, columns: list[str] | None = None, key: str = "iid",
                   partner: str = "pid") -> DataFrame:
    """One row per non-null ``key`` with the first non-null value of each column."""
    columns = columns or [c for c in schema.SURVEY_COLUMNS if c in interactions.columns]
    return (interactions.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(*[first_in_partner_order(c, partner) for c in columns]))


def paired_ratings(interactions: DataFrame, key: str = "iid", partner: str = "pid",
                   partners: DataFrame | None = None) -> DataFrame:
    """The key pair of each scorecard with the reverse scorecard's decision and ratings."""
    return reciprocal_join(interactions, ["decision"] + schema.SCORECARD_COLUMNS,
                           left_columns=[key, partner], rater=key, partner=partner, partners=partners)


def received_means_from_pairs(paired: DataFrame, key: str = "iid") -> DataFrame:
    """Per rater: match_rate (mean partner decision as 1/0) and mean received ratings."""
    return (paired.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.avg(F.col("decision_partner").cast("double")).alias("match_rate"),
                 *[F.avg(c).alias(c) for c in schema.RECEIVED_COLUMNS]))


def received_means(interactions: DataFrame, key: str = "iid", partner: str = "pid") -> DataFrame:
    return received_means_from_pairs(paired_ratings(interactions, key, partner), key)


def entity_summary(interactions: DataFrame, key: str = "iid", partner: str = "pid") -> DataFrame:
    """The participant table: key, match_rate, 38 first answers, 6 received means."""
    firsts = first_non_null(interactions, key=key, partner=partner)
    received = received_means(interactions, key, partner)
    joined = firsts.join(received, key, "left")
    return joined.select(*[c for c in schema.ENTITY_COLUMNS if c in joined.columns])


def entity_summary_from(rows: DataFrame, partner_rows: DataFrame, key: str = "iid", partner: str = "pid") -> DataFrame:
    """The participant table from a set of raters' scorecards and the reverse scorecards rating them."""
    firsts = first_non_null(rows, key=key, partner=partner)
    received = received_means_from_pairs(paired_ratings(rows, key, partner, partners=partner_rows), key)
    joined = firsts.join(received, key, "left")
    return joined.select(*[c for c in schema.ENTITY_COLUMNS if c in joined.columns])
