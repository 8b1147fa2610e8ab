"""Column profiles: counts, moments, quartiles and distinct values per column.

All statistics of all columns come from one aggregation. The table is
unpivoted to ``(feature, value)`` inside the scan stage and grouped by
``feature``; Spark plans the single distinct aggregate as a two-level hash
aggregate keyed first by ``(feature, value)``, so repeated values collapse on
the map side and no per-column ``Expand`` copies of the table are made.

Exact quartiles come from ``exact_quantiles`` (a distributed sort of the
distinct values with their counts, joined to the ranks the interpolation
needs), so no task holds a column's values. ``approximate=True`` uses
``percentile_approx`` and ``approx_count_distinct`` sketches instead, which
saves the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duet.operators.quantiles import exact_quantiles

QUANTILES = (0.25, 0.5, 0.75)
PROFILE_COLUMNS = ["feature", "data_type", "missing", "missing_pct", "distinct", "distinct_pct", "mean", "std",
                   "min", "q25", "q50", "q75", "max"]


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("iid",)) -> list[str]:
    """Columns of a numeric type (booleans and text excluded)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def profiled_columns(df: DataFrame, exclude: tuple[str, ...] = ("iid",)) -> list[str]:
    """Numeric and boolean columns (booleans are profiled as 1/0)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.NumericType, T.BooleanType)) and f.name not in exclude]


def to_long(df: DataFrame, columns: list[str], feature: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` (as doubles, NULLs kept) to ``(feature, value)`` rows."""
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return casted.unpivot([], columns, feature, value)


def column_profile(df: DataFrame, columns: list[str] | None = None, approximate: bool = False,
                   accuracy: int = 10000, rsd: float = 0.01) -> DataFrame:
    """One row per column: type, missing and distinct counts and shares, moments, quartiles."""
    columns = columns or profiled_columns(df)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = to_long(df, columns)
    value = F.col("value")
    sketches = []
    if approximate:
        sketches = [F.percentile_approx(value, list(QUANTILES), accuracy).alias("_q")]
        distinct = F.approx_count_distinct(value, rsd)
    else:
        distinct = F.count_distinct(value)
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(value).alias("_count"),
        distinct.alias("distinct"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        *sketches,
    )
    if not approximate:
        # both sides hold one row per column
        stats = stats.join(exact_quantiles(long, ["feature"], "value", list(QUANTILES), "_q"), "feature", "left")
    type_of = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types[c]))])
    rows = F.col("_rows")
    return stats.select(
        "feature",
        type_of[F.col("feature")].alias("data_type"),
        (rows - F.col("_count")).alias("missing"),
        ((rows - F.col("_count")) * 100.0 / rows).alias("missing_pct"),
        F.col("distinct").cast("bigint").alias("distinct"),
        (F.col("distinct") * 100.0 / rows).alias("distinct_pct"),
        "mean", "std", "min",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
        "max",
        F.col("_count").alias("count"),
    )


# Statistic names of the long-form numeric summary, in report order.
NUMERIC_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max", "missing_pct", "distinct"]
_STAT_SOURCE = {"25%": "q25", "50%": "q50", "75%": "q75"}


def numeric_stats(profile: DataFrame, statistics: list[str] = NUMERIC_STATISTICS) -> DataFrame:
    """Profile rows reshaped to ``(feature, statistic, value)``."""
    structs = [F.struct(F.lit(s).alias("statistic"), F.col(_STAT_SOURCE.get(s, s)).cast("double").alias("value"))
               for s in statistics]
    return profile.select("feature", F.inline(F.array(*structs)))


DESCRIBE_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def describe(profile: DataFrame, columns: list[str]) -> DataFrame:
    """Eight statistics as rows, one column per feature (the classic ``describe`` layout)."""
    long = numeric_stats(profile, DESCRIBE_STATISTICS)
    order = F.create_map(*[x for i, s in enumerate(DESCRIBE_STATISTICS) for x in (F.lit(s), F.lit(i))])
    wide = long.groupBy("statistic").pivot("feature", columns).agg(F.first("value"))
    return wide.orderBy(order[F.col("statistic")]).select("statistic", *columns)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(value, n)`` for every value of a column, NULL included (map-side combined)."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def plain_number_text(x: Column, integral: bool = False) -> Column:
    """A number as plain decimal text (no exponent): 12, 3.5, 0.0125."""
    if integral:
        return x.cast("bigint").cast("string")
    fixed = F.regexp_replace(x.cast("decimal(38,12)").cast("string"), r"0+$", "")
    return F.regexp_replace(fixed, r"\.$", ".0")


CATEGORICAL_STATISTICS = ["count", "unique", "top", "freq", "missing_pct", "distinct"]


def categorical_stats(df: DataFrame, column: str, feature: str | None = None) -> DataFrame:
    """count, unique, top (ties to the smallest value), freq, missing_pct, distinct - as text."""
    text = df.select(F.col(column).cast("string").alias(column))
    counts = value_counts(text, column)
    present = F.col("value").isNotNull()
    agg = counts.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(present, F.col("n"))).alias("count"),
        F.count("value").alias("unique"),
        F.min_by("value", F.when(present, F.struct(-F.col("n"), F.col("value")))).alias("top"),
        F.max(F.when(present, F.col("n"))).alias("freq"),
        F.sum(F.when(~present, F.col("n"))).alias("missing"),
    )
    count = F.coalesce(F.col("count"), F.lit(0))
    values = {
        "count": plain_number_text(count, True),
        "unique": plain_number_text(F.col("unique"), True),
        "top": F.col("top"),
        "freq": plain_number_text(F.col("freq"), True),
        "missing_pct": plain_number_text(F.coalesce(F.col("missing"), F.lit(0)) * 100.0 / F.col("rows")),
        "distinct": plain_number_text(F.col("unique"), True),
    }
    structs = [F.struct(F.lit(s).alias("statistic"), values[s].alias("value")) for s in CATEGORICAL_STATISTICS]
    return agg.select(F.lit(feature or column).alias("feature"), F.inline(F.array(*structs)))


def round_half_up_text(x: Column, decimals: int) -> Column:
    """Fixed-decimals text, rounded half up (6.25 -> '6.3'); NULL stays NULL."""
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", F.round(x, decimals)))


def formatted_profile(profile: DataFrame) -> DataFrame:
    """Display form: 'N (P%)' for counts, three decimals for statistics."""
    def count_cell(n: str, pct: str) -> Column:
        return F.format_string("%d (%s%%)", F.col(n), round_half_up_text(F.col(pct), 1))

    return profile.select(
        "feature", "data_type",
        count_cell("missing", "missing_pct").alias("missing"),
        count_cell("distinct", "distinct_pct").alias("distinct"),
        *[round_half_up_text(F.col(c), 3).alias(c) for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]],
    )
