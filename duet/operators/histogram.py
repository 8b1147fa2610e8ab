"""Equal-width histograms with an automatically chosen bin count.

Width rule (the 'auto' rule of common plotting libraries), over the n
non-null values with range r:

    FD = 2 * IQR / n^(1/3),  SQ = r / sqrt(n),  ST = r / (log2(n) + 1)
    width = min(max(FD, SQ / 2), ST),  bins = ceil(r / width)

so the bin count stays between log2(n) + 1 and about 2 * sqrt(n). A constant
column gets one bin [v, v + 1]. Bins are closed on the left; the last one also
holds the maximum. Empty bins are listed with a zero count.

Plan: one statistics row per feature (from the column profile, a size bounded
by the column count) is broadcast to the long ``(feature, value)`` rows, each
value gets its bin index arithmetically, and a ``groupBy(feature, bin)``
counts them with map-side combining. The full bin list per feature comes from
``sequence`` on the statistics rows, never from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_layout(stats: DataFrame) -> DataFrame:
    """Per feature (needs n, min, max, q25, q75): ``bins``, ``lo0`` (first edge), ``step``, ``top`` (last edge)."""
    n = F.col("n").cast("double")
    r = F.col("max") - F.col("min")
    fd = 2.0 * (F.col("q75") - F.col("q25")) / F.pow(n, 1.0 / 3.0)
    sq = r / F.sqrt(n)
    st = r / (F.log2(n) + 1.0)
    width = F.least(F.greatest(fd, sq / 2.0), st)
    constant = r == 0
    bins = F.when(constant, F.lit(1)).otherwise(F.ceil(r / width)).cast("int")
    return stats.filter(F.col("n") > 0).select(
        "*",
        bins.alias("bins"),
        F.col("min").alias("lo0"),
        F.when(constant, F.col("max") + 1.0).otherwise(F.col("max")).alias("top"),
    ).withColumn("step", (F.col("top") - F.col("lo0")) / F.col("bins"))


def _edge(i: Column) -> Column:
    return F.when(i >= F.col("bins"), F.col("top")).otherwise(F.col("lo0") + i * F.col("step"))


def bin_index(v: Column) -> Column:
    """0-based bin of ``v`` under the layout columns, consistent with the edges."""
    raw = F.floor((v - F.col("lo0")) * (F.col("bins") / (F.col("top") - F.col("lo0")))).cast("int")
    first = F.least(F.greatest(raw, F.lit(0)), F.col("bins") - 1)
    lowered = F.when(v < _edge(first), first - 1).otherwise(first)
    return F.when((v >= _edge(lowered + 1)) & (lowered != F.col("bins") - 1), lowered + 1).otherwise(lowered)


def histogram(long: DataFrame, layout: DataFrame, group_col: str | None = None,
              group_values: list | None = None) -> DataFrame:
    """Counts per ``feature`` (and optional group) and bin, empty bins included.

    ``long`` has ``feature``, ``value`` and the optional group column;
    ``layout`` comes from ``bin_layout``; every feature lists every bin for
    each of ``group_values``.
    """
    group_cols = [group_col] if group_col else []
    lay = layout.select("feature", "bins", "lo0", "step", "top")
    counted = (long.filter(F.col("value").isNotNull())
               .join(F.broadcast(lay), "feature")
               .select("feature", *group_cols, bin_index(F.col("value")).alias("_b"))
               .groupBy("feature", *group_cols, "_b").agg(F.count(F.lit(1)).alias("count")))
    grid = lay.select("*", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("_b"))
    if group_col:
        grid = grid.select("*", F.explode(F.array(*[F.lit(v) for v in group_values])).alias(group_col))
    i = F.col("_b")
    return (grid.join(counted, ["feature", *group_cols, "_b"], "left")
            .select("feature", *group_cols, (i + 1).cast("int").alias("bin"),
                    _edge(i).alias("lo"), _edge(i + 1).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
