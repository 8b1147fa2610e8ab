"""Exact quantiles without holding a group's values in one task.

Spark's ``percentile`` merges every distinct value of a group into one
aggregation buffer in one task, which does not hold for large continuous
columns. Here the work is spread over the cluster:

1. ``(group, value)`` pairs are counted (a hash aggregate; a hot value
   collapses to one row on the map side);
2. those counts are range-partitioned and sorted, and a running count inside
   each sorted partition plus the totals of the partitions before it (one row
   per partition) gives every distinct value its cumulative rank range;
3. the ranks that the linear interpolation needs - ``floor`` and ``ceil`` of
   ``q * (n - 1)`` for each group and quantile, a table sized by groups times
   quantiles - are broadcast and matched against those ranges.

The result equals linear interpolation between order statistics (the
``percentile`` and ``quantile_cont`` definition).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duet.session import materialize

_LOW_BITS = 33


def _running_counts(schema: pa.Schema):
    """Per task: the cumulative count of ``_c`` in the partition's sorted order, as ``_end``."""
    out_schema = schema.append(pa.field("_end", pa.int64()))

    def run(batches):
        total = 0
        for batch in batches:
            counts = batch.column("_c").to_numpy(zero_copy_only=False).astype("int64")
            ends = np.cumsum(counts) + total
            if len(counts):
                total = int(ends[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.int64())], schema=out_schema)
    return run


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, quantiles: list[float],
                    name: str = "quantiles") -> DataFrame:
    """``(groups..., name)``: per group, the exact quantiles of the non-null ``value`` as an array.

    Groups whose values are all NULL have no row. Order statistics are
    interpolated linearly at position ``q * (n - 1)``.
    """
    v = F.col(value).cast("double")
    counted = (df.select(*groups, v.alias("_v")).filter(F.col("_v").isNotNull())
               .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ordered = materialize(counted.orderBy(*[F.col(g).asc() for g in groups], F.col("_v").asc())
                          .withColumn("_mid", F.monotonically_increasing_id()))
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in ordered.schema.fields])
    ended = ordered.mapInArrow(_running_counts(arrow_schema),
                               T.StructType([*ordered.schema.fields, T.StructField("_end", T.LongType())]))
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    # one row per sorted partition: how many values lie in the partitions before it
    offsets = (ordered.groupBy(part.alias("_part")).agg(F.sum("_c").alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")))
    ranked = (ended.withColumn("_part", part).join(F.broadcast(offsets), "_part")
              .select(*groups, "_v", (F.col("_off") + F.col("_end") - F.col("_c")).alias("_lo_rank"),
                      (F.col("_off") + F.col("_end")).alias("_hi_rank")))
    # one row per group: its size and the global rank of its first value
    totals = ordered.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    start = F.coalesce(F.sum("_n").over(Window.orderBy(*[F.col(g).asc() for g in groups])
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = totals.select(*groups, "_n", start.alias("_start"))
    # for each quantile, the order statistics on both sides of its position
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(q)).alias("q"), F.lit(side).alias("side"))
                      for i, q in enumerate(quantiles) for side in (0, 1)])
    pos = F.col("q") * (F.col("_n") - 1)
    targets = (starts.select(*[F.col(g).alias(f"_t_{g}") for g in groups], "_n", "_start", F.inline(pairs))
               .select(*[f"_t_{g}" for g in groups], "i", "side", "_start", pos.alias("_pos"),
                       F.when(F.col("side") == 0, F.floor(pos)).otherwise(F.ceil(pos)).alias("_r")))
    cond = [_same(g, f"_t_{g}") for g in groups] + [
        F.col("_lo_rank") <= F.col("_start") + F.col("_r"), F.col("_start") + F.col("_r") < F.col("_hi_rank")]
    hits = ranked.join(F.broadcast(targets), on=cond_and(cond))
    picked = (hits.groupBy(*[F.col(f"_t_{g}").alias(g) for g in groups], "i")
              .agg(F.first("_pos").alias("_pos"),
                   F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("_a"),
                   F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_b"))
              .select(*groups, "i", (F.col("_a") + (F.col("_b") - F.col("_a")) * (F.col("_pos") - F.floor("_pos")))
                      .alias("_x")))
    return (picked.groupBy(*groups).agg(F.sort_array(F.collect_list(F.struct("i", "_x"))).alias("_s"))
            .select(*groups, F.transform("_s", lambda e: e["_x"]).alias(name)))


def cond_and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _arrow_type(t: T.DataType) -> pa.DataType:
    mapping = {T.StringType: pa.string(), T.DoubleType: pa.float64(), T.LongType: pa.int64(),
               T.IntegerType: pa.int32(), T.BooleanType: pa.bool_()}
    for k, v in mapping.items():
        if isinstance(t, k):
            return v
    raise TypeError(f"unsupported group column type {t.simpleString()}")
