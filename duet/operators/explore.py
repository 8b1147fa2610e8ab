"""Exploration statistics over the participant table.

Segment statistics are wide aggregates grouped by the segment flag (one pass,
a handful of groups) and reshaped afterwards; the 'All' segment is folded from
the same partial sums or taken from a ``rollup`` in the same pass.

Pairwise statistics (correlation matrices) are O(p^2) per row. Each task folds
its rows into p x p moment matrices with NumPy (``mapInArrow``, Arrow batches)
and Spark sums the per-task matrices by ``(segment, col_a, col_b)``: the data
is read once, nothing row-sized reaches Python objects, and the shuffle carries
p^2 rows per task rather than p^2 values per row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duet.functions.labels import ALL_LABEL, FEMALE_LABEL, MALE_LABEL, boolean_label, sentence_label
from duet.session import materialize

SEGMENT = "segment"


def segment_label(flag: str = "gender") -> Column:
    return boolean_label(F.col(flag))


# --- segment means -----------------------------------------------------------------------------

def segment_means(df: DataFrame, features: list[str], flag: str = "gender") -> DataFrame:
    """Mean and non-null count of each feature for 'Male', 'Female' and 'All' (long form)."""
    sums = df.groupBy(F.col(flag).alias("_flag")).agg(
        *[F.sum(F.col(c).cast("double")).alias(f"s__{c}") for c in features],
        *[F.count(c).alias(f"n__{c}") for c in features])
    all_row = sums.agg(*[F.sum(f"s__{c}").alias(f"s__{c}") for c in features],
                       *[F.sum(f"n__{c}").alias(f"n__{c}") for c in features]) \
        .withColumn(SEGMENT, F.lit(ALL_LABEL))
    by_flag = sums.filter(F.col("_flag").isNotNull()).withColumn(SEGMENT, boolean_label(F.col("_flag"))).drop("_flag")
    both = by_flag.unionByName(all_row)
    structs = [F.struct(F.lit(c).alias("feature"),
                        F.try_divide(F.col(f"s__{c}"), F.col(f"n__{c}")).alias("mean"),
                        F.coalesce(F.col(f"n__{c}"), F.lit(0)).cast("bigint").alias("n")) for c in features]
    return both.select(SEGMENT, F.inline(F.array(*structs)))


def category_mean(df: DataFrame, feature: str, category: Column) -> DataFrame:
    """Mean of ``feature`` and row count per category value (NULL is its own category)."""
    return (df.groupBy(category.alias("category"))
            .agg(F.avg(F.col(feature).cast("double")).alias("mean"), F.count(F.lit(1)).alias("rows")))


def gender_comparison(df: DataFrame, features: list[str], flag: str = "gender") -> DataFrame:
    """Per feature: counts, means and sample stds of men and women, and the mean difference."""
    agg = df.filter(F.col(flag).isNotNull()).groupBy(F.col(flag).alias("_flag")).agg(
        *[x for c in features for x in (F.count(c).alias(f"n__{c}"), F.avg(F.col(c).cast("double")).alias(f"m__{c}"),
                                        F.stddev_samp(F.col(c).cast("double")).alias(f"s__{c}"))])
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"n__{c}").alias("n"), F.col(f"m__{c}").alias("mean"),
                        F.col(f"s__{c}").alias("std")) for c in features]
    long = agg.select("_flag", F.inline(F.array(*structs)))
    male, female = F.col("_flag"), ~F.col("_flag")
    out = long.groupBy("feature").agg(
        F.sum(F.when(male, F.col("n"))).alias("n_male"), F.sum(F.when(female, F.col("n"))).alias("n_female"),
        F.max(F.when(male, F.col("mean"))).alias("mean_male"), F.max(F.when(female, F.col("mean"))).alias("mean_female"),
        F.max(F.when(male, F.col("std"))).alias("std_male"), F.max(F.when(female, F.col("std"))).alias("std_female"))
    return out.select("feature", F.coalesce("n_male", F.lit(0)).cast("bigint").alias("n_male"),
                      F.coalesce("n_female", F.lit(0)).cast("bigint").alias("n_female"),
                      "mean_male", "mean_female", "std_male", "std_female",
                      (F.col("mean_male") - F.col("mean_female")).alias("diff"))


# --- attribute families ------------------------------------------------------------------------

def attribute_labels(means: DataFrame, families: list[str], attributes: list[str]) -> DataFrame:
    """Rows of one family (feature = '<attribute>_<family>'), labelled by attribute."""
    pieces = []
    for fam in families:
        names = F.create_map(*[x for a in attributes for x in (F.lit(f"{a}_{fam}"), F.lit(a))])
        attr = names[F.col("feature")]
        pieces.append(means.filter(F.col("feature").endswith("_" + fam) & attr.isNotNull())
                      .select(SEGMENT, F.lit(fam).alias("family"), sentence_label(attr).alias("attribute"), "mean"))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def perspective_profile(df: DataFrame, families: dict[str, list[str]], flag: str = "gender") -> DataFrame:
    """Per family and attribute: the mean of men and of women, side by side."""
    cols = [(fam, a, f"{a}_{fam}") for fam, attrs in families.items() for a in attrs]
    agg = df.filter(F.col(flag).isNotNull()).groupBy(F.col(flag).alias("_flag")).agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for _, _, c in cols])
    structs = [F.struct(F.lit(fam).alias("perspective"), sentence_label(F.lit(a)).alias("attribute"),
                        F.col(c).alias("mean")) for fam, a, c in cols]
    long = agg.select("_flag", F.inline(F.array(*structs)))
    return long.groupBy("perspective", "attribute").agg(
        F.max(F.when(F.col("_flag"), F.col("mean"))).alias("male_mean"),
        F.max(F.when(~F.col("_flag"), F.col("mean"))).alias("female_mean"))


# --- trend lines -------------------------------------------------------------------------------

def _line_structs(y: str, features: list[str]) -> list[Column]:
    out = []
    for x in features:
        n, sxx, syy, sxy = (F.col(f"{k}__{x}") for k in ("n", "sxx", "syy", "sxy"))
        ok = (n >= 2) & (sxx > 0)
        slope = F.when(ok, sxy / sxx)
        out.append(F.struct(
            F.lit(x).alias("feature"), n.cast("bigint").alias("n"), slope.alias("slope"),
            F.when(ok, F.col(f"ay__{x}") - slope * F.col(f"ax__{x}")).alias("intercept"),
            F.when(ok & (syy > 0), sxy / F.sqrt(sxx * syy)).alias("corr")))
    return out


def _line_aggs(y: str, features: list[str]) -> list[Column]:
    yv = F.col(y).cast("double")
    aggs = []
    for x in features:
        xv = F.col(x).cast("double")
        aggs += [F.regr_count(yv, xv).alias(f"n__{x}"), F.regr_sxx(yv, xv).alias(f"sxx__{x}"),
                 F.regr_syy(yv, xv).alias(f"syy__{x}"), F.regr_sxy(yv, xv).alias(f"sxy__{x}"),
                 F.regr_avgx(yv, xv).alias(f"ax__{x}"), F.regr_avgy(yv, xv).alias(f"ay__{x}")]
    return aggs


def trend_lines(df: DataFrame, y: str, features: list[str]) -> DataFrame:
    """Least-squares line of ``y`` on each feature over rows where both are present."""
    return df.agg(*_line_aggs(y, features)).select(F.inline(F.array(*_line_structs(y, features))))


def feature_response_report(lines: DataFrame, missing_pct: DataFrame) -> DataFrame:
    """Features ranked by absolute correlation with the response (NULL last, ties by name)."""
    w = Window.orderBy(F.abs(F.col("corr")).desc_nulls_last(), F.col("feature").asc())
    return (lines.join(missing_pct, "feature", "left")
            .select("feature", F.row_number().over(w).cast("int").alias("rank"), "n", "slope", "corr", "missing_pct"))


# --- bootstrap band ----------------------------------------------------------------------------

def _poisson_one_thresholds(k_max: int = 12) -> list[float]:
    """Cumulative probabilities P(K <= k) of a Poisson(1) variable, k = 0..k_max."""
    out, acc = [], 0.0
    for k in range(k_max + 1):
        acc += math.exp(-1.0) / math.factorial(k)
        out.append(acc)
    return out


_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def bootstrap_weights(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """Poisson(1) weights, shape ``(len(keys), replicates)``, a pure function of (seed, replicate, key).

    A SplitMix64 hash of the three gives a uniform draw per cell, turned into
    a Poisson(1) count by the inverse CDF. Recomputing a lost partition gives
    the same weights.
    """
    with np.errstate(over="ignore"):
        k = keys.astype(np.int64).view(np.uint64)[:, None]
        r = np.arange(replicates, dtype=np.uint64)[None, :]
        z = k * np.uint64(_GOLDEN) + r * np.uint64(_MIX_1) + np.uint64(seed) * np.uint64(_MIX_2)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(_MIX_1)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(_MIX_2)
        z = z ^ (z >> np.uint64(31))
    u = (z >> np.uint64(11)).astype(np.float64) * (1.0 / float(1 << 53))
    return np.searchsorted(np.asarray(_poisson_one_thresholds()), u, side="right").astype(np.float64)


_BOOT_STATS = ("w", "sx", "sy", "sxx", "sxy")
_ARROW_BOOT = pa.schema([pa.field("r", pa.int32()), pa.field("j", pa.int32()),
                         *[pa.field(k, pa.float64()) for k in _BOOT_STATS]])
_BOOT_SCHEMA = T.StructType([T.StructField("r", T.IntegerType()), T.StructField("j", T.IntegerType()),
                             *[T.StructField(k, T.DoubleType()) for k in _BOOT_STATS]])


def _bootstrap_batches(key: str, y: str, features: list[str], shifts: list[float], y_shift: float,
                       replicates: int, seed: int, chunk: int = 2048):
    """Per task: weighted line moments of every feature for every replicate (replicates x features rows).

    Replicate number ``replicates`` is the unweighted full data.
    """
    p = len(features)
    shift = np.asarray(shifts, dtype="float64")

    def fold(batches):
        acc = np.zeros((len(_BOOT_STATS), replicates + 1, p))
        seen = False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            seen = True
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype("float64")
                                 for c in features]) - shift
            yv = batch.column(y).to_numpy(zero_copy_only=False).astype("float64") - y_shift
            m = (~np.isnan(x) & ~np.isnan(yv)[:, None]).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            y0 = np.where(np.isnan(yv), 0.0, yv)[:, None]
            for lo in range(0, batch.num_rows, chunk):
                hi = lo + chunk
                wt = bootstrap_weights(keys[lo:hi], replicates, seed)
                # the last column weighs every row once: the full-data line
                wt = np.hstack([wt, np.ones((wt.shape[0], 1))]).T
                mc, xc, yc = m[lo:hi], x0[lo:hi], y0[lo:hi]
                acc[0] += wt @ mc
                acc[1] += wt @ xc
                acc[2] += wt @ (mc * yc)
                acc[3] += wt @ (xc * xc)
                acc[4] += wt @ (xc * yc)
        if seen:
            rr, jj = np.meshgrid(np.arange(replicates + 1), np.arange(p), indexing="ij")
            yield pa.RecordBatch.from_pydict({"r": rr.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
                                              **{k: acc[i].ravel() for i, k in enumerate(_BOOT_STATS)}},
                                             schema=_ARROW_BOOT)
    return fold


def trend_band(df: DataFrame, y: str, features: list[str], key: str = "iid", replicates: int = 1000,
               points: int = 100, level: float = 0.95, seed: int = 7) -> DataFrame:
    """Bootstrap confidence band of each trend line at ``points`` grid points.

    Poisson bootstrap: replicate ``r`` weights row ``i`` by a Poisson(1) draw
    derived from ``(seed, r, key)`` (``bootstrap_weights``), the standard
    distributed stand-in for resampling with replacement. Rows are never
    replicated: each task folds its Arrow batches into weighted line moments
    (replicates x features, by matrix products) and Spark sums them per
    replicate and feature, so the shuffle carries replicates x features rows
    per task whatever the row count. The band is the two-sided percentile of
    the replicate lines at each grid point; each row also carries the full-data
    line (``fit``) and the number of replicates with a defined line.
    """
    yv = F.col(y).cast("double")
    data = df.select(F.col(key).cast("bigint").alias(key), yv.alias(y),
                     *[F.col(x).cast("double").alias(x) for x in features])
    stats = data.filter(F.col(y).isNotNull()).agg(F.avg(y).alias("_my"), *[x for f in features for x in (
        F.avg(f).alias(f"m__{f}"), F.min(f).alias(f"lo__{f}"), F.max(f).alias(f"hi__{f}"))]).first()
    y_shift = float(stats["_my"] or 0.0)
    shifts = [float(stats[f"m__{f}"] or 0.0) for f in features]
    moments = data.mapInArrow(_bootstrap_batches(key, y, features, shifts, y_shift, replicates, seed),
                              _BOOT_SCHEMA)
    per_rep = moments.groupBy("r", "j").agg(*[F.sum(k).alias(k) for k in _BOOT_STATS])
    w, sx, sy, sxx, sxy = (F.col(k) for k in _BOOT_STATS)
    vxx = sxx - sx * sx / w
    slope = F.when((w > 0) & (vxx > 1e-12 * F.abs(sxx)), (sxy - sx * sy / w) / vxx)
    shift_x = F.element_at(F.array(*[F.lit(v) for v in shifts]), F.col("j") + 1)
    intercept = (sy / w + F.lit(y_shift)) - slope * (sx / w + shift_x)
    names = F.array(*[F.lit(f) for f in features])
    # replicates x features rows whatever the data size; written once, read for the band and the fit
    all_lines = materialize(per_rep.select("r", F.element_at(names, F.col("j") + 1).alias("feature"),
                                           slope.alias("b"), intercept.alias("a"))
                            .filter(F.col("b").isNotNull()))
    lines = all_lines.filter(F.col("r") < replicates)
    base = all_lines.filter(F.col("r") == replicates).select("feature", F.col("b").alias("slope"),
                                                             F.col("a").alias("intercept"))
    spark = df.sparkSession
    ranges = spark.createDataFrame(
        [(f, stats[f"lo__{f}"], stats[f"hi__{f}"]) for f in features if stats[f"lo__{f}"] is not None],
        "feature string, lo double, hi double")
    # features-sized side tables; each feature's group holds its replicate lines (bounded by ``replicates``)
    setup = base.join(F.broadcast(ranges), "feature")
    tail = (1.0 - level) / 2.0
    return (lines.join(F.broadcast(setup), "feature")
            .select("feature", "a", "b", "slope", "intercept", "lo", "hi")
            .groupBy("feature")
            .applyInPandas(_band_points(points, tail), _BAND_SCHEMA))


_BAND_SCHEMA = ("feature string, point int, x double, fit double, lower double, upper double, "
                "replicates bigint")


def _band_points(points: int, tail: float):
    """Per feature: the grid, the full-data line and the percentile band of the replicate lines."""
    import pandas as pd

    def band(pdf):
        first = pdf.iloc[0]
        x = first["lo"] + (first["hi"] - first["lo"]) * np.arange(points) / float(points - 1)
        values = pdf["a"].to_numpy()[:, None] + pdf["b"].to_numpy()[:, None] * x[None, :]
        lower, upper = np.percentile(values, [100.0 * tail, 100.0 * (1.0 - tail)], axis=0)
        return pd.DataFrame({"feature": first["feature"], "point": np.arange(1, points + 1, dtype="int32"),
                             "x": x, "fit": first["intercept"] + first["slope"] * x, "lower": lower,
                             "upper": upper, "replicates": np.int64(len(pdf))})
    return band


# --- correlation matrices ----------------------------------------------------------------------

_MOMENT_SCHEMA = T.StructType([
    T.StructField(SEGMENT, T.StringType()), T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    *[T.StructField(k, T.DoubleType()) for k in ("n", "sa", "sb", "saa", "sbb", "sab", "mina", "maxa", "minb", "maxb")]
])


def _fold_moments(acc: list, xs: np.ndarray) -> None:
    """Add the pairwise moments of the rows ``xs`` (NaN = missing) to ``acc``."""
    p = xs.shape[1]
    m = (~np.isnan(xs)).astype("float64")
    x0 = np.where(m > 0, xs, 0.0)
    acc[0] += m.T @ m
    acc[1] += x0.T @ m
    acc[2] += (x0 * x0).T @ m
    acc[3] += x0.T @ x0
    lows = np.where(m > 0, xs, np.inf)
    highs = np.where(m > 0, xs, -np.inf)
    for j in range(p):
        rows = m[:, j] > 0
        if rows.any():
            acc[6][:, j] = np.minimum(acc[6][:, j], lows[rows].min(axis=0))
            acc[7][:, j] = np.maximum(acc[7][:, j], highs[rows].max(axis=0))


def _moment_batches(columns: list[str], shifts: list[float], segment_col: str):
    """Per task: fold Arrow batches into p x p moment matrices per segment value (vectorized)."""
    p = len(columns)
    shift = np.asarray(shifts, dtype="float64")

    def fold(batches):
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype("float64")
                                 for c in columns]) - shift
            encoded = batch.column(segment_col).dictionary_encode()
            codes = encoded.indices.to_numpy(zero_copy_only=False)
            codes = np.where(np.isnan(codes.astype("float64")), -1, codes).astype("int64")
            labels = encoded.dictionary.to_pylist()
            for code in np.unique(codes):
                s = None if code < 0 else labels[code]
                if s not in acc:
                    acc[s] = [np.zeros((p, p)) for _ in range(6)] + [np.full((p, p), np.inf),
                                                                     np.full((p, p), -np.inf)]
                _fold_moments(acc[s], x[codes == code])
        ii, jj = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        for s, a in acc.items():
            yield pa.RecordBatch.from_pydict({
                SEGMENT: [s] * (p * p), "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
                "n": a[0].ravel(), "sa": a[1].ravel(), "sb": a[1].T.ravel(), "saa": a[2].ravel(),
                "sbb": a[2].T.ravel(), "sab": a[3].ravel(), "mina": a[6].ravel(), "maxa": a[7].ravel(),
                "minb": a[6].T.ravel(), "maxb": a[7].T.ravel()}, schema=_ARROW_MOMENTS)
    return fold


_ARROW_MOMENTS = pa.schema([pa.field(SEGMENT, pa.string()), pa.field("i", pa.int32()), pa.field("j", pa.int32()),
                            *[pa.field(k, pa.float64()) for k in ("n", "sa", "sb", "saa", "sbb", "sab", "mina",
                                                                  "maxa", "minb", "maxb")]])


def pairwise_moments(df: DataFrame, columns: list[str], segment: Column | None = None) -> tuple[DataFrame, list[float]]:
    """Summed pairwise moments ``(segment, i, j, n, sa, sb, saa, sbb, sab, mina, maxa, minb, maxb)``.

    Row ``(i, j)`` covers the rows where both column ``i`` and column ``j`` are
    present; values are shifted by the returned global means. Rows whose
    segment is NULL form their own group (segment NULL), so moments of any
    union of segments are plain sums.
    """
    casted = [F.col(c).cast("double").alias(c) for c in columns]
    seg_cols = [segment.alias(SEGMENT)] if segment is not None else [F.lit(None).cast("string").alias(SEGMENT)]
    data = df.select(*seg_cols, *casted)
    means = data.agg(*[F.avg(c).alias(c) for c in columns]).first()
    shifts = [float(means[c]) if means[c] is not None else 0.0 for c in columns]
    moments = data.mapInArrow(_moment_batches(columns, shifts, SEGMENT), _MOMENT_SCHEMA)
    summed = moments.groupBy(SEGMENT, "i", "j").agg(
        *[F.sum(k).alias(k) for k in ("n", "sa", "sb", "saa", "sbb", "sab")],
        F.min("mina").alias("mina"), F.max("maxa").alias("maxa"), F.min("minb").alias("minb"),
        F.max("maxb").alias("maxb"))
    return summed, shifts


def _centred(n: Column):
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    return sxx, syy, sxy


def correlation_matrix(df: DataFrame, columns: list[str], segment: Column | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair with pairwise deletion.

    Returns ``(segment, col_a, col_b, n, corr)`` (``segment`` only when given;
    rows whose segment is NULL are left out). ``corr`` is NULL when fewer than
    two rows have both values or either column is constant over those rows.
    """
    summed, _ = pairwise_moments(df, columns, segment)
    if segment is not None:
        summed = summed.filter(F.col(SEGMENT).isNotNull())
    n = F.col("n")
    sxx, syy, sxy = _centred(n)
    valid = (n >= 2) & (F.col("mina") < F.col("maxa")) & (F.col("minb") < F.col("maxb"))
    corr = F.when(valid & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        valid, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
    names = F.array(*[F.lit(c) for c in columns])
    out = summed.select(SEGMENT, F.element_at(names, F.col("i") + 1).alias("col_a"),
                        F.element_at(names, F.col("j") + 1).alias("col_b"), n.cast("bigint").alias("n"),
                        corr.alias("corr"))
    return out if segment is not None else out.drop(SEGMENT)


def moment_trend_lines(df: DataFrame, y: str, features: list[str], segment: Column | None = None,
                       segments: list[str] | None = None, all_label: str | None = None) -> DataFrame:
    """Least-squares line of ``y`` on each feature (pairwise rows), from summed moments.

    With a ``segment``, lines are given for each value in ``segments`` and,
    when ``all_label`` is set, for all rows (NULL segment included) under that
    label - the moments are summed, so this costs no second pass.
    """
    columns = features + [y]
    summed, shifts = pairwise_moments(df, columns, segment)
    yi = len(columns) - 1
    pairs = summed.filter((F.col("j") == yi) & (F.col("i") != yi))
    groups = pairs.filter(F.col(SEGMENT).isin(*segments)) if segment is not None and segments else pairs
    if all_label is not None:
        total = pairs.groupBy("i", "j").agg(
            *[F.sum(k).alias(k) for k in ("n", "sa", "sb", "saa", "sbb", "sab")],
            F.min("mina").alias("mina"), F.max("maxa").alias("maxa"), F.min("minb").alias("minb"),
            F.max("maxb").alias("maxb")).withColumn(SEGMENT, F.lit(all_label))
        groups = groups.unionByName(total)
    n = F.col("n")
    sxx, syy, sxy = _centred(n)
    ok = (n >= 2) & (F.col("mina") < F.col("maxa"))
    slope = F.when(ok, sxy / sxx)
    shift_x = F.element_at(F.array(*[F.lit(v) for v in shifts]), F.col("i") + 1)
    mean_x = F.col("sa") / n + shift_x
    mean_y = F.col("sb") / n + F.lit(shifts[yi])
    names = F.array(*[F.lit(c) for c in columns])
    out = groups.select(SEGMENT, F.element_at(names, F.col("i") + 1).alias("feature"), n.cast("bigint").alias("n"),
                        slope.alias("slope"), F.when(ok, mean_y - slope * mean_x).alias("intercept"),
                        F.when(ok & (F.col("minb") < F.col("maxb")),
                               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))).alias("corr"))
    return out if segment is not None else out.drop(SEGMENT)


SEGMENT_VALUES = [MALE_LABEL, FEMALE_LABEL]
