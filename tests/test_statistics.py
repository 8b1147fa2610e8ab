"""Profiles, histograms, correlations and trend lines against hand-computed values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from duet.operators import explore, histogram, profile


def _xs(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "iid int, x double")


def test_numeric_profile(spark):
    p = profile.column_profile(_xs(spark, [1.0, 2.0, 3.0, 10.0, None]), ["x"]).first()
    assert p["count"] == 4 and p["mean"] == 4.0 and p["distinct"] == 4 and p["missing_pct"] == 20.0
    assert p["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (p["q25"], p["q50"], p["q75"]) == (1.75, 2.5, 4.75)


def test_histogram_bins(spark):
    df = _xs(spark, [1.0, 2.0, 3.0, 10.0, None])
    long = profile.to_long(df, ["x"])
    stats = profile.column_profile(df, ["x"]).select("feature", F.col("count").alias("n"), "min", "max", "q25", "q75")
    rows = histogram.histogram(long, histogram.bin_layout(stats)).orderBy("bin").collect()
    assert [(r["lo"], r["hi"], r["count"]) for r in rows] == [(1.0, 4.0, 3), (4.0, 7.0, 0), (7.0, 10.0, 1)]


def test_constant_column(spark):
    df = _xs(spark, [5.0, 5.0, 5.0])
    long = profile.to_long(df, ["x"])
    stats = profile.column_profile(df, ["x"]).select("feature", F.col("count").alias("n"), "min", "max", "q25", "q75")
    rows = histogram.histogram(long, histogram.bin_layout(stats)).collect()
    assert [(r["lo"], r["hi"], r["count"]) for r in rows] == [(5.0, 6.0, 3)]
    both = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0), (5.0, 4.0)], "x double, y double")
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in explore.correlation_matrix(both, ["x", "y"]).collect()}
    assert corr[("x", "y")] is None and corr[("x", "x")] is None and corr[("y", "y")] == 1.0


def test_pairwise_deletion_and_trend_line(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (None, 9.0), (9.0, None)], "x double, y double")
    corr = {(r["col_a"], r["col_b"]): (r["n"], r["corr"]) for r in explore.correlation_matrix(df, ["x", "y"]).collect()}
    assert corr[("x", "y")][0] == 3 and corr[("x", "y")][1] == pytest.approx(0.5)
    line = explore.trend_lines(df, "y", ["x"]).first()
    assert (line["n"], line["slope"], line["intercept"]) == (3, pytest.approx(0.5), pytest.approx(1.0))


def test_correlation_matches_numpy_with_missing_values(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 4))
    data[:, 1] += data[:, 0]
    data[rng.random((300, 4)) < 0.2] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in data]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in explore.correlation_matrix(df, list("abcd")).collect()}
    for i, a in enumerate("abcd"):
        for j, b in enumerate("abcd"):
            ok = ~np.isnan(data[:, i]) & ~np.isnan(data[:, j])
            assert got[(a, b)] == pytest.approx(np.corrcoef(data[ok, i], data[ok, j])[0, 1], abs=1e-9)


def test_categorical_stats_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "f string")
    stats = {r["statistic"]: r["value"] for r in profile.categorical_stats(df, "f").collect()}
    assert stats == {"count": "4", "unique": "2", "top": "a", "freq": "2", "missing_pct": "20.0", "distinct": "2"}


def test_formatted_profile_rounds_half_up(spark):
    p = spark.createDataFrame([("x", "double", 1, 6.25, 2, 12.5, 0.0005, None, 1.0, 1.0, 1.0, 1.0, 1.0)],
                              "feature string, data_type string, missing bigint, missing_pct double, distinct bigint, "
                              "distinct_pct double, mean double, std double, min double, q25 double, q50 double, "
                              "q75 double, max double")
    row = profile.formatted_profile(p).first()
    assert row["missing"] == "1 (6.3%)" and row["mean"] == "0.001" and row["std"] is None


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_histogram_matches_numpy_auto_bins(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.gamma(2.0, 3.0, size=500 + 200 * seed), 2)
    df = _xs(spark, [float(v) for v in values])
    long = profile.to_long(df, ["x"])
    stats = profile.column_profile(df, ["x"]).select("feature", F.col("count").alias("n"), "min", "max", "q25", "q75")
    rows = histogram.histogram(long, histogram.bin_layout(stats)).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins="auto")
    assert [r["count"] for r in rows] == counts.tolist()
    assert np.allclose([r["lo"] for r in rows] + [rows[-1]["hi"]], edges)


def test_trend_band_matches_a_numpy_bootstrap(spark):
    from duet.operators import explore
    rng = np.random.default_rng(11)
    n, reps, points = 120, 40, 5
    keys = np.arange(1000, 1000 + n)
    x = rng.normal(5, 2, n)
    z = rng.normal(0, 1, n)
    y = 0.3 * x - 0.1 * z + rng.normal(0, 0.5, n)
    x[::13] = np.nan   # missing feature values
    y[::17] = np.nan   # missing responses
    rows = [(int(k), None if np.isnan(a) else float(a), float(b), None if np.isnan(c) else float(c))
            for k, a, b, c in zip(keys, x, z, y)]
    df = spark.createDataFrame(rows, "iid bigint, x double, z double, y double").repartition(3)
    got = {(r["feature"], r["point"]): r for r in
           explore.trend_band(df, "y", ["x", "z"], replicates=reps, points=points, seed=3).collect()}
    w = explore.bootstrap_weights(keys, reps, 3)
    for name, v in (("x", x), ("z", z)):
        ok = ~np.isnan(v) & ~np.isnan(y)
        lo, hi = v[ok].min(), v[ok].max()
        grid = lo + (hi - lo) * np.arange(points) / (points - 1)
        lines = []
        for r in range(reps):
            wr = w[ok, r]
            mx, my = np.average(v[ok], weights=wr), np.average(y[ok], weights=wr)
            b = np.sum(wr * (v[ok] - mx) * (y[ok] - my)) / np.sum(wr * (v[ok] - mx) ** 2)
            lines.append((my - b * mx, b))
        vals = np.array([[a + b * g for g in grid] for a, b in lines])
        b0 = np.polyfit(v[ok], y[ok], 1)
        for i in range(points):
            row = got[(name, i + 1)]
            assert row["replicates"] == reps
            assert abs(row["x"] - grid[i]) < 1e-9
            assert abs(row["fit"] - (b0[1] + b0[0] * grid[i])) < 1e-9
            assert abs(row["lower"] - np.percentile(vals[:, i], 2.5)) < 1e-9
            assert abs(row["upper"] - np.percentile(vals[:, i], 97.5)) < 1e-9


def test_bootstrap_weights_are_poisson_one():
    from duet.operators import explore
    w = explore.bootstrap_weights(np.arange(20000), 50, 1)
    assert w.shape == (20000, 50) and w.min() == 0
    assert abs(w.mean() - 1.0) < 0.01 and abs(w.var() - 1.0) < 0.02
    assert np.array_equal(w, explore.bootstrap_weights(np.arange(20000), 50, 1))
