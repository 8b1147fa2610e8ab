"""Exact distributed quantiles against NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np

from duet.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    rows = []
    for g, n in (("a", 500), ("b", 1), ("c", 2), ("hot", 900)):
        vals = rng.integers(0, 50, n).astype(float) if g != "hot" else np.where(rng.random(n) < 0.9, 7.0, rng.random(n))
        rows += [(g, float(v)) for v in vals]
    rows += [("a", None), ("empty", None)]   # missing values are skipped; an all-missing group has no row
    df = spark.createDataFrame(rows, "feature string, value double").repartition(5)
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["feature"]: r["quantiles"] for r in exact_quantiles(df, ["feature"], "value", qs).collect()}
    assert set(got) == {"a", "b", "c", "hot"}
    for g in got:
        vals = np.array([v for f, v in rows if f == g and v is not None])
        np.testing.assert_allclose(got[g], np.quantile(vals, qs), rtol=0, atol=1e-12)
