"""Least squares, elimination and held-out scores from moments, against brute-force NumPy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from duet.operators import linear, validation

# Made-up training rows: two signals, one noise column, a binary flag, NULLs in x1.
RNG = np.random.default_rng(11)
N = 240
X1 = RNG.normal(5, 2, N)
X2 = RNG.normal(0, 1, N)
X3 = RNG.normal(100, 30, N)
FLAG = RNG.random(N) < 0.4
Y = 0.3 * X1 - 0.8 * X2 + 0.5 * FLAG + RNG.normal(0, 0.3, N)
MISSING = RNG.random(N) < 0.1


def _rows(spark):
    rows = [(i, float(Y[i]), None if MISSING[i] else float(X1[i]), float(X2[i]), float(X3[i]), bool(FLAG[i]))
            for i in range(N)]
    return spark.createDataFrame(rows, "iid bigint, y double, x1 double, x2 double, x3 double, flag boolean")


def _prepare(train, test):
    med = np.median(train[:, 0][~np.isnan(train[:, 0])])
    out = []
    for m in (train, test):
        z = m.copy()
        z[np.isnan(z[:, 0]), 0] = med
        out.append(z)
    tr, te = out
    mu, sd = tr[:, :3].mean(0), tr[:, :3].std(0)
    tr[:, :3] = (tr[:, :3] - mu) / sd
    te[:, :3] = (te[:, :3] - mu) / sd
    return tr, te


def _ols(x, y):
    w = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
    return w, y.mean() - x.mean(0) @ w


def _matrix():
    x1 = np.where(MISSING, np.nan, X1)
    return np.column_stack([x1, X2, X3, FLAG.astype(float)])


def _moments(spark, scheme):
    df = _rows(spark)
    design = linear.describe_design(df, "iid", "y", ["x1", "x2", "x3"], ["flag"], [])
    return linear.split_moments(df, design, scheme)


def test_full_fit_matches_lstsq(spark):
    m = _moments(spark, None)
    st = linear.standardizer(m, m.train[0], 0, True)
    fit = linear.ols(m.train[0], st, st.active)
    x, _ = _prepare(_matrix(), _matrix())
    w, b = _ols(x, Y)
    assert np.allclose(fit.coef, w, atol=1e-10) and fit.intercept == pytest.approx(b, abs=1e-10)


def test_elimination_and_held_out_scores_match_refitting(spark):
    m = _moments(spark, validation.SELECTION)
    res = linear.feature_count_sweep(m, [1, 2, 3, 4])
    keys = np.arange(N)
    for k in (1, 2, 3, 4):
        scores = []
        for r in range(3):
            folds = np.array([int(hashlib.md5(f"42:{r}:{i}".encode()).hexdigest()[:8], 16) % 2 for i in keys])
            for f in range(2):
                tr, te = _prepare(_matrix()[folds != f], _matrix()[folds == f])
                cur = [0, 1, 2, 3]
                while True:
                    w, b = _ols(tr[:, cur], Y[folds != f])
                    if len(cur) == k:
                        break
                    cur.pop(int(np.argmin(np.abs(w))))
                pred = b + te[:, cur] @ w
                yte = Y[folds == f]
                scores.append(1 - np.mean((yte - pred) ** 2) / np.var(yte))
        assert res.mean_scores[k] == pytest.approx(np.mean(scores), abs=1e-9)


def test_minimum_norm_solution_for_collinear_design(spark):
    rows = [(i, 5.0 * a, float(a), 2.0 * a) for i, a in enumerate([1, 2, 3, 4, 5])]
    df = spark.createDataFrame(rows, "iid bigint, y double, a double, b double")
    design = linear.describe_design(df, "iid", "y", ["a", "b"], [], [])
    m = linear.split_moments(df, design, None)
    st = linear.standardizer(m, m.train[0], 0, False)
    fit = linear.ols(m.train[0], st, st.active)
    model = linear.model_from_fit(m, fit)
    raw_intercept = model.intercept - sum(w * f.center / f.scale for f, w in zip(model.features, model.coefficients))
    assert np.allclose(fit.coef, [1.0, 2.0], atol=1e-8) and raw_intercept == pytest.approx(0.0, abs=1e-8)


def test_fold_hash_and_empty_folds(spark):
    df = spark.createDataFrame([(17,)], "iid bigint")
    assert df.select(validation.fold_hash(42, 0, F.col("iid"))).first()[0] == 1862883435
    with pytest.raises(validation.EmptyFoldError):
        validation.check_folds(validation.assign_folds(df, validation.COMPARISON), validation.COMPARISON)


def test_contiguous_folds_sizes(spark):
    df = spark.createDataFrame([(i,) for i in [9, 3, 7, 1, 5, 11, 2]], "iid bigint").repartition(3)
    got = {r["iid"]: r["fold"] for r in validation.contiguous_folds(df).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 5: 1, 7: 1, 9: 2, 11: 2}


def test_best_k_ties_to_smallest():
    assert linear.best_k({1: 0.4, 2: 0.6, 3: 0.6}) == 2


def test_r2_edge_cases():
    assert validation.r2_score(0.0, 0.0, 3) == 1.0
    assert validation.r2_score(0.5, 0.0, 3) == 0.0
    assert validation.r2_score(0.5, 1.0, 1) is None
