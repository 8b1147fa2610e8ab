"""Least squares, recursive feature elimination and cross-validated sweeps.

Everything that grows with the rows happens in two Spark aggregates:

1. Each training row is replicated once per split it belongs to (the full
   table, and for every (repeat, fold) of a fold scheme either the training
   or the held-out part) and the per-split fill values (medians, modes) are
   aggregated over the training parts.
2. With those fills broadcast as literals, one ``groupBy(split, part)``
   aggregate sums the cross products of ``z = [1, features..., label]``.

The driver then holds only ``(splits x parts)`` matrices of size
``(p + 2)^2``. Standardization is an affine map of those moments; each
least-squares fit is a pseudo-inverse of a ``k x k`` block; a whole
elimination path (every ``k``) is ``p`` such solves; held-out squared error is
the quadratic form ``v' G v`` of the held-out moments. Numeric columns are
shifted by their global mean before the products are summed, which keeps the
raw-moment arithmetic well conditioned.

Least squares with an intercept minimises the squared error; when the design
is singular the minimum-norm coefficients are returned, as a least-squares
solver on centred data does. Elimination drops the feature with the smallest
absolute coefficient (ties: the earliest in prepared order) and refits.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet import schema
from duet.operators.features import (PreparedFeature, category_label, column_medians, distinct_values,
                                     prepared_expression)
from duet.operators.validation import FoldScheme, PeriodScheme, r2_score

RCOND = 1e-10
TIE_TOLERANCE = 1e-12


# --- fitted model -----------------------------------------------------------------------------

@dataclass
class LinearModel:
    """A kept linear model: preparation of its features, coefficients, intercept."""
    name: str
    label: str
    features: list[PreparedFeature]
    coefficients: list[float]
    intercept: float
    extra: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for f, w in zip(self.features, self.coefficients):
            expr = expr + F.lit(w) * prepared_expression(f)
        return expr

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return df.select(*keep, self.prediction().alias("prediction"))

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept)] + [(f.name, w) for f, w in zip(self.features, self.coefficients)]

    def to_json(self) -> str:
        return json.dumps({"name": self.name, "label": self.label, "features": [asdict(f) for f in self.features],
                           "coefficients": self.coefficients, "intercept": self.intercept, "extra": self.extra})

    @staticmethod
    def from_json(text: str) -> "LinearModel":
        d = json.loads(text)
        return LinearModel(d["name"], d["label"], [PreparedFeature(**f) for f in d["features"]],
                           d["coefficients"], d["intercept"], d.get("extra", {}))


# --- design -----------------------------------------------------------------------------------

@dataclass
class Design:
    """Raw training columns by role, and the design columns built from them."""
    key: str
    label: str
    numeric: list[str]
    binary: list[str]
    categorical: list[str]
    categories: dict[str, list] = field(default_factory=dict)
    shifts: dict[str, float] = field(default_factory=dict)
    missing: list[str] = field(default_factory=list)  # feature columns with a NULL

    def columns(self) -> list[tuple[str, str, str, object]]:
        """(prepared name, source, role, category) in prepared order."""
        out = [(f"numeric__{c}", c, schema.NUMERIC, None) for c in self.numeric]
        out += [(f"binary__{c}", c, schema.BINARY, None) for c in self.binary]
        out += [(f"categorical__{c}_{category_label(v)}", c, schema.CATEGORICAL, v)
                for c in self.categorical for v in self.categories.get(c, [])]
        return out

    @property
    def raw_features(self) -> list[str]:
        return self.numeric + self.binary + self.categorical


def describe_design(df: DataFrame, key: str, label: str, numeric: list[str], binary: list[str],
                    categorical: list[str]) -> Design:
    """Global shifts of Numeric columns, the columns with missing values, and the sorted categories."""
    raw = numeric + binary + categorical
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"avg__{c}") for c in numeric],
                 *[F.count(c).alias(f"n__{c}") for c in raw], F.count(F.lit(1)).alias("_n")).first()
    cats = {c: [v if isinstance(v, (bool, str)) else float(v) for v in distinct_values(df, c)] for c in categorical}
    shifts = {c: float(row[f"avg__{c}"]) if row[f"avg__{c}"] is not None else 0.0 for c in numeric}
    return Design(key, label, numeric, binary, categorical, cats, shifts, [c for c in raw if row[f"n__{c}"] < row["_n"]])


# --- split moments ----------------------------------------------------------------------------

ALL = 0  # split id of the full training table


def split_ids(scheme: FoldScheme | PeriodScheme | None) -> list[tuple[int, int, int]]:
    """(split id, repeat, fold) of a scheme's splits; id 0 is the full table."""
    if scheme is None:
        return []
    return [(i, r, f) for i, (r, f) in enumerate(scheme.splits, start=1)]


def _replicate(df: DataFrame, design: Design, scheme: FoldScheme | PeriodScheme | None) -> DataFrame:
    parts = [F.struct(F.lit(ALL).alias("_split"), F.lit(True).alias("_train"))]
    if scheme is not None:
        folds = {r: scheme.part(r, design.key) for r in range(scheme.repeats)}
        parts += [F.struct(F.lit(sid).alias("_split"), scheme.trains(folds[r], f).alias("_train"))
                  for sid, r, f in split_ids(scheme)]
    cols = [design.key, design.label] + design.raw_features
    return df.filter(F.col(design.label).isNotNull()).select(*cols, F.inline(F.array(*parts)))


@dataclass
class SplitFills:
    rows: float
    counts: dict[str, int]
    fills: dict[str, object]


def _fill_stats(replicated: DataFrame, design: Design, impute: bool) -> dict[int, SplitFills]:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(c).alias(f"n__{c}") for c in design.numeric]
    medians = {}
    if impute:
        aggs += [F.mode(F.col(c), True).alias(f"f__{c}") for c in design.binary + design.categorical]
        medians = column_medians(replicated.filter("_train"), design.numeric, ["_split"])
    out = {}
    for r in replicated.filter("_train").groupBy("_split").agg(*aggs).collect():
        fills = {}
        if impute:
            for c in design.raw_features:
                if c in design.numeric:
                    fills[c] = medians.get((r["_split"], c))
                    continue
                v = r[f"f__{c}"]
                fills[c] = v if v is None or isinstance(v, (bool, str)) else float(v)
        out[r["_split"]] = SplitFills(r["_rows"], {c: r[f"n__{c}"] for c in design.numeric}, fills)
    return out


def _split_fills(df: DataFrame, design: Design, scheme: FoldScheme | PeriodScheme | None, impute: bool) -> dict[int, SplitFills]:
    """Fill values of the full table, and of every split's training rows where a column has missing values.

    Rows are copied per split only for the columns that need it; usually there are none.
    """
    whole = _fill_stats(_replicate(df, design, None), design, impute).get(ALL, SplitFills(0, {}, {}))
    fills = {ALL: whole} | {sid: SplitFills(0, {}, whole.fills) for sid, _, _ in split_ids(scheme)}
    if scheme is not None and design.missing:
        pick = lambda columns: [c for c in columns if c in design.missing]
        part = Design(design.key, design.label, pick(design.numeric), pick(design.binary), pick(design.categorical))
        for sid, own in _fill_stats(_replicate(df, part, scheme), part, impute).items():
            if sid != ALL:
                fills[sid] = SplitFills(own.rows, own.counts, whole.fills | own.fills)
    return fills


def _design_exprs(design: Design) -> list[Column]:
    """Design columns with 0 for missing values, one indicator per column with missing values, and the label."""
    exprs = []
    for _, source, role, category in design.columns():
        c = F.col(source)
        if role == schema.NUMERIC:
            x = c.cast("double") - F.lit(design.shifts.get(source, 0.0))
        elif role == schema.BINARY:
            x = c.cast("double")
        else:
            x = (c == F.lit(category)).cast("double")
        exprs.append(F.coalesce(x, F.lit(0.0)))
    exprs += [F.col(c).isNull().cast("double") for c in design.missing]
    exprs.append(F.col(design.label).cast("double"))
    return [e.alias(f"z{i}") for i, e in enumerate(exprs, start=1)]


def _filling(design: Design, fills: dict[str, object]) -> np.ndarray:
    """The linear map from columns with indicators to columns with their missing values filled."""
    columns = design.columns()
    p, m = len(columns), len(design.missing)
    out = np.zeros((p + 2, p + m + 2))
    out[np.arange(p + 1), np.arange(p + 1)] = out[-1, -1] = 1.0
    for i, (_, source, role, category) in enumerate(columns, start=1):
        fill = fills.get(source)
        if source in design.missing and fill is not None:
            value = float(fill == category) if role == schema.CATEGORICAL else float(fill)
            out[i, p + 1 + design.missing.index(source)] = value - (design.shifts.get(source, 0.0) if role == schema.NUMERIC else 0.0)
    return out


@dataclass
class Moments:
    """Raw moment matrices ``G = sum z z'`` per (split, part); index 0 is the constant 1."""
    design: Design
    names: list[str]
    roles: list[str]
    train: dict[int, np.ndarray]
    test: dict[int, np.ndarray]
    fills: dict[int, SplitFills]
    splits: list[tuple[int, int, int]]


def split_moments(df: DataFrame, design: Design, scheme: FoldScheme | PeriodScheme | None, impute: bool = True) -> Moments:
    """Fill values and moment matrices for the full table and every split of ``scheme``.

    One aggregate sums a matrix for each (repeat, fold), so a row is copied once per
    repeat. A split's training part is the sum of the folds it trains on,
    and missing values are filled in the matrices, each split with its own values.
    """
    fills = _split_fills(df, design, scheme, impute)
    parts = [F.struct(F.lit(r).alias("_repeat"), (scheme.part(r, design.key) if scheme else F.lit(0)).cast("int").alias("_fold"))
             for r in range(scheme.repeats if scheme else 1)]
    z = _design_exprs(design)
    d = len(z)
    zed = df.filter(F.col(design.label).isNotNull()).select(*z, F.inline(F.array(*parts)))
    sums = [F.expr(f"sum(z{i})").alias(f"s{i}") for i in range(1, d + 1)]
    prods = [F.expr(f"sum(z{i} * z{j})").alias(f"p{i}_{j}") for i in range(1, d + 1) for j in range(i, d + 1)]
    held: dict[tuple[int, int], np.ndarray] = {}
    for r in zed.groupBy("_repeat", "_fold").agg(F.count(F.lit(1)).alias("n"), *sums, *prods).collect():
        g = np.zeros((d + 1, d + 1))
        g[0, 0] = r["n"]
        for i in range(1, d + 1):
            g[0, i] = g[i, 0] = r[f"s{i}"] or 0.0
            for j in range(i, d + 1):
                g[i, j] = g[j, i] = r[f"p{i}_{j}"] or 0.0
        held[r["_repeat"], r["_fold"]] = g

    def filled(parts: list[np.ndarray], split: int) -> np.ndarray:
        a = _filling(design, fills[split].fills)
        return a @ np.sum(parts, axis=0) @ a.T

    train, test = {}, {}
    if held:
        train[ALL] = filled([g for (repeat, _), g in held.items() if repeat == 0], ALL)
    for sid, repeat, fold in split_ids(scheme):
        rest = [g for (r, f), g in held.items() if r == repeat and scheme.trains(f, fold)]
        if rest:
            train[sid] = filled(rest, sid)
        if (repeat, fold) in held:
            test[sid] = filled([held[repeat, fold]], sid)
    cols = design.columns()
    return Moments(design, [c[0] for c in cols], [c[2] for c in cols], train, test, fills, split_ids(scheme))


# --- solving on the driver --------------------------------------------------------------------

@dataclass
class Fit:
    features: list[int]            # design indices (1-based, into z)
    coef: np.ndarray               # per feature, on the prepared (scaled) scale
    intercept: float
    center: np.ndarray             # per feature: centre used by the preparation (shifted units)
    scale: np.ndarray              # per feature: divisor used by the preparation


@dataclass
class Standardizer:
    center: np.ndarray  # over design indices 1..p (numeric: train mean; others 0)
    scale: np.ndarray   # numeric: train population std (1 if constant); others 1
    active: list[int]   # design indices usable in this split


def standardizer(m: Moments, g: np.ndarray, split: int, standardize: bool) -> Standardizer:
    p = len(m.names)
    n = g[0, 0]
    center = np.zeros(p + 1)
    scale = np.ones(p + 1)
    active = []
    counts = m.fills[split].counts if split in m.fills else {}
    for idx in range(1, p + 1):
        role = m.roles[idx - 1]
        source = m.design.columns()[idx - 1][1]
        if role == schema.NUMERIC:
            if counts.get(source, 1) == 0:
                continue
            if standardize:
                mu = g[0, idx] / n
                var = g[idx, idx] / n - mu * mu
                center[idx] = mu
                tiny = 1e-12 * max(mu * mu, g[idx, idx] / n, 1e-300)
                scale[idx] = np.sqrt(var) if var > tiny else 1.0
        elif role == schema.CATEGORICAL and g[0, idx] <= 0:
            continue  # category unseen in this split's training rows
        active.append(idx)
    return Standardizer(center, scale, active)


def ols(g: np.ndarray, st: Standardizer, features: list[int]) -> Fit:
    """Least squares with intercept on prepared features, from raw moments."""
    n = g[0, 0]
    y = g.shape[0] - 1
    idx = np.asarray(features, dtype=int)
    mean = g[0, :] / n
    cov = g / n - np.outer(mean, mean)
    sc = st.scale[idx]
    cxx = cov[np.ix_(idx, idx)] / np.outer(sc, sc)
    cxy = cov[idx, y] / sc
    w = np.linalg.pinv(cxx, rcond=RCOND, hermitian=True) @ cxy if len(idx) else np.zeros(0)
    prepared_mean = (mean[idx] - st.center[idx]) / sc
    b = float(mean[y] - prepared_mean @ w)
    return Fit(list(features), w, b, st.center[idx].copy(), sc.copy())


def held_out_error(g_test: np.ndarray, fit: Fit) -> tuple[int, float | None, float | None]:
    """(n, mse, r2) of a fit on held-out moments."""
    n = int(round(g_test[0, 0]))
    if n == 0:
        return 0, None, None
    d = g_test.shape[0]
    v = np.zeros(d)
    v[d - 1] = 1.0
    idx = np.asarray(fit.features, dtype=int)
    v[idx] = -fit.coef / fit.scale
    v[0] = -(fit.intercept - float(np.sum(fit.coef * fit.center / fit.scale)))
    sse = max(float(v @ g_test @ v), 0.0)
    mse = sse / n
    my = g_test[0, d - 1] / n
    var = max(g_test[d - 1, d - 1] / n - my * my, 0.0)
    if var < 1e-14 * max(my * my, 1e-300):
        var = 0.0
    if mse < 1e-14 * max(my * my, 1e-300):
        mse = 0.0 if var == 0.0 else mse
    return n, float(mse), r2_score(float(mse), float(var), n)


def elimination_path(g: np.ndarray, st: Standardizer) -> dict[int, Fit]:
    """Recursive elimination from all active features down to one; one fit per size."""
    current = list(st.active)
    path: dict[int, Fit] = {}
    while current:
        fit = ols(g, st, current)
        path[len(current)] = fit
        if len(current) == 1:
            break
        mags = np.abs(fit.coef)
        lowest = mags.min()
        tol = TIE_TOLERANCE * max(float(mags.max()), 1.0)
        drop = int(np.nonzero(mags <= lowest + tol)[0][0])
        current = current[:drop] + current[drop + 1:]
    return path


def fit_for_k(path: dict[int, Fit], k: int) -> Fit:
    sizes = sorted(path)
    return path[k] if k in path else path[sizes[-1] if k > sizes[-1] else sizes[0]]


# --- results ----------------------------------------------------------------------------------

def model_from_fit(m: Moments, fit: Fit, split: int = ALL, name: str = "") -> LinearModel:
    """The kept model of a fit on the full table, in original (unshifted) units."""
    cols = m.design.columns()
    fills = m.fills[split].fills
    feats = []
    for pos, idx in enumerate(fit.features):
        pname, source, role, category = cols[idx - 1]
        fill = fills.get(source)
        if role == schema.NUMERIC:
            center = float(fit.center[pos]) + m.design.shifts.get(source, 0.0)
            feats.append(PreparedFeature(pname, source, role, fill, center, float(fit.scale[pos])))
        elif role == schema.BINARY:
            feats.append(PreparedFeature(pname, source, role, None if fill is None else float(fill)))
        else:
            feats.append(PreparedFeature(pname, source, role, fill, category=category))
    return LinearModel(name, m.design.label, feats, [float(w) for w in fit.coef], fit.intercept)


def ranked(fit: Fit, names: list[str]) -> list[tuple[str, float, int]]:
    """(name, coefficient, rank) by absolute coefficient descending, ties by name."""
    items = [(names[idx - 1], float(w)) for idx, w in zip(fit.features, fit.coef)]
    items.sort(key=lambda t: (-abs(t[1]), t[0]))
    return [(n, w, i + 1) for i, (n, w) in enumerate(items)]


@dataclass
class SplitScore:
    split: int
    repeat: int
    fold: int
    n: int
    mse: float | None
    r2: float | None


def score_splits(m: Moments, k: int | None, standardize: bool = True, eliminate: bool = True) -> list[SplitScore]:
    """Refit on every split's training part (eliminating to ``k``) and score its held-out part."""
    out = []
    for sid, r, f in m.splits:
        g_tr, g_te = m.train.get(sid), m.test.get(sid)
        if g_tr is None or g_te is None:
            out.append(SplitScore(sid, r, f, 0, None, None))
            continue
        st = standardizer(m, g_tr, sid, standardize)
        if eliminate and k is not None:
            fit = fit_for_k(elimination_path(g_tr, st), k)
        else:
            fit = ols(g_tr, st, st.active)
        n, mse, r2 = held_out_error(g_te, fit)
        out.append(SplitScore(sid, r, f, n, mse, r2))
    return out


def mean_of(values: list[float | None]) -> float | None:
    vals = [v for v in values if v is not None]
    return float(np.mean(vals)) if vals else None


@dataclass
class SweepResult:
    """Per feature count: mean held-out score, features chosen on all rows, fitted model."""
    k_values: list[int]
    mean_scores: dict[int, float | None]
    features: dict[int, list[tuple[str, float, int]]]
    models: dict[int, LinearModel]


def feature_count_sweep(m: Moments, k_values: list[int], metric: str = "r2") -> SweepResult:
    """One elimination path per split serves every k; one on the full table picks features."""
    per_split = []
    for sid, r, f in m.splits:
        g_tr, g_te = m.train.get(sid), m.test.get(sid)
        if g_tr is None or g_te is None:
            continue
        path = elimination_path(g_tr, standardizer(m, g_tr, sid, True))
        per_split.append((path, g_te))
    full_path = elimination_path(m.train[ALL], standardizer(m, m.train[ALL], ALL, True))
    means, feats, models = {}, {}, {}
    for k in k_values:
        scores = []
        for path, g_te in per_split:
            n, mse, r2 = held_out_error(g_te, fit_for_k(path, k))
            scores.append(r2 if metric == "r2" else mse)
        means[k] = mean_of(scores)
        fit = fit_for_k(full_path, k)
        feats[k] = ranked(fit, m.names)
        models[k] = model_from_fit(m, fit)
    return SweepResult(list(k_values), means, feats, models)


def best_k(means: dict[int, float | None], tolerance: float = 1e-9, metric: str = "r2") -> int:
    """The k with the best mean score (highest R2, lowest MSE); ties within ``tolerance`` go to the smallest k."""
    if metric == "mse":
        means = {k: None if v is None else -v for k, v in means.items()}
    scored = [(k, v) for k, v in sorted(means.items()) if v is not None]
    if not scored:
        raise ValueError("no feature count has a score")
    top = max(v for _, v in scored)
    return min(k for k, v in scored if v >= top - tolerance)
