"""Feature preparation: impute, standardize and one-hot encode by column role.

Fitting is a pair of aggregates over the fitting rows: exact medians and
deterministic modes (ties to the smallest value), then the mean and
population standard deviation of the imputed Numeric columns, and the sorted
category list of each Categorical column. The fitted result is a small,
JSON-serialisable ``Preparation``; applying it is one projection of built-in
expressions (no Python per row).

Prepared names are ``numeric__<col>``, ``binary__<col>`` and
``categorical__<col>_<value>``, in the order numeric, binary, categorical and
then table order. A Numeric column with no values in the fitting rows is left
out; a constant Numeric column is scaled by 1 and so becomes 0 on the fitting
rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet import schema
from duet.operators.quantiles import exact_quantiles


@dataclass
class PreparedFeature:
    name: str
    source: str
    role: str
    fill: float | str | bool | None = None
    center: float = 0.0
    scale: float = 1.0
    category: float | str | bool | None = None


@dataclass
class Preparation:
    features: list[PreparedFeature] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    def expressions(self) -> list[Column]:
        return [prepared_expression(f).alias(f.name) for f in self.features]

    def to_json(self) -> str:
        return json.dumps([asdict(f) for f in self.features])

    @staticmethod
    def from_json(text: str) -> "Preparation":
        return Preparation([PreparedFeature(**d) for d in json.loads(text)])


def prepared_expression(f: PreparedFeature) -> Column:
    """The prepared value of one feature as a double column expression."""
    c = F.col(f.source)
    if f.role == schema.NUMERIC:
        x = c.cast("double") if f.fill is None else F.coalesce(c.cast("double"), F.lit(float(f.fill)))
        return (x - F.lit(f.center)) / F.lit(f.scale)
    if f.role == schema.BINARY:
        x = c.cast("double")
        if f.fill is not None:
            x = F.coalesce(x, F.lit(float(f.fill)))
        return x
    # Categorical indicator: unseen values and NULLs (without a fill) give 0.
    x = c if f.fill is None else F.coalesce(c, F.lit(f.fill).cast(_spark_type_of(f.fill)))
    return F.coalesce((x == F.lit(f.category)).cast("double"), F.lit(0.0))


def _spark_type_of(v) -> str:
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "double"
    return "string"


def _plain(v):
    """A JSON-friendly scalar (numbers as float, booleans and text unchanged)."""
    if v is None or isinstance(v, (bool, str)):
        return v
    return float(v)


def category_label(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v).lower() if isinstance(v, bool) else str(v)


def distinct_values(df: DataFrame, column: str) -> list:
    """The sorted non-null values of a category column, one per prepared feature or indicator."""
    return [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()]


def column_medians(df: DataFrame, columns: list[str], groups: list[str] | None = None) -> dict:
    """Exact median of each column over its non-null values (per group when ``groups`` is given).

    Keys are column names, or ``(group values..., column)`` tuples with groups.
    The medians come from ``exact_quantiles``, so no task holds an unbounded number of values.
    """
    if not columns:
        return {}
    groups = groups or []
    long = df.select(*groups, *[F.col(c).cast("double").alias(c) for c in columns]) \
        .unpivot(groups, columns, "feature", "value")
    out = {}
    for r in exact_quantiles(long, [*groups, "feature"], "value", [0.5], "_m").collect():
        key = tuple(r[g] for g in groups) + (r["feature"],) if groups else r["feature"]
        out[key] = float(r["_m"][0])
    return out


def fit_preparation(df: DataFrame, numeric: list[str], binary: list[str], categorical: list[str],
                    scale_numeric: bool = True) -> Preparation:
    """Fit imputation, scaling and encoding on ``df`` (two aggregates, feature-sized results)."""
    medians = column_medians(df, numeric)
    first = df.agg(
        *[F.count(c).alias(f"n__{c}") for c in numeric],
        *[F.avg(F.col(c).cast("double")).alias(f"avg__{c}") for c in numeric],
        *[F.var_pop(F.col(c).cast("double")).alias(f"var__{c}") for c in numeric],
        F.count(F.lit(1)).alias("_rows"),
        *[F.mode(F.col(c), True).alias(f"mode__{c}") for c in binary + categorical],
    ).first()
    rows = first["_rows"]
    feats: list[PreparedFeature] = []
    for c in numeric:
        n = first[f"n__{c}"]
        if not n:
            continue
        med = medians[c]
        # Mean and population variance after filling the k missing values with the median.
        k = rows - n
        mu1, var1 = float(first[f"avg__{c}"]), float(first[f"var__{c}"] or 0.0)
        mean = (n * mu1 + k * med) / rows
        m2 = var1 * n + n * k / rows * (mu1 - med) ** 2
        std = (m2 / rows) ** 0.5
        # A constant column can get a tiny deviation from rounding; it counts as constant.
        varies = m2 / rows > 1e-12 * max(mean * mean, m2 / rows)
        scale = std if (scale_numeric and std > 0 and varies) else 1.0
        feats.append(PreparedFeature(f"numeric__{c}", c, schema.NUMERIC, med, mean if scale_numeric else 0.0, scale))
    for c in binary:
        mode = first[f"mode__{c}"]
        feats.append(PreparedFeature(f"binary__{c}", c, schema.BINARY, None if mode is None else float(mode)))
    for c in categorical:
        mode = _plain(first[f"mode__{c}"])
        for v in distinct_values(df, c):
            feats.append(PreparedFeature(f"categorical__{c}_{category_label(_plain(v))}", c, schema.CATEGORICAL,
                                         mode, category=_plain(v)))
    return Preparation(feats)


def prepare(df: DataFrame, prep: Preparation, keep: list[str]) -> DataFrame:
    """``keep`` columns plus every prepared feature."""
    return df.select(*keep, *prep.expressions())


def to_long(prepared: DataFrame, key: str, names: list[str]) -> DataFrame:
    """``(key, name, value)`` rows of prepared features."""
    return prepared.select(key, F.inline(F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"`{n}`").alias("value"))
                                                    for n in names])))
