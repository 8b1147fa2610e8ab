"""Per-column cleaning policy: infer it, apply it, account for what it removes.

A policy is one rule per column: a role (Numeric, Binary, Categorical or
Drop Feature), a missing-value handling (Impute or Drop) and inclusive bounds.
Rules are compiled on the driver into one conjunctive row filter and one
projection, so cleaning is a narrow, codegen'd stage. The rule list is
bounded by the table's width: rules for names the table lacks are ignored
before anything is collected.

Semantics: Drop Feature columns are removed and never filter rows; under Drop
a NULL fails; a Numeric value must be non-NULL and within its bounds (a NULL
bound is no limit), so a missing Numeric value fails even under Impute unless
``keep_imputable_nulls`` is set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duet import schema


@dataclass(frozen=True)
class Rule:
    feature: str
    data_type: str
    missing_handling: str
    outlier_min: float | None = None
    outlier_max: float | None = None


class EmptyResultError(ValueError):
    """Raised when cleaning leaves no rows."""


def _bound(v) -> float | None:
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def load_rules(policy: DataFrame, columns: list[str]) -> list[Rule]:
    """Rules of a policy table for the given columns, in the columns' order."""
    rows = (policy.filter(F.col("feature").isin(columns))
            .select("feature", "data_type", "missing_handling", "outlier_min", "outlier_max").collect())
    by_name = {r["feature"]: Rule(r["feature"], r["data_type"], r["missing_handling"],
                                  _bound(r["outlier_min"]), _bound(r["outlier_max"])) for r in rows}
    return [by_name[c] for c in columns if c in by_name]


def rule_check(rule: Rule, keep_imputable_nulls: bool = False) -> Column | None:
    """The row predicate of one rule (NULL-safe: never NULL), or None if it filters nothing."""
    if rule.data_type == schema.DROP_FEATURE:
        return None
    c = F.col(rule.feature)
    conds: list[Column] = []
    if rule.missing_handling == schema.DROP:
        conds.append(c.isNotNull())
    if rule.data_type == schema.NUMERIC:
        inside = [c.isNotNull()]
        if rule.outlier_min is not None:
            inside.append(c >= F.lit(rule.outlier_min))
        if rule.outlier_max is not None:
            inside.append(c <= F.lit(rule.outlier_max))
        in_range = reduce(lambda a, b: a & b, inside)
        if keep_imputable_nulls and rule.missing_handling == schema.IMPUTE:
            in_range = c.isNull() | in_range
        conds.append(in_range)
    if not conds:
        return None
    return F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False))


def dropped_columns(rules: list[Rule]) -> list[str]:
    return [r.feature for r in rules if r.data_type == schema.DROP_FEATURE]


def row_filter(rules: list[Rule], keep_imputable_nulls: bool = False) -> Column:
    checks = [c for c in (rule_check(r, keep_imputable_nulls) for r in rules) if c is not None]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def drop_features(df: DataFrame, rules: list[Rule]) -> DataFrame:
    return df.drop(*dropped_columns(rules))


def drop_missing_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows without a NULL in a column whose rule drops missing values."""
    only_drop = [Rule(r.feature, schema.CATEGORICAL, r.missing_handling) for r in rules
                 if r.data_type != schema.DROP_FEATURE and r.missing_handling == schema.DROP]
    return df.filter(row_filter(only_drop))


def range_filter(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows whose Numeric values are all non-NULL and inside their bounds (no clipping)."""
    numeric = [Rule(r.feature, r.data_type, schema.IMPUTE, r.outlier_min, r.outlier_max) for r in rules
               if r.data_type == schema.NUMERIC]
    return df.filter(row_filter(numeric))


def apply_policy(df: DataFrame, rules: list[Rule], keep_imputable_nulls: bool = False) -> DataFrame:
    """Surviving rows, Drop Feature columns removed, other columns in table order."""
    return drop_features(df.filter(row_filter(rules, keep_imputable_nulls)), rules)


def drop_attribution(df: DataFrame, rules: list[Rule], keep_imputable_nulls: bool = False) -> DataFrame:
    """Rows removed per ruled column; a removed row is charged to its first failing column."""
    firsts = [F.when(~check, F.lit(r.feature)) for r in rules
              if (check := rule_check(r, keep_imputable_nulls)) is not None]
    first_fail = F.coalesce(*firsts) if firsts else F.lit(None).cast("string")
    counts = (df.select(first_fail.alias("feature")).filter(F.col("feature").isNotNull())
              .groupBy("feature").agg(F.count(F.lit(1)).alias("dropped")))
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.feature), F.lit(i))])
    names = F.array(*[F.lit(r.feature) for r in rules])
    # Zero-fill: every ruled column appears, from a literal array of the rule names.
    all_rules = counts.sparkSession.range(1).select(F.explode(names).alias("feature"))
    return (all_rules.join(F.broadcast(counts), "feature", "left")
            .select("feature", F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"))
            .orderBy(order[F.col("feature")]))


def require_rows(df: DataFrame) -> DataFrame:
    """Raise ``EmptyResultError`` if ``df`` has no rows; return it unchanged."""
    if df.isEmpty():
        raise EmptyResultError("cleaning left no rows")
    return df


# --- default policy ---------------------------------------------------------------------------

def infer_policy(df: DataFrame, columns: list[str] | None = None,
                 drop_threshold_pct: float = schema.DEFAULT_DROP_THRESHOLD_PCT,
                 excluded_endings: tuple[str, ...] = schema.DEFAULT_EXCLUDED_ENDINGS) -> DataFrame:
    """Default rule per column from its type, observed range and share of missing values.

    One aggregate (row count, non-null count, min and max per column) feeds
    every rule. Booleans are Binary with bounds 0 and 1, numbers Numeric with
    their observed bounds, text Categorical without bounds; all Impute. A
    column with at least ``drop_threshold_pct`` percent missing values, or
    whose name ends in an excluded family ending, becomes Drop Feature.
    """
    fields = [f for f in df.schema.fields if f.name in (columns or [c for c in df.columns if c != "iid"])]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        aggs.append(F.count(f.name).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.NumericType):
            aggs += [F.min(F.col(f.name).cast("double")).alias(f"lo__{f.name}"),
                     F.max(F.col(f.name).cast("double")).alias(f"hi__{f.name}")]
    one = df.agg(*aggs)
    structs = []
    for pos, f in enumerate(fields, start=1):
        missing_pct = (F.col("_rows") - F.col(f"n__{f.name}")) * 100.0 / F.col("_rows")
        if isinstance(f.dataType, T.BooleanType):
            role, lo, hi = F.lit(schema.BINARY), F.lit(0.0), F.lit(1.0)
        elif isinstance(f.dataType, T.NumericType):
            role, lo, hi = F.lit(schema.NUMERIC), F.col(f"lo__{f.name}"), F.col(f"hi__{f.name}")
        else:
            role, lo, hi = F.lit(schema.CATEGORICAL), F.lit(None).cast("double"), F.lit(None).cast("double")
        by_name = any(f.name.endswith(e) for e in excluded_endings)
        dropped = (missing_pct >= drop_threshold_pct) | F.lit(by_name)
        structs.append(F.struct(
            F.lit(f.name).alias("feature"),
            F.when(dropped, F.lit(schema.DROP_FEATURE)).otherwise(role).alias("data_type"),
            F.lit(schema.IMPUTE).alias("missing_handling"),
            lo.cast("double").alias("outlier_min"), hi.cast("double").alias("outlier_max"),
            F.lit(pos).alias("position"), missing_pct.alias("missing_pct"),
            (missing_pct >= drop_threshold_pct).alias("by_missing"), F.lit(by_name).alias("by_name")))
    return one.select(F.inline(F.array(*structs)))


def rules_from_policy_rows(policy: DataFrame) -> list[Rule]:
    """Collect a policy table already restricted to one table's columns (bounded by its width)."""
    rows = policy.orderBy("position").collect() if "position" in policy.columns else policy.collect()
    return [Rule(r["feature"], r["data_type"], r["missing_handling"], _bound(r["outlier_min"]),
                 _bound(r["outlier_max"])) for r in rows]


def column_roles(df: DataFrame, rules: list[Rule], response: str, key: str = "iid") -> list[tuple[str, str, int]]:
    """``(column, role, position)`` for every column except the key; the response is 'label'."""
    by_name = {r.feature: r.data_type for r in rules}
    out = []
    pos = 0
    for f in df.schema.fields:
        if f.name == key:
            continue
        pos += 1
        if f.name == response:
            role = "label"
        elif f.name in by_name:
            role = by_name[f.name]
        elif isinstance(f.dataType, T.BooleanType):
            role = schema.BINARY
        elif isinstance(f.dataType, T.StringType):
            role = schema.CATEGORICAL
        else:
            role = schema.NUMERIC
        out.append((f.name, role, pos))
    return out
