"""Cleaning jobs: infer the default policy, apply the stored policy, report on it.

The stored policy is the ``dating_policy`` table of the data folder; the
default policy is inferred from the participant table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet import schema
from duet.operators import cleaning
from duet.plans import reference_sql as rsql
from duet.plans.common import participants
from duet.session import materialize
from duet.sources import tables

RESPONSE = "match_rate"


def stored_rules(spark: SparkSession, data_dir: str, entities: DataFrame) -> list[cleaning.Rule]:
    return cleaning.load_rules(tables.read_policy(spark, data_dir), entities.columns)


def cleaned_participants(spark: SparkSession, data_dir: str, keep_imputable_nulls: bool = False) -> DataFrame:
    """Participants cleaned by the stored policy, checkpointed; fails when no row survives."""
    entities = participants(spark, data_dir)
    rules = stored_rules(spark, data_dir, entities)
    return cleaning.require_rows(materialize(cleaning.apply_policy(entities, rules, keep_imputable_nulls)))


def infer_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default cleaning rule of every participant column."""
    return cleaning.infer_policy(participants(spark, data_dir)).drop("by_missing", "by_name")


def flag_droppable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which participant columns the default policy drops, and why."""
    inferred = cleaning.infer_policy(participants(spark, data_dir))
    return inferred.select("feature", "missing_pct", "by_missing", "by_name",
                           (F.col("by_missing") | F.col("by_name")).alias("droppable"))


def drop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All participants, Drop Feature columns removed."""
    entities = participants(spark, data_dir)
    return cleaning.drop_features(entities, stored_rules(spark, data_dir, entities))


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants with no NULL in a column whose stored rule drops missing values."""
    entities = participants(spark, data_dir)
    return cleaning.drop_missing_rows(entities, stored_rules(spark, data_dir, entities))


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants whose Numeric values all lie inside the stored bounds."""
    entities = participants(spark, data_dir)
    return cleaning.range_filter(entities, stored_rules(spark, data_dir, entities))


def apply_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants cleaned by the stored policy (columns dropped, rows filtered)."""
    return cleaned_participants(spark, data_dir)


def drop_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by the stored policy, charged to the first failing column."""
    entities = participants(spark, data_dir)
    return cleaning.drop_attribution(entities, stored_rules(spark, data_dir, entities))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns before and after cleaning."""
    entities = materialize(participants(spark, data_dir))
    rules = stored_rules(spark, data_dir, entities)
    cleaned = cleaning.apply_policy(entities, rules)
    counts = entities.agg(F.count(F.lit(1)).alias("rows_before"),
                          F.count_if(cleaning.row_filter(rules)).alias("rows_after"))
    row = counts.first()
    if row["rows_after"] == 0:
        raise cleaning.EmptyResultError("cleaning left no rows")
    return counts.select("rows_before", F.lit(len(entities.columns)).alias("cols_before"), "rows_after",
                         F.lit(len(cleaned.columns)).alias("cols_after"),
                         (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"))


def training_set(spark: SparkSession, data_dir: str, response: str | None = None) -> DataFrame:
    """Roles of the cleaned table's columns: the response is the label, the rest by rule or type."""
    entities = participants(spark, data_dir)
    rules = stored_rules(spark, data_dir, entities)
    cleaned = cleaning.apply_policy(entities, rules)
    response = response or [c for c in cleaned.columns if c != "iid"][0]
    if response not in cleaned.columns:
        raise KeyError(f"response {response!r} is missing or dropped by the policy")
    roles = cleaning.column_roles(cleaned, rules, response)
    return spark.createDataFrame(roles, "column_name string, role string, position int")


def startup_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup: participant table cleaned by its own inferred default policy."""
    entities = materialize(participants(spark, data_dir))
    rules = cleaning.rules_from_policy_rows(cleaning.infer_policy(entities))
    return cleaning.require_rows(materialize(cleaning.apply_policy(entities, rules)))


# --- DuckDB statements -------------------------------------------------------------------------

_E = rsql.ENTITY_CTES_SQL
_RULED = [c for c in schema.ENTITY_COLUMNS if c != "iid"]
_LONG = " UNION ALL ".join(
    f"SELECT iid, {i} AS pos, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM entities"
    for i, c in enumerate(_RULED))
_FAIL = ("(p.data_type <> 'Drop Feature' AND p.missing_handling = 'Drop' AND l.value IS NULL) OR "
         "(p.data_type = 'Numeric' AND (l.value IS NULL OR l.value < coalesce(p.outlier_min, -1e308) "
         "OR l.value > coalesce(p.outlier_max, 1e308)))")
_FAILS = f"fails AS (SELECT l.iid, l.pos, l.feature FROM long l JOIN dating_policy p USING (feature) WHERE {_FAIL})"
_KEPT = ["iid", "match_rate", "age", "gender", "college_sat_score", "date_frequency", "go_out", "expect_happy",
         "expect_matches", "estimated_matches", "satisfaction"] + schema.family_columns("looking") \
    + schema.RECEIVED_COLUMNS

APPLY_POLICY_SQL = (f"WITH {_E}, long AS ({_LONG}), {_FAILS} SELECT {', '.join(_KEPT)} FROM entities "
                    "WHERE iid NOT IN (SELECT iid FROM fails)")

DROP_FEATURES_SQL = f"WITH {_E} SELECT {', '.join(_KEPT)} FROM entities"

DROP_MISSING_ROWS_SQL = (
    f"WITH {_E}, long AS ({_LONG}) SELECT * FROM entities WHERE iid NOT IN (SELECT l.iid FROM long l "
    "JOIN dating_policy p USING (feature) WHERE p.data_type <> 'Drop Feature' AND p.missing_handling = 'Drop' "
    "AND l.value IS NULL)")

RANGE_FILTER_SQL = (
    f"WITH {_E}, long AS ({_LONG}) SELECT * FROM entities WHERE iid NOT IN (SELECT l.iid FROM long l "
    "JOIN dating_policy p USING (feature) WHERE p.data_type = 'Numeric' AND (l.value IS NULL OR "
    "l.value < coalesce(p.outlier_min, -1e308) OR l.value > coalesce(p.outlier_max, 1e308)))")

DROP_ATTRIBUTION_SQL = (
    f"WITH {_E}, long AS ({_LONG}), {_FAILS}, first_fail AS (SELECT iid, arg_min(feature, pos) AS feature "
    "FROM fails GROUP BY iid), ruled AS (SELECT DISTINCT feature FROM long JOIN dating_policy USING (feature)) "
    "SELECT r.feature, count(f.iid) AS dropped FROM ruled r LEFT JOIN first_fail f USING (feature) GROUP BY r.feature")

CLEANING_SUMMARY_SQL = (
    f"WITH {_E}, long AS ({_LONG}), {_FAILS} SELECT count(*) AS rows_before, {len(schema.ENTITY_COLUMNS)} "
    "AS cols_before, count(*) FILTER (WHERE iid NOT IN (SELECT iid FROM fails)) AS rows_after, "
    f"{len(_KEPT)} AS cols_after, count(*) FILTER (WHERE iid IN (SELECT iid FROM fails)) AS rows_dropped "
    "FROM entities")
