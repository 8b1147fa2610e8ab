"""Ingest and publishing jobs: raw scorecards to the typed interaction table.

Each job takes ``(spark, data_dir)``. Jobs that write first validate the raw
rows with one narrow aggregate, so unrepairable input fails the job before any
output (table, snapshot) is replaced.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duet import schema
from duet.functions import numbers
from duet.operators.ordering import in_position_order, sorted_with_position
from duet.plans import reference_sql as rsql
from duet.plans.common import typed_interactions as _typed
from duet.sources import catalog, files, ingest, tables
from duet.session import materialize, shared_path

INTERACTIONS_TABLE = "INTERACTIONS"
EXTRACT_SQL_PATH = str(Path(__file__).with_name("sql") / "analysis_extract.sql")
EXTRACT_SOURCE_VIEW = "TYPED_INTERACTIONS"


def _extract_order():
    return [F.col("iid").asc_nulls_last(), F.col("pid").asc_nulls_last()]


def publish_interactions(spark: SparkSession, data_dir: str) -> None:
    """Validate, type and publish the interaction table (upper-case names)."""
    catalog.publish_table(_typed(spark, data_dir, validate=True), INTERACTIONS_TABLE)


def typed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest: repair, cast and rename raw scorecards; publish; read back in extract order."""
    publish_interactions(spark, data_dir)
    return catalog.scan_table(spark, INTERACTIONS_TABLE).orderBy(*_extract_order())


TYPED_INTERACTIONS_SQL = rsql.TYPED_SELECT_SQL + " ORDER BY iid, pid NULLS LAST"


def publish_interaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace catalog table INTERACTIONS with the typed rows and read it back as stored."""
    publish_interactions(spark, data_dir)
    return spark.table(INTERACTIONS_TABLE)


PUBLISH_INTERACTION_TABLE_SQL = (f"WITH typed AS ({rsql.TYPED_SELECT_SQL}) SELECT "
                                 + ", ".join(f"{c} AS {c.upper()}" for c in schema.TYPED_COLUMNS) + " FROM typed")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish INTERACTIONS, then read it whole by its bare name (lower-case columns)."""
    publish_interactions(spark, data_dir)
    return catalog.scan_table(spark, INTERACTIONS_TABLE)


TABLE_SCAN_SQL = rsql.TYPED_SELECT_SQL


def drop_interaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish INTERACTIONS, then drop it twice: the second call finds nothing."""
    publish_interactions(spark, data_dir)
    calls = []
    for call in (1, 2):
        existed = catalog.drop_table(spark, INTERACTIONS_TABLE)
        calls.append((call, existed, catalog.table_exists(spark, INTERACTIONS_TABLE)))
    return spark.createDataFrame(calls, "call int, existed boolean, exists_after boolean")


def interaction_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed rows as a Parquet snapshot, replacing an earlier one; reload it."""
    path = shared_path(spark, "snapshots", "interactions")
    files.write_snapshot(_typed(spark, data_dir, validate=True), path)
    return files.read_snapshot(spark, path)


INTERACTION_SNAPSHOT_SQL = rsql.TYPED_SELECT_SQL


def interactions_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed rows as CSV with a header and read them back with the typed schema."""
    typed = _typed(spark, data_dir, validate=True)
    path = shared_path(spark, "exports", "interactions_csv")
    files.write_csv(typed, path)
    return files.read_csv(spark, path, files.schema_of(typed))


INTERACTIONS_CSV_ROUNDTRIP_SQL = rsql.TYPED_SELECT_SQL


def ordered_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis extract sorted by rater, then partner (NULL last), with 1-based positions.

    Positioned rows already lie in order, so they are written as they are.
    """
    positioned = sorted_with_position(_typed(spark, data_dir, validate=True), ["iid", "pid"])
    path = shared_path(spark, "extracts", "ordered")
    positioned.write.mode("overwrite").parquet(path)
    return in_position_order(spark.read.parquet(path))


def sql_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored extract query over the typed table; lower-case names, typed casts."""
    _typed(spark, data_dir, validate=True).createOrReplaceTempView(EXTRACT_SOURCE_VIEW)
    return catalog.run_query_file(spark, EXTRACT_SQL_PATH, casts=schema.TYPED_TYPES)


SQL_EXTRACT_SQL = TYPED_INTERACTIONS_SQL


def setup_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-off setup: typed, renamed, ordered extract saved as CSV and Parquet snapshots.

    Validation runs before anything is written, so a bad formatted number fails
    the job and leaves the previous snapshots in place.
    """
    ordered = materialize(_typed(spark, data_dir, validate=True).orderBy(*_extract_order()))
    csv_path = shared_path(spark, "setup", "interactions_csv")
    parquet_path = shared_path(spark, "setup", "interactions_parquet")
    files.write_csv(ordered, csv_path)
    files.write_snapshot(ordered, parquet_path)
    return files.read_snapshot(spark, parquet_path)


SETUP_SNAPSHOT_JOB_SQL = rsql.TYPED_SELECT_SQL


def ingest_csv_export(spark: SparkSession, path: str, raw_schema: T.StructType,
                      encoding: str = "ISO-8859-1", null_tokens: tuple[str, ...] = ("", "NA")) -> DataFrame:
    """Ingest a raw CSV export: Latin-1 text, NULL tokens, repair, publish, read back."""
    raw = files.read_csv_export(spark, path, raw_schema, encoding=encoding, null_tokens=null_tokens)
    ingest.validate_scorecards(raw)
    catalog.publish_table(ingest.type_scorecards(raw), INTERACTIONS_TABLE)
    return catalog.scan_table(spark, INTERACTIONS_TABLE)


def raw_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest nullable type per raw column: all-whole doubles become bigint.

    One aggregate over the table (a null count per column and a whole-number
    test per double column), reshaped to one row per column.
    """
    raw = tables.read_scorecards(spark, data_dir)
    aggs = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        is_double = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        aggs.append(F.count_if(c.isNull()).alias(f"n__{field.name}"))
        if is_double:
            present = c.isNotNull() & ~F.isnan(c)
            whole = (c % 1 == 0) & (c >= float(-(2 ** 63))) & (c < float(2 ** 63))
            aggs.append(F.bool_and(F.when(present, whole)).alias(f"w__{field.name}"))
    one = raw.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    structs = []
    for field in raw.schema.fields:
        stored = field.dataType.simpleString()
        nulls = F.col(f"n__{field.name}")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            inferred = F.when(F.col(f"w__{field.name}") == F.lit(True), F.lit("bigint")).otherwise(F.lit(stored))
        else:
            inferred = F.lit(stored)
        structs.append(F.struct(F.lit(field.name).alias("column_name"), F.lit(stored).alias("stored_type"),
                                inferred.alias("inferred_type"), (nulls == F.col("_rows")).alias("all_null"),
                                nulls.cast("bigint").alias("null_count")))
    return one.select(F.inline(F.array(*structs)))


def strip_number_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the four formatted number columns into bigints; count unreadable values per row."""
    raw = tables.read_scorecards(spark, data_dir)
    cols = schema.FORMATTED_NUMBER_COLUMNS
    bad = sum((numbers.is_unrepairable(F.col(c)).cast("int") for c in cols), F.lit(0))
    return raw.select("iid", "pid", *[numbers.repaired_integer(F.col(c)).alias(c) for c in cols],
                      bad.cast("int").alias("bad_values"))


STRIP_NUMBER_FORMAT_SQL = (
    "SELECT iid, pid, "
    + ", ".join(f"TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(replace({c}, ',', ''), '\\.00$', ''), "
                f"'[+-]?[0-9]+') THEN regexp_replace(replace({c}, ',', ''), '\\.00$', '') END AS BIGINT) AS {c}"
                for c in schema.FORMATTED_NUMBER_COLUMNS)
    + ", CAST(" + " + ".join(
        f"CASE WHEN {c} IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(replace({c}, ',', ''), "
        f"'\\.00$', ''), '[+-]?[0-9]+') THEN regexp_replace(replace({c}, ',', ''), '\\.00$', '') END AS BIGINT) "
        f"IS NULL THEN 1 ELSE 0 END" for c in schema.FORMATTED_NUMBER_COLUMNS)
    + " AS INTEGER) AS bad_values FROM speed_dates"
)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient read of the formatted columns as doubles: plain decimals only, else NULL."""
    raw = tables.read_scorecards(spark, data_dir)
    return raw.select("iid", *[numbers.plain_decimal(F.col(c)).alias(c) for c in schema.FORMATTED_NUMBER_COLUMNS])


COERCE_NUMERIC_SQL = (
    "SELECT iid, "
    + ", ".join(f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) END AS {c}"
                for c in schema.FORMATTED_NUMBER_COLUMNS)
    + " FROM speed_dates"
)


def rename_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stem-by-suffix survey names present in the raw table."""
    present = set(tables.read_scorecards(spark, data_dir).columns)
    rows = []
    for stem in schema.ATTRIBUTE_STEMS:
        for suffix, family in schema.PERSPECTIVE_SUFFIXES.items():
            raw = f"{stem}{suffix}"
            if raw in present:
                rows.append((raw, schema.grid_new_name(stem, suffix), stem, family))
    return spark.createDataFrame(rows, "raw_name string, new_name string, stem string, family string")


def project_columns(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("iid", "pid", "wave", "decision"),
                    drop: tuple[str, ...] = ()) -> DataFrame:
    """Keep named raw columns as stored (a missing kept name is an error), drop others."""
    raw = tables.read_scorecards(spark, data_dir)
    missing = [c for c in keep if c not in raw.columns]
    if missing:
        raise KeyError(f"columns not in the table: {missing}")
    return raw.select(*keep).drop(*[c for c in drop if c in keep])


PROJECT_COLUMNS_SQL = "SELECT iid, pid, wave, decision FROM speed_dates"

# Strict casts of the raw flags and codes.
RAW_CAST_MAP = {"gender": "boolean", "decision": "boolean", "match_flag": "boolean", "samerace": "boolean",
                "dec_o": "boolean", "goal": "smallint"}


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw flags and codes by a name -> type map; a lossy value fails the job."""
    raw = tables.read_scorecards(spark, data_dir)
    return raw.select("iid", "pid", *[numbers.strict_cast(F.col(c), t, c).alias(c) for c, t in RAW_CAST_MAP.items()])


CAST_COLUMNS_SQL = ("SELECT iid, pid, " + ", ".join(
    f"CAST({c} AS {'BOOLEAN' if t == 'boolean' else 'SMALLINT'}) AS {c}" for c, t in RAW_CAST_MAP.items())
    + " FROM speed_dates")

# Plain survey renames, including one entry for a column the table does not have.
PLAIN_SURVEY_RENAMES = {"exphappy": "expect_happy", "expnum": "expect_matches", "match_es": "estimated_matches",
                        "satis_2": "satisfaction", "date_frequency": "date_frequency", "go_out": "go_out",
                        "tuition_fee": "tuition_fee_usd"}


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the plain survey columns by a fixed map, ignoring names the table lacks."""
    raw = tables.read_scorecards(spark, data_dir)
    present = {k: v for k, v in PLAIN_SURVEY_RENAMES.items() if k in raw.columns}
    renamed = raw.withColumnsRenamed(present)
    return renamed.select("iid", *present.values())


RENAME_COLUMNS_SQL = ("SELECT iid, exphappy AS expect_happy, expnum AS expect_matches, "
                      "match_es AS estimated_matches, satis_2 AS satisfaction, date_frequency, go_out "
                      "FROM speed_dates")
