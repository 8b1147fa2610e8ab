"""Streaming jobs over a data folder: ingest, roll-up and scoring as streams.

Each job streams its input to completion (``availableNow``) and returns the
resulting table. Output and checkpoint folders are keyed by the input files:
their paths, sizes and modification times. Running a job again over the same
files resumes from its checkpoint, so nothing is lost or written twice; once a
file was replaced, the job starts afresh, since a stream never reads a path again.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.operators import cleaning
from duet.plans.cleaning_jobs import stored_rules
from duet.plans.common import participants
from duet.plans.model_jobs import KEY, train_linear, training_data
from duet.session import lift_scan_limit, shared_path
from duet.sources import tables
from duet.streaming import ingest as stream_ingest
from duet.streaming import rollup as stream_rollup
from duet.streaming import scoring
from duet.sources.ingest import type_scorecards


def _fingerprint(*parts: str) -> str:
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def _repair_definition(raw_schema) -> str:
    """The typed projection's SQL text: a change in the repair starts a new stream output."""
    from duet.sources.ingest import _typed_sql
    from duet import schema
    names = {f.name for f in raw_schema.fields}
    return ";".join(_typed_sql(names, c) for c in schema.TYPED_COLUMNS)


def _stream_dirs(spark: SparkSession, job: str, source: str, definition: str = "") -> tuple[str, str]:
    """Output and checkpoint folders of one stream: keyed by its input and what it computes,
    so a rerun of the same stream resumes, and a changed model or repair starts afresh."""
    tag = _fingerprint(source, definition)
    base = shared_path(spark, "streams", job, tag)
    return posixpath.join(base, "out"), posixpath.join(base, "checkpoint")


def scorecard_source(data_dir: str) -> str:
    """The scorecards that the batch jobs read, as a pattern, which file streams ask for."""
    return posixpath.join(data_dir, "speed_dates.parquet*")


def file_versions(spark: SparkSession, source: str) -> str:
    """Path, size and modification time of every file of ``source``, without reading any content."""
    files = spark.read.format("binaryFile").load(source).select("path", "length", F.unix_micros("modificationTime").alias("changed"))
    versions = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "changed"))).first()
    return "|".join(map(str, versions))


def stream_typed_interactions(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
                              ) -> DataFrame:
    """Stream raw scorecards into the typed interaction table (unrepairable rows quarantined)."""
    raw_schema = tables.read_scorecards(spark, data_dir).schema
    source = scorecard_source(data_dir)
    out, ckpt = _stream_dirs(spark, "typed_interactions", source, f"{_repair_definition(raw_schema)}|{file_versions(spark, source)}")
    stream_ingest.start_typed_ingest(spark, source, raw_schema, out, ckpt, max_files_per_trigger).awaitTermination()
    typed_schema = type_scorecards(spark.createDataFrame([], raw_schema)).schema
    return stream_ingest.read_batches(spark, posixpath.join(out, "typed"), typed_schema)


def stream_entity_summary(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                          buckets: int = 64) -> DataFrame:
    """Keep the participant roll-up current as scorecards stream in."""
    raw_schema = tables.read_scorecards(spark, data_dir).schema
    source = scorecard_source(data_dir)
    out, ckpt = _stream_dirs(spark, "entity_summary", source, f"{_repair_definition(raw_schema)}|{buckets}|{file_versions(spark, source)}")
    lift_scan_limit(spark)  # every task writes a file for each bucket
    stream_rollup.start_entity_rollup(spark, source, raw_schema, out, ckpt, buckets,
                                      max_files_per_trigger).awaitTermination()
    return stream_rollup.read_summary(spark, out)


def stream_predict(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Score participant rows (Drop Feature columns removed) arriving as a stream with the kept model.

    The participant rows are first published once as a Parquet folder (the
    upstream job's snapshot); the stream then picks the files up.
    """
    td = training_data(spark, data_dir)
    model, _ = train_linear(td)
    entities = participants(spark, data_dir)
    rows = cleaning.drop_features(entities, stored_rules(spark, data_dir, entities))
    versions = [file_versions(spark, posixpath.join(data_dir, f"{t}.parquet")) for t in ("speed_dates", "dating_policy")]
    landing = shared_path(spark, "streams", "participant_rows", _fingerprint(data_dir, *versions))
    try:
        spark.read.text(posixpath.join(landing, "_SUCCESS")).schema
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # First run over these files: publish the rows that the stream will read.
        rows.repartition(KEY).write.mode("overwrite").parquet(landing)
    out, ckpt = _stream_dirs(spark, "predict", landing, model.to_json())
    scoring.start_scoring(spark, model, landing, rows.schema, out, ckpt, KEY,
                          max_files_per_trigger).awaitTermination()
    return spark.read.parquet(out)
