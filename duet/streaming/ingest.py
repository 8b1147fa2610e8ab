"""Streaming ingest of raw scorecards into the typed interaction table.

Scorecards arrive as Parquet files (late and re-sent ones included; there is
no lateness cutoff, so no watermark). Each micro-batch is repaired with the
same expressions as the batch ingest; rows that cannot be repaired go to a
quarantine table with their raw values and a reason.

Exactly-once: the checkpoint records which files each batch read, and every
batch writes its output into a folder partition named by its batch id with
dynamic partition overwrite. A batch replayed after a failure or restart
replaces its own partition instead of appending a second copy.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from duet.sources import ingest

BATCH_COLUMN = "_batch"


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the partition(s) of ``batch_id`` under ``path``, replacing a replayed batch."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, BATCH_COLUMN).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch_partition`` (batch column dropped)."""
    try:
        return spark.read.parquet(path).drop(BATCH_COLUMN).select(*[f.name for f in schema.fields])
    except Exception as exc:  # no batch has produced output yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def start_typed_ingest(spark: SparkSession, source: str, raw_schema: T.StructType, out_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream: ``<out_dir>/typed`` and ``<out_dir>/quarantine``."""
    typed_path = posixpath.join(out_dir, "typed")
    quarantine_path = posixpath.join(out_dir, "quarantine")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = ingest.type_good_scorecards(batch)
        write_batch_partition(good, typed_path, batch_id)
        write_batch_partition(bad.select(F.to_json(F.struct(*[F.col(c) for c in batch.columns])).alias("raw"),
                                         "reason"), quarantine_path, batch_id)

    reader = spark.readStream.schema(raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
