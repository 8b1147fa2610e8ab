"""Keep the participant roll-up current while scorecards arrive as a stream.

A participant's row depends on their own scorecards (first answers, in
partner order) and on the reverse scorecards their partners filed, which may
arrive in any batch, late or twice. So the stream keeps two append-only
stores, both written per batch id (replays replace, never duplicate):

* ``rows``: typed scorecards, partitioned by a hash bucket of the rater;
* ``received``: the decision and ratings each scorecard gives, partitioned by
  the bucket of the partner it rates.

After each batch, only the buckets it touched (its raters' and its partners'
buckets) are recomputed from the stores - partition pruning reads just those
folders - and overwritten in the summary table with dynamic partition
overwrite. Work per batch is proportional to the touched buckets, not to the
history, and the summary after all input equals the batch roll-up.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from duet import schema
from duet.operators import rollup
from duet.sources import ingest
from duet.streaming.ingest import BATCH_COLUMN, write_batch_partition

BUCKET = "_bucket"


def bucket_of(c, buckets: int):
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def start_entity_rollup(spark: SparkSession, source: str, raw_schema: T.StructType, out_dir: str,
                        checkpoint_dir: str, buckets: int = 64, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    rows_path = posixpath.join(out_dir, "rows")
    received_path = posixpath.join(out_dir, "received")
    summary_path = posixpath.join(out_dir, "summary")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read again for each store: its files take far less memory than its typed rows.
        typed = ingest.type_scorecards(batch).filter(F.col("iid").isNotNull())
        write_batch_partition(typed.withColumn(BUCKET, bucket_of(F.col("iid"), buckets)), rows_path,
                              batch_id, (BUCKET,))
        given = typed.filter(F.col("pid").isNotNull()).select(
            "iid", "pid", "decision", *schema.SCORECARD_COLUMNS)
        write_batch_partition(given.withColumn(BUCKET, bucket_of(F.col("pid"), buckets)), received_path,
                              batch_id, (BUCKET,))
        touched = [r[0] for r in typed.select(bucket_of(F.col("iid"), buckets).alias("b"))
                   .union(typed.filter(F.col("pid").isNotNull()).select(bucket_of(F.col("pid"), buckets)))
                   .distinct().collect()]
        if not touched:
            return
        own = spark.read.parquet(rows_path).filter(F.col(BUCKET).isin(touched)).drop(BATCH_COLUMN)
        partners = spark.read.parquet(received_path).filter(F.col(BUCKET).isin(touched)).drop(BATCH_COLUMN, BUCKET)
        summary = rollup.entity_summary_from(own.drop(BUCKET), partners)
        (summary.withColumn(BUCKET, bucket_of(F.col("iid"), buckets))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(summary_path))

    reader = spark.readStream.schema(raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(out_dir, "summary")).drop(BUCKET).select(*schema.ENTITY_COLUMNS)
