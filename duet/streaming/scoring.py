"""Score participant rows arriving as a stream with a kept model.

The model is fitted once beforehand and not updated; scoring is one stateless
projection, so the stream writes straight to a Parquet file sink, whose
commit log together with the checkpoint gives exactly-once output across
stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from duet.operators.linear import LinearModel


def start_scoring(spark: SparkSession, model: LinearModel, source: str, input_schema: T.StructType, out_dir: str,
                  checkpoint_dir: str, key: str = "iid", max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(input_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scored = model.predict(reader.parquet(source), [key])
    writer = (scored.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
