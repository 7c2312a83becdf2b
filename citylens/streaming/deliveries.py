"""Streams of city file deliveries.

A landing folder receives one Parquet file per delivery (rows of the raw line table:
file_path, line_no, line, written_at, landed_at).  The file source picks up new files in
modification-time order and remembers them in the query checkpoint.

Per-batch work runs in ``foreachBatch``; every write it does is keyed by the batch id
and overwrites that key, so a batch replayed after a failure rewrites the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citylens.sources.city_lines import CITY_LINES_SCHEMA


#: File streams take every new file, however old its timestamp is beside the newest one seen.
ANY_AGE = {"maxFileAge": "36500d"}


def delivery_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CITY_LINES_SCHEMA).format("parquet").options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def start(stream: DataFrame, handler, checkpoint: str, *, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``handler(batch_df, batch_id)`` over ``stream`` from ``checkpoint``.

    With ``available_now`` the query processes everything that has landed and stops
    (incremental batch runs); otherwise it keeps running on a processing-time trigger.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows to ``folder/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """All batch outputs under ``folder`` (the ``batch_id`` column included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)
