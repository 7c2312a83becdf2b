"""Streaming jobs over points, folder trees and word requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from citylens.operators.words import DEFAULT_SEED, random_word
from citylens.sources.text_files import number_stored, relative_to, with_scan_position
from citylens.streaming.deliveries import ANY_AGE, read_batches, start, write_batch

POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()), T.StructField("split", T.IntegerType()),
    T.StructField("seq", T.IntegerType()), T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("n_syllables", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])


def disc_counts(spark: SparkSession, landing: str, out: str, checkpoint: str, *,
                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running total and inside counts in Spark's checkpointed state store.

    The aggregate runs in complete mode; each batch writes the current one-row result.
    """
    reader = spark.readStream.schema(POINTS_SCHEMA).format("parquet").options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    r2 = F.col("x") * F.col("x") + F.col("y") * F.col("y")
    counts = reader.load(landing).agg(F.count(F.lit(1)).alias("total"),
                                      F.count_if(r2 <= 1).alias("inside"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(handle)
                    .option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_pi(spark: SparkSession, out: str) -> DataFrame:
    c = spark.read.parquet(out)
    return c.select("total", "inside",
                    F.try_divide(F.col("inside") * F.lit(4.0), F.col("total")).alias("pi"))


def _many_small_files(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` for streams of very many small files."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        core = key.startswith("spark.") and not key.startswith("spark.sql.")  # all sessions share these
        if not core and own.conf.get(key, None) != value:
            own.conf.set(key, value)
    # Looking up a batch's files one by one takes less time than a Spark job for it.
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
    # Each compaction of the source's log writes the names of all files seen so far.
    own.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "100")
    return own


def ingest_tree_files(spark: SparkSession, root: str, out: str, checkpoint: str, *,
                      folder: str = "inbox", max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Append the lines of every file that appears under ``root/folder``, once per file.

    Names starting with '.' or '_' are skipped by the file source.  A batch stores its lines with
    their scan position in one pass; :func:`read_tree_lines` makes line numbers of it for all
    batches at once, exactly as the batch reader does.
    """
    reader = (_many_small_files(spark).readStream.format("text").option("lineSep", "\n")
                   .option("recursiveFileLookup", "true").options(**ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scanned = with_scan_position(reader.load(f"{root.rstrip('/')}/{folder}"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(relative_to(F.col("_path"), root).alias("_path"), "_block", "value",
                                 F.monotonically_increasing_id().alias("_rid")), out, batch_id)

    return start(scanned, handle, checkpoint, available_now=available_now)


def read_tree_lines(spark: SparkSession, out: str) -> DataFrame:
    return number_stored(read_batches(spark, out)).select(F.col("_path").alias("path"), "line_no", "line")


def random_words(spark: SparkSession, landing: str, out: str, checkpoint: str, *,
                 seed: int = DEFAULT_SEED, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Answer each request_id once, whenever its retries arrive.

    Deduplication keeps one key per request in the checkpointed state store (use the
    RocksDB provider for large key counts); the file sink appends exactly once.
    """
    reader = spark.readStream.schema(REQUESTS_SCHEMA).format("parquet").options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    once = reader.load(landing).dropDuplicates(["request_id"])
    answered = once.select("request_id", "n_syllables",
                           random_word(F.col("n_syllables"), F.col("request_id"), seed).alias("word"))
    writer = (answered.writeStream.format("parquet").option("path", out)
                      .option("checkpointLocation", checkpoint).outputMode("append"))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_words(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
