"""Streaming versions of the city jobs.

* :func:`ingest_city_files`, :func:`clean_cities`, :func:`region_enrichment` – append parsed,
  cleaned or enriched records.
* :func:`quality_counters`, :func:`population_class_stats`, :func:`top_k_cities` –
  keep per-file partial aggregates of each file's latest delivery (counters; count,
  sum, max and min per class; the file's top k pairs), so a redelivered file replaces
  its earlier contribution; results merge the partials.

All outputs are append-only tables (``plans.snapshot``) whose readers take each file's latest
delivery, so a redelivered file replaces its earlier one everywhere.  They also take equal rows as
one, so a batch writes the copies of a line that it brings as they are.  Lines are parsed in the
stream's own plan, which is made once per job and reads only the fields that are needed.  With
``compact_every``, a job compacts its table after every so many batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citylens.functions import classes
from citylens.operators import joins, quality, ranking
from citylens.plans.snapshot import compact, merge_batch, read_snapshot
from citylens.operators.joins import ENRICHED_COLUMNS
from citylens.sources.city_lines import CITY_FIELDS, CITY_RECORD_COLUMNS, parse_fields
from citylens.streaming.deliveries import delivery_stream, start


def _start(spark: SparkSession, landing: str, table: str, columns: list[str],
           transform: Callable[[DataFrame], DataFrame], checkpoint: str, max_files_per_trigger: int | None,
           available_now: bool, compact_every: int | None) -> StreamingQuery:
    """Append ``transform`` of the landing city records to ``table``, and compact that after every so many batches.

    Records have their file_path, landed_at and line_no, and the ``columns`` that ``transform`` needs.
    """
    lines = delivery_stream(spark, landing, max_files_per_trigger)
    records = parse_fields(lines, keep=["landed_at"]).select("file_path", "landed_at", "line_no", *columns)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, batch, lambda rows: transform(rows.where("line_no > 1")))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, table)

    return start(records, handle_batch, checkpoint, available_now=available_now)


def ingest_city_files(spark: SparkSession, landing: str, table: str, checkpoint: str, *,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Append parsed city records of every landing delivery to ``table``."""
    return _start(spark, landing, table, CITY_FIELDS, lambda records: records, checkpoint, max_files_per_trigger,
                  available_now, compact_every)


def read_city_table(spark: SparkSession, table: str) -> DataFrame:
    return read_snapshot(spark, table).select(*CITY_RECORD_COLUMNS)


def clean_cities(spark: SparkSession, landing: str, out: str, checkpoint: str, *,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 compact_every: int | None = None) -> StreamingQuery:
    """Append the cleaning job's kept records of landing files to ``out/rows``."""
    valid = quality.condition("clean")

    def kept(records: DataFrame) -> DataFrame:
        return records.where(valid).select(*quality.CLEAN_COLUMNS, "landed_at")

    return _start(spark, landing, out + "/rows", ["city", "latitude", "longitude", "population"], kept, checkpoint,
                  max_files_per_trigger, available_now, compact_every)


def read_appended(spark: SparkSession, out: str) -> DataFrame:
    """The kept records of each file's latest delivery."""
    return read_snapshot(spark, out + "/rows").select(*quality.CLEAN_COLUMNS)


def region_enrichment(spark: SparkSession, landing: str, regions: DataFrame, out: str,
                      checkpoint: str, *,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Landing records enriched with every matching line of the static lookup.

    Enriched rows are appended to the table ``out/rows``, of which readers take each file's
    latest delivery.
    """
    return _start(spark, landing, out + "/rows", CITY_FIELDS, joins.enricher(regions, keep=["landed_at"]), checkpoint,
                  max_files_per_trigger, available_now, compact_every)


def read_enriched(spark: SparkSession, out: str) -> DataFrame:
    """The enriched records of each file's latest delivery."""
    return read_snapshot(spark, out + "/rows").select(*ENRICHED_COLUMNS)


def _per_file_state_job(spark, landing, out, checkpoint, columns, partial, max_files_per_trigger,
                        available_now, compact_every):
    """Running state as partial aggregates per file, for each file's latest delivery.

    Each batch appends ``partial`` per (file_path, landed_at) of its deliveries to the table
    ``out/state``; readers merge the partials of the latest deliveries.  ``partial`` counts copies of
    a line once: it drops them when only the columns that it needs are left.
    """
    return _start(spark, landing, out + "/state", columns, partial, checkpoint, max_files_per_trigger, available_now,
                  compact_every)


def quality_counters(spark: SparkSession, landing: str, out: str, checkpoint: str, *,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     compact_every: int | None = None) -> StreamingQuery:
    """Running nb_cities, nb_pop and total_pop (per-file partials; see :func:`read_counters`)."""
    counters = quality.quality_counter_columns()

    def partial(records):
        lines = records.select("file_path", "landed_at", "line_no", "city", "population").distinct()
        return lines.groupBy("file_path", "landed_at").agg(*counters)

    return _per_file_state_job(spark, landing, out, checkpoint, ["city", "population"], partial,
                               max_files_per_trigger, available_now, compact_every)


def read_counters(spark: SparkSession, out: str) -> DataFrame:
    return read_snapshot(spark, out + "/state").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("nb_cities", "nb_pop", "total_pop")])


def population_class_stats(spark: SparkSession, landing: str, out: str, checkpoint: str, *,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Running per-class count, 64-bit sum, max and min (base-10 classes), per file."""
    x = F.col("population")
    label = classes.class_upper_label(x, 10.0).alias("class")
    figures = [F.count(F.lit(1)).alias("count"), F.sum(x).alias("sum"), F.max(x).alias("max"), F.min(x).alias("min")]

    def partial(records):
        lines = records.where(x >= 1).select("file_path", "landed_at", "line_no", "population").distinct()
        return lines.groupBy("file_path", "landed_at", label).agg(*figures)

    return _per_file_state_job(spark, landing, out, checkpoint, ["population"], partial,
                               max_files_per_trigger, available_now, compact_every)


def read_class_stats(spark: SparkSession, out: str) -> DataFrame:
    st = read_snapshot(spark, out + "/state").groupBy("class").agg(
        F.sum("count").cast("bigint").alias("count"), F.sum("sum").cast("bigint").alias("sum"),
        F.max("max").alias("max"), F.min("min").alias("min"))
    return st.select("class", "count", F.expr("sum div count").alias("avg"),
                     "max", "min")


def top_k_cities(spark: SparkSession, landing: str, out: str, checkpoint: str, *, k: int = 100,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 compact_every: int | None = None) -> StreamingQuery:
    """Running top k distinct (population, city) pairs; the state keeps each file's top k
    (the global top k is always among them)."""
    order, valid = [F.col("population").desc(), F.col("city").desc()], quality.condition("ranking")

    def partial(records):
        pairs = records.where(valid).select("file_path", "landed_at", "population", "city")
        return ranking.top_k_per_group(pairs, ["file_path", "landed_at"], ["population", "city"], order, k) \
                      .drop("rank")

    return _per_file_state_job(spark, landing, out, checkpoint, ["city", "population", "longitude"], partial,
                               max_files_per_trigger, available_now, compact_every)


def read_top_k(spark: SparkSession, out: str, k: int = 100) -> DataFrame:
    pairs = read_snapshot(spark, out + "/state").select("population", "city").distinct()
    return ranking.top_k(pairs, k, [F.col("population").desc(), F.col("city").desc()],
                         ["city", "population"])


def read_state(spark: SparkSession, out: str) -> DataFrame:
    """The per-file partials of a running-aggregate job."""
    return read_snapshot(spark, out + "/state")
