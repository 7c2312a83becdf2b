"""Complete jobs over a data folder holding the stored input tables.

Every function takes ``(spark, data_dir)``, reads ``city_lines``, ``region_lines``,
``sample_points`` or ``word_requests`` from ``data_dir`` and returns its result as a
DataFrame.  Jobs that publish files write them to a fresh folder under the session's
checkpoint root (see :func:`citylens.session.scratch_dir`) and return what they wrote,
read back.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylens.operators import (
    cluster, joins, lines, medoids, nearest, places, points, quality, ranking, redeliveries, repair, stats, words,
)
from citylens.operators.partitions import rebalance_report
from citylens.sources.city_table import CityTable, refresh_daily
from citylens.plans.outputs import read_delimited, write_delimited
from citylens.session import checkpoint_root, scratch_dir
from citylens.sources import filesystem
from citylens.sources.city_lines import CITY_RECORD_SCHEMA
from citylens.sources.regions import parse_region_records
from citylens.sources.tables import load_table
from citylens.sources.typed_store import code_digest, stored_cities, stored_data_lines

K_CLUSTERS = 5
FILE_ORDER = ["file_path", "line_no"]


def cities(spark: SparkSession, data_dir: str, raw_coordinates: bool = False) -> DataFrame:
    """City records of ``data_dir`` from the typed table (parsed once per input)."""
    return stored_cities(spark, data_dir, raw_coordinates=raw_coordinates)


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_region_records(load_table(spark, data_dir, "region_lines"))


# --- parsing -----------------------------------------------------------------------------

def parse_city_records_job(spark, data_dir):
    """Typed city records, one per data line of each file's latest delivery."""
    return cities(spark, data_dir)


def parse_region_records_job(spark, data_dir):
    """Typed region lookup records, one per lookup line."""
    return regions(spark, data_dir)


# --- cleaning and validity ---------------------------------------------------------------

def city_quality_counters(spark, data_dir):
    """nb_cities, nb_pop and total_pop over all city records."""
    return quality.quality_counters(cities(spark, data_dir))


def clean_cities_run(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, dict]:
    """The cleaning job in one pass over the input.

    Kept records are stored once as Parquet (``out/rows``) while the quality counters
    are collected from the same scan; the text output ``city,latitude,longitude<TAB>
    population`` (original coordinate texts) is derived from the stored rows, and the
    counters are saved beside it.  Returns the stored rows and the counters.
    """
    recs = cities(spark, data_dir, raw_coordinates=True)
    obs = Observation("quality_counters")
    observed = recs.observe(obs, *quality.quality_counter_columns())
    kept = quality.filter_valid(observed, "clean").select(
        "file_path", "line_no", "city", "latitude", "longitude", "population",
        "latitude_text", "longitude_text")
    kept.write.parquet(f"{out}/rows")
    counters = obs.get
    stored = spark.read.parquet(f"{out}/rows")
    key = F.concat_ws(",", F.coalesce("city", F.lit("")), "latitude_text", "longitude_text")
    stored.select(F.concat_ws("\t", key, F.col("population").cast("string")).alias("value")) \
          .write.text(f"{out}/text")
    spark.createDataFrame([counters], "nb_cities bigint, nb_pop bigint, total_pop bigint") \
         .coalesce(1).write.json(f"{out}/counters")
    return stored.drop("latitude_text", "longitude_text"), counters


def clean_cities(spark, data_dir):
    """The cleaning job: populated records with a longitude, written as text with counters."""
    kept, _ = clean_cities_run(spark, data_dir, scratch_dir(spark, "clean_cities"))
    return kept


def sorted_clean_rows(spark, data_dir) -> DataFrame:
    """Cleaned records with their position in the total order of the text key
    ``city,latitude,longitude`` (original field texts), then population, file and line."""
    recs = quality.filter_valid(cities(spark, data_dir, raw_coordinates=True), "clean")
    key = F.concat_ws(",", F.coalesce("city", F.lit("")), F.coalesce("latitude_text", F.lit("")),
                      F.coalesce("longitude_text", F.lit("")))
    keyed = recs.select(key.alias("_key"), "city", "latitude", "longitude", "population",
                        "file_path", "line_no")
    placed = ranking.with_global_position(
        keyed, [F.col("_key"), F.col("population"), F.col("file_path"), F.col("line_no")])
    return placed.select("pos", "city", "latitude", "longitude", "population")


def sorted_clean_cities(spark, data_dir):
    """Cleaned records with their 1-based position in the text-key order."""
    return sorted_clean_rows(spark, data_dir)


SORTED_CLEAN_SCHEMA = T.StructType([
    T.StructField("pos", T.LongType()), T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("population", T.LongType()),
])


def write_delimited_output(spark, data_dir):
    """Sorted cleaned cities as one tab-separated file with a header, read back."""
    out = scratch_dir(spark, "clean_cities_tsv")
    rows = sorted_clean_rows(spark, data_dir)
    write_delimited(rows, out, sep="\t", header=True, order_by=[F.col("pos")], single_file=True)
    return read_delimited(spark, out, SORTED_CLEAN_SCHEMA, sep="\t", header=True)


def valid_city_flags(spark, data_dir):
    """Per record, the validity verdict of every job preset."""
    return quality.valid_city_flags(cities(spark, data_dir))


def count_named_populated_cities(spark, data_dir):
    """Records with a city and a population other than -1."""
    return quality.count_named_populated(cities(spark, data_dir))


REASONS = ["blank", "short", "long", "bad_population", "bad_coordinate", "no_city", "ok"]


def validate_city_lines(spark, data_dir):
    """Reason per data line, in one pass.

    Lines are stored partitioned by a ``quarantined`` flag, so ``out/lines/quarantined=true``
    is the quarantine table of lines whose reason is not 'ok'; the per-reason counts are
    observed during the same write and saved to ``out/reasons``.
    """
    out = scratch_dir(spark, "validate_city_lines")
    checked = quality.validate_lines(stored_data_lines(spark, data_dir))
    obs = Observation("reasons")
    counted = checked.observe(obs, *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
    (counted.withColumn("quarantined", F.col("reason") != "ok")
            .write.partitionBy("quarantined").parquet(f"{out}/lines"))
    reasons = obs.get
    spark.createDataFrame([(r, int(reasons[r])) for r in REASONS], "reason string, lines bigint") \
         .coalesce(1).write.json(f"{out}/reasons")
    return spark.read.parquet(f"{out}/lines").select("file_path", "line_no", "reason", "line")


def repair_quarantined_lines(spark, data_dir):
    """Quarantined lines with the fields that could be recovered.

    Stored by ``repaired``: ``out/lines/repaired=true`` is a typed table of city records, the
    rest stays in quarantine with its text.
    """
    out = scratch_dir(spark, "repaired_lines")
    repaired = repair.repair_lines(quality.validate_lines(stored_data_lines(spark, data_dir)))
    repaired.write.partitionBy("repaired").parquet(f"{out}/lines")
    return spark.read.schema(repaired.schema).parquet(f"{out}/lines").select(*repaired.columns).drop("line")


def _city_table_versions(spark, data_dir) -> str:
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return f"{checkpoint_root(spark)}/citylens/tables/cities-{hashlib.sha1(where.encode()).hexdigest()[:20]}"


def city_table(spark, data_dir):
    """The table that ``convert_city_text_to_table`` last made from this data folder."""
    path = filesystem.published(_city_table_versions(spark, data_dir))
    if path is None:
        raise FileNotFoundError(f"no city table of {data_dir} yet; run convert_city_text_to_table")
    schema = T.StructType(CITY_RECORD_SCHEMA.fields + [T.StructField("country_part", T.StringType())])
    return spark.read.schema(schema).parquet(path)


def convert_city_text_to_table(spark, data_dir):
    """City records as a Parquet table partitioned by lower-cased country, read back.

    Each run replaces the table that ``city_table`` reads; readers of the earlier one finish
    undisturbed.
    """
    out = scratch_dir(spark, "city_table")
    recs = cities(spark, data_dir)
    part = F.coalesce(F.lower("country"), F.lit("__null__"))
    # REBALANCE clusters rows by partition value and lets AQE split a hot country's share
    # into several files instead of one task per country.
    (recs.withColumn("country_part", part).hint("rebalance", "country_part")
         .write.partitionBy("country_part").parquet(out))
    filesystem.publish(_city_table_versions(spark, data_dir), out)
    return city_table(spark, data_dir)


def refresh_city_table(spark, data_dir):
    """The typed table brought up to date by one run per day of deliveries: what each run took in."""
    table = CityTable(spark, scratch_dir(spark, "daily_city_table"))
    refresh_daily(table, load_table(spark, data_dir, "city_lines"))
    return table.log()


# --- line reports ------------------------------------------------------------------------

def duplicate_city_lines(spark, data_dir):
    """Data line texts occurring on two or more lines, with occurrence and file counts."""
    return lines.duplicate_lines(stored_data_lines(spark, data_dir))


def line_counts_per_file(spark, data_dir):
    """Per delivered file: deliveries, line counts, blank lines and landing times."""
    return lines.line_counts_per_file(load_table(spark, data_dir, "city_lines"))


def audit_redeliveries(spark, data_dir):
    """Per redelivery of a file: lines kept, changed, added and removed; each changed line is stored."""
    out = scratch_dir(spark, "redeliveries")
    lines_table = load_table(spark, data_dir, "city_lines")
    redeliveries.deliveries(lines_table).write.parquet(f"{out}/deliveries")
    delivered = spark.read.parquet(f"{out}/deliveries")
    redeliveries.changed_lines(lines_table, delivered).write.parquet(f"{out}/changes")
    return redeliveries.redelivery_counts(delivered, spark.read.parquet(f"{out}/changes"))


# --- statistics and histograms -----------------------------------------------------------

def population_summary_stats(spark, data_dir):
    """Max, min, 64-bit sum, count, mean and population variance over named, populated records."""
    return stats.population_summary_stats(cities(spark, data_dir))


def population_class_counts(spark, data_dir, step: float = 10.0):
    """Records per logarithmic class of base ``step``, labelled by the exclusive upper bound."""
    return stats.class_counts(cities(spark, data_dir), step)


def population_class_counts_fractional_step(spark, data_dir):
    """Records per logarithmic class of base 1.5 (labels truncated to integers)."""
    return stats.class_counts(cities(spark, data_dir), 1.5)


def population_class_stats(spark, data_dir, step: float = 10.0):
    """Per logarithmic class of base ``step``: count, integer average, max, min; written as TSV with a header."""
    out = scratch_dir(spark, "population_class_stats")
    hist = stats.class_stats(cities(spark, data_dir), step)
    write_delimited(hist, out, sep="\t", header=True, order_by=[F.col("class")], single_file=True)
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ["class", "count", "avg", "max", "min"]])
    return read_delimited(spark, out, schema, sep="\t", header=True)


def subdecade_histogram(spark, data_dir, bins: int = 10):
    """``bins`` bins per power of ten, labelled by lower bound, with count, min, max and average."""
    return stats.subdecade_histogram(cities(spark, data_dir), bins)


def decade_histogram(spark, data_dir):
    """One row per power of ten (and one for zero) with full statistics."""
    return stats.decade_histogram(cities(spark, data_dir))


def country_population_summary(spark, data_dir):
    """Per upper-cased country: records, populated records, total and max population, distinct names."""
    return stats.country_population_summary(cities(spark, data_dir))


def country_class_histogram(spark, data_dir):
    """Base-10 class counts per upper-cased country."""
    return stats.country_class_histogram(cities(spark, data_dir))


def approx_population_quantiles(spark, data_dir):
    """Approximate median, 90th and 99th percentile of population (rank error about 0.01%)."""
    return stats.approx_population_quantiles(cities(spark, data_dir))


def approx_distinct_cities_per_country(spark, data_dir):
    """HyperLogLog estimate of distinct city names per upper-cased country."""
    return stats.approx_distinct_cities_per_country(cities(spark, data_dir))


def rebalance_partitions(spark, data_dir, n: int = 4):
    """Round-robin rebalance into n partitions, reporting partitions before and after and rows."""
    return rebalance_report(cities(spark, data_dir), n)


def histograms_with_chosen_classes(spark, data_dir, steps: str = "0,2,2.5,1000", bins: str = "1,4,25"):
    """Population histograms for each class step and each number of classes per power of ten."""
    return stats.population_histograms(cities(spark, data_dir), [float(s) for s in steps.split(",")],
                                       [int(b) for b in bins.split(",")])


# --- ranking -----------------------------------------------------------------------------

def top_k_cities(spark, data_dir, k: int = 100):
    """The k most populous distinct (population, city) pairs, ranked, ties by name descending."""
    return ranking.top_k_cities(cities(spark, data_dir), k)


def top_k_per_country(spark, data_dir, k: int = 10):
    """The k most populous distinct (population, city) pairs per upper-cased country."""
    return ranking.top_k_per_country(cities(spark, data_dir), k)


# --- joins -------------------------------------------------------------------------------

def _write_pairs(df: DataFrame, out: str) -> None:
    df.select(F.concat_ws("\t", F.coalesce("region_name", F.lit("")),
                          F.coalesce("city", F.lit(""))).alias("value")).write.text(out)


def region_lookup_join(spark, data_dir):
    """Lookup join (city country upper-cased); (region_name, city) written as TSV."""
    joined = joins.lookup_join(cities(spark, data_dir), regions(spark, data_dir), "inner")
    out = scratch_dir(spark, "region_lookup_join")
    joined.write.parquet(out + "/rows")
    result = spark.read.parquet(out + "/rows")
    _write_pairs(result, out + "/text")
    return result


def fill_missing_regions(spark, data_dir):
    """City records that the lookup has no region for, with the region of the nearest named city.

    All records are written with their ``status``: found, filled or unknown.
    """
    out = scratch_dir(spark, "filled_regions")
    filled = nearest.fill_regions(cities(spark, data_dir), regions(spark, data_dir))
    filled.write.partitionBy("status").parquet(out)
    return spark.read.schema(filled.schema).parquet(out).where(F.col("status") != "found").drop("status")


def region_lookup_left_join(spark, data_dir):
    """Region name for every city record (NULL when no lookup key matches)."""
    return joins.lookup_join(cities(spark, data_dir), regions(spark, data_dir), "left")


def sorted_region_join(spark, data_dir):
    """Region name per city, both countries upper-cased; (region_name, city) written as TSV."""
    joined = joins.sorted_join(cities(spark, data_dir), regions(spark, data_dir))
    out = scratch_dir(spark, "sorted_region_join")
    joined.write.parquet(out + "/rows")
    result = spark.read.parquet(out + "/rows")
    _write_pairs(result, out + "/text")
    return result


def enrich_cities_with_regions(spark, data_dir):
    """Many-to-many enrichment written to a folder; the row count is reported alongside."""
    joined = joins.enrich_join(cities(spark, data_dir), regions(spark, data_dir))
    out = scratch_dir(spark, "enriched_cities")
    obs = Observation("cities_with_region")
    joined.observe(obs, F.count(F.lit(1)).alias("cities_with_region")).write.parquet(out + "/rows")
    spark.createDataFrame([obs.get], "cities_with_region bigint").coalesce(1).write.json(out + "/count")
    return spark.read.parquet(out + "/rows")


def normalize_join_keys(spark, data_dir):
    """Upper-cased (country, region) key of every city record and region line."""
    return joins.normalize_join_keys(cities(spark, data_dir), regions(spark, data_dir))


def unmatched_city_keys(spark, data_dir):
    """City keys missing from the region lookup, with their record counts."""
    return joins.unmatched_city_keys(cities(spark, data_dir), regions(spark, data_dir))


def unused_region_keys(spark, data_dir):
    """Region lookup keys that no city uses, with the chosen name and line count."""
    return joins.unused_region_keys(cities(spark, data_dir), regions(spark, data_dir))


def duplicate_region_keys(spark, data_dir):
    """Lookup keys given by several lines: line count, distinct names, chosen name."""
    return joins.duplicate_region_keys(regions(spark, data_dir))


def regional_population_report(spark, data_dir):
    """Per matched region key: records, populated records, total and max population."""
    return joins.regional_population_report(cities(spark, data_dir), regions(spark, data_dir))


def region_top_city(spark, data_dir):
    """Most populous named city of each matched region key."""
    return joins.region_top_city(cities(spark, data_dir), regions(spark, data_dir))


def build_place_table(spark, data_dir):
    """One row per place with its region name, largest population and coordinates, stored as a table."""
    out = scratch_dir(spark, "places")
    places.merge_places(cities(spark, data_dir), regions(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


# --- points and words --------------------------------------------------------------------

def disc_counts(spark, data_dir):
    """Points strictly inside the unit disc and all others."""
    return points.disc_counts(load_table(spark, data_dir, "sample_points"))


def pi_estimate(spark, data_dir):
    """Points, points inside or on the unit circle, and 4 * inside / total."""
    return points.pi_estimate(load_table(spark, data_dir, "sample_points"))


def disc_counts_per_split(spark, data_dir):
    """Per generator split: points, inside, on the circle, and the split's pi estimate."""
    return points.disc_counts_per_split(load_table(spark, data_dir, "sample_points"))


def random_points(spark, data_dir):
    """The random points that each row of ``point_runs`` asks for.

    Written beside them: the rejected runs, and per run the disc counts with its estimate of pi.
    """
    out = scratch_dir(spark, "random_points")
    runs = load_table(spark, data_dir, "point_runs")
    points.points_of_runs(runs).write.parquet(f"{out}/points")
    points.is_drawable(runs).where("NOT accepted").drop("accepted").write.json(f"{out}/rejected")
    drawn = spark.read.parquet(f"{out}/points")
    points.disc_report(drawn).write.json(f"{out}/report")
    return drawn


def random_words(spark, data_dir, seed: int = words.DEFAULT_SEED):
    """One word per request, written as text one per line, read back as rows."""
    out = scratch_dir(spark, "random_words")
    result = words.random_words(load_table(spark, data_dir, "word_requests"), seed)
    result.write.parquet(out + "/rows")
    rows = spark.read.parquet(out + "/rows")
    rows.select(F.coalesce("word", F.lit("")).alias("value")).write.text(out + "/text")
    return rows


# --- clustering --------------------------------------------------------------------------

def _population(recs: DataFrame):
    return F.col("population").cast("double")


SUM_COLUMNS = "population,latitude,longitude"


def seed_pivots(spark, data_dir, k: int = K_CLUSTERS):
    """First k distinct population values in file order, numbered by ascending value."""
    recs = cities(spark, data_dir)
    seeds = cluster.seed_values(recs, _population(recs), FILE_ORDER, k)
    return cluster.pivots_frame(spark, seeds)


def assign_nearest_pivot(spark, data_dir, k: int = K_CLUSTERS):
    """Each populated record with the nearest seed pivot (ties to the smaller pivot)."""
    recs = cities(spark, data_dir).where(F.col("population").isNotNull())
    seeds = cluster.seed_values(recs, _population(recs), FILE_ORDER, k)
    return cluster.assign(recs, _population(recs), seeds).select(
        "file_path", "line_no", "population", "cluster")


def update_pivots(spark, data_dir, k: int = K_CLUSTERS):
    """One update round from the seeds: size, mean and new pivot per cluster."""
    recs = cities(spark, data_dir).where(F.col("population").isNotNull())
    seeds = cluster.seed_values(recs, _population(recs), FILE_ORDER, k)
    assigned = cluster.assign(recs.select(_population(recs).alias("x")), F.col("x"), seeds)
    return cluster.update_stats(assigned, "x").select("cluster", "size", "mean", "pivot")


def _models(spark: SparkSession) -> cluster.ModelStore:
    return cluster.ModelStore(f"{checkpoint_root(spark)}/citylens/models")


_MODEL_SOURCES = ("../operators/cluster.py", "../operators/medoids.py", "../plans/catalog.py")


def _fit_or_load(recs: DataFrame, x: Column, name: str, k: int, fit_fn, refit: bool) -> cluster.Fit:
    """A fresh fit published for later jobs, or (unless ``refit``) the model published for the
    same records, whatever their order and however often they were delivered."""
    identity = f"{cluster.records_digest(recs, x, FILE_ORDER)}|{code_digest(_MODEL_SOURCES)}|k={k}"
    store = _models(recs.sparkSession)
    found = None if refit else store.load(name, identity)
    if found is None:
        found = fit_fn()
        store.publish(name, identity, found)
    return found


def fit_population(spark, data_dir, k: int = K_CLUSTERS, log_dir: str | None = None,
                   stop_after: int | None = None) -> cluster.Fit:
    recs = cities(spark, data_dir)
    log = cluster.PivotLog(spark, log_dir or scratch_dir(spark, "kmeans_1d_rounds"))
    return cluster.fit(recs, _population(recs), k, FILE_ORDER, tol=0.0, max_rounds=100,
                       log=log, stop_after=stop_after)


def population_model(spark, data_dir, k: int = K_CLUSTERS, refit: bool = False) -> cluster.Fit:
    """Fit (or, unless ``refit``, load the published) one-dimensional population model."""
    def fit_fn():
        return fit_population(spark, data_dir, k)

    recs = cities(spark, data_dir)
    return _fit_or_load(recs, _population(recs), "kmeans_1d", k, fit_fn, refit)


def kmeans_1d_fit(spark, data_dir, k: int = K_CLUSTERS):
    """Medoid clustering of population to convergence; pivots of every round are saved and
    the final model is published for the labelling jobs."""
    return cluster.fit_frame(spark, population_model(spark, data_dir, k, refit=True))


def kmeans_1d_labels(spark, data_dir, k: int = K_CLUSTERS):
    """Records with a population and their final cluster, also written as text lines."""
    result = population_model(spark, data_dir, k)
    recs = cities(spark, data_dir)
    labelled = cluster.label(recs, _population(recs), result.pivots, keep_missing=False).select(
        "file_path", "line_no", "population", "cluster")
    out = scratch_dir(spark, "kmeans_1d_labels")
    labelled.write.parquet(out + "/rows")
    rows = spark.read.parquet(out + "/rows")
    rows.select(F.concat_ws("\t", "file_path", F.col("line_no").cast("string"),
                            F.col("population").cast("string"), F.col("cluster").cast("string"))
                .alias("value")).write.text(out + "/text")
    return rows


def cluster_profiles(spark, data_dir, k: int = K_CLUSTERS):
    """Pivot, size, population range and mean of each cluster of the published model."""
    result = population_model(spark, data_dir, k)
    recs = cities(spark, data_dir)
    labelled = cluster.label(recs, _population(recs), result.pivots, keep_missing=False)
    return cluster.cluster_profiles(labelled, result.pivots)


def fit_sum(spark, data_dir, k: int = K_CLUSTERS, columns: str = SUM_COLUMNS,
            refit: bool = False, tie: float = 0.0) -> cluster.Fit:
    """Fit (or, unless ``refit``, load the published) summed-value model."""
    recs, x = cities(spark, data_dir), cluster.sum_value(columns.split(","))

    def fit_fn():
        return cluster.fit(recs, x, k, FILE_ORDER, tol=0.1, max_rounds=100, tie=tie)

    return _fit_or_load(recs, x, f"kmeans_sum-{columns.replace(',', '-')}-{tie}", k, fit_fn, refit)


def kmeans_sum_fit(spark, data_dir, k: int = K_CLUSTERS, columns: str = SUM_COLUMNS):
    """Medoid clustering of the sum of the given columns, tolerance 0.1."""
    return cluster.fit_frame(spark, fit_sum(spark, data_dir, k, columns, refit=True))


def kmeans_sum_labels(spark, data_dir, k: int = K_CLUSTERS, columns: str = SUM_COLUMNS):
    """Every record with its summed value and cluster (NULL when a column is missing)."""
    result = fit_sum(spark, data_dir, k, columns)
    recs = cities(spark, data_dir)
    return (cluster.label(recs.withColumn("x", cluster.sum_value(columns.split(","))), F.col("x"), result.pivots,
                          keep_missing=True)
                   .select("file_path", "line_no", "x", "cluster"))


def _pivot_of(pivots: list[float]) -> Column:
    return F.get(F.array(*[F.lit(float(p)) for p in sorted(pivots)]), F.col("cluster"))


def kmeans_model_reuse(spark, data_dir, k: int = K_CLUSTERS):
    """Populated records with cluster and pivot of the model published for the same records.

    A model is fitted and published only where none fits: a changed, new or missing record asks
    for a new one; another order or delivery of the same records does not.
    """
    result = population_model(spark, data_dir, k)
    recs = cities(spark, data_dir)
    return cluster.label(recs, _population(recs), result.pivots, keep_missing=False).select(
        *FILE_ORDER, "population", "cluster", _pivot_of(result.pivots).alias("pivot"))


#: Runs of ``cluster_chosen_columns`` unless the caller names others: columns and clusters.
CHOSEN_COLUMNS = "latitude:4 latitude,longitude:8 population,longitude:3"


def cluster_chosen_columns(spark, data_dir, runs: str = CHOSEN_COLUMNS, tie: float = 1e-6):
    """Every record labelled by clustering runs on the sums of the columns named in ``runs``.

    ``runs`` lists ``column,column:k`` with spaces between.  The rounds that each run took, and
    whether it converged, are written beside the records.
    """
    out = scratch_dir(spark, "cluster_chosen_columns")
    for run in runs.split():
        columns, k = run.split(":")
        result = fit_sum(spark, data_dir, int(k), columns, tie=tie)
        cluster.fit_frame(spark, result).withColumn("run", F.lit(columns)).write.mode("append").json(f"{out}/fits")
        recs = cities(spark, data_dir).withColumn("x", cluster.sum_value(columns.split(",")))
        (cluster.label(recs, F.col("x"), result.pivots, keep_missing=True, tie=tie)
         .select(F.lit(columns).alias("run"), *FILE_ORDER, "x", "cluster", _pivot_of(result.pivots).alias("pivot"))
         .write.mode("append").parquet(f"{out}/rows"))
    return spark.read.parquet(f"{out}/rows")


POSITION = ["latitude", "longitude"]


def positioned_cities(spark, data_dir) -> DataFrame:
    """City records with a latitude and a longitude on the globe."""
    return cities(spark, data_dir).where("latitude between -90 and 90 and longitude between -180 and 180")


def cluster_cities_by_location(spark, data_dir, k: int = 8, tie: float = 1e-6):
    """The centres of ``k`` areas found by distance on the map, with their numbers of records.

    Every record is written with its cluster beside the centres.
    """
    out = scratch_dir(spark, "city_areas")
    recs = positioned_cities(spark, data_dir)
    found = medoids.fit_positions(recs, POSITION, k, FILE_ORDER, tie=tie)
    if len(found.centres):
        medoids.with_nearest(recs, POSITION, found.centres, tie).write.parquet(f"{out}/records")
    rows = [(i, *map(float, c), int(n), found.rounds, found.converged)
            for i, (c, n) in enumerate(zip(found.centres, found.sizes))]
    return spark.createDataFrame(
        rows, "cluster int, latitude double, longitude double, size bigint, rounds int, converged boolean")
