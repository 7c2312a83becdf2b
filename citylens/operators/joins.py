"""City-to-region joins on the composite (country, region) key, and key reports.

Three join flavours differ in case folding and duplicate handling:

* lookup join   – city country upper-cased, lookup key as in the file; one name per
                  key (the smallest); inner or left.
* sorted join   – both countries upper-cased, region code case-sensitive; one name per
                  key.
* enrichment    – both parts upper-cased on both sides, rows with an all-blank key
                  dropped, every matching (city, region line) pair kept.

The region lookup is small and does not grow with the city files; Spark broadcasts it while
its measured size allows.  Otherwise it shuffles both sides by key, and adaptive execution splits
the cities of a crowded key over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.functions.keys import KEY_COLUMNS, key_part, with_region_key

def _pop() -> Column:
    return F.col("population")


def region_lookup(regions: DataFrame, *, upper_country: bool, upper_region: bool = False) -> DataFrame:
    """One row per region key: the smallest non-NULL name and the number of lines."""
    keyed = with_region_key(regions, upper_country=upper_country, upper_region=upper_region)
    return keyed.groupBy(*KEY_COLUMNS).agg(
        F.min("region_name").alias("region_name"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("region_name").alias("distinct_names"))


def _with_lookup(keyed: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Cities with the region name of their key, from a lookup with unique keys.

    The key is compared as one value.  Otherwise Spark would join the lookup in the tasks that
    aggregated it, and a crowded key is only split where both sides come straight from a shuffle.
    """
    key = F.struct(*KEY_COLUMNS).alias("_key")
    return keyed.withColumn("_key", key).join(lookup.select(key, "region_name"), "_key", how)


def lookup_join(cities: DataFrame, regions: DataFrame, how: str = "inner") -> DataFrame:
    """Region name per city: city country upper-cased, lookup key used as written."""
    keyed = with_region_key(cities, upper_country=True, upper_region=False)
    lookup = region_lookup(regions, upper_country=False).select(*KEY_COLUMNS, "region_name")
    joined = _with_lookup(keyed, lookup, how)
    return joined.select("file_path", "line_no", "region_name", "city")


def sorted_join(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Region name per city on (upper country, region as is), streaming the cities.

    The de-duplicated lookup has unique keys.  Spark broadcasts it when it is small, so a
    country with very many cities is never gathered in one task.
    """
    keyed = with_region_key(cities, upper_country=True, upper_region=False)
    lookup = region_lookup(regions, upper_country=True).select(*KEY_COLUMNS, "region_name")
    joined = _with_lookup(keyed, lookup, "inner")
    return joined.select("file_path", "line_no", "region_name", "city")


ENRICHED_COLUMNS = ["country_key", "region_key", "file_path", "line_no", "city", "accent_city",
                    "population", "latitude", "longitude", "region_file", "region_line_no",
                    "region_name"]


def enrich_join(cities: DataFrame, regions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every (city record, region line) pair on fully upper-cased keys; all-blank keys dropped.

    ``keep`` names extra city columns to carry through.
    """
    return enricher(regions, keep)(cities)


def enricher(regions: DataFrame, keep: list[str] | None = None) -> Callable[[DataFrame], DataFrame]:
    """:func:`enrich_join` as a function to call on many small inputs: lookup and columns are prepared once."""
    not_blank = (F.col("country_key") != "") | (F.col("region_key") != "")
    r = (with_region_key(regions, upper_country=True, upper_region=True).where(not_blank)
         .select(*KEY_COLUMNS, F.col("file_path").alias("region_file"),
                 F.col("line_no").alias("region_line_no"), "region_name"))

    keys = [key_part(F.col(name), True).alias(key) for name, key in zip(["country", "region"], KEY_COLUMNS)]

    def enrich(cities: DataFrame) -> DataFrame:
        c = cities.select("*", *keys).where(not_blank)
        return c.join(r, KEY_COLUMNS, "inner").select(*ENRICHED_COLUMNS, *(keep or []))

    return enrich


def _city_keys(cities: DataFrame) -> DataFrame:
    return with_region_key(cities, upper_country=True, upper_region=False)


def unmatched_city_keys(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """City keys (sorted-join form) with no lookup line, with their record counts.

    Cities are aggregated by key first, so only one row per key meets the lookup.
    """
    used = _city_keys(cities).groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("lines"))
    known = region_lookup(regions, upper_country=True).select(*KEY_COLUMNS)
    missing = used.join(known, KEY_COLUMNS, "left_anti")
    return missing.select(F.col("country_key").alias("country"),
                          F.col("region_key").alias("region"), "lines")


def unused_region_keys(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Lookup keys (sorted-join form) that no city record uses, with chosen name and lines."""
    lookup = region_lookup(regions, upper_country=True)
    used = _city_keys(cities).select(*KEY_COLUMNS).distinct()
    unused = lookup.join(used, KEY_COLUMNS, "left_anti")
    return unused.select(F.col("country_key").alias("country"), F.col("region_key").alias("region"),
                         "region_name", "lines")


def duplicate_region_keys(regions: DataFrame) -> DataFrame:
    """Lookup keys given by two or more lines: line count, distinct names, chosen name."""
    lookup = region_lookup(regions, upper_country=True)
    return (lookup.where(F.col("lines") >= 2)
                  .select(F.col("country_key").alias("country"), F.col("region_key").alias("region"),
                          "lines", "distinct_names", F.col("region_name").alias("chosen_name")))


def regional_population_report(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Per matched key of the sorted join: records, populated records, total and max population.

    Aggregating cities by key before the join makes the join see one row per key.
    """
    populated = _pop() >= 1
    per_key = _city_keys(cities).groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("cities"),
        F.count_if(populated).alias("populated"),
        F.coalesce(F.sum(F.when(populated, _pop())), F.lit(0)).cast("bigint").alias("total_population"),
        F.max(F.when(populated, _pop())).alias("max_population"))
    lookup = region_lookup(regions, upper_country=True).select(*KEY_COLUMNS, "region_name")
    joined = per_key.join(lookup, KEY_COLUMNS, "inner")
    return joined.select(F.col("country_key").alias("country"), F.col("region_key").alias("region"),
                         "region_name", "cities", "populated", "total_population", "max_population")


def region_top_city(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Most populous named city per matched key: the largest (population, city) pair."""
    valid = _city_keys(cities).where(F.col("city").isNotNull() & (_pop() >= 1))
    best = valid.groupBy(*KEY_COLUMNS).agg(F.max(F.struct("population", "city")).alias("_best"))
    lookup = region_lookup(regions, upper_country=True).select(*KEY_COLUMNS, "region_name")
    joined = best.join(lookup, KEY_COLUMNS, "inner")
    return joined.select(F.col("country_key").alias("country"), F.col("region_key").alias("region"),
                         "region_name", F.col("_best.city").alias("city"),
                         F.col("_best.population").alias("population"))


def normalize_join_keys(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Case-folded (country, region) key of every city record and region line."""
    def side(df, name):
        return df.select(F.lit(name).alias("side"), "file_path", "line_no",
                         key_part(F.col("country"), True).alias("country_key"),
                         key_part(F.col("region"), True).alias("region_key"))
    return side(cities, "city").unionByName(side(regions, "region"))
