"""One row per place from the repeated records of all city files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.keys import KEY_COLUMNS, with_region_key
from citylens.operators.joins import region_lookup


def merge_places(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Named city records merged by (country, region, city), case of country and region aside.

    A place takes its largest population of at least 1, and its display name and coordinates
    from the first record in file order that has this population (from the first of all when
    none is populated).  The region name is the smallest of its key; a place with neither
    country nor region has none.
    """
    named = with_region_key(cities.where(F.col("city").isNotNull()), upper_country=True, upper_region=True)
    population = F.when(F.col("population") >= 1, F.col("population"))
    best = F.struct((-F.coalesce(population, F.lit(0))).alias("rank"), "file_path", "line_no",
                    "accent_city", "latitude", "longitude")
    places = named.groupBy(*KEY_COLUMNS, "city").agg(
        F.count(F.lit(1)).alias("records"), F.max(population).alias("population"), F.min(best).alias("best"))
    names = region_lookup(regions, upper_country=True, upper_region=True).where(
        (F.col("country_key") != "") | (F.col("region_key") != "")).select(*KEY_COLUMNS, "region_name")
    return places.join(names, KEY_COLUMNS, "left").select(
        F.col("country_key").alias("country"), F.col("region_key").alias("region"), "city", "region_name",
        "records", "population", "best.accent_city", "best.latitude", "best.longitude")
