"""Validity rules, quality counters and line validation for city records.

Each job keeps its own validity rule:

========  ==========================================================
clean     population >= 1 and longitude present
histogram population >= 1
stats     city present, population present and not -1 (zero counts)
decade    population >= 0
ranking   city present, population >= 1 and longitude present
========  ==========================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.functions.parsing import (
    INTEGER_PATTERN, field, parse_finite_double, split_fields,
)

def _pop() -> Column:
    return F.col("population")


def condition(name: str) -> Column:
    """The validity condition of a job preset; NULL where a field it needs is missing.

    A filter drops such rows, and its plain comparisons reach the Parquet scan.
    """
    rules = {
        "clean": (_pop() >= 1) & F.col("longitude").isNotNull(),
        "histogram": _pop() >= 1,
        "stats": F.col("city").isNotNull() & _pop().isNotNull() & (_pop() != -1),
        "decade": _pop() >= 0,
        "ranking": F.col("city").isNotNull() & (_pop() >= 1) & F.col("longitude").isNotNull(),
    }
    return rules[name]


def rule(name: str) -> Column:
    """The validity predicate of a job preset, never NULL."""
    return F.coalesce(condition(name), F.lit(False))


CLEAN_COLUMNS = ["file_path", "line_no", "city", "latitude", "longitude", "population"]
PRESETS = ["clean", "histogram", "stats", "decade", "ranking"]


def valid_city_flags(cities: DataFrame) -> DataFrame:
    """One row per record with a boolean per job preset."""
    return cities.select("file_path", "line_no", *[rule(p).alias(p) for p in PRESETS])


def filter_valid(cities: DataFrame, preset: str) -> DataFrame:
    return cities.where(condition(preset))


def quality_counter_columns() -> list[Column]:
    """nb_cities (named records), nb_pop (population >= 1) and total_pop (their sum)."""
    populated = _pop() >= 1
    return [
        F.count("city").alias("nb_cities"),
        F.count_if(populated).alias("nb_pop"),
        F.coalesce(F.sum(F.when(populated, _pop())), F.lit(0)).cast("bigint").alias("total_pop"),
    ]


def quality_counters(cities: DataFrame) -> DataFrame:
    """The cleaning job's three counters in one global aggregate (one row per task shuffled)."""
    return cities.agg(*quality_counter_columns())


def clean_cities(cities: DataFrame) -> DataFrame:
    """Records kept by the cleaning job: populated and with a longitude; duplicates stay."""
    return filter_valid(cities, "clean").select(*CLEAN_COLUMNS)


def count_named_populated(cities: DataFrame) -> DataFrame:
    """Number of records with a city and a population other than -1 (zero counts)."""
    return filter_valid(cities, "stats").agg(F.count(F.lit(1)).alias("n"))


def line_reason(text: Column, fields: Column, lat: Column, lon: Column) -> Column:
    """First failed check of a data line against the seven-field layout, or 'ok'.

    ``fields`` is the split line and ``lat``/``lon`` the parsed coordinates, computed
    beforehand so that no branch of the decision repeats them.
    """
    commas = F.size(fields) - 1
    pop_text = field(fields, 4)
    bad_coord = (
        (field(fields, 5) == "") | (field(fields, 6) == "") | lat.isNull() | lon.isNull()
        | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    )
    return (F.when(text.rlike(r"^[ ,]*\z"), "blank")
             .when(commas < 6, "short")
             .when(commas > 6, "long")
             .when((pop_text != "") & ~pop_text.rlike(INTEGER_PATTERN), "bad_population")
             .when(bad_coord, "bad_coordinate")
             .when(field(fields, 1) == "", "no_city")
             .otherwise("ok"))


def validate_lines(data_lines: DataFrame) -> DataFrame:
    """Reason per data line (``file_path, line_no, line`` with the CR already removed)."""
    split = data_lines.select("file_path", "line_no", "line", split_fields(F.col("line")).alias("_f"))
    parsed = split.select("*", parse_finite_double(field(F.col("_f"), 5)).alias("_lat"),
                          parse_finite_double(field(F.col("_f"), 6)).alias("_lon"))
    return parsed.select("file_path", "line_no",
                         line_reason(F.col("line"), F.col("_f"), F.col("_lat"), F.col("_lon"))
                         .alias("reason"), "line")


__all__ = ["condition", "rule", "PRESETS", "valid_city_flags", "filter_valid", "quality_counters",
           "quality_counter_columns", "clean_cities", "count_named_populated",
           "validate_lines", "line_reason"]
