"""Nearest neighbours on the globe, and regions of cities that the lookup does not know.

The cube around the globe is divided into cells, level by level.  On each level a cell with points
keeps only the cells that may hold the nearest place of one of them, so that all work goes on with
few pairs of cells, however many points lie together and however far the nearest place is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.functions.keys import KEY_COLUMNS, with_region_key
from citylens.operators.joins import region_lookup
from citylens.session import scratch_dir

RADIUS_KM = 6371.0
#: Distances this close to the smallest are ties.
TIE_KM = 0.001
#: How often each level has halved the cube, twice more than the one before; the last cells are about 200 m wide.
LEVELS = (2, 4, 6, 8, 10, 12, 14, 16)
AXES = ["x", "y", "z"]
BITS = 20
POSITION = ["country", "latitude", "longitude"]


def has_position() -> Column:
    return F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))


def distance_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Length of the great circle between two positions in degrees."""
    half = [F.pow(F.sin(F.radians(b - a) / 2), 2) for a, b in ((lat, lat2), (lon, lon2))]
    chord = half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half[1]
    return 2 * RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _with_cells(positions: DataFrame, name: str) -> DataFrame:
    """Distinct rows with their cell on the last level, stored for the passes over all levels."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    cells = 1 << LEVELS[-1]
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    folder = scratch_dir(positions.sparkSession, name)
    positions.distinct().select("*", *[F.least(F.floor((v + 1) / 2 * cells), F.lit(cells - 1)).cast("int").alias(a)
                                       for a, v in at.items()]).write.parquet(folder)
    return positions.sparkSession.read.parquet(folder)


def _cell(level: int) -> Column:
    """A cell's places on the three axes in one number."""
    x, y, z = (F.shiftright(a, LEVELS[-1] - level).cast("long") for a in AXES)
    return F.shiftleft(x, 2 * BITS) + F.shiftleft(y, BITS) + z


def _squared_steps(own: str, other: str) -> Column:
    """Squared distance between two cells, in cells."""
    steps = [F.shiftright(own, n * BITS).bitwiseAND(F.lit((1 << BITS) - 1))
             - F.shiftright(other, n * BITS).bitwiseAND(F.lit((1 << BITS) - 1)) for n in range(3)]
    return steps[0] * steps[0] + steps[1] * steps[1] + steps[2] * steps[2]


def _parts(places: DataFrame, above: int, level: int) -> DataFrame:
    """``(country, other_above, parts)``: a bit for each of a cell's 64 parts, set if it has places."""
    x, y, z = (F.shiftright(a, LEVELS[-1] - level).bitwiseAND(F.lit(3)) for a in AXES)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), x * 16 + y * 4 + z)
    return places.groupBy("country", _cell(above).alias("other_above")).agg(F.bit_or(bit).alias("parts"))


def _with_other(pairs: DataFrame) -> DataFrame:
    """A row for each part of ``other_above`` that has places, with its cell as ``other``."""
    rows = pairs.withColumn("_n", F.explode(F.sequence(F.lit(0), F.lit(63)))).where(
        F.call_function("shiftright", F.col("parts"), F.col("_n")).bitwiseAND(F.lit(1).cast("long")) == 1)
    x, y, z = (F.shiftright("_n", bits).bitwiseAND(F.lit(3)).cast("long") for bits in (4, 2, 0))
    return rows.withColumn("other", F.shiftleft("other_above", 2) + F.shiftleft(x, 2 * BITS) + F.shiftleft(y, BITS) + z)


def _near_cells(points: DataFrame, places: DataFrame) -> DataFrame:
    """``(country, own, other)``: for each last cell with points, those that may hold a nearest place.

    The parts of the other cells travel as bits.  They become rows only where all pairs of an own cell
    are, so that most of them are dropped without being sent anywhere.
    """
    pairs, above = None, None
    for level in LEVELS:
        own = points.select("country", _cell(level).alias("own"), *([_cell(above).alias("own_above")] if above else []))
        if pairs is None:
            others = places.select("country", _cell(level).alias("other")).distinct()
            pairs, together = own.distinct().join(others, "country"), ["country", "own"]
        else:
            pairs = pairs.withColumnsRenamed({"own": "own_above", "other": "other_above"}).join(
                _parts(places, above, level), ["country", "other_above"])
            pairs = _with_other(pairs.repartition("country", "own_above").join(own.distinct(), ["country", "own_above"]))
            together = ["country", "own_above", "own"]
        width = 2 * RADIUS_KM / (1 << level)
        apart = F.sqrt(_squared_steps("own", "other").cast("double")) * width
        # Points lie up to half a diagonal from the middle of their cell, on both sides of both distances.
        slack = 2 * 3 ** 0.5 * width + 2 * TIE_KM
        pairs = (pairs.select(*together, "other", apart.alias("apart"))
                 .withColumn("least", F.min("apart").over(Window.partitionBy(*together)))
                 .where(F.col("apart") <= F.col("least") + slack).select("country", "own", "other"))
        above = level
    return pairs


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """Per distinct ``(country, latitude, longitude)`` of ``points`` the nearest place of its country.

    ``places`` have a position, ``region`` and ``region_name``; of ties the smaller region wins.
    ``distance_km`` is the smallest distance.  Points without a place in their country are left out.
    """
    points = _with_cells(points.select(*POSITION), "points")
    places = _with_cells(places.select(*POSITION, "region", "region_name"), "places")
    others = places.select("country", _cell(LEVELS[-1]).alias("other"), F.col("latitude").alias("lat"),
                           F.col("longitude").alias("lon"), "region", "region_name")
    pairs = (_near_cells(points, places)
             .join(points.select(*POSITION, _cell(LEVELS[-1]).alias("own")), ["country", "own"])
             .join(others, ["country", "other"]))
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    # One row per point and region first, as a region may have very many places near a point.
    regions = pairs.groupBy(*POSITION, "region", "region_name").agg(F.min(distance).alias("km"))
    nearest = regions.withColumn("distance_km", F.min("km").over(Window.partitionBy(*POSITION)))
    return nearest.where(F.col("km") <= F.col("distance_km") + TIE_KM).groupBy(*POSITION, "distance_km").agg(
        F.min(F.struct("region", "region_name")).alias("_best")).select(*POSITION, "_best.*", "distance_km")


def fill_regions(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """All city records with their region name, or with that of the nearest named city of their country.

    ``status`` says which: found, filled or unknown.  A region name is found by the upper-cased
    country and region, the smallest one if there are several; records with neither have none.
    ``country`` and ``region`` are upper-cased; the region of a record that is not filled is NULL.
    """
    names = region_lookup(regions, upper_country=True, upper_region=True).where(
        (F.col("country_key") != "") | (F.col("region_key") != "")).select(*KEY_COLUMNS, "region_name")
    keyed = with_region_key(cities, upper_country=True, upper_region=True).join(names, KEY_COLUMNS, "left").select(
        "file_path", "line_no", F.col("country_key").alias("country"), F.col("region_key").alias("region"),
        "region_name", "latitude", "longitude")
    folder = scratch_dir(cities.sparkSession, "named_cities")
    keyed.write.parquet(folder)
    stored = cities.sparkSession.read.parquet(folder)
    found = F.col("region_name").isNotNull()
    nearest = nearest_places(stored.where(~found & has_position()), stored.where(found & has_position()))
    # The position is compared as one value, so that Spark can split a crowded one over several tasks.
    place = F.struct(*POSITION).alias("_place")
    filled = stored.where(~found).select("file_path", "line_no", "country", place).join(
        nearest.select(place, "region", "region_name", "distance_km"), "_place", "left").drop("_place")
    kept = stored.where(found).select("file_path", "line_no", "country", "region", "region_name",
                                      F.lit(None).cast("double").alias("distance_km"), F.lit("found").alias("status"))
    return filled.withColumn("status", F.when(F.col("distance_km").isNull(), "unknown").otherwise("filled")).unionByName(kept)
