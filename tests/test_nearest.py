"""Nearest neighbours on the globe against a search over all pairs.  Positions are made up for the test."""

import re

import numpy as np
from pyspark.sql import functions as F

from citylens.operators.nearest import TIE_KM, _near_cells, _with_cells, distance_km, nearest_places

SCHEMA = "country string, latitude double, longitude double"


def _positions(seed, rows):
    """A crowd, its antipodes, the poles, both sides of the date line, and points anywhere."""
    random = np.random.default_rng(seed)
    crowd = [(10 + a, 20 + b) for a, b in random.normal(0, 0.01, (rows, 2))]
    spread = list(zip(random.uniform(-90, 90, rows), random.uniform(-180, 180, rows)))
    corners = [(90.0, 5.0), (-90.0, -7.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (-10.0, -160.0)]
    return [(c, float(lat), float(lon)) for c in ("", "AA") for lat, lon in crowd + spread + corners]


def test_equals_a_search_over_all_pairs(spark):
    points = spark.createDataFrame(_positions(1, 40) * 2 + [("ZZ", 1.0, 1.0)], SCHEMA)
    places = spark.createDataFrame([(*p, f"{i % 7:02}", f"name {i % 7}") for i, p in enumerate(_positions(2, 60))],
                                   SCHEMA + ", region string, region_name string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in nearest_places(points, places).collect()}
    pairs = points.distinct().join(places.withColumnsRenamed({"latitude": "lat", "longitude": "lon"}), "country")
    want = {}
    for r in pairs.withColumn("km", distance_km(*map(F.col, ("latitude", "longitude", "lat", "lon")))).collect():
        want.setdefault((r.country, r.latitude, r.longitude), []).append((r.km, r.region, r.region_name))
    assert got.keys() == want.keys()
    for point, found in want.items():
        least = min(found)[0]
        assert got[point] == (*min(f[1:] for f in found if f[0] <= least + TIE_KM), least)


def test_cells_are_dropped_before_they_are_sent_on(spark):
    cells = _with_cells(spark.createDataFrame(_positions(1, 40), SCHEMA), "cells")
    plan = _near_cells(cells, cells)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan
    # No window over the pairs of an own cell needs them dealt out anew.
    assert not re.search(r"Window[^\n]*\n[^\n]*Sort[^\n]*\n[^\n]*Exchange", plan)
