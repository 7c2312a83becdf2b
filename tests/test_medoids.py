"""Clustering by position against a plain NumPy version.  All records are made up."""

import numpy as np
import pytest

from citylens.operators import medoids

NAMES = ["latitude", "longitude"]


def _plain(points: np.ndarray, k: int, tie: float, max_rounds: int = 100):
    centres = np.array(sorted(list(dict.fromkeys(map(tuple, points.tolist())))[:k]))

    def first_near(places, at):
        d = np.sqrt(((places - at) ** 2).sum(1))
        return min(map(tuple, places[d <= d.min() + tie]))

    for rounds in range(1, max_rounds + 1):
        d = np.sqrt(((points[:, None] - centres) ** 2).sum(2))
        label = (d <= d.min(1, keepdims=True) + tie).argmax(1)
        new = np.array([first_near(points[label == i], points[label == i].mean(0)) if (label == i).any() else c
                        for i, c in enumerate(centres)])
        same = (new == centres).all()
        centres = np.array(sorted(map(tuple, new)))
        if same:
            break
    d = np.sqrt(((points[:, None] - centres) ** 2).sum(2))
    label = (d <= d.min(1, keepdims=True) + tie).argmax(1)
    return centres, np.bincount(label, minlength=len(centres)), rounds, bool(same)


@pytest.mark.parametrize("kind, k, max_rounds", [("spread", 8, 100), ("grid", 5, 100), ("few", 8, 100), ("spread", 6, 2)])
def test_areas_match_plain_rounds(spark, monkeypatch, kind, k, max_rounds):
    """Random positions, a grid full of equal distances with repeats, and fewer positions than centres."""
    monkeypatch.setattr(medoids, "CELL_ROWS", 8)
    draw = np.random.default_rng(4)
    points = {"spread": draw.normal(0, 40, (1500, 2)).clip(-90, 90), "grid": draw.integers(-6, 7, (900, 2)) * 0.5,
              "few": draw.integers(0, 2, (50, 2)).astype(float)}[kind]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "i int, latitude double, longitude double")
    got = medoids.fit_positions(df, NAMES, k, ["i"], max_rounds=max_rounds)
    centres, sizes, rounds, converged = _plain(points, k, 1e-6, max_rounds)
    assert np.array_equal(got.centres, centres) and got.sizes.tolist() == sizes.tolist()
    assert (got.rounds, got.converged) == (rounds, converged)


def test_rounds_read_only_cells_at_a_boundary_or_mean(spark, monkeypatch):
    monkeypatch.setattr(medoids, "CELL_ROWS", 32)
    points = np.random.default_rng(1).uniform(-80, 80, (20_000, 2))
    values = spark.createDataFrame([(*map(float, p), 1) for p in points], "latitude double, longitude double, w int")
    cells = medoids.cells_of(values, NAMES)
    read = []
    rows_of = medoids.Cells._rows_of
    monkeypatch.setattr(medoids.Cells, "_rows_of", lambda self, chosen: read.append(chosen.mean()) or rows_of(self, chosen))
    cells.round(np.array([[-40.0, -40.0], [0.0, 40.0], [40.0, -10.0]]), 1e-6)
    assert len(read) == 2 and read[0] < 0.5 and read[1] < 0.5


def test_later_rounds_read_only_cells_new_to_them(spark, monkeypatch):
    points = np.random.default_rng(2).uniform(-80, 80, (20_000, 2))
    values = spark.createDataFrame([(*map(float, p), 1) for p in points], "latitude double, longitude double, w int")
    cells = medoids.cells_of(values, NAMES)
    centres = np.array([[-40.0, -40.0], [0.0, 40.0], [40.0, -10.0]])
    new, sizes = cells.round(centres, 1e-6)
    read = []
    rows_of = medoids.Cells._rows_of
    monkeypatch.setattr(medoids.Cells, "_rows_of", lambda self, chosen: read.append(chosen.sum()) or rows_of(self, chosen))
    again, same_sizes = cells.round(centres, 1e-6)
    assert not read and np.array_equal(new, again) and np.array_equal(sizes, same_sizes)
    for most in (0, 3000):  # none fit, or earlier ones must make room
        monkeypatch.setattr(medoids, "MAX_HELD", most)
        moved = cells.round(centres + 3, 1e-6)
        fresh = medoids.cells_of(values, NAMES).round(centres + 3, 1e-6)
        assert all(np.array_equal(a, b) for a, b in zip(moved, fresh))
    monkeypatch.setattr(medoids, "MAX_HELD", 1 << 22)
    assert all(np.array_equal(a, b) for a, b in zip(moved, cells.round(centres + 3, 1e-6)))


def test_no_positions(spark):
    df = spark.createDataFrame([], "i int, latitude double, longitude double")
    assert len(medoids.fit_positions(df, NAMES, 3, ["i"]).centres) == 0
