"""Counts of 2-D points against the unit disc, and the Monte Carlo estimate of pi."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.hashing import uniform_double

#: Points that one row stands for until they are drawn.
POINTS_PER_BLOCK = 1 << 16
#: Splits of a run that one row stands for until they are cut into blocks.
SPLITS_PER_RANGE = 10_000


def _r2():
    """Squared distance from the origin, in double precision."""
    return F.col("x") * F.col("x") + F.col("y") * F.col("y")


def disc_counts(points: DataFrame) -> DataFrame:
    """Points strictly inside (x^2 + y^2 < 1) and all others; a global aggregate."""
    return points.agg(F.count_if(_r2() < 1).alias("inside"),
                      (F.count(F.lit(1)) - F.count_if(_r2() < 1)).alias("outside"))


def pi_estimate(points: DataFrame) -> DataFrame:
    """total, inside (x^2 + y^2 <= 1) and pi = 4 * inside / total (NULL when empty)."""
    agg = points.agg(F.count(F.lit(1)).alias("total"), F.count_if(_r2() <= 1).alias("inside"))
    return agg.select("total", "inside",
                      F.try_divide(F.col("inside") * F.lit(4.0), F.col("total")).alias("pi"))


def disc_counts_per_split(points: DataFrame) -> DataFrame:
    """Per generator split: points, inside, exactly on the circle, and that split's pi."""
    agg = points.groupBy("split").agg(F.count(F.lit(1)).alias("points"),
                                      F.count_if(_r2() < 1).alias("inside"),
                                      F.count_if(_r2() == 1).alias("on_edge"))
    pi = F.try_divide((F.col("inside") + F.col("on_edge")) * F.lit(4.0), F.col("points"))
    return agg.select("split", "points", "inside", "on_edge", pi.alias("pi"))


def random_points(spark, splits: int, points_per_split: int, seed: int) -> DataFrame:
    """A table of ``splits * points_per_split`` points uniform on [0, 1)^2.

    Columns: point_id, split, seq (1-based within the split), x, y.  Each coordinate is
    drawn from a hash of (seed, axis, point_id), so the table is the same on any
    partitioning and any cluster size.
    """
    if splits <= 0 or points_per_split <= 0:
        raise ValueError("splits and points_per_split must be positive")
    ids = spark.range(0, splits * points_per_split, 1, numPartitions=splits)
    pid = F.col("id")
    return ids.select(
        pid.alias("point_id"),
        (pid / F.lit(points_per_split)).cast("int").alias("split"),
        (F.pmod(pid, F.lit(points_per_split)) + 1).cast("int").alias("seq"),
        uniform_double(F.lit(seed), F.lit("x"), pid).alias("x"),
        uniform_double(F.lit(seed), F.lit("y"), pid).alias("y"),
    )


def is_drawable(runs: DataFrame) -> DataFrame:
    """Runs with ``accepted``: whether they ask for at least one split and one point in each."""
    return runs.withColumn("accepted", F.coalesce((F.col("splits") > 0) & (F.col("points_per_split") > 0), F.lit(False)))


def points_of_runs(runs: DataFrame) -> DataFrame:
    """The points that each of ``runs(run_id, seed, splits, points_per_split)`` asks for.

    ``split`` counts from 0 and ``seq`` from 1.  A point depends on the seed, its split and its
    seq alone, so runs with equal arguments give equal points on any cluster.  Runs are cut into
    ranges of splits, and these into blocks, that are spread over all tasks before any point is
    drawn; runs without points give none.
    """
    size = F.lit(POINTS_PER_BLOCK)
    start = F.col("range") * SPLITS_PER_RANGE
    end = F.least(start + (SPLITS_PER_RANGE - 1), F.col("splits") - 1)
    blocks = (is_drawable(runs).where("accepted")
              .select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("splits") - 1) / SPLITS_PER_RANGE))).alias("range"))
              .repartition("run_id", "range")
              .select("run_id", "seed", "points_per_split", F.explode(F.sequence(start, end).cast("array<int>")).alias("split"))
              .select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("points_per_split") - 1) / size))).alias("block"))
              .repartition("run_id", "split", "block"))
    first = F.col("block") * size + 1
    last = F.least(first + size - 1, F.col("points_per_split"))
    drawn = blocks.select("run_id", "seed", "split", F.explode(F.sequence(first, last)).alias("seq"))
    x, y = (uniform_double(F.col("seed"), F.lit(axis), F.col("split"), F.col("seq")) for axis in "xy")
    return drawn.select("run_id", "split", F.col("seq").cast("int").alias("seq"), x.alias("x"), y.alias("y"))


def disc_report(points: DataFrame) -> DataFrame:
    """Per run: points strictly inside the unit disc, all others, and the estimate of pi."""
    return points.groupBy("run_id").agg(F.count_if(_r2() < 1).alias("inside"), F.count_if(_r2() >= 1).alias("outside"),
                                        (F.count_if(_r2() <= 1) * 4.0 / F.count(F.lit(1))).alias("pi"))
