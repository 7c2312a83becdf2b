"""One-dimensional medoid clustering ("k-means" whose centres snap to data values).

A round assigns every value to the nearest pivot (|x - pivot|, ties to the smaller
pivot) and replaces each pivot by the member value nearest to its cluster's mean
(repeats counted, ties to the smaller value).  Rounds repeat until no pivot moves by
more than a tolerance, or a round limit.  The sum variant clusters
``population + latitude + longitude`` (a plain sum, not a distance).

Data never reaches the driver: the input is reduced once to distinct values with
weights and stored in sorted cells; a round reads only the cells that hold a boundary
between two pivots or a mean (see :mod:`citylens.operators.medoids`).  Pivots of every round can be saved, so a stopped run resumes where it ended.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylens.operators import medoids
from citylens.session import scratch_dir
from citylens.sources import filesystem


@dataclass
class Fit:
    pivots: list[float]
    sizes: list[int]
    rounds: int
    converged: bool
    history: list[list[float]] = field(default_factory=list)


FIT_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("pivot", T.DoubleType(), False),
    T.StructField("size", T.LongType(), False),
    T.StructField("rounds", T.IntegerType(), False),
    T.StructField("converged", T.BooleanType(), False),
])


def sum_value(cols: list[str]) -> Column:
    """Columns added left to right as doubles; NULL when any is NULL."""
    total = F.col(cols[0]).cast("double")
    for c in cols[1:]:
        total = total + F.col(c).cast("double")
    return total


def seed_values(df: DataFrame, x: Column, order: list[str], k: int) -> list[float]:
    """The first k distinct values of ``x`` in ``order``, ascending.  Raises if fewer exist."""
    firsts = (df.select(x.alias("x"), *order).where(F.col("x").isNotNull())
                .groupBy("x").agg(F.min(F.struct(*order)).alias("_first")))
    seeds = [r["x"] for r in firsts.orderBy("_first").limit(k).collect()]
    if len(seeds) < k:
        raise ValueError(f"need {k} distinct values to seed, found {len(seeds)}")
    return sorted(seeds)


def nearest_cluster(x: Column, pivots: list[float], tie: float = 0.0) -> Column:
    """The 0-based number of the pivot nearest to ``x`` (pivots ascending).

    A value passes from one pivot to the next only where the next is nearer by more than ``tie``.
    """
    pairs = [F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b")) for a, b in pairwise(pivots)]
    passed = F.size(F.filter(F.array(*pairs), lambda p: x - p["a"] > p["b"] - x + tie)) if pairs else F.lit(0)
    return F.when(x.isNotNull(), passed)


def pivots_frame(spark: SparkSession, pivots: list[float]) -> DataFrame:
    return spark.createDataFrame([(i, float(p)) for i, p in enumerate(pivots)],
                                 "cluster int, pivot double")


def assign(df: DataFrame, x: Column, pivots: list[float]) -> DataFrame:
    return df.withColumn("cluster", nearest_cluster(x, pivots))


def update_stats(assigned: DataFrame, x: str = "x", weight: str | None = None) -> DataFrame:
    """Per cluster: size, mean and the member value nearest the mean (ties: smaller).

    Lazily planned as two aggregates; the k means are joined back by broadcast (k rows).
    """
    w = F.col(weight) if weight else F.lit(1)
    means = assigned.groupBy("cluster").agg(
        F.sum(w).cast("bigint").alias("size"),
        (F.sum(F.col(x) * w) / F.sum(w)).alias("mean"))
    best = (assigned.join(F.broadcast(means), "cluster")
                    .groupBy("cluster", "size", "mean")
                    .agg(F.min(F.struct(F.abs(F.col(x) - F.col("mean")).alias("d"),
                                        F.col(x).alias("v"))).alias("_b")))
    return best.select("cluster", "size", "mean", F.col("_b.v").alias("pivot"))


def reduce_values(df: DataFrame, x: Column, order: list[str] | None = None) -> DataFrame:
    """Distinct values with their repeat counts, all that the rounds need.

    With ``order``, each value also carries its first position (``_first``), from which
    the seeds are taken without another pass over the records.
    """
    extra = [F.min(F.struct(*order)).alias("_first")] if order else []
    return (df.select(x.alias("x"), *(order or [])).where(F.col("x").isNotNull())
              .groupBy("x").agg(F.count(F.lit(1)).alias("w"), *extra))


def seeds_from_values(points: DataFrame, k: int) -> list[float]:
    """The k values met first (by ``_first``), ascending; raises if fewer exist."""
    seeds = [r["x"] for r in points.orderBy("_first").limit(k).select("x").collect()]
    if len(seeds) < k:
        raise ValueError(f"need {k} distinct values to seed, found {len(seeds)}")
    return sorted(seeds)


class PivotLog:
    """Pivots of every completed round under a folder: ``round=NNNNN/part.json``.

    One small JSON document per round, written after the round completes; the latest
    complete round is where a resumed run continues.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def save(self, round_no: int, pivots: list[float], sizes: list[int],
             sized_for: list[float] | None = None, converged: bool = False) -> None:
        fs, path = filesystem.open_fs(f"{self.folder}/round={round_no:05d}.json")
        parent = path.rsplit("/", 1)[0]
        fs.create_dir(parent, recursive=True)
        tmp = path + ".tmp"
        with fs.open_output_stream(tmp) as out:
            out.write(json.dumps({"round": round_no, "pivots": pivots, "sizes": sizes,
                                  "sized_for": sized_for, "converged": converged}).encode())
        fs.move(tmp, path)

    def latest(self) -> dict | None:
        from pyarrow import fs as pafs

        fs, path = filesystem.open_fs(self.folder)
        info = fs.get_file_info(path)
        if info.type != pafs.FileType.Directory:
            return None
        names = sorted(i.path for i in fs.get_file_info(pafs.FileSelector(path))
                       if i.path.endswith(".json") and "/round=" in i.path)
        if not names:
            return None
        with fs.open_input_stream(names[-1]) as fin:
            return json.loads(fin.read().decode())

    def history(self) -> DataFrame:
        """All saved rounds as a DataFrame (round, cluster, pivot)."""
        return (self.spark.read.json(f"{self.folder}/round=*.json")
                    .select("round", F.posexplode("pivots").alias("cluster", "pivot"))
                    .select(F.col("round").cast("int"), F.col("cluster").cast("int"), "pivot"))


def fit(df: DataFrame, x: Column, k: int, order: list[str], *, tol: float = 0.0,
        max_rounds: int = 100, log: PivotLog | None = None, stop_after: int | None = None,
        tie: float = 0.0) -> Fit:
    """Iterate rounds from the seeds (or from the last round saved in ``log``).

    Stops after the first round whose largest pivot move is <= ``tol`` (0 means no pivot
    changed), or after ``max_rounds`` rounds in total.  ``stop_after`` ends this call
    early after that round number (a stopped run, to be resumed from ``log``).  Distances
    that differ by at most ``tie`` are equal, and the smaller value wins.
    """
    state = log.latest() if log is not None else None
    folder = scratch_dir(df.sparkSession, "cluster_values")
    reduce_values(df, x, None if state is not None else order).write.parquet(folder)
    values = df.sparkSession.read.parquet(folder)
    if state is not None:
        pivots, done = list(state["pivots"]), int(state["round"])
        sizes, sized_for = list(state["sizes"]), state.get("sized_for")
        converged = bool(state.get("converged", False))
    else:
        pivots = seeds_from_values(values, k)
        done, converged = 0, False
        sizes, sized_for = [], None
        if log is not None:
            log.save(0, pivots, [])
    history = [list(pivots)]
    cells = medoids.cells_of(values, ["x"])
    try:
        while not converged and done < max_rounds:
            if stop_after is not None and done >= stop_after:
                break
            new, sizes = (a.ravel().tolist() for a in cells.round(np.array(pivots)[:, None], tie))
            sized_for = pivots
            done += 1
            converged = max(abs(a - b) for a, b in zip(new, pivots)) <= tol
            pivots = new
            history.append(list(pivots))
            if log is not None:
                log.save(done, pivots, sizes, sized_for, converged)
        if sized_for != pivots or len(sizes) != k:
            sizes = cells.totals(np.array(pivots)[:, None], tie)[0].tolist()
    finally:
        cells.points.unpersist()
    order_idx = sorted(range(k), key=lambda i: pivots[i])
    return Fit([pivots[i] for i in order_idx], [sizes[i] for i in order_idx], done, converged, history)


def fit_frame(spark: SparkSession, result: Fit) -> DataFrame:
    rows = [(i, float(p), int(s), int(result.rounds), bool(result.converged))
            for i, (p, s) in enumerate(zip(result.pivots, result.sizes))]
    return spark.createDataFrame(rows, FIT_SCHEMA)


def label(df: DataFrame, x: Column, pivots: list[float], keep_missing: bool, tie: float = 0.0) -> DataFrame:
    """Append ``cluster``; rows without a value are dropped or kept unlabelled."""
    out = df.withColumn("cluster", nearest_cluster(x, sorted(pivots), tie))
    return out if keep_missing else out.where(x.isNotNull())


def cluster_profiles(labelled: DataFrame, pivots: list[float], x: str = "population") -> DataFrame:
    """Per cluster: pivot, size, min, max and mean of the members."""
    pv = F.element_at(F.array(*[F.lit(float(p)) for p in sorted(pivots)]), F.col("cluster") + 1)
    return (labelled.where(F.col("cluster").isNotNull()).groupBy("cluster")
                    .agg(F.count(F.lit(1)).alias("size"), F.min(x).alias("min_pop"),
                         F.max(x).alias("max_pop"), F.avg(F.col(x).cast("double")).alias("mean_pop"))
                    .select("cluster", pv.alias("pivot"), "size", "min_pop", "max_pop", "mean_pop"))


def records_digest(df: DataFrame, x: Column, order: list[str]) -> str:
    """What identifies the input of a fit: its records with a value, in any order.

    Two sums of hashes over (position, value) and the number of records, in one pass.
    """
    row = df.select(*order, x.alias("x")).where("x IS NOT NULL").agg(
        F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(n), *order, "x").cast("decimal(38,0)")) for n in (1, 2)]).first()
    return "-".join(str(v or 0) for v in row)


class ModelStore:
    """Published clustering results, each named by its job and the identity of its input.

    A fit job publishes its final pivots; jobs that only apply a model (labelling,
    profiles) load the published model for the same input instead of re-fitting.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _path(self, name: str, identity: str) -> str:
        return f"{self.folder}/{name}-{hashlib.sha1(identity.encode()).hexdigest()[:20]}.json"

    def publish(self, name: str, identity: str, result: Fit) -> None:
        fs, path = filesystem.open_fs(self._path(name, identity))
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        doc = {"identity": identity, "pivots": result.pivots, "sizes": result.sizes,
               "rounds": result.rounds, "converged": result.converged}
        with fs.open_output_stream(path + ".tmp") as out:
            out.write(json.dumps(doc).encode())
        fs.move(path + ".tmp", path)

    def load(self, name: str, identity: str) -> Fit | None:
        path = self._path(name, identity)
        if filesystem.file_size(path) is None:
            return None
        fs, inner = filesystem.open_fs(path)
        with fs.open_input_stream(inner) as source:
            doc = json.loads(source.read())
        if doc["identity"] != identity:
            return None
        return Fit(doc["pivots"], doc["sizes"], doc["rounds"], doc["converged"])
