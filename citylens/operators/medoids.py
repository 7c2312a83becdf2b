"""Medoid clustering rounds that look only at records near a boundary or a mean.

Distinct positions (one or two numbers) are stored once, sorted so that neighbours lie together,
in cells of consecutive rows.  A cell's corners tell whether all of it is nearest to one centre:
then its stored totals are enough.  A round needs only the cells that a boundary crosses, to add
up their members, and the cells that may hold the member nearest to a mean.

The number of cells is bounded, so their totals fit Spark's driver at every size; the positions
themselves stay in the table.  Centres move little from round to round, so the few positions that a
round needed are held for the next one, which reads only cells that are new to it.  Where a round
needs more than MAX_HELD positions, Spark adds them up where they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.session import scratch_dir

#: Cells hold at least this many positions, and more once there are MAX_CELLS of them.
CELL_ROWS = 64
MAX_CELLS = 1 << 18
#: Most positions that are held between rounds.
MAX_HELD = 1 << 22
#: Most positions in a partition of the table that the rounds read; less while cores are idle.
ROWS_PER_PARTITION = 250_000


def _centres_sql(centres: np.ndarray) -> str:
    rows = ", ".join("array(" + ", ".join(f"{float(v)!r}D" for v in c) + ")" for c in centres)
    return f"array({rows})"


def _distance_sql(names: list[str], centre: str) -> str:
    steps = [f"({name} - {centre}[{i}])" for i, name in enumerate(names)]
    return f"abs{steps[0]}" if len(steps) == 1 else "sqrt(" + " + ".join(f"{s} * {s}" for s in steps) + ")"


def with_nearest(df: DataFrame, names: list[str], centres: np.ndarray, tie: float) -> DataFrame:
    """``df`` with ``cluster``, the number of the centre nearest to the columns ``names``.

    Of centres at most ``tie`` farther than the nearest, the first counts.  Centres are one constant
    array, so rounds share their compiled code.  NULL where a column is NULL.
    """
    distances = f"transform({_centres_sql(centres)}, c -> {_distance_sql(names, 'c')})"
    # Used twice each, both columns are computed once per row and not again for every centre.
    df = df.withColumn("_d", F.expr(distances)).withColumn("_near", F.array_min("_d") + F.lit(tie))
    first = F.expr("cast(array_position(transform(_d, d -> d <= _near), true) - 1 as int)")
    return df.withColumn("cluster", F.when(F.col("_near").isNotNull(), first)).drop("_d", "_near")


def _distances(at: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Distances as :func:`_distance_sql` has them; ``centre`` is one position or one per row."""
    steps = at - centre
    return np.abs(steps[:, 0]) if steps.shape[1] == 1 else np.sqrt((steps * steps).sum(1))


def _nearest(at: np.ndarray, centres: np.ndarray, tie: float) -> np.ndarray:
    """The cluster of each position, as :func:`with_nearest` has it."""
    away = np.array([_distances(at, c) for c in centres])
    return np.argmax(away <= away.min(0) + tie, 0)


@dataclass
class Cells:
    """Positions ``points(<names>, w, cell)`` and the sizes, totals and corners of their cells.

    ``ids`` ascend.  ``held`` has the cells, by their places in ``ids``, and weights of the positions ``held_at``.
    """

    points: DataFrame
    names: list[str]
    ids: np.ndarray
    count: np.ndarray
    weight: np.ndarray
    sums: np.ndarray
    low: np.ndarray
    high: np.ndarray
    held: np.ndarray = field(default_factory=lambda: np.zeros((0, 2), np.int64))
    held_at: np.ndarray | None = None

    def _reach(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest distance from a position to each cell's box."""
        inside = np.clip(at, self.low, self.high)
        far = np.maximum(np.abs(at - self.low), np.abs(at - self.high))
        return np.sqrt(((at - inside) ** 2).sum(1)), np.sqrt((far ** 2).sum(1))

    def _owners(self, centres: np.ndarray, tie: float) -> np.ndarray:
        """Per cell the centre that all of it is nearest to, by more than ``tie``; -1 if unsure."""
        owner = np.argmin([((c - (self.low + self.high) / 2) ** 2).sum(1) for c in centres], 0)
        own = centres[owner]
        far_own = np.sqrt((np.maximum(abs(own - self.low), abs(own - self.high)) ** 2).sum(1))
        size = 1e-9 * (1 + np.maximum(abs(self.low), abs(self.high)).max(1) + abs(centres).max())
        sure = np.ones(len(owner), bool)
        for number, c in enumerate(centres):
            # The gap of squared distances is linear, so it is smallest in a corner.
            slope, rest = 2 * (own - c), (c ** 2).sum() - (own ** 2).sum(1)
            gap = np.where(slope > 0, slope * self.low, slope * self.high).sum(1) + rest
            sure &= (owner == number) | (gap > (tie + size) * (far_own + self._reach(c)[1]))
        return np.where(sure, owner, -1)

    def _rows_of(self, cells: np.ndarray) -> DataFrame:
        chosen = ", ".join(map(str, self.ids[cells].tolist())) or "null"
        return self.points.where(f"cell in ({chosen})")

    def _read(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Positions in the chosen cells, and their weights; None if they are too many to hold."""
        if self.count[cells].sum() > MAX_HELD:
            return None
        known = np.zeros(len(self.ids), bool)
        known[self.held[:, 0]] = True
        new = cells & ~known
        if new.any():
            if self.count[new | known].sum() > MAX_HELD:
                needed = cells[self.held[:, 0]]
                self.held, self.held_at = self.held[needed], self.held_at[needed]
            rows = self._rows_of(new).select("cell", "w", *self.names).toArrow()
            cell, weight, *at = (c.to_numpy() for c in rows.columns)
            at = np.column_stack(at)
            self.held = np.vstack([self.held, np.column_stack([np.searchsorted(self.ids, cell), weight])])
            self.held_at = at if self.held_at is None else np.vstack([self.held_at, at])
        elif self.held_at is None:
            return np.zeros((0, len(self.names))), np.zeros(0, np.int64)
        needed = cells[self.held[:, 0]]
        return self.held_at[needed], self.held[needed, 1]

    def totals(self, centres: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per centre the number and sums of its members, and each cell's owner."""
        owner = self._owners(centres, tie)
        sizes = np.zeros(len(centres), np.int64)
        sums = np.zeros(centres.shape)
        np.add.at(sizes, owner[owner >= 0], self.weight[owner >= 0])
        np.add.at(sums, owner[owner >= 0], self.sums[owner >= 0])
        crossed = self._read(owner < 0)
        if crossed is not None:
            at, weight = crossed
            cluster = _nearest(at, centres, tie)
            np.add.at(sizes, cluster, weight)
            np.add.at(sums, cluster, at * weight[:, None])
        else:
            members = with_nearest(self._rows_of(owner < 0), self.names, centres, tie)
            for row in members.groupBy("cluster").agg(
                    F.sum("w"), *[F.sum(F.col(n) * F.col("w")) for n in self.names]).collect():
                sizes[row[0]] += row[1]
                sums[row[0]] += row[2:]
        return sizes, sums, owner

    def round(self, centres: np.ndarray, tie: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Each centre's new place, the member nearest to the mean of its members, and their number.

        ``centres`` ascend.  Members at most ``tie`` farther than the nearest lose to a smaller one.
        A centre without members stays.
        """
        sizes, sums, owner = self.totals(centres, tie)
        means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        wanted = np.zeros(len(self.ids), bool)
        for number, mean in enumerate(means):
            near, far = self._reach(mean)
            limit = far[owner == number].min(initial=np.inf) + tie
            wanted |= ((owner == number) | (owner < 0)) & (near <= limit * (1 + 1e-9) + 1e-9)
        new = centres.copy()
        close = self._read(wanted)
        if close is not None:
            at = close[0]
            cluster = _nearest(at, centres, tie)
            away = _distances(at, means[cluster])
            for number in np.unique(cluster):
                own = cluster == number
                new[number] = min(map(tuple, at[own][away[own] <= away[own].min() + tie]))
            return new, sizes
        members = with_nearest(self._rows_of(wanted), self.names, centres, tie)
        from_mean = _distance_sql(self.names, f"element_at({_centres_sql(means)}, cluster + 1)")
        members = members.withColumn("away", F.expr(from_mean)).select("cluster", "away", *self.names)
        place = F.struct(*self.names)
        if tie:
            nearest = dict(members.groupBy("cluster").agg(F.min("away")).collect())
            limits = _centres_sql(np.array([[nearest.get(i, -1.0) + tie] for i in range(len(centres))]))
            best = members.where(f"away <= element_at({limits}, cluster + 1)[0]").groupBy("cluster").agg(F.min(place))
        else:
            best = members.groupBy("cluster").agg(F.min(F.struct("away", *self.names)).alias("b")).select(
                "cluster", F.struct(*[F.col(f"b.{n}") for n in self.names]))
        for number, member in best.collect():
            new[number] = member
        return new, sizes


def cells_of(values: DataFrame, names: list[str]) -> Cells:
    """Store distinct positions ``values(<names>, w)`` in cells for the rounds.

    Two-dimensional positions are sorted in bands of the first number, and by the second within
    one.  Bands are as wide as makes cells about square.
    """
    spark = values.sparkSession
    folder = scratch_dir(spark, "cluster_cells")
    count, *spans = values.agg(F.count("*"), *[F.max(n) - F.min(n) for n in names]).first()
    shift = int(np.ceil(np.log2(max(CELL_ROWS, count / MAX_CELLS))))
    band = float(np.sqrt(np.prod(np.maximum(spans, 1e-9)) * (1 << shift) / max(count, 1))) if count else 1.0
    order = [F.floor(F.col(names[0]) / band)] * (len(names) > 1) + [F.col(n) for n in reversed(names)]
    parts = max(-(-count // ROWS_PER_PARTITION), min(count >> 14, spark.sparkContext.defaultParallelism), 1)
    (values.select(*names, "w").repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .withColumn("cell", F.shiftright(F.monotonically_increasing_id(), shift)).write.parquet(folder))
    # A session of its own: rounds are small jobs with nothing to plan anew, and other jobs keep their settings.
    own = spark.newSession()
    own.conf.set("spark.sql.adaptive.enabled", "false")
    own.conf.set("spark.sql.shuffle.partitions", "1")  # a round's groups are its few centres
    # The chosen cells differ from round to round: kept out of the generated code, it is compiled once.
    own.conf.set("spark.sql.optimizer.inSetConversionThreshold", "0")
    own.conf.set("spark.sql.optimizer.inSetSwitchThreshold", "0")
    points = own.read.parquet(folder).persist()
    figures = [f(n) for f in (lambda n: F.sum(F.col(n) * F.col("w")), F.min, F.max) for n in names]
    rows = points.groupBy("cell").agg(F.count("*"), F.sum("w"), *figures).toArrow()
    ids, held, weight, *table = (c.to_numpy() for c in rows.columns)
    order = np.argsort(ids)
    sums, low, high = np.split(np.column_stack(table)[order].astype(float), 3, 1)
    return Cells(points, names, ids[order], held[order], weight[order], sums, low, high)


@dataclass
class Areas:
    centres: np.ndarray
    sizes: np.ndarray
    rounds: int
    converged: bool


def fit_positions(df: DataFrame, names: list[str], k: int, order: list[str], *, tie: float = 1e-6,
                  max_rounds: int = 100) -> Areas:
    """Cluster the records of ``df`` by straight distance over the columns ``names``.

    The first centres are the first ``k`` distinct positions in ``order``, or all if there are fewer.
    Rounds repeat until one changes no centre.  Centres ascend by ``names``.
    """
    folder = scratch_dir(df.sparkSession, "positions")
    (df.groupBy(*names).agg(F.count("*").alias("w"), F.min(F.struct(*order)).alias("first"))
     .write.parquet(folder))
    values = df.sparkSession.read.parquet(folder)
    seeds = [tuple(r[n] for n in names) for r in values.orderBy("first").limit(k).collect()]
    centres = np.array(sorted(seeds), float).reshape(len(seeds), len(names))
    if not seeds:
        return Areas(centres, np.zeros(0, np.int64), 0, True)
    cells = cells_of(values, names)
    rounds, converged = 0, False
    try:
        while not converged and rounds < max_rounds:
            new, sizes = cells.round(centres, tie)
            rounds += 1
            converged = bool((new == centres).all())
            centres = np.array(sorted(map(tuple, new)), float)
        if not converged:
            sizes = cells.totals(centres, tie)[0]
    finally:
        cells.points.unpersist()
    return Areas(centres, sizes, rounds, converged)
