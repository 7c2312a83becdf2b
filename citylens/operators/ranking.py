"""Top-k rankings and globally ordered output with positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.operators.quality import filter_valid


def _rank_order() -> list[Column]:
    return [F.col("population").desc(), F.col("city").desc()]


def top_k(df: DataFrame, k: int, order: list[Column], cols: list[str]) -> DataFrame:
    """The first k rows of ``df`` in ``order`` numbered from 1 as ``rank``.

    Planned as TakeOrderedAndProject: each task keeps its local top k and only those
    reach the final merge.  The window only numbers the k survivors.
    """
    if k <= 0:
        return df.select(F.lit(0).alias("rank"), *cols).limit(0)
    top = df.select(*cols).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


def top_k_cities(cities: DataFrame, k: int = 100) -> DataFrame:
    """The k most populous distinct (population, city) pairs of ranking-valid records,
    ties broken by name descending (binary order)."""
    pairs = filter_valid(cities, "ranking").select("population", "city").distinct()
    return top_k(pairs, k, _rank_order(), ["city", "population"])


def top_k_per_group(df: DataFrame, group_cols: list[str], value_cols: list[str],
                    order: list[Column], k: int) -> DataFrame:
    """Top k distinct value tuples per group, numbered from 1.

    Copies are removed first, before and after a shuffle on the whole tuple.  Spark then keeps
    only k rows per task and group ahead of the shuffle that ranks a group, so a hot group
    never meets in one task.
    """
    distinct = df.select(*group_cols, *value_cols).dropDuplicates()
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return distinct.withColumn("rank", rank).where(F.col("rank") <= k).select(*group_cols, "rank", *value_cols)


def top_k_per_country(cities: DataFrame, k: int = 10) -> DataFrame:
    """Ten (by default) most populous distinct (population, city) pairs per upper-cased country."""
    valid = filter_valid(cities, "ranking").where(F.col("country").isNotNull())
    keyed = valid.select(F.upper("country").alias("country"), "population", "city")
    ranked = top_k_per_group(keyed, ["country"], ["population", "city"], _rank_order(), k)
    return ranked.select("country", "rank", "city", "population")


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Attach the 1-based position of every row in a total ``order``, in parallel.

    The rows are range-partitioned and sorted (no single reducer), then frozen with a
    reliable checkpoint so that partition contents are fixed.  Per-partition counts (one
    row per partition) give each partition's offset; a row's position is its offset plus
    its index within the partition.  The result keeps the sorted partitioning.
    """
    ordered = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    parts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", (F.coalesce(F.sum("_n").over(before), F.lit(0))
                                    - F.col("_first")).alias("_shift"))
    # One row per partition: a proven bound, so the broadcast is safe.
    placed = ordered.join(F.broadcast(offsets), "_pid")
    return placed.withColumn(name, F.col("_mid") + F.col("_shift") + 1).drop("_pid", "_mid", "_shift")


def sort_rows(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Total order of a result as data: ``df`` with its 1-based position in ``order``.

    Include a unique key in ``order`` for a deterministic position.  Writing the result
    ordered by ``name`` gives globally sorted part files without a single reducer.
    """
    return with_global_position(df, order, name)
