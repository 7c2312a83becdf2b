"""Connected components of a link table, by alternating star steps on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it can reach.

    Each round hangs every node's larger neighbours on its smallest neighbour, then its
    smaller ones, until all links point straight at a component's smallest node.  That takes
    a logarithmic number of rounds, also for long chains.  A node with very many links is
    only ever one aggregated row joined back, never a collected list.  Links to null are
    ignored; self links keep their node.
    """
    spark = links.sparkSession
    links = links.select("a", "b").where("a is not null and b is not null")
    alone = links.where("a = b").select("a", "b")
    edges = saved(spark, _downward(links.where("a <> b"), "a", "b"), "links")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = _downward(both.join(low, "a").where("b > a"), "b", "low")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = saved(spark, _downward(
            small.select("b", "low").unionByName(small.select(F.col("a").alias("b"), "low")),
            "b", "low"), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("a"), "b")
    return (edges.unionByName(roots).unionByName(alone).groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("component")))


def _downward(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct links from the larger to the smaller end."""
    return (df.where(F.col(x) != F.col(y))
            .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
