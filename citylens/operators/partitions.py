"""Spreading a table evenly over one partition per executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin repartition into exactly ``n`` partitions of near-equal size."""
    return df.repartition(n)


def rebalance_report(df: DataFrame, n: int) -> DataFrame:
    """partitions_before (as read), partitions_after and the row count of the rebalanced data."""
    return rebalance(df, n).agg(F.lit(df.rdd.getNumPartitions()).alias("partitions_before"),
                                F.lit(n).alias("partitions_after"), F.count(F.lit(1)).alias("rows"))
