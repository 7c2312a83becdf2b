"""Region lookups too large to broadcast: a country with most of the cities is split over tasks."""

import pytest
from pyspark.sql import functions as F

from citylens.operators import joins

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def no_broadcast(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("join", [joins.lookup_join, joins.sorted_join, joins.enrich_join])
def test_no_task_gets_a_whole_large_country(spark, no_broadcast, tmp_folder, join):
    rows = 60_000
    country = F.when(F.col("id") % 10 < 9, "AA").otherwise(F.concat(F.lit("B"), (F.col("id") % 97).cast("string")))
    cities = spark.range(0, rows, 1, 8).select(
        F.lit("f").alias("file_path"), F.col("id").alias("line_no"), country.alias("country"),
        F.lit("01").alias("region"), F.sha2(F.col("id").cast("string"), 256).alias("city"),
        F.lit("x").alias("accent_city"), F.lit(1).cast("long").alias("population"),
        F.lit(1.0).alias("latitude"), F.lit(1.0).alias("longitude"))
    regions = cities.groupBy("country", "region").agg(F.min("line_no").alias("line_no")).select(
        F.lit("r").alias("file_path"), "line_no", "country", "region", F.concat(F.lit("name of "), "country").alias("region_name"))
    regions.write.parquet(tmp_folder + "/regions")
    joined = join(cities, spark.read.parquet(tmp_folder + "/regions"))
    per_task = joined.groupBy(F.spark_partition_id().alias("task"), "region_name").agg(
        F.count("*").alias("count"), F.max("city")).collect()
    assert sum(r["count"] for r in per_task) == rows
    assert max(r["count"] for r in per_task) < rows * 0.5
