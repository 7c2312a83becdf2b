"""Laws the jobs must satisfy on the real tables and on generated values."""

import math

import numpy as np
from pyspark.sql import functions as F
from citylens.operators import cluster, joins, medoids
from citylens.plans import catalog


def test_join_containment_with_unique_keys(spark, data_root):
    d = f"{data_root}/sf0.01"
    c, r = catalog.cities(spark, d), catalog.regions(spark, d)
    # Keep lookup lines whose key is non-blank, upper case and unique.
    r = r.where(F.col("country").isNotNull() & F.col("region").isNotNull()
                & (F.col("country") == F.upper("country")) & (F.col("region") == F.upper("region")))
    unique = r.groupBy("country", "region").count().where("count = 1").drop("count")
    r = r.join(unique, ["country", "region"], "left_semi")
    j1 = {(x.file_path, x.line_no) for x in joins.lookup_join(c, r).collect()}
    j2 = {(x.file_path, x.line_no) for x in joins.sorted_join(c, r).collect()}
    j3 = {(x.file_path, x.line_no) for x in joins.enrich_join(c, r).collect()}
    assert j1 <= j2 <= j3


def test_converged_fit_is_a_fixed_point(spark, data_root):
    c = catalog.cities(spark, f"{data_root}/sf0.01")
    model = catalog.population_model(spark, f"{data_root}/sf0.01")
    assert model.converged
    cells = medoids.cells_of(cluster.reduce_values(c, F.col("population").cast("double")), ["x"])
    again, sizes = cells.round(np.array(model.pivots)[:, None])
    assert again.ravel().tolist() == model.pivots and sizes.tolist() == model.sizes
    values = {r.x for r in cells.points.select("x").collect()}
    assert set(model.pivots) <= values


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append((sorted(tuple(r) for r in catalog.population_class_stats(spark, d).collect()),
                        [tuple(r) for r in catalog.top_k_cities(spark, d).orderBy("rank").collect()],
                        sorted(tuple(r) for r in catalog.sorted_clean_cities(spark, d).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
