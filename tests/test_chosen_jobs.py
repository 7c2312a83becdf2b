"""Jobs whose classes, columns or runs the caller chooses, on small made-up rows."""

import datetime as dt
from math import floor

from pyspark.sql import functions as F

from citylens.operators import cluster, points, redeliveries


def test_points_of_runs(spark, monkeypatch):
    monkeypatch.setattr(points, "POINTS_PER_BLOCK", 700)
    runs = spark.createDataFrame([(1, 7, 3, 1500), (2, 7, 3, 1500), (3, 8, 2, 1400), (4, 1, 0, 5), (5, 1, 5, -1)],
                                 "run_id bigint, seed bigint, splits int, points_per_split int")
    rows = points.points_of_runs(runs).collect()
    of = {n: {(r.split, r.seq): (r.x, r.y) for r in rows if r.run_id == n} for n in (1, 2, 3)}
    assert len(rows) == 4500 * 2 + 2800 and of[1] == of[2]
    assert set(of[3]) == {(s, i) for s in range(2) for i in range(1, 1401)}
    assert len(set(of[1].values()) | set(of[3].values())) == 4500 + 2800
    for report in points.disc_report(points.points_of_runs(runs)).collect():
        n = report.inside + report.outside
        assert abs(report.pi / 4 - 0.7854) < 5 * (0.7854 * 0.2146 / n) ** 0.5


def test_redeliveries_are_compared_with_the_one_before(spark):
    first, second, third = (dt.datetime(2026, 3, day) for day in (1, 2, 3))
    rows = [("a", first, 1, "x\r"), ("a", first, 2, "y"), ("a", first, 3, "z"),
            ("a", second, 1, "x"), ("a", second, 2, "Y"), ("a", second, 2, "Y"),
            ("a", third, 1, "x"), ("a", third, 2, "Y"), ("a", third, 3, "z"), ("b", first, 1, "x")]
    lines = spark.createDataFrame(rows, "file_path string, landed_at timestamp, line_no bigint, line string")
    delivered = redeliveries.deliveries(lines)
    changes = redeliveries.changed_lines(lines, delivered)
    assert {(r.landed_at, r.line_no, r.change, r.old_line, r.new_line) for r in changes.collect()} == {
        (second, 2, "changed", "y", "Y"), (second, 3, "removed", "z", None), (third, 3, "added", None, "z")}
    assert {tuple(r) for r in redeliveries.redelivery_counts(delivered, changes).collect()} == {
        ("a", second, first, 1, 1, 0, 1), ("a", third, second, 2, 0, 1, 0)}


def test_models_are_named_by_the_records_they_were_fitted_on(spark, tmp_folder):
    rows = [("f", i, float(v)) for i, v in enumerate([1, 2, 3, 50, 51, 52])]
    records = spark.createDataFrame(rows, "file_path string, line_no bigint, v double")

    def digest(df):
        return cluster.records_digest(df, F.col("v"), ["file_path", "line_no"])

    same = digest(records.orderBy(F.desc("v")).repartition(5))
    assert digest(records) == same
    assert digest(records.where("line_no < 5")) != same
    assert digest(records.withColumn("v", F.when(F.col("line_no") == 3, 49.0).otherwise(F.col("v")))) != same
    store = cluster.ModelStore(tmp_folder)
    fit = cluster.fit(records, F.col("v"), 2, ["file_path", "line_no"])
    store.publish("m", same, fit)
    assert store.load("m", same).pivots == fit.pivots == [2.0, 51.0]
    assert store.load("m", "other") is None


def test_near_ties_go_to_the_smaller_value(spark):
    values = spark.createDataFrame([(0.0,), (5.0000001,), (4.9999,), (5.1,), (10.0,), (None,)], "x double")
    got = {r.x: r.cluster for r in cluster.label(values, F.col("x"), [0.0, 10.0], True, tie=1e-6).collect()}
    assert got == {0.0: 0, 5.0000001: 0, 4.9999: 0, 5.1: 1, 10.0: 1, None: None}
    exact = {r.x: r.cluster for r in cluster.label(values, F.col("x"), [0.0, 10.0], True).collect()}
    assert exact[5.0000001] == 1
