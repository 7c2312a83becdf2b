"""The typed table under daily runs.  All deliveries are made up for the tests."""

import datetime as dt
import os

from citylens.plans import catalog
from citylens.sources.city_table import CityTable, refresh_daily
from citylens.sources.city_lines import parse_city_records
from citylens.sources.typed_store import build_typed_lines
from tests.fixtures import CITY_LINES, T0, city_lines_df


def _day(n, hours=0):
    return T0 + dt.timedelta(days=n, hours=hours)


def _records(df):
    return sorted(map(str, df.collect()))


def test_only_new_deliveries_are_parsed_and_readers_finish(spark, tmp_folder):
    parsed = []

    def parse(lines):
        parsed.append(sorted(r.file_path for r in lines.select("file_path").distinct().collect()))
        return parse_city_records(lines)

    table = CityTable(spark, tmp_folder + "/cities", parse)
    a, b = (city_lines_df(spark, CITY_LINES, file_path=f"cities/{n}.txt") for n in "ab")
    assert table.refresh(a) and table.refresh(b)
    first_parts = {r.file_path: r.part for r in table.files().collect()}
    reader = table.read()
    before = _records(reader)
    shorter = city_lines_df(spark, CITY_LINES[:2], file_path="cities/b.txt", landed_at=_day(1))
    assert table.refresh(b.union(a).union(shorter))
    assert parsed == [[], ["cities/a.txt"], ["cities/b.txt"], ["cities/b.txt"]]
    assert {r.file_path: r.part for r in table.files().collect()}["cities/a.txt"] == first_parts["cities/a.txt"]
    assert _records(reader) == before
    assert _records(table.read()) == _records(parse_city_records(a.union(b).union(shorter)))
    assert not table.refresh(a.union(b).union(shorter)) and not table.refresh(b)

    old = f"{tmp_folder}/cities/data/{first_parts['cities/b.txt']}"
    assert os.path.exists(old) and table.unused_files() == [old]
    table.refresh(city_lines_df(spark, [], file_path="cities/c.txt"))
    assert not os.path.exists(old) and old not in table.unused_files()
    assert [tuple(r)[3:] for r in table.log().orderBy("landed_at", "file_path").collect()] == [
        (9, 0, 9), (9, 0, 18), (0, 0, 11), (2, 9, 11)]


def test_lines_are_shuffled_once_and_sorted_only_then(spark):
    twice = city_lines_df(spark, CITY_LINES).union(city_lines_df(spark, CITY_LINES))
    typed = build_typed_lines(twice)
    assert typed.count() == 9
    steps = typed._jdf.queryExecution().sparkPlan().toString()
    plan = typed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange ") == 1 and "Join" not in steps
    assert "Sort [" not in plan.split("Exchange ")[1]


def test_jobs_parse_only_files_added_to_the_input(spark, tmp_folder):
    source = f"{tmp_folder}/data/city_lines.parquet"
    city_lines_df(spark, CITY_LINES).coalesce(1).write.parquet(source)
    assert catalog.cities(spark, f"{tmp_folder}/data").count() == 9
    kept = set(catalog.cities(spark, f"{tmp_folder}/data").inputFiles())
    city_lines_df(spark, CITY_LINES[:4], file_path="cities/f2.txt").coalesce(1).write.mode("append").parquet(source)
    now = catalog.cities(spark, f"{tmp_folder}/data")
    assert kept < set(now.inputFiles()) and now.count() == 13
    # A delivery whose lines arrive in two input files, and an input that was replaced.
    city_lines_df(spark, CITY_LINES, file_path="cities/f2.txt").coalesce(1).write.mode("append").parquet(source)
    assert catalog.cities(spark, f"{tmp_folder}/data").count() == 18
    city_lines_df(spark, CITY_LINES[:1]).write.mode("overwrite").parquet(source)
    assert catalog.cities(spark, f"{tmp_folder}/data").count() == 1


def test_daily_runs_follow_the_laws(spark, data_root, tmp_folder):
    lines = spark.read.parquet(f"{data_root}/sf0.001/city_lines.parquet")
    table = CityTable(spark, tmp_folder + "/cities")
    refresh_daily(table, lines)
    assert _records(table.read()) == _records(catalog.cities(spark, f"{data_root}/sf0.001"))
    log = table.log().collect()
    total = 0
    for day in sorted({r.run_date for r in log}):
        run = [r for r in log if r.run_date == day]
        total += sum(r.records - r.replaced for r in run)
        assert {r.total for r in run} == {total} and all(r.landed_at.date() == day for r in run)
    refresh_daily(table, lines)
    assert table.log().count() == len(log)
