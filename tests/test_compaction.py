"""Compaction of append-only delivery tables.  Deliveries are made up for the test."""

import datetime as dt
from citylens.sources.filesystem import file_sizes
from citylens.streaming import city_jobs
from tests.fixtures import T0, city_lines_df


def _landed(spark, name, day):
    return city_lines_df(spark, [f"aa,{name}{day},X,01,5,1.0,2.0"], f"cities/{name}.txt", T0 + dt.timedelta(days=day))


def _lines(rows):
    return sorted((r.line[3:5], r.deliveries) for r in rows.where("line_no = 2").collect())


def _data(table):
    return {name for name in file_sizes(f"{table}/data") if name.endswith(".parquet")}


def test_stream_compacts_its_table(spark, tmp_folder):
    landing, table = tmp_folder + "/landing", tmp_folder + "/t"
    for day in range(4):
        _landed(spark, "a", day).coalesce(1).write.mode("append").parquet(landing)
        city_jobs.ingest_city_files(spark, landing, table, tmp_folder + "/ck", compact_every=2)
    assert [r.city for r in city_jobs.read_city_table(spark, table).collect()] == ["a3"]
    assert len({name.split("/")[0] for name in _data(table)}) == 4
