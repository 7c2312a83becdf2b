"""Late, changed and odd input.  All rows and files here are made up for the tests."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F
from citylens.plans import catalog
from citylens.plans.oracle import ORACLE_SQL
from citylens.plans.outputs import read_delimited, write_delimited
from citylens.sources.city_lines import parse_city_records
from citylens.sources.filesystem import arrow_uri
from citylens.streaming import city_jobs, other_jobs
from tests.fixtures import T0, city_lines_df


def _write(root, name, data):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "wb") as f:
        f.write(data)


def test_delimited_text_keeps_tabs_breaks_and_backslashes(spark, tmp_folder):
    rows = [(1, "a\tb"), (2, "c\\td\\"), (3, "e\nf\r"), (4, None), (5, "\\\\n\\"), (6, 'q"uote')]
    df = spark.createDataFrame(rows, "pos long, city string").repartition(4)
    write_delimited(df, tmp_folder + "/out", header=True, order_by=[F.col("pos")], single_file=True)
    assert [tuple(r) for r in read_delimited(spark, tmp_folder + "/out", df.schema, header=True)
            .orderBy("pos").collect()] == rows


def test_redelivery_without_kept_rows_empties_its_file(spark, tmp_folder):
    landing, out = tmp_folder + "/landing", tmp_folder + "/out"
    for day, lines in enumerate((["aa,x,X,01,5,1.0,2.0"], ["aa,x,X,01,,1.0,2.0"])):
        city_lines_df(spark, lines, landed_at=T0 + dt.timedelta(days=day)).coalesce(1).write.mode("append").parquet(landing)
        city_jobs.clean_cities(spark, landing, out, tmp_folder + "/ck")
        assert city_jobs.read_appended(spark, out).count() == 1 - day


def test_stream_reads_files_with_old_timestamps(spark, tmp_folder):
    out, ck = tmp_folder + "/out", tmp_folder + "/ck"
    for name, age in (("new.txt", 0), ("old.txt", 30 * 86400)):
        _write(tmp_folder, f"inbox/{name}", name.encode())
        stamp = dt.datetime.now().timestamp() - age
        os.utime(f"{tmp_folder}/inbox/{name}", (stamp, stamp))
        other_jobs.ingest_tree_files(spark, tmp_folder, out, ck)
    assert {r.line for r in other_jobs.read_tree_lines(spark, out).collect()} == {"new.txt", "old.txt"}


def test_object_store_schemes():
    assert arrow_uri("s3a://bucket/a") == "s3://bucket/a" and arrow_uri("hdfs://n/a") == "hdfs://n/a"


def test_lines_missing_from_a_redelivery_are_gone(spark, tmp_folder):
    """The second delivery of f1 lacks its last two lines; batch, stream and SQL agree on that."""
    repeated = "aa,beta,Beta,01,999,11.0,21.0"
    first = city_lines_df(spark, ["aa,alpha,Alpha,01,1000,10.5,20.25", repeated, repeated])
    later = city_lines_df(spark, ["aa,alpha,Alpha,01,1000,10.5,20.25"], landed_at=T0 + dt.timedelta(days=1))
    header_only = city_lines_df(spark, [], file_path="cities/f2.txt", landed_at=T0 + dt.timedelta(days=1))
    f2 = city_lines_df(spark, [repeated], file_path="cities/f2.txt")
    lines = first.union(later).union(f2).union(header_only)
    lines.coalesce(1).write.parquet(f"{tmp_folder}/data/city_lines.parquet")
    data = f"{tmp_folder}/data"
    assert [r.city for r in parse_city_records(lines).collect()] == ["alpha"]
    assert [r.city for r in catalog.clean_cities(spark, data).collect()] == ["alpha"]
    assert catalog.duplicate_city_lines(spark, data).count() == 0
    con = duckdb.connect()
    con.execute(f"CREATE VIEW city_lines AS SELECT * FROM read_parquet('{data}/city_lines.parquet/*.parquet')")
    assert [r[1] for r in con.execute(ORACLE_SQL["clean_cities"]).fetchall()] == [2]
    city_jobs.clean_cities(spark, f"{data}/city_lines.parquet", tmp_folder + "/out", tmp_folder + "/ckpt",
                           available_now=True)
    assert [r.city for r in city_jobs.read_appended(spark, tmp_folder + "/out").collect()] == ["alpha"]
