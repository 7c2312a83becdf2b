"""Streaming jobs with a stop and restart converge to the batch results.

Deliveries are made up for the test: three files, one delivered twice, one line read twice.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from citylens.sources.regions import parse_region_records
from citylens.streaming import city_jobs, other_jobs
from tests.fixtures import CITY_LINES, HEADER, REGION_LINES, T0, region_lines_df

UTC = dt.timezone.utc


def _deliveries():
    files = {
        "c/a.txt": CITY_LINES[:4],
        "c/b.txt": CITY_LINES[4:],
        "c/c.txt": ["zz,zulu,Zulu,01,123456,1.0,2.0", "zz,yank,Yank,01,77,1.0,"],
    }
    out = []
    for n, (path, body) in enumerate(files.items()):
        out.append((path, T0 + dt.timedelta(hours=n), [HEADER] + body))
    out.append(("c/a.txt", T0 + dt.timedelta(days=2), [HEADER] + files["c/a.txt"]))
    return out


def _land(folder, deliveries, start):
    os.makedirs(folder, exist_ok=True)
    for seq, (path, landed, lines) in enumerate(deliveries, start=start):
        rows = [(path, i, line, T0, landed) for i, line in enumerate(lines, start=1)]
        if path == "c/b.txt":
            rows.append(rows[2])
        cols = list(zip(*rows))
        ts = pa.timestamp("us", tz="UTC")
        table = pa.table({
            "file_path": pa.array(cols[0]), "line_no": pa.array(cols[1], pa.int64()),
            "line": pa.array(cols[2]),
            "written_at": pa.array([t.replace(tzinfo=UTC) for t in cols[3]], ts),
            "landed_at": pa.array([t.replace(tzinfo=UTC) for t in cols[4]], ts)})
        name = os.path.join(folder, f"d-{seq:04d}.parquet")
        pq.write_table(table, name)
        os.utime(name, (1_700_000_000 + seq, 1_700_000_000 + seq))


def _batch_lines(spark):
    rows = [(p, i, line, T0, landed) for p, landed, lines in _deliveries()
            for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string, "
                                       "written_at timestamp, landed_at timestamp")


def _jobs_per_batch(spark, run):
    """Spark jobs that ``run`` started, for each batch of its stream."""
    tracker = spark.sparkContext.statusTracker()
    query = run()
    batches = [p for p in query.recentProgress if p["numInputRows"]]
    return len(tracker.getJobIdsForGroup(str(query.runId))) / len(batches)


def test_a_batch_of_tree_files_is_one_job(spark, tmp_folder):
    # Made-up files: without a last newline, with CRLF, empty and hidden ones.
    texts = {"a/one.txt": b"x\ny", "b/two.txt": b"p\r\n\nq\n", "b/empty.txt": b"", "b/.hidden": b"no\n",
             "c/d/three.log": b"z\n"}
    for n, (name, text) in enumerate(texts.items()):
        path = f"{tmp_folder}/tree/inbox/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(text)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    jobs = _jobs_per_batch(spark, lambda: other_jobs.ingest_tree_files(
        spark, tmp_folder + "/tree", tmp_folder + "/lines", tmp_folder + "/ck", max_files_per_trigger=2))
    assert jobs == 1
    assert sorted(tuple(r) for r in other_jobs.read_tree_lines(spark, tmp_folder + "/lines").collect()) == [
        ("inbox/a/one.txt", 1, "x"), ("inbox/a/one.txt", 2, "y"), ("inbox/b/two.txt", 1, "p"),
        ("inbox/b/two.txt", 2, ""), ("inbox/b/two.txt", 3, "q"), ("inbox/c/d/three.log", 1, "z")]


def test_a_batch_writes_records_in_one_job(spark, tmp_folder):
    _land(tmp_folder + "/landing", _deliveries()[:2], 0)
    jobs = _jobs_per_batch(spark, lambda: city_jobs.ingest_city_files(
        spark, tmp_folder + "/landing", tmp_folder + "/table", tmp_folder + "/ck", max_files_per_trigger=1))
    assert jobs <= 3  # two of them gather the log of deliveries


def test_a_batch_logs_its_deliveries_while_it_writes(spark, tmp_folder):
    # Made-up deliveries; the second has only a header, so it empties its file.
    first = _deliveries()[0]
    _land(tmp_folder + "/landing", [first, (first[0], T0 + dt.timedelta(days=1), [HEADER])], 0)
    jobs = _jobs_per_batch(spark, lambda: city_jobs.ingest_city_files(
        spark, tmp_folder + "/landing", tmp_folder + "/table", tmp_folder + "/ck", max_files_per_trigger=1))
    assert jobs == 1
    assert city_jobs.read_city_table(spark, tmp_folder + "/table").count() == 0


def test_enrichment_without_any_region_still_logs_deliveries(spark, tmp_folder):
    _land(tmp_folder + "/landing", _deliveries()[:2], 0)
    regions = parse_region_records(region_lines_df(spark, REGION_LINES))
    regions.where("false").write.parquet(tmp_folder + "/regions")
    city_jobs.region_enrichment(spark, tmp_folder + "/landing", spark.read.parquet(tmp_folder + "/regions"),
                                tmp_folder + "/out", tmp_folder + "/ck")
    assert spark.read.parquet(tmp_folder + "/out/rows/deliveries/*").select("file_path").distinct().count() == 2
    assert city_jobs.read_enriched(spark, tmp_folder + "/out").count() == 0
