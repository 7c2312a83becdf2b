"""Text scans with positions, file jobs and the delimited writer.  Files are made up here."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from citylens.plans.outputs import read_delimited, write_delimited
from citylens.sources.city_lines import HEADER


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def _py_lines(data: bytes):
    parts = data.split(b"\n")
    if parts and parts[-1] == b"":
        parts.pop()
    out = []
    for raw in parts:
        if raw.endswith(b"\r"):
            raw = raw[:-1]
        out.append(raw.decode("utf-8", errors="replace"))
    return out


def _tree(root):
    content = {
        "inbox/a/one.txt": b"first\r\nsecond\n\nlast without newline",
        "inbox/a/b/c/two.csv": b"x,y\n" * 3,
        "inbox/empty.txt": b"",
        "inbox/latin.log": "café\n".encode("latin-1") + b"\xed\xa0\x80y\n",
        "inbox/.hidden.swp": b"secret\n",
        "inbox/a/_SUCCESS": b"",
        "inbox/big.txt": b"".join(f"line {i}\n".encode() for i in range(20000)),
    }
    for rel, data in content.items():
        _write(root, rel, data)
    return content


def test_delimited_round_trip(spark, tmp_folder):
    schema = T.StructType([T.StructField("pos", T.LongType()), T.StructField("city", T.StringType()),
                           T.StructField("latitude", T.DoubleType()), T.StructField("population", T.LongType())])
    rows = [(1, "a b", 0.0001, 5), (2, None, 1.5e-9, None), (3, "c'd", 12345678.5, 7), (4, "x", -90.0, 0)]
    df = spark.createDataFrame(rows, schema)
    out = tmp_folder + "/tsv"
    write_delimited(df, out, header=True, order_by=[F.col("pos")], single_file=True)
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as f:
        text = f.read().splitlines()
    assert text[0] == "pos\tcity\tlatitude\tpopulation" and "E" not in "".join(text[1:])
    assert [int(line.split("\t")[0]) for line in text[1:]] == [1, 2, 3, 4]
    back = read_delimited(spark, out, schema, header=True).orderBy("pos").collect()
    assert [tuple(r) for r in back] == rows


def test_raw_text_to_jobs(spark, tmp_folder):
    from citylens.plans import catalog, loading
    from tests.fixtures import CITY_LINES, HEADER, REGION_LINES

    # Made-up city and region files in the original comma-separated layout.
    _write(tmp_folder, "raw/cities/part-a.txt", ("\r\n".join([HEADER] + CITY_LINES[:5]) + "\r\n").encode())
    _write(tmp_folder, "raw/cities/more/part-b.txt", "\n".join([HEADER] + CITY_LINES[5:]).encode())
    _write(tmp_folder, "raw/regions/regions.txt", ("\n".join(REGION_LINES) + "\n").encode())
    data = tmp_folder + "/data"
    loading.load_city_text(spark, tmp_folder + "/raw/cities", data)
    loading.load_region_text(spark, tmp_folder + "/raw/regions", data)
    loading.generate_points(spark, data, 2, 500, 7)
    loading.load_word_requests(spark, [3, 0, 2], data)
    hist = {r["class"]: r["count"] for r in catalog.population_class_counts(spark, data).collect()}
    assert hist == {10: 1, 1000: 1, 10000: 1, 100000: 3, 10000000: 1}
    assert catalog.sorted_region_join(spark, data).count() == 6
    assert catalog.pi_estimate(spark, data).collect()[0].total == 1000
    assert sorted(r.n_syllables for r in catalog.random_words(spark, data).collect()) == [0, 2, 3]


def test_delimited_multi_part_keeps_order(spark, tmp_folder):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("pos"),
                                     F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id").cast("string")).alias("name"))
    schema = T.StructType([T.StructField("pos", T.LongType()), T.StructField("name", T.StringType())])
    out = tmp_folder + "/multi"
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_delimited(df.repartition(6), out, header=True, order_by=[F.col("pos")])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    parts = sorted(n for n in os.listdir(out) if n.startswith("part-"))
    assert len(parts) > 1
    body = []
    for n in parts:
        with open(os.path.join(out, n)) as f:
            lines = f.read().splitlines()
        assert lines[0] == "pos\tname"
        body += [int(x.split("\t")[0]) for x in lines[1:]]
    assert body == sorted(body) == list(range(5000))
    back = read_delimited(spark, out, schema, header=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_single_file_joins_ordered_parts(spark, tmp_folder):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3000).alias("pos"),
                                     F.expr("if(id % 500 = 0, repeat('é', 800000), if(id % 7 = 0, null, 'a'))").alias("name"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_delimited(df.repartition(5), tmp_folder + "/one", header=True, order_by=[F.col("pos")], single_file=True)
        write_delimited(df.limit(0), tmp_folder + "/none", header=True, order_by=[F.col("pos")], single_file=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")

    def content(folder):
        part, = (n for n in os.listdir(folder) if n.startswith("part-"))
        with open(os.path.join(folder, part), encoding="utf-8") as f:
            return f.read()

    rows = sorted((r.pos, r.name) for r in df.collect())
    assert content(tmp_folder + "/one") == "pos\tname\n" + "".join(f"{p}\t{n or ''}\n" for p, n in rows)
    assert content(tmp_folder + "/none") == "pos\tname\n"


def test_single_file_output_is_in_position_order(spark, data_root):
    import glob

    from citylens.plans import catalog
    from citylens.session import checkpoint_root

    rows = catalog.write_delimited_output(spark, f"{data_root}/sf0.01")
    assert rows.count() > 0
    newest = max(glob.glob(f"{checkpoint_root(spark)}/citylens/clean_cities_tsv-*"), key=os.path.getmtime)
    parts = [n for n in os.listdir(newest) if n.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(newest, parts[0]), encoding="utf-8") as f:
        lines = f.read().split("\n")
    assert lines[0] == "pos\tcity\tlatitude\tlongitude\tpopulation"
    positions = [int(line.split("\t")[0]) for line in lines[1:] if line]
    assert positions == list(range(1, len(positions) + 1))
