"""Laws of the random word and point generators."""

from collections import Counter

from pyspark.sql import functions as F

from citylens.operators import points, words


def _splits_into(word: str, n: int) -> bool:
    """Whether ``word`` is a concatenation of exactly ``n`` listed syllables."""
    reach = {(0, 0)}
    for _ in range(n):
        reach = {(i + len(s), c + 1) for i, c in reach for s in words.SYLLABLES if word.startswith(s, i)}
    return (len(word), n) in reach


def test_words_laws(spark):
    reqs = spark.createDataFrame([(i, n) for i, n in enumerate([3, 0, -2, None, 12, 1] * 300)] + [(0, 3)],
                                 "request_id bigint, n_syllables int")
    got = words.random_words(reqs).collect()
    assert len(got) == 1800
    for r in got:
        if r.n_syllables is None:
            assert r.word is None
        elif r.n_syllables <= 0:
            assert r.word == ""
        else:
            assert _splits_into(r.word, r.n_syllables), (r.word, r.n_syllables)
    one = spark.range(20000).select(F.col("id").alias("request_id"), F.lit(1).alias("n_syllables"))
    singles = [r.word for r in words.random_words(one).collect()]
    counts = Counter(singles)
    assert set(counts) <= set(words.SYLLABLES)
    expected = len(singles) / 46
    sd = (expected * (1 - 1 / 46)) ** 0.5
    assert all(abs(counts[s] - expected) <= 5 * sd for s in words.SYLLABLES)


def test_words_do_not_depend_on_partitioning(spark):
    reqs = spark.range(500).select(F.col("id").alias("request_id"), (F.col("id") % 7).cast("int").alias("n_syllables"))
    a = dict(words.random_words(reqs.repartition(1)).select("request_id", "word").collect())
    b = dict(words.random_words(reqs.repartition(13)).select("request_id", "word").collect())
    assert a == b


def test_points_generator(spark):
    p = points.random_points(spark, 4, 2500, seed=42)
    rows = p.collect()
    assert len(rows) == 10000 and {r.split for r in rows} == {0, 1, 2, 3}
    assert all(0 <= r.x < 1 and 0 <= r.y < 1 for r in rows)
    assert sorted(r.seq for r in rows if r.split == 2) == list(range(1, 2501))
    again = {r.point_id: (r.x, r.y) for r in points.random_points(spark, 4, 2500, seed=42).repartition(3).collect()}
    assert again == {r.point_id: (r.x, r.y) for r in rows}
    est = points.pi_estimate(p).collect()[0].pi
    se = 4 * (0.785 * 0.215 / 10000) ** 0.5
    assert abs(est - 3.14159) < 5 * se


def test_disc_edge_points(spark):
    df = spark.createDataFrame([(0, 1.0, 0.0), (0, 0.0, 0.0), (1, 0.5, 0.5), (1, 0.0, 1.0)], "split int, x double, y double")
    assert tuple(points.disc_counts(df).collect()[0]) == (2, 2)
    assert tuple(points.pi_estimate(df).collect()[0]) == (4, 4, 4.0)
    per = {r.split: (r.points, r.inside, r.on_edge) for r in points.disc_counts_per_split(df).collect()}
    assert per == {0: (2, 1, 1), 1: (2, 1, 1)}
    empty = df.where("x > 5")
    assert points.pi_estimate(empty).collect()[0].pi is None


def test_runs_of_many_splits_are_cut_into_ranges(spark, monkeypatch):
    """Made-up runs: the ranges that splits are cut into do not change the points."""
    runs = spark.createDataFrame([(1, 5, 7, 3), (2, 5, 6, 2), (3, 1, 0, 4)],
                                 "run_id long, seed long, splits int, points_per_split int")
    whole = sorted(map(tuple, points.points_of_runs(runs).collect()))
    monkeypatch.setattr(points, "SPLITS_PER_RANGE", 3)
    assert sorted(map(tuple, points.points_of_runs(runs).collect())) == whole
    assert [r[:3] for r in whole] == [(1, a, b) for a in range(7) for b in (1, 2, 3)] + [(2, a, b) for a in range(6) for b in (1, 2)]
