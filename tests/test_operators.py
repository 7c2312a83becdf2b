"""Operators on the small hand-made city and region files."""

import numpy as np
from pyspark.sql import functions as F
from citylens.operators import cluster, joins, quality, ranking
from citylens.sources.city_lines import parse_city_records
from citylens.sources.regions import parse_region_records
from tests.fixtures import CITY_LINES, REGION_LINES, city_lines_df, region_lines_df


def _cities(spark, lines=CITY_LINES):
    return parse_city_records(city_lines_df(spark, lines))


def _regions(spark):
    return parse_region_records(region_lines_df(spark, REGION_LINES))


def test_clean_and_counters(spark):
    c = _cities(spark)
    kept = quality.clean_cities(c).collect()
    assert sorted(r.city or "" for r in kept) == ["", "alpha", "beta", "delta", "echo", "echo", "foxtrot"]
    row = quality.quality_counters(c).collect()[0]
    assert (row.nb_cities, row.nb_pop, row.total_pop) == (8, 7, 2152006)


def test_top_k_ties_and_prefix(spark):
    # Made-up ranking rows: equal populations, repeated pairs, a name with two populations.
    lines = ["aa,b,B,01,100,1,1", "aa,a,A,01,100,1,1", "aa,a,A,01,100,1,1", "aa,a,A,01,50,1,1",
             "aa,c,C,01,70,1,1", "aa,Z,Z,01,100,1,1", "aa,z,Z,01,100,1,1"]
    c = _cities(spark, lines)
    top = [(r["rank"], r.city, r.population) for r in ranking.top_k_cities(c, 10).collect()]
    assert top == [(1, "z", 100), (2, "b", 100), (3, "a", 100), (4, "Z", 100), (5, "c", 70), (6, "a", 50)]
    for k in range(0, 7):
        assert [tuple(r) for r in ranking.top_k_cities(c, k).collect()] == [tuple(r) for r in
                                                                           ranking.top_k_cities(c, 10).collect()][:k]


def test_top_k_per_group_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [("HOT" if rng.random() < 0.6 else f"c{rng.integers(5)}", int(rng.integers(1, 40)),
             f"n{rng.integers(30)}") for _ in range(2000)]
    df = spark.createDataFrame(rows, "country string, population bigint, city string")
    got = {(r.country, r["rank"]): (r.population, r.city) for r in ranking.top_k_per_group(
        df, ["country"], ["population", "city"], [F.col("population").desc(), F.col("city").desc()], 10).collect()}
    want = {}
    for country in {r[0] for r in rows}:
        pairs = sorted({(p, n) for c, p, n in rows if c == country}, reverse=True)[:10]
        for i, pair in enumerate(pairs, start=1):
            want[(country, i)] = pair
    assert got == want


def test_join_flavours(spark):
    c, r = _cities(spark), _regions(spark)
    lookup = sorted(x.city for x in joins.lookup_join(c, r).collect())
    assert lookup == ["alpha", "beta", "gamma"]
    assert joins.sorted_join(c, r).count() == 6
    assert joins.enrich_join(c, r).count() == 7
    assert joins.lookup_join(c, r, "left").count() == c.count()


def test_duplicate_lookup_keys_choose_smallest_name(spark):
    r = parse_region_records(region_lines_df(spark, ["AA,01,Zeta", "aa,01,Alpha", "AA,01,", ",,Blank", ",,Empty"]))
    dup = {(x.country, x.region): (x.lines, x.distinct_names, x.chosen_name)
           for x in joins.duplicate_region_keys(r).collect()}
    assert dup == {("AA", "01"): (3, 2, "Alpha"), ("", ""): (2, 2, "Blank")}


def _brute_fit(values, k, tol, max_rounds=100):
    seen, seeds = set(), []
    for v in values:
        if v not in seen:
            seen.add(v)
            seeds.append(v)
        if len(seeds) == k:
            break
    p = sorted(seeds)
    x = np.array(values, dtype=float)
    for rnd in range(1, max_rounds + 1):
        d = np.abs(x[:, None] - np.array(p)[None, :])
        c = d.argmin(axis=1)
        new = []
        for i in range(k):
            m = x[c == i]
            mean = m.mean()
            cand = sorted(set(m), key=lambda v: (abs(v - mean), v))
            new.append(cand[0])
        moved = max(abs(a - b) for a, b in zip(new, p))
        p = new
        if moved <= tol:
            return sorted(p), rnd, True
    return sorted(p), max_rounds, False


def test_fit_matches_brute_force(spark, tmp_folder):
    rng = np.random.default_rng(7)
    values = [int(v) for v in rng.integers(0, 300, 400)] + [5000, 5001, 9000]
    lines = [f"aa,c{i},C,01,{v},1.0,2.0" for i, v in enumerate(values)]
    c = _cities(spark, lines)
    want_p, want_rounds, want_conv = _brute_fit([float(v) for v in values], 4, 0.0)
    log = cluster.PivotLog(spark, tmp_folder + "/rounds")
    fit = cluster.fit(c, F.col("population").cast("double"), 4, ["file_path", "line_no"], log=log)
    assert (fit.pivots, fit.rounds, fit.converged) == (want_p, want_rounds, want_conv)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    stopped = cluster.fit(c, F.col("population").cast("double"), 4, ["file_path", "line_no"],
                          log=cluster.PivotLog(spark, tmp_folder + "/r2"), stop_after=2)
    assert stopped.rounds == 2
    resumed = cluster.fit(c, F.col("population").cast("double"), 4, ["file_path", "line_no"],
                          log=cluster.PivotLog(spark, tmp_folder + "/r2"))
    assert (resumed.pivots, resumed.sizes, resumed.rounds) == (fit.pivots, fit.sizes, fit.rounds)
    assert sum(fit.sizes) == len(values)


def test_seeds_need_k_distinct_values(spark):
    c = _cities(spark, ["aa,a,A,01,5,1,1", "aa,b,B,01,5,1,1"])
    try:
        cluster.seed_values(c, F.col("population").cast("double"), ["file_path", "line_no"], 2)
    except ValueError:
        return
    raise AssertionError("expected a ValueError")


def test_nearest_ties_go_to_smaller_pivot(spark):
    df = spark.createDataFrame([(5.0,), (15.0,), (None,)], "x double")
    got = [r.c for r in df.select(cluster.nearest_cluster(F.col("x"), [0.0, 10.0, 20.0]).alias("c")).collect()]
    assert got == [0, 1, None]


def test_rebalance_keeps_rows_in_equal_partitions(spark, data_root):
    from pyspark.sql import functions as F

    from citylens.operators.partitions import rebalance, rebalance_report
    from citylens.plans import catalog

    c = catalog.cities(spark, f"{data_root}/sf0.01")
    moved = rebalance(c, 4)
    sizes = [r["n"] for r in moved.groupBy(F.spark_partition_id().alias("p"))
             .agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= c.rdd.getNumPartitions()
    assert sorted(tuple(r) for r in moved.collect()) == sorted(tuple(r) for r in c.collect())
    report = rebalance_report(c, 4).collect()[0]
    assert (report.partitions_after, report.rows) == (4, c.count())
