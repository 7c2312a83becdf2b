"""Command line: load raw inputs into a data folder, or run one job of the catalog on it.

    python -m citylens load /data/cities --cities raw/cities --regions raw/regions
    python -m citylens load /data/cities --points 2 100000 42 --words 3 5 8
    python -m citylens population_class_stats /data/cities --show 20
    python -m citylens top_k_cities /data/cities --out /data/reports/top_k --format parquet
    python -m citylens kmeans_sum_fit /data/cities --set k=3 --set columns=latitude,longitude
    python -m citylens stream population_class_stats /landing /out/hist /ckpt/hist --once
    python -m citylens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs():
    from citylens.plans import catalog

    skip = {"cities", "regions", "clean_cities_run", "sorted_clean_rows", "fit_population", "fit_sum",
            "population_model", "load_table", "checkpoint_root", "scratch_dir", "stored_cities",
            "stored_data_lines", "read_delimited", "write_delimited", "rebalance_report"}
    jobs = {}
    for name, fn in vars(catalog).items():
        if name.startswith("_") or name in skip or not inspect.isfunction(fn):
            continue
        if fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            jobs[name.removesuffix("_job")] = fn
    return jobs


def _settings(job) -> dict:
    """Parameters of a job that a user may set, with their defaults."""
    return {p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="citylens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with city_lines.parquet, region_lines.parquet, ...")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, such as k, step or columns (see --list)")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--cities", help="load: folder of city text files to append as a delivery")
    parser.add_argument("--regions", help="load: folder of region lookup files (replaces the lookup)")
    parser.add_argument("--points", nargs=3, type=int, metavar=("SPLITS", "PER_SPLIT", "SEED"),
                        help="load: generate the point table")
    parser.add_argument("--words", nargs="+", type=int, metavar="N", help="load: word lengths to request")
    parser.add_argument("stream_args", nargs="*", help=argparse.SUPPRESS)
    parser.add_argument("--once", action="store_true",
                        help="stream: process what has landed, then stop")
    parser.add_argument("--regions-dir", help="stream region_enrichment: data folder with region_lines")
    args = parser.parse_args(argv)
    if args.job == "load":
        return _load(args, parser)
    if args.job == "stream":
        return _stream(args, parser)
    if args.stream_args:
        parser.error(f"unexpected arguments: {' '.join(args.stream_args)}")
    jobs = _jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            settings = " ".join(f"{p}={v}" for p, v in _settings(fn).items())
            print(f"{name:45s} {doc}" + f" [{settings}]" * bool(settings))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    defaults, chosen = _settings(jobs[args.job]), {}
    for name, _, value in (text.partition("=") for text in args.set):
        if name not in defaults:
            parser.error(f"{args.job} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}")
        chosen[name] = type(defaults[name])(value)
    from citylens.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir, **chosen)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv"
         else getattr(writer, args.format)(args.out))
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


STREAMS = {
    "ingest_city_files": ("city_jobs", "ingest_city_files", "read_city_table"),
    "clean_cities": ("city_jobs", "clean_cities", "read_appended"),
    "quality_counters": ("city_jobs", "quality_counters", "read_counters"),
    "population_class_stats": ("city_jobs", "population_class_stats", "read_class_stats"),
    "top_k_cities": ("city_jobs", "top_k_cities", "read_top_k"),
    "region_enrichment": ("city_jobs", "region_enrichment", "read_enriched"),
    "disc_counts": ("other_jobs", "disc_counts", "read_pi"),
    "ingest_tree_files": ("other_jobs", "ingest_tree_files", "read_tree_lines"),
    "random_words": ("other_jobs", "random_words", "read_words"),
}


def _stream(args, parser) -> int:
    """``stream JOB LANDING OUT CHECKPOINT``: run a streaming job (``--once`` to stop)."""
    import importlib

    rest = ([args.data_dir] if args.data_dir else []) + list(args.stream_args)
    if len(rest) != 4 or rest[0] not in STREAMS:
        parser.error("usage: stream JOB LANDING OUT CHECKPOINT; jobs: " + ", ".join(sorted(STREAMS)))
    name, landing, out, checkpoint = rest
    module, start_name, read_name = STREAMS[name]
    jobs = importlib.import_module(f"citylens.streaming.{module}")
    from citylens.session import build_session

    spark = build_session(args.master)
    extra = []
    if name == "region_enrichment":
        if not args.regions_dir:
            parser.error("region_enrichment needs --regions-dir")
        from citylens.plans import catalog
        extra = [catalog.regions(spark, args.regions_dir)]
    query = getattr(jobs, start_name)(spark, landing, *extra, out, checkpoint, available_now=args.once)
    if not args.once:
        query.awaitTermination()
    getattr(jobs, read_name)(spark, out).show(args.show or 20, truncate=False)
    return 0


def _load(args, parser) -> int:
    if not args.data_dir:
        parser.error("load needs a data folder")
    from citylens.plans import loading
    from citylens.session import build_session

    spark = build_session(args.master)
    if args.cities:
        loading.load_city_text(spark, args.cities, args.data_dir)
    if args.regions:
        loading.load_region_text(spark, args.regions, args.data_dir)
    if args.points:
        loading.generate_points(spark, args.data_dir, *args.points)
    if args.words:
        loading.load_word_requests(spark, args.words, args.data_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
