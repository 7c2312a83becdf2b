"""Loading raw inputs into the stored-table layout the catalog jobs read.

A data folder holds ``city_lines``, ``region_lines``, ``sample_points`` and
``word_requests`` as Parquet.  These jobs build them from what users start with: folders
of comma-separated city and region text files, a point generator and a list of word
lengths.  Loading appends a delivery, so loading a corrected file again later makes the
jobs use its latest lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.operators.points import random_points
from citylens.sources.text_files import read_lines


def _target(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def city_lines_from_text(spark: SparkSession, folder: str, *, name_glob: str | None = None,
                         landed_at: dt.datetime | None = None) -> DataFrame:
    """Line rows of every city text file under ``folder`` as one delivery.

    ``written_at`` is the file's modification time, ``landed_at`` the load time.
    """
    landed = F.lit(landed_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    lines = read_lines(spark, folder, name_glob=name_glob, modified=True)
    return lines.select("file_path", "line_no", "line", F.col("modified_at").alias("written_at"),
                        landed.alias("landed_at"))


def load_city_text(spark: SparkSession, folder: str, data_dir: str, *,
                   name_glob: str | None = None) -> None:
    """Append the city files under ``folder`` as a delivery to ``data_dir/city_lines``."""
    city_lines_from_text(spark, folder, name_glob=name_glob) \
        .write.mode("append").parquet(_target(data_dir, "city_lines"))


def load_region_text(spark: SparkSession, folder: str, data_dir: str, *,
                     name_glob: str | None = None) -> None:
    """Replace ``data_dir/region_lines`` with the lookup files under ``folder``."""
    read_lines(spark, folder, name_glob=name_glob) \
        .write.mode("overwrite").parquet(_target(data_dir, "region_lines"))


def generate_points(spark: SparkSession, data_dir: str, splits: int, points_per_split: int,
                    seed: int) -> None:
    """Replace ``data_dir/sample_points`` with a seeded point table."""
    random_points(spark, splits, points_per_split, seed) \
        .write.mode("overwrite").parquet(_target(data_dir, "sample_points"))


def load_word_requests(spark: SparkSession, lengths: list[int], data_dir: str) -> None:
    """Append word requests for the given lengths (numbered after the existing ones)."""
    rows = [(i, n) for i, n in enumerate(lengths, start=1)]
    now = dt.datetime.now(dt.timezone.utc)
    df = spark.createDataFrame(rows, "seq bigint, n_syllables int")
    df.select((F.col("seq") + F.lit(int(now.timestamp() * 1000) * 1000)).alias("request_id"),
              "n_syllables", F.lit(now).cast("timestamp").alias("requested_at")) \
      .write.mode("append").parquet(_target(data_dir, "word_requests"))
