"""Reports over raw delivered lines: repeated lines and per-file completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.parsing import strip_one_cr
from citylens.sources.city_lines import latest_lines


def data_lines(city_lines: DataFrame) -> DataFrame:
    """Data lines of each file's latest delivery (headers skipped), CR removed: file_path, line_no, line."""
    return latest_lines(city_lines).select("file_path", "line_no",
                                           strip_one_cr(F.col("line")).alias("line"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts on two or more lines: occurrences and distinct files.

    The distinct-file count is planned in two aggregation levels; partial aggregation
    keeps a very frequent text (e.g. blank lines) from landing on one task as rows.
    """
    return (lines.groupBy("line")
                 .agg(F.count(F.lit(1)).alias("occurrences"),
                      F.count_distinct("file_path").alias("files"))
                 .where(F.col("occurrences") >= 2))


def line_counts_per_file(city_lines: DataFrame) -> DataFrame:
    """Per file: deliveries, lines and data lines of the latest delivery, blank lines,
    written_at of the latest delivery, first and last landing time."""
    blank = strip_one_cr(F.col("line")).rlike(r"^ *\z")
    per_delivery = (city_lines.groupBy("file_path", "landed_at", "line_no")
                              .agg(F.max(blank.cast("int")).alias("_blank"),
                                   F.max("written_at").alias("written_at"))
                              .groupBy("file_path", "landed_at")
                              .agg(F.count(F.lit(1)).alias("lines"),
                                   F.sum("_blank").cast("bigint").alias("blank_lines"),
                                   F.max("written_at").alias("written_at")))
    latest = F.max_by(F.struct("lines", "blank_lines", "written_at"), F.col("landed_at"))
    per_file = per_delivery.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("deliveries"), latest.alias("_l"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    return per_file.select("file_path", "deliveries", F.col("_l.lines").alias("lines"),
                           (F.col("_l.lines") - 1).alias("data_lines"),
                           F.col("_l.blank_lines").alias("blank_lines"),
                           F.col("_l.written_at").alias("written_at"),
                           "first_landed_at", "last_landed_at")
