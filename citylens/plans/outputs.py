"""Delimited text output and its exact read-back.

Rows are written as ``sep``-joined fields, NULL as an empty field, numbers in plain
decimal (no exponent where a decimal form fits), optionally after a header line.
Output stays parallel (one ordered part file per partition).  Where a single file is
requested, one more task joins the finished parts.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylens.session import scratch_dir, ship_package
from citylens.sources import filesystem
from citylens.sources.text_files import read_lines


def _strip_fraction_zeros(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+\z", "$1"), r"\.\z", "")


def plain_number_text(col: Column, dtype: T.DataType) -> Column:
    """Text of a number without scientific notation when a plain form fits 38 digits."""
    if not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.cast("string")
    s = col.cast("string")
    small = s.try_cast("decimal(38,37)")
    large = s.try_cast("decimal(38,10)")
    plain = F.when(F.abs(col) < 1, small).otherwise(large).cast("string")
    return F.when(~s.contains("E"), s).otherwise(F.coalesce(_strip_fraction_zeros(plain), s))


#: Characters that would break the layout, and the letter that stands for them after a backslash.
ESCAPES = {"\n": "n", "\r": "r"}


def _escaped(text: Column, sep: str) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, letter in {**ESCAPES, sep: "t"}.items():
        text = F.replace(text, F.lit(char), F.lit("\\" + letter))
    return text


def _unescaped(text: Column, sep: str) -> Column:
    def plain(part: Column) -> Column:
        for char, letter in {**ESCAPES, sep: "t"}.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(char))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def formatted(df: DataFrame, sep: str = "\t") -> DataFrame:
    """Every column as text: numbers in plain decimal, NULL kept as NULL.

    In strings the separator, line breaks and backslashes are written as ``\\t``, ``\\n``,
    ``\\r`` and ``\\\\``.
    """
    return df.select(*[(_escaped(F.col(f.name), sep) if isinstance(f.dataType, T.StringType)
                        else plain_number_text(F.col(f.name), f.dataType)).alias(f.name)
                       for f in df.schema.fields])


def write_delimited(df: DataFrame, path: str, *, sep: str = "\t", header: bool = False,
                    order_by: list[Column] | None = None, single_file: bool = False,
                    mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text under ``path``.

    Values are written unquoted (the layout has no quoting) and NULL as an empty field.
    With ``header`` every part file starts with the column names.  ``order_by`` sorts
    globally (range-partitioned, no single reducer), so reading the part files in name
    order gives the rows in order.  With ``single_file`` the parts are stored first, and one task
    appends their text in that order.  ``mode`` is the save mode; the default refuses to
    replace an existing target.
    """
    if single_file:
        parts = scratch_dir(df.sparkSession, "text_parts")
        write_delimited(df, parts, sep=sep, order_by=order_by)
        joined_text(df.sparkSession, parts, sep.join(df.columns) if header else None).write.mode(mode).text(path)
        return
    if order_by:
        df = df.orderBy(*order_by)
    text = formatted(df, sep)
    (text.write.mode(mode)
         .option("sep", sep).option("header", header)
         .option("quote", "").option("escape", "").option("escapeQuotes", False)
         .option("nullValue", "").option("emptyValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))


def joined_text(spark: SparkSession, parts: str, first_line: str | None = None) -> DataFrame:
    """The text of the part files under ``parts`` in one partition, a row per block of lines."""
    ship_package(spark)

    def blocks(batches):
        for _ in batches:
            if first_line is not None:
                yield pa.record_batch([pa.array([first_line])], ["value"])
            for block in filesystem.line_blocks(parts):
                yield pa.record_batch([pa.array([block], pa.binary()).cast(pa.string())], ["value"])

    return spark.range(0, 1, 1, 1).mapInArrow(blocks, "value string")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, *, sep: str = "\t",
                   header: bool = False) -> DataFrame:
    """Read back what ``write_delimited`` wrote, with the same layout and types."""
    lines = read_lines(spark, path, recursive=False)
    if header:
        lines = lines.where(F.col("line_no") > 1)
    fields = F.split(F.col("line"), re.escape(sep), -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.nullif(F.get(fields, i), F.lit(""))
        cols.append((_unescaped(raw, sep) if isinstance(f.dataType, T.StringType) else raw.cast(f.dataType)).alias(f.name))
    return lines.select(*cols)
