"""Region lookup records from the headerless ``COUNTRY,REGION,Region name`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylens.functions.parsing import blank_to_null, field, split_fields, strip_one_cr

REGION_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])


def parse_region_records(region_lines: DataFrame, *, strip_cr: bool = True) -> DataFrame:
    """One row per lookup line: file_path, line_no, country, region, region_name.

    No header, no quoting: a name containing a comma keeps only its text before that
    comma.  Empty fields are NULL; case and trailing spaces are kept; repeated lines and
    repeated keys all stay.
    """
    fields = split_fields(strip_one_cr(F.col("line")) if strip_cr else F.col("line"))
    return region_lines.select(
        "file_path", "line_no",
        blank_to_null(field(fields, 0)).alias("country"),
        blank_to_null(field(fields, 1)).alias("region"),
        blank_to_null(field(fields, 2)).alias("region_name"),
    )


def read_region_files(spark, folder: str, *, name_glob: str | None = None) -> DataFrame:
    """Region lookup records straight from headerless text files under ``folder``."""
    from citylens.sources.text_files import read_lines

    return parse_region_records(read_lines(spark, folder, name_glob=name_glob), strip_cr=False)
