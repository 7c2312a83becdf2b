"""City records from the delivered city files.

Input is a table of lines (``file_path, line_no, line, written_at, landed_at``) as they
landed in the store.  A file may be delivered more than once and a line may be read
twice; only a file's latest delivery counts, and each of its lines once.
Line 1 of every file is the header ``Country,City,AccentCity,Region,Population,
Latitude,Longitude``; the others hold the seven fields by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylens.functions.parsing import (
    blank_to_null, field, parse_bigint, parse_finite_double, split_fields, strip_one_cr,
)

#: Schema of the raw line table and of a delivery file.
CITY_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("written_at", T.TimestampType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
])

#: Declared schema of parsed city records (no inference).
CITY_RECORD_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("accent_city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

CITY_FIELDS = ["country", "city", "accent_city", "region", "population", "latitude", "longitude"]
CITY_RECORD_COLUMNS = ["file_path", "line_no"] + CITY_FIELDS
#: Copies of a line are looked for in stretches of 2^16 lines of a file.
STRETCH_BITS = 16


def single_lines(lines: DataFrame, *, skip_header: bool = True) -> DataFrame:
    """One row per line of ``lines``, which hold one delivery of each file at most.

    Lines are dealt out in stretches of a file and sorted only then, so that a sort never holds a
    whole input split, and what is written next is already gathered by file.
    """
    src = lines.where(F.col("line_no") > 1) if skip_header else lines
    dealt = src.withColumn("_stretch", F.shiftright("line_no", STRETCH_BITS)).repartition("file_path", "_stretch")
    copies = Window.partitionBy("line_no", "file_path", "_stretch").orderBy("line")
    return dealt.withColumn("_r", F.row_number().over(copies)).where(F.col("_r") == 1).drop("_r", "_stretch")


def latest_lines(city_lines: DataFrame, *, skip_header: bool = True) -> DataFrame:
    """One row per line of each file's latest delivery; lines that it lacks are gone.

    The latest landing time per file is a small table, which Spark broadcasts while its
    measured size allows.
    """
    latest = city_lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    rows = city_lines.select("file_path", "line_no", "line", "written_at", "landed_at").join(
        latest, ["file_path", "landed_at"])
    return single_lines(rows, skip_header=skip_header)


def data_line_text(line: Column | None = None) -> Column:
    """The text of a line with one trailing carriage return removed."""
    return strip_one_cr(F.col("line") if line is None else line)


def parse_fields(lines: DataFrame, *, keep: list[str] | None = None,
                 raw_coordinates: bool = False, strip_cr: bool = True) -> DataFrame:
    """Parse the seven positional fields of every row of ``lines``.

    ``keep`` names extra input columns to carry through (e.g. ``landed_at``).
    With ``raw_coordinates`` the untouched latitude and longitude field texts are kept as
    ``latitude_text`` and ``longitude_text`` (used for text sort keys and text output).
    ``strip_cr=False`` is for lines whose break was already removed by a text scan.
    """
    keep = keep or []
    text_col = data_line_text() if strip_cr else F.col("line")
    fields = split_fields(text_col).alias("_fields")
    text = [field(F.col("_fields"), i) for i in range(7)]
    cols = [
        F.col("file_path"), F.col("line_no"),
        blank_to_null(text[0]).alias("country"),
        blank_to_null(text[1]).alias("city"),
        blank_to_null(text[2]).alias("accent_city"),
        blank_to_null(text[3]).alias("region"),
        parse_bigint(text[4]).alias("population"),
        parse_finite_double(text[5]).alias("latitude"),
        parse_finite_double(text[6]).alias("longitude"),
    ]
    if raw_coordinates:
        cols += [text[5].alias("latitude_text"), text[6].alias("longitude_text")]
    cols += [F.col(c) for c in keep]
    return lines.select("file_path", "line_no", *keep, fields).select(*cols)


def parse_city_records(city_lines: DataFrame, *, raw_coordinates: bool = False,
                       keep: list[str] | None = None) -> DataFrame:
    """Typed city records, one per data line of each file's latest delivery.

    Columns: file_path, line_no, country, city, accent_city, region, population (bigint),
    latitude, longitude (double).  Empty fields are NULL; a population must be an
    optional minus sign and digits; coordinates must be finite decimal numbers.
    """
    return parse_fields(latest_lines(city_lines), keep=keep, raw_coordinates=raw_coordinates)


def parse_single_delivery(lines: DataFrame) -> DataFrame:
    """:func:`parse_city_records` for lines that hold one delivery of each file at most."""
    return parse_fields(single_lines(lines))


#: What the first line of a city file says, where it is a header.
HEADER = "Country,City,AccentCity,Region,Population,Latitude,Longitude"


def read_landed_cities(spark, root: str, folder: str = "inbox") -> DataFrame:
    """City records of the ``.txt`` and ``.csv`` files under ``root/folder``, at any depth.

    Files come as UTF-8 or Latin-1, with or without header: one that is not valid UTF-8 as a whole
    is read as Latin-1, and a first line is skipped only if it is exactly the header.  Each is
    decided per file, though Spark reads large files in splits.  ``path`` is relative to ``root``;
    blank and repeated lines give records too.  Names with a leading '.' or '_' are left out.
    """
    from citylens.sources.text_files import read_lines

    lines = read_lines(spark, f"{root.rstrip('/')}/{folder}", root=root, name_glob="*.{txt,csv}", detect_latin1=True)
    named = lines.where(~F.element_at(F.split("file_path", "/"), -1).rlike("^[._]"))
    data = named.where((F.col("line_no") > 1) | (F.col("line") != HEADER))
    return parse_fields(data, strip_cr=False).withColumnRenamed("file_path", "path")


def read_city_files(spark, folder: str, *, name_glob: str | None = None) -> DataFrame:
    """City records straight from delivered text files under ``folder`` (any depth).

    Line 1 of every file is the header and is skipped; positions come from the scan.
    """
    from citylens.sources.text_files import read_lines

    lines = read_lines(spark, folder, name_glob=name_glob).where(F.col("line_no") > 1)
    return parse_fields(lines, strip_cr=False)
