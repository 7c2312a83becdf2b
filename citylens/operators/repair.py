"""Recovery of quarantined city lines whose seven fields can still be told apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.functions.parsing import blank_to_null, parse_bigint, parse_finite_double, split_fields
from citylens.sources.city_lines import CITY_FIELDS


def _readings(fields: Column) -> Column:
    """The ways to see seven fields in seven or more, without spaces around them.

    Either the commas beyond six belong to the display name, or what follows the seventh field
    is a remark, which has no numbers.
    """
    n = F.size(fields)
    name = F.array_join(F.slice(fields, F.lit(3), F.greatest(n - 6, F.lit(0))), ",")
    named = F.concat(F.slice(fields, 1, 2), F.array(name), F.slice(fields, F.greatest(n - 3, F.lit(1)), F.lit(4)))
    remark = F.slice(fields, F.lit(8), n)
    cut = F.when(~F.exists(remark, lambda f: parse_finite_double(f).isNotNull()), F.slice(fields, 1, 7))
    readings = F.when(n >= 7, F.array_compact(F.array(named, cut)))
    return F.transform(readings, lambda reading: F.transform(reading, lambda f: F.trim(f)))


def _plausible(f: Column) -> Column:
    """Whether seven texts can be a city record: codes, a name, and numbers in their ranges."""
    return (f[0].rlike(r"^[A-Za-z]{2}\z") & (f[1] != "") & f[3].rlike(r"^([A-Za-z0-9]{2})?\z")
            & ((f[4] == "") | parse_bigint(f[4]).isNotNull())
            & F.coalesce(parse_finite_double(f[5]).between(-90, 90), F.lit(False))
            & F.coalesce(parse_finite_double(f[6]).between(-180, 180), F.lit(False)))


def repair_lines(checked: DataFrame) -> DataFrame:
    """The lines of ``checked(file_path, line_no, reason, line)`` that are not ok, with their fields.

    ``repaired`` tells whether one reading of the line makes a plausible record; two never do, as
    the last field is a longitude in one and no number in the other.  Else all fields are NULL.
    """
    bad = checked.where(F.col("reason") != "ok").withColumn(
        "_f", F.get(F.filter(_readings(split_fields(F.col("line"))), _plausible), F.lit(0)))
    parse = {"population": parse_bigint, "latitude": parse_finite_double, "longitude": parse_finite_double}
    return bad.select("file_path", "line_no", "reason", F.col("_f").isNotNull().alias("repaired"),
                      *[parse.get(name, blank_to_null)(F.get("_f", F.lit(i))).alias(name)
                        for i, name in enumerate(CITY_FIELDS)], "line")
