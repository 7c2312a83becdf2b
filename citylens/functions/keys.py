"""Composite (country, region) join keys.

Country codes arrive in mixed case while the lookup is meant to be upper case;
region codes are compared as they are or upper-cased, depending on the job.  A NULL
part becomes '' so that a blank part matches only a blank part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_part(value: Column, upper: bool) -> Column:
    v = F.coalesce(value, F.lit(""))
    return F.upper(v) if upper else v


def with_region_key(df, *, upper_country: bool, upper_region: bool,
                    country: str = "country", region: str = "region"):
    """Add ``country_key`` and ``region_key`` columns."""
    return (df.withColumn("country_key", key_part(F.col(country), upper_country))
              .withColumn("region_key", key_part(F.col(region), upper_region)))


KEY_COLUMNS = ["country_key", "region_key"]
