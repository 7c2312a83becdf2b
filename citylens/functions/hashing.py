"""Partition-independent pseudo-random draws derived from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_index(n_choices: int, *key_parts: Column) -> Column:
    """A draw in [0, n_choices) from a 64-bit hash of the key parts.

    The same keys give the same draw on any partitioning, unlike ``rand(seed)``.
    """
    return F.pmod(F.xxhash64(*key_parts), F.lit(n_choices))


def uniform_double(*key_parts: Column) -> Column:
    """A draw in [0, 1) with 53 random bits from a 64-bit hash of the key parts."""
    bits = F.shiftrightunsigned(F.xxhash64(*key_parts), 11)
    return bits.cast("double") / F.lit(float(1 << 53))
