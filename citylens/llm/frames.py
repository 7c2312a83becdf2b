"""Helpers shared by the corpus operators: saved tables and texts as byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.session import scratch_dir, ship_package

#: Texts are worked on in runs of rows of about this many bytes, to bound a task's memory.
SLICE_BYTES = 4 << 20


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the stored copy.

    Later steps read the copy, so nothing is computed twice and a lost executor costs no
    more than its own tasks.
    """
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_by_hash(df: DataFrame, keys: list[str], rows: int, name: str) -> DataFrame:
    """The ``rows`` rows of ``df`` whose keys have the smallest hashes, stored under ``name``.

    A count per range of hashes tells where to cut, so every task sends on about its share of
    the sample, however many tasks there are.  Rows of equal hash are taken in the order of their keys.
    """
    spark, code = df.sparkSession, F.xxhash64(*keys)
    ranges = df.groupBy(F.shiftright(code, 48).cast("int").alias("range")).count().toPandas().sort_values("range")
    cut = int(np.searchsorted(ranges["count"].cumsum().to_numpy(), rows))
    if cut < len(ranges):
        df = df.where(F.shiftright(code, 48) <= int(ranges["range"].iloc[cut]))
    return saved(spark, df.orderBy(code, *keys).limit(rows), name)


def python_ready(df: DataFrame) -> SparkSession:
    """The session of ``df``, after making this package importable in its Python workers."""
    ship_package(df.sparkSession)
    return df.sparkSession


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts as one UTF-8 byte array and their offsets; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges whose texts hold about ``limit`` bytes (one long text may hold more)."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def texts(batch: pa.RecordBatch, name: str = "text") -> Iterator[bytes]:
    """Each text of a batch in UTF-8; a null is empty."""
    data, offsets = text_bytes(batch.column(name))
    ends = offsets.tolist()
    for start, end in zip(ends, ends[1:]):
        yield data[start:end].tobytes()
