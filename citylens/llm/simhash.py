"""Near-duplicate groups by SimHash fingerprints and pigeonhole blocks.

Two fingerprints that differ in at most ``d`` bits agree on at least ``n - d`` of any ``n``
blocks the bits are cut into.  Every fingerprint is therefore filed once for each choice of
``n - d`` blocks, close pairs meet in at least one file, and there their distance is measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.llm.components import connected_components
from citylens.llm.frames import python_ready, saved, texts

SEED = 42


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash of a UTF-8 text: each bit is the majority of its shingles' XXH64 bits.

    A-Z count as a-z; words are runs of other than space and \\t-\\r.  A text of fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs(doc_id, text)``; a null text is empty."""
    python_ready(docs)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_fingerprint_batches, shingle=shingle), "doc_id long, fp long")


def _keyed_fingerprints(docs: DataFrame, key: Column, shingle: int) -> DataFrame:
    """``(doc_id, row_key, fp)`` for every row of ``docs``."""
    python_ready(docs)
    return docs.select(F.col("doc_id").cast("long"), key.alias("row_key"), "text").mapInArrow(
        partial(_fingerprint_batches, shingle=shingle), "doc_id long, row_key long, fp long")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int):
    for batch in batches:
        fps = np.array([fingerprint(t, shingle) for t in texts(batch)], np.uint64)
        names = [name for name in batch.schema.names if name != "text"]
        yield pa.record_batch([*(batch.column(name) for name in names), pa.array(fps.view(np.int64))], [*names, "fp"])


def masks(n_values: int, distance: int) -> list[int]:
    """Bit masks of the block choices: enough blocks that a file holds few fingerprints by chance.

    The masks depend on the number of values only for speed; any choice finds every pair.
    """
    blocks = distance + 2
    while blocks < distance + 5 and 64 * (blocks - distance) / blocks < np.log2(max(n_values, 2)) + 2:
        blocks += 1
    edges = np.linspace(0, 64, blocks + 1).round().astype(int).tolist()
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def close_links(values: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``values(fp)`` within ``distance`` bits.

    Within a file of equal blocks only a spanning set of links is returned, which joins the
    same fingerprints as all pairs would.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in masks(values.count(), distance)]
    filed = values.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("part"))
        for i, m in enumerate(signed)])).alias("file")).select("file.*", "fp")
    return (filed.repartition("choice", "part").sortWithinPartitions("choice", "part")
            .mapInArrow(partial(_link_batches, distance=distance), "a long, b long").distinct())


def _link_batches(batches: Iterator[pa.RecordBatch], distance: int):
    """Links inside each run of equal (choice, part); an unfinished run waits for the next batch."""
    rest = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], np.int64)
        rows = np.concatenate([rest, rows], axis=1)
        if rows.shape[1]:
            last = (rows[:2] == rows[:2, -1:]).all(0)
            cut = int(np.flatnonzero(~last)[-1]) + 1 if not last.all() else 0
            yield from _links(rows[:, :cut], distance)
            rest = rows[:, cut:]
    yield from _links(rest, distance)


def _links(rows: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    if rows.shape[1] < 2:
        return
    fps = rows[2].view(np.uint64)
    starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(0)])
    sizes = np.diff(np.r_[starts, len(fps)])
    group = np.repeat(np.arange(len(starts)), sizes)
    small = sizes[group] <= 8
    found = []
    for step in range(1, 8):
        same = (group[step:] == group[:-step]) & small[step:]
        a, b = fps[step:][same], fps[:-step][same]
        near = np.bitwise_count(a ^ b) <= distance
        found.append((a[near], b[near]))
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        found += spanning_links(fps[start:start + size], distance)
    a, b = (np.concatenate([f[k] for f in found]).view(np.int64) for k in (0, 1))
    if len(a):
        yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])


def spanning_links(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that span the groups of close values: each value is linked when first reached."""
    found, open_, waiting = [], [], fps
    while len(waiting) or open_:
        if not open_:
            open_, waiting = [waiting[0]], waiting[1:]
        value = open_.pop()
        near = np.bitwise_count(waiting ^ value) <= distance
        if near.any():
            found.append((waiting[near], np.full(int(near.sum()), value, np.uint64)))
            open_.extend(waiting[near])
            waiting = waiting[~near]
    return found


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most ``distance``
    bits apart, the document's own included.  Documents of equal fingerprint are one value
    from the start, so a text copied many times costs no more than its rows.  Null texts
    count as empty; rows with a null doc_id join a group but never name it; repeated rows
    each get their result.
    """
    prints = saved(docs.sparkSession, fingerprints(docs, shingle), "fingerprints")
    named = _first_of_groups(prints, F.col("doc_id"), distance)
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))


def _first_of_groups(prints: DataFrame, place: Column, distance: int) -> DataFrame:
    """``(fp, first)``: for each fingerprint the smallest ``place`` in its group."""
    spark = prints.sparkSession
    values = saved(spark, prints.groupBy("fp").agg(F.min(place).alias("first")), "values")
    groups = connected_components(close_links(values.select("fp"), distance))
    values = saved(spark, values.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
                   .withColumn("component", F.coalesce("component", "fp")), "value_groups")
    firsts = values.groupBy("component").agg(F.min("first").alias("first"))
    return values.drop("first").join(firsts, "component").select("fp", "first")


def keep_first_of_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all columns as they came.

    It is the one with the smallest doc_id; a row without doc_id stays only if its whole group
    has none.  Among rows of the same doc_id, or of none, the smallest hash of the row's
    columns decides, and of rows equal in all of them one stays.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.col("text").isNull(), *[F.col(c) for c, kind in docs.dtypes if "map<" not in kind])
    prints = saved(spark, _keyed_fingerprints(docs, key, shingle), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    placed = prints.join(_first_of_groups(prints, place, distance), "fp").select(
        "doc_id", "row_key", place.eqNullSafe(F.col("first")).alias("is_first"))
    later = placed.where("not is_first").select("doc_id", "row_key").distinct()
    repeated = saved(spark, placed.where("is_first").groupBy("doc_id", "row_key").count().where("count > 1")
                     .select("doc_id", "row_key"), "repeated_rows")
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), key.alias("key"))

    def same(rows: DataFrame) -> Column:
        return F.col("id").eqNullSafe(rows["doc_id"]) & (F.col("key") == rows["row_key"])

    dropped = later.union(repeated)
    kept = whole.join(dropped, same(dropped), "left_anti")
    if not repeated.isEmpty():
        kept = kept.union(whole.join(repeated, same(repeated), "left_semi").dropDuplicates(["id", "key"]))
    return kept.select("doc.*")
