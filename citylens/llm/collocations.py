"""Phrases whose words stand together more often than their parts suggest, per language.

Texts become blocks of word numbers.  Each block counts its word pairs and triples in a counting
quotient filter: an n-gram of packed word ids is permuted invertibly, the first part (quotient)
names a slot, the rest is kept in full.  A filter is sorted, so filters of all blocks merge shard
by shard, and nothing is lost: undoing the permutation gives the word ids back.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.llm.frames import python_ready, saved, texts
from citylens.operators.ranking import with_global_position

#: Text of a block: bounds the memory of counting one.
BLOCK_BYTES = 12 << 20
#: N-grams that a merging task is meant to hold; the number of shards grows with the corpus.
SHARD_ENTRIES = 2_000_000
#: Tab to space; the characters that end a piece to one of them.
MARKS = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + b"." * 10)

BLOCKS = "block long, id int, lang string, word string, n long, tokens binary"
FILTERS = "size int, shard long, slots binary, runs binary, rests binary, again binary"
GRAMS = "size int, w1 long, w2 long, w3 long, a long"


class _Block:
    """Texts as numbers of their distinct words; 0 stands between pieces and texts."""

    def __init__(self) -> None:
        self.numbers = count(1)
        self.words: dict[str, dict[bytes, int]] = {}
        self.tokens = []
        self.size = 0

    def add(self, lang: str | None, text: bytes) -> None:
        lang = "und" if lang is None else lang
        if lang not in self.words:
            self.words[lang] = defaultdict(self.numbers.__next__, {b".": 0})
        number = self.words[lang].__getitem__
        text = text.lower().translate(MARKS)
        start = 0
        while start < len(text):  # a very long text is split up in parts that end at a space
            end = text.find(b" ", start + (4 << 20)) if len(text) - start > 4 << 20 else -1
            words = text[start:end if end >= 0 else len(text)].replace(b".", b" . ").split()
            self.tokens.append(np.fromiter(map(number, words), np.uint32, len(words)))
            start = end if end >= 0 else len(text)
        self.tokens.append(np.zeros(1, np.uint32))
        self.size += len(text)

    def rows(self, block: int) -> Iterator[pa.RecordBatch]:
        tokens = np.concatenate(self.tokens)
        found = np.bincount(tokens)
        schema = pa.schema([("block", pa.int64()), ("id", pa.int32()), ("lang", pa.string()), ("word", pa.string()),
                            ("n", pa.int64()), ("tokens", pa.binary())])
        for lang, words in self.words.items():
            words.pop(b".")
            if words:
                ids = np.fromiter(words.values(), np.int32, len(words))
                yield pa.record_batch([
                    pa.array(np.full(len(ids), block)), pa.array(ids), pa.array([lang] * len(ids)),
                    pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(found[ids].astype(np.int64)),
                    pa.nulls(len(ids), pa.binary())], schema=schema)
        yield pa.record_batch([[block], [None], [None], [None], [None], [tokens.tobytes()]], schema=schema)


def _encode(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    names = count(TaskContext.get().partitionId() << 32)
    block = _Block()
    for batch in batches:
        for lang, text in zip(batch.column("lang"), texts(batch)):
            block.add(lang.as_py(), text)
            if block.size >= block_bytes:
                yield from block.rows(next(names))
                block = _Block()
    if block.tokens:
        yield from block.rows(next(names))


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(7)


def permute(first: np.ndarray, rest: np.ndarray, bits: int, rest_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotient (``bits`` wide, evenly spread) and remainder of packed n-grams, one for one."""
    low, rest_low = np.uint64((1 << bits) - 1), np.uint64((1 << rest_bits) - 1)
    first = first ^ (_mix(rest, 1) & low)
    rest = rest ^ (_mix(first, 2) & rest_low)
    return first ^ (_mix(rest, 3) & low), rest


def restore(slots: np.ndarray, rests: np.ndarray, bits: int, rest_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that :func:`permute` turned into these quotients and remainders."""
    low, rest_low = np.uint64((1 << bits) - 1), np.uint64((1 << rest_bits) - 1)
    first = slots ^ (_mix(rests, 3) & low)
    rest = rests ^ (_mix(first, 2) & rest_low)
    return first ^ (_mix(rest, 1) & low), rest


def tally(slots: np.ndarray, rests: np.ndarray, counts: np.ndarray | None = None):
    """Distinct (slot, rest) in ascending order with their summed counts."""
    order = np.lexsort((rests, slots))
    slots, rests = slots[order], rests[order]
    starts = np.flatnonzero(np.r_[True, (slots[1:] != slots[:-1]) | (rests[1:] != rests[:-1])][:len(slots)])
    if counts is None:
        totals = np.diff(np.r_[starts, len(slots)])
    else:
        totals = np.add.reduceat(counts[order], starts) if len(starts) else counts
    return slots[starts], rests[starts], totals


def pack_filter(slots: np.ndarray, rests: np.ndarray, counts: np.ndarray, rest_bits: int) -> list[bytes]:
    """A sorted filter in bytes: used slots, their run lengths, remainders, and counts above one."""
    starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]])
    again = np.flatnonzero(counts > 1)
    width = -(-rest_bits // 8)
    return [slots[starts].astype("<u4").tobytes(), np.diff(np.r_[starts, len(slots)]).astype("<u4").tobytes(),
            rests.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
            np.stack([again, counts[again]]).astype("<u4").tobytes()]


def unpack_filter(parts: list[bytes], rest_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`pack_filter` packed."""
    slots, runs = (np.frombuffer(p, "<u4") for p in parts[:2])
    width = -(-rest_bits // 8)
    rests = np.zeros((int(runs.sum()), 8), np.uint8)
    rests[:, :width] = np.frombuffer(parts[2], np.uint8).reshape(-1, width)
    counts = np.ones(len(rests), np.int64)
    again = np.frombuffer(parts[3], "<u4").reshape(2, -1)
    counts[again[0]] = again[1]
    return np.repeat(slots.astype(np.uint64), runs), rests.view("<u8").ravel(), counts


def _count_block(blocks: pa.Table, names: pa.Table, bits: int, shards: int) -> pa.Table:
    """The filters of one block, cut into the shards' ranges of slots."""
    found = {name: [] for name in ("size", "shard", "slots", "runs", "rests", "again")}
    for tokens in blocks.column("tokens"):
        tokens = np.frombuffer(tokens.as_buffer(), np.uint32)
        ids = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
        ids[names.column("id").to_numpy()] = names.column("word_id").to_numpy()
        ids = ids[tokens]
        for size in (2, 3):
            columns = [ids[k:len(ids) - size + 1 + k] for k in range(size)]
            whole = np.logical_and.reduce([c > 0 for c in columns])
            first, *others = (c[whole] for c in columns)
            rest = others[0] if size == 2 else others[0] << np.uint64(bits) | others[1]
            slots, rests, counts = tally(*permute(first, rest, bits, bits * (size - 1)))
            edges = np.searchsorted(slots, [(k << bits) // shards + bool((k << bits) % shards) for k in range(shards + 1)])
            for shard, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())):
                if b > a:
                    packed = pack_filter(slots[a:b], rests[a:b], counts[a:b], bits * (size - 1))
                    for name, value in zip(found, [size, shard, *packed]):
                        found[name].append(value)
    return pa.table(found, schema=pa.schema([("size", pa.int32()), ("shard", pa.int64()), *[
        (name, pa.binary()) for name in ("slots", "runs", "rests", "again")]]))


def _merge_shard(filters: pa.Table, bits: int, min_count: int) -> pa.Table:
    """N-grams of one shard over all blocks with at least ``min_count`` occurrences."""
    size = filters.column("size")[0].as_py()
    rest_bits = bits * (size - 1)
    parts = [unpack_filter([v.as_py() for v in row], rest_bits)
             for row in zip(*(filters.column(n) for n in ("slots", "runs", "rests", "again")))]
    slots, rests, counts = tally(*(np.concatenate(c) for c in zip(*parts)))
    often = counts >= min_count
    first, rest = restore(slots[often], rests[often], bits, rest_bits)
    second, third = (rest, rest * np.uint64(0)) if size == 2 else (
        rest >> np.uint64(bits), rest & np.uint64((1 << bits) - 1))
    return pa.table({"size": pa.array(np.full(len(first), size, np.int32)),
                     **{n: pa.array(c.astype(np.int64)) for n, c in zip(("w1", "w2", "w3"), (first, second, third))},
                     "a": pa.array(counts[often])})


def phrase_counts(docs: DataFrame, min_count: int = 10, block_bytes: int = BLOCK_BYTES,
                  shard_entries: int = SHARD_ENTRIES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent words, frequent phrases of two and three of them, and the words per language.

    Returns ``(word_id, lang, word, f)``, ``(size, w1, w2, w3, a)`` with word ids (w3 is 0 in a
    pair), and ``(lang, n)``.  A phrase cannot be more frequent than its words, so only frequent
    words get ids; the most frequent get the smallest.
    """
    spark = python_ready(docs)
    blocks = saved(spark, docs.select("lang", "text").mapInArrow(partial(_encode, block_bytes=block_bytes), BLOCKS),
                   "word_blocks")
    named = blocks.where("word is not null")
    words = saved(spark, named.groupBy("lang", "word").agg(F.sum("n").alias("f")), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = saved(spark, with_global_position(
        words.where(F.col("f") >= min_count), [F.col("f").desc(), F.col("lang"), F.col("word")], "word_id"), "frequent_words")
    bits = max(frequent.count().bit_length(), 1)
    if bits > 32:
        raise ValueError("more than 2**32 frequent words: raise min_count")
    shards = (words.agg(F.sum("f")).first()[0] or 0) // shard_entries + 1
    names = named.join(frequent, ["lang", "word"]).select(F.col("block").alias("of_block"), "id", "word_id")
    filters = (blocks.where("tokens is not null").select("block", "tokens").groupBy("block")
               .cogroup(names.groupBy("of_block"))
               .applyInArrow(lambda left, right: _count_block(left, right, bits, shards), FILTERS))
    grams = filters.groupBy("size", "shard").applyInArrow(lambda rows: _merge_shard(rows, bits, min_count), GRAMS)
    return frequent.select("word_id", "lang", "word", "f"), saved(spark, grams, "phrases"), totals


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)) in exact decimal arithmetic."""
    a, left, right = (f"cast({x} as decimal(15,0))" for x in (a, left, right))
    return F.expr(f"(cast(1000000 as decimal(7,0)) * {a} * {a}) div ({left} * {right})")


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, **sizes: int) -> DataFrame:
    """The ``top`` phrases of each language in ``docs(lang, text)``, by how well they hold together.

    A phrase is cut where its parts explain it best: ``l`` and ``r`` count the parts, ``a`` the
    phrase, ``n`` all words of the language.  A pair that stands in a triple at least half of the
    time is left out.  A-Z count as a-z; phrases do not cross ``.,;:!?`` or line ends.  Null texts
    are empty and a null language is ``und``; repeated rows count each time; ties go to the more
    frequent phrase, then the smaller text.  An empty table gives no rows; other columns are ignored.
    """
    words, grams, totals = phrase_counts(docs, min_count, **sizes)
    pairs = grams.where("size = 2").select("w1", "w2", "a")
    triples = grams.where("size = 3").drop("size")

    def word(k: int) -> DataFrame:
        return words.select(F.col("word_id").alias(f"w{k}"), F.col("word").alias(f"t{k}"), F.col("f").alias(f"f{k}"),
                            *(["lang"] if k == 1 else []))

    longer = (triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a"))
              .groupBy("w1", "w2").agg(F.max("a").alias("longer")))
    two = (pairs.join(longer, ["w1", "w2"], "left").where("longer is null or 100 * longer < 50 * a")
           .join(word(1), "w1").join(word(2), "w2")
           .select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", F.col("f1").alias("l"),
                   F.col("f2").alias("r"), _score("a", "f1", "f2").alias("score")))
    three = (triples.join(pairs.withColumnRenamed("a", "a12"), ["w1", "w2"])
             .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("a23")), ["w2", "w3"])
             .join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
             .withColumn("s1", _score("a", "f1", "a23")).withColumn("s2", _score("a", "a12", "f3")))
    late = F.col("s2") < F.col("s1")
    three = three.select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a",
                         F.when(late, F.col("a12")).otherwise(F.col("f1")).alias("l"),
                         F.when(late, F.col("f3")).otherwise(F.col("a23")).alias("r"), F.least("s1", "s2").alias("score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.union(three).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
