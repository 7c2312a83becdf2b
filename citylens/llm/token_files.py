"""Token ids of a corpus in compact binary files.

A file is a row of blocks.  Each block ranks its ids by frequency and stores the ranks in one
to four bytes: control bytes hold the lengths of four ranks each, apart from the data bytes,
so that numpy decodes a block with a lookup table instead of a loop.

Layout of a block, little-endian: counts of documents, ids, ranked ids and data bytes (four
u64); per document its id (i64), whether it has one (u8) and its number of ids (u64); the ids
by falling frequency (u32); the control bytes; the data bytes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.frames import python_ready, row_slices, saved, text_bytes
from citylens.session import scratch_dir
from citylens.sources.filesystem import open_fs

#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: Distinct words that a worker keeps encoded before it starts afresh.
CACHE_WORDS = 1_200_000
#: Lengths of the four ranks that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: How byte-level vocabularies write a space.
SPACE = "Ġ"
#: New words that go through the tokenizer together.
WORDS_PER_TEXT = 50
_KEEP = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(ids by falling frequency, control bytes, data bytes)`` of an array of ids."""
    counts = np.bincount(ids)
    values = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[values] = np.arange(len(values), dtype=np.uint32)
    ranks = rank_of[ids]
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.ones(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = lengths
    control = ((padded.reshape(-1, 4) - 1) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    wanted = np.arange(4, dtype=np.uint8) < lengths[:, None]
    return values.astype("<u4"), control, ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[wanted]


def unpack(ranked: np.ndarray, control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` stored."""
    if not n:
        return np.empty(0, "<u4")
    lengths = LENGTHS[control].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    words = np.ndarray(len(data), "<u4", padded, strides=(1,))
    return ranked[words[starts] & _KEEP[lengths]]


class WordTokenizer:
    """A byte-level tokenizer that encodes each distinct word once.

    Byte-level vocabularies split a text before every single space between two words, so the
    ids of a text are those of its words in a row.  Texts with other white space beside a
    space are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True
        self._clear()

    def _clear(self) -> None:
        """Forget all words; entry 0 is the empty one."""
        self.inner: dict[str, int] = {}
        self.first: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts, self.sizes, self.odd = np.zeros(1, np.int32), np.zeros(1, np.int32), np.zeros(1, bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, number of ids per text)`` of a column of texts; a null is empty."""
        if len(self.inner) + len(self.first) > CACHE_WORDS:
            self._clear()
        lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), " ")
        first = np.asarray(lists.offsets)
        coded = lists.values.slice(first[0], first[-1] - first[0]).dictionary_encode()
        first = first - first[0]
        entries = self._entries(self.inner, coded.dictionary.to_pylist(), " ")[np.asarray(coded.indices)]
        odd = np.logical_or.reduceat(self.odd[entries], first[:-1]) if len(texts) else np.empty(0, bool)
        entries[np.repeat(odd, np.diff(first))] = 0
        begins = coded.dictionary.take(coded.indices.take(pa.array(first[:-1]))).to_pylist()
        whole = np.flatnonzero(odd)
        for row, text in zip(whole.tolist(), texts.take(pa.array(whole)).to_pylist()):
            begins[row] = text or ""
        entries[first[:-1]] = self._entries(self.first, begins, "")
        sizes = self.sizes[entries]
        ends = np.cumsum(sizes, dtype=np.int32)
        at = np.repeat(self.starts[entries] - (ends - sizes), sizes)
        at += np.arange(len(at), dtype=np.int32)
        return self.ids[at], np.diff(np.r_[0, ends][first])

    def _entries(self, known: dict[str, int], words: list[str], before: str) -> np.ndarray:
        """Where the ids of each word are kept, after encoding the new ones, ``before`` (a space or nothing) in front."""
        entries = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
        missing = np.flatnonzero(entries < 0)
        if len(missing):
            new = list(dict.fromkeys([words[i] for i in missing.tolist()]))
            odd = np.array([not w or w[0].isspace() or w[-1].isspace() for w in new])
            ids, sizes = self._encode_words(new, odd) if before else self._encode_texts(new)
            known.update(zip(new, range(len(self.starts), len(self.starts) + len(new))))
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(sizes, dtype=np.int32) - sizes]
            self.sizes, self.odd, self.ids = np.r_[self.sizes, sizes], np.r_[self.odd, odd], np.r_[self.ids, ids]
            entries[missing] = [known[words[i]] for i in missing.tolist()]
        return entries

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, number of ids per text)``."""
        found = [c.ids for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _encode_words(self, words: list[str], odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, number of ids per word)`` of words behind a space; ``odd`` ones get none.

        Many words go through the tokenizer as one text.  Each begins at an id that stands for
        a space and what follows it, as no word has another space.
        """
        plain = np.flatnonzero(~odd)
        kept = [words[i] for i in plain.tolist()]
        texts = [" " + " ".join(kept[i:i + WORDS_PER_TEXT]) for i in range(0, len(kept), WORDS_PER_TEXT)]
        ids, _ = self._encode_texts(texts)
        sizes = np.zeros(len(words), np.int32)
        sizes[plain] = np.diff(np.flatnonzero(self.begins[ids]), append=len(ids))
        return ids, sizes


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, so that tasks share its words; Spark has the threads."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into files in ascending doc_id order.

    ``tokenizer`` is the definition (JSON text) of a byte-level tokenizer.  ``end_id`` follows
    every document; a null text is empty; rows without doc_id come first.  Returns the list of
    files ``(path, start, n_ids)``, ``start`` being the number of ids in all files before.
    """
    spark = python_ready(docs)
    folder = scratch_dir(spark, "tokens")
    definition = spark.sparkContext.broadcast(tokenizer)
    files = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
             .sortWithinPartitions("doc_id").mapInArrow(
                 partial(_write_batches, folder=folder, definition=definition, end_id=end_id),
                 "part int, path string, n_ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return saved(spark, files, "token_file_list").select(
        "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


def _write_batches(batches: Iterator[pa.RecordBatch], folder: str, definition, end_id: int):
    """Write one file for the whole partition; a retried task writes a file of its own."""
    part, total, out, path = TaskContext.get().partitionId(), 0, None, ""
    for batch in batches:
        encoder = word_tokenizer(definition.value)
        for a, b in row_slices(text_bytes(batch.column("text"))[1], BLOCK_BYTES):
            ids, sizes = encoder.encode(batch.column("text").slice(a, b - a))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            path, out = (path, out) if out else _new_file(folder, part)
            out.write(block(batch.column("doc_id").slice(a, b - a), ids, sizes + 1))
            total += len(ids)
    if out:
        out.close()
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([path]),
                               pa.array([total], pa.int64())], ["part", "path", "n_ids"])


def _new_file(folder: str, part: int):
    path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.bin"
    files, inner = open_fs(path)
    files.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return path, files.open_output_stream(inner)


def block(names: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> bytes:
    """One block for documents ``names``, each with its number of ids."""
    ranked, control, data = pack(ids)
    counts = np.array([len(names), len(ids), len(ranked), len(data)], "<u8")
    return b"".join(a.tobytes() for a in (
        counts, np.asarray(names.fill_null(0), "<i8"), np.asarray(names.is_valid(), np.uint8),
        sizes.astype("<u8"), ranked, control, data))


def read_blocks(path: str) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """``(doc ids, numbers of ids, ids)`` of each block of a file, one block in memory at a time."""
    files, inner = open_fs(path)
    with files.open_input_stream(inner) as source:
        while head := source.read(32):
            docs, n, ranked, data = np.frombuffer(head, "<u8").tolist()

            def take(count: int, kind: str) -> np.ndarray:
                return np.frombuffer(source.read(count * np.dtype(kind).itemsize), kind)

            names, known, sizes = take(docs, "<i8"), take(docs, "u1"), take(docs, "<u8")
            values = unpack(take(ranked, "<u4"), take(-(-n // 4), "u1"), take(data, "u1"), n)
            yield [i if k else None for i, k in zip(names.tolist(), known)], sizes.astype(np.int64), values


def read_token_files(spark: SparkSession, files: DataFrame, with_ids: bool = False) -> DataFrame:
    """Documents of ``files(path, start)``, in the files' order: ``doc_id``, ``start`` (ids of
    all documents before), ``n_tokens``, ``ids_crc32`` (of the ids as little-endian u32) and,
    if asked for, ``ids``."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    spread = files.select("path", "start").repartition(spark.sparkContext.defaultParallelism)
    return spread.mapInArrow(partial(_read_batches, with_ids=with_ids), schema)


def _read_batches(batches: Iterator[pa.RecordBatch], with_ids: bool):
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            for names, sizes, ids in read_blocks(path):
                ends = np.cumsum(sizes)
                parts = np.split(ids, ends[:-1])
                columns = [pa.array(names, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes),
                           pa.array([crc32(p) for p in parts], pa.int64())]
                if with_ids:
                    columns.append(pa.array([p.astype(np.int64) for p in parts], pa.list_(pa.int64())))
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])
                start += int(ends[-1])
