"""Documents that contain benchmark items, found by SimHash windows of an item's size.

A window can only be similar to an item if they share a shingle.  So windows are laid around
shared shingles alone, each as long as the item; their fingerprints are looked up in an index
of Hamming blocks, which returns every item within the radius, and the shingles of window and
item, weighted by their counts, decide.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.llm.frames import python_ready, row_slices, text_bytes

SHINGLE = 5
SIMILARITY = 0.8
#: Items are searched for in groups of at most about this many bytes, one pass each.
GROUP_BYTES = 16 << 20
#: Lower-case ASCII; everything in ASCII but letters and digits parts words.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_BLOCKS = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    return text.lower().encode().translate(_PLAIN).split()


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` word hashes."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total ^ (total >> np.uint64(31))) * _ODD + words[k:k + n]
    total ^= total >> np.uint64(30)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))


def window_fingerprints(shingles: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every window of ``width`` shingles, from running bit counts."""
    bits = np.unpackbits(shingles.view(np.uint8), bitorder="little").reshape(-1, 64)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, 0, dtype=np.int32)])
    ones = sums[width:] - sums[:-width]
    return np.packbits(2 * ones > width, axis=1, bitorder="little").view("<u8").ravel()


class HammingIndex:
    """Fingerprints filed under every value near each of their eight bytes.

    Two fingerprints at most ``radius`` bits apart have a byte that differs in at most
    ``radius // 8`` bits, so looking up the eight bytes misses none.
    """

    def __init__(self, values: np.ndarray, radius: int) -> None:
        self.values, self.radius = values, radius
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
        near = near <= radius // _BLOCKS
        parts = values.astype("<u8").view(np.uint8).reshape(-1, _BLOCKS)
        self.files = [[np.flatnonzero(near[byte][parts[:, k]]) for byte in range(256)] for k in range(_BLOCKS)]

    def within(self, value: np.uint64) -> np.ndarray:
        """Positions of all indexed fingerprints at most ``radius`` bits from ``value``."""
        parts = np.array([value], "<u8").view(np.uint8).tolist()
        found = np.unique(np.concatenate([self.files[k][byte] for k, byte in enumerate(parts)]))
        return found[np.bitwise_count(self.values[found] ^ value) <= self.radius]


class ItemSearch:
    """Finds benchmark items ``(item_id, text)`` in documents."""

    def __init__(self, items: list[tuple[int, str]], similarity: float = SIMILARITY, radius: int = 23) -> None:
        self.similarity = similarity
        self.items: list[tuple[int, int, int, Counter]] = []
        self.vocabulary: dict[bytes, int] = {}
        by_size: dict[tuple[int, int], list[int]] = defaultdict(list)
        prints, holders = [], defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = words_of(text or "")
            if not words:
                continue
            hashes = word_hashes(words)
            self.vocabulary.update(zip(words, hashes.tolist()))
            size = min(SHINGLE, len(words))
            shingles = shingle_hashes(hashes, size)
            at = len(self.items)
            self.items.append((item_id, len(words), size, Counter(shingles.tolist())))
            prints.append(window_fingerprints(shingles, len(shingles))[0])
            by_size[size, len(words)].append(at)
            for s in set(shingles.tolist()):
                holders[size][s].append(at)
        self.prints = np.array(prints, np.uint64)
        self.holders = {size: dict(found) for size, found in holders.items()}
        self.known = {size: np.sort(np.fromiter(found, np.uint64, len(found))) for size, found in holders.items()}
        self.members = {key: np.array(m) for key, m in by_size.items()}
        self.index = {key: HammingIndex(self.prints[m], radius) for key, m in self.members.items()}

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, float]]:
        """``(row, item_id, first word, words, similarity)``: the best window of each item found."""
        lines = [t.split() for t in texts]
        sizes = np.array([len(line) for line in lines], np.int64)
        get = self.vocabulary.get
        words = np.fromiter((get(w, 0) for line in lines for w in line), np.uint64, int(sizes.sum()))
        ends = np.cumsum(sizes)
        for size, known in self.known.items():
            n = len(words) - size + 1
            if n <= 0:
                continue
            full = np.ones(n, bool)
            for k in range(size):
                full &= words[k:k + n] != 0
            at = np.flatnonzero(full)
            row = np.searchsorted(ends, at, "right")
            at, row = (x[at + size <= ends[row]] for x in (at, row))
            runs = np.stack([words[at + k] for k in range(size)], 1) if len(at) else np.empty((0, size), np.uint64)
            shingles = _hash_rows(runs)
            place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            hit = known[place] == shingles
            hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for r, a, s in zip(row[hit].tolist(), at[hit].tolist(), shingles[hit].tolist()):
                hits[r].append((a - int(ends[r] - sizes[r]), s))
            for r, found in hits.items():
                yield from ((r, *match) for match in self._windows(lines[r], size, found))

    def _windows(self, line: list[bytes], size: int, found: list[tuple[int, int]]) -> Iterator[tuple]:
        """Lay item-sized windows around shared shingles and verify those the index returns."""
        places: dict[int, set[int]] = defaultdict(set)
        for at, shingle in found:
            for item in self.holders[size][shingle]:
                places[self.items[item][1]].add(at)
        best: dict[int, tuple[float, int, int]] = {}
        for width, spots in places.items():
            n = min(width, len(line))
            starts = {s for at in spots for s in range(max(0, at + size - n), min(at, len(line) - n) + 1)}
            for first, last in _stretches(sorted(starts)):
                shingles = shingle_hashes(word_hashes(line[first:last + n]), size)
                prints = window_fingerprints(shingles, n - size + 1)
                for k, value in enumerate(prints):
                    for item in self.members[size, width][self.index[size, width].within(value)].tolist():
                        window = Counter(shingles[k:k + n - size + 1].tolist())
                        weight = (window & self.items[item][3]).total() / (window | self.items[item][3]).total()
                        if weight >= self.similarity and weight > best.get(item, (0.0,))[0]:
                            best[item] = weight, first + k, n
        for item, (weight, start, n) in best.items():
            yield self.items[item][0], start, n, weight


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """``shingle_hashes`` of separate runs of words, one per row."""
    return shingle_hashes(rows.ravel(), rows.shape[1])[::rows.shape[1]] if len(rows) else np.empty(0, np.uint64)


def _stretches(starts: list[int]) -> Iterator[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    first = 0
    for k in range(1, len(starts) + 1):
        if k == len(starts) or starts[k] != starts[k - 1] + 1:
            yield starts[first], starts[k - 1]
            first = k


def item_groups(benchmark: DataFrame, group_bytes: int = GROUP_BYTES) -> Iterator[ItemSearch]:
    """Searches for all items of ``benchmark(item_id, text)``, in groups of bounded size."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-2 * total // group_bytes))
    for k in range(groups):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == k)
        yield ItemSearch(sorted(((r.item_id, r.text) for r in part.collect()), key=lambda r: (r[0] is None, r)))


def contaminated_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, similarity)`` for every item that a row of
    ``docs(doc_id, text)`` contains, with its most similar window.

    Similarity is that of five-word shingles, weighted by their counts, and is at least 0.8;
    an item of fewer words is one shingle.  Null and empty texts and items match nothing.
    """
    spark = python_ready(docs)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for search in item_groups(benchmark):
        part = rows.mapInArrow(partial(_find_batches, search=spark.sparkContext.broadcast(search)),
                               "doc_id long, item_id long, first_word long, n_words long, similarity double")
        found = part if found is None else found.unionByName(part)
    return found


def _matches(batch: pa.RecordBatch, search: ItemSearch) -> Iterator[tuple]:
    data, offsets = text_bytes(batch.column("text"))
    for a, b in row_slices(offsets):
        ends = offsets[a:b + 1].tolist()
        plain = [data[s:e].tobytes() for s, e in zip(ends, ends[1:])]
        plain = [(t.lower() if t.isascii() else t.decode().lower().encode()).translate(_PLAIN) for t in plain]
        for row, *match in search.search(plain):
            yield a + row, *match


def _find_batches(batches: Iterator[pa.RecordBatch], search):
    names = ["item_id", "first_word", "n_words", "similarity"]
    for batch in batches:
        rows = list(_matches(batch, search.value))
        ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
        kinds = [pa.int64()] * 3 + [pa.float64()]
        yield pa.record_batch([ids, *(pa.array([r[i + 1] for r in rows], k) for i, k in enumerate(kinds))],
                              ["doc_id", *names])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns as they came, without those that contain a benchmark item."""
    spark = python_ready(docs)
    for search in item_groups(benchmark):
        docs = docs.mapInArrow(partial(_clean_batches, search=spark.sparkContext.broadcast(search)), docs.schema)
    return docs


def _clean_batches(batches: Iterator[pa.RecordBatch], search):
    for batch in batches:
        clean = np.ones(batch.num_rows, bool)
        clean[[row for row, *_ in _matches(batch, search.value)]] = False
        yield batch.filter(pa.array(clean))
