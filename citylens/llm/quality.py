"""Document quality: countable rules, then an isolation forest on rule statistics.

The forest measures how few random splits set a document's statistics apart from those of
ordinary documents.  The path length below which a document is rejected is calibrated on
labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.llm.frames import python_ready, sample_by_hash, saved, texts

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["mean_word_chars", "symbol_share", "dup_line_share", "repeat_share", "upper_share",
            "punctuation_share", "digit_share"]
_UPPER = bytes(range(65, 91))
_PUNCTUATION = b"!?.,;:|-_=+~^/\\()[]{}\"'`@"
_DIGITS = b"0123456789"
_CONTINUATION = bytes(range(0x80, 0xC0))
#: Rows to draw the trees' samples from, and bins of the calibration table; both bound what
#: reaches the driver whatever the size of the corpus.
FIT_ROWS = 20_000
BINS = 512
LEAST_RANGE = 0.05


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The rule counts and the forest's features of one UTF-8 text.

    Words are runs of other than space and \\t-\\r.  Repeated words are those in three-word
    windows found at least twice in the text, first ones included.
    """
    words = text.split()
    n = len(words)
    if not n:
        symbols = len(text) - len(text.translate(None, SYMBOLS))
        return [0, 0, symbols, 0, 0], [0.0] * len(FEATURES)
    joined = b"".join(words)

    def count(kind: bytes) -> int:
        return len(joined) - len(joined.translate(None, kind))

    chars, symbols = len(joined) - count(_CONTINUATION), count(SYMBOLS)
    seen, lines, again = set(), 0, 0
    if b"\n" in text:
        for line in text.split(b"\n"):
            if line and not line.isspace():
                lines += 1
                again += line in seen
                seen.add(line)
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    repeated = _repeated(ids, len(numbers)) if n > 3 else 0
    features = [chars / n, symbols / chars, again / max(lines, 1), repeated / n,
                count(_UPPER) / chars, count(_PUNCTUATION) / chars, count(_DIGITS) / chars]
    return [n, chars, symbols, again, repeated], features


def _repeated(ids: np.ndarray, distinct: int) -> int:
    """Number of positions inside three-word windows that occur at least twice."""
    if distinct < 1 << 21:
        windows = (ids[:-2] * distinct + ids[1:-1]) * distinct + ids[2:]
    else:
        pairs = np.unique(ids[:-2] * distinct + ids[1:-1], return_inverse=True)[1]
        windows = pairs * distinct + ids[2:]
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    marked = np.zeros(len(ids), bool)
    for at in (order[1:][equal], order[:-1][equal]):
        for k in range(3):
            marked[at + k] = True
    return int(marked.sum())


def _base_failed(counts: np.ndarray, min_words: int, max_repeat_percent: int) -> np.ndarray:
    return (counts[:, 0] < min_words) | (100 * counts[:, 4] > max_repeat_percent * counts[:, 0])


@dataclass(frozen=True)
class Forest:
    """Isolation trees as arrays, and the mean path length under which a row is rejected."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    threshold: float = 0.0

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits that isolate each row, over all trees."""
        total = np.zeros(len(rows))
        at = np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth):
            node = np.zeros(len(rows), np.int64)
            while True:
                inner = feature[node] >= 0
                if not inner.any():
                    break
                go = rows[at, np.maximum(feature[node], 0)] >= split[node]
                node = np.where(inner, 2 * node + 1 + go, node)
            total += depth[node]
        return total / max(len(self.feature), 1)


def _expected_depth(n: int) -> float:
    """Mean depth of a random binary search tree of ``n`` rows, for leaves left unsplit."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> Forest:
    """Random trees over samples of ``rows``.

    A split is drawn from the node's value range, taken as LEAST_RANGE at least and widened by
    half on both sides, so that values outside everything seen before fall into an empty, hence
    short, branch.  That also holds for a statistic that ordinary documents never vary in.
    """
    rng = np.random.default_rng(seed)
    height = int(np.ceil(np.log2(max(min(sample, len(rows)), 2)))) + 2
    size = 2 ** (height + 1) - 1
    feature = np.full((trees, size), -1, np.int64)
    split, depth = np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees if len(rows) else 0):
        todo = [(0, 0, rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)])]
        while todo:
            node, level, part = todo.pop()
            if level == height or len(part) < 2:
                depth[t, node] = level + _expected_depth(len(part))
                continue
            f = rng.integers(rows.shape[1])
            low, high = part[:, f].min(), part[:, f].max()
            width = max(high - low, LEAST_RANGE)
            feature[t, node], split[t, node] = f, rng.uniform(low - width / 2, high + width / 2)
            right = part[:, f] >= split[t, node]
            todo += [(2 * node + 1, level + 1, part[~right]), (2 * node + 2, level + 1, part[right])]
    return Forest(feature, split, depth)


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, <counts>, features)`` for every row of ``docs(doc_id, text)``."""
    python_ready(docs)
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _measure_batches, f"doc_id long, {counts}, features array<double>")


def _measure_batches(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        rows = [statistics(t) for t in texts(batch)]
        counts = np.array([r[0] for r in rows], np.int64).reshape(-1, len(COUNTS))
        yield pa.record_batch([batch.column("doc_id"), *map(pa.array, counts.T),
                               pa.array([r[1] for r in rows], pa.list_(pa.float64()))],
                              ["doc_id", *COUNTS, "features"])


def fit_forest(stats: DataFrame, labels: DataFrame, min_words: int = 50,
               max_repeat_percent: int = 50, max_good_loss: float = 0.002,
               fit_rows: int = FIT_ROWS) -> Forest:
    """A forest over ordinary documents, with a threshold calibrated on ``labels(doc_id, quality)``.

    Trees are grown on at most ``fit_rows`` documents labelled good, picked by a hash of
    their id.  The threshold uses all labelled rows: of the path lengths that reject at most
    ``max_good_loss`` of the good ones, the one that rejects most of the bad ones beyond the
    good.  Without labelled good or bad rows nothing is rejected.
    """
    spark = python_ready(stats)
    marked = saved(spark, stats.join(labels.where("quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality")), "doc_id").where(
        (F.col("n_words") >= min_words)
        & (100 * F.col("n_repeat_words") <= max_repeat_percent * F.col("n_words")))
        .select("doc_id", "quality", "features"), "labelled_statistics")
    good = sample_by_hash(marked.where("quality = 1"), ["doc_id"], fit_rows, "good_statistics")
    rows = np.array([r.features for r in good.select("features").collect()]).reshape(-1, len(FEATURES))
    forest = grow_forest(rows)
    top = float(forest.depth.max()) or 1.0
    table = marked.mapInArrow(partial(_bin_batches, forest=forest, top=top), "bin int, good int, n long")
    counts = np.zeros((2, BINS + 1))
    for row in table.groupBy("bin", "good").agg(F.sum("n").alias("n")).collect():
        counts[row.good, row.bin] = row.n
    bad, fine = counts.cumsum(1) / np.maximum(counts.sum(1, keepdims=True), 1)
    gain = np.where(fine <= max_good_loss, bad - fine, -1.0)
    best = int(gain.argmax())
    return Forest(forest.feature, forest.split, forest.depth,
                  (best + 1) * top / BINS if gain[best] > 0 and counts[1].any() else 0.0)


def _bin_batches(batches: Iterator[pa.RecordBatch], forest: Forest, top: float):
    for batch in batches:
        if batch.num_rows:
            quality = np.asarray(batch.column("quality"), np.int64)
            bins = np.minimum(forest.path_length(_matrix(batch)) / top * BINS, BINS).astype(np.int64)
            keys, n = np.unique(bins * 2 + quality, return_counts=True)
            yield pa.record_batch([pa.array(keys // 2, pa.int32()), pa.array(keys % 2, pa.int32()),
                                   pa.array(n, pa.int64())], ["bin", "good", "n"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("features").flatten()).reshape(-1, len(FEATURES))


def judge(stats: DataFrame, forest: Forest, min_words: int = 50,
          max_repeat_percent: int = 50) -> DataFrame:
    """Rows of ``measured`` with ``base_failed``, ``path_length`` and ``kept``."""
    kinds = ", ".join(f"{c} long" for c in COUNTS)
    return stats.mapInArrow(
        partial(_judge_batches, forest=forest, rule=(min_words, max_repeat_percent)),
        f"doc_id long, {kinds}, base_failed boolean, kept boolean, path_length double")


def _judge_batches(batches: Iterator[pa.RecordBatch], forest: Forest, rule: tuple[int, int]):
    for batch in batches:
        counts = np.array([np.asarray(batch.column(c)) for c in COUNTS], np.int64).T
        failed = _base_failed(counts.reshape(-1, len(COUNTS)), *rule)
        length = forest.path_length(_matrix(batch))
        yield pa.record_batch(
            [batch.column("doc_id"), *(batch.column(c) for c in COUNTS), pa.array(failed),
             pa.array(~failed & (length >= forest.threshold)), pa.array(length)],
            ["doc_id", *COUNTS, "base_failed", "kept", "path_length"])


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule counts and verdict for every row of ``docs(doc_id, text)``.

    Null texts have no words and fail the base rule; rows with a null doc_id are judged but
    never used for fitting; repeated rows each get their result.
    """
    stats = saved(docs.sparkSession, measured(docs), "statistics")
    return judge(stats, fit_forest(stats, labels))


def keep_good(docs: DataFrame, labels: DataFrame, min_words: int = 50,
              max_repeat_percent: int = 50) -> DataFrame:
    """``docs``, all columns as they came, without the documents that are rejected.

    Texts are measured and judged where they are read; only statistics are shuffled.
    """
    forest = fit_forest(measured(docs), labels, min_words, max_repeat_percent)
    return docs.mapInArrow(partial(_keep_batches, forest=forest, rule=(min_words, max_repeat_percent)),
                           docs.schema)


def _keep_batches(batches: Iterator[pa.RecordBatch], forest: Forest, rule: tuple[int, int]):
    for batch in batches:
        rows = [statistics(t) for t in texts(batch)]
        counts = np.array([r[0] for r in rows], np.int64).reshape(-1, len(COUNTS))
        features = np.array([r[1] for r in rows]).reshape(-1, len(FEATURES))
        kept = ~_base_failed(counts, *rule) & (forest.path_length(features) >= forest.threshold)
        yield batch.filter(pa.array(kept))
