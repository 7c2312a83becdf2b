"""Toxic documents by multiple-instance learning over their sentences.

Labels mark whole documents, but a document is toxic because of some sentence.  Every
sentence gets a probability from its words; the document's is that of any sentence being
toxic (noisy-or).  Both are trained together from the document labels, after which the
sentence probabilities point at the offending places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.llm.frames import python_ready, sample_by_hash, saved, texts

#: Labelled documents that training may use.
FIT_ROWS = 12_000
#: Size of the table into which all word features are hashed.
SLOTS = 1 << 18
#: Training passes over the documents, tasks that share a pass, and documents per step of a task.
PASSES, FIT_TASKS, STEP_ROWS = 10, 6, 16
#: Log-odds of a sentence of unknown words.
FIRST_BIAS = -6.0
#: Lower case, sentence ends as newline and other ASCII signs as space; lengths stay the same.
_PLAIN = bytes(10 if chr(c) in ".!?\n" else c if chr(c).isalnum() or c > 127 else 32
               for c in range(128)).lower() + bytes(range(128, 256))
#: Lengths in bytes of the word beginnings that count besides the word, for inflected forms.
_BEGINNINGS = (4, 5, 6)
#: Distinct words whose slots a worker remembers before it starts afresh, and their longest.
CACHE_WORDS, CACHE_BYTES = 200_000, 64


class WordSlots(dict):
    """Slots of a word's features that ``telling`` marks: the word itself and its beginnings."""

    def __init__(self, telling: np.ndarray) -> None:
        super().__init__()
        self.telling = telling

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        features = [word, *(word[:n] + b"-" for n in _BEGINNINGS if len(word) >= n)]
        slots = tuple(slot for f in features if self.telling[slot := crc32(f) % SLOTS])
        if len(word) <= CACHE_BYTES:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = slots
        return slots


def sentence_slots(text: bytes, slots: WordSlots) -> tuple[list[int], list[int], list[tuple[int, int]]]:
    """Distinct slots of each sentence that has any, one after the other; their numbers; and
    where the sentences start and end, in bytes."""
    found, sizes, places, start = [], [], [], 0
    for sentence in text.translate(_PLAIN).split(b"\n"):
        if known := set().union(*map(slots.__getitem__, sentence.split())):
            found.extend(known)
            sizes.append(len(known))
            places.append((start, start + len(sentence)))
        start += len(sentence) + 1
    return found, sizes, places


def sentence_odds(weights: np.ndarray, found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log-odds of each sentence being toxic: the bias, last in ``weights``, and its slots' weights."""
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[found], len(sizes)) + weights[-1]


@dataclass(frozen=True)
class SentenceModel:
    """Weights of all slots and, last, the bias of a sentence's log-odds of being toxic; and
    the slots that tell toxic documents from others."""

    weights: np.ndarray
    telling: np.ndarray

    def judge(self, text: bytes, slots: WordSlots) -> tuple[float, np.ndarray, list[tuple[int, int]]]:
        """Probability that any sentence is toxic, and each sentence's log-odds and place.

        Only sentences with a telling slot count; a text without any counts as one of no words.
        """
        found, sizes, places = sentence_slots(text, slots)
        odds = sentence_odds(self.weights, np.array(found, np.int64), np.array(sizes or [0], np.int64))
        return float(-np.expm1(-np.logaddexp(0, odds).sum())), odds[:len(places)], places


def fit_sentence_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS,
                       passes: int = PASSES) -> SentenceModel:
    """Train on at most ``fit_rows`` labelled documents, picked by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``, 0 or 1.
    Slots whose documents are toxic no more or less often than chance explains stay without weight.
    In every pass some tasks each go through their share of the documents, a few at a time, from
    the same weights; a slot's new weight is the mean over the tasks that met it.  Spark's driver
    holds the table of weights and nothing of the texts.  Without both labels every text
    scores alike, near 0.
    """
    spark = python_ready(docs)
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = sample_by_hash(marks, ["doc_id"], fit_rows, "training_rows")
    rows = saved(spark, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
                 .mapInArrow(_slot_batches, "toxic int, slots array<int>, sizes array<int>")
                 .repartition(FIT_TASKS), "training_sentences")
    weights, pace = np.append(np.zeros(SLOTS), FIRST_BIAS), np.full(SLOTS + 1, 1e-3)
    telling = telling_slots(rows)
    for _ in range(passes if telling.any() else 0):
        state = spark.sparkContext.broadcast((weights, pace, telling))
        moves = (rows.mapInArrow(partial(_train_batches, state=state), "slot int, move double, pace double")
                 .groupBy("slot").agg(F.avg("move").alias("move"), F.sum("pace").alias("pace")).toPandas())
        weights[moves["slot"]] += moves["move"]
        pace[moves["slot"]] += moves["pace"]
    return SentenceModel(weights, telling)


def telling_slots(rows: DataFrame) -> np.ndarray:
    """Which slots stand in toxic documents more or less often than chance explains.

    ``rows`` has ``toxic`` and ``slots``.  The difference must exceed what the largest of as many
    chance differences as there are slots in use would reach: ``sqrt(2 ln n)`` standard errors.
    """
    total = np.zeros(2)
    for row in rows.groupBy("toxic").count().collect():
        total[row.toxic] = row["count"]
    telling = np.zeros(SLOTS, bool)
    if total.all():
        counts = (rows.select("toxic", F.explode(F.array_distinct("slots")).alias("slot")).groupBy("slot")
                  .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas())
        toxic, n = counts["toxic"].to_numpy(float), counts["n"].to_numpy(float)
        share = n / total.sum()
        error = np.sqrt(share * (1 - share) * (1 / total).sum())
        gap = np.abs(toxic / total[1] - (n - toxic) / total[0])
        telling[counts["slot"][gap > error * np.sqrt(2 * np.log(max(len(n), 2)))]] = True
    return telling


def _slot_batches(batches: Iterator[pa.RecordBatch]):
    """The sentences of each document as slots."""
    slots = WordSlots(np.ones(SLOTS, bool))
    for batch in batches:
        for toxic, text in zip(batch.column("toxic").to_pylist(), texts(batch)):
            found, sizes, _ = sentence_slots(text, slots)
            yield pa.record_batch([pa.array([toxic], pa.int32()), pa.array([found], pa.list_(pa.int32())),
                                   pa.array([sizes], pa.list_(pa.int32()))], ["toxic", "slots", "sizes"])


def _train_batches(batches: Iterator[pa.RecordBatch], state):
    """How far one pass over the task's documents moves each weight."""
    first, pace, telling = state.value
    weights, old_pace, pace = first.copy(), pace, pace.copy()
    for batch in batches:
        for start in range(0, batch.num_rows, STEP_ROWS):
            step = batch.slice(start, STEP_ROWS)
            found, sizes = (np.asarray(step.column(c).flatten(), np.int64) for c in ("slots", "sizes"))
            owner = np.repeat(np.arange(step.num_rows), np.asarray(step.column("sizes").value_lengths()))
            sizes = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[telling[found]], minlength=len(sizes))
            found, owner, sizes = found[telling[found]], owner[sizes > 0], sizes[sizes > 0]
            slope = noisy_or_slope(weights, found, sizes, owner, np.asarray(step.column("toxic")) == 1)
            pace += slope ** 2
            weights -= slope / np.sqrt(pace)
    moved = np.flatnonzero(pace != old_pace)
    yield pa.record_batch([pa.array(moved, pa.int32()), pa.array((weights - first)[moved]),
                           pa.array((pace - old_pace)[moved])], ["slot", "move", "pace"])


def noisy_or_slope(weights: np.ndarray, found: np.ndarray, sizes: np.ndarray, owner: np.ndarray,
                   toxic: np.ndarray) -> np.ndarray:
    """Gradient of the documents' mean negative log-likelihood; ``owner`` is each sentence's document."""
    odds = sentence_odds(weights, found, sizes)
    clean = np.bincount(owner, np.logaddexp(0, odds), len(toxic))
    pull = np.where(toxic, -1 / np.expm1(np.clip(clean, 1e-6, 50)), 1.0)[owner] / (1 + np.exp(-np.clip(odds, -30, 30)))
    slope = np.bincount(found, np.repeat(pull, sizes), len(weights))
    slope[-1] = pull.sum()
    return slope / len(toxic)


def toxicity_scores(docs: DataFrame, model: SentenceModel, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted, offending)`` for every row of ``docs(doc_id, text)``.

    ``offending`` lists the sentences whose own probability reaches ``threshold``, as byte
    positions in the text.  Null and empty texts get the score of one sentence without words.
    """
    spark = python_ready(docs)
    shared = spark.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_score_batches, model=shared, threshold=threshold),
        "doc_id long, score double, predicted int, "
        "offending array<struct<start: int, end: int, score: double>>")


def _score_batches(batches: Iterator[pa.RecordBatch], model, threshold: float):
    model, slots, least = model.value, WordSlots(model.value.telling), np.log(threshold / (1 - threshold))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    for batch in batches:
        scores, found = [], []
        for text in texts(batch):
            score, odds, places = model.judge(text, slots)
            scores.append(score)
            found.append([{"start": places[i][0], "end": places[i][1], "score": float(1 / (1 + np.exp(-odds[i])))}
                          for i in np.flatnonzero(odds >= least).tolist()])
        yield pa.record_batch([
            batch.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64()),
            pa.array([int(s >= threshold) for s in scores], pa.int32()), pa.array(found, kind)],
            ["doc_id", "score", "predicted", "offending"])
