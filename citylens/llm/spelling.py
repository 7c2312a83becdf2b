"""Spelling variants: words one edit apart, grouped under the most frequent form.

Two letters side by side are a gram.  Of a word's rarest grams two that do not overlap are its
pivots; one edit leaves at least one of them whole, and with it all text on its far side.  So a
pivot is looked up, with its place and that text, among the rarest grams (the prefix) of other
words, and the pairs found are verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.llm.frames import python_ready, saved, texts

MIN_LETTERS = 7
#: Distinct words a task counts before it passes them on.
WORDS_HELD = 400_000
#: Of all (document, word) pairs, one in this many loses a letter.
TYPO_SHARE = 31


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their occurrences, summed over the texts of a task."""
    letters = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")
    counts: Counter[str] = Counter()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
            start = crc32(b"%s:" % (b"" if doc_id is None else str(doc_id).encode()))
            for word, n in Counter(letters.findall(text.lower().decode())).items():
                h = crc32(word.encode(), start)
                if h % TYPO_SHARE == 0:
                    at = h % len(word)
                    word = word[:at] + word[at + 1:]
                if len(word) >= MIN_LETTERS:
                    counts[word] += n
            if len(counts) > WORDS_HELD:
                yield pa.record_batch([list(counts), list(counts.values())], ["word", "n"])
                counts.clear()
    yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def rare_disjoint(places: list[int], costs: list[int], wanted: int = 2) -> list[int]:
    """The ``wanted`` places, in ascending order and two or more apart, of the least total cost.

    ``places`` ascend.  Per number of places chosen, the cheapest choice so far is kept, and the
    one that ends far enough before the current place.
    """
    best: list[list[tuple[int, list[int]]]] = [[(0, [])]]
    for i, (place, cost) in enumerate(zip(places, costs)):
        before = i if i and places[i - 1] < place - 1 else max(i - 1, 0)
        row = [(0, [])]
        for chosen in range(1, wanted + 1):
            options = [best[i][chosen]] if chosen < len(best[i]) else []
            if chosen <= len(best[before]):
                spent, taken = best[before][chosen - 1]
                options.append((spent + cost, [*taken, place]))
            if not options:
                break
            row.append(min(options))
        best.append(row)
    return best[-1][wanted][1]


def letter_bits(word: str) -> int:
    """Which letters a word has once, and which more often: one edit changes at most two bits."""
    bits = 0
    for letter in word:
        bit = 1 << ord(letter) % 32
        bits |= bit << 32 if bits & bit else bit
    return bits - (bits >> 63 << 64)


def _gram_rows(batches: Iterator[pa.RecordBatch], frequency: dict[str, int], pivots: bool) -> Iterator[pa.RecordBatch]:
    """Lookups (``pivots``) or index entries of every word: ``key`` names the text from one end of
    the word through a gram, and so also the gram's place."""
    rank = {gram: i for i, gram in enumerate(sorted(frequency, key=lambda g: (frequency[g], g)))}
    for batch in batches:
        keys, source = [], []
        for row, word in enumerate(batch.column("word").to_pylist()):
            letters = [c.encode() for c in word]
            heads = list(accumulate(letters, lambda crc, c: crc32(c, crc), initial=0))
            tails = list(accumulate(reversed(letters), lambda crc, c: crc32(c, crc), initial=0))
            ranks = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
            last = sorted(ranks)[2]
            prefix = [i for i, r in enumerate(ranks) if r <= last]  # equal grams are all in or all out

            def head(i: int) -> int:
                return heads[i + 2] | (i + 2) << 33

            def tail(i: int) -> int:
                return tails[len(word) - i] | 1 << 32 | (len(word) - i) << 33

            if pivots:  # an edit lies behind the first one or before the second one
                first, second = rare_disjoint(prefix, [frequency[word[i:i + 2]] for i in prefix])
                found = [head(first), tail(second)]
            else:
                found = [*map(head, prefix), *map(tail, prefix)]
            keys += found
            source += [row] * len(found)
        bits = pa.array(map(letter_bits, batch.column("word").to_pylist()), pa.int64())
        rows = batch.append_column("bits", bits).take(pa.array(source, pa.int32()))
        yield pa.record_batch([pa.array(keys, pa.int64()), *rows.columns], ["key", *rows.schema.names])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for all words of ``words(word, n)`` one edit apart, both ways.

    Words are distinct and have at least four letters.  The frequencies of grams, of which
    the alphabet allows some thousands, are the only thing sent to every task.
    """
    places = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    grams = words.select("word", places.alias("i")).groupBy(F.col("word").substr(F.col("i"), F.lit(2)).alias("gram"))
    frequency = {r.gram: r["count"] for r in grams.count().collect()}

    def rows(pivots: bool, names: str) -> DataFrame:
        return words.select("word", "n").mapInArrow(
            partial(_gram_rows, frequency=frequency, pivots=pivots), "key long, word string, n long, bits long").toDF(*names.split())

    pairs = rows(True, "key word n bits").join(rows(False, "key other other_n other_bits"), "key")
    found = pairs.where("bit_count(bits ^ other_bits) <= 2 and abs(length(word) - length(other)) <= 1 and word <> other "
                        "and levenshtein(word, other, 1) = 1")
    names = ("word", "n", "other", "other_n")
    both = [F.struct(*[F.col(old).alias(new) for old, new in zip(order, names)])
            for order in (names, ("other", "other_n", "word", "n"))]
    return found.select(F.explode(F.array(*both)).alias("near")).select("near.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: forms followed to the last.  Each is ten times as frequent as the one before,
    so chains are short, and each round halves what is left of them."""
    spark = forms.sparkSession
    links = saved(spark, forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = saved(spark, links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling_roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def spelling_variants(docs: DataFrame, dominance: int = 10) -> DataFrame:
    """Words of ``docs(doc_id, text)`` with their usual form: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters of at least seven letters that occur twice or more; A-Z count as
    a-z.  To give the search known errors, some runs lose a letter, chosen by document and word.
    ``form`` is the most frequent word one edit apart, ties to the smaller, if it is ``dominance``
    times as frequent; ``root`` follows forms to the end.  Null texts have no words; rows without
    doc_id count as one document; repeated rows count each time; an empty table gives no rows.
    """
    spark = python_ready(docs)
    counted = docs.select("doc_id", "text").mapInArrow(_runs, "word string, n long")
    words = saved(spark, counted.groupBy("word").agg(F.sum("n").alias("n")).where("n >= 2"), "spelling_words")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    named = saved(spark, words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.order") >= dominance * F.col("n"), F.struct(
            F.col("best.other").alias("form"), (-F.col("best.order")).alias("form_n"))).alias("usual")), "spelling_forms")
    named = named.select("word", "usual.form", "n", "n_near", "usual.form_n")
    return named.join(_roots(named.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
