"""Language of web pages by fusing several kinds of evidence with Bayes' rule.

The text gives likelihoods from character n-grams.  The language declared in the markup is a
noisy witness, whose reliability is learned from the pages.  The prior comes from the page's
host, smoothed by its domain, that by its address suffix, and that by all pages, so that a host
with few pages leans on its surroundings.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.llm.frames import python_ready, saved, text_bytes
from citylens.llm.url_filter import host_of

#: Labelled documents per language that training may use.
FIT_ROWS = 400
SLOTS = 1 << 16
#: Text counts as this many independent n-grams at most, as neighbouring ones overlap.
MAX_EVIDENCE = 60
#: Pages that a level of the prior weighs as much as the level above it.
SMOOTHING = 5.0
#: What is not text in a page.  Each part runs to the page's end if nothing closes it, as in
#: browsers; so no part is searched twice, however many are left open.
_TAG = regex.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^>]*+(?:>|\Z)")
_ROOT = regex.compile(r"(?i)<html\b[^>]*+")
_DECLARED = regex.compile(r"""(?i)\blang\s*+=\s*+["']?\s*+([a-z]+)""")
#: Character numbers too long for Python to read; none of them names a character.
_ENDLESS_NUMBER = regex.compile(r"(?<=&#)[0-9]{4000,}+")


def visible_text(page: str) -> str:
    """Text of a page without scripts, styles, comments and tags."""
    return html.unescape(_ENDLESS_NUMBER.sub("0", _TAG.sub(" ", page)))


def declared_language(page: str) -> str | None:
    """The language named in the page's root tag, in lower case."""
    found = next(filter(None, (_DECLARED.search(tag[0]) for tag in _ROOT.finditer(page))), None)
    return found[1].lower() if found else None


def gram_slots(text: str) -> np.ndarray:
    """Hashed slots of all runs of three bytes of the lower-case text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    codes = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihoods of hashed n-grams per language."""

    languages: list[str]
    logs: np.ndarray

    def likelihoods(self, text: str) -> np.ndarray:
        """Log-likelihood of the text in each language, up to a constant; zeros without letters."""
        if not any(c.isalpha() for c in text):
            return np.zeros(len(self.languages))
        slots = gram_slots(text)
        return self.logs[:, slots].mean(1) * min(len(slots), MAX_EVIDENCE)


def fit_text_model(docs: DataFrame, fit_rows: int = FIT_ROWS) -> TextModel:
    """Count n-grams of ``docs(doc_id, lang, text)``, at most ``fit_rows`` per language.

    The rows are picked by a hash of their id; counting runs on the executors and one table
    of fixed size per language comes back.
    """
    spark = python_ready(docs)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = saved(spark, docs.where("lang is not null and text is not null").select("doc_id", "lang")
                   .withColumn("turn", turn).where(F.col("turn") <= fit_rows).select("doc_id", "lang"),
                   "language_rows")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counts = (rows.select("lang", "text").mapInArrow(_count_batches, "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), SLOTS), 0.5)
    table[counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counts["slot"]] += counts["n"]
    return TextModel(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32))


def _count_batches(batches: Iterator[pa.RecordBatch]):
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            known = counts.setdefault(lang, np.zeros(SLOTS, np.int64))
            known += np.bincount(gram_slots(text), minlength=SLOTS)
    for lang, known in counts.items():
        slots = np.flatnonzero(known)
        yield pa.record_batch([pa.array([lang] * len(slots), pa.string()), pa.array(slots, pa.int32()),
                               pa.array(known[slots])], ["lang", "slot", "n"])


def page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """``(page_id, host, domain, suffix, declared, l0, l1, ...)``: addresses, the declared
    language (``none`` or ``other`` if it is not one of the model's) and text log-likelihoods."""
    spark = python_ready(pages)
    host = host_of(F.col("url"))
    levels = F.split(host, r"\.")
    rows = pages.select("page_id", host.alias("host"), F.array_join(F.slice(
        levels, F.greatest(F.size(levels) - 1, F.lit(1)), 2), ".").alias("domain"),
        F.element_at(levels, -1).alias("suffix"), "html")
    scores = ", ".join(f"l{i} double" for i in range(len(model.languages)))
    return rows.mapInArrow(partial(_evidence_batches, model=spark.sparkContext.broadcast(model)),
                           f"page_id long, host string, domain string, suffix string, declared string, {scores}")


def _evidence_batches(batches: Iterator[pa.RecordBatch], model):
    model = model.value
    names = ["page_id", "host", "domain", "suffix"]
    for batch in batches:
        declared, logs = [], np.zeros((batch.num_rows, len(model.languages)))
        data, offsets = text_bytes(batch.column("html"))
        for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
            page = data[a:b].tobytes().decode()
            lang = declared_language(page)
            declared.append("none" if lang is None else lang if lang in model.languages else "other")
            logs[i] = model.likelihoods(visible_text(page))
        yield pa.record_batch([batch.column("page_id").cast(pa.int64()), *(batch.column(n) for n in names[1:]),
                               pa.array(declared, pa.string()), *map(pa.array, logs.T)],
                              [*names, "declared", *(f"l{i}" for i in range(len(model.languages)))])


def _normalised(logs: list[Column]) -> list[Column]:
    """Probabilities from log-odds."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = [F.exp(x - top) for x in logs]
    total = reduce(Column.__add__, parts)
    return [p / total for p in parts]


def host_priors(pages: DataFrame, n: int, smoothing: float = SMOOTHING) -> DataFrame:
    """``(host, c, h0.., u0..)`` from pages with text posteriors ``p0..``.

    ``h`` are the sums over the host's pages, ``c`` their number, and ``u`` the smoothed share
    of each language in the levels above the host.
    """
    def sums(df: DataFrame, keys: list[str], old: str, new: str) -> DataFrame:
        count = F.count("*") if old == "p" else F.sum("c")
        return df.groupBy(*keys).agg(count.alias("c"), *(F.sum(f"{old}{i}").alias(f"{new}{i}") for i in range(n)))

    hosts = saved(pages.sparkSession, sums(pages, ["host", "domain", "suffix"], "p", "h"), "hosts")
    domains = sums(hosts, ["domain", "suffix"], "h", "h")
    suffixes = sums(domains, ["suffix"], "h", "h")
    total = suffixes.agg(F.sum("c").alias("c"), *(F.sum(f"h{i}").alias(f"h{i}") for i in range(n))).first()
    count = total["c"] or 0
    above = [F.lit(((total[f"h{i}"] or 0.0) + 1.0) / (count + n)) for i in range(n)]

    def smoothed(level: list[Column]) -> list[Column]:
        return [((F.col(f"h{i}") + smoothing * level[i]) / (F.col("c") + smoothing)).alias(f"u{i}") for i in range(n)]

    upper = [f"u{i}" for i in range(n)]
    suffixes = suffixes.select("suffix", *smoothed(above))
    domains = domains.join(suffixes, "suffix").select("domain", *smoothed([F.col(u) for u in upper]))
    return hosts.join(domains, "domain").select("host", "c", *(f"h{i}" for i in range(n)), *upper)


def page_languages(pages: DataFrame, model: TextModel, smoothing: float = SMOOTHING) -> DataFrame:
    """``(page_id, language, probability, text_language, declared, host)`` for every row of
    ``pages(page_id, url, html)``.

    A page's own text never counts towards its host's prior.  Pages without text or address
    are judged by what evidence is left; a null html declares nothing.
    """
    n = len(model.languages)
    if not n:
        none = F.lit(None).cast("string")
        return pages.select(F.col("page_id").cast("long"), none.alias("language"), F.lit(0.0).alias("probability"),
                            none.alias("text_language"), F.lit("none").alias("declared"), host_of(F.col("url")).alias("host"))
    logs = [F.col(f"l{i}") for i in range(n)]
    rows = page_evidence(pages, model)
    rows = saved(pages.sparkSession, rows.select(
        "*", *(p.alias(f"p{i}") for i, p in enumerate(_normalised(logs)))), "page_evidence")
    witness = rows.groupBy("declared").agg(*(F.sum(f"p{i}").alias(f"p{i}") for i in range(n))).collect()
    totals = [sum(r[f"p{i}"] for r in witness) for i in range(n)]
    kinds = n + 2

    def said(i: int) -> Column:
        """Log-probability that a page in language i declares what this one does."""
        value = F.lit(0.0)
        for r in witness:
            value = F.when(F.col("declared") == r.declared,
                           float(np.log((r[f"p{i}"] + 1.0) / (totals[i] + kinds)))).otherwise(value)
        return value

    joined = rows.join(host_priors(rows, n, smoothing), "host")
    prior = [F.log((F.greatest(F.col(f"h{i}") - F.col(f"p{i}"), F.lit(0.0)) + smoothing * F.col(f"u{i}"))
                   / (F.col("c") - 1 + smoothing)) for i in range(n)]
    joined = joined.select("page_id", "declared", "host", *logs,
                           *((logs[i] + said(i) + prior[i]).alias(f"s{i}") for i in range(n)))
    fused = joined.select("page_id", "declared", "host", *logs,
                          *(p.alias(f"s{i}") for i, p in enumerate(_normalised([F.col(f"s{i}") for i in range(n)]))))

    def best(prefix: str) -> Column:
        top = F.greatest(*(F.col(f"{prefix}{i}") for i in range(n))) if n > 1 else F.col(f"{prefix}0")
        return F.coalesce(*(F.when(F.col(f"{prefix}{i}") == top, F.lit(x)) for i, x in enumerate(model.languages)))

    top = F.greatest(*(F.col(f"s{i}") for i in range(n))) if n > 1 else F.col("s0")
    some = reduce(Column.__or__, [x != 0 for x in logs])
    return fused.select("page_id", best("s").alias("language"), top.alias("probability"),
                        F.when(some, best("l")).alias("text_language"), "declared", "host")
