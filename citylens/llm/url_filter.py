"""URL filtering: address rules first, a small learned model for everything they leave open."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.llm.frames import python_ready, sample_by_hash

#: Labelled addresses that training may use; bounds the work on the driver.
FIT_ROWS = 4_000
SLOTS = 1 << 16


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path`` prefix) that fits the host or a parent of it, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        owner, _, prefix = rule.partition("/")
        fits = ((host == owner) | host.endswith("." + owner)) & path.startswith("/" + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on hashed character n-grams of host and path."""

    weights: np.ndarray
    bias: float

    def blocks(self, host: str, path: str) -> float:
        """Log-odds that the address should be blocked."""
        slots = url_slots(host, path)
        return self.bias + float(self.weights[slots].sum()) / max(len(slots), 1) ** 0.5


def url_slots(host: str, path: str) -> np.ndarray:
    """Distinct hashed 3- to 5-grams; those of host and path are told apart."""
    grams = {mark + part[i:i + n] for mark, part in (("h", f"^{host}$"), ("p", f"^{path}$"))
             for n in (3, 4, 5) for i in range(len(part) - n + 1)}
    return np.unique(np.fromiter((crc32(g.encode("utf-8", "replace")) % SLOTS for g in grams),
                                 np.int64, len(grams)))


def fit_url_model(labelled: DataFrame, fit_rows: int = FIT_ROWS, rounds: int = 200) -> UrlModel:
    """Train on at most ``fit_rows`` rows of ``labelled(host, path, blocked)``, picked by hash.

    Without rows of both kinds the model allows or blocks everything as the rows do, and
    allows everything when there are none.
    """
    rows = sample_by_hash(labelled.select("host", "path", "blocked").where("blocked is not null").distinct(),
                          ["host", "path", "blocked"], fit_rows, "labelled_addresses").collect()
    wanted = np.array([r.blocked for r in rows], float)
    if not len(rows) or wanted.min() == wanted.max():
        return UrlModel(np.zeros(SLOTS), 1.0 if len(rows) and wanted[0] else -1.0)
    slots = [url_slots(r.host, r.path) for r in rows]
    row = np.repeat(np.arange(len(rows)), [len(s) for s in slots])
    size = np.repeat([max(len(s), 1) ** -0.5 for s in slots], [len(s) for s in slots])
    slot = np.concatenate(slots)
    weights, bias = np.zeros(SLOTS), 0.0
    for _ in range(rounds):
        odds = np.bincount(row, weights[slot] * size, len(rows)) + bias
        miss = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - wanted
        weights -= 4.0 * (np.bincount(slot, miss[row] * size, SLOTS) / len(rows) + 1e-5 * weights)
        bias -= 1.0 * miss.mean()
    return UrlModel(weights, float(bias))


def url_verdicts(pages: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """``(page_id, host, path, rule, verdict, block_odds)`` for every row of ``pages(page_id, url)``.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``; the longest fitting one
    decides.  Where none fits, the model does.  A null address, or one without ``://``, has an
    empty host and path and is judged by the model.
    """
    spark = python_ready(pages)
    shared = spark.sparkContext.broadcast(model)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
              .mapInArrow(partial(_odds_batches, model=shared),
                          "page_id long, host string, path string, rule string, block_odds double"))
    verdict = F.when(F.col("block_odds") > 0, "block").otherwise("allow")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_odds")


def _odds_batches(batches: Iterator[pa.RecordBatch], model):
    model = model.value
    for batch in batches:
        odds = [model.blocks(h, p) for h, p in zip(batch.column("host").to_pylist(),
                                                   batch.column("path").to_pylist())]
        columns = [batch.column(c) for c in ("page_id", "host", "path", "rule")]
        yield pa.record_batch([columns[0].cast(pa.int64()), *columns[1:], pa.array(odds, pa.float64())],
                              ["page_id", "host", "path", "rule", "block_odds"])


def rule_labels(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Training rows ``(host, path, blocked)``: the addresses on which a rule decides."""
    parts = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    blocking = [r for r, decision in rules.items() if decision == "block"]
    return parts.withColumn("rule", rule).where("rule is not null").select(
        "host", "path", F.col("rule").isin(blocking).alias("blocked"))
