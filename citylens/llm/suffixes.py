"""Sorting the fixed-length beginnings of suffixes, one bucket at a time.

Suffixes are bucketed by their first eight bytes.  Those equal so far are a long tie, which is
resolved by ranks computed beforehand for a sample of positions, the difference cover {0, 1}
modulo 3: for any two positions one of the next three steps brings both into the cover, where
their ranks say which suffix comes first.
"""

from __future__ import annotations

import numpy as np

PERIOD, COVER = 3, (0, 1)
#: STEP[i][j]: the step after which positions i and j modulo PERIOD are both in the cover.
STEP = [[next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER)
         for j in range(PERIOD)] for i in range(PERIOD)]


def words_at(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position, as numbers in the order of the bytes."""
    return np.ndarray(len(text) - 7, ">u8", text, strides=(1,))[at].astype(np.uint64)


def cover_ranks(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the cover positions that suffixes ``at`` may need, by their next bytes.

    At least ``length`` bytes are compared.  The result is indexed by text position.
    """
    needed = np.zeros(len(text), bool)
    for step in range(PERIOD):
        needed[at + step] = True
    sample = np.flatnonzero(needed)
    sample = sample[np.isin(sample % PERIOD, COVER)]
    keys = [words_at(text, sample + k) for k in range(0, length, 8)]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int64)
    for key in keys:
        sorted_key = key[order]
        new[1:] |= sorted_key[1:] != sorted_key[:-1]
    ranks = np.zeros(len(text), np.int64)
    ranks[sample[order]] = np.cumsum(new)
    return ranks


def sort_suffixes(text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(order, new)``: ``at[order]`` is sorted by the next ``length`` bytes (at least 8), and
    ``new`` marks those that differ there from the one before.

    ``text`` must go on for ``length + 10`` bytes after the last position.
    """
    heads = words_at(text, at)
    order = np.argsort(heads, kind="stable")
    first = np.r_[True, heads[order][1:] != heads[order][:-1]][:len(at)]
    bucket = np.cumsum(first) - 1
    tied = np.bincount(bucket, minlength=1)[bucket] > 1
    members = order[tied]
    if len(members):
        order[tied] = members[_tie_order(text, at[members], bucket[tied], length)]
    new = first.copy()
    now = at[order]
    for k in [*range(8, length - 7, 8), length - 8]:
        key = words_at(text, now + k)
        new[1:] |= key[1:] != key[:-1]
    return order, new


def _tie_order(text: np.ndarray, at: np.ndarray, bucket: np.ndarray, length: int) -> np.ndarray:
    """Order of suffixes inside their buckets, by counting for each how many come before it."""
    ranks = cover_ranks(text, at, length)
    span = int(ranks.max()) + 1
    kinds = [np.flatnonzero(at % PERIOD == k) for k in range(PERIOD)]
    before = np.zeros(len(at), np.int64)
    for j, others in enumerate(kinds):
        keys = {step: np.sort(bucket[others] * span + ranks[at[others] + step]) for step in set(STEP[j])}
        for i, own in enumerate(kinds):
            step = STEP[i][j]
            before[own] += np.searchsorted(keys[step], bucket[own] * span + ranks[at[own] + step])
    return np.argsort(before, kind="stable")
