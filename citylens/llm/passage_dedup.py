"""Removal of passages that already stand in another document, by suffix sorting.

Every string of ``length`` bytes that also starts in a document with a smaller doc_id is cut.
Sorting a suffix per byte of the corpus would move many times its size, so it is narrowed
without loss first:

1. Documents are dealt into blocks of about equal size.  Each string is filed under the
   smallest hash among its grams of ``GRAM`` bytes; equal strings have equal hashes.
2. Only strings whose hash turns up in two documents go on.  Strings in a row with the same
   hash travel as one piece of text; of pieces equal within a block only the first one.
3. Buckets of hashes do the same with equal pieces of different blocks.  Where different
   pieces have a hash in common, their suffixes are sorted to find each string's smallest
   doc_id.

A passage that very many documents have gives its hashes a different piece per document, as the
pieces reach into what surrounds it.  Strings of a hash with more of them than are sorted at a
time are therefore filed one by one under a hash of their whole text.  That takes more room
than pieces do, but a string then has few rows per block, and no bucket holds all of them.

Blocks and buckets grow in number with the corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.llm.frames import python_ready, row_slices, text_bytes
from citylens.llm.suffixes import sort_suffixes

#: Bytes of text in a block and of those hashed at a time, and strings that are sorted at a time.
BLOCK_BYTES = 8 << 20
HASH_BYTES = 1 << 18
SORT_STRINGS = 1 << 19
#: Strings of one hash that a block counts as one when it reports how many it has.
COUNTED = 64
GRAM = 24
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(text: np.ndarray, size: int = GRAM) -> np.ndarray:
    """Hash of the ``size`` bytes from each position (as far as they fit), from words of eight."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    n = len(text) - size + 1
    total = words[:n] * _ODD
    for k in [*range(8, size - 7, 8), *([size - 8] if size % 8 else [])]:
        total ^= total >> np.uint64(29)
        total += words[k:k + n]
        total *= _ODD
    total ^= total >> np.uint64(32)
    return total


def string_runs(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(first, count, hash)``: runs of strings in a row that have the same smallest gram hash.

    ``text`` holds the documents between ``offsets``; no string crosses their ends.
    """
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    low, reach, wanted = _gram_hashes(text), 1, length - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    new = np.r_[True, low[1:] != low[:-1]]
    starts = offsets[:-1][offsets[:-1] < len(low)]
    new[starts] = True
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    new[ends[ends < len(low)]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(low)])
    document = np.searchsorted(offsets, first, "right") - 1
    inside = first < ends[document]
    return first[inside], count[inside], low[first[inside]]


def _runs(texts: pa.Array, length: int) -> Iterator[tuple]:
    """Per slice of a block's texts: their bytes, offsets, first row and runs."""
    text, offsets = text_bytes(texts)
    for a, b in row_slices(offsets, HASH_BYTES):
        part = np.ascontiguousarray(text[offsets[a]:offsets[b]])
        yield part, offsets[a:b + 1] - offsets[a], a, string_runs(part, offsets[a:b + 1] - offsets[a], length)


def _split(values: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row numbers by bucket of their hash."""
    bucket = (values >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        yield int(bucket[rows[0]]), rows


def _found(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


HASHES = "bucket long, block long, hashes binary, crowded binary"


def _hashes_of_block(table: pa.Table, length: int, buckets: int) -> pa.Table:
    """The distinct hashes of a block, in one row per bucket; equal low halves pass as equal.

    ``crowded`` has a hash once more for every ``COUNTED`` strings in its different pieces.
    """
    slices = list(_runs(_named(table)["text"].combine_chunks(), length))
    values, which = np.unique(np.concatenate([np.empty(0, np.uint64), *(runs[2] for *_, runs in slices)]),
                              return_inverse=True)
    strings = _strings_in_pieces(slices, which, len(values), length)
    block = table["block"][0].as_py()
    rows = []
    for bucket, at in _split(values, buckets):
        low = values[at].astype("<u4")
        rows.append((bucket, block, np.unique(low).tobytes(), np.repeat(low, strings[at] // COUNTED).tobytes()))
    return _table(rows, HASHES)


def _strings_in_pieces(slices: list[tuple], which: np.ndarray, n: int, length: int) -> np.ndarray:
    """Strings in the different pieces of each of ``n`` hashes; 0 where they are under ``COUNTED``."""
    counts = np.concatenate([np.empty(0, np.int64), *(runs[1] for *_, runs in slices)])
    many = np.bincount(which, counts, n) >= COUNTED
    strings, seen, at = [0] * n, set(), 0
    for text, _, _, (first, count, _) in slices:
        hashes = which[at:at + len(first)]
        at += len(first)
        chosen = np.flatnonzero(many[hashes])
        whole = text.tobytes() if len(chosen) else b""
        for s, c, h in zip(first[chosen].tolist(), count[chosen].tolist(), hashes[chosen].tolist()):
            piece = whole[s:s + c + length - 1]
            if piece not in seen:
                seen.add(piece)
                strings[h] += c
    return np.array(strings, np.int64)


def _shared_hashes(table: pa.Table, sort_strings: int) -> pa.Table:
    """For each block the hashes of this bucket that another block has too.

    ``crowded`` are those of its hashes that may have more than ``sort_strings`` strings in all.
    """
    parts, more = ([np.frombuffer(h, "<u4") for h in table[c].to_pylist()] for c in ("hashes", "crowded"))
    values, blocks = np.unique(np.concatenate(parts), return_counts=True)
    shared = values[blocks > 1]
    values, counted = np.unique(np.concatenate([*parts, *more]), return_counts=True)
    crowded = values[counted * COUNTED > sort_strings]
    rows = [(bucket, block, p[_found(p, shared)].tobytes(), p[_found(p, crowded)].tobytes())
            for bucket, block, p in zip(table["bucket"].to_pylist(), table["block"].to_pylist(), parts)]
    return _table(rows, HASHES)


PIECES = "bucket long, block long, kind int, numbers binary, texts binary"


def _named(docs: pa.Table) -> pa.Table:
    """Rows with a doc_id."""
    return docs.filter(pc.is_valid(docs["doc_id"]))


def _pieces_of_block(docs: pa.Table, replies: pa.Table, length: int, buckets: int) -> pa.Table:
    """Pieces of text that may repeat elsewhere, packed per bucket.

    A piece equal to one of a smaller document in the block is cut right away (``kind`` 1).
    """
    rows: list[tuple] = []
    docs = _named(docs).sort_by("doc_id")
    if not docs.num_rows:
        return _table(rows, PIECES)
    block = docs["block"][0].as_py()
    ids, keys = (np.asarray(docs[c].combine_chunks()) for c in ("doc_id", "row_key"))
    shared, crowded = ({b: np.frombuffer(h, "<u4") for b, h in zip(replies["bucket"].to_pylist(), replies[c].to_pylist())}
                       for c in ("hashes", "crowded"))
    slices = list(_runs(docs["text"].combine_chunks(), length))
    owner = [a + np.searchsorted(offsets, runs[0], "right") - 1 for _, offsets, a, runs in slices]
    values = np.concatenate([np.empty(0, np.uint64), *(runs[2] for *_, runs in slices)])
    wanted = _in_two_documents(values, np.concatenate([np.empty(0, np.int64), *owner]))
    for bucket, at in _split(values, buckets):
        if bucket in shared:
            wanted[at] |= _found(values[at].astype("<u4"), shared[bucket])
    seen: dict[bytes, int] = {}
    done, sent, texts = [], [], []
    at = 0
    for (text, offsets, a, (first, count, value)), document in zip(slices, owner):
        chosen = np.flatnonzero(wanted[at:at + len(first)])
        at += len(first)
        whole = text.tobytes()
        begin, end = first[chosen], first[chosen] + count[chosen] + length - 1
        doc, start = document[chosen], first[chosen] - offsets[document[chosen] - a]
        for s, e, d, p, n, v in zip(begin.tolist(), end.tolist(), doc.tolist(), start.tolist(),
                                    count[chosen].tolist(), value[chosen].tolist()):
            piece = whole[s:e]
            if seen.setdefault(piece, ids[d]) != ids[d]:
                done.append((keys[d], p, p + e - s))
            else:
                sent.append((v, ids[d], keys[d], p, n))
                texts.append(piece)
    if done:
        rows.append((-1 - block, block, 1, np.array(done, "<i8").tobytes(), b""))
    hashes = np.array([s[0] for s in sent], np.uint64)
    numbers = np.array([s[1:] for s in sent], "<i8").reshape(-1, 4)
    numbers = np.c_[hashes.view(np.int64), numbers].astype("<i8")
    single = [np.empty(0, np.int64)]
    for bucket, members in _split(hashes, buckets):
        alone = _found(hashes[members].astype("<u4"), crowded.get(bucket, np.empty(0, "<u4")))
        single.append(members[alone])
        members = members[~alone]
        if len(members):
            rows.append((bucket, block, 0, numbers[members].tobytes(), b"".join([texts[i] for i in members.tolist()])))
    single = np.concatenate(single)
    for a, b in row_slices(np.r_[0, np.cumsum(numbers[single, 4])], SORT_STRINGS):
        part = single[a:b]
        rows += _single_strings(b"".join([texts[i] for i in part.tolist()]), numbers[part], length, block, buckets)
    return _table(rows, PIECES)


def _single_strings(texts: bytes, numbers: np.ndarray, length: int, block: int, buckets: int) -> list[tuple]:
    """Rows with each string of some pieces as a piece of its own, under the hash of its whole text.

    Those that a smaller document among them has are cut right away.
    """
    text = np.frombuffer(texts + bytes(length + 16), np.uint8)
    sizes = numbers[:, 4] + length - 1
    starts = np.cumsum(sizes) - sizes
    piece, step, repeated = _compared(text, starts, numbers, length)
    _, spans = _spans(piece, step, repeated, numbers, length)
    rows = [(-1 - block, block, 1, spans.astype("<i8").tobytes(), b"")] if len(spans) else []
    piece, step = piece[~repeated], step[~repeated]
    at = starts[piece] + step
    hashes = _gram_hashes(text, length)[at]
    numbers = np.c_[hashes.view(np.int64), numbers[piece, 1:3], numbers[piece, 3] + step, np.ones_like(step)].astype("<i8")
    strings = np.lib.stride_tricks.sliding_window_view(text, length)
    return rows + [(bucket, block, 0, numbers[members].tobytes(), strings[at[members]].tobytes())
                   for bucket, members in _split(hashes, buckets)]


def _in_two_documents(values: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Which hashes stand in at least two documents of the block."""
    order = np.argsort(values, kind="stable")
    v, d = values[order], document[order]
    new = np.flatnonzero(np.r_[True, v[1:] != v[:-1]][:len(v)])
    wanted = np.zeros(len(v), bool)
    if len(v):
        varied = np.minimum.reduceat(d, new) != np.maximum.reduceat(d, new)
        wanted[order] = np.repeat(varied, np.diff(np.r_[new, len(v)]))
    return wanted


CUTS = "block long, cuts binary"


def _cuts_of_bucket(table: pa.Table, length: int) -> pa.Table:
    """Spans ``(row_key, start, end)`` to cut, per block, from the pieces of one suffix bucket."""
    rows = list(zip(*(table[c].to_pylist() for c in ("block", "kind", "numbers", "texts"))))
    found = [(block, numbers) for block, kind, numbers, _ in rows if kind == 1]
    pieces = [(block, np.frombuffer(numbers, "<i8").reshape(-1, 5), np.frombuffer(text, np.uint8))
              for block, kind, numbers, text in rows if kind == 0]
    if pieces:
        block = np.repeat([p[0] for p in pieces], [len(p[1]) for p in pieces])
        numbers = np.concatenate([p[1] for p in pieces])
        text = np.concatenate([*(p[2] for p in pieces), np.zeros(length + 16, np.uint8)])
        sizes = numbers[:, 4] + length - 1
        starts = np.cumsum(sizes) - sizes
        copies, order = _equal_pieces(text, starts, sizes, numbers)
        spans = np.c_[numbers[copies, 2:4], numbers[copies, 3] + sizes[copies]]
        found += _by_block(block[copies], spans)
        ends = np.flatnonzero(np.r_[numbers[order[1:], 0] != numbers[order[:-1], 0], True][:len(order)]) + 1
        strings = np.r_[0, np.cumsum(numbers[order, 4])]
        first = 0
        while first < len(order):
            at = np.searchsorted(ends, first, "right")
            upto = int(np.searchsorted(strings[ends], strings[first] + SORT_STRINGS, "right"))
            upto = int(ends[max(at, upto - 1)])
            chosen = order[first:upto]
            piece, spans = _repeated_spans(text, starts[chosen], numbers[chosen], length)
            found += _by_block(block[chosen[piece]], spans)
            first = upto
    return _table(found, CUTS)


def _by_block(block: np.ndarray, spans: np.ndarray) -> list[tuple[int, bytes]]:
    return [(int(b), spans[block == b].astype("<i8").tobytes()) for b in np.unique(block)]


def _equal_pieces(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                  numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(copies, rest)``: pieces that a smaller document has whole, and those left to sort.

    A hash with one piece only needs no sorting.  ``rest`` is ordered by hash.
    """
    whole = memoryview(text)
    order = np.lexsort((numbers[:, 1], numbers[:, 0]))
    owner: dict[bytes, int] = {}
    copies, rest, same, last = [], [], [], None
    for i, value, doc, a, n in zip(order.tolist(), numbers[order, 0].tolist(), numbers[order, 1].tolist(),
                                   starts[order].tolist(), sizes[order].tolist()):
        if value != last:
            rest += same if len(owner) > 1 else []
            owner, same, last = {}, [], value
        if owner.setdefault(bytes(whole[a:a + n]), doc) == doc:
            same.append(i)
        else:
            copies.append(i)
    rest += same if len(owner) > 1 else []
    return np.array(copies, np.int64), np.array(rest, np.int64)


def _repeated_spans(text: np.ndarray, starts: np.ndarray, numbers: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of some pieces; ``(piece, span)`` of those that a smaller document has."""
    if numbers[:, 1].min() == numbers[:, 1].max():
        return np.empty(0, np.int64), np.empty((0, 3), np.int64)
    return _spans(*_compared(text, starts, numbers, length), numbers, length)


def _compared(text: np.ndarray, starts: np.ndarray, numbers: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(piece, step, repeated)`` of each string: where it is, and if a smaller document has it."""
    count = numbers[:, 4]
    piece = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    order, new = sort_suffixes(text, starts[piece] + step, length)
    owner = numbers[piece[order], 1]
    at = np.flatnonzero(new)
    repeated = np.empty(len(piece), bool)
    repeated[order] = owner > np.repeat(np.minimum.reduceat(owner, at), np.diff(np.r_[at, len(owner)]))
    return piece, step, repeated


def _spans(piece: np.ndarray, step: np.ndarray, repeated: np.ndarray, numbers: np.ndarray,
           length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(piece, span)``: repeated strings in a row as one span."""
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return np.empty(0, np.int64), np.empty((0, 3), np.int64)
    new = np.r_[True, (hit[1:] != hit[:-1] + 1) | (piece[hit[1:]] != piece[hit[:-1]])]
    a, b = hit[new], hit[np.r_[new[1:], True]]
    owner = piece[a]
    return owner, np.c_[numbers[owner, 2], numbers[owner, 3] + step[a], numbers[owner, 3] + step[b] + length]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.array([r[i] for r in rows], kinds[kind]) for i, (name, kind) in enumerate(fields)})


def _cut_texts(docs: pa.Table, cuts: pa.Table) -> Iterator[tuple[bytes, bytes, int, int]]:
    """``(text, what is left, removed bytes, removed runs)`` of each document of a block."""
    spans = np.concatenate([np.empty((0, 3), np.int64), *(np.frombuffer(c, "<i8").reshape(-1, 3)
                                                          for c in cuts["cuts"].to_pylist())])
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    for key, text in zip(docs["row_key"].to_pylist(), docs["text"]):
        data = (text.as_py() or "").encode()
        a, b = (np.searchsorted(spans[:, 0], key, side) for side in ("left", "right"))
        yield data, *cut(data, spans[a:b, 1], spans[a:b, 2])


def _describe_block(docs: pa.Table, cuts: pa.Table) -> pa.Table:
    rows = [(len(data), removed, runs, sha256(kept).hexdigest())
            for data, kept, removed, runs in _cut_texts(docs, cuts)]
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return pa.table({"doc_id": docs["doc_id"], **{n: pa.array([r[i] for r in rows], pa.string() if i == 3 else pa.int64())
                                                  for i, n in enumerate(names)}})


def _rewrite_block(docs: pa.Table, cuts: pa.Table, names: list[str]) -> pa.Table:
    texts = [None if old is None else kept.decode("utf-8", "ignore")
             for old, (_, kept, *_) in zip(docs["text"].to_pylist(), _cut_texts(docs, cuts))]
    rest = docs["rest"].combine_chunks()
    columns = {name: pa.array(texts, pa.string()) if name == "text" else rest.field(name) for name in names}
    if "n_chars" in names:
        kind = columns["n_chars"].type
        columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], kind)
    return pa.table(columns)


def cut(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """``(what is left, removed bytes, removed runs)``; spans are sorted by start and may overlap."""
    if not len(starts):
        return data, 0, 0
    reach = np.maximum.accumulate(ends)
    new = np.r_[True, starts[1:] > reach[:-1]]
    first, last = starts[new].tolist(), reach[np.r_[new[1:], True]].tolist()
    kept = b"".join(data[a:b] for a, b in zip([0, *last], [*first, len(data)]))
    return kept, len(data) - len(kept), len(first)


def _deal(docs: DataFrame, block_bytes: int, *more: Column) -> tuple[DataFrame, int]:
    """Documents in blocks of about ``block_bytes`` of text, and the number of blocks."""
    python_ready(docs)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    doc_id = F.col("doc_id").cast("long")
    key = F.xxhash64(doc_id, "text")
    dealt = docs.select(F.pmod(key, F.lit(blocks)).alias("block"), key.alias("row_key"),
                        doc_id.alias("doc_id"), "text", *more)
    return dealt.repartition(blocks, "block"), blocks


def repeated_pieces(dealt: DataFrame, length: int, blocks: int, sort_strings: int = SORT_STRINGS) -> DataFrame:
    """``PIECES`` of the blocks' text that may repeat, at most ``sort_strings`` strings to a hash of several."""
    if length < GRAM + 8:
        raise ValueError(f"passages must have at least {GRAM + 8} bytes")
    hashes = dealt.groupBy("block").applyInArrow(lambda table: _hashes_of_block(table, length, blocks), HASHES)
    shared = hashes.groupBy("bucket").applyInArrow(lambda table: _shared_hashes(table, sort_strings), HASHES)
    return dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        partial(_pieces_of_block, length=length, buckets=blocks), PIECES)


def _find_cuts(dealt: DataFrame, length: int, blocks: int, sort_strings: int) -> DataFrame:
    """``(block, cuts)``: the spans to cut in each block's documents."""
    pieces = repeated_pieces(dealt, length, blocks, sort_strings)
    return pieces.groupBy("bucket").applyInArrow(lambda table: _cuts_of_bucket(table, length), CUTS)


def cut_repeated_passages(docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES,
                          sort_strings: int = SORT_STRINGS) -> DataFrame:
    """Cut every string of ``length`` bytes that also starts in a document with a smaller doc_id.

    Returns per row of ``docs(doc_id, text)`` its ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` and ``kept_sha256``.  A null text is empty.  Rows with a null doc_id have no
    place in the order: they stay whole and cut nothing.  Rows of the same doc_id are one
    document as far as repetition goes.
    """
    dealt, blocks = _deal(docs, block_bytes)
    return dealt.groupBy("block").cogroup(_find_cuts(dealt, length, blocks, sort_strings).groupBy("block")).applyInArrow(
        _describe_block, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_passages(docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the same cuts made in ``text``; other columns as they came.

    A character of which a part was cut goes whole.  ``n_chars``, if there is one, follows the
    text.  Null texts stay null.
    """
    dealt, blocks = _deal(docs, block_bytes, F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))
    return dealt.groupBy("block").cogroup(_find_cuts(dealt, length, blocks, SORT_STRINGS).groupBy("block")).applyInArrow(
        partial(_rewrite_block, names=docs.columns), docs.schema)
