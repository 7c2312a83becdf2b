"""SentencePiece encoding for vocabularies of merge type, and decoding.

Adjacent symbol pairs wait in an agenda ordered by the score of the piece they would form;
the best pair merges first, and its new neighbours join the agenda.  No piece spans a word
start, so each distinct word is encoded once per worker and reused.  The agendas of many short
words are the rows of one array, and each step merges the best pair of every row.  Every word
new to an Arrow batch is also encoded by the sentencepiece library, and a difference stops the
job.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.llm.frames import python_ready, row_slices, text_bytes

#: Distinct words that a worker keeps encoded before it starts afresh.
CACHE_WORDS = 1_200_000
SPACE = "▁"
#: Characters up to which a word shares an array with others, and the words in an array.
SHORT_WORD, ARRAY_WORDS = 40, 4096
#: Place in the agenda of a pair that forms no piece.
NEVER = np.iinfo(np.int32).max


class PieceEncoder:
    """Encodes words by agenda; ``model`` is the content of a sentencepiece model file."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.vocab_size()
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(size)]
        self.ids = {lib.id_to_piece(i): i for i in range(size) if not special[i]}
        self.order = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.digits = pa.array([str(i) for i in range(size)])
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces of this vocabulary span words")
        self.words: dict[str, bytes] = {}
        self._number_pieces()

    def _number_pieces(self) -> None:
        """Number the pieces from the best score down, then the bytes, and list which two form which third."""
        pieces = sorted(self.order, key=self.order.get)
        number = {piece: n for n, piece in enumerate(pieces)}
        scores = [self.order[piece] for piece in pieces if piece.strip(SPACE)]
        if len(set(scores)) < len(scores):
            raise ValueError("pieces of this vocabulary share a score")
        self.id_of = np.array([self.ids[piece] for piece in pieces] + self.bytes, np.uint32)
        self.characters = np.full(0x110000, -1, np.int32)
        self.characters[:128] = len(pieces) + np.arange(128)
        for n, piece in enumerate(pieces):
            if len(piece) == 1:
                self.characters[ord(piece)] = n
        halves = sorted((number[piece[:i]] << 32 | number[piece[i:]], n) for n, piece in enumerate(pieces)
                        for i in range(1, len(piece)) if piece[:i] in number and piece[i:] in number)
        self.pairs = np.array([pair for pair, _ in halves] + [np.iinfo(np.int64).max])
        self.formed = np.array([n for _, n in halves] + [NEVER], np.int32)

    def _form(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of the piece that each pair of pieces forms; -1 stands for no piece."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.formed[at], NEVER)

    def short_words(self, words: list[str]) -> list[bytes]:
        """Ids (u32) of words of similar length; all take one merge per step.

        Words with several spaces or with characters beyond the vocabulary go one by one.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.full((len(words), sizes.max() + 2), -1, np.int32)
        filled = np.arange(symbols.shape[1] - 1) < sizes[:, None]
        symbols[:, 1:][filled] = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        odd = filled & (symbols[:, 1:] < 0)
        odd[:, 1:] |= symbols[:, 2:] == self.characters[ord(SPACE)]
        merged, rows = symbols[:, 1:].copy(), np.arange(len(words))
        agenda = self._form(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            at = agenda.argmin(1)
            best = agenda[np.arange(len(rows)), at]
            going = best < NEVER
            if not going.all():
                merged[rows[~going], :symbols.shape[1] - 1] = symbols[~going, 1:]
                rows, at, best, symbols, agenda = (a[going] for a in (rows, at, best, symbols, agenda))
            sizes[rows] -= 1
            each, behind = np.arange(len(rows)), np.arange(symbols.shape[1] - 1) > at[:, None]
            symbols = np.where(behind, symbols[:, 1:], symbols[:, :-1])
            symbols[each, at] = best
            agenda = np.where(behind[:, :-1], agenda[:, 1:], agenda[:, :-1])
            agenda[each, at - 1] = self._form(symbols[each, at - 1], symbols[each, at])
            agenda[each, at] = self._form(symbols[each, at], symbols[each, at + 1])
        ids = self.id_of[merged[np.arange(merged.shape[1]) < sizes[:, None]]].tobytes()
        ends = (4 * np.cumsum(sizes)).tolist()
        found = [ids[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.flatnonzero(odd.any(1)).tolist():
            found[i] = self.word(words[i])
        return found

    def merge(self, text: str) -> list[str]:
        """Pieces of one word of any length: the best-scored adjacent pair merges first."""
        symbols, order = list(text), self.order
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(order[pair], i, 2) for i in range(n - 1) if (pair := text[i:i + 2]) in order]
        heapify(agenda)
        while agenda:
            _, i, size = heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != size:
                continue
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := symbols[i] + symbols[k]) in order:
                    heappush(agenda, (order[pair], i, len(pair)))
            if (h := before[i]) >= 0 and (pair := symbols[h] + symbols[i]) in order:
                heappush(agenda, (order[pair], h, len(pair)))
        return [s for s in symbols if s]

    def word(self, text: str) -> bytes:
        """Ids (u32) of one word; a symbol outside the vocabulary becomes its UTF-8 bytes."""
        found = array("I")
        for piece in self.merge(text):
            i = self.ids.get(piece)
            found.extend([i] if i is not None else [self.bytes[b] for b in piece.encode()])
        return found.tobytes()

    def split(self, text: str) -> list[str]:
        """Words with the spaces before them; the first has the space that the model puts there."""
        return _WORD.findall(" " + text) if text else []

    def learn(self, words: set[str]) -> None:
        """Encode new words and compare each with the library's encoding."""
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        new = sorted([w for w in words if w not in self.words], key=len)
        short = bisect_right(new, SHORT_WORD, key=len)
        for i in range(0, short, ARRAY_WORDS):
            part = new[i:min(i + ARRAY_WORDS, short)]
            self._keep(part, self.short_words([w.replace(" ", SPACE) for w in part]))
        self._keep(new[short:], [self.word(w.replace(" ", SPACE)) for w in new[short:]])

    def _keep(self, words: list[str], encoded: list[bytes]) -> None:
        for word, ours, theirs in zip(words, encoded, self.library.encode([w[1:] for w in words], num_threads=1)):
            if len(word) > 1 and ours != array("I", theirs).tobytes():
                raise ValueError(f"encoding differs from the library for {word!r}")
        self.words.update(zip(words, encoded))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, the end id last; a null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, f"^$|^ |  |{SPACE}")
        lists = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        words = lists.flatten().dictionary_encode()
        distinct = [" " + word for word in words.dictionary.to_pylist()]
        separate = {i: self.split(texts[i].as_py()) for i in np.flatnonzero(odd).tolist()}
        self.learn(set(distinct).union(*separate.values()))
        known = list(map(self.words.__getitem__, distinct))
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts, used = np.cumsum(sizes) - sizes, np.asarray(words.indices)
        sizes = sizes[used]
        ends = np.cumsum(sizes)
        ids = np.frombuffer(b"".join(known), np.uint32)[np.repeat(starts[used] - ends + sizes, sizes) + np.arange(sizes.sum())]
        bounds = np.r_[0, ends][np.asarray(lists.offsets) - lists.offsets[0].as_py()].tolist()
        found = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        for i, parts in separate.items():
            found[i] = np.frombuffer(b"".join(map(self.words.__getitem__, parts)), np.uint32)
        end = np.array([self.library.eos_id()], np.uint32)
        return [np.concatenate([row, end]) for row in found]


_WORD = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process and model, so that tasks share its words."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model: bytes, keep: tuple[str, ...] = (),
                     with_ids: bool = True) -> DataFrame:
    """Encode and decode every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the columns named in ``keep``, ``n_tokens`` (the end id included),
    ``ids_sha256`` (of the decimal ids joined by spaces), ``decoded_sha256`` (of the text that
    the library decodes from the ids) and, if asked for, the ``ids``.  A null text is empty
    and has the end id alone.
    """
    python_ready(docs)
    rows = docs.select("doc_id", *keep, F.col("text"))
    kept = [f for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_tokens long",
                        "ids_sha256 string", "decoded_sha256 string", *["ids array<int>"] * with_ids])
    return rows.mapInArrow(partial(_encode_batches, model=model, with_ids=with_ids), schema)


def _encode_batches(batches: Iterator[pa.RecordBatch], model: bytes, with_ids: bool):
    encoder = piece_encoder(model)
    decode = encoder.library.decode
    for whole in batches:
        for first, last in row_slices(text_bytes(whole.column("text"))[1]):
            batch = whole.slice(first, last - first)
            rows = encoder.encode(batch.column("text"))
            sizes, ids = np.fromiter(map(len, rows), np.int64, len(rows)), pa.array(np.concatenate(rows).astype(np.int32))
            offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
            written = pc.binary_join(pa.ListArray.from_arrays(offsets, encoder.digits.take(ids)), " ")
            columns = {
                **{name: batch.column(name) for name in batch.schema.names if name != "text"},
                "n_tokens": pa.array(sizes),
                "ids_sha256": pa.array([sha256(text).hexdigest() for text in written.cast(pa.binary()).to_pylist()], pa.string()),
                "decoded_sha256": pa.array([sha256(decode(row.tolist()).encode()).hexdigest() for row in rows], pa.string()),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets, ids)
            yield pa.record_batch(columns)
