"""Phrases, spellings and fingerprints against brute force.  All texts here are made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from citylens.llm import collocations, sketches, spelling

LETTERS = "abcdeé"


def _texts(seed: int, n: int) -> list[str]:
    draw = np.random.default_rng(seed)
    words = ["".join(draw.choice(list(LETTERS), k)) for k in draw.integers(1, 11, 60)]
    marks = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\x0b"]
    return ["".join(w + m for w, m in zip(draw.choice(words, k).tolist(), draw.choice(marks, k).tolist()))
            for k in draw.integers(1, 200, n)]


@pytest.fixture(scope="module")
def rows():
    """Random texts in two languages, with capitals, repeats, nulls, blanks and one long word."""
    found = [(i, ("aa", "bb", None)[i % 3], t) for i, t in enumerate(_texts(1, 90))]
    return found + [(100, "aa", None), (101, None, ""), (102, "bb", " \n\t. "), (103, "aa", found[0][2].upper()),
                    (103, "aa", found[0][2].upper()), (None, "aa", found[3][2]), (104, "aa", "a" * 4000),
                    (105, "und", "a" * 4001), (106, "bb", "a" * 4000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names the operators also use."""
    return spark.createDataFrame([(*r, "k", 7) for r in rows],
                                 "doc_id long, lang string, text string, word string, n int").repartition(3)


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[k:] for k in range(size))))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 900, "shard_entries": 500}])
def test_phrases_match_brute_force(docs, rows, sizes):
    got = collocations.collocations(docs, min_count=4, top=150, **sizes)
    assert sorted(map(tuple, got.collect())) == _phrases(rows, 4, 150)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_quotient_filter_is_lossless():
    draw = np.random.default_rng(5)
    for bits in (1, 17, 32):
        first, second, third = (draw.integers(0, 1 << bits, 3000, dtype=np.uint64) for _ in range(3))
        rest = second << np.uint64(bits) | third
        slots, rests, counts = collocations.tally(*collocations.permute(first, rest, bits, 2 * bits))
        again = collocations.unpack_filter(collocations.pack_filter(slots, rests, counts, 2 * bits), 2 * bits)
        back = zip(*(c.tolist() for c in collocations.restore(*again[:2], bits, 2 * bits)))
        assert dict(zip(back, again[2].tolist())) == Counter(zip(first.tolist(), rest.tolist()))


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_spellings_match_brute_force(spark, docs, rows):
    base = ["".join(np.random.default_rng(i).choice(list("abcdé"), 9)) for i in range(40)]
    texts = [(200 + i, None, " ".join(base)) for i in range(60)] + [(300, "", "Zebraness zebranes zebraness ZEBRANESS " * 9)]
    extra = spark.createDataFrame([(*t, "k", 7) for t in texts], docs.schema)
    n = Counter()
    for doc_id, _, text in [*rows, *texts]:
        for word in re.findall("[a-zÀ-ÿ]+", _lower(text)):
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            n[word if h % 31 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)
    got = spelling.spelling_variants(docs.union(extra)).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got) == want
    assert sum(f is not None for f in form.values()) > 20
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_pivots_are_the_cheapest_disjoint_grams():
    draw = np.random.default_rng(2)
    for _ in range(200):
        places = sorted(draw.choice(12, draw.integers(3, 9), replace=False).tolist())
        costs = draw.integers(1, 9, len(places)).tolist()
        pairs = [(a + b, [p, q]) for p, a in zip(places, costs) for q, b in zip(places, costs) if q - p > 1]
        chosen = spelling.rare_disjoint(places, costs)
        assert sum(costs[places.index(p)] for p in chosen) == min(pairs)[0] and chosen[1] - chosen[0] > 1


def test_fingerprints_and_edited_texts(spark, docs, rows):
    places = sorted({(d is None, -(d or 0), t or "") for d, _, t in rows})
    after = {p: places[(i + 1) % len(places)][2] for i, p in enumerate(places)}
    got = sketches.edited_likeness(docs).collect()
    assert len(got) == len(rows)
    want = Counter()
    for d, _, t in rows:
        t, half = t or "", len(t or "") // 2
        edited = t[:len(t) - half] + after[d is None, -(d or 0), t][:half]
        want[d, len(t), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == want
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[103] == prints[0] and prints[None] == prints[3] and prints[100] == prints[101] == ""
    assert all(0 <= v <= 1 for r in got for v in (r.near_edited, r.near_next))


def test_sketches_estimate_containment(spark):
    """A short text inside a long one, and the sketch of both as the union of their sketches."""
    draw = np.random.default_rng(7)
    words = [f"w{k}" for k in draw.integers(0, 10**6, 12_000)]
    texts = [" ".join(words), " ".join(words[5000:5600]), " ".join(words[11_700:] + [f"v{k}" for k in range(300)])]
    df = sketches.with_sketch(spark.createDataFrame(list(enumerate(texts)), "id int, text string"))
    whole, inside, half = (r.sketch for r in df.orderBy("id").collect())
    assert 2500 < len(whole) < 3500 and whole == sorted(set(whole))
    row = spark.createDataFrame([(whole, inside, half)], "a array<long>, b array<long>, c array<long>").select(
        sketches.likeness(F.col("a"), F.col("b")), sketches.likeness(F.col("a"), F.col("c"))).first()
    assert row[0] > 0.95 and 0.35 < row[1] < 0.65

