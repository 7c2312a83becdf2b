"""Corpus operators against brute force and on odd rows.  All texts here are made up for the tests."""

import hashlib
import os
import re
import time
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from citylens.llm import (
    decontaminate, language_id, passage_dedup, quality, sentence_pieces, simhash, suffixes, token_files,
    toxicity, url_filter, warc,
)
from citylens.llm.frames import sample_by_hash

WORDS = "the of stone river quiet lantern über café maple under seven glass harbor winter thread".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n).tolist())


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, and null, empty, blank and long texts."""
    base, passage = prose(1, 300), prose(2, 60)
    texts = [base, base, base.replace("stone", "brick", 1), passage + " " + prose(3, 80), prose(4, 90) + "\n" + passage,
             None, "", " \n\t", "one", "ABC abc", prose(5, 20_000), "x" * 3000, "x" * 2999 + "y", "ü" * 200, "ü" * 201,
             "a  b \n c<|endoftext|>▁d", "be " * 300]
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "k", 7) for i, t in rows], "doc_id long, text string, bucket string, fp int")


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def by_id(df, key="doc_id"):
    found = df.collect()
    result = {r[key]: r for r in found}
    assert len(result) == len(found)
    return result


def test_repeated_passages_match_brute_force(docs, rows):
    first = {}
    for i, t in rows:
        data = (t or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], i)
    for blocks in (1 << 30, 20_000):
        got = by_id(passage_dedup.cut_repeated_passages(docs, block_bytes=blocks))
        for i, t in rows:
            data = (t or "").encode()
            marked = np.zeros(len(data), bool)
            for k in range(len(data) - 49):
                marked[k:k + 50] |= first[data[k:k + 50]] < i
            kept = np.frombuffer(data, np.uint8)[~marked].tobytes()
            assert (got[i].n_removed, got[i].kept_sha256) == (marked.sum(), hashlib.sha256(kept).hexdigest())
    texts = by_id(passage_dedup.without_repeated_passages(docs))
    assert texts[3].text == "" and texts[3].fp == 7 and texts[15].text is None


def test_common_passage_is_sorted_in_parts(spark):
    """A passage in every document, each with surroundings of its own: right cuts, no oversized sort."""
    draw, passage = np.random.default_rng(3), prose(11, 20)[:55]
    sides = ["".join(draw.choice(list("abcdefgh"), 80)) for _ in range(600)]
    texts = [side[:40] + passage + side[40:] for side in sides]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first = {}
    for i, t in enumerate(texts):
        for k in range(len(t.encode()) - 49):
            first.setdefault(t.encode()[k:k + 50], i)
    got = by_id(passage_dedup.cut_repeated_passages(df, block_bytes=20_000, sort_strings=2000))
    for i, t in enumerate(texts):
        data, marked = t.encode(), set()
        for k in range(len(data) - 49):
            marked |= set(range(k, k + 50)) if first[data[k:k + 50]] < i else set()
        assert got[i].n_removed == len(marked) >= (55 if i else 0)
    dealt, blocks = passage_dedup._deal(df, 20_000)
    strings = Counter()
    for row in passage_dedup.repeated_pieces(dealt, 50, blocks, 2000).where("kind = 0").collect():
        for value, *_, count in np.frombuffer(row.numbers, "<i8").reshape(-1, 5).tolist():
            strings[value] += count
    assert max(strings.values()) <= 2000


def test_suffix_order():
    text = np.frombuffer(prose(6, 4000).encode() * 2 + bytes(80), np.uint8)
    at = np.random.default_rng(0).permutation(len(text) - 80)[:5000]
    order, new = suffixes.sort_suffixes(text, at, 50)
    strings = [text[i:i + 50].tobytes() for i in at[order]]
    assert strings == sorted(strings)
    assert new.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]


def test_near_duplicate_groups_match_brute_force(docs, rows):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0

    prints = {i: fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = by_id(simhash.near_duplicate_groups(docs))
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in got.items()} == {
        i: (prints[i], group[i]) for i in prints}
    assert simhash.keep_first_of_groups(docs).count() == len(set(group.values()))


def test_one_row_stays_of_each_group(spark):
    """Repeated rows, repeated doc_ids and rows without doc_id leave one row per group, always the same."""
    a, b, c = (prose(seed, 200) for seed in (12, 13, 14))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (None, a, "x"), (2, a, "x"), (None, b, "x"), (None, b, "x"),
            (2, c, "x"), (3, c, "x")]
    kept = [sorted(map(tuple, simhash.keep_first_of_groups(spark.createDataFrame(
        part, "doc_id int, text string, lang string")).collect()), key=str) for part in (rows, rows[::-1])]
    assert kept[0] == kept[1]
    assert sorted((str(i), t) for i, t, _ in kept[0]) == sorted([("1", a), ("None", b), ("2", c)])


def test_spanning_links_join_what_all_pairs_join():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 14, 900).astype(np.uint64))
    found = simhash.spanning_links(values, 1)
    assert sum(len(a) for a, _ in found) <= len(values) - 1
    assert all((np.bitwise_count(a ^ b) <= 1).all() for a, b in found)


def test_quality_counts_and_verdicts(spark, docs, rows):
    good = [(1000 + i, prose(50 + i, 120), 1) for i in range(60)]
    bad = [(2000 + i, " ".join(w + "###" for w in prose(500 + i, 120).split()), 0) for i in range(20)]
    labelled = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    got = by_id(quality.quality_verdicts(docs.select("doc_id", "text").union(labelled.select("doc_id", "text")), labelled))
    assert all(got[i].kept for i, *_ in good) and not any(got[i].kept for i, *_ in bad)
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_token_files_round_trip(spark, docs, rows, tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as f:
        definition = f.read()
    got = by_id(token_files.read_token_files(spark, token_files.write_token_files(docs, definition), with_ids=True))
    plain, start = token_files.WordTokenizer(definition).tokenizer, 0
    for i, t in rows:
        ids = plain.encode(t or "", add_special_tokens=False).ids + [0]
        assert (got[i].start, got[i].ids, got[i].ids_crc32) == (start, ids, crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    ids = np.random.default_rng(2).zipf(1.2, 5000).clip(max=1 << 20)
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_pieces_equal_the_library(docs, rows, tokenizer_dir):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    got, encoder = by_id(sentence_pieces.encode_documents(docs, model)), sentence_pieces.PieceEncoder(model)
    for i, t in rows:
        ids = encoder.library.encode(t or "", add_eos=True)
        assert got[i].ids == ids
        assert got[i].decoded_sha256 == hashlib.sha256(encoder.library.decode(ids).encode()).hexdigest()
    words = ["▁threadharbor", "▁a", "▁", "▁in.\nthe", "▁naïve", "▁漢字かな", "▁x\x00y"]
    assert encoder.short_words(words) == [encoder.word(word) for word in words]


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/", "x" * 999), (2, None, "x" * 999), (3, "http://b.example/\r\nX: y", "é" * 600),
             (4, "u", "é" * 600), (5, "u", None), (6, "u", ""), (7, "u", "z" * 700_001), (8, "u", "é" * 600)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = by_id(warc.archive_round_trip(df), "page_id")
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i].refers_to == (8 if i in (3, 4) else None)
    chunks = warc.read_archives(spark, warc.write_archives(warc.payload_chunks(warc.record_plan(df))))
    parts = sorted((r.chunk_no, bytes(r.data)) for r in chunks.where("page_id = 7").collect())
    assert len(parts) == 3 and b"".join(p for _, p in parts) == b"z" * 700_001


def test_every_payload_of_a_repeated_page_is_stored(spark):
    """Of two payloads of page 1 only the one that page 2 has too may refer to it."""
    pages = [(1, "u", "a" * 2000), (1, "u", "b" * 2000), (2, "u", "a" * 2000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    digest = {c: hashlib.sha1(c.encode() * 2000).hexdigest() for c in "ab"}
    got = {(r.page_id, r.payload_digest, r.refers_to) for r in warc.archive_round_trip(df).collect()}
    assert got == {(1, digest["a"], 2), (1, digest["b"], None), (2, digest["a"], None)}


def test_url_rules_and_model(spark):
    rules = {"org/": "allow", "a.org/x/": "block"}
    urls = ["http://B.A.org/x/1?q", "https://a.org/y", "http://xorg/", None, "no scheme", "s://h?p://a.org/x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"h{i}.com", "/shop/" if i % 2 else "/news/", bool(i % 2)) for i in range(80)],
                                     "host string, path string, blocked boolean")
    model = url_filter.fit_url_model(labelled)
    got = by_id(url_filter.url_verdicts(pages, rules, model), "page_id")
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(6)] == [
        ("b.a.org", "/x/1", "a.org/x/"), ("a.org", "/y", "org/"), ("xorg", "/", None), ("", "", None), ("", "", None),
        ("h", "", None)]
    assert got[0].verdict == "block" and model.blocks("new.com", "/shop/") > 0 > model.blocks("new.com", "/news/")


def test_benchmark_items_are_found(spark, docs):
    item, short = prose(7, 40), "quartz zebra"
    texts = [(1, f"{prose(8, 50)} {item.upper()}! {prose(9, 50)}"), (2, item.replace("river", "creek", 1) + " end"),
             (3, prose(10, 400)), (4, "Quartz, zebra."), (5, None), (6, item)]
    bench = spark.createDataFrame([(10, item), (11, short), (12, None), (13, "")], "item_id long, text string")
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.contaminated_windows(df, bench).collect()}
    assert got[1, 10] == got[6, 10] == got[4, 11] == 1.0 and not {3, 5} & {d for d, _ in got}
    assert {r.doc_id for r in decontaminate.drop_contaminated(df, bench).collect()} >= {3, 5}
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_toxic_sentences_are_located(spark):
    texts = [(i, f"{prose(20 + i, 30)}. {'you grumblefitz ' if i % 4 == 0 else ''}{prose(90 + i, 9)}.") for i in range(240)]
    df = spark.createDataFrame(texts + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    got = by_id(toxicity.toxicity_scores(df, toxicity.fit_sentence_model(df, labels)))
    assert all(got[i].predicted == (i % 4 == 0) for i in range(160, 240)) and not got[900].predicted
    place = got[200].offending[0]
    assert "grumblefitz" in texts[200][1].encode()[place.start:place.end].decode()


def test_training_and_scoring_use_one_formula():
    rng = np.random.default_rng(3)
    telling = rng.random(toxicity.SLOTS) < 0.5
    model = toxicity.SentenceModel(np.append(rng.normal(size=toxicity.SLOTS) * telling, -2.0), telling)
    # Made up: four words that share their beginnings count these once a sentence.
    text = "Flower flowers flowering flowered. One! \n\n.. two one one? " + "x" * 100
    clean, count = 1.0, 0
    for sentence in re.split(r"[.!?\n]", text.lower()):
        features = {f for w in sentence.split() for f in [w, *(w[:n] + "-" for n in (4, 5, 6) if len(w) >= n)]}
        slots = {crc32(f.encode()) % toxicity.SLOTS for f in features}
        if any(telling[s] for s in slots):
            clean, count = clean / (1 + np.exp(sum(model.weights[s] for s in slots) - 2)), count + 1
    score, odds, places = model.judge(text.encode(), toxicity.WordSlots(telling))
    assert score == pytest.approx(1 - clean) and len(odds) == len(places) == count > 1
    every = np.ones(toxicity.SLOTS, bool)
    batch = next(toxicity._slot_batches([pa.record_batch({"toxic": [0], "text": [text]})]))
    found, sizes = (np.array(batch.column(c)[0].as_py()) for c in ("slots", "sizes"))
    assert sizes.sum() == len(found) and len(toxicity.sentence_slots(text.encode(), toxicity.WordSlots(every))[2]) == len(sizes)

    def loss(weights):
        return np.logaddexp(0, toxicity.sentence_odds(weights, found, sizes)).sum()

    slope = toxicity.noisy_or_slope(model.weights, found, sizes, np.zeros(len(sizes), int), np.array([False]))
    for slot in (found[0], found[-1], -1):
        step = np.zeros(len(slope))
        step[slot] = 1e-6
        assert slope[slot] == pytest.approx((loss(model.weights + step) - loss(model.weights - step)) / 2e-6, rel=1e-4)


def test_sample_is_that_of_a_full_sort(spark):
    df = spark.range(0, 30_000, 1, 40).select(F.expr("if(id % 3 = 0, 7, id)").alias("k"), F.lit("x").alias("range"))
    plain = df.orderBy(F.xxhash64("k"), "k").limit(500)
    for source, n in ((df, 500), (df.limit(20), 20), (df.limit(0), 0)):
        got = sample_by_hash(source, ["k"], 500, "sample")
        assert got.count() == n
        if source is df:
            assert sorted(r.k for r in got.collect()) == sorted(r.k for r in plain.collect())


def test_tags_left_open_take_linear_time():
    size = 4 << 20
    start = time.monotonic()
    for part in ("<x ", "<!--", "<script ", "<html ", "<html lang= ", "</style ", "<", "<script></script  "):
        page = part * (size // len(part))
        language_id.visible_text(page)
        language_id.declared_language(page)
    assert time.monotonic() - start < 60
    assert language_id.visible_text("a < b<!-- c --> &eacute;<STYLE>d</style ><p\n>e</p>&#" + "9" * 5000 + ";").split() == \
        ["a", "<", "b", "é", "e", "\ufffd"]
    assert language_id.declared_language("<html><HTML class='x' Lang = 'DE-at'>") == "de"
    assert language_id.declared_language("<p lang='de'>") is None


def test_languages_fuse_evidence(spark):
    words = {"aa": "lorna vesti kuma".split(), "bb": "wix yotz quend".split()}
    docs = spark.createDataFrame([(i, k, " ".join(np.random.default_rng(i).choice(words[k], 40)))
                                  for i in range(40) for k in [("aa", "bb")[i % 2]]], "doc_id long, lang string, text string")
    page = "<html lang='{}'><script>wix yotz quend</script><p>{}</p></html>".format
    pages = [(i, f"http://h{i % 2}.example/", page("bb" if i % 2 else "aa", "wix yotz" if i % 2 else "lorna vesti"))
             for i in range(40)] + [(90, "http://h1.example/", None), (91, None, page("aa", "")), (92, "x", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = by_id(language_id.page_languages(df, language_id.fit_text_model(docs)), "page_id")
    assert all(got[i].language == ("bb" if i % 2 else "aa") for i in range(40))
    assert got[90].language == "bb" and got[91].language == "aa" and len(got) == len(pages)


def test_empty_tables_and_missing_ids(spark, docs, tokenizer_dir):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    nameless = spark.createDataFrame([(None, prose(1, 60)), (None, None), (5, prose(1, 60)), (5, prose(1, 60))],
                                     "doc_id long, text string")
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as f:
        definition = f.read()
    for df, n in ((none, 0), (nameless, 4)):
        assert passage_dedup.cut_repeated_passages(df).count() == n
        assert simhash.near_duplicate_groups(df).count() == n
        assert quality.quality_verdicts(df, labels).count() == n
        assert toxicity.toxicity_scores(df, toxicity.fit_sentence_model(df, labels)).count() == n
        assert token_files.read_token_files(spark, token_files.write_token_files(df, definition)).count() == n
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_round_trip(pages).count() == 0
    assert url_filter.url_verdicts(pages, {}, url_filter.fit_url_model(url_filter.rule_labels(pages, {}))).count() == 0
