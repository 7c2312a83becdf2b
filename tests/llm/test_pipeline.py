"""The whole corpus pipeline on a small folder of tables.  All texts here are made up for the tests."""

import numpy as np

import corpus_pipeline

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "sol", "ver", "dim") for c in ("", "s", "ta", "ren")]


def prose(seed: int, n: int) -> str:
    words = np.random.default_rng(seed).choice(WORDS, n).tolist()
    return "\n".join(" ".join(words[i:i + 12]) + "." for i in range(0, n, 12))


def store(spark, folder, name, rows, schema):
    df = spark.createDataFrame(rows, schema)
    df.write.parquet(f"{folder}/{name}.parquet")
    return df


def test_every_stage_takes_effect(spark, tmp_folder):
    item, passage = prose(900, 40), prose(901, 80)
    texts = {i: prose(i, 200) for i in range(1, 60)}
    texts[100] = texts[1]                                              # a copy
    texts[101] = texts[2] + "\n" + " ".join(texts[2].split()[:3])      # nearly a copy
    texts[102], texts[103] = (prose(i, 150) + "\n" + passage for i in (102, 103))
    texts[104] = prose(104, 100) + "\n" + item + "\n" + prose(105, 100)
    texts[105], texts[106], texts[107] = "too short", "again and " * 200, None
    docs = store(spark, tmp_folder, "documents",
                 [(i, t, "aa", "made-up", len(t or "")) for i, t in texts.items()],
                 "doc_id long, text string, lang string, source string, n_chars long")
    store(spark, tmp_folder, "labels", [(i, 1, 0) for i in range(1, 30)], "doc_id long, quality int, toxic int")
    store(spark, tmp_folder, "benchmark", [(1, item)], "item_id long, text string")
    left, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, tmp_folder).cache()
        assert left.columns == docs.columns
        kept[name] = {r.doc_id: r for r in left.collect()}
    clean = set(range(1, 60)) | {102, 103}
    assert set(kept["quality rules"]) == clean | {100, 101, 104}
    assert set(kept["near-duplicates"]) - {101} == clean | {104}
    cut = kept["repeated passages"]
    assert passage in cut[102].text and passage[10:-10] not in cut[103].text
    assert cut[103].n_chars == len(cut[103].text)
    assert set(kept["benchmark decontamination"]) - {101} == clean
    done = corpus_pipeline.run(spark, tmp_folder)
    assert {r.doc_id for r in done.collect()} == set(kept["benchmark decontamination"])


def test_empty_documents(spark, tmp_folder):
    store(spark, tmp_folder, "documents", [], "doc_id long, text string, lang string, source string, n_chars long")
    store(spark, tmp_folder, "labels", [], "doc_id long, quality int, toxic int")
    store(spark, tmp_folder, "benchmark", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, tmp_folder).count() == 0
