"""Document fingerprints: a threshold-scaled sketch of every text.

A sketch holds all shingle hashes below a fixed share of the hash range.  Its size follows the
text's, so the sketch of a union is the union of sketches, and how much of a short text lies in a
very long one is the share of its hashes that the other sketch holds.  Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.llm.frames import saved
from citylens.operators.ranking import with_global_position

#: Words of a shingle; the last ones of a text are shorter, so that every word begins one.
SHINGLE = 5
#: Kept are hashes of the unsigned 64-bit range below this: a quarter of them.
THRESHOLD = 1 << 62
#: Stands for a missing doc_id, which so comes last in descending order.
NO_ID = -(1 << 63)


def with_sketch(df: DataFrame, text: str = "text", name: str = "sketch") -> DataFrame:
    """``df`` with the ascending, distinct kept hashes of the column ``text`` as ``name``.

    Case does not matter, words are runs of other than space and \\t-\\r, and a null or blank
    text has no hashes.  The word hashes are a column of their own, so they are computed once.
    """
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    shingles = F.transform(F.col("_words"), lambda word, i: F.xxhash64(
        word, *[F.get("_words", i + k) for k in range(1, SHINGLE)]))
    kept = F.filter(shingles, lambda h: (h >= 0) & (h < THRESHOLD))
    return hashed.withColumn(name, F.coalesce(F.array_sort(F.array_distinct(kept)), F.array().cast("array<long>"))
                             ).drop("_words")


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the shorter text's shingles that the other has: 1 for equal sketches,
    0 if only one is empty."""
    common = F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))
    return F.when(a == b, F.lit(1.0)).when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0)).otherwise(common)


def _next_documents(docs: DataFrame) -> tuple[DataFrame, bool]:
    """``(id, digest, after_id, after_digest, n_taken)``: each document's next one by descending
    doc_id, the first following the last; and whether any document is there twice."""
    spark = docs.sparkSession
    counted = saved(spark, docs.groupBy("id", "digest").agg(
        F.max(F.length("text")).alias("n_chars"), F.count("*").alias("copies")), "document_sizes")
    placed = saved(spark, with_global_position(
        counted.drop("copies"), [F.col("id").desc(), F.col("digest")]), "document_places")
    last = placed.count()
    after = placed.select((F.when(F.col("pos") == 1, last).otherwise(F.col("pos") - 1)).alias("pos"),
                          F.col("id").alias("after_id"), F.col("digest").alias("after_digest"))
    return (placed.join(after, "pos").select("id", "digest", "after_id", "after_digest",
                                             F.floor(F.col("n_chars") / 2).cast("int").alias("n_taken")),
            not counted.where("copies > 1").isEmpty())


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text of ``docs(doc_id, text)`` and of its edited text, and how alike
    these and the next document's are.

    The edited text has the last half of the code points replaced by as many from the start of the
    next document by descending doc_id (the first one follows the last).  A text crosses the network
    once, and what another takes of it once more.  Null texts are empty; rows without doc_id come last;
    equal rows count as one place in the order, and each gets its result.  Other columns are ignored.
    """
    plain = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    whole = plain.withColumn("digest", F.xxhash64("text"))
    links, repeated = _next_documents(whole)
    given = whole.join(links.select(F.col("after_id").alias("id"), F.col("after_digest").alias("digest"),
                                    F.col("id").alias("to_id"), F.col("digest").alias("to_digest"), "n_taken"),
                       ["id", "digest"])
    given = with_sketch(given).select(F.col("to_id").alias("id"), F.col("to_digest").alias("digest"), "n_taken",
                         F.col("text").substr(F.lit(1), F.col("n_taken")).alias("taken"),
                         F.col("sketch").alias("next_sketch"))
    if repeated:
        given = given.dropDuplicates(["id", "digest"])
    both = with_sketch(whole.join(given, ["id", "digest"])).withColumn("n_chars", F.length("text").cast("long"))
    kept = F.col("text").substr(F.lit(1), (F.col("n_chars") - F.col("n_taken")).cast("int"))
    both = with_sketch(both.withColumn("edited", F.concat(kept, "taken")), "edited", "edited_sketch")
    return both.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("sketch")).alias("fingerprint"),
        fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
