"""Complete jobs over a data folder that holds ``documents``, ``pages``, ``labels`` and ``benchmark``.

Every function takes the session and the folder and returns a table with one row per input
row, or per finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm import (
    collocations, decontaminate, language_id, passage_dedup, quality, sentence_pieces, simhash, sketches, spelling,
    token_files, toxicity, url_filter, warc,
)
from citylens.sources.tables import load_table

#: Which addresses to take or leave; the longest fitting ``host/path`` decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def _tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, from its text, markup and address."""
    model = language_id.fit_text_model(load_table(spark, data_dir, "documents"))
    return language_id.page_languages(load_table(spark, data_dir, "pages"), model)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, store equal payloads once, and list what was stored."""
    return warc.archive_round_trip(load_table(spark, data_dir, "pages"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has too."""
    return passage_dedup.cut_repeated_passages(load_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept."""
    return quality.quality_verdicts(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and describe each document from them."""
    with open(_tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as file:
        files = token_files.write_token_files(load_table(spark, data_dir, "documents"), file.read())
    return token_files.read_token_files(spark, files)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    with open(_tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as file:
        model = file.read()
    return sentence_pieces.encode_documents(load_table(spark, data_dir, "documents"), model, with_ids=False)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take or leave every page by its address.

    The addresses that the rules decide are the labelled table from which the model learns
    to judge the rest.
    """
    pages = load_table(spark, data_dir, "pages")
    model = url_filter.fit_url_model(url_filter.rule_labels(pages, URL_RULES))
    return url_filter.url_verdicts(pages, URL_RULES, model)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(load_table(spark, data_dir, "documents"), shingle=4, distance=4)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents contain benchmark items."""
    return decontaminate.contaminated_windows(load_table(spark, data_dir, "documents"),
                                              load_table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    kept_back = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.fit_sentence_model(docs, labels.where(~kept_back))
    scores = toxicity.toxicity_scores(docs, model, threshold=0.3)
    return scores.select("doc_id", kept_back.alias("held_out"), "score", "predicted", "offending")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return collocations.collocations(load_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return sketches.edited_likeness(load_table(spark, data_dir, "documents"))


def word_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer word of the documents with its usual spelling."""
    return spelling.spelling_variants(load_table(spark, data_dir, "documents"))
