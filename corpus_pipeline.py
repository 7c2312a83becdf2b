"""From raw documents to token ids: each stage works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm import decontaminate, passage_dedup, quality, sentence_pieces, simhash
from citylens.llm.frames import saved
from citylens.sources.tables import load_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the isolation forest reject."""
    return quality.keep_good(docs, load_table(spark, data_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each SimHash group."""
    return simhash.keep_first_of_groups(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; ``n_chars`` follows the text."""
    return passage_dedup.without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with the digests that verify them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return sentence_pieces.encode_documents(docs, model, keep=("lang", "source"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read by the next stage."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
