"""Turns raw documents into training sequences.

The stages drop documents of bad quality, near copies of other documents and
copies of benchmark text, replace secrets, and pack what is left into sequences
of 2048 tokens.  Each stage takes the documents that the one before has kept and
returns them with the same columns; the last returns the pieces of documents in
each sequence, with their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import clean_documents
from quarry.llm.near_duplicates import distinct_documents
from quarry.llm.packing import pack
from quarry.llm.quality import accepted_documents, learn_quality, learning_labels
from quarry.llm.secrets import Words, redact_secrets
from quarry.llm.tables import stored
from quarry.sources.tables import read_table


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, accepts."""
    return accepted_documents(docs, learn_quality(docs, learning_labels(read_table(spark, tables_dir, "labels"))))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    return distinct_documents(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark text."""
    return clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def replace_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts and the lengths brought up to date."""
    words = Words.of_vocabulary(tokenizer_path())
    return redact_secrets(docs, words=words).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token windows of all documents, placed in training sequences."""
    return pack(docs, tokenizer_path(), keep_ids=True, remembered_words=150_000)


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("secrets", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each writes its result for the next to read."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
