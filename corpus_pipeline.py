"""Prepare a document table for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents for the next one, which
are written to shared storage and read again in between. ``sf_dir`` is the folder of the
input tables; the first stage reads its labels there. A missing text counts as an empty one,
rows that repeat an id are kept or dropped by their own texts, and empty tables stay empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm.exact_dedup import drop_exact_duplicates
from seatledger.llm.packing import pack
from seatledger.llm.simhash_dedup import drop_near_duplicates
from seatledger.llm.substring_dedup import remove_repeats
from seatledger.llm.tables import read_input, stored
from seatledger.llm.toxicity import drop_toxic, train


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labels finds toxic."""
    return drop_toxic(docs, train(docs, read_input(spark, sf_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with nearly equal fingerprints."""
    return drop_near_duplicates(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that still occur more than once.

    Documents without any text left are dropped.
    """
    return remove_repeats(docs).where("text <> ''").withColumn(
        "n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                chars_at_once=2_000_000)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
