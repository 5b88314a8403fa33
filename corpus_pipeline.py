"""Cleaning a text corpus for training, stage by stage.

Each stage takes (spark, docs, root): the documents its predecessor kept and
the folder of the tables they come from.  It returns what it keeps, which is
written and read back before the next one runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lamina.llm import decontamination, jaccard, pieces, quality, secrets
from lamina.llm.texts import table
from lamina.session import new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality network does not reject."""
    return quality.keep_good(docs, table(spark, root, "documents"), table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose 5-word shingles are at least 80 percent alike."""
    return jaccard.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.drop_leaks(docs, table(spark, root, "benchmark"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with live-looking credentials masked."""
    return secrets.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sampled segmentations of every document, ready for training."""
    return pieces.sample_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_live_secrets),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's ``documents``; the last one's result."""
    folder = new_run_dir(spark, "corpus")
    docs = table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
