"""Cleans a corpus for training: a fixed chain of stages over the table of documents.

Each stage takes the documents that the stage before it kept, and is written and
read again before the next, so that a lost executor never repeats more than one
stage. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.llm import decontamination, pii, sentencepiece, simhash, toxicity
from civicmatch.session import stage
from civicmatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by a model of the labelled documents at hand."""
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    score = toxicity.scores(spark, F.col("text"), toxicity.fit(docs, labels))
    return docs.where(score < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: 3-word shingles, fingerprints linked at up to two bits."""
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the kind of data in place of personal data."""
    return pii.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of each document, for training."""
    return sentencepiece.tokenised(docs, sentencepiece.load_codec())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), "corpus", name.replace(" ", "-"))
    return docs
