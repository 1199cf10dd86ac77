"""Toxicity scores by logistic regression, trained with FTRL-proximal.

Features are hashed word n-grams and skip-grams, each counted once per text.
FTRL-proximal gives every coordinate a learning rate of its own and, by its L1
term, sets the weights of uninformative features to exactly zero, so the model
is a small sparse vector that every task can hold.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.llm.hashing import mix, run_hashes
from civicmatch.sources.tables import read_table

FEATURE_BITS = 20
THRESHOLD = 0.3
_WORD = re.compile(r"\w+")


def features(text: str | None) -> np.ndarray:
    """Hashed features of a whole text: words, pairs of neighbours, and pairs with one word skipped."""
    single = run_hashes(_WORD.findall((text or "").lower()))
    pairs = [mix(single[:-gap] * np.uint64(2 * gap + 1) + single[gap:]) for gap in (1, 2) if len(single) > gap]
    return (np.concatenate([single, *pairs]) >> np.uint64(64 - FEATURE_BITS)).astype("i4")


@dataclass(frozen=True)
class Model:
    """Non-zero weights of the features and the intercept."""

    index: np.ndarray
    weight: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        weights = np.zeros(1 << FEATURE_BITS, "f4")
        weights[self.index] = self.weight
        return weights


def train(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 2, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 0.07, l2: float = 0.1) -> Model:
    """FTRL-proximal over rows of distinct feature numbers, one row at a time in the given order.

    `l1` is per square root of the number of rows, as is the noise in a sum of slopes.
    """
    z, n = np.zeros((2, (1 << FEATURE_BITS) + 1))
    l1 *= len(rows) ** 0.5

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at >> FEATURE_BITS, 0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    bias = 1 << FEATURE_BITS
    for _ in range(epochs):
        for row, label in zip(rows, labels):
            at = np.append(row, bias)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            more = n[at] + slope * slope
            z[at] += slope - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
    w = weights(np.arange(bias + 1))
    index = np.flatnonzero(w[:bias])
    return Model(index.astype("i4"), w[index].astype("f4"), float(w[bias]))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 15_000) -> Model:
    """Train on (doc_id, text) rows with a label in (doc_id, toxic), at most `max_rows` ids in the order of their hashes.

    The bound lets one task hold the rows; scoring covers every document. Labels
    that are NULL don't count; a document labelled both ways counts as toxic.
    Without any labels the model scores every text 0.5.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @F.pandas_udf("array<int>")
    def distinct(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(features(t)) for t in texts])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        order = rows.assign(at=mix(rows.doc_id.to_numpy("i8").view("u8"))).sort_values(["at", "doc_id"], kind="stable")
        model = train(list(order.found), order.toxic.to_numpy("f8"))
        return pd.DataFrame({"index": [model.index], "weight": [model.weight], "intercept": [model.intercept]})

    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "toxic", distinct("text").alias("found"), F.lit(0).alias("all"))
    row = found.groupBy("all").applyInPandas(learn, "index array<int>, weight array<float>, intercept double").first()
    index, weight, intercept = row or ([], [], 0.0)
    return Model(np.array(index, "i4"), np.array(weight, "f4"), intercept)


def scores(spark: SparkSession, text: Column, model: Model) -> Column:
    """Probability that a text is toxic, from all of its words; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        weights, intercept = shared.value.dense(), shared.value.intercept
        sums = np.zeros(len(texts))
        for i, text in enumerate(texts):
            at = features(text)
            sums[i] = weights[np.unique(at[weights[at] != 0])].sum(dtype="f8")
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + intercept, -35, 35))))

    return of(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, prediction and hold-out flag for every document; repeated rows stay."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    score = scores(spark, F.col("text"), fit(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
