"""Toxicity scores on made-up texts, and held-out accuracy on the tables."""

import zlib

import numpy as np

from civicmatch.llm import toxicity


def test_features_of_words_pairs_and_skips():
    found = set(toxicity.features("You are so mean").tolist())
    assert set(toxicity.features("ARE so").tolist()) <= found
    assert len(found) == 4 + 3 + 2 and len(toxicity.features(None)) == len(toxicity.features(" .!")) == 0


def test_training_keeps_only_telling_features():
    rng = np.random.default_rng(3)
    rows = [np.unique(np.r_[rng.integers(100, 5000, 40), [7] * bad]).astype("i4") for bad in (i % 5 == 0 for i in range(1000))]
    model = toxicity.train(rows, np.arange(1000) % 5 == 0)
    assert 7 in model.index and len(model.index) < 200
    assert model.dense()[7] == max(model.weight) > 1


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (None, "x " * 50_000, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    score = toxicity.scores(spark, docs.text, model)
    assert [r[0] for r in docs.select(score).collect()] == [0.5, 0.5, 0.5]
    assert docs.limit(0).select(score).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = toxicity.toxicity_scores(spark, folder).toPandas()
    assert rows.held_out.tolist() == [zlib.crc32(str(i).encode()) % 4 == 2 for i in rows.doc_id]
    assert rows.predicted.tolist() == (rows.score >= 0.3).astype(int).tolist()
    known = spark.read.parquet(f"{folder}/labels.parquet").toPandas().merge(rows[rows.held_out], on="doc_id")
    toxic, found = known.toxic == 1, known.predicted == 1
    assert (toxic & found).sum() > 0.75 * toxic.sum()
    assert (toxic & found).sum() > 0.9 * found.sum()
