"""Nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from civicmatch.llm import neighbours


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    found = rng.normal(size=(3000, 16)).astype("f4")
    found[500:1500] = found[500]  # a common vector
    rows = [(i, v.tolist()) for i, v in enumerate(found)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [None] * 16), (9004, [float("nan")] * 16), (9005, [float("inf")] * 16), (None, rows[3][1]), rows[0]]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    got = neighbours.nearest(table, table.where("id % 50 = 0")).orderBy("query_id", "rank").toPandas()
    unit = found.astype("f8") / np.linalg.norm(found.astype("f8"), axis=1, keepdims=True)
    hits = 0
    for query, part in got.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        assert part["rank"].tolist() == [1, 2, 3, 4, 5] and part.score.is_monotonic_decreasing
        assert np.allclose(part.score, scores[part.vec_id])
        hits += len(set(part.vec_id) & set(np.lexsort((np.arange(3000), -scores.round(12)))[:5].tolist()))
    assert got.query_id.nunique() == 60 and hits >= 0.9 * 300
    assert got[got.query_id == 550].vec_id.tolist() == [500, 501, 502, 503, 504]


def test_recall_holds_when_rows_far_outnumber_a_leaf(spark):
    found = np.random.default_rng(3).normal(size=(4000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(found)], "id long, vector array<double>")
    got = neighbours.nearest(table, table.where("id % 50 = 0"), leaf_rows=1).toPandas()
    unit = found / np.linalg.norm(found, axis=1, keepdims=True)
    best = {q: set(np.argsort(-(unit @ unit[q]))[1:6].tolist()) for q in range(0, 4000, 50)}
    assert sum(v in best[q] for q, v in zip(got.query_id, got.vec_id)) >= 0.9 * 400


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "id long, vector array<float>")
    assert [tuple(r)[:3] for r in neighbours.nearest(table, table.where("id = 0")).collect()] == [(0, 1, 1)]
    assert neighbours.nearest(table.limit(0), table).count() == neighbours.nearest(table, table.where(F.lit(False))).count() == 0
