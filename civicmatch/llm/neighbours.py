"""Approximate nearest neighbours by a forest of random-projection trees.

All nodes of one level of a tree share a random direction and split at a median
of their own, taken from a bounded sample, while every vector is filed in a leaf
of every tree. A query walks all trees through one priority queue, nearest
splitting planes first, and the vectors in the leaves it reaches are ranked by
their exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmatch.session import stage
from civicmatch.sources.tables import read_table


@dataclass(frozen=True)
class Forest:
    """Directions by tree and level, and split values by tree and node; the children of node n are 2n + 1 and 2n + 2."""

    directions: np.ndarray
    splits: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, levels: int, seed: int = 0) -> Forest:
        directions = np.random.default_rng(seed).normal(size=(trees, levels, sample.shape[1]))
        splits = np.zeros((trees, (1 << levels) - 1))
        for t in range(trees):
            heights, nodes = sample @ directions[t].T, np.zeros(len(sample), "i8")
            for level in range(levels):
                height = heights[:, level]
                middles = pd.Series(height).groupby(nodes).median()
                splits[t, middles.index] = middles
                nodes = 2 * nodes + 1 + (height > splits[t, nodes])
        return cls(directions, splits)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        trees, levels, _ = self.directions.shape
        found = np.zeros((len(vectors), trees), "i8")
        for t in range(trees):
            heights = vectors @ self.directions[t].T
            for level in range(levels):
                found[:, t] = 2 * found[:, t] + 1 + (heights[:, level] > self.splits[t, found[:, t]])
        return found + np.arange(trees) * (2 << levels)

    def search(self, vector: np.ndarray, leaves: int) -> list[int]:
        """The first `leaves` leaves of all trees in the order of how near the planes are that part them from the vector."""
        trees, levels, _ = self.directions.shape
        heights = self.directions @ vector
        agenda, found = [(0.0, t, 0, 0) for t in range(trees)], []
        while agenda and len(found) < leaves:
            far, t, level, node = heappop(agenda)
            while level < levels:
                margin = heights[t, level] - self.splits[t, node]
                heappush(agenda, (max(far, abs(margin)), t, level + 1, 2 * node + 1 + int(margin <= 0)))
                node, level = 2 * node + 1 + int(margin > 0), level + 1
            found.append(node + t * (2 << levels))
        return found


def usable(vectors: DataFrame) -> DataFrame:
    """(id, vector) rows whose vectors are filled, finite and not zero."""
    good = "vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)"
    return vectors.where("id IS NOT NULL").where(good)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 16, leaf_rows: int = 128, max_levels: int = 8,
            visits: int = 160, sample_rows: int = 20_000) -> DataFrame:
    """The k nearest rows of `vectors` by cosine for each row of `queries`, without the row itself: query_id, rank, vec_id, score.

    Both have the columns id and vector; vectors that are NULL, zero or not
    finite take no part, and all have one length. Ties go to the smaller id. Rows that repeat
    a vector are filed once, with as many ids as an answer can need, so that a
    common vector fills no leaf. The trees are grown from at most `sample_rows`
    vectors and have at most `max_levels` levels: on larger tables leaves grow
    instead, so that `visits` leaves hold the same share of the rows, and recall
    does not fall, at any size.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("vector").orderBy("id")
    rows = usable(vectors).distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    filed = stage(rows.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "neighbours", "vectors")
    asked = stage(usable(queries).distinct(), "neighbours", "queries")
    count = filed.count()
    sample = filed.orderBy(F.xxhash64("vector")).limit(sample_rows).select("vector").toPandas().vector
    if not count:
        return asked.selectExpr("id AS query_id", "0 AS rank", "id AS vec_id", "0D AS score").limit(0)
    unit = lambda found: (m := np.stack(found.to_numpy()).astype("f8")) / np.linalg.norm(m, axis=1, keepdims=True)
    levels = min(max_levels, int(np.log2(max(1, count / leaf_rows))))
    forest = spark.sparkContext.broadcast(Forest.grow(unit(sample), trees, levels))
    buckets = max(1, count * trees // 20_000)

    @F.pandas_udf("array<long>")
    def leaves(found: pd.Series) -> pd.Series:
        return pd.Series(list(forest.value.leaves(unit(found))))

    @F.pandas_udf("array<long>")
    def reached(found: pd.Series) -> pd.Series:
        return pd.Series([forest.value.search(v, visits) for v in unit(found)])

    def rank(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            known = {leaf: (np.stack(part.vector.to_numpy()).astype("f8"), part.ids.to_numpy()) for leaf, part in right.groupby("leaf")}
            norms = {leaf: np.sqrt((m * m).sum(1)) for leaf, (m, _) in known.items()}
            for leaf, query in zip(left.leaf, left.vector):
                if leaf in known:
                    q, (m, ids) = query.astype("f8"), known[leaf]
                    scores = (m * q).sum(1) / (norms[leaf] * np.sqrt((q * q).sum()))
                    least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -2
                    out += [(query, scores[i], ids[i]) for i in np.flatnonzero(scores >= least)]
        return pd.DataFrame(out, columns=["query", "score", "ids"])

    bucket = F.pmod(F.xxhash64("leaf"), F.lit(buckets)).alias("bucket")
    index = filed.select("ids", "vector", F.explode(leaves("vector")).alias("leaf")).select("*", bucket)
    walks = asked.select("vector").distinct().select("vector", F.explode(reached("vector")).alias("leaf")).select("*", bucket)
    kind = asked.schema["vector"].dataType.simpleString()
    found = walks.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(
        rank, f"query {kind}, score double, ids array<long>").distinct()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    short = found.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k + 1)
    return asked.join(short, asked.vector == short.query).where("id <> vec_id").select(
        F.col("id").alias("query_id"), F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")).alias("rank"),
        "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth one, against all rows."""
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("id % 50 = 0"))
