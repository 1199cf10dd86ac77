"""Many linear models of all classes over one feature matrix, fitted in common passes.

Every step sends the current coefficients of all models and classes to the
rows, computes all gradients of a partition as dense products in numpy, and adds
them up over the partitions. So the rows are neither copied per class
nor read once per model, and what moves is the size of the coefficients, not of
the data. Steps are accelerated proximal gradient steps, which also serve an L1
penalty: it sets weights of useless features to exactly zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _one_vs_rest(slope: Callable) -> Callable:
    """Slopes at the scores of all classes from the slope of a loss at a margin."""
    return lambda scores, sign: sign * slope(sign * scores)


def _softmax(scores: np.ndarray, sign: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True) - (sign > 0)


# Slope of each loss at the scores of all classes, and the largest change of that slope. The sign of a row's own class is 1,
# that of the others -1.
_WIDTH = 0.1  # the hinge is rounded over this part of its corner
LOSSES = {
    "hinge": (_one_vs_rest(lambda m: -np.clip((1 - m) / _WIDTH, 0, 1)), 1 / _WIDTH),
    "squared hinge": (_one_vs_rest(lambda m: -2 * np.maximum(0, 1 - m)), 2.0),
    "log": (_one_vs_rest(lambda m: -1 / (1 + np.exp(np.clip(m, -50, 50)))), 0.25),
    "softmax": (_softmax, 0.5),
}
_BLOCK = 64  # rows; larger blocks use many more features, nearly all of them zero in most rows


@dataclass(frozen=True)
class Linear:
    """One model of all classes: mean loss plus l2 / 2 times the squared and l1 times the absolute weights.

    The intercept counts as a weight for l2. A balanced model weights each row by the column `weight`. If `standardised`,
    l2 applies to the weights of features scaled to unit variance, and not to the intercept.
    """
    loss: str = "squared hinge"
    l2: float = 1e-4
    l1: float = 0.0
    balanced: bool = False
    standardised: bool = False


def _sparse(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of all stored entries of a column of feature vectors, sparse or dense."""
    values = vectors.field("values")
    sizes = values.value_lengths().to_numpy(zero_copy_only=False).astype("i8")
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    column[np.repeat(vectors.field("type").to_numpy() == 0, sizes)] = vectors.field("indices").flatten().to_numpy()
    return row, column, values.flatten().to_numpy()


def _blocks(vectors: pa.StructArray, width: int, change: Callable = np.asarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, the features that they use, and these features' values as a dense matrix; the last feature is a constant 1."""
    for start in range(0, len(vectors), _BLOCK):
        part = pa.concat_arrays([vectors[start:start + _BLOCK]])
        row, column, value = _sparse(part)
        used, place = np.unique(column, return_inverse=True)
        block = np.zeros((len(part), len(used) + 1), "f4")
        block[row, place], block[:, -1] = change(value), 1
        yield slice(start, start + len(part)), np.r_[used, width - 1], block


def _added(parts: DataFrame, tasks: int) -> np.ndarray:
    """The sum of one array of floats per task. Tasks hand on large arrays in numbered pieces, which are added up piece
    by piece before the driver gets them: it holds one array, however many tasks there are."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(part.as_buffer(), "f4")
        for piece, total in sums.items():
            yield _piece(piece, total)

    if tasks > 0:
        parts = parts.repartition(tasks, "piece").mapInArrow(add, _PIECES)
    found = parts.toArrow()
    sums: dict[int, np.ndarray] = {}
    for piece, part in zip(found.column(0).to_pylist(), found.column(1)):
        sums[piece] = sums.get(piece, 0) + np.frombuffer(part.as_buffer(), "f4")
    return np.concatenate([sums[piece] for piece in sorted(sums)])


_PIECES = "piece INT, part BINARY"
_PIECE_SIZE = 1 << 18  # floats, 1 MB
_DIRECT = 1 << 26  # up to this many floats of all tasks go to the driver at once


def _piece(number: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([values.tobytes()], pa.binary())], names=["piece", "part"])


def _pulled(matrix: DataFrame, point: np.ndarray, push: Callable, tasks: int, change: Callable = np.asarray) -> np.ndarray:
    """Sum over all rows of features times push(scores, labels, weights); `change` is applied to the features first."""
    shared = matrix.sparkSession.sparkContext.broadcast(point)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = shared.value, np.zeros_like(shared.value)
        for batch in batches:
            labels, weights = (batch.column(i).to_numpy() for i in (1, 2))
            for rows, used, block in _blocks(batch.column(0), len(at), change):
                total[used] += block.T @ push(block @ at[used], labels[rows], weights[rows]).astype("f4")
        flat = total.ravel()
        for number, start in enumerate(range(0, len(flat), _PIECE_SIZE)):
            yield _piece(number, flat[start:start + _PIECE_SIZE])

    pieces = -(-point.size // _PIECE_SIZE)
    sums = _added(matrix.mapInArrow(part, _PIECES), min(tasks, pieces) if tasks * point.size > _DIRECT else 0)
    shared.destroy()
    return sums.reshape(point.shape)


def fit_linear(matrix: DataFrame, label: str, weight: str, classes: int, models: list[Linear], steps: int = 30) -> list[tuple[np.ndarray, np.ndarray]]:
    """(weights by class and feature, intercepts) of each model, all fitted in the same `steps` passes.

    `matrix` has the columns features, `label` (class numbers from 0) and `weight`, and should be cached.
    """
    rows = matrix.select("features", F.col(label).cast("double"), F.col(weight).cast("double"))
    totals = np.array(rows.agg(F.count("*"), F.sum(weight)).first(), "f8")  # plain and weighted
    width, tasks = rows.select("features").first()[0].size, rows.rdd.getNumPartitions()
    slopes = [LOSSES[m.loss][0] for m in models]
    balanced = [m.balanced for m in models]

    def push(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sign = np.where(labels[:, None] == np.arange(classes), 1, -1)
        parts = np.split(scores, len(slopes), axis=1)
        return np.hstack([slope(s, sign) * (weights[:, None] if even else 1) for slope, even, s in zip(slopes, balanced, parts)])

    # Each feature has a step of its own: the curvature along it is at most the sum over its rows of its value
    # times all values of the row, so rare features take long steps. Rows count plain and weighted.
    ones = np.ones((width + 1, 2), "f4")
    bend = _pulled(rows, ones, lambda s, _, w: s * np.c_[np.ones(len(w)), w], tasks, np.abs) / totals

    spread = lambda values: np.repeat(np.array(values, "f4"), classes)
    l2, l1 = spread([m.l2 for m in models]), spread([m.l1 for m in models])
    if any(m.standardised for m in models):
        mean, square = (_pulled(rows, ones, lambda s, _, w: np.c_[np.ones(len(w)), w], tasks, change) / totals for change in (np.asarray, np.square))
        spreads = np.maximum(square - mean ** 2, 0)  # variances; the constant has none
        l2 = l2 * np.hstack([np.repeat(spreads[:, [int(m.balanced)]] if m.standardised else ones[:, :1], classes, axis=1) for m in models]).astype("f4")
    step = 1 / (np.hstack([np.repeat(LOSSES[m.loss][1] * bend[:, [int(m.balanced)]], classes, axis=1) for m in models]) + l2 + 1e-12)
    n = spread([totals[int(m.balanced)] for m in models])
    now = ahead = np.zeros((width + 1, classes * len(models)), "f4")
    age = np.ones(now.shape[1], "f4")
    for _ in range(steps):
        new = ahead - step * (_pulled(rows, ahead, push, tasks) / n + l2 * ahead)
        if l1.any():
            new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step[:-1] * l1, 0)
        # A model whose momentum points uphill starts to gather it anew.
        age[((ahead - new) / step * (new - now)).sum(axis=0) > 0] = 1
        older, age = age, (1 + np.sqrt(1 + 4 * age ** 2)) / 2
        ahead = (new + (older - 1) / age * (new - now)).astype("f4")
        now = new
    return [(part[:-1].T.astype("f8"), part[-1].astype("f8")) for part in np.split(now, len(models), axis=1)]


def predicted(rows: DataFrame, fits: list[tuple[np.ndarray, np.ndarray]], name: str = "predictions") -> DataFrame:
    """Adds an array with the class number that each model predicts: the highest score, ties to the smallest number."""
    stacked = np.hstack([np.c_[weights, intercepts].T for weights, intercepts in fits]).astype("f4")
    shared, models = rows.sparkSession.sparkContext.broadcast(stacked), len(fits)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def best(vectors: pa.Array) -> pa.Array:
        at = shared.value
        found = np.zeros((len(vectors), models), "i4")
        for part, used, block in _blocks(vectors, len(at)):
            found[part] = (block @ at[used]).reshape(len(block), models, -1).argmax(axis=2)
        return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), models).cast(pa.list_(pa.int32()))

    return rows.withColumn(name, best("features"))
