"""Search, votes, sparse terms and reuse of policy-area models. Small rows are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from civicmatch.operators import classifiers as C
from civicmatch.operators.linear import Linear, fit_linear, predicted


def test_absolute_penalty_drops_useless_features(spark):
    rng = np.random.default_rng(2)
    rows = [(Vectors.dense([float(k == 0), float(k == 1), *rng.normal(0, 1, 6)]), float(k), 1.0) for k in rng.integers(0, 3, 150)]
    matrix = spark.createDataFrame(rows, ["features", C.LABEL_INDEX, C.WEIGHT]).repartition(3).cache()
    fits = fit_linear(matrix, C.LABEL_INDEX, C.WEIGHT, 3, [Linear("log", 1e-4, 0.05), Linear("squared hinge", 1e-3)], steps=80)
    sparse, full = fits[0][0], fits[1][0]
    assert (sparse[0, 0] > 0.5 and sparse[1, 1] > 0.5 and (sparse[:, 2:] == 0).all()) and (full != 0).all()
    got = predicted(matrix, fits).collect()
    want = [np.argmax(np.array([r.features.toArray() @ w.T + b for w, b in fits]), axis=1).tolist() for r in got]
    assert [r.predictions for r in got] == want
    assert np.mean([r.predictions[1] == r[C.LABEL_INDEX] for r in got]) > 0.95
    few, many = (fit_linear(matrix.repartition(n), C.LABEL_INDEX, C.WEIGHT, 3, [Linear()], steps=2)[0][0] for n in (2, 40))
    assert np.allclose(few, many, atol=1e-5)
