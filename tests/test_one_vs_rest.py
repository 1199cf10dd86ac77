"""One joint fit of all hinge models: each class's part has the least loss of that class alone."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from civicmatch.operators import classifiers as C, linear
from civicmatch.operators.linear import Linear, fit_linear


def test_joint_fit_is_best_for_each_class(spark):
    rng = np.random.default_rng(5)
    rows = [(Vectors.dense([float(v) for v in np.eye(3)[i % 3] * 2 + rng.normal(0, 0.8, 3)]), float(i % 3), 1.0 + i % 2) for i in range(60)]
    matrix = spark.createDataFrame(rows, ["features", C.LABEL_INDEX, C.WEIGHT])
    joint = C.fit_estimator(Linear("hinge", 0.1, balanced=True), matrix, 3, steps=60)

    x, y, w = np.array([[1.0, *r[0]] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    for k in range(3):
        loss = lambda c: np.average(np.maximum(0, 1 - np.where(y == k, 1, -1) * (x @ c)), weights=w) + 0.05 * c @ c
        found = np.r_[joint.interceptVector[k], joint.coefficientMatrix.toArray()[k]]
        assert all(loss(found) < loss(found + rng.normal(0, 0.2, 4)) + 2e-3 for _ in range(300))
    right = joint.transform(matrix).where(F.col("prediction") == F.col(C.LABEL_INDEX)).count()
    assert right > 45


def test_margin_models_share_their_passes(spark, monkeypatch):
    rows = [(f"{word} verein", area) for area, word in (("Sport", "halle"), ("Kultur", "chor")) for _ in range(8)]
    spec, fits = C.FeatureSpec(text=["zweck"]), []
    feats, labels, matrix = C.fit_features(spark.createDataFrame(rows, "zweck STRING, area STRING"), "area", spec)
    monkeypatch.setattr(C, "fit_linear", lambda *args: fits.append(args[4]) or fit_linear(*args))
    names = ["Linear SVC", "Complement Naive Bayes", "SGD Hinge"]
    found = C.fit_all_on_matrix(feats, labels, matrix, [(n, {}) for n in names], spec)
    assert [f.model_name for f in found] == names and len(fits) == 1 and len(fits[0]) == 2
    assert all(f.pipeline.stages[-2].transform(matrix).where(F.col("prediction") != F.col(C.LABEL_INDEX)).isEmpty() for f in found)


def test_driver_gets_one_sum_however_many_tasks(spark, monkeypatch):
    rows = [(Vectors.dense([float(i % 3), float(i % 5)]), float(i % 2), 1.0) for i in range(60)]
    matrix = spark.createDataFrame(rows, ["features", C.LABEL_INDEX, C.WEIGHT]).repartition(12).cache()
    fit = lambda: np.hstack([part.ravel() for part in fit_linear(matrix, C.LABEL_INDEX, C.WEIGHT, 2, [Linear()], steps=3)[0]])
    want, received = fit(), []
    monkeypatch.setattr(linear, "_DIRECT", 0)
    monkeypatch.setattr(linear, "_PIECE_SIZE", 4)
    to_arrow = type(matrix).toArrow
    monkeypatch.setattr(type(matrix), "toArrow", lambda table: received.append(to_arrow(table)) or received[-1])
    assert np.allclose(fit(), want, atol=1e-5)
    assert len(received) == 4 and all(table.num_rows == 2 for table in received)


def test_softmax_fit_shares_the_passes_and_has_the_least_loss(spark, monkeypatch):
    """The objective is that of Spark's own softmax regression, which penalises the weights of standardised features."""
    rng = np.random.default_rng(7)
    rows = [(Vectors.dense([float(v) for v in (np.eye(3)[i % 3] * 2 + rng.normal(0, 1, 3)) * [1, 5, 0.2]]), float(i % 3), 1.0 + i % 2) for i in range(90)]
    matrix = spark.createDataFrame(rows, ["features", C.LABEL_INDEX, C.WEIGHT]).coalesce(2).cache()
    weights, intercepts = fit_linear(matrix, C.LABEL_INDEX, C.WEIGHT, 3, [Linear("softmax", 0.05, balanced=True, standardised=True)], steps=200)[0]
    want = LogisticRegression(family="multinomial", regParam=0.05, weightCol=C.WEIGHT, labelCol=C.LABEL_INDEX, tol=1e-9).fit(matrix)
    assert np.allclose(weights, want.coefficientMatrix.toArray(), atol=0.02)
    assert np.allclose(intercepts - intercepts.mean(), want.interceptVector.toArray(), atol=0.02)

    fits = []
    monkeypatch.setattr(C, "fit_linear", lambda *args: fits.append((len(args[4]), args[5])) or fit_linear(*args))
    texts = spark.createDataFrame([(f"{w} verein", a) for a, w in (("Sport", "halle"), ("Kultur", "chor")) for _ in range(8)], "zweck STRING, area STRING")
    spec = C.FeatureSpec(text=["zweck"])
    C.fit_all_on_matrix(*C.fit_features(texts, "area", spec), [(n, {}) for n in ("SGD Hinge", "SGD Log Loss", "Logistic Regression (balanced)")], spec)
    assert fits == [(3, 50)]  # models and steps
