"""Macro-F1 as the measure of Spark's own cross-validation. All rows are made up for the test."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from civicmatch.operators.metrics import MacroF1Evaluator


def test_value_by_hand(spark):
    # a: precision 2/3, recall 1, F1 0.8; b: precision 1, recall 1/2, F1 2/3; c is only predicted: 0.
    rows = [("a", "a"), ("a", "a"), ("b", "a"), ("b", "b"), ("b", "b"), ("b", "c"), (None, "b")]
    table = spark.createDataFrame(rows, "truth STRING, guess STRING")
    measure = MacroF1Evaluator("truth", "guess")
    assert measure.evaluate(table) == pytest.approx((0.8 + 2 / 3 + 0) / 3)
    assert measure.evaluate(table.limit(0)) == 0 and measure.isLargerBetter()


def test_cross_validation_chooses_by_macro_f1(spark):
    """A heavy penalty leaves only the intercept, so the frequent class swallows the rare one: 91 % right, but a low macro-F1."""
    rows = [(Vectors.dense([3.0, 1.0]), 0.0)] * 60 + [(Vectors.dense([1.0, 3.0]), 1.0)] * 6
    model = LogisticRegression()
    grid = ParamGridBuilder().addGrid(model.regParam, [1e4, 0.001]).build()
    found = CrossValidator(estimator=model, estimatorParamMaps=grid, evaluator=MacroF1Evaluator(), numFolds=2, seed=1).fit(
        spark.createDataFrame(rows, ["features", "label"]))
    assert found.avgMetrics[0] < 0.6 and found.avgMetrics[1] == pytest.approx(1) and found.bestModel.getRegParam() == 0.001
