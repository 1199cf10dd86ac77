import numpy as np
import pytest

from civicmatch.operators import metrics as M


def test_metric_fixture(spark):
    # Four made-up labelled predictions: true A,A,B,B predicted A,B,B,B.
    df = spark.createDataFrame([("m", "A", "A"), ("m", "A", "B"), ("m", "B", "B"), ("m", "B", "B")],
                               "model string, t string, p string")
    row = M.summary_metrics(M.label_stats(M.confusion_counts(df, "model", "t", "p"))).first()
    assert row["accuracy"] == 0.75
    assert abs(row["macro_f1"] - 11 / 15) < 1e-12
    assert abs(row["weighted_f1"] - 11 / 15) < 1e-12
    assert row["balanced_accuracy"] == 0.75


def test_label_only_predicted_counts_in_macro(spark):
    # Made-up rows: label C is only predicted, so it enters macro-F1 with F1 0.
    df = spark.createDataFrame([("m", "A", "A"), ("m", "A", "C")], "model string, t string, p string")
    row = M.summary_metrics(M.label_stats(M.confusion_counts(df, "model", "t", "p"))).first()
    assert abs(row["macro_f1"] - (2 / 3) / 2) < 1e-12
    assert row["balanced_accuracy"] == 0.5
