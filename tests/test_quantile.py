"""Exact quantiles."""

import tracemalloc

import numpy as np

from civicmatch.operators.profile import exact_quantile


def test_rows_that_share_the_median_stay_out_of_the_driver(spark):
    rows = spark.range(600_000).selectExpr("IF(id % 3 = 0, id, 2020) AS v")
    tracemalloc.start()
    assert exact_quantile(rows, "v", 0.5) == 2020
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_000_000


def test_quantiles_equal_numpy(spark):
    values = [float(v) for v in np.random.default_rng(1).integers(-50, 50, 1000)] + [0.5]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v double").repartition(7)
    for p in (0.0, 0.25, 0.5, 0.913, 1.0):
        assert np.isclose(exact_quantile(rows, "v", p), np.quantile(values, p))
    assert exact_quantile(rows.where("v > 99"), "v", 0.5) is None
