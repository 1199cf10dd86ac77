"""Terms counted once for all folds against features learnt anew for each. All rows are made up for the test."""

import random

import pytest

from civicmatch.operators import classifiers as C
from civicmatch.operators.tfidf import TermWeights
from civicmatch.plans import training as TR

WORDS = "Sport Halle Verein Chor Museum Park Wiese Größe Öl a b".split()


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    text = lambda: rng.choice([None, "", " ".join(rng.choices(WORDS, k=rng.randint(1, 6)))])
    some = [(i % 60, i % 3 + 1, rng.choice(["x", "y", None]), text(), text(), "Rest", rng.choice([None, 1.0, 5.0])) for i in range(120)]
    only_in_one_fold = [(900 + i, 1, "x", "Sonnenuhr Turm", None, None, 2.0) for i in range(4)]
    return spark.createDataFrame(some + only_in_one_fold, "row_id INT, fold INT, area STRING, a STRING, b STRING, c STRING, n DOUBLE")


@pytest.mark.parametrize("limit", [30_000, 5])
def test_features_equal_those_learnt_without_the_fold(rows, limit):
    spec = C.FeatureSpec(text=["a", "b", "c"], numeric=["n"], vocab_size=limit)
    terms = C.count_terms(rows, "area", spec, [1, 2, 3])
    assert terms.rows.count() == rows.count()
    for fold in (1, 2, 3):
        others = f"fold <> {fold} AND area IS NOT NULL"
        known = C.fitted_features(terms.rows.where(others), spec, terms.without(fold, spec.text)).transform(terms.rows)
        anew = C.fitted_features(rows.where(others), spec).transform(rows)
        got, want = ([(r.row_id, r.fold, r.a or "", r.b or "", r.features.toArray().round(12).tolist()) for r in df.collect()] for df in (known, anew))
        assert sorted(got) == sorted(want) and any(sum(r[-1][:-1]) for r in got)


def test_margin_models_of_a_fold_need_no_new_vocabulary(spark, monkeypatch):
    table = spark.createDataFrame([(i, i % 2 + 1, a, t) for i in range(24) for a, t in [(("Sport", "halle turnier"), ("Kultur", "chor museum"))[i // 2 % 2]]],
                                  f"row_id INT, fold INT, {TR.LABEL} STRING, combined_text STRING")
    terms = C.count_terms(table, TR.LABEL, TR.POLICY_FEATURES, [1, 2])
    monkeypatch.setattr(TermWeights, "_fit", None)
    votes = TR.fold_predictions(terms, 1, TR.POLICY_FEATURES, [("Linear SVC", {}), ("SGD Hinge", {})]).collect()
    assert len(votes) == 12 and all(r.votes == [r[TR.LABEL]] * 2 for r in votes)
