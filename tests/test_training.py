import math
import re
from collections import defaultdict

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import RegexTokenizer, SQLTransformer

from civicmatch.operators import classifiers as C
from civicmatch.plans import training as TR

# Three made-up policy areas with their own vocabulary; repeated rows, NULL and
# blank text and an unseen category in the scoring rows are deliberate.
AREAS = {
    "Sport": ["fussball turnier", "schwimmkurs kinder", "laufgruppe verein", "turnhalle training"],
    "Kultur": ["theater festival", "museum ausstellung", "konzert chor", "lesung bibliothek"],
    "Umwelt": ["baumpflanzung park", "solaranlage schule", "muelltrennung projekt", "naturschutz wiese"],
}


def _rows():
    rows, rid = [], 0
    for area, texts in AREAS.items():
        for rep in range(6):
            for t in texts:
                rid += 1
                rows.append((rid, f"verein {t.split()[0]}", "amt" if rep % 2 else None, "zuschuss", t,
                             2020 + rep, float(100 * rep) if rep else None, area))
    rows.append((rid + 1, None, "", None, None, None, None, "Sport"))
    rows.append((rid + 2, "", "neues amt", "", "", 2021, 5.0, "Kultur"))
    return rows


SCHEMA = "row_id BIGINT, name STRING, geber STRING, art STRING, zweck STRING, jahr INT, betrag_log DOUBLE, " \
         "politikbereich STRING"


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _score_rows(spark):
    return spark.createDataFrame([
        (1, "verein theater", "unbekannt", "zuschuss", "theater festival lesung", 2022, 1.0, "Kultur"),
        (2, "verein fussball", "amt", "zuschuss", "fussball turnier training", 2022, None, "Sport"),
        (3, "verein solaranlage", None, None, "solaranlage naturschutz park", None, 2.0, "Umwelt"),
        (4, None, None, None, None, None, None, "Sport"),
    ], SCHEMA)


def _python_subwords(text):
    words = re.findall(r"(?u)\w\w+", (text or "").lower())
    terms = list(words) + [f"{a} {b}" for a, b in zip(words, words[1:])]
    for n in range(3, 7):
        for w in words:
            framed = f"<{w}>"
            terms += [framed[i:i + n] for i in range(len(framed) - n + 1)]
    return sorted(terms)


def test_subword_terms_match_python(spark):
    texts = ["Fußball Turnier 2024", "a", "", None, "Das ist ein Test test"]
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    stages = [SQLTransformer(statement="SELECT *, coalesce(text, '') AS text__s FROM __THIS__"),
              RegexTokenizer(inputCol="text__s", outputCol="text__w", pattern=C.WORD_PATTERN, gaps=False,
                             minTokenLength=2),
              SQLTransformer(statement=f"SELECT *, {C.subword_terms_sql('text')} AS text__t FROM __THIS__")]
    got = Pipeline(stages=stages).fit(df).transform(df).select("text", "text__t").collect()
    for r in got:
        assert sorted(r["text__t"]) == _python_subwords(r["text"]), r["text"]


@pytest.mark.parametrize("model", ["Complement Naive Bayes", "SGD Log Loss", "Logistic Regression (balanced)"])
def test_linear_models_learn_and_score_odd_rows(spark, small, model):
    spec = C.FeatureSpec(text=["name", "geber", "art", "zweck"], min_df=1, max_df=1.0)
    fitted = C.fit(small, "politikbereich", model, spec, {"max_iter": 30})
    out = {r["row_id"]: r for r in C.predict(fitted.pipeline, _score_rows(spark), model,
                                               ["row_id", "politikbereich"]).collect()}
    assert len(out) == 4
    assert all(r["predicted"] in AREAS for r in out.values())
    assert sum(out[i]["predicted"] == out[i]["politikbereich"] for i in (1, 2, 3)) == 3
    assert all(0.0 <= r["confidence"] <= 1.0 for r in out.values())


def test_margin_model_has_no_confidence(spark, small):
    spec = C.FeatureSpec(text=["zweck"], min_df=1, max_df=1.0)
    fitted = C.fit(small, "politikbereich", "Linear SVC", spec, {"max_iter": 10, "C": 1.0})
    out = C.predict(fitted.pipeline, _score_rows(spark), "Linear SVC", ["row_id"]).collect()
    assert len(out) == 4 and all(r["confidence"] is None for r in out)


def test_tree_features_names_and_unseen_category(spark, small):
    spec = C.FeatureSpec(text=["zweck"], categorical=["geber", "art"], numeric=["jahr", "betrag_log"], min_df=1)
    fitted = C.fit(small, "politikbereich", "Random Forest (balanced)", spec, {"trees": 10, "max_depth": 5})
    scored = fitted.pipeline.transform(_score_rows(spark)).select("row_id", "features", "geber__v").collect()
    names = C.feature_names(fitted.pipeline, spec)
    assert all(r["features"].size == len(names) for r in scored)
    unseen = next(r for r in scored if r["row_id"] == 1)
    assert unseen["geber__v"].numNonzeros() == 0
    imp = fitted.pipeline.stages[-2].featureImportances.toArray()
    assert len(imp) == len(names) and min(imp) >= 0 and abs(imp.sum() - 1) < 1e-9


def test_balanced_weights_sum_to_rows(spark, small):
    w = C.with_balanced_weights(small, "politikbereich").groupBy().sum("weight").first()[0]
    assert abs(w - small.count()) < 1e-9


def test_small_class_affinity_against_centroids(spark, sf001):
    got = TR.small_class_affinity(spark, sf001).collect()
    rows = TR.model_rows(spark, sf001).select("row_id", TR.LABEL, TR.combined_text(TR.ALL_TEXT).alias("text"))
    terms = TR.word_terms(rows, "text")
    n = rows.count()
    weights = TR.tfidf_long(terms.select("row_id", "term", "tf"), TR.fit_vocabulary(terms, n, 2, 0.9, 50000))
    label = {r["row_id"]: r[TR.LABEL] for r in rows.select("row_id", TR.LABEL).collect()}
    size = defaultdict(int)
    for a in label.values():
        size[a] += 1
    cent = defaultdict(lambda: defaultdict(float))
    for r in weights.collect():
        cent[label[r["row_id"]]][r["term"]] += r["weight"]
    cent = {a: {t: v / size[a] for t, v in c.items()} for a, c in cent.items()}
    norm = {a: math.sqrt(sum(v * v for v in c.values())) for a, c in cent.items()}
    small_areas = [a for a in size if size[a] < 0.01 * n]
    assert small_areas
    want = []
    for s in small_areas:
        sims = []
        for a in size:
            if a in small_areas or a not in cent:
                continue
            dot = sum(v * cent[a].get(t, 0.0) for t, v in cent[s].items())
            if dot > 0:
                sims.append((-dot / (norm[s] * norm[a]), a))
        for rank, (neg, a) in enumerate(sorted(sims)[:5], start=1):
            want.append((s, rank, a, -neg))
    got_rows = sorted((r["small_area"], r["rank"], r["similar_area"], r["cosine"]) for r in got)
    want = sorted(want)
    assert [g[:3] for g in got_rows] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-9 for g, w in zip(got_rows, want))


def test_holdout_and_batch_scores_agree(spark, sf001):
    model = "Complement Naive Bayes"
    held = {r["model_name"]: r for r in TR.holdout_evaluation(spark, sf001, [model]).collect()}[model]
    test = TR.test_rows(spark, sf001)
    assert held["status"] == "ok" and held["test_rows"] == test.count()
    scored = TR.score_grants(spark, sf001, model)
    assert scored.count() == TR.ingested(spark, sf001).count()
    on_test = scored.join(test.select("row_id", TR.LABEL), "row_id").withColumn("model", TR.F.lit(model))
    met = TR.metric_dicts(on_test, "model")[model]
    assert abs(met["accuracy"] - held["test_accuracy"]) < 1e-9
    assert abs(met["macro_f1"] - held["test_macro_f1"]) < 1e-9


def test_missing_models_share_one_fit_of_the_features(spark, small, monkeypatch):
    fits, fit = [], C.fitted_features
    monkeypatch.setattr(C, "fitted_features", lambda *args: fits.append(1) or fit(*args))
    monkeypatch.setattr(TR, "train_rows", lambda *_: small.withColumn("anschrift", TR.F.lit("Berlin")))
    saved = TR.ensure_saved(spark, "made-up rows", ["Complement Naive Bayes", "Linear SVC"])
    assert [m["model_name"] for m in saved] == ["Complement Naive Bayes", "Linear SVC"] and len(fits) == 1


def test_model_features_equal_long_tfidf(spark, sf001):
    train = TR.train_rows(spark, sf001)
    spec = C.FeatureSpec(text=["zweck"])
    feats = C.fitted_features(train, spec)
    names = C.feature_names(feats, spec)
    got = {(r["row_id"], names[i]): v for r in feats.transform(TR.model_rows(spark, sf001)).select("row_id", "features").collect()
           for i, v in zip(r["features"].indices.tolist(), r["features"].values.tolist())}
    want = {(r["row_id"], f"zweck:{r['term']}"): r["weight"] for r in TR.modeling.tfidf_features(spark, sf001).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_terms_of_every_row_stay_in_the_vocabulary(spark):
    rows = spark.createDataFrame([("alle alle",), ("alle eins",), ("alle zwei",)], "t STRING")
    feats = C.fitted_features(rows, C.FeatureSpec(text=["t"], min_df=1, max_df=1.0))
    assert "t:alle" in C.feature_names(feats, C.FeatureSpec(text=["t"]))
