import math
import re
from collections import Counter

import pytest

from civicmatch.operators import sampling
from civicmatch.plans import modeling as MD
from helpers import assert_same_rows, rows_of_spark, _norm, _key
from tables import read


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_rare_class_filter_and_weights(spark, data_dir):
    g = read(data_dir, "grants")
    counts = g["politikbereich"].dropna().value_counts()
    want = sorted(((k, int(v), bool(v >= 5)) for k, v in counts.items()), key=_key)
    assert_same_rows(rows_of_spark(MD.rare_class_filter(spark, data_dir)), want, "rare_class_filter")
    kept = counts[counts >= 5]
    n, k = kept.sum(), len(kept)
    wrows = {r["label"]: r for r in MD.class_weights(spark, data_dir).collect()}
    assert set(wrows) == set(kept.index)
    assert abs(sum(r["rows"] * r["weight"] for r in wrows.values()) - n) < 1e-6
    for lab, r in wrows.items():
        assert abs(r["weight"] - n / (k * kept[lab])) < 1e-12
    enc = sorted(MD.label_encoding(spark, data_dir).collect(), key=lambda r: r["label_index"])
    assert [r["label"] for r in enc] == sorted(kept.index)


def test_split_quotas_and_determinism(spark, data_dir):
    s = MD.stratified_split(spark, data_dir).toPandas()
    n = len(s)
    assert s["row_id"].is_unique
    assert (s["split"] == "test").sum() == math.ceil(0.2 * n)
    for lab, grp in s.groupby("politikbereich"):
        t = (grp["split"] == "test").sum()
        assert t in (math.floor(0.2 * len(grp)), math.ceil(0.2 * len(grp)))
    again = MD.stratified_split(spark, data_dir).toPandas()
    assert dict(zip(s["row_id"], s["split"])) == dict(zip(again["row_id"], again["split"]))


def test_split_independent_of_partitioning(spark):
    # Made-up rows: 3 classes of uneven size.
    rows = [(i, "abc"[i % 3] if i % 7 else "a") for i in range(500)]
    df = spark.createDataFrame(rows, "row_id bigint, politikbereich string")
    a = {r["row_id"]: r["split"] for r in sampling.stratified_split(df, "politikbereich", "row_id").collect()}
    b = {r["row_id"]: r["split"]
         for r in sampling.stratified_split(df.repartition(7), "politikbereich", "row_id").collect()}
    assert a == b


def test_folds_balanced(spark, data_dir):
    f = MD.stratified_folds(spark, data_dir).toPandas()
    s = MD.stratified_split(spark, data_dir).toPandas()
    assert set(f["row_id"]) == set(s.loc[s["split"] == "train", "row_id"])
    k = f["fold"].max()
    assert k == min(5, s[s["split"] == "train"]["politikbereich"].value_counts().min())
    for _, grp in f.groupby("politikbereich"):
        sizes = grp["fold"].value_counts().reindex(range(1, k + 1), fill_value=0)
        assert sizes.max() - sizes.min() <= 1


def test_tfidf_matches_python(spark, sf001):
    got = MD.tfidf_features(spark, sf001).toPandas()
    s = MD.split_rows(spark, sf001).select("row_id", "split", "zweck").toPandas()

    def terms(text):
        t = re.findall(r"\w\w+", (text or "").lower())
        return t + [f"{a} {b}" for a, b in zip(t, t[1:])]

    docs = {r.row_id: Counter(terms(r.zweck)) for r in s.itertuples()}
    train = [r.row_id for r in s.itertuples() if r.split == "train"]
    n = len(train)
    df = Counter(t for rid in train for t in docs[rid])
    vocab = {t for t, v in df.items() if 3 <= v <= 0.9 * n}
    want = []
    for rid, c in docs.items():
        w = {t: (1 + math.log(tf)) * (math.log((1 + n) / (1 + df[t])) + 1) for t, tf in c.items() if t in vocab}
        nrm = math.sqrt(sum(x * x for x in w.values()))
        want += [(rid, t, x / nrm) for t, x in w.items()] if nrm else []
    assert len(vocab) <= 30000
    assert_same_rows(sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key),
                     sorted((tuple(_norm(v) for v in r) for r in want), key=_key), "tfidf")


def test_duplicates_keep_smallest(spark, data_dir):
    d = MD.modeling_duplicates(spark, data_dir).toPandas()
    assert d["row_id"].is_unique
    kept = d[~d["removed"]]
    assert (kept["row_id"] == kept["duplicate_of"]).all()
    assert (d["duplicate_of"] <= d["row_id"]).all()
    assert set(d["duplicate_of"]) <= set(kept["row_id"])
