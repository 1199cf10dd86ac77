import math
import random
import re
from collections import Counter

import pandas as pd
import pytest

from civicmatch.functions.names import LEGAL_FORMS
from civicmatch.plans import resolution as RS
from helpers import _key, _norm, assert_same_rows, rows_of_spark
from tables import normal_texts, read

LEGAL = re.compile(r"\b(?:" + "|".join(LEGAL_FORMS) + r")\b")


def comp(x):
    if x is None:
        return None
    t = re.sub(r"\s+", " ", re.sub(r"\W+", " ", x)).strip()
    return re.sub(r"\s+", " ", LEGAL.sub(" ", t)).strip()


def compact(x):
    if x is None:
        return None
    return comp(re.sub(r"(?<=[^\W\d_])[-‐‑‒–—](?=[^\W\d_])", "", x))


def toks(s):
    return [t for t in s.split(" ") if t]


def _s(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _reference(d):
    r = read(d, "org_register").sort_values(["crawled_at", "source_page", "name"])
    snap = r.groupby("transparenz_detail_id").tail(1)
    ref = pd.DataFrame({"eid": normal_texts(snap["empfaengerid"]), "name_official": snap["name"],
                        "on": normal_texts(snap["name"]), "tid": snap["transparenz_detail_id"]}).dropna(subset=["eid"])
    return ref.sort_values("tid").groupby("eid").head(1)


def _pairs(d):
    ref = _reference(d)
    g = read(d, "grants")
    g["k"] = normal_texts(g["empfaengerid"])
    g["name_norm"] = normal_texts(g["name"])
    m = g.merge(ref, left_on="k", right_on="eid")
    return {(r.name_norm, r.on): r.name_official for r in m.itertuples()}, ref, g


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_comparison_forms(spark, data_dir):
    _, ref, g = _pairs(data_dir)
    forms = set(g["name_norm"].dropna()) | set(ref["on"].dropna())
    want = _s((f, comp(f), compact(f)) for f in forms)
    assert_same_rows(rows_of_spark(RS.name_comparison_forms(spark, data_dir)), want, "name_comparison_forms")


def _cov(cur, off):
    ct, ot = set(toks(cur)), set(toks(off))
    return len(ct & ot) / len(ot) if ot else None


def _max(*vals):
    vals = [v for v in vals if v is not None]
    return max(vals) if vals else None


def grams(text):
    out = []
    for w in toks(text):
        p = f" {w} "
        for n in range(3, min(5, len(p)) + 1):
            out += [p[i:i + n] for i in range(len(p) - n + 1)]
    return out


def test_ngram_cosine(spark, data_dir):
    pairs, ref, _ = _pairs(data_dir)
    docs = {comp(x) for x in ref["on"] if x is not None}
    n = len(docs)
    df = Counter(g for d in docs for g in set(grams(d)))
    idf = {g: math.log((1 + n) / (1 + v)) + 1 for g, v in df.items()}

    def vec(t):
        v = {g: c * idf[g] for g, c in Counter(grams(t)).items() if g in idf}
        nrm = math.sqrt(sum(x * x for x in v.values()))
        return {g: x / nrm for g, x in v.items()} if nrm else None

    want = []
    for (nn, on) in pairs:
        c, o = comp(nn), comp(on)
        vc, vo = (vec(c) if c else None), (vec(o) if o else None)
        cos = None if vc is None or vo is None else min(1.0, sum(x * vo.get(g, 0.0) for g, x in vc.items()))
        want.append((nn, on, cos))
    assert_same_rows(rows_of_spark(RS.name_pair_ngram_cosine(spark, data_dir)), _s(want), "ngram cosine")


def test_blocked_candidates(spark, data_dir):
    pairs, ref, g = _pairs(data_dir)
    stop = set(RS.BLOCKING_STOP_WORDS)
    found = set(ref["eid"])
    queries = {compact(nn) for nn, k in zip(g["name_norm"], g["k"]) if k not in found}
    queries = {q for q in queries if q}
    refs = [(r.eid, {t for t in toks(compact(r.on) or "") if len(t) >= 3 and t not in stop}) for r in ref.itertuples()]
    n = len(refs)
    df = Counter(t for _, ts in refs for t in ts)
    want = []
    for q in queries:
        qt = {t for t in toks(q) if len(t) >= 3 and t not in stop}
        cands = []
        for eid, ts in refs:
            shared = qt & ts
            if shared:
                cands.append((sum(math.log((n + 1) / (df[t] + 1)) for t in shared), eid, sorted(shared)))
        cands.sort(key=lambda x: (-x[0], tuple(-ord(ch) for ch in x[1])))
        for rank, (score, eid, shared) in enumerate(cands[:10], 1):
            want.append((q, eid, rank, score, shared))
    got = rows_of_spark(RS.token_blocked_candidates(spark, data_dir))
    assert_same_rows(got, _s(want), "token_blocked_candidates")


@pytest.mark.parametrize("hot_share", [0.0, 0.05, 1.0])
def test_candidates_do_not_depend_on_what_counts_as_frequent(spark, hot_share):
    """Made-up names from few words, so that most entries share some and many scores are tied."""
    rng = random.Random(4)
    words = [f"wort{i}" for i in range(12)] + [f"selten{i}" for i in range(60)]
    name = lambda: " ".join(rng.choices(words, weights=[20] * 12 + [1] * 60, k=rng.randrange(1, 5)))
    register = [(f"vr_{i:03}", name()) for i in range(200)]
    asked = sorted({name() for _ in range(60)})
    held = [(key, set(text.split())) for key, text in register]
    count = Counter(t for _, tokens in held for t in tokens)
    want = {}
    for query in asked:
        scored = [(round(sum(math.log(201 / (count[t] + 1)) for t in tokens & set(query.split())), 9), key)
                  for key, tokens in held if tokens & set(query.split())]
        want |= {(query, rank): found for rank, found in enumerate(sorted(scored, reverse=True)[:10], 1)}
    got = RS.blocked_candidates(spark.createDataFrame([(q,) for q in asked], "name_comparison_compact STRING"),
                                spark.createDataFrame(register, "entity_id_official STRING, name_official_normalized STRING"),
                                hot_share=hot_share).collect()
    assert {(r.name_comparison_compact, r.candidate_rank): (round(r.score, 9), r.entity_id_official) for r in got} == want


def test_recovered_rows_carry_method_and_confidence(spark, data_root):
    rows = RS.resolve_recipients(spark, f"{data_root}/sf0.01").where("recovered_id IS NOT NULL").toPandas()
    assert len(rows) and (rows.match_method == rows.recovery_method).all() and (rows.entity_id == rows.recovered_id).all()
    assert set(rows.match_confidence) <= {0.99, 0.95} and not rows.needs_review.any() and rows.review_reason.isna().all()
