import json

import pandas as pd
import pytest
from civicmatch.plans import geocode as GC
from civicmatch.plans.geocode import evolve_cache_schema
from helpers import _key, _norm, assert_same_rows, rows_of_spark
from tables import normal_addresses, read


def _s(rows):
    return sorted((tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v) for v in r)
                   for r in rows), key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _extract(d):
    out = []
    for r in read(d, "geocode_responses").itertuples():
        try:
            obj = json.loads(r.response_json)
        except ValueError:
            out.append((r.query_address, r.requested_at, None, None, None, r.response_json))
            continue
        status = obj.get("status") if isinstance(obj, dict) else None
        res = obj.get("results") if isinstance(obj, dict) else None
        if status == "OK" and res:
            out.append((r.query_address, r.requested_at, status, res[0].get("formatted_address"),
                        bool(res[0].get("partial_match", False)), r.response_json))
        else:
            out.append((r.query_address, r.requested_at, status, None, None, r.response_json))
    return out


def _latest(d):
    best = {}
    found = _extract(d)
    for k, (_, t, s, a, p, j) in zip(normal_addresses([r[0] for r in found]), found):
        if k is None:
            continue
        if k not in best or (t, j) > (best[k][3], best[k][4]):
            best[k] = (s, a, p, t, j)
    return best


def test_extract_latest_standardise_pending(spark, data_dir):
    want = [r[:5] for r in _extract(data_dir)]
    assert_same_rows(rows_of_spark(GC.geocode_extract(spark, data_dir)), _s(want), "geocode_extract")
    best = _latest(data_dir)
    assert_same_rows(rows_of_spark(GC.geocode_latest(spark, data_dir)),
                     _s([(k, v[0], v[1], v[2], v[3]) for k, v in best.items()]), "geocode_latest")
    g = read(data_dir, "grants")
    rows = []
    for r, k in zip(g.itertuples(), normal_addresses(g["anschrift"])):
        s, a, p = (best[k][:3] if k in best else (None, None, None))
        trusted = s == "OK" and a is not None and p is False
        rows.append((r.id, k, s, a, p, a if trusted else k, trusted))
    assert_same_rows(rows_of_spark(GC.address_standardisation(spark, data_dir)), _s(rows), "standardisation")
    keys = normal_addresses(g["anschrift"]).dropna()
    counts = keys.value_counts()
    pend = [(k, int(n)) for k, n in counts.items() if k not in best]
    assert_same_rows(rows_of_spark(GC.geocode_pending(spark, data_dir)), _s(pend), "geocode_pending")


# Made-up addresses with the parts that a reader takes from them.
ADDRESSES = [
    ("Hauptstraße 12a, 10115 Berlin", "hauptstrasse", "12a", "10115"),
    ("hauptstrasse 3 - 5, 10115 berlin", "hauptstrasse", "3-5", "10115"),
    ("Am Markt 40/41, 04109 Leipzig", "am markt", "40/41", "04109"),
    ("10115 Berlin, Hauptstr. 7", "berlin", "10115", "10115"),
    ("Straße des 17. Juni 135, 10623 Berlin", "strasse des juni", "17", "10623"),
    ("Schloss-Allee, 01067 Dresden", "schloss allee", None, "01067"),
    ("Postfach 123456", "postfach", "123456", None),
    ("Übergang 5 B-Haus", "übergang b haus", "5", None),
    ("7", "", "7", None),
    ("--", "", None, None),
    ("", "", None, None),
]


def test_address_components_cover_every_address(spark, data_dir):
    std = {r[5] for r in rows_of_spark(GC.address_standardisation(spark, data_dir)) if r[5] is not None}
    assert sorted(r[0] for r in GC.address_components(spark, data_dir).collect()) == sorted(std)


def test_place_candidates(spark, data_dir):
    want = []
    for r in read(data_dir, "place_responses").itertuples():
        obj = json.loads(r.response_json)
        cands = obj.get("candidates") or []
        if not cands:
            want.append((r.entity_id_candidate, r.name_official_candidate, None, None, None, None, obj.get("status")))
        for i, c in enumerate(cands):
            want.append((r.entity_id_candidate, r.name_official_candidate, float(i + 1), c.get("place_id"),
                         c.get("name"), c.get("formatted_address"), obj.get("status")))
    assert_same_rows(rows_of_spark(GC.place_candidates_ranked(spark, data_dir)), _s(want), "place_candidates")


def test_cache_schema_evolution_renames_and_fills(spark):
    # Made-up cache rows in an older layout.
    old = spark.createDataFrame([("vr_1", "Verein A", "OK", "p1", 1.0, "extra")],
                                "empfaengerid string, name_official string, status string, place_id string, "
                                "place_rank double, junk string")
    out = evolve_cache_schema(old)
    assert out.columns == GC.PLACES_CACHE_COLUMNS
    row = out.first()
    assert (row["entity_id_candidate"], row["name_official_candidate"], row["places_status"]) == ("vr_1", "Verein A", "OK")
    assert row["place_name"] is None and row["formatted_address"] is None and row["place_rank"] == 1.0
