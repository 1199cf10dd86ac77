"""Funding tables and recipient groups against plain pandas and a plain union-find."""

import math
from collections import Counter

import pandas as pd
import pytest

from civicmatch.plans import funding as FU
from civicmatch.plans.grants import ingested
from civicmatch.plans.register import register_reference, unique_official_names
from tables import normal_addresses, normal_texts, read


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _records(data_dir):
    g = read(data_dir, "grants").drop_duplicates()
    g["recipient"], g["name_norm"] = normal_texts(g["empfaengerid"]), normal_texts(g["name"])
    return [{k: None if pd.isna(v) else v for k, v in r.items()} for r in g.to_dict("records")]


def _year(r):
    return int(r["jahr"]) if r["jahr"] is not None and 1900 <= r["jahr"] <= 2026 else None


def _total(rows):
    amounts = [r["betrag"] for r in rows if r["betrag"] is not None]
    return math.fsum(amounts) if amounts else None


def _same(a, b):
    return a is b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_funding_report(spark, data_dir):
    groups = {}
    for r in _records(data_dir):
        for level, geber, area in (("funder_area", r["geber"], r["politikbereich"]), ("funder", r["geber"], None),
                                   ("area", None, r["politikbereich"]), ("total", None, None)):
            groups.setdefault((_year(r), level, geber, area), []).append(r)
    got = {tuple(r)[:4]: r for r in FU.funding_report(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for (year, *rest), rows in groups.items():
        r = got[(year, *rest)]
        assert r.grants == len(rows) and r.recipients == len({x["recipient"] for x in rows} - {None})
        before = groups.get((year - 1, *rest)) if year is not None else None
        assert _same(r.amount, _total(rows)) and _same(r.previous_amount, _total(before) if before else None)


def test_funding_by_organisation(spark, data_dir):
    names = dict(map(tuple, unique_official_names(spark, data_dir).select("name_official_normalized", "entity_id_official").collect()))
    official = {r.entity_id_official: r.name_official for r in register_reference(spark, data_dir).collect()}
    groups = {}
    for r in _records(data_dir):
        groups.setdefault(r["recipient"] or names.get(r["name_norm"]), []).append(r)
    got = {r.organisation_id: r for r in FU.funding_by_organisation(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        years, areas = {_year(r) for r in rows} - {None}, Counter(r["politikbereich"] for r in rows if r["politikbereich"] is not None)
        r = got[key]
        assert (r.name_official, r.grants, r.first_year, r.last_year) == (official.get(key), len(rows), min(years, default=None), max(years, default=None))
        assert r.main_policy_area == min(areas, key=lambda a: (-areas[a], a), default=None) and _same(r.amount_total, _total(rows))


def test_recipient_groups(spark, data_dir):
    rows = ingested(spark, data_dir).select("row_id", "name", "anschrift", "empfaengerid").toPandas()
    rows = list(zip(rows["row_id"], normal_texts(rows["name"]), normal_addresses(rows["anschrift"]), normal_texts(rows["empfaengerid"])))
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, name, address, own in rows:
        keys = [("id", own)] if own else []
        collective = name and any(part in name for part in ("verschied", "ausnahmetatbestand", "gesellschaften bürgerlichen rechts"))
        if name and address and not collective and address.strip("- "):
            keys.append((name, address))
        for key in keys:
            parent[root(key)] = root(i)
    least = {}
    for i, *_ in rows:
        least[root(i)] = min(i, least.get(root(i), i))
    got = dict(map(tuple, FU.recipient_groups(spark, data_dir).collect()))
    assert got == {i: least[root(i)] for i, *_ in rows}
