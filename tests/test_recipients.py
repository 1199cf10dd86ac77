import pandas as pd
import pytest

from civicmatch.plans import grants as G
from civicmatch.plans import recipients as R
from helpers import assert_same_rows, rows_of_spark, _norm, _key
from tables import dependency, normal_addresses, normal_texts, read


def _frame(d):
    g = read(d, "grants")
    return pd.DataFrame({
        "id": g["id"], "jahr": g["jahr"].astype("Int64"),
        "name": g["name"], "anschrift": g["anschrift"], "raw_id": g["empfaengerid"],
        "name_norm": normal_texts(g["name"]), "anschrift_norm": normal_addresses(g["anschrift"]),
        "empfaengerid": normal_texts(g["empfaengerid"]),
    })


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_dependency_scores(spark, data_dir):
    f = _frame(data_dir)
    want = []
    for label, dets, dep in R.NORMALIZED_DEPENDENCIES:
        n, s = dependency(f, dets, dep)
        want.append((label, dep, n, s))
    assert_same_rows(rows_of_spark(R.dependency_scores(spark, data_dir)), _sorted(want), "dependency_scores")


def test_profiles(spark, data_dir):
    f = _frame(data_dir)
    k = f.dropna(subset=["empfaengerid"])
    prof = k.groupby("empfaengerid").agg(rows=("id", "size"), years=("jahr", "nunique"),
                                         names=("name_norm", "nunique"), addresses=("anschrift_norm", "nunique"))
    want = _sorted(prof.reset_index().itertuples(index=False))
    assert_same_rows(rows_of_spark(R.recipient_profile(spark, data_dir)), want, "recipient_profile")

    ky = k.dropna(subset=["jahr"])

    def mode(s):
        s = s.dropna()
        if s.empty:
            return None
        c = s.value_counts()
        return sorted(c[c == c.max()].index)[0]

    rows = []
    for (rid, year), grp in ky.groupby(["empfaengerid", "jahr"]):
        rows.append((rid, int(year), len(grp), grp["name_norm"].nunique(), grp["anschrift_norm"].nunique(),
                     mode(grp["name_norm"]), mode(grp["anschrift_norm"])))
    assert_same_rows(rows_of_spark(R.recipient_year_profile(spark, data_dir)), _sorted(rows),
                     "recipient_year_profile")

    yp = pd.DataFrame(rows, columns=["rid", "jahr", "rows", "n", "a", "rn", "ra"])
    dist = yp.groupby("rid")["ra"].nunique()
    changed = dist[dist > 1]
    want = [(r.rid, r.jahr, r.ra, int(changed[r.rid])) for r in yp.itertuples() if r.rid in changed.index]
    assert_same_rows(rows_of_spark(R.address_changes_by_year(spark, data_dir)), _sorted(want),
                     "address_changes_by_year")


def test_collisions_and_spread(spark, data_dir):
    f = _frame(data_dir)
    u = f.dropna(subset=["name_norm", "anschrift_norm", "empfaengerid"])
    want = []
    for (n, a), grp in u.groupby(["name_norm", "anschrift_norm"]):
        ids = sorted(set(grp["empfaengerid"]))
        if len(ids) > 1:
            want.append((n, a, len(ids), len(grp), " | ".join(ids)))
    assert_same_rows(rows_of_spark(R.name_address_id_collisions(spark, data_dir)), _sorted(want),
                     "name_address_id_collisions")

    key = f["empfaengerid"].fillna("\u0000null")
    rows_per = key.map(key.value_counts())
    years_per = key.map(f.groupby(key)["jahr"].nunique())
    want = _sorted(zip(f["id"], f["empfaengerid"], rows_per, years_per))
    assert_same_rows(rows_of_spark(R.recipient_year_spread(spark, data_dir)), want, "recipient_year_spread")


def test_summary_has_twelve_metrics(spark, data_dir):
    rows = {r["metric"]: r["value"] for r in R.recipient_relationships(spark, data_dir).collect()}
    assert len(rows) == 12
    f = _frame(data_dir)
    assert rows["rows_total"] == len(f)
    assert rows["unique_empfaengerid"] == f["empfaengerid"].nunique()
    _, s = dependency(f, ["empfaengerid"], "name_norm")
    assert abs(rows["id_to_name_row_agreement"] - s) < 1e-12
