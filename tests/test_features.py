"""Kept spellings of policy areas and structured features, by hand-made rows and plain statistics."""

import math
import statistics
from collections import defaultdict

import pytest

from civicmatch.plans import features as FT
from civicmatch.plans.modeling import split_rows
from tables import normal_texts, read


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_policy_areas_are_replaced_once_and_exactly(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    areas = read(path, "grants").politikbereich.dropna()
    first, second = areas.value_counts().index[:2]
    got = FT.harmonise_policy_areas(spark, path, {first: second, second: "neu", first.upper() + "x": "nie"}).toPandas()
    want = areas.map(lambda a: {first: second, second: "neu"}.get(a, a))
    assert len(got) == len(read(path, "grants"))
    assert sorted(got.policy_area.dropna()) == sorted(want) and (got.politikbereich.isna() == got.policy_area.isna()).all()
    same = FT.harmonise_policy_areas(spark, path, {}).toPandas()
    assert (same.policy_area.fillna("") == same.politikbereich.fillna("")).all()


def test_structured_features_by_hand(spark):
    schema = "row_id BIGINT, betrag DOUBLE, art_norm STRING, jahr INT"
    train = spark.createDataFrame([(1, 1.0, "a", 2020), (2, None, None, 2021), (3, 3.0, "b", None), (4, math.nan, "b", 2021), (5, 8.0, "a", 2020)], schema)
    test = spark.createDataFrame([(6, None, "new", 2021), (7, 3.6, None, 1999)], schema)
    amounts = [1.0, 3.0, 3.0, 3.0, 8.0]
    mean, spread = statistics.mean(amounts), statistics.pstdev(amounts)
    got = defaultdict(dict)
    for r in FT.structured(train.unionByName(test), train).collect():
        got[r.row_id][r.feature] = round(r.value, 9)
    kinds = {1: ("a", 2020), 2: ("a", 2021), 3: ("b", 2020), 4: ("b", 2021), 5: ("a", 2020), 6: (None, 2021), 7: ("a", None)}
    for row, amount in zip(range(1, 8), [*amounts, 3.0, 3.6]):
        art, jahr = kinds[row]
        assert got[row] == {"betrag": round((amount - mean) / spread, 9)} | ({f"art={art}": 1} if art else {}) | ({f"jahr={jahr}": 1} if jahr else {})


def test_structured_features_of_the_table(spark, sf001):
    train = {r.row_id for r in split_rows(spark, sf001).where("split = 'train'").collect()}
    got = FT.structured_features(spark, sf001).toPandas()
    inside = got[got.row_id.isin(train)]
    assert (inside.groupby("row_id").size() == 3).all() and inside.row_id.nunique() == len(train)
    amounts = inside[inside.feature == "betrag"].value
    assert abs(amounts.mean()) < 1e-9 and abs(amounts.std(ddof=0) - 1) < 1e-9
    assert {f[4:] for f in got.feature if f.startswith("art=")} <= set(normal_texts(read(sf001, "grants").art))
