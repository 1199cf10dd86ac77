"""Missing recipient ids are recovered row by row, also where several records share an id."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from civicmatch.plans import modeling as MD
from civicmatch.plans import resolution as RS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_recovered_ids_against_plain_counting(spark, data_dir):
    rows = RS.grant_rows(spark, data_dir)
    compact = rows.select("row_id", RS.compact_comparison_form(rows["name_norm"]).alias("compact"))
    table = rows.join(compact, "row_id").toPandas()
    known = defaultdict(set)
    for r in table.itertuples():
        if not any(map(pd.isna, (r.empfaengerid_norm, r.compact, r.anschrift_standardised))):
            known[r.compact, r.anschrift_standardised].add(r.empfaengerid_norm)
    flags = {r.row_id: r.placeholder for r in RS.placeholder_flags(RS._missing_rows(rows)).collect()}
    want = Counter()
    for r in table.itertuples():
        ids = known.get((r.compact, r.anschrift_standardised), ())
        if r.row_id in flags and not flags[r.row_id] and len(ids) == 1:
            want[r.id, *ids] += 1
    got = Counter((r.id, r.recovered_id) for r in RS.missing_id_recovery_by_name_address(spark, data_dir).collect())
    assert got == want and got

    by_place = RS.place_address_recovery(spark, data_dir).count()
    summary = {r.category: r.rows for r in RS.recovery_summary(spark, data_dir).collect()}
    assert sum(summary.values()) == len(flags)
    assert summary.get("exact_name_address", 0) <= got.total() and summary.get("place_address", 0) <= by_place


def test_modeling_table_has_every_kept_record_once(spark, data_dir):
    kept = MD.modeling_duplicates(spark, data_dir).where("NOT removed").select("row_id").toPandas().row_id
    got = MD.build_modeling_data(spark, data_dir).toPandas()
    assert sorted(got.row_id) == sorted(kept)
    assert (got.betrag_log.isna() == ~(got.betrag >= 0)).all()
