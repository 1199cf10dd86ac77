"""Refresh of the geocoding cache over made-up addresses and answers."""

import datetime as dt
import json

import pytest

from civicmatch.plans.geocode import latest_answers, pending_addresses
from civicmatch.streaming import geocode_refresh as R
from civicmatch.streaming.progress import StopRequested

AT = dt.datetime(2024, 1, 1)


def test_answers_come_from_known_addresses_in_fixed_batches(spark, tmp_path):
    streets = [f"Weg {i}, {10000 + i} Ort" for i in range(1, 24)]
    grants = spark.createDataFrame([(s,) for s in [*streets, "Allee 5, 20000 Ort", "Nirgends 1, 99999 Ort"]], "anschrift string")
    answer = json.dumps({"status": "OK", "results": [{"formatted_address": "Allee 5, 20000 Ort, Germany", "place_id": "a"}]})
    cache = spark.createDataFrame([("Allee 5 Ort", answer, AT)], R.CACHE_SCHEMA)
    found = [(str(i), "n", json.dumps({"status": "OK", "candidates": [{"place_id": str(i), "formatted_address": f"{s}, Germany"}]}), AT)
             for i, s in enumerate(streets)]
    places = spark.createDataFrame(found, "entity_id_candidate string, name_official_candidate string, response_json string, requested_at timestamp")
    run = lambda **more: R.refresh_geocode_cache(spark, grants, cache, R.lookup(R.known_addresses(cache, places)), str(tmp_path / "state"), 5, **more)
    with pytest.raises(StopRequested):
        run(stop_after_batches=2)
    got = run()
    assert got.count() == 1 + 24 and {r.requested_at for r in got.collect()} == {AT}
    assert [r.anschrift_norm for r in pending_addresses(grants, latest_answers(got)).collect()] == ["nirgends 1, 99999 ort"]
