"""Normal forms of made-up names and addresses, worked out by hand."""

import pytest

from civicmatch.functions.names import comparison_form, compact_comparison_form
from civicmatch.functions.text import norm_address, norm_text

TEXTS = {
    None: None, "": None, " ,; ": None, "Straße": "strasse", "STRAẞE": "strasse", "„Verein“  am See,": "verein am see",
    "ﬁne\tＡＢ": "fine ab", "l'été`s": "létés", ";a,b;": "a,b", "VR_017": "vr_017",
}
ADDRESSES = {
    "Hauptstr. 10, 10115 Berlin": "hauptstrasse 10, 10115 berlin", "hauptstrasse 10,10115 berlin": "hauptstrasse 10, 10115 berlin",
    "Alte Str., Berlin": "alte strasse, berlin", "Str. des Friedens 5": "strasse des friedens 5", "Lange Str 7 , Ulm": "lange strasse 7, ulm",
    "Strand 1": "strand 1", "Am Str.": "am strasse", "--": "--", ",": None,
}
COMPARISONS = {
    "jugend-hilfe nord e.v.": ("jugend hilfe nord", "jugendhilfe nord"), "muster gmbh & co. kg": ("muster", "muster"),
    "stiftung des bürgerlichen rechts x": ("x", "x"), "gemeinnützige gesellschaft mit beschränkter haftung": ("", ""), "agnes ag": ("agnes", "agnes"),
}


@pytest.mark.parametrize("rule, cases", [(norm_text, TEXTS), (norm_address, ADDRESSES)])
def test_texts_and_addresses(spark, rule, cases):
    rows = spark.createDataFrame([(k,) for k in cases], "raw string").select("raw", rule("raw").alias("form"))
    assert dict(map(tuple, rows.collect())) == cases
    again = rows.select("form", rule("form")).where("form IS NOT NULL").collect()
    assert all(a == b for a, b in again)


def test_comparison_forms(spark):
    rows = spark.createDataFrame([(k,) for k in COMPARISONS], "raw string")
    found = rows.select("raw", comparison_form(rows.raw), compact_comparison_form(rows.raw)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == COMPARISONS
