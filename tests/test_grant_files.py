"""Import of semicolon-separated grant files. All records are made up for the test."""

import pytest

from civicmatch.sources import grant_files
from civicmatch.sources.tables import GRANT_COLUMNS

NAMES = ['Verein "Hügel"; Süd', " außen blank ", "Zeile eins\nZeile zwei\n\n\"x\";y", "C:\\neu\\", "\t", '"', "a;b", "ende\\\"", "", None]


def written(path, rows, columns=GRANT_COLUMNS):
    quoted = lambda v: "" if v is None else '"' + str(v).replace('"', '""') + '"' if set(str(v)) & set(';"\n') else str(v)
    path.write_bytes("\n".join([";".join(columns), *(";".join(quoted(r[c]) for c in columns) for r in rows)]).encode() + b"\n")
    return str(path)


def made_up_rows(n):
    return [dict(zip(GRANT_COLUMNS, [i, NAMES[i % len(NAMES)], "Amt", None, 2020, "Weg 1, 12345 Ort", "Sport", NAMES[i // 7 % len(NAMES)],
                                     None if i % 5 == 0 else i / 4, "vr_1"])) for i in range(n)]


@pytest.mark.parametrize("block", [None, 300])
def test_files_come_back_unchanged(spark, tmp_path, block):
    rows = made_up_rows(400)
    written(tmp_path / "a.csv", rows[:250])
    written(tmp_path / "b.csv", rows[250:], GRANT_COLUMNS[::-1])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if block:  # blocks end inside records and quoted fields
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
        got = grant_files.read_grant_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [tuple(None if r[c] == "" else r[c] for c in GRANT_COLUMNS) for r in rows]
    assert sorted(map(tuple, got), key=lambda r: r[0]) == want


def test_malformed_files_are_refused(spark, tmp_path):
    row = made_up_rows(1)[0] | {"name": "x"}
    read = lambda path: grant_files.read_grant_files(spark, path).collect()
    with pytest.raises(ValueError, match=r"\['betrag', 'art'\]|\['art', 'betrag'\]"):
        read(written(tmp_path / "few.csv", [row], [c for c in GRANT_COLUMNS if c not in ("betrag", "art")]))
    for name, old, new in [("number", b";2020;", b";20x0;"), ("fields", b";2020;", b";2020;;"), ("bytes", b";Amt;", b";A\xffmt;")]:
        path = tmp_path / f"{name}.csv"
        written(path, [row])
        path.write_bytes(path.read_bytes().replace(old, new))
        with pytest.raises(Exception, match="MALFORMED|UTF"):
            read(str(path))
