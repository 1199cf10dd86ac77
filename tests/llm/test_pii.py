"""Personal data: base spans against plain patterns, the tagger on unseen made-up texts."""

import hashlib
import random
import re

import numpy as np

from civicmatch.llm import pii, tagger

# Made up for the test: no real addresses, cards or numbers.
TEXT = "Mail a.b@mail.example.com, a@b@c.de; 10.0.0.1, 300.1.1.1 and 1.2.3.4.5.6.7.8. Pay 4111-1111 1111 1111 or +1 (988) 555-2485!"


def plain(text):
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    out = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) < 256 or kind == 3 and 9 <= len(digits) <= 15
                    or kind == 2 and 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0):
                out.append((kind, *m.span()))
    return out


def test_base_spans_equal_plain_patterns():
    rng = random.Random(4)
    assert pii.base_spans(TEXT) == plain(TEXT) and len(plain(TEXT)) == 7
    for _ in range(3000):
        text = "".join(rng.choice(["@", ".", "a", "-", "+", " ", "(", "1", "25", "4111111111111111", "5.6", "é", "٣", "%"]) for _ in range(25))
        assert pii.base_spans(text) == plain(text), text


def test_tagger_on_unseen_windows():
    model = pii.trained()
    rows = pii.examples(500, seed=5)
    read = np.zeros((500, tagger.WINDOW), "i4")
    for row, (text, _) in zip(read, rows):
        row[:len(text)] = tagger.codes(text)
    want = np.array([tagger.labels(tagger.WINDOW, spans) for _, spans in rows])
    found = model.decode(read)
    assert (found == want).mean() > 0.96 and (found == want)[want > 0].mean() > 0.9


def test_added_spans_stand_apart_and_are_whole():
    text = "filler words " * 30 + "ring (988) 555-2485 today, " + TEXT
    (base, spans), nothing, empty = pii.find_spans([text, "in 2024 there were 17 of 350", ""], pii.trained())
    start = text.index("(988)")
    assert set(base) == set(plain(text)) <= set(spans) and (3, start, start + 14) in spans
    assert nothing == ([], []) and empty == ([], [])
    assert pii.redacted("call +1 (988) 555-2485.", [(3, 5, 22)]) == "call [PHONE]."


def test_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, TEXT, 9, "x"), (1, TEXT, 9, "x"), (None, None, None, None), (2, "", 0, ""), (3, "7 " * 40_000, 1, "")],
                                 "doc_id long, text string, n_chars long, spans string")
    rows = docs.select("doc_id", pii.spans_found(spark, docs.text).alias("f")).select("doc_id", "f.*").collect()
    assert rows[0] == rows[1] and (rows[0].n_email, rows[0].n_ip, rows[0].n_card, rows[0].n_phone) == (2, 3, 1, 1)
    assert rows[0].base_sha256 == hashlib.sha256(pii.written(plain(TEXT)).encode()).hexdigest()
    assert rows[2].spans == rows[3].spans == ""
    clean = pii.redact(docs)
    assert clean.schema == docs.schema
    first, _, null, *_ = clean.collect()
    assert "example.com" not in first.text and "[CARD]" in first.text and first.n_chars == len(first.text) and null.text is None
    assert pii.redact(docs.limit(0)).count() == 0
