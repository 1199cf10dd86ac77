"""Containment search against brute-force sets of shingles."""

import random
import re

from civicmatch.llm import decontamination


def shingles(text, length):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


def plain(docs, items):
    found = {}
    for item, text in items:
        length = min(5, len(re.findall(r"\w+", text or "")))
        want = shingles(text, length) if length else set()
        for doc, body in docs:
            held = len(want & shingles(body, length)) / len(want) if want else 0
            if held >= 0.8:
                found[doc, item] = held
    return found


def made_up(seed=2):
    """Invented items, and documents that hold them whole, in part, scattered or not at all."""
    rng = random.Random(seed)
    some = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([5, 8, 14, 30, 70])))) for i in range(25)] + [(90, "Two words"), (91, ""), (92, None)]
    docs = [(-1, None), (-2, ""), (-3, "two WORDS"), (-4, "nothing of this kind. two other words")]
    for i in range(120):
        words = items[rng.randrange(25)][1].upper().split()
        cut = rng.choice([0, 0, 1, 2, len(words) // 6, len(words) // 3])
        body = words[cut:]
        if i % 4 == 0:  # one word changed in the middle
            body[len(body) // 2] = "changed"
        if i % 5 == 0 and len(body) > 40:  # two halves apart
            body[20:20] = some(50)
        docs.append((i, " ".join(some(rng.choice([0, 10, 3000]))) + ", " + "  ".join(body) + "! " + " ".join(some(20))))
    return docs, items


def test_equals_brute_force(spark):
    docs, items = made_up()
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, item_id string")
    b = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in decontamination.contained_items(d, b).collect()}
    want = plain(docs, items)
    assert len(want) > 50 and got == want
    kept = decontamination.drop_contaminated(d, b)
    assert kept.columns == d.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in docs} - {i for i, _ in want}


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six seven"
    d = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    b = spark.createDataFrame([(5, text), (5, text), (None, text)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contained_items(d, b).collect()] == [(1, 5, 1.0)]
    assert [r.doc_id for r in decontamination.drop_contaminated(d, b).collect()] == [None]
    assert decontamination.contained_items(d, b.limit(0)).count() == decontamination.contained_items(d.limit(0), b).count() == 0
