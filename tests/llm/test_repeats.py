"""Removal of repeated passages against brute force, and the order of suffixes."""

import hashlib
import random

import numpy as np

from civicmatch.llm import repeats


def test_suffix_order():
    rng = random.Random(3)
    text = "".join(rng.choice("ab") for _ in range(300)).encode()
    text = text + text[:200] + b"a" * 120 + text[50:260]
    data, starts = np.frombuffer(text, np.uint8), np.arange(len(text) - 50)
    order, strings = repeats.sort_suffixes(data, starts, 50)
    want = [text[i:i + 50] for i in order]
    assert want == sorted(text[i:i + 50] for i in starts)
    assert strings.tolist() == np.cumsum([0] + [a != b for a, b in zip(want, want[1:])]).tolist()


def plain(docs):
    first = {}
    for key, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if key is not None:
                first[data[i:i + 50]] = min(key, first.get(data[i:i + 50], key))
    for key, text in docs:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 49):
            if key is not None and first[data[i:i + 50]] < key:
                gone.update(range(i, i + 50))
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        yield key, len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()


def test_equals_brute_force(spark):
    rng = random.Random(7)
    some = lambda n: " ".join(rng.choice("éin die der und von Wort lang kurz the of and".split()) + str(rng.randrange(30)) for _ in range(n))
    passages = [some(n) for n in (6, 9, 12, 40, 200)] + ["a" * 130, "ab" * 60]
    docs = [(i, " ".join([some(rng.randrange(20)), rng.choice(passages), some(3), rng.choice(passages)[rng.randrange(9):], some(2)])) for i in range(80)]
    docs += [(100, docs[3][1]), (101, docs[3][1]), (101, docs[3][1]), (-5, docs[9][1][7:]), (200, None), (201, ""), (202, "short"), (None, docs[3][1])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, gram string")
    got = repeats.without_repeats(table)
    rows = sorted((tuple(r)[:5] for r in got.collect()), key=str)
    assert rows == sorted(plain(docs), key=str)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got.collect())
    assert repeats.without_repeats(table.limit(0)).count() == 0
