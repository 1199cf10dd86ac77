"""Spelling variants against a brute-force comparison of all words."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmatch.llm import spelling


def near(a, b):
    """Whether exactly one inserted, deleted or replaced letter separates two words."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(words, min_length=7, min_count=2, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_length and n >= min_count}
    found = {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        found[w] = (best if best and counts[best] >= ratio * n else None, n, len(others))
    def root(w):
        return root(found[w][0]) if found[w][0] else w
    return {w: (form, root(w), n, k, counts.get(form)) for w, (form, n, k) in found.items()}


def made_up_words():
    """Words and misspellings invented for the test, with chains of ever rarer forms and tied counts."""
    rng = random.Random(11)
    stems = ["".join(rng.choices("abeinrstéÿ", k=rng.randrange(6, 12))) for _ in range(25)]
    words = ["aaaaaaaa"] * 1500 + ["aaaaaaab"] * 140 + ["aaaaaabb"] * 12 + ["aaaaabbb"] * 2 + ["aaaaaaa"] * 150 + ["zzzzzzz"] * 30
    words += ["zzzzzzy"] * 30 + ["zzzzzyy"] * 3 + [None, "", "short"] * 4
    for stem in stems:
        words += [stem] * rng.choice([1, 2, 40])
        for _ in range(12):
            place = rng.randrange(len(stem))
            words += [stem[:place] + rng.choice(["", stem[place] * 2, "x", "é"]) + stem[place + 1:]] * rng.choice([1, 2, 3, 30])
    return words


def rows_of(table):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in table.collect()}


def test_variants_equal_brute_force(spark):
    words = made_up_words()
    table = spark.createDataFrame([(w, "x") for w in words], "word string, n string").repartition(6)
    got = spelling.variants(table)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain_variants(words)
    assert rows_of(got) == want and any(v[1] != v[0] and v[0] for v in want.values())


def test_full_filters_lose_nothing(spark):
    """With one cell per length nearly every probe hits, and the join must remove what is false."""
    counts = {w: n for w, n in Counter(made_up_words()).items() if w}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = Counter((r.word, r.near, r.n) for r in spelling.near_words(vocabulary, max_cells=1).collect())
    assert got == Counter((a, b, counts[b]) for a in counts for b in counts if near(a, b))


def test_filters_hold_every_word_and_few_others(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(6000)]
    cells = spelling.bloom_filters(spark.createDataFrame([(w,) for w in set(words[:3000])], "word string"))[9]
    codes = np.array(words).view("u4").reshape(-1, 9)
    cell, bits = spelling._cells(spelling._sums(codes)[:, -1], len(cells))
    hit = cells[cell] & bits == bits
    assert hit[:3000].all() and hit[3000:].mean() < 0.05


def test_words_in_texts(spark):
    text = "ÄRGER Über-Größe, l'été ÿĀx 12ab\tABC\n"
    row = spark.createDataFrame([(text, None)], "a string, b string").select(
        spelling.words_in(F.col("a")).alias("a"), spelling.words_in(F.col("b")).alias("b")).first()
    assert row.a == ["Ärger", "Über", "größe", "l", "été", "ÿ", "x", "ab", "abc"] and row.b == []


@pytest.mark.parametrize("rows", [[], [(None,)], [("single1",)]])
def test_tables_without_a_vocabulary(spark, rows):
    assert spelling.variants(spark.createDataFrame(rows, "word string")).count() == 0
