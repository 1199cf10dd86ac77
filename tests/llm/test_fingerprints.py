"""Order MinHash fingerprints against a plain version, and how they follow edits."""

import random

import pytest
from pyspark.sql import functions as F

from civicmatch.llm import fingerprints as fp


def prose(rng, n):
    """Words invented for the test."""
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(30)) for _ in range(n)]


def texts():
    rng = random.Random(8)
    return [None, "", " \t\n", "one", "one two", "a b c", "same " * 500, "a b " * 40, "é ÿ 漢字 \U0001F600 x",
            " ".join(prose(rng, 40)), "\n".join(prose(rng, 900)), "x" * 50_000]


def plain_parts(spark, text):
    """The parts of a fingerprint by a list of (bin, hash, place) per item; only the hash function is Spark's."""
    words = (text or "").strip(" \t\r\n").split() or [""]
    kmers = [tuple(words[i:i + fp.KMER]) for i in range(max(1, len(words) - fp.KMER + 1))]
    def hashes(rows):
        fields = ", ".join(f"c{i} {'string' if isinstance(rows[0][0], str) else t}" for i, t in enumerate(["long", "int", "string"][:max(map(len, rows))]))
        table = spark.createDataFrame([(*r, *[None] * (max(map(len, rows)) - len(r))) for r in rows], fields)
        return [r[0] for r in table.select(F.xxhash64(*table.columns)).collect()]
    upper = [(h % 2**64) >> 31 for h in hashes(kmers)]
    seen, items = {}, []
    for place, h in enumerate(upper):
        seen[h] = seen.get(h, -1) + 1
        items.append((h, seen[h], place))
    numbered = sorted(((h % 2**64) >> 31, place) for h, (_, _, place) in zip(hashes([(h, n) for h, n, _ in items]), items))
    bins = {}
    for h, place in numbered:
        bins.setdefault(h >> 33 - 7, []).append((place, h))
    order = {b: [h for _, h in sorted(found[:fp.TUPLE])] for b, found in bins.items()}
    arrays = spark.createDataFrame([(b, hs) for b, hs in order.items()], "b int, hs array<long>")
    return {(r.b, r.h % 2**13) for r in arrays.select("b", F.xxhash64("hs").alias("h")).collect()}


@pytest.mark.parametrize("text", ["one", "a b " * 40, " ".join(prose(random.Random(4), 300))])
def test_parts_equal_a_plain_version(spark, text):
    got = fp.with_fingerprint(spark.createDataFrame([(text,)], "text string"), F.col("text")).first().fingerprint
    parts = [int(got[i:i + 5], 16) for i in range(0, len(got), 5)]
    assert {(p >> 13, p % 2**13) for p in parts} == plain_parts(spark, text) and len(parts) == len(set(parts))


def test_odd_texts_repeats_and_other_columns(spark):
    rows = [(i % len(texts()), t, "kept") for i, t in enumerate(texts() * 2)]
    table = spark.createDataFrame(rows, "`doc.id` long, text string, words string").repartition(5)
    found = fp.with_fingerprint(table, F.col("text"))
    assert found.columns == ["doc.id", "text", "words", "fingerprint"]
    prints = {}
    for r in found.collect():
        prints.setdefault(r["doc.id"], set()).add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values())  # equal texts, equal fingerprints
    assert prints[0] == prints[1] == prints[2] and len(set.union(*prints.values())) == len(texts()) - 2
    assert fp.with_fingerprint(table.limit(0), F.col("text")).count() == 0


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(6)
    words = prose(rng, 2000)
    few, many = words[:], words[:]
    for edited, n in ((few, 20), (many, 300)):
        for place in rng.sample(range(2000), n):
            edited[place] = "changed"
    shuffled = [w for start in rng.sample(range(0, 2000, 4), 500) for w in words[start:start + 4]]
    versions = {"same": words, "few": few, "many": many, "shuffled": shuffled, "other": prose(rng, 2000)}
    table = spark.createDataFrame([(k, " ".join(words), " ".join(v)) for k, v in versions.items()], "k string, a string, b string")
    both = fp.with_fingerprint(fp.with_fingerprint(table, F.col("a"), "fa"), F.col("b"), "fb")
    got = dict(both.select("k", fp.likeness(F.col("fa"), F.col("fb"))).collect())
    assert got["same"] == 1 and got["same"] > got["few"] > got["many"] > got["other"] and got["other"] < 0.05
    assert got["many"] > got["shuffled"]
