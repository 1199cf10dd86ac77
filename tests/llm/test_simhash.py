"""SimHash groups against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest
import xxhash

from civicmatch.llm import simhash
from civicmatch.operators.components import connected_components


def plain_fingerprint(text):
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
             for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, far):
    """Smallest index reachable over pairs within `far` bits, for each value."""
    group = list(range(len(values)))
    for i, j in combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= far and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def made_up_texts():
    """Random words with near copies, repeats and odd texts, all invented for the test."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "One", "one two", "ONE TWO", "ẞtraße É é"]
    for _ in range(12):
        words = [rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(40)) for _ in range(rng.choice([5, 80, 300]))]
        texts.append(" ".join(words))
        for _ in range(4):
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    return texts + ["word " * 60_000]


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints, 2)))}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in got.values()})


@pytest.mark.parametrize("segments, crowd", [(2, 16), (2, 0), (2, 1000), (4, 3), (1, 16)])
def test_chains_and_close_fingerprints_are_linked(spark, segments, crowd):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    values = list({centre, *(centre ^ (1 << i) ^ (1 << j) for i in range(0, 64, 3) for j in range(i, 64, 7)),
                   *(rng.getrandbits(64) for _ in range(30))})
    for _ in range(8):  # a chain of steps of two bits
        values.append(values[-1] ^ 3 << rng.randrange(62))
    values = list(dict.fromkeys(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = simhash.group_fingerprints(table, segments=segments, crowd=crowd)
    roots = dict(found.collect())
    groups = plain_groups(values, 2)
    assert len({(g, roots[s]) for g, s in zip(groups, signed)}) == len(set(groups)) == len(set(roots.values()))


@pytest.mark.parametrize("limits", [{"max_bits": 1}, {"segments": 3}])
def test_odd_limits_are_refused(spark, limits):
    with pytest.raises(ValueError):
        simhash.fingerprint_links(spark.createDataFrame([(1,)], "fingerprint long"), **limits)


def test_only_crowded_segments_are_split(spark):
    """A whole comparison finds exactly the close pairs, in both directions."""
    rng = random.Random(9)
    values = [v for base in (rng.getrandbits(62) for _ in range(20)) for v in (base, base ^ 5, base ^ (1 << 40), base ^ 7 << 20)]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = {(a, b) for a in values for b in values if a != b and (a ^ b).bit_count() <= 2}
    assert {tuple(r) for r in simhash.fingerprint_links(table).collect()} == want


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "quite other words here"), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicate_groups(docs).collect() if r.component_id) == [
        (-1, 2), (2, 2), (2, 2), (3, 3)]
    assert sorted(r.text for r in simhash.keep_one_per_group(docs).collect()) == ["", "a b c d", "quite other words here"]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(7, 7), (None, 3), (100, 101)], "a long, b long")
    assert dict(connected_components(links).collect()) == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
