"""The Merkle manifest against a plain tree built in Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from civicmatch.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root, and for each node its siblings on the way up as (left, right)."""
    paths = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, joined = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start:start + 3]
            for slot in range(len(run)):
                for i in members[start + slot]:
                    paths[i].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            parents.append(digest(*run))
            joined.append(sum(members[start:start + 3], []))
        nodes, members = parents, joined
    return nodes[0], paths


def plain_manifest(rows):
    """{(group, key, digest): (path, subroot, root)}, with None before every other value."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in groups[g]]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    return {row: (path + above[i], trees[g][0], root)
            for i, g in enumerate(order) for row, path in zip(groups[g], trees[g][1])}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "b": 4, None: 1, "é": 27, "z": 28}, {"hot": 1600, None: 730, "a": 729}])
def test_paths_and_roots_equal_a_plain_tree(spark, sizes):
    rng = random.Random(3)
    rows = [(g, rng.choice([None, *range(n * 2)]) if i % 9 == 0 else i, digest(str(g), str(i)))
            for g, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "group_key string, row_key long, digest string").repartition(5)
    got = manifest.manifest(table).withColumns({"proof": manifest.proof_digest(F.col("path")),
                                                "folded": manifest.folded_root(F.col("digest"), F.col("path")),
                                                "broken": manifest.folded_root(F.lit("x"), F.col("path"))}).collect()
    want = plain_manifest(rows)
    assert len(got) == len(want)
    for r in got:
        path, subroot, root = want[r.group_key, r.row_key, r.digest]
        assert ([tuple(s) for s in r.path], r.subroot, r.root, r.folded) == (path, subroot, root, root)
        assert r.proof == digest(*(left + right for left, right in path))
        assert (r.broken == root) == (r.digest == "x")


def test_fields_do_not_run_into_each_other(spark):
    row = spark.sql("SELECT cast(NULL AS string) a, 'é1' b, 12L c, '' d").select(
        manifest.row_digest(*map(F.col, "abcd")).alias("h")).first()
    assert row.h == digest("-", "3:é1", "2:12", "0:")


def test_repeated_rows_and_empty_tables(spark):
    leaf = digest("same")
    table = spark.createDataFrame([("a", 1, leaf)] * 5, "group_key string, row_key long, digest string")
    rows = manifest.manifest(table).collect()
    root, paths = plain_tree([leaf] * 5)
    assert sorted([tuple(s) for s in r.path] for r in rows) == sorted(paths) and {r.root for r in rows} == {root}
    assert manifest.manifest(table.limit(0)).count() == 0
