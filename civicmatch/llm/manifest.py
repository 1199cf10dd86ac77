"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree per group, and the roots of these trees are the
leaves of a tree over all groups. Every `FANOUT` consecutive nodes become the
digest of their concatenated digests, until one node is left. With the digests
next to its way to the root, a row can be checked without the other rows.

Conditional aggregates spread the children of a parent over one column per
slot: all columns together give the parent's digest, and the columns without
the own slot are the siblings. Places in a tree are split into blocks of
`FANOUT ** LEVELS`, so that a block's levels need one shuffle and one sort, no
task holds more than whole blocks, and each further round has that many times
fewer nodes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmatch.session import stage

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT ** LEVELS


def field(value: Column) -> Column:
    """A value as text that no other value gives: '-' for NULL, else its length in bytes, a colon and the value."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_digest(*values: Column) -> Column:
    """SHA-256 over all values of a row, as lowercase hex."""
    return F.sha2(F.concat(*map(field, values)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds `place`, the row's number from 0 in its `tree` by `order`, and `size`, the rows of the tree.

    Rows are dealt over ranges first, so that a tree with most of the rows is numbered by many tasks.
    """
    dealt = stage(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "manifest", "ordered")
    counts = dealt.groupBy("tree", "part").count()
    tree = Window.partitionBy("tree")
    starts = counts.select("tree", "part", F.sum("count").over(tree).alias("size"),
                           (F.sum("count").over(tree.orderBy("part")) - F.col("count")).alias("start"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return dealt.withColumn("place", within).join(starts, ["tree", "part"]).withColumn(
        "place", F.col("place") + F.col("start")).drop("part", "start")


def block_levels(nodes: DataFrame) -> DataFrame:
    """Adds `block`, `path` (the digests left and right of the way through the block) and `top`, the block's digest."""
    runs = [f"run{level}" for level in range(LEVELS, 0, -1)]  # widest first: one sort serves all levels
    rows = nodes.withColumn("block", F.expr(f"place div {BLOCK}")).repartition("tree", "block").withColumns(
        {run: F.expr(f"place div {FANOUT ** int(run[3:])}") for run in runs} | {"top": F.col("digest")})
    steps = []
    for level in range(LEVELS):
        siblings = Window.partitionBy("tree", "block", *runs[:LEVELS - level])
        slot = F.expr(f"place div {FANOUT ** level} % {FANOUT}")
        rows = rows.withColumns({f"slot{i}": F.max(F.when(slot == i, F.col("top"))).over(siblings) for i in range(FANOUT)})
        slots = [F.col(f"slot{i}") for i in range(FANOUT)]
        left = F.concat_ws("", *(F.when(slot > i, c) for i, c in enumerate(slots)))
        right = F.concat_ws("", *(F.when(slot < i, c) for i, c in enumerate(slots)))
        open_ = F.col("size") > FANOUT ** level  # more than one node is left at this level
        steps.append(f"step{level}")
        rows = rows.withColumns({steps[-1]: F.when(open_, F.struct(left.alias("left"), right.alias("right"))),
                                 "top": F.when(open_, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("top"))})
    return rows.select(*nodes.columns, "block", "top", F.filter(F.array(*steps), lambda s: s.isNotNull()).alias("path"))


def with_paths(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Adds `path`, `subroot` (the root of the row's tree) and `root` to nodes of (tree, place, size, digest, ...).

    `crown` continues above the trees: it gets one row per tree, with the root as
    `top`, and returns (tree, path, root). Without it the tree's root is the root.
    """
    blocks = stage(block_levels(nodes), "manifest", "blocks")
    if not blocks.where(F.col("size") > BLOCK).isEmpty():
        above = blocks.where(F.col("place") == F.col("block") * BLOCK).select(
            *(c for c in nodes.columns if c not in ("place", "size", "digest")), F.col("block").alias("place"),
            F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))
        up = with_paths(above, crown).select("tree", F.col("place").alias("block"), F.col("path").alias("more"), "subroot", "root")
        found = blocks.join(up, ["tree", "block"])
    elif crown:
        up = crown(blocks.where("place = 0")).select("tree", F.col("path").alias("more"), "root")
        found = blocks.join(up, "tree").withColumn("subroot", F.col("top"))
    else:
        return blocks.withColumns({"subroot": F.col("top"), "root": F.col("top")}).drop("block", "top")
    return found.withColumn("path", F.concat("path", "more")).drop("block", "top", "more")


def manifest(leaves: DataFrame) -> DataFrame:
    """Adds `path`, `subroot` and `root` to rows of (group_key, row_key, digest, ...).

    One tree per group, its leaves in ascending order of row_key; the groups'
    roots in ascending order of group_key, as bytes. NULL comes first in both,
    and a NULL group is a group of its own. Rows with equal row_key are ordered
    by digest; repeated rows are leaves of their own. An empty table gives an
    empty result. The columns tree, place, size, part, block, top and those of
    this module's steps are taken and must not be in `leaves`.
    """
    def over_groups(trees: DataFrame) -> DataFrame:
        roots = trees.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "group_key", F.col("top").alias("digest"))
        return with_paths(numbered(roots, "group_key")).select(F.col("group").alias("tree"), "path", "root")

    keyed = leaves.withColumn("tree", field(F.col("group_key")))
    return with_paths(numbered(keyed, "row_key", "digest"), over_groups).drop("tree", "place", "size")


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
