"""Connected components of a graph of links, by alternating star steps.

Each step hooks nodes to the smallest neighbour they know, so that paths halve
and a component ends as a star round its smallest node. Every step is a grouped
minimum and a join, so no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmatch.session import stage


def _hooked(links: DataFrame, smaller: DataFrame) -> DataFrame:
    """Links from the far ends of `links` to the smallest node next to their near end."""
    return links.join(smaller, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; `links` has two long columns.

    root is the smallest node of the component. Links with a NULL end and links
    of a node to itself say nothing and are left out; repeated links count once.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = stage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        a.isNotNull() & b.isNotNull()).where("a <> b").distinct(), "components", "links")
    mark = None
    while True:
        # Larger neighbours move to the smallest node that their hub can see ...
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = _hooked(both.where("b > a"), least).where("a <> b").distinct()
        # ... then the smaller neighbours of a node join the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _hooked(large, least).unionByName(least.select("a", F.col("least").alias("b")))
        now = stage(small.where("a <> b").distinct(), "components", "links")
        before, mark = mark, now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
