"""Lookup joins against dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assert_unique_key(df: DataFrame, keys: Sequence[str], what: str = "lookup table") -> None:
    """Many-to-one guard: fail when a key occurs twice in the lookup side."""
    dup = df.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"{what} has a repeated key {[dup[0][k] for k in keys]}")


def left_lookup(big: DataFrame, small: DataFrame, big_key: str, small_key: str) -> DataFrame:
    """Left join of a fact table to a dimension keyed by small_key (string).

    A NULL key can never match; instead of letting all such rows hash into one
    shuffle partition, each gets a distinct unmatched key ('\\u0000' + hash of
    the row), which spreads them evenly in a single pass. Catalyst / AQE pick
    broadcast or sort-merge from the measured size of the dimension, and AQE
    splits partitions of skewed real keys.
    """
    salted = F.coalesce(F.col(big_key), F.concat(F.lit("\u0000"), F.xxhash64(*big.columns).cast("string")))
    left = big.withColumn("_join_key", salted)
    right = small.withColumnRenamed(small_key, "_lookup_key")
    return left.join(right, left["_join_key"] == right["_lookup_key"], "left").drop("_join_key", "_lookup_key")
