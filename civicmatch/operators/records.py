"""Record-level operators: stable row ids, normal forms, keep-latest dedupe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmatch.functions.text import norm_address, norm_text

_BUCKET_BITS = 22
_ROW_BITS = 41


def with_row_id(df: DataFrame, columns: Sequence[str], name: str = "row_id") -> DataFrame:
    """Add a BIGINT id that is unique and depends only on the row contents.

    Rows are spread over 2^22 hash buckets of their contents; inside a bucket
    they are numbered in content order. Identical rows are interchangeable, so
    the multiset of (row, id) is the same on every run and independent of file
    splits or partition counts. One shuffle; only exact copies of one row share
    a bucket, so no bucket grows with the data.
    """
    cols = [F.col(c) for c in columns]
    bucket = F.pmod(F.xxhash64(*cols), F.lit(1 << _BUCKET_BITS))
    order = [F.xxhash64(*cols, F.lit(7))] + [c.asc_nulls_first() for c in cols]
    w = Window.partitionBy("_bucket").orderBy(*order)
    return (
        df.withColumn("_bucket", bucket)
        .withColumn(name, F.col("_bucket") * F.lit(1 << _ROW_BITS) + F.row_number().over(w) - 1)
        .drop("_bucket")
    )


def normal_forms(df: DataFrame, name: str = "name", address: str = "anschrift",
                 rid: str = "empfaengerid") -> DataFrame:
    """Add name_norm, anschrift_norm and empfaengerid_norm."""
    return df.withColumns({
        "name_norm": norm_text(name),
        "anschrift_norm": norm_address(address),
        "empfaengerid_norm": norm_text(rid),
    })


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row by `order` (put the newest first).

    Expressed as row_number() = 1; Spark plans it as a WindowGroupLimit below
    the shuffle, so each key's rows are pre-filtered map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def null_safe_distinct_key(columns: Sequence[str]) -> Column:
    """Struct of columns usable as a grouping key (NULLs compare equal)."""
    return F.struct(*[F.col(c) for c in columns])
