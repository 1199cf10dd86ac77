"""Deterministic stratified split and fold assignment without per-class sorts.

Every row gets a pseudo-random 64-bit key u = xxhash64(id, seed). Its exact
rank inside its class is the number of class rows in lower hash buckets (top
16 bits of u; a small (class, bucket) count table) plus its rank inside its own
(class, bucket) group. So even a class holding a third of all rows is ranked by
many small window partitions instead of one task, and the result depends only
on ids and seed, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_SHIFT = 48  # 64 - 16 bucket bits


def rank_within_class(df: DataFrame, label: str, row_id: str, seed: int) -> DataFrame:
    """Adds `rank` (1..n_c) and `class_rows` (n_c) per row."""
    keyed = df.withColumn("_u", F.xxhash64(F.col(row_id), F.lit(seed))) \
        .withColumn("_b", F.shiftright(F.col("_u"), _BUCKET_SHIFT))
    counts = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(label, "_b", (F.sum("_n").over(w) - F.col("_n")).alias("_before"),
                            F.sum("_n").over(Window.partitionBy(label)).alias("class_rows"))
    local = Window.partitionBy(label, "_b").orderBy("_u", row_id)
    ranked = keyed.withColumn("_local", F.row_number().over(local))
    return (ranked.join(offsets, [label, "_b"])
            .withColumn("rank", F.col("_before") + F.col("_local"))
            .drop("_u", "_b", "_local", "_before"))


def test_quotas(counts: DataFrame, label: str, n_col: str, share: float) -> DataFrame:
    """Per class floor or ceil of share * n_c test rows, summing exactly to
    ceil(share * N): the classes with the largest remainders (ties by label)
    get the extra rows. `counts` has one row per class."""
    exact = F.col(n_col) * F.lit(share)
    base = counts.withColumns({"_exact": exact, "_floor": F.floor(exact).cast("bigint")})
    base = base.withColumn("_rem", F.col("_exact") - F.col("_floor"))
    totals = base.agg(F.ceil(F.sum(n_col) * F.lit(share)).cast("bigint").alias("_target"),
                      F.sum("_floor").alias("_floors"))
    w = Window.orderBy(F.desc("_rem"), F.asc(label))  # one row per class
    ordered = base.crossJoin(totals).withColumn("_pos", F.row_number().over(w))
    extra = (F.col("_pos") <= (F.col("_target") - F.col("_floors"))) & (F.col("_rem") > 0)
    return ordered.select(label, (F.col("_floor") + extra.cast("bigint")).alias("quota"))


def stratified_split(df: DataFrame, label: str, row_id: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds split = 'train' / 'test' with exact per-class quotas."""
    ranked = rank_within_class(df, label, row_id, seed)
    counts = ranked.select(label, "class_rows").distinct()
    quotas = test_quotas(counts, label, "class_rows", test_share)
    return (ranked.join(quotas, label)
            .withColumn("split", F.when(F.col("rank") <= F.col("quota"), "test").otherwise("train"))
            .drop("rank", "class_rows", "quota"))


def stratified_folds(df: DataFrame, label: str, row_id: str, k: int, seed: int = 42) -> DataFrame:
    """Adds fold in 1..k; within a class fold sizes differ by at most one."""
    ranked = rank_within_class(df, label, row_id, seed + 1)
    return ranked.withColumn("fold", (F.pmod(F.col("rank") - 1, F.lit(k)) + 1).cast("int")) \
        .drop("rank", "class_rows")
