"""Column profiles, value counts, duplicates and exact / approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmatch.session import stage


def _as_text(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = col + F.lit(0.0)  # -0.0 and 0.0 are one value
    return col.cast("string")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: total, missing, non-null, distinct, duplicated
    rows, singletons, and the table's count of full-row duplicates.

    All columns are stacked into (column_name, value) so the value counts of
    every column come out of a single shuffle with map-side combining.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value"))
        for c in columns
    ])).alias("kv")).select("kv.*")
    per_value = stacked.groupBy("column_name", "value").count()
    per_column = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("missing"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)).alias("non_null"),
        F.count_if(F.col("value").isNotNull()).alias("unique_values"),
        F.count_if(F.col("value").isNotNull() & (F.col("count") == 1)).alias("singletons"),
    )
    whole = df.groupBy(*columns).count().agg(
        F.sum("count").alias("total_rows"),
        (F.sum("count") - F.count(F.lit(1))).alias("full_row_duplicates"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(per_column, "column_name", "left").crossJoin(whole)
        .select(
            "column_name",
            F.col("total_rows").cast("bigint").alias("total_rows"),
            F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
            F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
            F.coalesce("unique_values", F.lit(0)).cast("bigint").alias("unique_values"),
            F.when(F.coalesce("non_null", F.lit(0)) > 0,
                   100.0 * F.col("unique_values") / F.col("non_null")).alias("unique_pct"),
            (F.coalesce("non_null", F.lit(0)) - F.coalesce("unique_values", F.lit(0)))
            .cast("bigint").alias("duplicated_rows"),
            F.coalesce("singletons", F.lit(0)).cast("bigint").alias("singletons"),
            F.coalesce("full_row_duplicates", F.lit(0)).cast("bigint").alias("full_row_duplicates"),
        )
    )


def full_row_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Groups of rows equal in all columns (NULL equals NULL) with copies > 1."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where("copies > 1"))


def exact_quantile(df: DataFrame, column: str, p: float) -> float | None:
    """Exact quantile with linear interpolation between the two order
    statistics around p * (n - 1), without gathering the column in one task.

    Rows are counted per value and the counts written in ranges of values. The
    sizes of the ranges tell which one holds a rank, and running totals within
    it find the value, so only sizes and the two values reach the driver.
    """
    counts = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL").groupBy("v").agg(F.count("*").alias("rows"))
    ranges = stage(counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()), "exact_quantile", "counts")
    sizes = sorted(tuple(r) for r in ranges.groupBy("part").agg(F.sum("rows")).collect())
    n = sum(size for _, size in sizes)
    if n == 0:
        return None

    def value_at(rank: int) -> float:
        for part, size in sizes:
            if rank < size:
                break
            rank -= size
        upto = F.sum("rows").over(Window.partitionBy("part").orderBy("v"))
        return ranges.where(F.col("part") == part).withColumn("upto", upto).where(F.col("upto") > rank).agg(F.min("v")).first()[0]

    pos = p * (n - 1)
    a, b = value_at(int(pos)), value_at(min(int(pos) + 1, n - 1))
    return a + (b - a) * (pos - int(pos))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, min, max, mean and exact median per numeric column (two rows for two
    columns). min / max / mean / n come from one aggregate pass."""
    spark = df.sparkSession
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v), F.min(v), F.max(v), F.avg(v)]
    stats = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(columns):
        n, mn, mx, mean = stats[4 * i: 4 * i + 4]
        median = exact_quantile(df, c, 0.5) if n else None
        rows.append((c, int(n), mn, mx, mean, median))
    return spark.createDataFrame(
        rows, "column_name string, n bigint, min_value double, max_value double, "
              "mean_value double, median_value double")


def grouped_quartiles(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25/50/75 % values per group: bounded sketches, partial
    aggregation, rank error at most n / accuracy; each result is a real value."""
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("q"))
        .select(key, "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                F.col("q")[2].alias("q75"))
    )


def value_share(df: DataFrame, column: str, label: str = "label") -> DataFrame:
    """Rows per non-NULL value and share of all non-NULL rows."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(label)).agg(
        F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    return counts.crossJoin(total).withColumn("share", F.col("rows") / F.col("_total")).drop("_total")


def collapse_tail(shares: DataFrame, tail_share: float, min_support: int, label: str = "label") -> DataFrame:
    """Labels with share below tail_share merge into one 'other (k)' row."""
    head = shares.where(F.col("share") >= tail_share).select(label, "rows", "share")
    tail = (shares.where(F.col("share") < tail_share)
            .agg(F.count(F.lit(1)).alias("k"), F.sum("rows").alias("rows"), F.sum("share").alias("share"))
            .where("k > 0")
            .select(F.concat(F.lit("other ("), F.col("k").cast("string"), F.lit(")")).alias(label),
                    "rows", "share"))
    return (head.unionByName(tail)
            .withColumn("rows", F.col("rows").cast("bigint"))
            .withColumn("low_support", F.col("rows") < min_support))
