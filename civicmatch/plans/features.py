"""Policy areas under one spelling, and structured columns as model features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicmatch.functions.text import norm_text
from civicmatch.operators.profile import exact_quantile
from civicmatch.plans.modeling import LABEL, split_rows
from civicmatch.session import fresh_output, stage
from civicmatch.sources.tables import read_grants

# Other spellings of a policy area, and the spelling to keep.
AREA_SPELLINGS = {
    "kultur": "Kultur",
    "Bürgerschaftliches Engagement": "Bürgerschaftliches Engagement, Bürgerbeteiligung",
}


def harmonise_policy_areas(spark: SparkSession, data_dir: str, spellings: dict[str, str] | None = None) -> DataFrame:
    """Grants with policy_area, the kept spelling of the published policy area.

    A spelling is replaced if it equals an entry exactly, and only once. The grants are written with the kept
    spelling for training, and the rows changed by each entry are counted on the way, in a table of their own.
    """
    entries = list((AREA_SPELLINGS if spellings is None else spellings).items())
    area = F.col(LABEL)
    kept = F.coalesce(*(F.when(area == old, new) for old, new in entries), area)
    counts = Observation("changed")
    seen = [F.count_if(area == old).alias(f"entry{i}") for i, (old, _) in enumerate(entries)]
    rows = read_grants(spark, data_dir).withColumn("policy_area", kept).observe(counts, F.count("*").alias("rows"), *seen)
    written = stage(rows, "harmonise_policy_areas", "grants")
    spark.createDataFrame([(old, new, counts.get[f"entry{i}"]) for i, (old, new) in enumerate(entries)],
                          "old STRING, new STRING, rows BIGINT").write.parquet(fresh_output(spark, "harmonise_policy_areas", "changed"))
    return written.select("id", LABEL, "policy_area")


def most_frequent(rows: DataFrame, value: Column):
    """The most frequent known value, ties to the smallest."""
    best = rows.select(value.alias("v")).where("v IS NOT NULL").groupBy("v").count().orderBy(F.desc("count"), "v").first()
    return best and best["v"]


def structured(rows: DataFrame, train: DataFrame) -> DataFrame:
    """(row_id, feature, value): amount, kind and year of rows, filled, scaled and one-hot by what `train` shows.

    Without any known amount or category in `train`, nothing fills a gap: the amount is 0, the category has no row.
    """
    clean = lambda df: df.select("row_id", F.when(~F.isnan("betrag"), F.col("betrag")).alias("betrag"), "art_norm", "jahr")
    known, median = clean(train), exact_quantile(clean(train), "betrag", 0.5)
    filled = F.coalesce(F.col("betrag"), F.lit(median), F.lit(0.0))
    mean, spread = known.agg(F.avg(filled), F.stddev_pop(filled)).first()
    amount = (filled - F.lit(mean or 0.0)) / F.lit(spread or 1.0)
    kinds = {c: F.concat(F.lit(f"{name}="), F.coalesce(F.col(c), F.lit(most_frequent(known, F.col(c)))).cast("string"))
             for c, name in (("art_norm", "art"), ("jahr", "jahr"))}
    long = lambda df: df.select("row_id", F.explode(F.array(
        F.struct(F.lit("betrag").alias("feature"), amount.alias("value")),
        *(F.struct(k.alias("feature"), F.lit(1.0).alias("value")) for k in kinds.values()))).alias("f")).select("row_id", "f.*")
    seen = long(known).select("feature").distinct()
    return long(clean(rows)).join(seen, "feature", "left_semi").select("row_id", "feature", "value")


def structured_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, kind of funding and year of all modelling rows as features; all statistics come from training rows."""
    rows = stage(split_rows(spark, data_dir).select("row_id", "split", "betrag", norm_text("art").alias("art_norm"), "jahr"),
                 "structured_features", "rows")
    return structured(rows, rows.where(F.col("split") == "train"))
