"""Recipient analysis: how reliably ids, names, addresses and years determine
each other, per-id profiles, address changes and (name, address) collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.functions.text import norm_address, norm_text
from civicmatch.operators.dependency import (
    address_changes, dependency_scores as _scores, id_collisions,
    recipient_profile as _profile, recipient_year_profile as _year_profile,
)
from civicmatch.session import fresh_output
from civicmatch.sources.tables import read_table, require_columns

REQUIRED = ["name", "anschrift", "empfaengerid", "jahr"]

# (determinants label, determinant columns, dependent column) on normal forms.
NORMALIZED_DEPENDENCIES = [
    ("empfaengerid", ["empfaengerid"], "name_norm"),
    ("empfaengerid", ["empfaengerid"], "anschrift_norm"),
    ("empfaengerid,jahr", ["empfaengerid", "jahr"], "anschrift_norm"),
    ("name_norm,anschrift_norm", ["name_norm", "anschrift_norm"], "empfaengerid"),
]


def recipient_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four recipient fields in normal form; empfaengerid replaced by its
    normal form, raw values kept alongside."""
    g = read_table(spark, data_dir, "grants")
    require_columns(g, REQUIRED)
    return g.select(
        "id", "jahr",
        F.col("name").alias("name_raw"), F.col("anschrift").alias("anschrift_raw"),
        F.col("empfaengerid").alias("empfaengerid_raw"),
        norm_text("name").alias("name_norm"),
        norm_address("anschrift").alias("anschrift_norm"),
        norm_text("empfaengerid").alias("empfaengerid"),
    )


def _scores_table(frame: DataFrame) -> DataFrame:
    specs = [(f"{label}\u0000{dep}", dets, dep) for label, dets, dep in NORMALIZED_DEPENDENCIES]
    out = _scores(frame, specs)
    parts = F.split(F.col("relation"), "\u0000")
    return out.select(parts[0].alias("determinants"), parts[1].alias("dependent"),
                      "usable_rows", "score")


def dependency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores_table(recipient_frame(spark, data_dir))


def recipient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(recipient_frame(spark, data_dir), rid="empfaengerid")


def recipient_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _year_profile(recipient_frame(spark, data_dir), rid="empfaengerid")


def address_changes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_changes(recipient_year_profile(spark, data_dir))


def name_address_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return id_collisions(recipient_frame(spark, data_dir), rid="empfaengerid")


def consistency_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = recipient_frame(spark, data_dir)
    raw = frame.select("jahr", F.col("name_raw").alias("name"), F.col("anschrift_raw").alias("anschrift"),
                       F.col("empfaengerid_raw").alias("empfaengerid"))
    norm = frame.select("jahr", F.col("name_norm").alias("name"), F.col("anschrift_norm").alias("anschrift"),
                        "empfaengerid")
    specs = [
        ("empfaengerid -> name", ["empfaengerid"], "name"),
        ("empfaengerid -> anschrift", ["empfaengerid"], "anschrift"),
        ("empfaengerid,jahr -> anschrift", ["empfaengerid", "jahr"], "anschrift"),
        ("name,anschrift -> empfaengerid", ["name", "anschrift"], "empfaengerid"),
    ]
    before = _scores(raw, specs).select("relation", F.col("score").alias("score_raw"))
    after = _scores(norm, specs).select("relation", F.col("score").alias("score_normalized"))
    return (before.join(after, "relation")
            .withColumn("difference", F.col("score_normalized") - F.col("score_raw")))


def recipient_year_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, the row count and distinct years of its id (NULL ids are one
    group). Aggregated per id with map-side combining, then joined back; AQE
    turns the join into a broadcast when the per-id table is small and splits
    skewed id partitions otherwise."""
    frame = recipient_frame(spark, data_dir).select("id", "jahr", F.col("empfaengerid").alias("k"))
    per_year = frame.groupBy("k", "jahr").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_year.groupBy("k").agg(F.sum("n").cast("bigint").alias("id_rows"),
                                        F.count("jahr").alias("id_years"))
    joined = frame.join(per_id.withColumnRenamed("k", "k2"), F.col("k").eqNullSafe(F.col("k2")))
    return joined.select("id", F.col("k").alias("empfaengerid_norm"), "id_rows", "id_years")


def recipient_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole recipient analysis. The normal forms are computed once and written,
    so the Python normaliser runs once per row; the four detail tables and the
    twelve-metric summary are written next to it. Returns the summary."""
    frame = recipient_frame(spark, data_dir).select("jahr", "name_norm", "anschrift_norm", "empfaengerid")
    base_path = fresh_output(spark, "recipient_relationships", "normalized")
    frame.write.parquet(base_path)
    frame = spark.read.parquet(base_path)

    profile = _profile(frame, rid="empfaengerid")
    year_profile = _year_profile(frame, rid="empfaengerid")
    changes = address_changes(year_profile)
    collisions = id_collisions(frame, rid="empfaengerid")
    written = {}
    for name, df in [("recipient_profile", profile), ("recipient_year_profile", year_profile),
                     ("address_changes_by_year", changes), ("name_address_id_collisions", collisions)]:
        path = fresh_output(spark, "recipient_relationships", name)
        df.write.parquet(path)
        written[name] = spark.read.parquet(path)

    counts = frame.agg(F.count(F.lit(1)).alias("rows_total"),
                       F.count("empfaengerid").alias("rows_with_empfaengerid"),
                       F.count_distinct("empfaengerid").alias("unique_empfaengerid"))
    multi = written["recipient_profile"].agg(
        F.count_if(F.col("names") > 1).alias("ids_with_multiple_names"),
        F.count_if(F.col("addresses") > 1).alias("ids_with_multiple_addresses"),
        F.count_if(F.col("years") > 1).alias("ids_observed_in_multiple_years"))
    changed = written["address_changes_by_year"].agg(
        F.count_distinct("empfaengerid").alias("ids_with_address_change_across_years"))
    coll = written["name_address_id_collisions"].agg(
        F.count(F.lit(1)).alias("name_address_pairs_linked_to_multiple_ids"))
    scores = _scores_table(frame).collect()
    metric_of = {
        ("empfaengerid", "name_norm"): "id_to_name_row_agreement",
        ("empfaengerid", "anschrift_norm"): "id_to_address_row_agreement",
        ("empfaengerid,jahr", "anschrift_norm"): "id_and_year_to_address_row_agreement",
        ("name_norm,anschrift_norm", "empfaengerid"): "name_and_address_to_id_row_agreement",
    }
    wide = counts.crossJoin(multi).crossJoin(changed).crossJoin(coll).first().asDict()
    score_values = {metric_of[(r["determinants"], r["dependent"])]: r["score"] for r in scores}
    order = ["rows_total", "rows_with_empfaengerid", "unique_empfaengerid",
             "id_to_name_row_agreement", "id_to_address_row_agreement",
             "id_and_year_to_address_row_agreement", "name_and_address_to_id_row_agreement",
             "ids_with_multiple_names", "ids_with_multiple_addresses", "ids_observed_in_multiple_years",
             "ids_with_address_change_across_years", "name_address_pairs_linked_to_multiple_ids"]
    values = {**{k: float(v) for k, v in wide.items()}, **score_values}
    summary = spark.createDataFrame([(m, values[m]) for m in order], "metric string, value double")
    path = fresh_output(spark, "recipient_relationships", "summary")
    summary.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)
