"""Official register: listing-page extraction, accumulated snapshot, lookup
table keyed by normalised registration id, and the grant-register join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.functions.text import norm_text
from civicmatch.operators.joins import assert_unique_key, left_lookup
from civicmatch.operators.records import keep_latest
from civicmatch.sources.listing_pages import last_page, page_records
from civicmatch.sources.tables import read_grants, read_table

SNAPSHOT_COLUMNS = ["transparenz_detail_id", "name", "empfaengerid", "letzte_datenaktualisierung",
                    "detail_url", "source_page", "crawled_at"]


def register_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_records(read_table(spark, data_dir, "listing_pages")).drop("fetched_at")


def register_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_page(read_table(spark, data_dir, "listing_pages"))


def snapshot_of(register: DataFrame) -> DataFrame:
    """Latest crawl per detail id (ties: larger source_page, then larger name)."""
    latest = keep_latest(register, ["transparenz_detail_id"],
                         [F.desc("crawled_at"), F.desc("source_page"), F.desc("name")])
    return latest.select(*SNAPSHOT_COLUMNS)


def register_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = snapshot_of(read_table(spark, data_dir, "org_register"))
    return snap.orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("empfaengerid"))


def reference_of(snapshot: DataFrame) -> DataFrame:
    """One row per normalised registration id; several entries for one id keep
    the smallest detail id."""
    ref = snapshot.select(
        norm_text("empfaengerid").alias("entity_id_official"),
        F.col("name").alias("name_official"),
        norm_text("name").alias("name_official_normalized"),
        "transparenz_detail_id",
    ).where(F.col("entity_id_official").isNotNull())
    return keep_latest(ref, ["entity_id_official"], [F.asc("transparenz_detail_id")])


def register_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_of(snapshot_of(read_table(spark, data_dir, "org_register")))


def join_register(grants: DataFrame, reference: DataFrame, check: bool = True) -> DataFrame:
    """Grant rows (with empfaengerid_norm) left-joined to the register lookup."""
    ref = reference.select("entity_id_official", "name_official", "name_official_normalized")
    if check:
        assert_unique_key(ref, ["entity_id_official"], "register reference")
    joined = left_lookup(grants, ref.withColumn("_found", F.lit(True)), "empfaengerid_norm",
                         "entity_id_official")
    return joined.withColumn("id_found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def grants_register_join(spark: SparkSession, data_dir: str) -> DataFrame:
    g = read_grants(spark, data_dir).select("id", "name", norm_text("empfaengerid").alias("empfaengerid_norm"))
    return join_register(g, register_reference(spark, data_dir)).select(
        "id", "name", "empfaengerid_norm", "id_found", "name_official", "name_official_normalized")


def unique_names_of(reference: DataFrame) -> DataFrame:
    return (reference.where(F.col("name_official_normalized").isNotNull())
            .groupBy("name_official_normalized")
            .agg(F.count_distinct("entity_id_official").alias("_ids"),
                 F.min("entity_id_official").alias("entity_id_official"))
            .where("_ids = 1").drop("_ids"))


def unique_official_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_names_of(register_reference(spark, data_dir))


def exact_name_fill_of(norm_grants: DataFrame, unique_names: DataFrame) -> DataFrame:
    """Rows without id whose name_norm equals a unique official name."""
    rows = norm_grants.select("id", "name_norm", "empfaengerid_norm").where(
        F.col("empfaengerid_norm").isNull() & F.col("name_norm").isNotNull())
    return rows.join(unique_names, rows["name_norm"] == unique_names["name_official_normalized"]).select(
        "id", "name_norm", F.col("entity_id_official").alias("filled_id"),
        F.lit("exact_official_name_without_id").alias("method"), F.lit(0.95).alias("confidence"))


def exact_official_name_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    g = read_grants(spark, data_dir).select(
        "id", norm_text("name").alias("name_norm"), norm_text("empfaengerid").alias("empfaengerid_norm"))
    return exact_name_fill_of(g, unique_official_names(spark, data_dir))


def register_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    from civicmatch.streaming.register_refresh import refresh_register
    return refresh_register(spark, read_table(spark, data_dir, "listing_pages"),
                            read_table(spark, data_dir, "org_register"))


def changes_of(before: DataFrame, after: DataFrame, grants: DataFrame) -> DataFrame:
    """What became of every register entry between a snapshot and newly read pages.

    An entry that is missing is gone only if its page was read; otherwise it is unread.
    """
    newest = keep_latest(after, ["transparenz_detail_id"], [F.desc_nulls_last("source_page"), F.desc("page_id")])
    fields = {"name": "name", "empfaengerid": "empfaengerid", "letzte_datenaktualisierung": "updated"}

    def side(df: DataFrame, suffix: str) -> DataFrame:
        return df.select("transparenz_detail_id", F.lit(True).alias(f"in_{suffix}"), norm_text("empfaengerid").alias(f"id_{suffix}"),
                         *(F.col(c).alias(f"{new}_{suffix}") for c, new in fields.items()))

    read = after.select(F.col("source_page").alias("page"), F.lit(True).alias("page_read")).distinct()
    old = side(before, "before").join(before.select("transparenz_detail_id", "source_page"), "transparenz_detail_id")
    old = old.join(read, old["source_page"].eqNullSafe(read["page"]), "left").drop("source_page", "page")
    both = old.join(side(newest, "after"), "transparenz_detail_id", "full")
    plain = lambda c: F.trim(F.regexp_replace(c, r"(?U)\s+", " "))
    same = (plain("name_before").eqNullSafe(plain("name_after"))
            & F.col("id_before").eqNullSafe(F.col("id_after")))
    change = (F.when(F.col("in_before").isNull(), "new")
              .when(F.col("in_after").isNull(), F.when(F.col("page_read"), "gone").otherwise("unread"))
              .when(~same, "changed")
              .when(~F.col("updated_before").eqNullSafe(F.col("updated_after")), "updated").otherwise("same"))
    counts = (grants.where("empfaengerid IS NOT NULL").groupBy("empfaengerid").agg(F.count("*").alias("n"))
              .groupBy(norm_text("empfaengerid").alias("id")).agg(F.sum("n").alias("n")))
    other = F.when(~F.col("id_after").eqNullSafe(F.col("id_before")), F.col("id_after"))
    both = both.withColumns({"change": change, "id_after": other})
    for suffix in ("before", "after"):
        both = left_lookup(both, counts.select("id", F.col("n").alias(f"n_{suffix}")), f"id_{suffix}", "id")
    return both.select(
        "transparenz_detail_id", "change", *(f"{new}_{suffix}" for new in fields.values() for suffix in ("before", "after")),
        (F.coalesce("n_before", F.lit(0)) + F.coalesce("n_after", F.lit(0))).alias("grant_rows"))


def register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed and missing register entries, and the number of grant rows that each concerns."""
    return changes_of(register_snapshot(spark, data_dir), register_page_records(spark, data_dir), read_grants(spark, data_dir))


REGISTER_SNAPSHOT_SQL = """
SELECT transparenz_detail_id, name, empfaengerid, letzte_datenaktualisierung, detail_url,
       source_page, crawled_at
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transparenz_detail_id
                               ORDER BY crawled_at DESC, source_page DESC, name DESC) AS rn
  FROM org_register
) WHERE rn = 1
"""
