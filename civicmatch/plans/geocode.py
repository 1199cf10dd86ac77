"""Address standardisation from cached geocoding answers, place-search cache
flattening, pending work for both caches, and address components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.functions.address import address_components as _components
from civicmatch.functions.text import norm_address, norm_text
from civicmatch.operators.joins import left_lookup
from civicmatch.operators.records import keep_latest
from civicmatch.session import fresh_output
from civicmatch.sources.responses import geocode_rows, place_rows
from civicmatch.sources.tables import read_grants, read_table

# Current column layout of the place-search cache.
PLACES_CACHE_COLUMNS = ["entity_id_candidate", "name_official_candidate", "place_rank", "place_id",
                        "place_name", "formatted_address", "places_status"]
# Column names used by older versions of the place-search cache.
PLACES_LEGACY_NAMES = {"empfaengerid": "entity_id_candidate", "name_official": "name_official_candidate",
                       "status": "places_status"}


def geocode_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened answers; unparseable responses are also written to a
    quarantine table."""
    rows = geocode_rows(read_table(spark, data_dir, "geocode_responses"))
    bad = rows.where("parse_failed").select("query_address", "requested_at", "response_json")
    bad.write.parquet(fresh_output(spark, "geocode_extract", "quarantine"))
    return rows.select("query_address", "requested_at", "google_status", "anschrift_google", "partial_match")


def latest_answers(responses: DataFrame) -> DataFrame:
    """One answer per normalised query address: latest request wins, ties to
    the larger response text."""
    rows = geocode_rows(responses).withColumn("anschrift_vor_google", norm_address("query_address"))
    rows = rows.where(F.col("anschrift_vor_google").isNotNull())
    latest = keep_latest(rows, ["anschrift_vor_google"], [F.desc("requested_at"), F.desc("response_json")])
    return latest.select("anschrift_vor_google", "google_status", "anschrift_google", "partial_match",
                         "requested_at")


def geocode_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_answers(read_table(spark, data_dir, "geocode_responses"))


def standardise_addresses(grants: DataFrame, latest: DataFrame) -> DataFrame:
    """Adds anschrift_vor_google, the cached answer, anschrift_standardised and
    google_used to grant rows (which must carry anschrift)."""
    g = grants.withColumn("anschrift_vor_google", norm_address("anschrift"))
    joined = left_lookup(g, latest.drop("requested_at"), "anschrift_vor_google", "anschrift_vor_google")
    trusted = ((F.col("google_status") == "OK") & F.col("anschrift_google").isNotNull()
               & F.col("partial_match").eqNullSafe(F.lit(False)))
    trusted = F.coalesce(trusted, F.lit(False))
    return joined.withColumns({
        "anschrift_standardised": F.when(trusted, F.col("anschrift_google")).otherwise(F.col("anschrift_vor_google")),
        "google_used": trusted,
    })


def address_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    g = read_grants(spark, data_dir).select("id", "anschrift")
    out = standardise_addresses(g, geocode_latest(spark, data_dir))
    return out.select("id", "anschrift_vor_google", "google_status", "anschrift_google", "partial_match",
                      "anschrift_standardised", "google_used")


def pending_addresses(grants: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct normalised grant addresses without any cached answer."""
    counts = (grants.select(norm_address("anschrift").alias("anschrift_norm"))
              .where(F.col("anschrift_norm").isNotNull())
              .groupBy("anschrift_norm").agg(F.count(F.lit(1)).alias("grant_rows")))
    return counts.join(latest.select(F.col("anschrift_vor_google").alias("anschrift_norm")),
                       "anschrift_norm", "left_anti")


def geocode_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_addresses(read_grants(spark, data_dir), geocode_latest(spark, data_dir))


def place_candidates_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_rows(read_table(spark, data_dir, "place_responses")).select(*PLACES_CACHE_COLUMNS)


def evolve_cache_schema(cache: DataFrame, columns: list[str] = PLACES_CACHE_COLUMNS,
                        legacy: dict[str, str] = PLACES_LEGACY_NAMES) -> DataFrame:
    """Bring a cache written under older column names to the current layout:
    legacy names renamed (unless the new name exists), missing columns added
    as NULL strings, columns in the current order; other columns dropped."""
    renames = {old: new for old, new in legacy.items() if old in cache.columns and new not in cache.columns}
    df = cache.withColumnsRenamed(renames) if renames else cache
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])


def cache_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place cache read through the schema-evolution step (a cache already in
    the current layout passes unchanged)."""
    return evolve_cache_schema(place_candidates_ranked(spark, data_dir))


def place_cache_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    from civicmatch.plans.register import join_register, register_reference
    g = read_grants(spark, data_dir).select("id", norm_text("empfaengerid").alias("empfaengerid_norm"))
    joined = join_register(g, register_reference(spark, data_dir)).where("id_found")
    found = joined.groupBy(F.col("empfaengerid_norm").alias("entity_id_official")).agg(
        F.first("name_official").alias("name_official"), F.count(F.lit(1)).alias("grant_rows"))
    cached = read_table(spark, data_dir, "place_responses").select(
        norm_text("entity_id_candidate").alias("entity_id_official")).where(F.col("entity_id_official").isNotNull())
    return found.join(cached, "entity_id_official", "left_anti").select(
        "entity_id_official", "name_official", "grant_rows")


def standardised_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant rows with every column plus the standardised address."""
    return standardise_addresses(read_grants(spark, data_dir), geocode_latest(spark, data_dir))


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    addrs = standardised_grants(spark, data_dir).select("anschrift_standardised") \
        .where(F.col("anschrift_standardised").isNotNull()).distinct()
    return addrs.select("anschrift_standardised", _components(F.col("anschrift_standardised")).alias("c")) \
        .select("anschrift_standardised", "c.street", "c.house_number", "c.postal_code")


def normalization_step_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    g = standardised_grants(spark, data_dir)
    g = g.select("anschrift", "anschrift_vor_google", "anschrift_standardised",
                 _components(F.col("anschrift_standardised")).alias("c"))
    counts = g.agg(
        F.count_distinct("anschrift").alias("s1"),
        F.count_distinct("anschrift_vor_google").alias("s2"),
        F.count_distinct("anschrift_standardised").alias("s3"),
        F.count_distinct("c").alias("s4"),
    )
    steps = counts.select(F.explode(F.array(
        F.struct(F.lit(1).alias("step"), F.lit("raw").alias("step_name"), F.col("s1").alias("distinct_values")),
        F.struct(F.lit(2).alias("step"), F.lit("normalized").alias("step_name"),
                 F.col("s2").alias("distinct_values")),
        F.struct(F.lit(3).alias("step"), F.lit("standardised").alias("step_name"),
                 F.col("s3").alias("distinct_values")),
        F.struct(F.lit(4).alias("step"), F.lit("components").alias("step_name"),
                 F.col("s4").alias("distinct_values")),
    )).alias("s")).select("s.*")
    from pyspark.sql import Window
    prev = F.lag("distinct_values").over(Window.orderBy("step"))
    return steps.select(
        "step", "step_name", "distinct_values",
        (prev - F.col("distinct_values")).alias("reduction"),
        F.when(prev > 0, 100.0 * (prev - F.col("distinct_values")) / prev).alias("reduction_pct"))
