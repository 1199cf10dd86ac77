"""Incremental geocoding-cache refresh, resumable after a stop.

Pending addresses are those without an answer in the cache. They are written
once, each with the number of its batch; every batch is then answered and
appended as its own folder, followed by a progress record, so a restarted run
continues with the first batch that has none. Addresses that nothing answers
stay pending and get no row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.functions.address import address_components
from civicmatch.operators.records import keep_latest
from civicmatch.plans.geocode import latest_answers, pending_addresses
from civicmatch.session import fresh_output, stage, work_dir
from civicmatch.sources.responses import geocode_rows, place_rows
from civicmatch.sources.tables import read_grants, read_table
from civicmatch.streaming.progress import (
    StopRequested, attempt_path, input_fingerprint, read_progress, write_progress,
)

CACHE_SCHEMA = "query_address string, response_json string, requested_at timestamp"
PROGRESS_SCHEMA = "batch bigint, path string, batches bigint"
PENDING = -1  # the progress record of the list of pending addresses

Geocoder = Callable[[DataFrame], DataFrame]
PARTS = ["street", "house_number", "postal_code"]


def with_parts(rows: DataFrame, address: str) -> DataFrame:
    """Adds street, house number and postcode of an address; rows that lack one of them go."""
    parts = rows.withColumn("_parts", address_components(F.col(address)))
    return parts.select(*rows.columns, "_parts.*").where("street <> '' AND house_number IS NOT NULL AND postal_code IS NOT NULL")


def known_addresses(cache: DataFrame, places: DataFrame) -> DataFrame:
    """One answer for each street, house number and postcode that a full match in
    the cache or a found place names; the cache goes first, then the latest."""
    cached = geocode_rows(cache).where("anschrift_google IS NOT NULL AND NOT partial_match").select(
        F.explode(F.array("anschrift_google", "query_address")).alias("address"), "response_json", "requested_at", F.lit(0).alias("source"))
    result = F.struct("formatted_address", "place_id", F.lit(False).alias("partial_match"))
    found = place_rows(places).where("places_status = 'OK' AND formatted_address IS NOT NULL").select(
        F.col("formatted_address").alias("address"),
        F.to_json(F.struct(F.lit("OK").alias("status"), F.array(result).alias("results"))).alias("response_json"),
        "requested_at", F.lit(1).alias("source"))
    rows = with_parts(cached.unionByName(found), "address")
    return keep_latest(rows, PARTS, [F.asc("source"), F.desc("requested_at"), F.desc("response_json")]).select(
        *PARTS, "response_json", "requested_at")


def lookup(known: DataFrame) -> Geocoder:
    """A geocoder that answers from known addresses."""
    return lambda asked: with_parts(asked, "query_address").join(known, PARTS).select("query_address", "response_json", "requested_at")


def refresh_geocode_cache(spark: SparkSession, grants: DataFrame, cache: DataFrame, geocoder: Geocoder,
                          state_dir: str | None = None, batch_size: int = 100_000,
                          stop_after_batches: int | None = None) -> DataFrame:
    """Ask for every pending address once and return cache + appended answers.

    `geocoder` maps a frame with a `query_address` column to a frame in
    CACHE_SCHEMA, without rows for addresses that it can't answer.
    """
    state = state_dir or f"{work_dir(spark, 'geocode_refresh')}/{input_fingerprint(grants, cache)}"
    done = {r["batch"]: r for r in read_progress(spark, state, PROGRESS_SCHEMA)}

    def write(batch: int, rows: DataFrame, batches: int) -> None:
        path = attempt_path(state, "answers" if batch >= 0 else "pending")
        rows.write.parquet(path)
        done[batch] = {"batch": batch, "path": path, "batches": batches}
        write_progress(spark, state, done[batch], PROGRESS_SCHEMA)

    if PENDING not in done:
        pending = stage(pending_addresses(grants, latest_answers(cache)).select(F.col("anschrift_norm").alias("query_address")),
                        "geocode_refresh", "pending")
        batches = math.ceil(pending.count() / batch_size)
        write(PENDING, pending.withColumn("batch", F.pmod(F.xxhash64("query_address"), F.lit(max(1, batches)))), batches)
    pending = spark.read.parquet(done[PENDING]["path"])
    left = [b for b in range(done[PENDING]["batches"]) if b not in done]
    for i, batch in enumerate(left):
        if i == stop_after_batches:
            raise StopRequested(f"stopped with {len(left) - i} batches pending")
        write(batch, geocoder(pending.where(F.col("batch") == batch).select("query_address")), done[PENDING]["batches"])
    out = fresh_output(spark, "geocode_refresh", "cache")
    base = cache.select("query_address", "response_json", "requested_at")
    paths = [r["path"] for b, r in done.items() if b != PENDING]
    (base.unionByName(spark.read.schema(CACHE_SCHEMA).parquet(*paths)) if paths else base).write.parquet(out)
    return spark.read.parquet(out)


def geocode_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache with answers for pending addresses that other cached answers or found places name."""
    grants, cache, places = read_grants(spark, data_dir), read_table(spark, data_dir, "geocode_responses"), read_table(spark, data_dir, "place_responses")
    known = stage(known_addresses(cache, places), "geocode_refresh", "known")
    state = f"{work_dir(spark, 'geocode_refresh')}/{input_fingerprint(grants, cache, places)}"
    return refresh_geocode_cache(spark, grants, cache, lookup(known), state)
