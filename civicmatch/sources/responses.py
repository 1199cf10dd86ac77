"""Cached web-service answers (geocoding, place search) flattened from JSON
with from_json; malformed answers are caught in a corrupt-record column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GEOCODE_SCHEMA = (
    "status string, results array<struct<formatted_address:string, place_id:string, "
    "partial_match:boolean>>, _corrupt_record string"
)
PLACES_SCHEMA = (
    "status string, candidates array<struct<place_id:string, name:string, "
    "formatted_address:string, rating:double>>, _corrupt_record string"
)
_CORRUPT = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}


def parse_geocode(responses: DataFrame) -> DataFrame:
    """Adds `parsed` (struct) and `parse_failed` to each response row."""
    parsed = F.from_json("response_json", GEOCODE_SCHEMA, _CORRUPT)
    return responses.withColumn("parsed", parsed).withColumn(
        "parse_failed", F.col("parsed._corrupt_record").isNotNull())


def geocode_rows(responses: DataFrame) -> DataFrame:
    """Status, first formatted address and partial-match flag per response."""
    p = parse_geocode(responses)
    status = F.when(~F.col("parse_failed"), F.col("parsed.status"))
    first = F.col("parsed.results")[0]
    usable = (status == "OK") & F.coalesce(F.size("parsed.results") > 0, F.lit(False))
    return p.select(
        "query_address", "requested_at", "response_json",
        status.alias("google_status"),
        F.when(usable, first["formatted_address"]).alias("anschrift_google"),
        F.when(usable, F.coalesce(first["partial_match"], F.lit(False))).alias("partial_match"),
        "parse_failed",
    )


def place_rows(responses: DataFrame) -> DataFrame:
    """One row per candidate place in list order (1-based place_rank as DOUBLE);
    one row of NULLs with the status when the list is empty or absent."""
    p = responses.withColumn("parsed", F.from_json("response_json", PLACES_SCHEMA, _CORRUPT))
    exploded = p.select(
        "entity_id_candidate", "name_official_candidate", "requested_at",
        F.col("parsed.status").alias("places_status"),
        F.posexplode_outer("parsed.candidates").alias("pos", "c"))
    return exploded.select(
        "entity_id_candidate", "name_official_candidate",
        F.when(F.col("c").isNotNull(), (F.col("pos") + 1).cast("double")).alias("place_rank"),
        F.col("c.place_id").alias("place_id"), F.col("c.name").alias("place_name"),
        F.col("c.formatted_address").alias("formatted_address"),
        "places_status", "requested_at",
    )
