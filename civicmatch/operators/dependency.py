"""Functional-dependency scores and per-recipient profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dependency_score(df: DataFrame, determinants: Sequence[str], dependent: str) -> DataFrame:
    """One row (usable_rows, score): the share of usable rows that carry the
    most frequent dependent value of their determinant group.

    Two aggregations with map-side combining: (determinants, dependent) counts,
    then per determinant group the largest count. A hot group is reduced
    per partition before the shuffle, so skew costs little.
    """
    keys = list(determinants) + [dependent]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    usable = df.where(cond)
    per_value = usable.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    per_group = per_value.groupBy(*determinants).agg(F.max("n").alias("top"), F.sum("n").alias("rows"))
    return per_group.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("usable_rows"),
        (F.sum("top") / F.sum("rows")).alias("score"),
    )


def dependency_scores(df: DataFrame, specs: Sequence[tuple[str, Sequence[str], str]]) -> DataFrame:
    """Union of dependency_score rows, labelled by each spec's name."""
    out = None
    for label, dets, dep in specs:
        one = dependency_score(df, dets, dep).select(F.lit(label).alias("relation"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def modal_value(value: str, count: str = "n"):
    """Aggregate expression: the value with the largest count, ties to the
    smallest value; use after grouping counts by keys + value."""
    return F.min_by(F.col(value), F.struct((-F.col(count)).alias("c"), F.col(value).alias("v")))


def recipient_profile(norm: DataFrame, rid: str = "empfaengerid_norm", year: str = "jahr",
                      name: str = "name_norm", address: str = "anschrift_norm") -> DataFrame:
    """Per id: rows, distinct years, names and addresses."""
    return (norm.where(F.col(rid).isNotNull()).groupBy(F.col(rid).alias("empfaengerid"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(year).alias("years"),
                 F.count_distinct(name).alias("names"),
                 F.count_distinct(address).alias("addresses")))


def recipient_year_profile(norm: DataFrame, rid: str = "empfaengerid_norm", year: str = "jahr",
                           name: str = "name_norm", address: str = "anschrift_norm") -> DataFrame:
    """Per (id, year): rows, distinct names / addresses and the modal name and
    address (most rows, ties to the smallest value)."""
    base = norm.where(F.col(rid).isNotNull() & F.col(year).isNotNull()).select(
        F.col(rid).alias("empfaengerid"), F.col(year).alias("jahr"), F.col(name).alias("nm"),
        F.col(address).alias("ad"))
    keys = ["empfaengerid", "jahr"]
    rows = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    names = (base.where(F.col("nm").isNotNull()).groupBy(*keys, "nm").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("names"),
                                 modal_value("nm").alias("representative_name")))
    addrs = (base.where(F.col("ad").isNotNull()).groupBy(*keys, "ad").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("addresses"),
                                 modal_value("ad").alias("representative_address")))
    return (rows.join(names, keys, "left").join(addrs, keys, "left")
            .select(*keys, "rows",
                    F.coalesce("names", F.lit(0)).cast("bigint").alias("names"),
                    F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"),
                    "representative_name", "representative_address"))


def address_changes(year_profile: DataFrame) -> DataFrame:
    """Ids whose modal address takes more than one distinct value over years,
    long form with that year's modal address."""
    changed = (year_profile.groupBy("empfaengerid")
               .agg(F.count_distinct("representative_address").alias("distinct_addresses"))
               .where("distinct_addresses > 1"))
    return (year_profile.join(changed, "empfaengerid")
            .select("empfaengerid", "jahr", "representative_address", "distinct_addresses"))


def id_collisions(norm: DataFrame, name: str = "name_norm", address: str = "anschrift_norm",
                  rid: str = "empfaengerid_norm") -> DataFrame:
    """(name, address) pairs carrying more than one id, ids sorted and joined.

    Ids are first reduced per (name, address, id) so the id list per pair is
    built from distinct ids only, whatever the row counts."""
    base = norm.where(F.col(name).isNotNull() & F.col(address).isNotNull() & F.col(rid).isNotNull())
    per_id = base.groupBy(name, address, rid).agg(F.count(F.lit(1)).alias("n"))
    return (per_id.groupBy(F.col(name).alias("name_norm"), F.col(address).alias("anschrift_norm"))
            .agg(F.count(F.lit(1)).alias("ids"), F.sum("n").cast("bigint").alias("rows"),
                 F.array_join(F.array_sort(F.collect_list(rid)), " | ").alias("empfaengerids"))
            .where("ids > 1"))
