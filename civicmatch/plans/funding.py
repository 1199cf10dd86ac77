"""Where the money went: funding per organisation and per year, and the grouping
of grant records into organisations that both ids and addresses tell apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmatch.functions.text import norm_text
from civicmatch.operators.components import connected_components
from civicmatch.operators.joins import left_lookup
from civicmatch.operators.records import normal_forms
from civicmatch.plans.grants import DEFAULT_CURRENT_YEAR, ingested
from civicmatch.plans.register import register_reference, unique_names_of
from civicmatch.session import fresh_output, stage
from civicmatch.sources.tables import GRANT_COLUMNS, read_table, require_columns

# Parts of names that stand for many recipients at once.
COLLECTIVE_NAMES = ("verschied", "ausnahmetatbestand", "gesellschaften bürgerlichen rechts")


def distinct_records(spark: SparkSession, data_dir: str, current_year: int) -> DataFrame:
    """Grant records without exact repeats; impossible years and NaN amounts are NULL."""
    grants = read_table(spark, data_dir, "grants")
    require_columns(grants, GRANT_COLUMNS, "grant columns")
    amount = F.col("betrag").cast("double")
    return grants.select(*GRANT_COLUMNS).distinct().withColumns({
        "jahr": F.when(F.col("jahr").between(1900, current_year), F.col("jahr")),
        "betrag": F.when(~F.isnan(amount), amount)})


def funding_by_organisation(spark: SparkSession, data_dir: str, current_year: int = DEFAULT_CURRENT_YEAR) -> DataFrame:
    """Records, money, years and main policy area of every recipient organisation.

    A record without a registration id goes to the organisation whose official
    name it carries, if only one has that name. All others share the row whose
    organisation_id is NULL.
    """
    reference = register_reference(spark, data_dir)
    own = norm_text("empfaengerid")
    rows = distinct_records(spark, data_dir, current_year).select(
        own.alias("own_id"), norm_text("name").alias("name"), "jahr", "politikbereich", "betrag")
    rows = rows.withColumn("name", F.when(F.col("own_id").isNull(), F.col("name")))
    named = left_lookup(rows, unique_names_of(reference), "name", "name_official_normalized")
    areas = named.groupBy(F.coalesce("own_id", "entity_id_official").alias("organisation_id"), "politikbereich").agg(
        F.count("*").alias("n"), F.sum("betrag").alias("amount"), F.min("jahr").alias("first"), F.max("jahr").alias("last"))
    commonest = F.min(F.when(F.col("politikbereich").isNotNull(), F.struct((-F.col("n")).alias("n"), "politikbereich")))
    totals = areas.groupBy("organisation_id").agg(
        F.sum("n").alias("grants"), F.sum("amount").alias("amount_total"), F.min("first").alias("first_year"),
        F.max("last").alias("last_year"), commonest["politikbereich"].alias("main_policy_area"))
    official = reference.select(F.col("entity_id_official").alias("organisation_id"), "name_official")
    return totals.join(official, "organisation_id", "left").select(
        "organisation_id", "name_official", "grants", "amount_total", "first_year", "last_year", "main_policy_area")


def funding_report(spark: SparkSession, data_dir: str, current_year: int = DEFAULT_CURRENT_YEAR) -> DataFrame:
    """Yearly money, records and recipients per funder and policy area, with all subtotals.

    Rows are first summed up per recipient, so that the subtotals and the distinct
    recipients come from that smaller table.
    """
    rows = distinct_records(spark, data_dir, current_year).select(
        "jahr", "geber", "politikbereich", norm_text("empfaengerid").alias("recipient"), "betrag")
    sums = lambda n: (F.sum(n).alias("grants"), F.sum("amount").alias("amount"))
    base = rows.withColumn("amount", F.col("betrag")).groupBy("jahr", "geber", "politikbereich", "recipient").agg(*sums(F.lit(1)))

    def level(name: str, geber: Column, area: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), geber.alias("geber"), area.alias("politikbereich"))

    geber, area, none = F.col("geber"), F.col("politikbereich"), F.lit(None).cast("string")
    levels = F.array(level("funder_area", geber, area), level("funder", geber, none), level("area", none, area), level("total", none, none))
    group = ["jahr", "level", "geber", "politikbereich"]
    spread = base.select("jahr", "recipient", "grants", "amount", F.explode(levels).alias("l")).select(
        "jahr", "l.*", "recipient", "grants", "amount")
    found = spread.groupBy(*group, "recipient").agg(*sums("grants")).groupBy(*group).agg(
        *sums("grants"), F.count("recipient").alias("recipients"))
    years = Window.partitionBy("level", "geber", "politikbereich").orderBy("jahr")
    return found.select(*group, "grants", "recipients", "amount", F.when(
        F.lag("jahr").over(years) == F.col("jahr") - 1, F.lag("amount").over(years)).alias("previous_amount"))


def grouped_rows(rows: DataFrame) -> DataFrame:
    """(row_id, organisation) for rows with row_id, name_norm, anschrift_norm and empfaengerid_norm.

    Rows that share an id, or both name and address, belong together, and so do
    rows that a chain of such pairs connects. Every id and every name with address
    is known by its smallest row_id; rows that have both link the two, and the
    groups are the connected components of these links.
    """
    collective = F.lit(False)
    for part in COLLECTIVE_NAMES:
        collective |= F.col("name_norm").contains(part)
    place = F.when(~collective & ~F.col("anschrift_norm").rlike("^[- ]*$"), F.to_json(F.array("name_norm", "anschrift_norm")))
    place = F.when(F.col("name_norm").isNotNull() & F.col("anschrift_norm").isNotNull(), place)
    keyed = stage(rows.select("row_id", F.col("empfaengerid_norm").alias("own_id"), place.alias("place")), "recipient_groups", "keys")
    for key in ("own_id", "place"):
        first = keyed.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.min("row_id").alias(f"{key}_row"))
        keyed = left_lookup(keyed, first, key, "key")
    linked = stage(keyed.select("row_id", "own_id_row", "place_row"), "recipient_groups", "links")
    roots = connected_components(linked.select("own_id_row", "place_row"))
    node = F.coalesce("own_id_row", "place_row", "row_id")
    return linked.select("row_id", node.alias("node")).join(roots, "node", "left").select(
        "row_id", F.coalesce("root", "node").alias("organisation"))


def recipient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The organisation of every grant record, also of those without an id or under several ids.

    Also writes the organisations: a row for each id and name that occurs together
    in one, with the number of its records.
    """
    rows = stage(normal_forms(ingested(spark, data_dir)).select("row_id", "name_norm", "anschrift_norm", "empfaengerid_norm"),
                 "recipient_groups", "rows")
    found = stage(grouped_rows(rows), "recipient_groups", "groups")
    (rows.join(found, "row_id").groupBy("organisation", "empfaengerid_norm", "name_norm").agg(F.count("*").alias("rows"))
     .write.parquet(fresh_output(spark, "recipient_groups", "organisations")))
    return found
