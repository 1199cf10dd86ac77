"""Recipient resolution jobs: comparison forms, blocking, pair features,
relation cascade, context rescue, confidence, missing-id recovery, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmatch.functions.address import address_components
from civicmatch.functions.names import comparison_form, compact_comparison_form, org_unit, token_array
from civicmatch.functions.similarity import ratio_udf
from civicmatch.functions.text import norm_text
from civicmatch.operators import resolution as R
from civicmatch.operators.records import with_row_id
from civicmatch.plans.geocode import latest_answers, standardise_addresses
from civicmatch.plans.register import join_register, register_reference, unique_names_of
from civicmatch.session import fresh_output, stage
from civicmatch.sources.responses import place_rows
from civicmatch.sources.tables import GRANT_COLUMNS, read_grants, read_table

# Tokens ignored by blocking: frequent German function words and generic
# organisation words.
BLOCKING_STOP_WORDS = ["berlin", "der", "die", "das", "den", "dem", "des", "für", "und", "von", "zur",
                       "zum", "im", "in", "am", "an", "verein", "gesellschaft", "institut", "deutsche",
                       "deutscher"]
# Markers of collective placeholder names in the compact form.
PLACEHOLDER_NAME_RE = "(?i)verschied|ausnahmetatbestand|gesellschaft(?:en)? bürgerlichen rechts"
# An address made only of quotes, apostrophes and hyphens.
PLACEHOLDER_ADDRESS_RE = "^\\s*['\"-]+\\s*$"


# ---------------------------------------------------------------- base frames

def grant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant rows with normal forms, standardised address and register match. An id may stand for several
    records, so rows are told apart by row_id."""
    g = with_row_id(read_grants(spark, data_dir), GRANT_COLUMNS).select(
        "row_id", "id", "name", "anschrift", "jahr",
        norm_text("name").alias("name_norm"), norm_text("empfaengerid").alias("empfaengerid_norm"))
    std = standardise_addresses(g, latest_answers(read_table(spark, data_dir, "geocode_responses")))
    joined = join_register(std, register_reference(spark, data_dir))
    joined = joined.withColumn("entity_id_official", F.when(F.col("id_found"), F.col("empfaengerid_norm")))
    # Read by several branches (pairs, rows, anchors, recovery): written once.
    return stage(joined, "resolution", "grant_rows")


def matched_pairs(rows: DataFrame) -> DataFrame:
    return (rows.where("id_found").select(*R.PAIR_KEYS, "name_official").distinct())


def official_forms(reference: DataFrame) -> DataFrame:
    return reference.select(comparison_form(F.col("name_official_normalized")).alias("form"))


# ---------------------------------------------------------------- named jobs

def name_comparison_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    g = read_grants(spark, data_dir).select(norm_text("name").alias("normal_form"))
    r = register_reference(spark, data_dir).select(F.col("name_official_normalized").alias("normal_form"))
    forms = g.union(r).where(F.col("normal_form").isNotNull()).distinct()
    return forms.select("normal_form", comparison_form(F.col("normal_form")).alias("name_comparison"),
                        compact_comparison_form(F.col("normal_form")).alias("name_comparison_compact"))


def org_unit_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    names = read_grants(spark, data_dir).select(norm_text("name").alias("name_norm")) \
        .where(F.col("name_norm").isNotNull()).distinct()
    return names.select("name_norm", org_unit(F.col("name_norm")).alias("unit"))


def _blocking_tokens(text):
    return F.array_distinct(F.filter(token_array(text),
                                     lambda t: (F.length(t) >= 3) & ~t.isin(*BLOCKING_STOP_WORDS)))


def blocked_candidates(queries: DataFrame, reference: DataFrame, k: int = 10, salt_buckets: int = 16,
                       hot_share: float = 0.01) -> DataFrame:
    """Top-k register candidates per query name by shared rare tokens.

    queries: column name_comparison_compact; reference: entity_id_official,
    name_official_normalized. Only tokens held by at most hot_share of the
    register are joined per query. Many queries hold the same few frequent
    tokens, so the register entries that share these are ranked once per set of
    frequent tokens. An entry without a rare token in common that is not among
    the best k of its set has k others ahead of it for the whole name too, so
    both sources together hold the exact top k, and only their pairs are scored.
    """
    refs = stage(reference.select("entity_id_official", _blocking_tokens(
        compact_comparison_form(F.col("name_official_normalized"))).alias("tokens")), "resolution", "register_tokens")
    n = refs.count()
    ref_tokens = refs.select("entity_id_official", F.explode("tokens").alias("token"))
    weights = ref_tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).select(
        "token", F.log(F.lit(n + 1.0) / (F.col("df") + 1)).alias("idf"), (F.col("df") > max(1, int(hot_share * n))).alias("hot"))
    name = "name_comparison_compact"
    named = queries.select(name).where(F.col(name).isNotNull() & (F.col(name) != "")).distinct()
    known = stage(named.select(name, F.explode(_blocking_tokens(F.col(name))).alias("token")).join(weights, "token").groupBy(name).agg(
        F.array_sort(F.collect_list(F.struct("token", "idf", "hot"))).alias("known")), "resolution", "query_tokens")
    rare = known.select(name, F.explode(F.filter("known", lambda w: ~w["hot"])["token"]).alias("token"))
    by_rare = rare.join(ref_tokens, "token").select(name, "entity_id_official")

    # A frequent token's entries are spread over salt_buckets tasks; decimals add up alike in any order, so ties stay ties.
    frequent = known.select(name, F.filter("known", lambda w: w["hot"]).alias("frequent")).where(F.size("frequent") > 0)
    sets = frequent.select("frequent").distinct().select("frequent", F.explode("frequent").alias("word")).select(
        "frequent", "word.token", F.col("word.idf").cast("decimal(20,14)").alias("idf"),
        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("salt"))
    salted = ref_tokens.join(weights.where("hot").select("token"), "token", "left_semi").withColumn(
        "salt", F.pmod(F.xxhash64("entity_id_official"), F.lit(salt_buckets)).cast("int"))
    best = Window.partitionBy("frequent").orderBy(F.desc("score"), F.desc("entity_id_official"))
    by_set = (sets.join(salted, ["token", "salt"]).groupBy("frequent", "entity_id_official").agg(F.sum("idf").alias("score"))
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k))
    by_frequent = frequent.join(by_set, "frequent").select(name, "entity_id_official")

    pairs = by_rare.unionByName(by_frequent).distinct().join(known, name).join(refs, "entity_id_official")
    shared = F.filter("known", lambda w: F.array_contains(F.col("tokens"), w["token"]))
    scores = pairs.select(name, "entity_id_official", shared.alias("shared")).select(
        name, "entity_id_official", F.aggregate(F.array_sort("shared.idf"), F.lit(0.0), lambda total, idf: total + idf).alias("score"),
        F.col("shared.token").alias("shared_tokens"))
    w = Window.partitionBy(name).orderBy(F.desc("score"), F.desc("entity_id_official"))
    return scores.withColumn("candidate_rank", F.row_number().over(w).cast("int")).where(F.col("candidate_rank") <= k).select(
        name, "entity_id_official", "candidate_rank", "score", "shared_tokens")


def token_blocked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = grant_rows(spark, data_dir)
    queries = rows.where(~F.col("id_found")).select(
        compact_comparison_form(F.col("name_norm")).alias("name_comparison_compact"))
    return blocked_candidates(queries, register_reference(spark, data_dir))


def _pairs(spark, data_dir):
    return matched_pairs(grant_rows(spark, data_dir))


def name_pair_token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    formed = R.with_forms(_pairs(spark, data_dir).select(*R.PAIR_KEYS).distinct())
    return R.token_features(formed)


def acronym_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.acronym_flags(R.with_forms(_pairs(spark, data_dir)))


def name_pair_fuzzy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    formed = R.with_forms(_pairs(spark, data_dir).select(*R.PAIR_KEYS).distinct())
    return R.fuzzy_features(formed)


def name_pair_weighted_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    formed = R.with_forms(_pairs(spark, data_dir).select(*R.PAIR_KEYS).distinct())
    return R.weighted_ratios(formed)


def name_pair_ngram_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    formed = R.with_forms(_pairs(spark, data_dir).select(*R.PAIR_KEYS).distinct())
    return R.ngram_cosines(formed, official_forms(register_reference(spark, data_dir)))


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant rows with pair features (matched rows) and the cascade relation."""
    rows = grant_rows(spark, data_dir)
    ref = register_reference(spark, data_dir)
    feats = stage(R.pair_features(matched_pairs(rows), official_forms(ref)), "resolution", "pair_features")
    joined = rows.join(feats, R.PAIR_KEYS, "left").withColumn("unit", org_unit(F.col("name_norm")))
    return R.relation(joined)


def relation_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scored_rows(spark, data_dir).where("id_found")
    return rows.select(*R.PAIR_KEYS, "exact_match", "containment", "unit", "acronym_match", "weighted_ratio",
                       "fuzzy_token_coverage", "token_set_ratio", "official_token_coverage", "cosine",
                       "name_relation").distinct()


def rescued_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.context_rescue(scored_rows(spark, data_dir).withColumn("relation_before", F.col("name_relation")))


def context_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rescued_rows(spark, data_dir).where("id_found")
    return rows.select("id", *R.PAIR_KEYS, "entity_id_official", "anschrift_standardised", "relation_before",
                       "address_anchor_match", "name_variant_count", "name_variant_years", "weighted_ratio",
                       "token_set_ratio", "name_relation")


def outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rescued_rows(spark, data_dir)
    fill = unique_names_of(register_reference(spark, data_dir)).select(
        F.col("name_official_normalized").alias("_fname"), F.col("entity_id_official").alias("entity_id_from_exact_name"))
    rows = rows.join(fill, (F.col("name_norm") == F.col("_fname")) & F.col("empfaengerid_norm").isNull(), "left") \
        .withColumn("official_name_from_exact_name", F.when(F.col("entity_id_from_exact_name").isNotNull(), F.col("_fname"))) \
        .drop("_fname")
    return R.confidence(rows)


def relation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_rows(spark, data_dir).select(
        "id", "name_norm", "empfaengerid_norm", "id_found", "name_relation", "entity_id", "name_canonical",
        "organisationseinheit", "match_method", "match_confidence", "needs_review", "review_reason")


# ---------------------------------------------------------------- missing ids

def _missing_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("empfaengerid_norm").isNull()).withColumn(
        "name_comparison_compact", compact_comparison_form(F.col("name_norm")))


def placeholder_flags(rows: DataFrame) -> DataFrame:
    compact, addr, raw = F.col("name_comparison_compact"), F.col("anschrift_standardised"), F.col("anschrift")
    flag = (compact.isNull() | compact.rlike(PLACEHOLDER_NAME_RE) | addr.isNull() | raw.isNull()
            | addr.rlike(PLACEHOLDER_ADDRESS_RE) | raw.rlike(PLACEHOLDER_ADDRESS_RE))
    return rows.withColumn("placeholder", F.coalesce(flag, F.lit(True)))


def placeholder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = placeholder_flags(_missing_rows(grant_rows(spark, data_dir)))
    return rows.select("id", "name_comparison_compact", "anschrift_standardised", "placeholder")


def recover_by_name_address(rows: DataFrame) -> DataFrame:
    """Missing ids from (compact name, standardised address) keys that carry
    exactly one known id; output row_id, id, recovered_id, method, confidence."""
    keyed = rows.withColumn("name_comparison_compact", compact_comparison_form(F.col("name_norm")))
    known = (keyed.where(F.col("empfaengerid_norm").isNotNull() & F.col("name_comparison_compact").isNotNull()
                         & F.col("anschrift_standardised").isNotNull())
             .groupBy(F.col("name_comparison_compact").alias("_k1"), F.col("anschrift_standardised").alias("_k2"))
             .agg(F.count_distinct("empfaengerid_norm").alias("_ids"), F.min("empfaengerid_norm").alias("recovered_id"))
             .where("_ids = 1").drop("_ids"))
    missing = placeholder_flags(keyed.where(F.col("empfaengerid_norm").isNull())).where(~F.col("placeholder"))
    return (missing.join(known, (F.col("name_comparison_compact") == F.col("_k1"))
                         & (F.col("anschrift_standardised") == F.col("_k2")))
            .select("row_id", "id", "recovered_id", F.lit("exact_name_address").alias("method"),
                    F.lit(0.99).alias("confidence")))


def missing_id_recovery_by_name_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return recover_by_name_address(grant_rows(spark, data_dir)).drop("row_id")


def recover_by_place_address(spark: SparkSession, rows: DataFrame, reference: DataFrame,
                             places: DataFrame, first_recovery: DataFrame) -> DataFrame:
    """Missing ids from blocked register candidates whose cached place address
    has the grant's postcode and house number and a similar street."""
    missing = placeholder_flags(_missing_rows(rows)).where(~F.col("placeholder"))
    missing = missing.join(first_recovery.select("row_id"), "row_id", "left_anti")
    cands = blocked_candidates(missing.select("name_comparison_compact"), reference)
    place = (places.where(F.col("formatted_address").isNotNull())
             .select(norm_text("entity_id_candidate").alias("entity_id_official"), "place_rank",
                     address_components(F.col("formatted_address")).alias("pc")))
    grant_side = missing.select("row_id", "id", "name_comparison_compact",
                                address_components(F.col("anschrift_standardised")).alias("gc"))
    pairs = (grant_side.join(cands, "name_comparison_compact").join(place, "entity_id_official"))
    pairs = pairs.where((F.col("gc.postal_code") == F.col("pc.postal_code"))
                        & (F.col("gc.house_number") == F.col("pc.house_number")))
    streets = (pairs.select(F.col("gc.street").alias("s1"), F.col("pc.street").alias("s2")).distinct()
               .withColumn("street_ratio", ratio_udf(F.col("s1"), F.col("s2"))))
    matched = (pairs.join(streets, (F.col("gc.street") == F.col("s1")) & (F.col("pc.street") == F.col("s2")))
               .where(F.col("street_ratio") >= 0.85))
    unique = matched.groupBy("row_id").agg(F.count_distinct("entity_id_official").alias("_ids")).where("_ids = 1")
    best = Window.partitionBy("row_id").orderBy("candidate_rank", "place_rank")
    found = matched.join(unique.select("row_id"), "row_id").withColumn("_rn", F.row_number().over(best)).where("_rn = 1")
    return found.select("row_id", "id", F.col("entity_id_official").alias("recovered_id"), "candidate_rank", "place_rank",
                        F.lit("place_address").alias("method"), F.lit(0.95).alias("confidence"))


def place_address_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = grant_rows(spark, data_dir)
    return recover_by_place_address(spark, rows, register_reference(spark, data_dir),
                                    place_rows(read_table(spark, data_dir, "place_responses")),
                                    recover_by_name_address(rows)).drop("row_id")


def recovery_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grant row without id with the first recovery step that fills it."""
    rows = grant_rows(spark, data_dir)
    ref = register_reference(spark, data_dir)
    fill = unique_names_of(ref).select(F.col("name_official_normalized").alias("name_norm"), F.lit(1).alias("f1"))
    rec1 = recover_by_name_address(rows)
    rec2 = recover_by_place_address(spark, rows, ref, place_rows(read_table(spark, data_dir, "place_responses")), rec1)
    missing = placeholder_flags(_missing_rows(rows))
    out = (missing.join(fill, "name_norm", "left")
           .join(rec1.select("row_id", F.lit(1).alias("f2")), "row_id", "left")
           .join(rec2.select("row_id", F.lit(1).alias("f3")), "row_id", "left"))
    cat = (F.when(F.col("f1").isNotNull(), "exact_official_name_without_id")
           .when(F.col("f2").isNotNull(), "exact_name_address")
           .when(F.col("f3").isNotNull(), "place_address")
           .when(F.col("placeholder"), "placeholder")
           .otherwise("still_missing"))
    return out.withColumn("category", cat)


def recovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cats = recovery_categories(spark, data_dir)
    counts = cats.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_t"))
    return counts.crossJoin(total).select("category", "rows", (100.0 * F.col("rows") / F.col("_t")).alias("pct"))


# ---------------------------------------------------------------- summaries

def method_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of all rows per (match_method, needs_review), NULL
    groups kept."""
    rows = outcome_rows(spark, data_dir)
    counts = rows.groupBy("match_method", "needs_review").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_t"))
    return counts.crossJoin(total).select("match_method", "needs_review", "rows",
                                          (100.0 * F.col("rows") / F.col("_t")).alias("pct"))


def standardised_recipient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """names_by_row without row_id."""
    return names_by_row(spark, data_dir).drop("row_id")


def names_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: the canonical official name when no review is needed, else the
    normalised name; `listing` says whether the row is consistent or in review."""
    rows = outcome_rows(spark, data_dir)
    std = F.when(~F.col("needs_review"), F.col("name_canonical")).otherwise(F.col("name_norm"))
    return rows.select("row_id", "id", "name", "name_norm", "entity_id", "match_method", "needs_review",
                       std.alias("name_standardised"),
                       F.when(F.col("needs_review"), "review").otherwise("consistent").alias("listing"))


RESULT_COLUMNS = ["row_id", "id", "name", "name_norm", "name_official", "name_official_normalized", "empfaengerid_norm",
                  "entity_id_official", "id_found", "name_relation", "exact_match", "containment",
                  "weighted_ratio", "token_set_ratio", "official_token_coverage", "fuzzy_token_coverage",
                  "cosine", "acronym_match", "organisationseinheit", "entity_id", "name_canonical",
                  "match_method", "match_confidence", "needs_review", "review_reason",
                  "anschrift_standardised", "recovered_id", "recovery_method", "recovery_confidence"]


def resolve_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole resolution: features and cascade per distinct pair, context rescue,
    outcome per row, then missing-id recovery; each stage is written so the
    costly features are computed once. Returns the entity result table."""
    outcome = outcome_rows(spark, data_dir)
    stage = fresh_output(spark, "resolve_recipients", "outcome")
    outcome.write.parquet(stage)
    outcome = spark.read.parquet(stage)
    rec1 = recover_by_name_address(outcome)
    rec2 = recover_by_place_address(spark, outcome, register_reference(spark, data_dir),
                                    place_rows(read_table(spark, data_dir, "place_responses")), rec1)
    recovered = rec1.drop("id").unionByName(rec2.select("row_id", "recovered_id", "method", "confidence"))
    result = (outcome.join(recovered.select("row_id", "recovered_id", F.col("method").alias("recovery_method"),
                                            F.col("confidence").alias("recovery_confidence")), "row_id", "left")
              .withColumn("recovered_id", F.when(F.col("match_method") == "unmatched", F.col("recovered_id")))
              .withColumn("entity_id", F.coalesce("entity_id", "recovered_id")))
    filled = F.col("recovered_id").isNotNull()
    result = result.withColumns({
        "match_method": F.when(filled, F.col("recovery_method")).otherwise(F.col("match_method")),
        "match_confidence": F.when(filled, F.col("recovery_confidence")).otherwise(F.col("match_confidence")),
        "needs_review": F.col("needs_review") & ~filled,
        "review_reason": F.when(~filled, F.col("review_reason")),
    })
    out = fresh_output(spark, "resolve_recipients", "entity_result")
    result.select(*RESULT_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)
