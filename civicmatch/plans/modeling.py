"""Preparation of the modelling population: class filter, label tokens and
encoding, labelled text, deterministic split and folds, class weights,
TF-IDF long form, duplicate removal and the written modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmatch.functions.formats import label_token
from civicmatch.functions.text import norm_text
from civicmatch.operators import sampling
from civicmatch.operators.tfidf import fit_vocabulary, tfidf_long, word_terms
from civicmatch.plans.grants import ingested, labelled_text_column
from civicmatch.session import fresh_output, stage

LABEL = "politikbereich"


def class_counts(rows: DataFrame, min_class_count: int = 5) -> DataFrame:
    return (rows.where(F.col(LABEL).isNotNull()).groupBy(F.col(LABEL).alias("label"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("kept", F.col("rows") >= min_class_count))


def check_classes(counts: DataFrame) -> None:
    kept = counts.where("kept").limit(2).count()
    if kept < 2:
        raise ValueError(f"need at least two classes with enough rows, found {kept}")


def rare_class_filter(spark: SparkSession, data_dir: str, min_class_count: int = 5) -> DataFrame:
    """Per-label counts and kept flag; fails with fewer than two kept labels;
    writes the kept rows for later jobs."""
    counts = stage(class_counts(ingested(spark, data_dir), min_class_count), "rare_class_filter", "classes")
    check_classes(counts)
    kept_rows(spark, data_dir, min_class_count).write.parquet(fresh_output(spark, "rare_class_filter", "kept_rows"))
    return counts


def kept_rows(spark: SparkSession, data_dir: str, min_class_count: int = 5) -> DataFrame:
    """The training population: labelled rows of classes with enough rows."""
    rows = ingested(spark, data_dir)
    counts = class_counts(rows, min_class_count)
    kept = counts.where("kept").select(F.col("label").alias(LABEL))
    return rows.join(kept, LABEL, "left_semi")


def label_tokens(labels: DataFrame) -> DataFrame:
    """Distinct labels with their ASCII tokens; fails when two labels collide."""
    out = labels.select(F.col(LABEL).alias("politikbereich")).where(F.col("politikbereich").isNotNull()) \
        .distinct().withColumn("label_token", label_token(F.col("politikbereich")))
    clash = out.groupBy("label_token").agg(F.count(F.lit(1)).alias("n"),
                                           F.array_sort(F.collect_list("politikbereich")).alias("labels")) \
        .where("n > 1").limit(1).collect()
    if clash:
        raise ValueError(f"labels {clash[0]['labels']} share the token {clash[0]['label_token']}")
    return out


def label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_tokens(ingested(spark, data_dir))


def labelled_lines(rows: DataFrame, tokens: DataFrame) -> DataFrame:
    return rows.join(tokens, LABEL).select(
        "row_id", F.concat(F.col("label_token"), F.lit(" "), labelled_text_column()).alias("line"))


def labelled_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines 'label_token text' for the training population, also written as a
    plain text file (one line per row)."""
    rows = kept_rows(spark, data_dir)
    lines = stage(labelled_lines(rows, label_tokens(rows)), "labelled_text_export", "lines")
    lines.select("line").write.text(fresh_output(spark, "labelled_text_export", "text"))
    return lines


def split_rows(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Kept rows with split 'train' / 'test'."""
    return sampling.stratified_split(kept_rows(spark, data_dir), LABEL, "row_id", test_share, seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("row_id", LABEL, "split")


def fold_count(train: DataFrame, max_folds: int = 5) -> int:
    smallest = train.groupBy(LABEL).count().agg(F.min("count")).first()[0]
    k = min(max_folds, smallest or 0)
    if k < 2:
        raise ValueError(f"cannot build folds: smallest class has {smallest} training rows")
    return k


def fold_rows_of(split: DataFrame, max_folds: int = 5, seed: int = 42) -> DataFrame:
    train = split.where(F.col("split") == "train")
    k = fold_count(train, max_folds)
    return sampling.stratified_folds(train, LABEL, "row_id", k, seed)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_rows_of(split_rows(spark, data_dir)).select("row_id", LABEL, "fold")


def split_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = split_rows(spark, data_dir)
    per = s.groupBy(F.col(LABEL).alias("label")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"))
    total = per.agg(F.sum("total_rows").alias("_all"))
    return per.crossJoin(total).select(
        "label", "total_rows", "train_rows", "test_rows", (F.col("total_rows") / F.col("_all")).alias("share"),
        (F.col("test_rows") < 10).alias("low_support"))


def balanced_weights(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """label, rows, weight = n / (k * n_c)."""
    per = rows.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    tot = per.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return per.crossJoin(tot).select("label", "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_weights(kept_rows(spark, data_dir))


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = kept_rows(spark, data_dir).select(F.col(LABEL).alias("label")).distinct()
    w = Window.orderBy("label")  # one row per class
    return labels.select("label", (F.row_number().over(w) - 1).cast("int").alias("label_index"))


def majority_label(train: DataFrame) -> str:
    row = (train.groupBy(LABEL).count().orderBy(F.desc("count"), F.asc(LABEL)).limit(1).first())
    return row[LABEL]


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    s = split_rows(spark, data_dir)
    top = majority_label(s.where(F.col("split") == "train"))
    return s.where(F.col("split") == "test").select("row_id", F.lit(top).alias("predicted"))


def tfidf_features(spark: SparkSession, data_dir: str, min_df: int = 3, max_df: float = 0.9,
                   max_terms: int = 30000) -> DataFrame:
    s = stage(split_rows(spark, data_dir).select("row_id", "split", F.coalesce("zweck", F.lit("")).alias("text")),
              "tfidf_features", "docs")
    terms = stage(word_terms(s, "text"), "tfidf_features", "terms")
    n = s.where(F.col("split") == "train").count()
    vocab = fit_vocabulary(terms.where(F.col("split") == "train"), n, min_df, max_df, max_terms)
    return tfidf_long(terms, vocab)


# ---------------------------------------------------------------- duplicates

DEDUPE_TEXT = ["name", "geber", "art", "zweck"]


def modeling_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from civicmatch.plans.geocode import latest_answers, standardise_addresses
    from civicmatch.sources.tables import read_table
    rows = ingested(spark, data_dir).where(F.col(LABEL).isNotNull())
    rows = standardise_addresses(rows, latest_answers(read_table(spark, data_dir, "geocode_responses")))
    return rows.withColumns({f"{c}_norm": norm_text(c) for c in DEDUPE_TEXT})


DEDUPE_KEY = ["name_norm", "geber_norm", "art_norm", "jahr", "anschrift_standardised", "zweck_norm", "betrag",
              LABEL]


def duplicate_map(rows: DataFrame) -> DataFrame:
    """row_id, duplicate_of (smallest row_id with the same key), removed.

    Keys are reduced by a map-side-combined aggregation, then joined back on a
    key hash plus null-safe equality of every key column."""
    keyed = rows.withColumn("_h", F.xxhash64(*DEDUPE_KEY))
    firsts = keyed.groupBy("_h", *DEDUPE_KEY).agg(F.min("row_id").alias("duplicate_of"))
    f = firsts.select("duplicate_of", "_h", *[F.col(c).alias(f"_k_{c}") for c in DEDUPE_KEY])
    cond = keyed["_h"] == f["_h"]
    for c in DEDUPE_KEY:
        cond = cond & keyed[c].eqNullSafe(f[f"_k_{c}"])
    return (keyed.join(f, cond).select("row_id", "duplicate_of")
            .withColumn("removed", F.col("row_id") != F.col("duplicate_of")))


def modeling_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_map(modeling_key_rows(spark, data_dir))


def build_modeling_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling table: labelled, de-duplicated rows with normalised text
    columns, standardised address, canonical recipient name and log amount;
    written once and returned from the written copy."""
    from civicmatch.plans.resolution import names_by_row
    rows = stage(modeling_key_rows(spark, data_dir), "build_modeling_data", "keyed")
    dup = duplicate_map(rows)
    names = names_by_row(spark, data_dir).select("row_id", "name_standardised")
    out = (rows.join(dup.where(~F.col("removed")).select("row_id"), "row_id")
           .join(names, "row_id", "left")
           .select("row_id", "id", LABEL, F.coalesce("name_standardised", "name_norm").alias("name_standardised"),
                   "geber_norm", "art_norm", "anschrift_standardised", "zweck_norm", "jahr", "betrag",
                   F.when(F.col("betrag") >= 0, F.log1p("betrag")).alias("betrag_log")))
    return stage(out, "build_modeling_data", "modeling_data")
