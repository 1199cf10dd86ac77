"""Grant-table jobs: ingest, normal forms, profiles, displays and text inputs.

Every job is a function of (spark, data_dir) returning a lazy DataFrame over
the raw Parquet tables in data_dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.functions.formats import double_text, euro_text
from civicmatch.functions.text import norm_address, norm_text
from civicmatch.operators.profile import (
    collapse_tail, column_profile, full_row_duplicates as _full_row_duplicates,
    grouped_quartiles, numeric_summary, value_share,
)
from civicmatch.operators.records import normal_forms, with_row_id
from civicmatch.session import fresh_output
from civicmatch.sources.tables import GRANT_COLUMNS, read_grants

DEFAULT_CURRENT_YEAR = 2026
TEXT_COLUMNS = ["name", "geber", "art", "anschrift", "zweck"]


def _year_invalid(current_year: int):
    j = F.col("jahr")
    return F.coalesce(j.isNotNull() & ((j < 1900) | (j > current_year)), F.lit(False))


def ingested(spark: SparkSession, data_dir: str, current_year: int = DEFAULT_CURRENT_YEAR) -> DataFrame:
    """Grant rows with a content-derived row_id and validity flags (lazy)."""
    g = with_row_id(read_grants(spark, data_dir), GRANT_COLUMNS)
    return g.select(
        "row_id", *GRANT_COLUMNS,
        _year_invalid(current_year).alias("year_invalid"),
        F.coalesce(F.col("betrag") < 0, F.lit(False)).alias("amount_negative"),
    )


def ingest_grants(spark: SparkSession, data_dir: str,
                  current_year: int = DEFAULT_CURRENT_YEAR) -> DataFrame:
    """Check columns, assign row ids, flag invalid values, write the base table
    and a quarantine table of flagged rows; return the written base table."""
    base = ingested(spark, data_dir, current_year)
    base_path = fresh_output(spark, "ingest_grants", "base")
    base.write.parquet(base_path)
    written = spark.read.parquet(base_path)
    (written.where(F.col("year_invalid") | F.col("amount_negative"))
     .write.parquet(fresh_output(spark, "ingest_grants", "quarantine")))
    return written


def normalize_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    g = normal_forms(read_grants(spark, data_dir))
    return g.select("id", "name", "anschrift", "empfaengerid", "name_norm", "anschrift_norm",
                    "empfaengerid_norm")


def grants_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(read_grants(spark, data_dir), GRANT_COLUMNS)


def grants_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric_summary(read_grants(spark, data_dir), ["betrag", "jahr"])


def amount_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return grouped_quartiles(read_grants(spark, data_dir), "jahr", "betrag")


def invalid_years(spark: SparkSession, data_dir: str,
                  current_year: int = DEFAULT_CURRENT_YEAR) -> DataFrame:
    return read_grants(spark, data_dir).where(_year_invalid(current_year)).select("id", "jahr")


def full_row_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full_row_duplicates(read_grants(spark, data_dir), GRANT_COLUMNS)


def policy_area_distribution(spark: SparkSession, data_dir: str, min_support: int = 30,
                             tail_share: float = 0.01) -> DataFrame:
    shares = value_share(read_grants(spark, data_dir), "politikbereich")
    return collapse_tail(shares, tail_share, min_support)


def policy_area_extremes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top k and bottom k labels by rows; a label in both lists is 'top'.

    Two TakeOrderedAndProject over the (small) per-label counts."""
    counts = (read_grants(spark, data_dir).where(F.col("politikbereich").isNotNull())
              .groupBy(F.col("politikbereich").alias("label")).agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.desc("rows"), F.asc("label")).limit(k).withColumn("end", F.lit("top"))
    bottom = counts.orderBy(F.asc("rows"), F.asc("label")).limit(k).withColumn("end", F.lit("bottom"))
    return top.unionByName(bottom.join(top.select("label"), "label", "left_anti"))


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    g = read_grants(spark, data_dir)
    stacked = g.select(F.explode(F.array(
        F.struct(F.lit("name").alias("field"), F.col("name").alias("raw"),
                 norm_text("name").alias("normal_form")),
        F.struct(F.lit("anschrift").alias("field"), F.col("anschrift").alias("raw"),
                 norm_address("anschrift").alias("normal_form")),
    )).alias("s")).select("s.*").where(F.col("normal_form").isNotNull())
    per_raw = stacked.groupBy("field", "normal_form", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (per_raw.groupBy("field", "normal_form")
            .agg(F.count("raw").alias("variants"),
                 F.array_sort(F.collect_list("raw")).alias("spellings"),
                 F.sum("n").cast("bigint").alias("rows"))
            .where("variants > 1"))


def distinct_value_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    g = normal_forms(read_grants(spark, data_dir))
    pairs = [("name", "name_norm"), ("anschrift", "anschrift_norm"), ("empfaengerid", "empfaengerid_norm")]
    stacked = g.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit("raw").alias("kind"), F.col(c).alias("v"))
        for c, _ in pairs] + [
        F.struct(F.lit(c).alias("column_name"), F.lit("norm").alias("kind"), F.col(n).alias("v"))
        for c, n in pairs])).alias("s")).select("s.*").where(F.col("v").isNotNull()).distinct()
    counts = stacked.groupBy("column_name").agg(
        F.count_if(F.col("kind") == "raw").alias("distinct_raw"),
        F.count_if(F.col("kind") == "norm").alias("distinct_normalized"))
    names = spark.createDataFrame([(c,) for c, _ in pairs], "column_name string")
    out = names.join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce("distinct_raw", F.lit(0)).cast("bigint").alias("distinct_raw"),
        F.coalesce("distinct_normalized", F.lit(0)).cast("bigint").alias("distinct_normalized"))
    return out.withColumn("reduction", F.col("distinct_raw") - F.col("distinct_normalized")) \
        .withColumn("reduction_pct", F.when(F.col("distinct_raw") > 0,
                                            100.0 * F.col("reduction") / F.col("distinct_raw")))


def normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    g = normal_forms(read_grants(spark, data_dir))
    pairs = [("name", "name_norm"), ("anschrift", "anschrift_norm"), ("empfaengerid", "empfaengerid_norm")]
    stacked = g.select("id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("before"), F.col(n).alias("after"))
        for c, n in pairs])).alias("s")).select("id", "s.*")
    return stacked.where(~F.col("before").eqNullSafe(F.col("after")))


def amount_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).select("row_id", "betrag", euro_text("betrag").alias("betrag_text"))


def purpose_keyword_filter(spark: SparkSession, data_dir: str, keyword: str = "projekt",
                           mode: str = "contains") -> DataFrame:
    if mode not in ("contains", "not_contains"):
        raise ValueError(f"mode must be 'contains' or 'not_contains', got {mode!r}")
    hit = F.coalesce(F.lower("zweck").contains(F.lower(F.lit(keyword))), F.lit(False))
    cond = hit if mode == "contains" else ~hit
    return ingested(spark, data_dir).where(cond).select("row_id", "id", "politikbereich")


def log_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + betrag); negative amounts go to a quarantine table and their
    number is reported instead of being dropped silently."""
    rows = ingested(spark, data_dir)
    negatives = rows.where(F.col("betrag") < 0)
    path = fresh_output(spark, "log_amount", "quarantine")
    negatives.write.parquet(path)
    count = spark.read.parquet(path).count()
    if count:
        print(f"log_amount: {count} rows with a negative amount quarantined at {path}")
    return (rows.where(F.col("betrag").isNull() | (F.col("betrag") >= 0))
            .select("row_id", "betrag", F.log1p("betrag").alias("betrag_log")))


def combined_text(columns=TEXT_COLUMNS, sep: str = " [SEP] "):
    """Columns joined by the separator token; NULL is '' so slots stay."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def combine_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).select("row_id", combined_text().alias("text"))


LABELLED_TEXT_COLUMNS = ["name", "geber", "art", "jahr", "anschrift", "zweck", "betrag"]


def labelled_text_column():
    """'column: value' pieces joined by blanks, white space squeezed."""
    pieces = []
    for c in LABELLED_TEXT_COLUMNS:
        if c == "betrag":
            value = double_text(F.col(c))
        else:
            value = F.col(c).cast("string")
        pieces.append(F.concat(F.lit(c + ": "), F.coalesce(value, F.lit(""))))
    return F.trim(F.regexp_replace(F.concat_ws(" ", *pieces), "(?U)\\s+", " "))


def labelled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).select("row_id", labelled_text_column().alias("text"))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the jobs above return; tests compare the jobs with them.

GRANTS_COLUMN_PROFILE_SQL = """
WITH cols AS (
  SELECT 'id' AS column_name, CAST(id AS VARCHAR) AS v FROM grants UNION ALL
  SELECT 'name', name FROM grants UNION ALL
  SELECT 'geber', geber FROM grants UNION ALL
  SELECT 'art', art FROM grants UNION ALL
  SELECT 'jahr', CAST(jahr AS VARCHAR) FROM grants UNION ALL
  SELECT 'anschrift', anschrift FROM grants UNION ALL
  SELECT 'politikbereich', politikbereich FROM grants UNION ALL
  SELECT 'zweck', zweck FROM grants UNION ALL
  SELECT 'betrag', CAST(CASE WHEN isnan(betrag) THEN NULL ELSE betrag END AS VARCHAR) FROM grants UNION ALL
  SELECT 'empfaengerid', empfaengerid FROM grants
), per_value AS (
  SELECT column_name, v, COUNT(*) AS n FROM cols WHERE v IS NOT NULL GROUP BY column_name, v
), per_col AS (
  SELECT column_name, SUM(n) AS non_null, COUNT(*) AS unique_values,
         COUNT(*) FILTER (WHERE n = 1) AS singletons
  FROM per_value GROUP BY column_name
), names AS (
  SELECT DISTINCT column_name FROM cols
), tot AS (
  SELECT COUNT(*) AS total_rows,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM grants)) AS full_row_duplicates
  FROM grants
)
SELECT n.column_name, CAST(t.total_rows AS BIGINT) AS total_rows,
       CAST(t.total_rows - COALESCE(p.non_null, 0) AS BIGINT) AS missing,
       CAST(COALESCE(p.non_null, 0) AS BIGINT) AS non_null,
       CAST(COALESCE(p.unique_values, 0) AS BIGINT) AS unique_values,
       CASE WHEN COALESCE(p.non_null, 0) > 0 THEN 100.0 * p.unique_values / p.non_null END AS unique_pct,
       CAST(COALESCE(p.non_null, 0) - COALESCE(p.unique_values, 0) AS BIGINT) AS duplicated_rows,
       CAST(COALESCE(p.singletons, 0) AS BIGINT) AS singletons,
       CAST(t.full_row_duplicates AS BIGINT) AS full_row_duplicates
FROM names n LEFT JOIN per_col p USING (column_name) CROSS JOIN tot t
"""

GRANTS_NUMERIC_SUMMARY_SQL = """
SELECT 'betrag' AS column_name, COUNT(b) AS n, MIN(b) AS min_value, MAX(b) AS max_value,
       AVG(b) AS mean_value, MEDIAN(b) AS median_value
FROM (SELECT CASE WHEN isnan(betrag) THEN NULL ELSE betrag END AS b FROM grants)
UNION ALL
SELECT 'jahr', COUNT(jahr), MIN(jahr)::DOUBLE, MAX(jahr)::DOUBLE, AVG(jahr), MEDIAN(jahr::DOUBLE)
FROM grants
"""

INVALID_YEARS_SQL = """
SELECT id, jahr FROM grants WHERE jahr IS NOT NULL AND (jahr < 1900 OR jahr > 2026)
"""

FULL_ROW_DUPLICATES_SQL = """
SELECT id, name, geber, art, jahr, anschrift, politikbereich, zweck, betrag, empfaengerid,
       COUNT(*) AS copies
FROM grants
GROUP BY ALL
HAVING COUNT(*) > 1
"""

POLICY_AREA_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT politikbereich AS label, COUNT(*) AS rows FROM grants
  WHERE politikbereich IS NOT NULL GROUP BY 1
), s AS (
  SELECT label, rows, rows / SUM(rows) OVER () AS share FROM c
), out AS (
  SELECT label, rows, share FROM s WHERE share >= 0.01
  UNION ALL
  SELECT 'other (' || COUNT(*) || ')', SUM(rows), SUM(share) FROM s WHERE share < 0.01
  HAVING COUNT(*) > 0
)
SELECT label, CAST(rows AS BIGINT) AS rows, share, rows < 30 AS low_support FROM out
"""

POLICY_AREA_EXTREMES_SQL = """
WITH c AS (
  SELECT politikbereich AS label, COUNT(*) AS rows FROM grants
  WHERE politikbereich IS NOT NULL GROUP BY 1
), top AS (
  SELECT label, rows, 'top' AS "end" FROM c ORDER BY rows DESC, label LIMIT 5
), bottom AS (
  SELECT label, rows, 'bottom' AS "end" FROM c ORDER BY rows ASC, label LIMIT 5
)
SELECT * FROM top
UNION ALL
SELECT * FROM bottom WHERE label NOT IN (SELECT label FROM top)
"""
