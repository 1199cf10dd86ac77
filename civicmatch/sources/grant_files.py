"""Grant records from semicolon-separated text files, read without changing a character.

Quoted fields may hold line breaks, so a line isn't always a record. Every block
of a file counts the quotes of its lines; with the counts of the blocks before
it, each line knows whether it begins inside a quoted field. So large files are
read by many tasks, and no record is cut where a block ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmatch.sources.tables import GRANT_COLUMNS, require_columns

TYPES = {"id": "BIGINT", "jahr": "INT", "betrag": "DOUBLE"}  # the others are text
# Blank text stays, a backslash is a plain character, and nothing malformed is replaced or dropped.
OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "FAILFAST", "multiLine": "true", "emptyValue": "",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def text_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, number, record): the records of all files below `path`, numbered from 1 in each; invalid UTF-8 is an error."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.validate_utf8("value").alias("value"))
    lines = lines.withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("block_quotes")).select(
        "file", "block", F.coalesce(F.sum("block_quotes").over(before), F.lit(0)).alias("quotes_before"))
    above = Window.partitionBy("file", "block").orderBy("line")
    inside = F.col("quotes_before") + F.sum("quotes").over(above) - F.col("quotes")
    starts = lines.join(blocks, ["file", "block"]).withColumn("start", (inside % 2 == 0).cast("int"))
    counts = starts.groupBy("file", "block").agg(F.sum("start").alias("block_starts")).select(
        "file", "block", F.coalesce(F.sum("block_starts").over(before), F.lit(0)).alias("starts_before"))
    numbered = starts.join(counts, ["file", "block"]).withColumn("number", F.col("starts_before") + F.sum("start").over(above))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    return numbered.groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record"))


def read_grant_files(spark: SparkSession, path: str) -> DataFrame:
    """Grant records of all files below `path`, whose first lines name the columns in any order.

    Empty fields are NULL, and so is an amount that is no number. Missing columns, invalid UTF-8, records with too
    many or too few fields and unreadable numbers are errors.
    """
    records = text_records(spark, path)
    heads = records.where("number = 1").select("file", F.col("record").alias("head"))
    out = None
    for row in heads.select("head").distinct().collect():  # one for each order of columns
        names = [n.strip().strip('"') for n in row["head"].lstrip("\ufeff").rstrip("\r").split(";")]
        schema = ", ".join(f"`{n}` {TYPES.get(n, 'STRING')}" for n in names)
        body = records.where("number > 1").join(heads.where(F.col("head") == row["head"]), "file")
        found = body.select(F.from_csv("record", schema, OPTIONS).alias("r")).select("r.*")
        require_columns(found, GRANT_COLUMNS, "grant columns")
        texts = {c: F.nullif(F.col(c), F.lit("")) for c in GRANT_COLUMNS if c not in TYPES}
        found = found.withColumns(texts | {"betrag": F.when(~F.isnan("betrag"), F.col("betrag"))}).select(*GRANT_COLUMNS)
        out = found if out is None else out.unionByName(found)
    if out is None:
        raise ValueError(f"no records under {path}")
    return out
