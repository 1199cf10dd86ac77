"""Table scans and schema guards.

Every table is a Parquet dataset `<data_dir>/<name>.parquet`. Scans stay lazy so
Catalyst can push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten columns of a published grant record.
GRANT_COLUMNS = [
    "id", "name", "geber", "art", "jahr", "anschrift",
    "politikbereich", "zweck", "betrag", "empfaengerid",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def saved_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that earlier runs may have written; without any rows if none did."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "columns") -> None:
    """Fail with the sorted list of missing column names."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"Missing {what}: {missing}")


def read_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant records with the ten known columns; a NaN amount becomes NULL."""
    df = read_table(spark, data_dir, "grants")
    require_columns(df, GRANT_COLUMNS, "grant columns")
    betrag = F.col("betrag").cast("double")
    return df.select(
        *[c for c in GRANT_COLUMNS if c != "betrag"],
        F.when(F.isnan(betrag), F.lit(None).cast("double")).otherwise(betrag).alias("betrag"),
    ).select(*GRANT_COLUMNS)
