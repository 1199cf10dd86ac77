"""Progress records of resumable jobs, kept as small JSON files next to their
chunk outputs in a shared folder (any Hadoop file system)."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def input_fingerprint(*frames: DataFrame) -> str:
    """Hash of the names, sizes and times of the files behind the given scans.

    The same files give the same state; a file that was written anew under its
    old name counts as new input.
    """
    files = sorted({unquote(f) for df in frames for f in df.inputFiles()})
    if not files:
        return "empty"
    found = frames[0].sparkSession.read.format("binaryFile").load(files)
    row = found.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(F.bit_xor("h"), F.count("h")).first()
    return f"{row[0] & (1 << 64) - 1:016x}-{row[1]}"


def read_progress(spark: SparkSession, state_dir: str, schema: str) -> list[dict]:
    """All progress records written so far (empty when the job never ran)."""
    path = f"{state_dir}/progress"
    if not path_exists(spark, path):
        return []
    df = spark.read.option("recursiveFileLookup", "true").schema(schema).json(path)
    return [r.asDict() for r in df.collect()]


def write_progress(spark: SparkSession, state_dir: str, record: dict, schema: str) -> None:
    """Append one progress record (its own file, so nothing is rewritten)."""
    df = spark.createDataFrame([record], schema)
    df.coalesce(1).write.json(f"{state_dir}/progress/rec-{uuid.uuid4().hex[:12]}")


def attempt_path(state_dir: str, name: str) -> str:
    """A new folder for one attempt at one chunk; a stopped attempt leaves an
    unreferenced folder behind and is simply redone under a new name."""
    return f"{state_dir}/chunks/{name}/attempt-{uuid.uuid4().hex[:12]}"


class StopRequested(RuntimeError):
    """Raised when a job is told to stop after a number of chunks."""
