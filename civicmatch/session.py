"""Spark session defaults and the shared work folder for persisted job outputs."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "civicmatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    On a cluster, pass master=None and let spark-submit decide; shuffle
    partitions should then be sized to the data (about 128-256 MB per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCAL_BASE: str | None = None


def _base_dir(spark: SparkSession) -> str:
    global _LOCAL_BASE
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if _LOCAL_BASE is None:
        _LOCAL_BASE = tempfile.mkdtemp(prefix="civicmatch-")
    return _LOCAL_BASE


def work_dir(spark: SparkSession, job: str) -> str:
    """Folder for the persisted outputs of `job`, under spark.checkpoint.dir.

    The cluster names a shared folder in spark.checkpoint.dir; it is read from
    the session. Only when it is unset (local runs and tests) a fresh local
    folder is made once per process and used as the checkpoint folder.
    """
    base = _base_dir(spark).rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return base + "/civicmatch/" + job


def fresh_output(spark: SparkSession, job: str, name: str) -> str:
    """A new, unused folder for one output of one run of `job`.

    Every run writes to its own folder, so nothing written earlier is ever
    overwritten or deleted by a later run.
    """
    import uuid
    return f"{work_dir(spark, job)}/{name}/run-{uuid.uuid4().hex[:12]}"


def stage(df, job: str, name: str, compression: str = "snappy"):
    """Write `df` once as Parquet under a fresh folder and return the written
    table: cuts lineage so later branches read it instead of recomputing
    (and re-running Python helpers), and survives executor loss. The shuffle
    files of the write are removed once it is done. Long texts take about a
    third less room with compression="zstd"."""
    spark = df.sparkSession
    path = fresh_output(spark, job, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.parquet(path)
