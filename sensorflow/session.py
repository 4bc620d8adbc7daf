"""Session settings and shared folders the jobs rely on."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

#: Readings carry naive wall-clock times; every job reads and labels them as UTC.
SESSION_TIME_ZONE = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone so parsing and ``HH:mm`` labels use the wall clock."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, pinned snapshots and job outputs that must survive the
    loss of an executor live below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
    if not root:
        root = tempfile.mkdtemp(prefix="run-")
        log.warning("spark.checkpoint.dir is unset; using %s for this session", root)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the reliable checkpoint folder and cut its lineage.

    Later reads see exactly these rows even if the source changes or an executor
    holding cached blocks is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
