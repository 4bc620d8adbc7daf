"""An aggregates table keyed by ``(window_start, device_type)`` that accepts revisions.

Streamed results land first; a later backfill revises them.  A merge replaces rows
with the same key, inserts new keys and deletes nothing.  The table is partitioned
by window date and a merge rewrites only the dates it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.windows import AGGREGATE_COLUMNS
from sensorflow.session import pin
from sensorflow.sources.dimension import path_exists

KEY = ("window_start", "device_type")


def merge_rows(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """``incoming`` plus the rows of ``current`` whose key it does not hold."""
    kept = current.join(incoming.select(*KEY), list(KEY), "left_anti")
    return incoming.unionByName(kept)


def merge_into(spark: SparkSession, folder: str, incoming: DataFrame) -> None:
    """Merge ``incoming`` aggregates into the table at ``folder`` (created if absent)."""
    inc = pin(incoming.select(*AGGREGATE_COLUMNS).withColumn("window_date", F.to_date("window_start")))
    if path_exists(spark, folder):
        touched = inc.select("window_date").distinct()
        current = spark.read.parquet(folder).join(touched, "window_date", "left_semi")
        merged = merge_rows(current.select(*inc.columns), inc)
    else:
        merged = inc
    # Pinned: the rows are materialized before the dates they were read from are replaced.
    merged = pin(merged)
    merged.repartition("window_date", F.hour("window_start")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_date").parquet(folder)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select(*AGGREGATE_COLUMNS)
