"""Shared inputs of the jobs: stored records, parsed readings and the dimension snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.parse import parse_lines, parse_records
from sensorflow.sources.dimension import Snapshot, load_snapshot
from sensorflow.sources.records import RECORD_KEY, distinct_records
from sensorflow.sources.tables import read_table


def records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sensor_messages")


def snapshot(spark: SparkSession, tables: str) -> Snapshot:
    return load_snapshot(read_table(spark, tables, "device_types"))


def timed_readings(records_df: DataFrame) -> DataFrame:
    """Each record once, parsed, with a non-null event time: the input of every window job.

    Repeats are removed after parsing and narrowing, so the shuffle on the record key
    moves typed columns only, never payload text.
    """
    parsed = parse_records(records_df, keep=RECORD_KEY).where(F.col("event_time").isNotNull())
    return distinct_records(parsed)


def landing_readings(lines: DataFrame) -> DataFrame:
    """Every landed line parsed; re-uploaded copies count again (they are separate files)."""
    return parse_lines(lines, keep=("file_name", "line_no")).where(F.col("event_time").isNotNull())


def archive_readings(archive: DataFrame) -> DataFrame:
    """Rows of the typed archive with a time; every row is one reading, repeats included."""
    return archive.where(F.col("event_time").isNotNull())
