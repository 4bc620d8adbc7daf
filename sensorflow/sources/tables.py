"""The tables of a telemetry folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.session import ensure_utc

#: Column lists of the stored tables, in stored order.
TABLE_COLUMNS = {
    "sensor_messages": ("kafka_partition", "kafka_offset", "kafka_ts", "payload"),
    "landing_lines": ("file_name", "file_mtime", "line_no", "line"),
    "sensor_readings": ("device_type_id", "event_time", "temperature", "humidity"),
    "device_types": ("id", "type_name"),
    "device_type_updates": ("batch_id", "id", "type_name", "submitted_at"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared columns, in a UTC session."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name)).select(*TABLE_COLUMNS[name])

