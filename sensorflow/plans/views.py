"""The stages of the window job as named views, for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.plans import inputs
from sensorflow.plans.backfill import batch_window_backfill
from sensorflow.plans.readings import enrich_readings, parse_readings

DELIVERED = """
WITH per_id AS (SELECT device_type_id, count(*) AS n FROM iot_events GROUP BY device_type_id),
     names AS (SELECT type_name, count(*) AS type_ids, coalesce(sum(n), 0) AS readings
               FROM device_types LEFT JOIN per_id ON device_type_id = id GROUP BY type_name),
     closed AS (SELECT device_type, sum(events_count) AS n, count(*) AS windows FROM aggregates GROUP BY device_type)
SELECT type_name AS device_type, type_ids, readings, coalesce(n, 0) AS windowed_readings, coalesce(windows, 0) AS windows
FROM names LEFT JOIN closed ON device_type = type_name
"""


def create_stage_views(spark: SparkSession, tables: str) -> None:
    """Name the stages for this session: ``iot_events`` (parsed), ``device_types``, ``enriched_events``, ``aggregates``."""
    parse_readings(spark, tables).createOrReplaceTempView("iot_events")
    inputs.snapshot(spark, tables).table.createOrReplaceTempView("device_types")
    enrich_readings(spark, tables).createOrReplaceTempView("enriched_events")
    batch_window_backfill(spark, tables).createOrReplaceTempView("aggregates")


def readings_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """What each device type delivers, reported from the views: ids, readings, and windows with readings."""
    create_stage_views(spark, tables)
    return spark.sql(DELIVERED)
