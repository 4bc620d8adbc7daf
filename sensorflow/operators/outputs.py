"""The published forms of a window aggregate: a JSON message and a report line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorflow.functions.formatting import json_message, report_line


def to_messages(aggregates: DataFrame) -> DataFrame:
    """``window_start, device_type, value``: the keyless JSON message of each window result.

    The message holds ``window_time, device_type, avg_temperature, median_humidity``;
    the count is left out.
    """
    return aggregates.select(
        "window_start",
        "device_type",
        json_message("window_time", "device_type", "avg_temperature", "median_humidity").alias("value"),
    )


def to_report_lines(aggregates: DataFrame) -> DataFrame:
    """``window_start, device_type, line``: the readable console line of each window result."""
    return aggregates.select(
        "window_start",
        "device_type",
        report_line("window_time", "device_type", "events_count", "avg_temperature", "median_humidity").alias("line"),
    )
