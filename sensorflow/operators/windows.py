"""Tumbling event-time window aggregates per device-type name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.formatting import half_up_1, window_label

AGGREGATE_COLUMNS = (
    "window_start",
    "window_end",
    "window_time",
    "device_type",
    "avg_temperature",
    "median_humidity",
    "events_count",
)


def check_window(minutes: int, delay_seconds: int = 0) -> None:
    if not isinstance(minutes, int) or minutes <= 0:
        raise ValueError(f"window size must be a positive whole number of minutes, got {minutes!r}")
    if not isinstance(delay_seconds, int) or delay_seconds < 0:
        raise ValueError(f"watermark delay must be a non-negative whole number of seconds, got {delay_seconds!r}")


def tumbling(event_time: Column | str, minutes: int) -> Column:
    """Half-open ``[start, start + minutes)`` window aligned to 1970-01-01 00:00."""
    check_window(minutes)
    return F.window(event_time, f"{minutes} minutes")


def with_window(readings: DataFrame, minutes: int) -> DataFrame:
    """Add the ``window`` struct column, keeping the other columns."""
    return readings.withColumn("window", tumbling("event_time", minutes))


def window_aggregates(enriched: DataFrame, minutes: int = 1) -> DataFrame:
    """Mean temperature, exact median humidity and row count per window and type name.

    ``enriched`` has ``event_time``, ``temperature``, ``humidity`` and ``device_type``
    (and may already carry the ``window`` column).  Ids sharing a name form one
    group; names compare exactly.  Only groups with rows appear.  The median is the
    interpolated 50th percentile (mean of the two middle values for an even count);
    NaN makes the mean NaN and sorts above every number for the median.  Both
    measures are rounded half up to one decimal.  The aggregate runs partial and
    final: partial buffers (a value-count map for the median) are combined on the map
    side, so a hot type never moves its raw rows through the shuffle.
    """
    if "window" not in enriched.columns:
        enriched = with_window(enriched, minutes)
    grouped = enriched.groupBy("window", "device_type").agg(
        F.avg("temperature").alias("_avg_t"),
        F.percentile("humidity", 0.5).alias("_median_h"),
        F.count(F.lit(1)).alias("events_count"),
    )
    return finish(grouped)


def finish(grouped: DataFrame) -> DataFrame:
    start = F.col("window.start")
    return grouped.select(
        start.alias("window_start"),
        F.col("window.end").alias("window_end"),
        window_label(start).alias("window_time"),
        "device_type",
        half_up_1("_avg_t").alias("avg_temperature"),
        half_up_1("_median_h").alias("median_humidity"),
        F.col("events_count").cast("bigint").alias("events_count"),
    )


def approx_window_aggregates(enriched: DataFrame, minutes: int = 60, accuracy: int = 10000) -> DataFrame:
    """As :func:`window_aggregates` but with ``percentile_approx`` for the median.

    The approximate median keeps a fixed-size sketch per group instead of a count
    per distinct value; with the default accuracy its rank error is at most n/10000.
    It is one of the group's values, unrounded.
    """
    if "window" not in enriched.columns:
        enriched = with_window(enriched, minutes)
    grouped = enriched.groupBy("window", "device_type").agg(
        F.avg("temperature").alias("_avg_t"),
        F.percentile_approx("humidity", 0.5, accuracy).alias("approx_median_humidity"),
        F.count(F.lit(1)).alias("events_count"),
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "device_type",
        half_up_1("_avg_t").alias("avg_temperature"),
        "approx_median_humidity",
        F.col("events_count").cast("bigint").alias("events_count"),
    )
