"""Running summary of readings: totals, means and a count per device-type id.

The work splits in two so the same code serves a batch and a stream.  The partials
are one row per distinct id (sums and counts), which a stream keeps as its state;
the final step joins them to the dimension and folds them into totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.formatting import half_up_1
from sensorflow.session import pin

SUMMARY_COLUMNS = ("device_type_id", "readings", "total_readings", "avg_temperature", "avg_humidity")


def summary_partials(readings: DataFrame) -> DataFrame:
    """Per-id counts and measure sums; null ids form their own row."""
    return readings.groupBy("device_type_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temperature").alias("sum_t"),
        F.count("temperature").alias("n_t"),
        F.sum("humidity").alias("sum_h"),
        F.count("humidity").alias("n_h"),
    )


def _mean(total: str, n: str):
    # No values gives 0.0; a NaN among them makes the sum, and so the mean, NaN.
    return F.when(F.col(n) > 0, half_up_1(F.col(total) / F.col(n))).otherwise(F.lit(0.0))


def summary_from_partials(partials: DataFrame, types: DataFrame) -> DataFrame:
    """One row per dimension id with its count and the totals over all readings.

    Unknown and null ids count in the totals and means only.  The totals are one row,
    joined to every dimension row.
    """
    totals = partials.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_readings"),
        F.sum("sum_t").alias("sum_t"),
        F.coalesce(F.sum("n_t"), F.lit(0)).alias("n_t"),
        F.sum("sum_h").alias("sum_h"),
        F.coalesce(F.sum("n_h"), F.lit(0)).alias("n_h"),
    ).select(
        "total_readings",
        _mean("sum_t", "n_t").alias("avg_temperature"),
        _mean("sum_h", "n_h").alias("avg_humidity"),
    )
    per_id = partials.where(F.col("device_type_id").isNotNull()).select("device_type_id", "n")
    counts = types.select(F.col("id").alias("device_type_id")).join(per_id, "device_type_id", "left")
    # ``totals`` is exactly one row, so this join neither grows nor shuffles the dimension.
    return counts.crossJoin(F.broadcast(totals)).select(
        F.col("device_type_id").cast("int").alias("device_type_id"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("readings"),
        "total_readings",
        "avg_temperature",
        "avg_humidity",
    )


def reading_summary(readings: DataFrame, types: DataFrame) -> DataFrame:
    # One row per id, used for the totals and for the counts: stored, so that the readings are scanned once.
    return summary_from_partials(pin(summary_partials(readings)), types)
