"""Readings whose measures are implausible for their device type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.sources.records import RECORD_KEY, distinct_records

MEASURES = ("temperature", "humidity")


def implausible_values(enriched: DataFrame, spread: float = 3.0) -> DataFrame:
    """Values more than ``spread`` times the quartiles' distance outside the quartiles.

    Quartiles are exact, per device type and measure, over each record once; nulls and NaN are left out
    and never reported.  They come from counts of distinct values, which combine before the shuffle.
    ``enriched`` holds the record key, ``device_type`` and both measures.
    """
    measures = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES))

    def values(rows: DataFrame) -> DataFrame:
        return rows.select(*RECORD_KEY, "device_type", F.inline(measures)).where("value is not null and not isnan(value)")

    quartiles = values(distinct_records(enriched)).groupBy("device_type", "measure").agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    limits = quartiles.select(
        "device_type", "measure",
        F.round(low - spread * (high - low), 9).alias("lower_limit"), F.round(high + spread * (high - low), 9).alias("upper_limit"),
    )
    outside = values(enriched).join(limits, ["device_type", "measure"]).where("value < lower_limit or value > upper_limit")
    return distinct_records(outside, "measure").select(*RECORD_KEY, "measure", "device_type", "value", "lower_limit", "upper_limit")
