"""Results per minute that merge exactly: hours, days and late corrections come from them alone.

A partial holds the readings of one minute, device type, source and humidity value: their number, and
the sum and number of their temperatures.  The humidity values with their numbers are a histogram, so
medians of any longer period are exact.  Humidity has few distinct values, so a minute's partials stay
few however many readings it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.formatting import half_up_1

GRAINS = ("hour", "day")
#: Values that a sketch keeps at its top level. With this many, ranks are off by less than half a percent.
SKETCH_SIZE = 1024


def _number(column: str) -> F.Column:
    """The measure, or null where it is not a number: one such reading would spoil a whole day."""
    return F.when(~F.isnan(column), F.col(column))


def minute_partials(enriched: DataFrame, source: str) -> DataFrame:
    """``minute, device_type, source, humidity, readings, temperature_sum, temperatures`` of named readings with a time."""
    return enriched.groupBy(
        F.date_trunc("minute", "event_time").alias("minute"), "device_type", F.lit(source).alias("source"), _number("humidity").alias("humidity")
    ).agg(
        F.count("*").alias("readings"),
        F.sum(_number("temperature")).alias("temperature_sum"),
        F.count(_number("temperature")).alias("temperatures"),
    )


def roll_up(partials: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """Hours and days from the partials of minutes: measures, and readings in all and by source."""
    by_source = [F.sum(F.when(F.col("source") == s, F.col("readings")).otherwise(0)).alias(f"{s}_readings") for s in sources]

    def periods(grain: str) -> DataFrame:
        start = F.date_trunc(grain, "minute").alias("period_start")
        return partials.groupBy(F.lit(grain).alias("grain"), start, "device_type").agg(
            half_up_1(F.sum("temperature_sum") / F.nullif(F.sum("temperatures"), F.lit(0))).alias("avg_temperature"),
            half_up_1(F.percentile("humidity", 0.5, F.col("readings"))).alias("median_humidity"),
            F.sum("readings").alias("events_count"),
            *by_source,
        )

    return periods(GRAINS[0]).unionByName(periods(GRAINS[1]))


def humidity_sketches(enriched: DataFrame) -> DataFrame:
    """``minute, device_type, sketch, humidities``: a small summary of each minute's humidities that merges with others."""
    return enriched.groupBy(F.date_trunc("minute", "event_time").alias("minute"), "device_type").agg(
        F.kll_sketch_agg_double(_number("humidity"), SKETCH_SIZE).alias("sketch"), F.count(_number("humidity")).alias("humidities")
    )


def daily_quantiles(sketches: DataFrame, percents: tuple[int, ...]) -> DataFrame:
    """Humidity quantiles per day and device type from merged sketches; each is one of the day's values."""
    merged = sketches.groupBy(F.to_date("minute").alias("day"), "device_type").agg(
        F.kll_merge_agg_double(F.when(F.col("humidities") > 0, F.col("sketch")), SKETCH_SIZE).alias("sketch"), F.sum("humidities").alias("humidities")
    )
    each = merged.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    # A percentage from an explode isn't constant, as the function asks for, so each has its own branch.
    found = F.coalesce(*(F.when(F.col("percent") == p, F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100))) for p in percents))
    return each.select("day", "device_type", "percent", F.when(F.col("humidities") > 0, found).alias("approx_humidity"), "humidities")
