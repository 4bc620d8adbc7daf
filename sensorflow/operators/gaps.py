"""When device types were silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sensorflow.operators.windows import tumbling
from sensorflow.session import pin


def reporting_gaps(enriched: DataFrame, types: DataFrame, minutes: int = 1) -> DataFrame:
    """Longest runs of windows without a reading, for each name in ``types``.

    The span is that of all windows with readings; silence at its ends counts, and a name without
    readings has one gap, the whole span.  Without readings there are no gaps.  Only window starts are
    compared, one row per window and name, so readings needn't be freed of repeats.
    """
    start = F.unix_micros(tumbling("event_time", minutes)["start"])
    starts = pin(enriched.select("device_type", start.alias("at")).distinct())
    step = minutes * 60_000_000
    first, last = starts.agg(F.min("at"), F.max("at")).first()
    ends = F.array(F.lit(first).cast("long") - step, F.lit(last).cast("long") + step)
    edges = types.select(F.col("type_name").alias("device_type")).distinct().select("device_type", F.explode(ends).alias("at"))
    after = F.lead("at").over(Window.partitionBy("device_type").orderBy("at"))
    silent = starts.unionByName(edges).withColumn("next", after).where(F.col("next") - F.col("at") > step)
    return silent.select(
        "device_type",
        F.timestamp_micros(F.col("at") + step).alias("gap_start"),
        F.timestamp_micros("next").alias("gap_end"),
        F.expr(f"(next - at) div {step} - 1").alias("missing_windows"),
    )
