"""Lookup join of readings to the device-type dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.dimension import accepted_changes, name_history
from sensorflow.session import pin
from sensorflow.sources.records import RECORD_KEY


def enrich(readings: DataFrame, lookup: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Inner many-to-one join on ``device_type_id = id``, naming the type ``device_type``.

    Readings with a null or unknown id drop; null measures and times stay.  The join
    uses null-safe equality: the dimension holds no null id, so the result is the
    same, but Catalyst then infers no ``device_type_id IS NOT NULL`` filter that it
    could push below a watermark, so every parsed reading still advances event time.
    ``lookup`` is the dimension's lookup side (broadcast when its size allows).
    """
    dim = lookup.select(F.col("id").alias("_dim_id"), F.col("type_name").alias("device_type"))
    joined = readings.join(dim, readings["device_type_id"].eqNullSafe(dim["_dim_id"]), "inner")
    measures = [c for c in ("event_time", "temperature", "humidity") if c in readings.columns]
    return joined.select(*keep, *measures, "device_type", *[c for c in joined.columns if c == "window"])


def under_names_in_force(arrived: DataFrame, current: DataFrame, updates: DataFrame) -> DataFrame:
    """Parsed records under the names that held when the hour of their ``kafka_ts`` began.

    ``current`` is the dimension before all ``updates``.  ``dimension_batch`` is the latest change batch in
    force then, null if none was.  Records of null ids, or of ids not known yet, drop.
    """
    hours = pin(arrived.select(F.date_trunc("hour", "kafka_ts").alias("hour")).distinct())
    batches = accepted_changes(updates).groupBy("batch_id").agg(F.first("submitted_at").alias("submitted_at"))
    # One row for each hour of arrival, next to a few change batches.
    applied = hours.join(batches, F.col("submitted_at") <= F.col("hour"), "left").groupBy("hour").agg(F.max("batch_id").alias("dimension_batch"))
    then = (F.col("since").isNull() | (F.col("since") <= F.col("hour"))) & (F.col("until").isNull() | (F.col("hour") < F.col("until")))
    names = pin(applied.join(name_history(current, updates), then).select("hour", "id", F.col("type_name").alias("device_type"), "dimension_batch"))
    here = (F.date_trunc("hour", "kafka_ts") == F.col("hour")) & (F.col("device_type_id") == F.col("id"))
    named = arrived.join(names, here)
    return named.select(*RECORD_KEY, "event_time", "temperature", "humidity", "device_type", "dimension_batch")
