"""Audit jobs: summaries, repeats, unusable records, unknown types, late arrivals, files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import audits, gaps, lateness, outliers
from sensorflow.operators.enrich import enrich
from sensorflow.operators.parse import parse_records
from sensorflow.operators.summary import reading_summary as summarize
from sensorflow.operators.windows import window_aggregates, with_window
from sensorflow.plans import inputs
from sensorflow.sources.records import RECORD_KEY, distinct_records
from sensorflow.sources.tables import read_table


def reading_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Totals, means and per-id counts over every archive row."""
    snap = inputs.snapshot(spark, tables)
    return summarize(read_table(spark, tables, "sensor_readings"), snap.table)


def object_readings(records: DataFrame) -> DataFrame:
    """Each record once whose payload is a JSON object, with its typed fields."""
    parsed = parse_records(records, keep=RECORD_KEY, flag=True).where("is_object")
    return distinct_records(parsed.select(*RECORD_KEY, "device_type_id", "temperature", "humidity"))


def reading_summary_from_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The running summary of the topic, computed in one batch."""
    snap = inputs.snapshot(spark, tables)
    return summarize(object_readings(inputs.records(spark, tables)), snap.table)


def quarantine_unusable_messages(spark: SparkSession, tables: str) -> DataFrame:
    snap = inputs.snapshot(spark, tables)
    return audits.quarantine(inputs.records(spark, tables), snap.lookup_side())


def duplicate_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return audits.duplicate_deliveries(inputs.records(spark, tables))


def unknown_type_readings(spark: SparkSession, tables: str) -> DataFrame:
    snap = inputs.snapshot(spark, tables)
    return audits.unknown_type_readings(inputs.records(spark, tables), snap.lookup_side())


def landing_file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return audits.landing_file_inventory(read_table(spark, tables, "landing_lines"))


def late_readings_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Late and on-time counts per window and type, in arrival order, 2-second delay."""
    snap = inputs.snapshot(spark, tables)
    return lateness.late_readings_audit(inputs.records(spark, tables), snap.lookup_side())


def late_records(spark: SparkSession, tables: str) -> DataFrame:
    """The records a record-at-a-time window job drops as late, in arrival order."""
    snap = inputs.snapshot(spark, tables)
    return lateness.late_records(inputs.records(spark, tables), snap.lookup_side())


def open_windows(records: DataFrame, snap, minutes: int = 1, delay_seconds: int = 2) -> DataFrame:
    """Backfill rows whose window ends after the final watermark: what state still holds.

    The watermark is the greatest parsed event time (known type or not) minus the delay.  It is
    found first, so that only readings of open windows are shuffled and aggregated.
    """
    timed = parse_records(records, keep=RECORD_KEY).where(F.col("event_time").isNotNull())
    latest = timed.agg(F.max(F.unix_micros("event_time"))).first()[0]
    mark = F.timestamp_micros(F.lit(latest).cast("long") - delay_seconds * 1_000_000)
    still_open = with_window(timed, minutes).where(F.col("window.end") > mark)
    return window_aggregates(enrich(distinct_records(still_open), snap.lookup_side()), minutes)


def stream_open_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Windows still open when the whole topic has arrived in one trigger, with their partial values."""
    return open_windows(inputs.records(spark, tables), inputs.snapshot(spark, tables))


def window_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Windows that late readings changed: the values published when they closed, and the complete ones."""
    snap = inputs.snapshot(spark, tables)
    return lateness.window_corrections(inputs.records(spark, tables), snap.lookup_side())


def late_readings_audit_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Late and on-time counts per hour and type, and the watermark delay that would have kept all readings."""
    snap = inputs.snapshot(spark, tables)
    return lateness.delays_needed(inputs.records(spark, tables), snap.lookup_side(), minutes=60)


def late_drops_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Records that hourly micro-batches drop behind the watermark, beside those late record by record."""
    snap = inputs.snapshot(spark, tables)
    return lateness.drops_by_batch(inputs.records(spark, tables), snap.lookup_side())


def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """When each device type was silent, in whole minutes."""
    snap = inputs.snapshot(spark, tables)
    timed = parse_records(inputs.records(spark, tables), keep=()).where(F.col("event_time").isNotNull())
    return gaps.reporting_gaps(enrich(timed, snap.lookup_side()), snap.table)


def sensor_glitches(spark: SparkSession, tables: str) -> DataFrame:
    """Measures far outside the quartiles of their device type."""
    snap = inputs.snapshot(spark, tables)
    parsed = parse_records(inputs.records(spark, tables), keep=RECORD_KEY)
    return outliers.implausible_values(enrich(parsed, snap.lookup_side(), keep=RECORD_KEY))


def payload_field_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Which fields the payloads carry, with which JSON types, and since when.

    Turns on ``spark.sql.variant.allowDuplicateKeys`` for the session: payloads that repeat a name
    inside a nested object are objects too.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return audits.payload_fields(inputs.records(spark, tables))
