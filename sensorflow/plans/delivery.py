"""Batch jobs that deliver: each computes its rows, writes them where consumers read, and returns them.

Outputs go to a fresh folder below the shared checkpoint folder; a folder stands in for a topic where
no broker is given.  The computing functions in the other modules write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.outputs import to_messages, to_report_lines
from sensorflow.operators.windows import window_aggregates
from sensorflow.operators.enrich import enrich
from sensorflow.plans import audits, backfill, dimension, inputs, readings
from sensorflow.session import pin, run_folder
from sensorflow.sources.sinks import ConsoleSink, TopicSink


def _stored(spark: SparkSession, aggregates: DataFrame) -> DataFrame:
    folder = run_folder(spark, "aggregates")
    backfill.write_aggregates(aggregates, folder)
    return backfill.read_aggregates(spark, folder)


def published_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The 1-minute backfill, written to the aggregates table and published as one message per row."""
    run = run_folder(spark, "backfill")
    return backfill.run_backfill(spark, tables, f"{run}/aggregates", TopicSink(folder=f"{run}/topic"))


def stored_archive_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The backfill from the typed archive, written to an aggregates table."""
    return _stored(spark, backfill.archive_window_backfill(spark, tables))


def stored_landing_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The backfill from landed files, written to an aggregates table."""
    return _stored(spark, backfill.landing_window_aggregates(spark, tables))


def stored_renamed_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The backfill under the names that the dimension's changes give, written to an aggregates table."""
    return _stored(spark, dimension.upsert_then_backfill(spark, tables))


def published_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The backfill's messages, written without keys to the output topic."""
    messages = to_messages(_stored(spark, backfill.batch_window_backfill(spark, tables)))
    TopicSink(folder=run_folder(spark, "topic")).write(messages, 0)
    return messages


def printed_report(spark: SparkSession, tables: str) -> DataFrame:
    """The backfill's report lines, printed whole."""
    lines = to_report_lines(_stored(spark, backfill.batch_window_backfill(spark, tables)))
    ConsoleSink().write(lines, 0)
    return lines


def published_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The archive's readings as wire messages, written as text lines and read back."""
    folder = run_folder(spark, "readings")
    readings.write_messages(readings.publish_readings(spark, tables), folder)
    return spark.read.text(folder)


def replayed_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Usable landed lines as wire messages, written in the order of their files' times, names and lines."""
    ordered = pin(readings.replay_landing_to_topic(spark, tables))  # sorted once, for the write and the result
    readings.write_messages(ordered, run_folder(spark, "replay"))
    return ordered


def stored_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Unusable records with their reasons, written to a table of their own."""
    folder = run_folder(spark, "quarantine")
    audits.quarantine_unusable_messages(spark, tables).write.parquet(folder)
    return spark.read.parquet(folder)


def archive_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the archive to an input topic, aggregate it from there, publish the results, read them back.

    Every message is checked before any result is published.
    """
    received = published_readings(spark, tables).select(F.col("value").alias("payload"))
    readings.check_payloads(received)
    enriched = enrich(readings.parse_column_values(received, "payload").where("event_time is not null"), inputs.snapshot(spark, tables).lookup_side())
    folder = run_folder(spark, "topic")
    TopicSink(folder=folder).write(to_messages(window_aggregates(enriched, 1)), 0)
    # Measures are read as text first, since NaN is a string in JSON.
    fields = F.from_json("value", "window_time string, device_type string, avg_temperature string, median_humidity string")
    sent = spark.read.parquet(folder).select(fields.alias("m")).select("m.*")
    return sent.select("window_time", "device_type", *(F.col(c).cast("double").alias(c) for c in ("avg_temperature", "median_humidity")))
