"""One history of the readings from all sources, by minute, hour and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.audits import without_copied_files
from sensorflow.operators.enrich import enrich
from sensorflow.operators.partials import daily_quantiles, humidity_sketches, minute_partials
from sensorflow.plans import inputs
from sensorflow.session import run_folder
from sensorflow.sources.history import History
from sensorflow.sources.records import record_file_stream
from sensorflow.sources.replay import moment, stage_topic
from sensorflow.sources.tables import read_table
from sensorflow.streaming.ingest import AddToHistory
from sensorflow.streaming.windows import run_until_caught_up

#: The topic is taken in up to here first, and the rest, with what comes late for earlier windows, after it.
FIRST_PART = "2024-03-09 12:00:00"
#: The humidity quantiles reported per day.
PERCENTS = (5, 25, 50, 75, 95)


def history_rollups(spark: SparkSession, tables: str) -> DataFrame:
    """Hours and days per device type over the archive, the landed files (re-uploads aside) and the topic.

    The archive and the files are loaded as they are; the topic is ingested as a stream in two parts.
    """
    snap, run = inputs.snapshot(spark, tables), run_folder(spark, "history")
    history = History(run)
    lines = without_copied_files(read_table(spark, tables, "landing_lines"))
    archive = inputs.archive_readings(read_table(spark, tables, "sensor_readings"))
    for source, readings in (("archive", archive), ("landed", inputs.landing_readings(lines))):
        history.add(minute_partials(enrich(readings, snap.lookup_side()), source), source)
    history.refresh(spark, "archive", "landed")
    for part in (F.col("kafka_ts") < moment(FIRST_PART), F.col("kafka_ts") >= moment(FIRST_PART)):
        stage_topic(spark, tables, f"{run}/topic", part)
        run_until_caught_up(record_file_stream(spark, f"{run}/topic"), AddToHistory(history, snap), f"{run}/checkpoint")
    return history.periods(spark)


def daily_humidity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Humidity quantiles per day and device type, from stored sketches of the minutes."""
    folder = run_folder(spark, "sketches")
    named = enrich(inputs.timed_readings(inputs.records(spark, tables)), inputs.snapshot(spark, tables).lookup_side())
    humidity_sketches(named).write.parquet(folder)
    return daily_quantiles(spark.read.parquet(folder), PERCENTS)
