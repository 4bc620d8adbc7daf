"""Streaming jobs run over replays of the stored tables: each returns what the job has delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.windows import AGGREGATE_COLUMNS
from sensorflow.plans import inputs, merge
from sensorflow.plans.backfill import batch_window_backfill
from sensorflow.session import ensure_utc, run_folder
from sensorflow.sources.dimension import ParquetDimension
from sensorflow.sources.landing import landed_file_stream
from sensorflow.sources.records import RECORD_KEY, after_offsets, latest_offsets, record_file_stream, up_to_offsets
from sensorflow.sources.replay import empty_folder, moment, stage_landing, stage_topic
from sensorflow.sources.sinks import BatchTable, ConsoleSink, TopicSink
from sensorflow.sources.tables import read_table
from sensorflow.streaming.ingest import EnrichAsArrived, EnrichToTable, ParseToTables
from sensorflow.streaming.ledger import OffsetLedger, account
from sensorflow.streaming.service import run_service
from sensorflow.streaming.starts import offsets_of_first_start, with_skipped_records
from sensorflow.streaming.summary import latest_summary, run_summary
from sensorflow.streaming.windows import Delivery, run_until_caught_up, run_window_job

#: Where the jobs that show a restart are stopped.
STOP = "2024-03-09 12:00:00"
#: Where the job that reads only new records is first started.
START = "2024-03-09 12:00:30"


def _delivery(run: str) -> Delivery:
    return Delivery(
        BatchTable(f"{run}/aggregates"),
        TopicSink(folder=f"{run}/topic_out"),
        ConsoleSink(log_folder=f"{run}/console"),
    )


def _aggregates(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.parquet(f"{run}/aggregates").select(*AGGREGATE_COLUMNS)


def _window_run(spark: SparkSession, tables: str, minutes: int = 1, delay_seconds: int = 2) -> str:
    ensure_utc(spark)
    run = run_folder(spark, "stream-window")
    stage_topic(spark, tables, f"{run}/topic")
    snap = inputs.snapshot(spark, tables)
    run_window_job(
        record_file_stream(spark, f"{run}/topic"), snap, _delivery(run), f"{run}/checkpoint", minutes, delay_seconds
    )
    return run


def stream_window_aggregates(spark: SparkSession, tables: str) -> DataFrame:
    return _aggregates(spark, _window_run(spark, tables))


def stream_window_aggregates_hourly(spark: SparkSession, tables: str) -> DataFrame:
    return _aggregates(spark, _window_run(spark, tables, minutes=60))


def stream_watermark_delay(spark: SparkSession, tables: str) -> DataFrame:
    return _aggregates(spark, _window_run(spark, tables, delay_seconds=60))


def stream_fan_out(spark: SparkSession, tables: str) -> DataFrame:
    run = _window_run(spark, tables)
    topic = spark.read.parquet(f"{run}/topic_out").select(F.lit("topic").alias("sink"), F.col("value").alias("body"))
    console = spark.read.parquet(f"{run}/console").select(F.lit("console").alias("sink"), F.col("line").alias("body"))
    return topic.unionByName(console)


def stream_window_restart(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    run = run_folder(spark, "stream-restart")
    snap = inputs.snapshot(spark, tables)
    delivery = _delivery(run)
    stage_topic(spark, tables, f"{run}/topic", F.col("kafka_ts") < moment(STOP))
    run_window_job(record_file_stream(spark, f"{run}/topic"), snap, delivery, f"{run}/checkpoint")
    stage_topic(spark, tables, f"{run}/topic", F.col("kafka_ts") >= moment(STOP))
    run_window_job(record_file_stream(spark, f"{run}/topic"), snap, delivery, f"{run}/checkpoint")
    return _aggregates(spark, run)


def _file_run(spark: SparkSession, tables: str, split: bool) -> str:
    ensure_utc(spark)
    run = run_folder(spark, "file-stream")
    snap = inputs.snapshot(spark, tables)
    delivery = _delivery(run)
    landing = empty_folder(spark, f"{run}/landing")
    parts = [F.col("file_mtime") < moment(STOP), F.col("file_mtime") >= moment(STOP)] if split else [None]
    for where in parts:
        stage_landing(spark, tables, landing, where)
        run_window_job(landed_file_stream(spark, landing), snap, delivery, f"{run}/checkpoint", text="line", key=())
    return run


def file_stream_window_aggregates(spark: SparkSession, tables: str) -> DataFrame:
    return _aggregates(spark, _file_run(spark, tables, split=False))


def stream_file_restart(spark: SparkSession, tables: str) -> DataFrame:
    return _aggregates(spark, _file_run(spark, tables, split=True))


def stream_reading_summary(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    run = run_folder(spark, "stream-summary")
    stage_topic(spark, tables, f"{run}/topic")
    snap = inputs.snapshot(spark, tables)
    table = BatchTable(f"{run}/summary")
    run_summary(record_file_stream(spark, f"{run}/topic"), snap, table, f"{run}/checkpoint")
    return latest_summary(table, spark)


def _two_part_ingest(spark: SparkSession, tables: str, name: str, make_sink) -> str:
    ensure_utc(spark)
    run = run_folder(spark, name)
    sink = make_sink(run)
    for where in (F.col("kafka_ts") < moment(STOP), F.col("kafka_ts") >= moment(STOP)):
        stage_topic(spark, tables, f"{run}/topic", where)
        run_until_caught_up(record_file_stream(spark, f"{run}/topic"), sink, f"{run}/checkpoint")
    return run


def stream_parse_to_table(spark: SparkSession, tables: str) -> DataFrame:
    run = _two_part_ingest(
        spark, tables, "stream-parse",
        lambda r: ParseToTables(BatchTable(f"{r}/readings"), BatchTable(f"{r}/quarantine")),
    )
    return spark.read.parquet(f"{run}/readings").drop("batch_id")


def stream_enrich_to_table(spark: SparkSession, tables: str) -> DataFrame:
    snap = inputs.snapshot(spark, tables)
    run = _two_part_ingest(spark, tables, "stream-enrich", lambda r: EnrichToTable(BatchTable(f"{r}/enriched"), snap))
    return spark.read.parquet(f"{run}/enriched").drop("batch_id")


def _service_run(spark: SparkSession, tables: str, types: DataFrame | None) -> DataFrame:
    ensure_utc(spark)
    run = run_folder(spark, "service")
    stage_topic(spark, tables, f"{run}/topic")
    store = ParquetDimension(f"{run}/device_types")
    if types is not None:
        store.write(types)
    run_service(spark, store, record_file_stream(spark, f"{run}/topic"), _delivery(run),
                                         f"{run}/checkpoint")
    return _aggregates(spark, run)


def service_entry(spark: SparkSession, tables: str) -> DataFrame:
    """The service on a deployment whose dimension table already stands."""
    return _service_run(spark, tables, read_table(spark, tables, "device_types"))


def service_first_start(spark: SparkSession, tables: str) -> DataFrame:
    """The service on a new deployment, without a dimension table."""
    return _service_run(spark, tables, None)


def service_start_at_latest(spark: SparkSession, tables: str, start: str = START) -> DataFrame:
    """The window job first started on a topic in use, from its latest offsets, and which results are incomplete for it."""
    ensure_utc(spark)
    run = run_folder(spark, "start-at-latest")
    stage_topic(spark, tables, f"{run}/topic")
    snap, records = inputs.snapshot(spark, tables), inputs.records(spark, tables)
    offsets = offsets_of_first_start(f"{run}/start", latest_offsets(records, moment(start)))
    new = after_offsets(record_file_stream(spark, f"{run}/topic"), offsets)
    run_window_job(new, snap, _delivery(run), f"{run}/checkpoint")
    skipped = inputs.timed_readings(up_to_offsets(records, offsets))
    return with_skipped_records(_aggregates(spark, run), skipped, snap)


def aggregates_merge_upsert(spark: SparkSession, tables: str) -> DataFrame:
    streamed = stream_window_aggregates(spark, tables)
    folder = run_folder(spark, "aggregates-table")
    merge.merge_into(spark, folder, streamed)
    merge.merge_into(spark, folder, batch_window_backfill(spark, tables))
    return merge.read_table(spark, folder)


def ingest_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Every offset of the topic after it was ingested: runs of equally many deliveries, and where their records went."""
    run = _two_part_ingest(
        spark, tables, "stream-ledger",
        lambda r: ParseToTables(BatchTable(f"{r}/readings"), BatchTable(f"{r}/quarantine")),
    )
    quarantined = spark.read.parquet(f"{run}/quarantine").select(*RECORD_KEY)
    return account(OffsetLedger(f"{run}/readings-offsets"), quarantined)


def stream_live_renames(spark: SparkSession, tables: str) -> DataFrame:
    """The topic's readings under the names in force as they arrived, while the dimension changes under the running job."""
    snap = inputs.snapshot(spark, tables)
    changes = lambda: read_table(spark, tables, "device_type_updates")
    run = _two_part_ingest(spark, tables, "stream-renames", lambda r: EnrichAsArrived(BatchTable(f"{r}/named"), snap, changes))
    return spark.read.parquet(f"{run}/named").drop("batch_id")
