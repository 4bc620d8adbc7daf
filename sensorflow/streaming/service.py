"""The service entry point: bootstrap the dimension, then run the streaming window job.

``python -m sensorflow.streaming.service --dimension-url jdbc:postgresql://... --bootstrap-servers host:9092``

The dimension is bootstrapped (created if absent, seed types upserted, read back and
counted) before any stream starts; if it cannot be read or written the process
exits with status 1 and starts nothing.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from sensorflow.plans.dimension import bootstrap
from sensorflow.session import checkpoint_root, ensure_utc
from sensorflow.sources.dimension import JdbcDimension, ParquetDimension, load_snapshot
from sensorflow.sources.records import kafka_record_stream
from sensorflow.sources.sinks import BatchTable, ConsoleSink, TopicSink
from sensorflow.streaming.windows import Delivery, RunReport, closed_window_stream, run_stream, run_until_caught_up

log = logging.getLogger(__name__)


class DimensionUnavailable(RuntimeError):
    """The dimension could not be bootstrapped; no stream was started."""


def bootstrap_or_fail(spark: SparkSession, store) -> int:
    try:
        listing = bootstrap(spark, store, store)
        return listing.count()
    except Exception as exc:
        raise DimensionUnavailable(f"device-type dimension unavailable: {exc}") from exc


def run_service(spark: SparkSession, store, raw: DataFrame, delivery: Delivery, checkpoint: str,
                minutes: int = 1, delay_seconds: int = 2, until_caught_up: bool = True) -> RunReport:
    """Bootstrap ``store``, log its size, then run the window job over ``raw`` against it."""
    ensure_utc(spark)
    rows = bootstrap_or_fail(spark, store)
    log.info("device-type dimension ready with %d rows", rows)
    snap = load_snapshot(store.read(spark))
    stream = closed_window_stream(raw, snap, minutes, delay_seconds)
    if until_caught_up:
        return run_until_caught_up(stream, delivery, checkpoint)
    writer = stream.writeStream.outputMode("append").foreachBatch(delivery)
    return run_stream(spark, writer.option("checkpointLocation", checkpoint))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Closed-window sensor aggregates from a Kafka topic.")
    parser.add_argument("--bootstrap-servers", default="localhost:9092")
    parser.add_argument("--input-topic", default="iot_events")
    parser.add_argument("--output-topic", default="iot_aggregates")
    parser.add_argument("--dimension-url", help="JDBC URL of the device-type table")
    parser.add_argument("--dimension-path", help="Parquet folder of the device-type table")
    parser.add_argument("--dimension-user")
    parser.add_argument("--dimension-password")
    parser.add_argument("--window-minutes", type=int, default=1)
    parser.add_argument("--watermark-seconds", type=int, default=2)
    parser.add_argument("--starting-offsets", default="latest")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = (
        SparkSession.builder.appName("sensor-window-aggregates")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        # Window state can be large on a busy topic; RocksDB keeps it off the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
    root = checkpoint_root(spark)
    if args.dimension_url:
        props = {k: v for k, v in (("user", args.dimension_user), ("password", args.dimension_password)) if v}
        store = JdbcDimension(args.dimension_url, properties=props)
    else:
        store = ParquetDimension(args.dimension_path or f"{root}/device_types")
    raw = kafka_record_stream(spark, args.bootstrap_servers, args.input_topic, args.starting_offsets)
    delivery = Delivery(
        BatchTable(f"{root}/aggregates"),
        TopicSink(args.output_topic, bootstrap_servers=args.bootstrap_servers),
        ConsoleSink(),
    )
    try:
        run_service(spark, store, raw, delivery, f"{root}/window-job", args.window_minutes,
                    args.watermark_seconds, until_caught_up=False)
    except DimensionUnavailable as exc:
        log.error("%s", exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
