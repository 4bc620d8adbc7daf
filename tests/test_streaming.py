"""The streaming window job: closing, late rows, restarts, fan-out and ingest."""

import io
import time

from pyspark.sql import functions as F

from helpers import SEED, records, rows_of, seed_snapshot, wire
from sensorflow.session import run_folder
from sensorflow.sources.records import record_file_stream
from sensorflow.sources.sinks import BatchTable, ConsoleSink, TopicSink
from sensorflow.streaming.ingest import EnrichToTable, ParseToTables
from sensorflow.streaming.summary import latest_summary, run_summary
from sensorflow.streaming.windows import Delivery, run_until_caught_up, run_window_job

NAME = dict(SEED)


class Topic:
    """A topic replay folder that the test appends record files to."""

    def __init__(self, spark, run):
        self.spark, self.folder, self.offset = spark, f"{run}/topic", 0

    def append(self, rows):
        df = records(self.spark, [wire(*r) for r in rows], start_offset=self.offset)
        self.offset += len(rows)
        df.coalesce(1).write.mode("append").parquet(self.folder)
        time.sleep(0.05)

    def stream(self):
        return record_file_stream(self.spark, self.folder)


def _job(spark, run, delay=2):
    delivery = Delivery(BatchTable(f"{run}/aggregates"), TopicSink(folder=f"{run}/topic_out"),
                        ConsoleSink(out=io.StringIO(), log_folder=f"{run}/console"))
    return lambda topic, snap: run_window_job(topic.stream(), snap, delivery, f"{run}/checkpoint",
                                              delay_seconds=delay)


def _emitted(spark, run):
    try:
        return rows_of(spark.read.parquet(f"{run}/aggregates"),
                       ["window_time", "device_type", "avg_temperature", "median_humidity", "events_count"])
    except Exception:
        return []


def test_watermark_closing_and_late_rows(spark):
    run = run_folder(spark, "wm-test")
    topic, job, snap = Topic(spark, run), _job(spark, run), seed_snapshot(spark)
    topic.append([(1, "20:17:10.000", 20, 40), (1, "20:18:01.998", 30, 60)])
    job(topic, snap)
    assert _emitted(spark, run) == []
    topic.append([(1, "20:17:20.000", 22, 50)])
    job(topic, snap)
    assert _emitted(spark, run) == []
    topic.append([(9, "20:18:02.000", 20, 40)])
    job(topic, snap)
    assert _emitted(spark, run) == [("20:17", NAME[1], 21.0, 45.0, 2)]
    topic.append([(1, "20:17:30.000", 99, 99)])
    late = job(topic, snap)
    assert _emitted(spark, run) == [("20:17", NAME[1], 21.0, 45.0, 2)]
    assert late.dropped_late == 1
    topic.append([(9, "20:19:02.000", 20, 40)])
    job(topic, snap)
    assert _emitted(spark, run) == sorted([("20:17", NAME[1], 21.0, 45.0, 2), ("20:18", NAME[1], 30.0, 60.0, 1)], key=repr)


def test_one_trigger_equals_batch_for_closed_windows(spark):
    from test_windows import GOLDEN

    run = run_folder(spark, "one-trigger")
    topic = Topic(spark, run)
    topic.append(GOLDEN)
    topic.append([GOLDEN[0]])  # a producer re-send at a new offset counts again
    _job(spark, run)(topic, seed_snapshot(spark))
    # The greatest time is 20:18:20, so the watermark 20:18:18 closes 20:17 only.
    got = {(r[0], r[1]): r[4] for r in _emitted(spark, run)}
    assert got == {("20:17", NAME[1]): 5, ("20:17", NAME[2]): 3, ("20:17", NAME[3]): 2, ("20:17", NAME[4]): 1}


def test_fan_out_sinks_agree(spark):
    from test_windows import GOLDEN

    run = run_folder(spark, "fan-out")
    topic = Topic(spark, run)
    topic.append(GOLDEN + [(9, "20:30:00.000", 1, 1)])
    _job(spark, run)(topic, seed_snapshot(spark))
    msgs = spark.read.parquet(f"{run}/topic_out")
    lines = spark.read.parquet(f"{run}/console")
    assert msgs.count() == lines.count() == 6
    assert msgs.select(F.get_json_object("value", "$.window_time").alias("w")).distinct().count() == 2


def test_restart_resumes_without_repeats(spark):
    run = run_folder(spark, "restart")
    topic, job, snap = Topic(spark, run), _job(spark, run), seed_snapshot(spark)
    topic.append([(1, "20:17:10.000", 20, 40), (2, "20:18:30.000", 30, 60)])
    job(topic, snap)
    topic.append([(2, "20:18:40.000", 10, 20), (9, "20:20:00.000", 1, 1)])
    job(topic, snap)
    assert _emitted(spark, run) == sorted([("20:17", NAME[1], 20.0, 40.0, 1), ("20:18", NAME[2], 20.0, 40.0, 2)], key=repr)


def test_parse_to_tables_once_across_restart(spark):
    run = run_folder(spark, "ingest")
    topic = Topic(spark, run)
    sink = ParseToTables(BatchTable(f"{run}/readings"), BatchTable(f"{run}/quarantine"))
    topic.append([(1, "20:17:10.000", 20, 40), (None, "20:17:11.000", 1, 1)])
    run_until_caught_up(topic.stream(), sink, f"{run}/checkpoint")
    # A re-landed copy of offset 0 arrives after the restart with a new record.
    again = records(spark, [wire(1, "20:17:10.000", 20, 40), wire(2, "20:17:12.000", 1, 1)], start_offset=0)
    again.where("kafka_offset = 0").unionByName(
        records(spark, [wire(2, "20:17:12.000", 1, 1)], start_offset=5)).write.mode("append").parquet(topic.folder)
    run_until_caught_up(topic.stream(), sink, f"{run}/checkpoint")
    readings = spark.read.parquet(f"{run}/readings")
    assert sorted(r["kafka_offset"] for r in readings.collect()) == [0, 5]
    assert [r["kafka_offset"] for r in spark.read.parquet(f"{run}/quarantine").collect()] == [1]


def test_stream_summary_counts_each_record_once(spark):
    run = run_folder(spark, "summary")
    topic = Topic(spark, run)
    topic.append([(1, "20:17:10.000", 20, 40), (9, "20:17:11.000", 30, None), (None, "20:17:12.000", None, 50)])
    table = BatchTable(f"{run}/summary")
    snap = seed_snapshot(spark)
    run_summary(topic.stream(), snap, table, f"{run}/checkpoint")
    out = {r["device_type_id"]: r for r in latest_summary(table, spark).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]
    assert (out[1]["readings"], out[2]["readings"]) == (1, 0)
    assert (out[1]["total_readings"], out[1]["avg_temperature"], out[1]["avg_humidity"]) == (3, 25.0, 45.0)


def test_stream_summary_counts_records_that_arrive_hours_late(spark):
    run = run_folder(spark, "late-summary")
    topic, table, snap = Topic(spark, run), BatchTable(f"{run}/summary"), seed_snapshot(spark)
    topic.append([(1, "20:17:10.000", 20, 40)] * 5)
    run_summary(topic.stream(), snap, table, f"{run}/checkpoint")
    early = records(spark, [wire(2, "17:00:00.000", 30, 50)] * 7, partition=1).withColumn("kafka_ts", F.expr("kafka_ts - interval 3 hours"))
    again = records(spark, [wire(1, "20:17:10.000", 20, 40)], start_offset=2)
    early.union(again).write.mode("append").parquet(topic.folder)
    run_summary(topic.stream(), snap, table, f"{run}/checkpoint")
    out = {r["device_type_id"]: r for r in latest_summary(table, spark).collect()}
    assert (out[1]["readings"], out[2]["readings"], out[1]["total_readings"]) == (5, 7, 12)


def test_ingest_starts_again_after_a_first_write_cut_short(spark, tmp_path):
    topic, snap = Topic(spark, str(tmp_path)), seed_snapshot(spark)
    topic.append([(1, "20:17:10.000", 20, 40)])
    for name in ("parsed", "enriched", "quarantine"):
        (tmp_path / name / "batch_id=0" / "_temporary" / "0").mkdir(parents=True)
    table = lambda name: BatchTable(str(tmp_path / name))
    for name, sink in (("parsed", ParseToTables(table("parsed"), table("quarantine"))), ("enriched", EnrichToTable(table("enriched"), snap))):
        for batch_id in (1, 2):
            sink(spark.read.parquet(topic.folder), batch_id)
        assert [r["kafka_offset"] for r in table(name).read(spark).collect()] == [0]


def test_report_covers_every_batch(spark, tmp_path):
    topic = Topic(spark, str(tmp_path))
    topic.append([(1, "20:17:10.000", 20, 40)])
    first = next((tmp_path / "topic").glob("part-*.parquet"))
    for i in range(104):
        (tmp_path / "topic" / f"copy-{i}.parquet").write_bytes(first.read_bytes())
    stream = spark.readStream.schema(spark.read.parquet(topic.folder).schema).option("maxFilesPerTrigger", 1).parquet(topic.folder)
    run = run_until_caught_up(stream, lambda batch, batch_id: batch.count(), str(tmp_path / "checkpoint"))
    assert run.batches >= 105 and run.input_rows == 105
