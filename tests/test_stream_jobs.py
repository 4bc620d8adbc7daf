"""The streaming jobs over replays of stored tables, compared with batch jobs over the same tables."""

import contextlib
import datetime
import io
import math

import pytest
from helpers import records as made_records, seed_snapshot, wire

from sensorflow.operators.enrich import enrich
from sensorflow.operators.windows import window_aggregates
from sensorflow.plans import audits, history, inputs, streams
from sensorflow.sources.landing import LISTING_TASKS, landed_file_stream
from sensorflow.sources.records import after_offsets, latest_offsets, up_to_offsets
from sensorflow.sources.replay import moment, stage_landing
from sensorflow.sources.tables import read_table
from sensorflow.streaming.starts import offsets_of_first_start, with_skipped_records


def _rows(df, cols=None):
    cols = cols or df.columns
    def n(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(n(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def _quiet(fn, *args):
    with contextlib.redirect_stdout(io.StringIO()):
        return fn(*args)


def _check_service(spark, sf, got):
    seed = {"Датчик температуры", "Датчик влажности", "Климат-контроль", "Метеостанция", "Датчик температуры и влажности"}
    names = {r["device_type"] for r in got.select("device_type").distinct().collect()}
    assert seed <= names


def test_fan_out_sinks_carry_the_same_windows(spark, sf001):
    got = _quiet(streams.stream_fan_out, spark, sf001)
    counts = {r["sink"]: r["count"] for r in got.groupBy("sink").count().collect()}
    assert counts["topic"] == counts["console"] > 0


def test_stream_summary_equals_batch(spark, sf001):
    got = _quiet(streams.stream_reading_summary, spark, sf001)
    assert _rows(got) == _rows(audits.reading_summary_from_messages(spark, sf001))


def test_later_starts_keep_the_offsets_of_the_first(spark, sf001, tmp_path):
    records = read_table(spark, sf001, "sensor_messages")
    first = offsets_of_first_start(str(tmp_path / "start"), latest_offsets(records, moment(streams.START)))
    again = offsets_of_first_start(str(tmp_path / "start"), latest_offsets(records, moment("2024-03-10 12:00:00")))
    assert _rows(first) == _rows(again) == _rows(latest_offsets(records, moment(streams.START)))


def test_skipped_records_are_counted_by_window(spark):
    # Partition 0 is read from its third record on; partition 1 has no earlier record and is read whole.
    old = made_records(spark, [wire(4, "10:00:05.000", 20, 50), wire(4, "10:00:09.000", 21, 51), wire(4, "10:00:40.000", 22, 52), wire(4, "10:01:01.000", 23, 53)])
    topic = old.unionByName(old).unionByName(made_records(spark, [wire(1, "10:00:50.000", 24, 54)], partition=1))
    offsets, snap = spark.createDataFrame([(0, 1)], "kafka_partition int, last long"), seed_snapshot(spark)
    read, skipped = (inputs.timed_readings(f(topic, offsets)) for f in (after_offsets, up_to_offsets))
    found = with_skipped_records(window_aggregates(enrich(read, snap.lookup_side())), skipped, snap)
    assert sorted((r["window_time"], r["device_type"], r["events_count"], r["skipped_records"]) for r in found.collect()) == [
        ("10:00", "Датчик температуры", 1, 0), ("10:00", "Метеостанция", 1, 2), ("10:01", "Метеостанция", 1, 0),
    ]


def test_landed_files_are_replayed_as_they_are(spark, tmp_path):
    # Made-up names and lines.
    names = [None, "_a b/%2F.jsonl", *(f"gw/{i}.jsonl" for i in range(600))]
    rows = [(name, datetime.datetime(2024, 3, 8), n, None if n == 2 else f"{name} \u00e9 {n}") for name in names for n in (3, 1, 2)]
    lines = spark.createDataFrame(rows, "file_name string, file_mtime timestamp, line_no int, line string")
    lines.write.parquet(str(tmp_path / "landing_lines.parquet"))
    stage_landing(spark, str(tmp_path), str(tmp_path / "landing"))
    files = [x for x in (tmp_path / "landing").rglob("*") if x.is_file()]
    assert sorted(x.read_text("utf-8") for x in files) == sorted(f"{x} \u00e9 1\n\n{x} \u00e9 3\n" for x in names)
    assert len({x.parent for x in files}) <= 256  # a folder for each file would have to be listed on its own


def test_landed_files_are_listed_by_few_tasks(spark, tmp_path):
    assert landed_file_stream(spark, str(tmp_path)).isStreaming
    assert int(spark.conf.get(LISTING_TASKS)) <= 4 * spark.sparkContext.defaultParallelism
