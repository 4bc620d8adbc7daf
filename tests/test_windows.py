"""Window aggregates, rounding and the published formats, on hand-written readings."""


import pytest

from helpers import SEED, at, records, seed_snapshot, wire
from sensorflow.operators.enrich import enrich
from sensorflow.operators.outputs import to_messages, to_report_lines
from sensorflow.operators.windows import approx_window_aggregates, window_aggregates

GOLDEN = [
    (1, "20:17:00.000", 20.0, 40.0),
    (1, "20:17:15.000", 21.0, 41.0),
    (1, "20:17:30.000", 22.0, 50.0),
    (1, "20:17:59.999", 24.0, 60.0),
    (2, "20:17:05.000", 18.0, 30.0),
    (2, "20:17:25.000", 19.0, 70.0),
    (2, "20:17:45.000", 28.0, 31.0),
    (3, "20:17:10.000", None, 55.5),
    (3, "20:17:20.000", 25.0, None),
    (4, "20:17:40.000", None, None),
    (9, "20:17:50.000", 27.0, 65.0),
    (1, "20:18:00.000", 26.0, 45.0),
    (5, "20:18:10.000", 18.2, 30.1),
    (5, "20:18:20.000", 18.9, 30.2),
]

NAME = dict(SEED)
EXPECTED = [
    ("20:17", NAME[1], 21.8, 45.5, 4),
    ("20:17", NAME[2], 21.7, 31.0, 3),
    ("20:17", NAME[3], 25.0, 55.5, 2),
    ("20:17", NAME[4], None, None, 1),
    ("20:18", NAME[1], 26.0, 45.0, 1),
    ("20:18", NAME[5], 18.6, 30.2, 2),
]

COLS = ["window_time", "device_type", "avg_temperature", "median_humidity", "events_count"]


def golden_records(spark):
    return records(spark, [wire(*r) for r in GOLDEN])


def test_nan_makes_mean_nan_and_sorts_last_for_median(spark):
    readings = spark.createDataFrame(
        [("x", at("20:17:01"), 1.0, 1.0), ("x", at("20:17:02"), float("nan"), 2.0),
         ("x", at("20:17:03"), 3.0, float("nan")), ("x", at("20:17:04"), 4.0, 3.0)],
        "device_type string, event_time timestamp, temperature double, humidity double")
    row = window_aggregates(readings).first()
    assert row["avg_temperature"] != row["avg_temperature"]
    assert row["median_humidity"] == 2.5


def test_half_up_rounding_after_nine_decimals(spark):
    readings = spark.createDataFrame(
        [("x", at("20:17:01"), 30.2, 30.2), ("x", at("20:17:02"), 30.9, 30.9)],
        "device_type string, event_time timestamp, temperature double, humidity double")
    row = window_aggregates(readings).first()
    assert (row["avg_temperature"], row["median_humidity"]) == (30.6, 30.6)


def test_approx_median_is_a_member_within_rank_error(spark):
    vals = [float(v) for v in range(1, 202)]
    readings = spark.createDataFrame([("x", at("20:17:00"), 1.0, v) for v in vals],
                                     "device_type string, event_time timestamp, temperature double, humidity double")
    row = approx_window_aggregates(readings, minutes=60).first()
    n = len(vals)
    rank = sorted(vals).index(row["approx_median_humidity"]) + 1
    assert abs(rank - n / 2) <= 0.01 * n + 1


def test_message_and_report_line_formats(spark):
    agg = spark.createDataFrame(
        [(at("20:17:00"), "20:17", "Метеостанция", 22.8, 50.2, 16),
         (at("20:18:00"), "20:18", "Метеостанция", 26.0, None, 1),
         (at("20:19:00"), "20:19", "Зонд\t\"x\"", float("nan"), 1.0, 2)],
        "window_start timestamp, window_time string, device_type string, avg_temperature double, median_humidity double, events_count long")
    msgs = {r["window_start"]: r["value"] for r in to_messages(agg).collect()}
    assert msgs[at("20:17:00")] == '{"window_time":"20:17","device_type":"Метеостанция","avg_temperature":22.8,"median_humidity":50.2}'
    assert msgs[at("20:18:00")] == '{"window_time":"20:18","device_type":"Метеостанция","avg_temperature":26.0,"median_humidity":null}'
    assert msgs[at("20:19:00")] == '{"window_time":"20:19","device_type":"Зонд\\t\\"x\\"","avg_temperature":"NaN","median_humidity":1.0}'
    lines = {r["window_start"]: r["line"] for r in to_report_lines(agg).collect()}
    assert lines[at("20:17:00")] == "окно 20:17 тип Метеостанция событий 16 средняя темп 22.8 медиана влажн 50.2"
    assert lines[at("20:18:00")] is None
    assert lines[at("20:19:00")].endswith("средняя темп NaN медиана влажн 1.0")


def test_enrich_keeps_null_measures_and_drops_unknown_ids(spark):
    readings = spark.createDataFrame(
        [(1, at("20:17:00"), None, None), (9, at("20:17:00"), 1.0, 1.0), (None, at("20:17:00"), 1.0, 1.0), (2, None, 1.0, 2.0)],
        "device_type_id int, event_time timestamp, temperature double, humidity double")
    out = enrich(readings, seed_snapshot(spark).lookup_side())
    assert sorted(r["device_type"] for r in out.collect()) == sorted([NAME[1], NAME[2]])
    assert out.columns == ["event_time", "temperature", "humidity", "device_type"]
