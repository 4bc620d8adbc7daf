"""Reports over the topic at sf0.01, checked against brute-force Python over every record."""

import collections
import datetime as dt
import json
import math
import statistics

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from sensorflow.operators.audits import payload_fields
from sensorflow.operators.dimension import apply_update_batches
from sensorflow.plans import audits, dimension, inputs, views
from sensorflow.sources.records import RECORD_SCHEMA
from sensorflow.sources.tables import read_table
from test_parsing import brute_parse

MINUTE, EPOCH = dt.timedelta(minutes=1), dt.datetime(1970, 1, 1)


def start_of(t, minutes=1):
    return t - (t - EPOCH) % (minutes * MINUTE)


@pytest.fixture(scope="module")
def types(spark, sf001):
    return {r["id"]: r["type_name"] for r in read_table(spark, sf001, "device_types").collect()}


@pytest.fixture(scope="module")
def arrived(spark, sf001):
    """Each record once in arrival order: key, arrival, fields, and the latest event time before it."""
    once = {(r["kafka_ts"], r["kafka_partition"], r["kafka_offset"]): r["payload"] for r in read_table(spark, sf001, "sensor_messages").collect()}
    out, latest = [], None
    for key in sorted(once):
        fields = brute_parse(once[key])
        out.append((key, *fields, latest, once[key]))
        if fields[1] is not None:
            latest = fields[1] if latest is None else max(latest, fields[1])
    return out


def groups_of(arrived, types, minutes):
    groups = collections.defaultdict(list)
    for key, dev, time, t, h, latest, _ in arrived:
        if time is not None and dev in types:
            start = start_of(time, minutes)
            over = latest - start - minutes * MINUTE if latest else None
            groups[start, types[dev]].append((over is not None and over >= dt.timedelta(seconds=2), over, t, h))
    return {k: v for k, v in groups.items() if any(r[0] for r in v)}


def test_hourly_delays_keep_every_reading(spark, sf001, arrived, types):
    want = sorted(((start, name, sum(r[0] for r in rows), sum(not r[0] for r in rows),
                    max(r[1] for r in rows if r[1] is not None) // dt.timedelta(seconds=1) + 1)
                   for (start, name), rows in groups_of(arrived, types, 60).items()), key=repr)
    assert want and rows_of(audits.late_readings_audit_hourly(spark, sf001)) == want


def test_drops_by_batch(spark, sf001, arrived, types):
    batches = collections.defaultdict(list)
    for row in arrived:
        batches[start_of(row[0][0], 60)].append(row)
    want, tops = [], []
    for hour in sorted(batches):
        before = [t for t in tops[:-1] if t is not None]
        known = [(start_of(r[2]) + MINUTE, r[5]) for r in batches[hour] if r[2] is not None and r[1] in types]
        delay = dt.timedelta(seconds=2)
        dropped = sum(end <= max(before) - delay for end, _ in known) if before else 0
        want.append((hour, len(batches[hour]), dropped, sum(latest is not None and end <= latest - delay for end, latest in known)))
        tops.append(max((r[2] for r in batches[hour] if r[2] is not None), default=None))
    got = rows_of(audits.late_drops_by_batch(spark, sf001))
    assert got == sorted(want, key=repr)
    assert any(r[2] for r in got)


def test_no_readings_no_gaps(spark):
    from sensorflow.operators.gaps import reporting_gaps
    none = spark.createDataFrame([], "device_type string, event_time timestamp")
    assert reporting_gaps(none, spark.createDataFrame([(1, "a")], "id int, type_name string")).count() == 0


def test_glitches_lie_outside_the_quartiles(spark, sf001, arrived, types):
    values = collections.defaultdict(list)
    for key, dev, _, t, h, _, _ in arrived:
        for measure, x in (("temperature", t), ("humidity", h)):
            if dev in types and x is not None and x != "NaN" and not math.isnan(x):
                values[types[dev], measure].append((x, key[1], key[2]))
    want = set()
    for (name, measure), rows in values.items():
        if len(rows) > 1:
            q1, _, q3 = statistics.quantiles([x for x, *_ in rows], n=4, method="inclusive")
            low, high = round(q1 - 3 * (q3 - q1), 9), round(q3 + 3 * (q3 - q1), 9)
            want |= {(p, o, measure, name, x) for x, p, o in rows if x < low or x > high}
    got = audits.sensor_glitches(spark, sf001)
    assert want and set(rows_of(got, got.columns[:5])) == want


def test_payload_fields(spark, sf001, arrived):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    want = collections.defaultdict(list)
    refuse = lambda x: (_ for _ in ()).throw(ValueError(x))
    for key, *_, payload in arrived:
        try:
            entries = json.loads(payload or "", object_pairs_hook=lambda pairs: ("object", pairs), parse_constant=refuse)
        except ValueError:
            continue
        if isinstance(entries, tuple):
            for field in {(k, "object" if isinstance(v, tuple) else names[type(v)]) for k, v in entries[1]}:
                want[field].append(key[0])
    got = rows_of(audits.payload_field_inventory(spark, sf001))
    assert got == sorted(((*k, len(v), min(v), max(v)) for k, v in want.items()), key=repr)


def test_repeated_and_nested_fields(spark):
    # Made-up payloads.
    from helpers import records
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    got = payload_fields(records(spark, ['{"a":1,"a":"1","a":2.5,"":null}', '{"a":{"b":1,"b":2}}', '{"a":1} x', "[1]", None, "null", "{}"]))
    assert rows_of(got, ["field", "json_type", "messages"]) == [("", "null", 1), ("a", "number", 1), ("a", "object", 1), ("a", "string", 1)]


def test_repeats_are_counted_by_neighbouring_offsets(spark):
    offsets = [*range(200), *range(100), 5_000_000_000, None, None]
    rows = [(0, x, dt.datetime(2024, 3, 8, 0, 0, (x or 0) % 60), '{"a":1}') for x in offsets]
    found = payload_fields(spark.createDataFrame(rows, RECORD_SCHEMA))
    assert rows_of(found, ["field", "json_type", "messages"]) == [("a", "number", 202)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "hashpartitioning" in x and "kafka_offset" in x]


def test_names_in_force(spark, sf001, arrived):
    updates = read_table(spark, sf001, "device_type_updates")
    stored, changes = read_table(spark, sf001, "device_types"), collections.defaultdict(list)
    for r in updates.collect():
        changes[r["submitted_at"]].append(r["batch_id"])
    in_force = [(dt.datetime.min, {r["id"]: r["type_name"] for r in stored.collect()})]
    for since in sorted(changes):
        known = apply_update_batches(stored, updates.where(F.col("submitted_at") <= F.lit(since)))
        in_force.append((since, {r["id"]: r["type_name"] for r in known.collect()}))
    want = collections.Counter()
    for key, dev, time, *_ in arrived:
        names = [n for since, n in in_force if since <= key[0]][-1]
        if time is not None and dev in names:
            want[start_of(time), names[dev]] += 1
    got = dimension.backfill_names_in_force(spark, sf001)
    assert rows_of(got, ["window_start", "device_type", "events_count"]) == sorted(((*k, n) for k, n in want.items()), key=repr)


def test_stage_views(spark, sf001):
    report = views.readings_by_type(spark, sf001)
    named = spark.sql("SELECT device_type, count(*) AS n, count(event_time) AS timed FROM enriched_events GROUP BY device_type")
    want = {r["device_type"]: (r["n"], r["timed"]) for r in named.collect()}
    got = {r["device_type"]: (r["readings"], r["windowed_readings"]) for r in report.collect()}
    assert {k: v for k, v in got.items() if v != (0, 0)} == want
    assert len(got) == spark.table("device_types").select("type_name").distinct().count()


def test_wire_text_of_readings(spark):
    # A made-up reading.
    from sensorflow.functions.formatting import wire_value
    row = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 20, 17), 20.0, None)], "i int, t timestamp, a double, b double")
    assert row.select(wire_value("i", "t", "a", "b")).first()[0] == '{"device_type_id": 1, "event_time": "2024-01-01T20:17:00.000", "temperature": 20.0, "humidity": null}'
