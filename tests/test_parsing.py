"""Lenient and strict parsing of reading payloads (the payloads are made up for the tests)."""

import datetime as dt
import json
import math
import re

import pytest

from helpers import records, seed_snapshot
from sensorflow.operators.audits import quarantine
from sensorflow.operators.parse import parse_lines, parse_records, parse_records_strict, first_violation

VALID = '{"device_type_id": 1, "event_time": "2024-01-01T20:17:00.000", "temperature": 20.0, "humidity": 40.0}'
T0 = dt.datetime(2024, 1, 1, 20, 17)

CASES = [
    (VALID, (1, T0, 20.0, 40.0)),
    ('{"device_type_id": "2", "event_time": "2024-01-01T20:17:00.000", "temperature": "21.5", "humidity": 40.0}', (2, T0, 21.5, 40.0)),
    ('{"device_type_id": 1, "event_time": "2024-01-01T20:17:00.000", "temperature": 20.0, "humidity": 40.0, "fw": "2.1", "место": "подвал"}', (1, T0, 20.0, 40.0)),
    ('{"event_time": "2024-01-01T20:17:00.000", "temperature": 20.0, "humidity": 40.0}', (None, T0, 20.0, 40.0)),
    ('{"device_type_id": null, "event_time": "2024-01-01T20:17:00.000", "temperature": null, "humidity": 40.0}', (None, T0, None, 40.0)),
    ('{"device_type_id": 1, "event_time": "2024-01-01T20:17:00.000", "temperature": "warm", "humidity": 40.0}', (1, T0, None, 40.0)),
    ('{"device_type_id": 1, "event_time": "2024-01-01T20:17:00.000", "temperature": "NaN", "humidity": 40.0}', (1, T0, "NaN", 40.0)),
    ('{"device_type_id": 1.5, "event_time": "2024-01-01T20:17:00.000", "temperature": 20.0, "humidity": 40.0}', (None, T0, 20.0, 40.0)),
    ('{"device_type_id": 1, "event_time": "2024-01-01T20:17:00.000", "temperature": {"v": 1}, "humidity": [40.0]}', (1, T0, None, None)),
    ('{"device_type_id": 1, "event_time": "2024-01-01T20:17:00", "temperature": 20.0, "humidity": 40.0}', (1, None, 20.0, 40.0)),
    ('{"device_type_id": 1, "event_time": "2024-01-01 20:17:00.000", "temperature": 20.0, "humidity": 40.0}', (1, None, 20.0, 40.0)),
    ('{"device_type_id": 1, "event_time": "2024-01-01T20:17:00.000000", "temperature": 20.0, "humidity": 40.0}', (1, None, 20.0, 40.0)),
    ('{"device_type_id": 1, "event_time": "2024-01-01T20:17:00.000Z", "temperature": 20.0, "humidity": 40.0}', (1, None, 20.0, 40.0)),
    ('{"device_type_id": 99999999999, "event_time": "2024-01-01T20:17:00.000", "temperature": "", "humidity": "--"}', (None, T0, None, None)),
    ('{"Device_Type_Id": 1, "event_time": "2024-01-01T20:17:00.000", "temperature": -40.0, "humidity": 100}', (None, T0, -40.0, 100.0)),
    ('{"device_type_id": -1, "event_time": "2024-02-30T20:17:00.000", "temperature": 1e1, "humidity": true}', (-1, None, 10.0, None)),
    ("not json", (None, None, None, None)),
    ("[]", (None, None, None, None)),
    ("42", (None, None, None, None)),
    ('{"device_type_id": 7, "event_ti', (None, None, None, None)),
    ('{"device_type_id": 7, "temperature": NaN}', (None, None, None, None)),
    ("", (None, None, None, None)),
    (None, (None, None, None, None)),
]


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_lenient_parse_cases(spark):
    df = parse_records(records(spark, [c for c, _ in CASES]), keep=("kafka_offset",)).orderBy("kafka_offset")
    got = [tuple(_norm(r[c]) for c in ("device_type_id", "event_time", "temperature", "humidity")) for r in df.collect()]
    assert got == [want for _, want in CASES]


def test_object_flag(spark):
    df = parse_records(records(spark, [c for c, _ in CASES]), keep=("kafka_offset",), flag=True).orderBy("kafka_offset")
    flags = [r["is_object"] for r in df.collect()]
    assert flags == [True] * 16 + [False] * 7


# Made up: text after or around a valid object that could pass for a part of it.
BROKEN = [VALID + tail for tail in (" x", VALID, "}", ",", "]", "," + VALID, ',"more":1', ',"end":"x"', '],"x":[1', '],"payload":[' + VALID, '],"again":1,"x":[1', '],"again":' + VALID)] + [VALID.replace('"', "'")]


def test_payloads_that_are_more_or_less_than_one_object(spark):
    table = records(spark, BROKEN)
    fields = ("device_type_id", "event_time", "temperature", "humidity", "is_object")
    rows = parse_records(table, keep=(), flag=True).collect()
    assert [tuple(r[c] for c in fields) for r in rows] == [(None, None, None, None, False)] * len(BROKEN)
    reasons = quarantine(table, seed_snapshot(spark).table).collect()
    assert {r["reason"] for r in reasons} == {"unparsed"} and len(reasons) == len(BROKEN)
    for offset in range(len(BROKEN)):
        with pytest.raises(Exception, match="not a JSON object"):
            parse_records_strict(table.where(f"kafka_offset = {offset}")).collect()


def test_numbers_end_with_their_text(spark):
    payload = json.dumps({"device_type_id": "1\n", "event_time": "2024-01-01T20:17:00.000\n", "temperature": "20.0\n", "humidity": " 4"})
    row = parse_records(records(spark, [payload]), keep=()).first()
    assert [row[c] for c in ("device_type_id", "event_time", "temperature", "humidity")] == [None] * 4


def test_landing_line_allows_trailing_carriage_return(spark):
    lines = spark.createDataFrame([("f", 1, VALID + "\r"), ("f", 2, ""), ("f", 3, VALID[:30])], "file_name string, line_no int, line string")
    got = {r["line_no"]: r["event_time"] for r in parse_lines(lines).collect()}
    assert got == {1: T0, 2: None, 3: None}


def test_strict_accepts_missing_and_null_fields_and_skips_tombstones(spark):
    ok = [VALID, '{"device_type_id": null, "event_time": "2024-01-01T20:17:00.000"}', None]
    df = parse_records_strict(records(spark, ok))
    assert df.count() == 2
    assert first_violation(records(spark, ok)) is None


@pytest.mark.parametrize("bad", [
    '{"device_type_id": 1, "event_time": "2024-01-01T20:17:00.000", "temperature": "warm"}',
    '{"device_type_id": 1, "event_time": "2024-01-01T20:17:00"}',
    '{"device_type_id": 1.5}',
    "not json",
    "[]",
])
def test_strict_fails_on_unconvertible(spark, bad):
    df = parse_records_strict(records(spark, [VALID, bad]))
    with pytest.raises(Exception, match="strict parse failed"):
        df.collect()
    assert first_violation(records(spark, [VALID, bad])) is not None


# A brute-force reading of the lenient rules with Python's json module.
_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN")
_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")


def _bad_constant(name):
    raise ValueError(name)


def brute_parse(text):
    try:
        obj = json.loads(text, parse_constant=_bad_constant) if text is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None, None)
    dev = obj.get("device_type_id")
    if isinstance(dev, bool) or not (isinstance(dev, int) or (isinstance(dev, str) and _INT.fullmatch(dev))):
        dev = None
    else:
        dev = int(dev)
        dev = dev if -2**31 <= dev < 2**31 else None
    et = obj.get("event_time")
    when = None
    if isinstance(et, str) and _TIME.fullmatch(et):
        try:
            when = dt.datetime.strptime(et, "%Y-%m-%dT%H:%M:%S.%f")
        except ValueError:
            when = None
    out = []
    for name in ("temperature", "humidity"):
        v = obj.get(name)
        if isinstance(v, bool) or v is None:
            out.append(None)
        elif isinstance(v, (int, float)):
            out.append(float(v))
        elif isinstance(v, str) and _DEC.fullmatch(v):
            out.append(float(v))
        else:
            out.append(None)
    return (dev, when, *[_norm(x) for x in out])


def test_parse_matches_brute_force_on_odd_rows(spark, odd):
    raw = spark.read.parquet(f"{odd}/sensor_messages.parquet")
    parsed = parse_records(raw, keep=("payload",))
    got = [(r["payload"], (r["device_type_id"], r["event_time"], _norm(r["temperature"]), _norm(r["humidity"])))
           for r in parsed.collect()]
    mismatches = [(p, g, brute_parse(p)) for p, g in got if g != brute_parse(p)]
    assert not mismatches[:5]
    assert len(got) == raw.count()
