"""Jobs at sf0.01 checked against DuckDB reference SQL and brute-force Python."""

import collections
import datetime as dt
import math

import duckdb
import pytest

from helpers import norm, rows_of
from sensorflow.plans import audits
from test_parsing import brute_parse

TABLES = ["sensor_messages", "landing_lines", "sensor_readings", "device_types", "device_type_updates"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    return con


def _duck_rows(con, sql, cols):
    cur = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    return sorted((tuple(norm(v) for v in row) for row in cur.fetchall()), key=repr)


@pytest.fixture(scope="module")
def stored(spark, sf001):
    recs = {}
    for r in spark.read.parquet(f"{sf001}/sensor_messages.parquet").collect():
        recs[(r["kafka_partition"], r["kafka_offset"])] = r
    types = {r["id"]: r["type_name"] for r in spark.read.parquet(f"{sf001}/device_types.parquet").collect()}
    return recs, types


def _window_start(t, minutes=1):
    epoch = dt.datetime(1970, 1, 1)
    step = minutes * 60
    secs = int((t - epoch).total_seconds() // step * step)
    return epoch + dt.timedelta(seconds=secs)


def test_late_audit_matches_arrival_order_brute_force(spark, sf001, stored):
    recs, types = stored
    order = sorted(recs.values(), key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"]))
    best = None
    counts = collections.Counter()
    late_keys = set()
    delay = dt.timedelta(seconds=2)
    for r in order:
        dev, et, _, _ = brute_parse(r["payload"])
        if et is not None and dev in types:
            start = _window_start(et)
            late = best is not None and start + dt.timedelta(minutes=1) <= best - delay
            counts[(start, types[dev], late)] += 1
            if late:
                late_keys.add((r["kafka_partition"], r["kafka_offset"]))
        if et is not None:
            best = et if best is None else max(best, et)
    want = sorted(((w, n, counts[(w, n, True)], counts[(w, n, False)]) for (w, n, late) in counts if late), key=repr)
    got = rows_of(audits.late_readings_audit(spark, sf001))
    assert got == want
    got_keys = {(r["kafka_partition"], r["kafka_offset"]) for r in audits.late_records(spark, sf001).collect()}
    assert got_keys == late_keys


def test_quarantine_reasons_match_brute_force(spark, sf001, stored):
    recs, types = stored
    want = {}
    for key, r in recs.items():
        dev, et, _, _ = brute_parse(r["payload"])
        text = r["payload"]
        is_obj = text is not None and _is_object(text)
        reason = ("unparsed" if not is_obj else "no_time" if et is None else "no_type" if dev is None
                  else "unknown_type" if dev not in types else None)
        if reason:
            want[key] = reason
    got = {(r["kafka_partition"], r["kafka_offset"]): r["reason"] for r in audits.quarantine_unusable_messages(spark, sf001).collect()}
    assert got == want


def _is_object(text):
    import json
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_summary_from_messages_matches_brute_force(spark, sf001, stored):
    recs, types = stored
    n = collections.Counter()
    total, t_sum, t_n, h_sum, h_n = 0, 0.0, 0, 0.0, 0
    for r in recs.values():
        if r["payload"] is None or not _is_object(r["payload"]):
            continue
        dev, _, t, h = brute_parse(r["payload"])
        total += 1
        n[dev] += 1
        if t is not None:
            t_sum, t_n = t_sum + (math.nan if t == "NaN" else t), t_n + 1
        if h is not None:
            h_sum, h_n = h_sum + (math.nan if h == "NaN" else h), h_n + 1
    got = {r["device_type_id"]: r for r in audits.reading_summary_from_messages(spark, sf001).collect()}
    assert sorted(got) == sorted(types)
    for i in types:
        assert got[i]["readings"] == n.get(i, 0)
        assert got[i]["total_readings"] == total
    mean_t = t_sum / t_n
    row = next(iter(got.values()))
    assert norm(row["avg_temperature"]) == ("NaN" if math.isnan(mean_t) else round(mean_t + 1e-12, 1))
    assert row["avg_humidity"] == pytest.approx(round(h_sum / h_n, 1), abs=1e-9)


def test_file_inventory_copies_match_brute_force(spark, sf001):
    files = collections.defaultdict(dict)
    mtime = {}
    for r in spark.read.parquet(f"{sf001}/landing_lines.parquet").collect():
        files[r["file_name"]][r["line_no"]] = r["line"]
        mtime[r["file_name"]] = r["file_mtime"]
    order = sorted(files, key=lambda f: (mtime[f], f))
    want = {}
    for f in files:
        same = [g for g in order if files[g] == files[f]]
        want[f] = same[0] if same[0] != f else None
    got = {r["file_name"]: r["copy_of"] for r in audits.landing_file_inventory(spark, sf001).collect()}
    assert got == want
    assert any(v is not None for v in want.values())


def test_archive_summary_and_unknown_types_brute_force(spark, sf001, stored):
    recs, types = stored
    archive = spark.read.parquet(f"{sf001}/sensor_readings.parquet").collect()
    got = {r["device_type_id"]: r for r in audits.reading_summary(spark, sf001).collect()}
    per = collections.Counter(r["device_type_id"] for r in archive)
    assert {i: got[i]["readings"] for i in types} == {i: per.get(i, 0) for i in types}
    assert {r["total_readings"] for r in got.values()} == {len(archive)}
    unknown = collections.defaultdict(list)
    for r in recs.values():
        dev, et, _, _ = brute_parse(r["payload"])
        if et is not None and dev not in types:
            unknown[dev].append(et)
    want = sorted(((k, len(v), min(v), max(v)) for k, v in unknown.items()), key=repr)
    assert rows_of(audits.unknown_type_readings(spark, sf001)) == want
