"""Changes of the dimension: several writers at once, its history, and streams that take changes up."""

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

from helpers import rows_of, seed_snapshot
from sensorflow.operators import dimension as ops
from sensorflow.session import run_folder
from sensorflow.sources.dimension import ChangeLog, ParquetDimension
from sensorflow.sources.sinks import BatchTable
from sensorflow.streaming.ingest import EnrichAsArrived

DIM = "id int, type_name string"
CHANGES = "batch_id long, id int, type_name string, submitted_at timestamp"
NOON = dt.datetime(2024, 1, 1, 12)


def test_no_upsert_is_lost_between_writers(spark):
    store = ParquetDimension(run_folder(spark, "shared"))
    store.write(spark.createDataFrame([(0, "first")], DIM))

    def upsert(i):
        new = spark.createDataFrame([(i, f"writer {i}")], DIM)
        store.update(spark, lambda current: ops.upsert_types(current, new))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(upsert, range(1, 7)))
    assert rows_of(store.read(spark)) == [(0, "first")] + [(i, f"writer {i}") for i in range(1, 7)]


def change_batches(seed):
    """Made-up change batches; some hold an id twice or a null, others set a name that is set already."""
    rng = random.Random(seed)
    rows = []
    for batch in range(1, 15):
        ids = rng.choices([1, 2, 3, 4, 5], k=rng.randint(1, 3)) + rng.choice([[], [], [], [None]])
        rows += [(batch, i, rng.choice(["a", "A", "b ", "b"]), NOON + dt.timedelta(minutes=rng.randrange(600))) for i in ids]
    return rows


def accepted(rows):
    batches = {}
    for row in rows:
        batches.setdefault(row[0], []).append(row)
    whole = lambda b: None not in [r[1] for r in b] and len({r[1] for r in b}) == len(b)
    return {i: b for i, b in sorted(batches.items()) if whole(b)}


def plain_history(current, rows):
    names = {i: [[i, 1, name, None, None, None]] for i, name in current}
    for batch, changes in accepted(rows).items():
        for _, i, name, _ in changes:
            known = names.setdefault(i, [])
            if not known or known[-1][2] != name:
                if known:
                    known[-1][4] = batch
                known.append([i, len(known) + 1, name, batch, None, max(r[3] for r in changes)])
    return sorted((tuple(v) for versions in names.values() for v in versions), key=repr)


def test_history_is_the_same_whoever_applies_the_changes(spark):
    current, rows = [(1, "a"), (2, "b"), (9, "z")], change_batches(6)
    types, log = spark.createDataFrame(current, DIM), ChangeLog(run_folder(spark, "changes"))
    assert log.read(spark).count() == 0
    parts = [spark.createDataFrame([r for r in rows if r[0] % 3 == i], CHANGES) for i in (2, 0, 1)]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda p: log.add(ops.accepted_changes(p)), [*parts, parts[1]]))
    found = ops.name_versions(types, log.read(spark))
    assert rows_of(found) == plain_history(current, rows)
    now = found.where("to_batch is null").select("id", "type_name")
    assert rows_of(now) == rows_of(ops.apply_update_batches(types, spark.createDataFrame(rows, CHANGES)))


def test_a_running_stream_takes_changes_up(spark):
    """Made-up readings over twelve hours, while types are renamed and added."""
    current, rows = [(1, "a"), (2, "b")], change_batches(7)
    payload = lambda i: f'{{"device_type_id": {i}, "event_time": "2024-01-01T10:00:00.000", "temperature": 1.5, "humidity": 2}}'
    arrived = [(0, n, NOON + dt.timedelta(minutes=7 * n), payload(n % 6)) for n in range(100)]
    table, snap = BatchTable(run_folder(spark, "named")), seed_snapshot(spark, current)
    known = []
    sink = EnrichAsArrived(table, snap, lambda: spark.createDataFrame(known, CHANGES))
    schema = "kafka_partition int, kafka_offset long, kafka_ts timestamp, payload string"
    for batch_id, hours in enumerate((range(0, 5), range(4, 9), range(9, 12))):
        end = NOON + dt.timedelta(hours=hours[-1] + 1)
        known[:] = [r for r in rows if max(x[3] for x in rows if x[0] == r[0]) < end]  # what has been submitted by now
        sink(spark.createDataFrame([r for r in arrived if (r[2] - NOON).seconds // 3600 in hours], schema), batch_id)
    want = []
    for p, o, ts, _ in arrived:
        hour = ts.replace(minute=0)
        names, latest = dict(current), None
        for batch, changes in accepted(rows).items():
            if max(r[3] for r in changes) <= hour:
                names |= {i: name for _, i, name, _ in changes}
                latest = batch
        if o % 6 in names:
            want.append((p, o, names[o % 6], latest))
    got = table.read(spark).select("kafka_partition", "kafka_offset", "device_type", "dimension_batch")
    assert rows_of(got) == sorted(want, key=repr)
