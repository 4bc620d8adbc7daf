"""The ledger of offsets, against plain counting, over triggers, repeats and crashes."""

import random
from collections import Counter

import pytest

from helpers import records, rows_of, wire
from sensorflow.session import run_folder
from sensorflow.sources.sinks import BatchTable
from sensorflow.streaming import ledger
from sensorflow.streaming.ingest import ParseToTables
from sensorflow.streaming.ledger import OffsetLedger, account

KEYS = "kafka_partition int, kafka_offset long"


def plain_runs(counts, aside=()):
    """Runs of consecutive offsets with equal counts, one offset at a time."""
    runs = []
    for (p, o), n in sorted(counts.items()):
        last = runs[-1] if runs else None
        if last and last[0] == p and last[2] == o - 1 and last[3] == n:
            last[2] = o
        else:
            runs.append([p, o, o, n])
    within = lambda r: sum(1 for p, o in aside if p == r[0] and r[1] <= o <= r[2])
    return sorted((*r, r[2] - r[1] + 1 - within(r), within(r)) for r in runs)


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(ledger, "CELL", 8)
    monkeypatch.setattr(ledger, "AREA", 32)


def test_new_records_and_runs_over_many_triggers(spark, small_cells):
    rng = random.Random(4)
    kept = OffsetLedger(run_folder(spark, "offsets"))
    seen, counts = set(), Counter()
    for batch_id in range(6):
        keys = [(rng.randrange(2), rng.randrange(20 * batch_id, 20 * batch_id + 45)) for _ in range(60)]
        keys += [(0, o) for o in range(batch_id * 5)]
        batch = spark.createDataFrame(keys, KEYS)
        for _ in range(2 if batch_id % 2 else 1):  # a crash after the ledger was written runs the trigger again
            assert rows_of(kept.new_records(batch, batch_id)) == sorted(set(keys) - seen, key=repr)
            kept.add(batch, batch_id)
        seen |= set(keys)
        counts.update(keys)
    aside = rng.sample(sorted(seen), 30)
    found = account(kept, spark.createDataFrame(aside, KEYS)).select("kafka_partition", "first_offset", "last_offset", "deliveries", "readings", "quarantined")
    assert sorted(map(tuple, found.collect())) == plain_runs(counts, aside)


def test_a_trigger_reads_only_the_stretches_it_touches(spark, small_cells):
    kept = OffsetLedger(run_folder(spark, "offsets"))
    read = []
    for batch_id in range(8):
        batch = spark.createDataFrame([(0, o) for o in range(32 * batch_id, 32 * batch_id + 32)], KEYS)
        read.append(len(kept._touched(batch, batch_id).inputFiles()))
        kept.add(batch, batch_id)
    assert max(read) == 0
    again = spark.createDataFrame([(0, 3)], KEYS)
    assert len(kept._touched(again, 8).inputFiles()) == 1
    assert kept.new_records(again, 8).count() == 0


def test_an_empty_ledger(spark):
    kept = OffsetLedger(run_folder(spark, "offsets"))
    assert account(kept, spark.createDataFrame([], KEYS)).collect() == []
    kept.add(spark.createDataFrame([], KEYS), 0)
    assert kept.new_records(spark.createDataFrame([(0, 1), (0, 1)], KEYS), 1).count() == 1


def test_ingest_accounts_for_every_record(spark):
    run = run_folder(spark, "ingest")
    sink = ParseToTables(BatchTable(f"{run}/readings"), BatchTable(f"{run}/quarantine"))
    payloads = [wire(1, "10:00:00.000", 1, 2), "broken", wire(None, "10:00:00.000", 1, 2), wire(2, "10:00:01.000", 1, 2), None]
    table = records(spark, payloads)
    sink(table.where("kafka_offset < 4"), 0)
    sink(table.where("kafka_offset > 2"), 1)
    sink(table.where("kafka_offset > 2"), 1)
    quarantined = spark.read.parquet(f"{run}/quarantine").select("kafka_partition", "kafka_offset")
    found = account(sink.ledger, quarantined)
    assert sorted(map(tuple, found.select("first_offset", "last_offset", "deliveries", "readings", "quarantined").collect())) == [
        (0, 2, 1, 1, 2), (3, 3, 2, 1, 0), (4, 4, 1, 0, 1),
    ]
    assert spark.read.parquet(f"{run}/readings").count() == 2
