"""Dimension upserts, change batches, snapshots and name audits."""

import pytest

from helpers import rows_of
from sensorflow.operators import dimension as ops
from sensorflow.plans.dimension import apply_updates, bootstrap
from sensorflow.session import run_folder
from sensorflow.sources.dimension import InvalidDimension, ParquetDimension, load_snapshot

DIM = "id int, type_name string"
UPD = "batch_id long, id int, type_name string"


def test_upsert_replaces_and_adds(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], DIM)
    updates = spark.createDataFrame([(2, "B"), (6, "f")], DIM)
    once = ops.upsert_types(current, updates)
    assert rows_of(once) == [(1, "a"), (2, "B"), (3, "c"), (6, "f")]
    assert rows_of(ops.upsert_types(once, updates)) == rows_of(once)


def test_bootstrap_creates_then_is_idempotent(spark):
    store = ParquetDimension(run_folder(spark, "dim-test"))
    first = rows_of(bootstrap(spark, store, store))
    assert [r[0] for r in first] == [1, 2, 3, 4, 5] and [r[2] for r in first] == [1, 2, 3, 4, 5]
    assert rows_of(bootstrap(spark, store, store)) == first


def test_batches_rejected_whole_with_first_reason(spark):
    updates = spark.createDataFrame([
        (1, 3, "x"), (1, 37, "new"),
        (2, 5, "p"), (2, 5, "q"),
        (3, 9, None), (3, 39, "z"),
        (4, None, None), (4, 41, "w"),
        (5, 43, "same"), (5, 43, "same"),
        (6, 3, "x2"),
        (7, 3, "x"),
    ], UPD)
    verdicts = {r["batch_id"]: (r["reason"], r["rows"]) for r in ops.rejected_batches(updates).collect()}
    assert verdicts == {2: ("duplicate_id", 2), 3: ("null_name", 2), 4: ("null_id", 2), 5: ("duplicate_id", 2)}
    current = spark.createDataFrame([(3, "c"), (5, "e"), (9, "i")], DIM)
    result = ops.apply_update_batches(current, updates)
    assert rows_of(result) == [(3, "x"), (37, "new"), (5, "e"), (9, "i")]
    assert rows_of(ops.apply_update_batches(result, updates)) == rows_of(result)


def test_apply_updates_writes_and_reads_back(spark):
    source = ParquetDimension(run_folder(spark, "dim-src"))
    source.write(spark.createDataFrame([(1, "a")], DIM))
    out = apply_updates(spark, source, spark.createDataFrame([(1, 2, "b")], UPD), source)
    assert rows_of(out) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "b")], [(None, "a")], [(1, None)]])
def test_snapshot_rejects_broken_keys(spark, rows):
    with pytest.raises(InvalidDimension):
        load_snapshot(spark.createDataFrame(rows, DIM))


def test_snapshot_is_fixed_for_the_run(spark):
    store = ParquetDimension(run_folder(spark, "dim-pin"))
    store.write(spark.createDataFrame([(1, "a")], DIM))
    snap = load_snapshot(store.read(spark))
    store.write(spark.createDataFrame([(1, "changed"), (2, "b")], DIM))
    assert rows_of(snap.table) == [(1, "a")] and snap.rows == 1


def test_position_ranks_ids(spark):
    types = spark.createDataFrame([(i, f"n{i}") for i in (30, 2, 17, 5, 1000, -1)], DIM)
    assert [(r["id"], r["position"]) for r in ops.list_types(types).collect()] == [
        (-1, 1), (2, 2), (5, 3), (17, 4), (30, 5), (1000, 6)]


def test_shared_and_near_duplicate_names(spark):
    # Names are made up; one pair differs only in Unicode form (NFC versus NFD).
    nfc = "Счётчик"
    nfd = "Счётчик"
    types = spark.createDataFrame([
        (1, "Датчик почвы"), (12, "Датчик почвы"), (7, "Умный термостат"), (14, "Умный термостат "),
        (9, "Sensor hub"), (15, "sensor hub"), (32, "  Датчик\tчердака"), (35, "Датчик чердака"),
        (23, nfc), (25, nfd), (26, "Счетчик"),
    ], DIM)
    shared = {r["type_name"]: r["ids"] for r in ops.shared_type_names(types).collect()}
    assert shared == {"Датчик почвы": [1, 12]}
    near = {r["folded_name"]: (r["names"], r["ids"]) for r in ops.near_duplicate_names(types).collect()}
    assert near == {
        "умный термостат": (["Умный термостат", "Умный термостат "], [7, 14]),
        "sensor hub": (["Sensor hub", "sensor hub"], [9, 15]),
        "датчик чердака": (sorted(["  Датчик\tчердака", "Датчик чердака"]), [32, 35]),
        "счётчик": (sorted([nfc, nfd]), [23, 25]),
    }


def test_bootstrap_creates_the_table_before_reading_it(spark):
    calls = []

    class Store:
        """Stands in for a database without tables."""

        rows = None

        def ensure_table(self, spark):
            calls.append("create")
            self.rows = self.rows or spark.createDataFrame([], "id int, type_name string")

        def read(self, spark):
            calls.append("read")
            return self.rows

        def write(self, table):
            calls.append("write")
            self.rows = table

    store = Store()
    assert bootstrap(spark, store, store).count() == 5
    assert calls == ["create", "read", "write", "read"]


def test_a_write_cut_short_leaves_the_version_before(spark, tmp_path):
    store = ParquetDimension(str(tmp_path / "types"))
    bootstrap(spark, store, store)
    (tmp_path / "types" / "version-2" / "_temporary").mkdir(parents=True)
    assert store.read(spark).count() == 5
    assert bootstrap(spark, store, store).count() == 5
