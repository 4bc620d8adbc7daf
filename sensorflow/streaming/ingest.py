"""Streaming ingest: typed readings and enriched readings appended to tables.

A ledger of offsets tells which records of a micro-batch are new, and each batch lands in its own
``batch_id`` folder.  So a restart neither loses nor repeats a record, and a redelivered batch replaces
its first attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.enrich import enrich, under_names_in_force
from sensorflow.operators.parse import parse_records
from sensorflow.operators.partials import minute_partials
from sensorflow.sources.dimension import Snapshot
from sensorflow.sources.history import History
from sensorflow.sources.records import RECORD_KEY
from sensorflow.sources.sinks import BatchTable
from sensorflow.streaming.ledger import OffsetLedger


@dataclass
class ParseToTables:
    """Typed readings with an id and a time go to ``readings``; the rest, with payload, to ``quarantine``.

    The ledger of their offsets lies beside the readings.
    """

    readings: BatchTable
    quarantine: BatchTable
    ledger: OffsetLedger = field(init=False)

    def __post_init__(self) -> None:
        self.ledger = OffsetLedger(f"{self.readings.folder}-offsets")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch, keep=(*RECORD_KEY, "payload")).persist()
        try:
            usable = F.col("device_type_id").isNotNull() & F.col("event_time").isNotNull()
            good = parsed.where(usable).drop("payload")
            bad = parsed.where(~usable).select(*RECORD_KEY, "payload")
            self.readings.write(self.ledger.new_records(good, batch_id), batch_id)
            self.quarantine.write(self.ledger.new_records(bad, batch_id), batch_id)
            self.ledger.add(parsed, batch_id)
        finally:
            parsed.unpersist()


@dataclass
class EnrichToTable:
    """Records joined to the pinned dimension snapshot, appended once each."""

    table: BatchTable
    snap: Snapshot
    ledger: OffsetLedger = field(init=False)

    def __post_init__(self) -> None:
        self.ledger = OffsetLedger(f"{self.table.folder}-offsets")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch, keep=RECORD_KEY)
        enriched = enrich(parsed, self.snap.lookup_side(), keep=RECORD_KEY).persist()
        try:
            self.table.write(self.ledger.new_records(enriched, batch_id), batch_id)
            self.ledger.add(enriched, batch_id)
        finally:
            enriched.unpersist()


@dataclass
class AddToHistory:
    """Named readings with a time, added to the history as one load a trigger; late ones correct it like any others."""

    history: History
    snap: Snapshot
    ledger: OffsetLedger = field(init=False)

    def __post_init__(self) -> None:
        self.ledger = OffsetLedger(f"{self.history.folder}/offsets")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        timed = parse_records(batch, keep=RECORD_KEY).where(F.col("event_time").isNotNull())
        named = enrich(timed, self.snap.lookup_side(), keep=RECORD_KEY).persist()
        load = f"topic-{batch_id}"
        try:
            self.history.add(minute_partials(self.ledger.new_records(named, batch_id), "topic"), load)
            self.history.refresh(batch.sparkSession, load)
            self.ledger.add(named, batch_id)
        finally:
            named.unpersist()


@dataclass
class EnrichAsArrived:
    """Records under the names in force in the hour in which they arrived, appended once each.

    The dimension's changes are read again for each trigger, so that a running stream takes up renames and
    new types without a restart.  Which of them hold for a record follows from the time of its arrival,
    not of its trigger: later changes alter nothing that is written, and a replay gives the same rows.
    """

    table: BatchTable
    snap: Snapshot
    changes: Callable[[], DataFrame]
    ledger: OffsetLedger = field(init=False)

    def __post_init__(self) -> None:
        self.ledger = OffsetLedger(f"{self.table.folder}-offsets")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch, keep=("kafka_ts", *RECORD_KEY)).persist()
        try:
            named = under_names_in_force(self.ledger.new_records(parsed, batch_id), self.snap.table, self.changes())
            self.table.write(named, batch_id)
            self.ledger.add(parsed, batch_id)
        finally:
            parsed.unpersist()
