"""Running summary of the topic, refreshed every trigger.

Each trigger keeps the records that no earlier trigger has counted, however late they arrive, adds
its sums per device-type id to a small table, and folds the sums of all triggers with the pinned
dimension into the summary.  Every table is written by batch, so a trigger that is run again after a
crash replaces its first attempt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.parse import parse_records
from sensorflow.operators.summary import summary_from_partials, summary_partials
from sensorflow.session import pin
from sensorflow.sources.dimension import Snapshot
from sensorflow.sources.records import RECORD_KEY
from sensorflow.sources.sinks import BatchTable
from sensorflow.streaming.ledger import OffsetLedger
from sensorflow.streaming.windows import RunReport, run_until_caught_up


@dataclass
class SummaryRefresh:
    """Writes the summary to ``table``; counted offsets and sums are kept in folders beside it."""

    table: BatchTable
    snap: Snapshot

    def __post_init__(self) -> None:
        self.ledger = OffsetLedger(f"{self.table.folder}-offsets")
        self.sums = BatchTable(f"{self.table.folder}-sums")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        readings = parse_records(batch, keep=RECORD_KEY, flag=True).where("is_object").persist()
        try:
            self.sums.write(summary_partials(self.ledger.new_records(readings, batch_id)), batch_id)
            self.ledger.add(readings, batch_id)
        finally:
            readings.unpersist()
        sums = self.sums.read(batch.sparkSession).where(F.col("batch_id") <= batch_id)
        total = [F.sum(c).alias(c) for c in ("n", "sum_t", "n_t", "sum_h", "n_h")]
        self.table.write(summary_from_partials(pin(sums.groupBy("device_type_id").agg(*total)), self.snap.table), batch_id)


def latest_summary(table: BatchTable, spark) -> DataFrame:
    """The summary written by the most recent trigger."""
    df = table.read(spark)
    last = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(F.broadcast(last), "batch_id").drop("batch_id")


def run_summary(raw: DataFrame, snap: Snapshot, table: BatchTable, checkpoint: str) -> RunReport:
    return run_until_caught_up(raw.select(*RECORD_KEY, "payload"), SummaryRefresh(table, snap), checkpoint)
