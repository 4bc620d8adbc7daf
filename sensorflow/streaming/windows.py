"""The streaming window job: raw records to closed window aggregates, published once.

Plan per micro-batch: parse once, keep rows with an event time, assign the watermark
(event time minus the delay) before the join so every parsed reading advances it,
drop repeated records keyed by ``(partition, offset, window)`` so the dedup state of a
record lives exactly as long as its window, join the pinned dimension snapshot, and
aggregate per window and type in append mode.  A window is emitted once, when the
watermark passes its end; its state then leaves the store.  One ``foreachBatch``
delivers each batch of closed windows to the aggregates table, the output topic and
the console, so both sinks see the same windows from one shared state.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener

from sensorflow.operators.enrich import enrich
from sensorflow.operators.outputs import to_messages, to_report_lines
from sensorflow.operators.parse import parse_column
from sensorflow.operators.windows import check_window, tumbling, window_aggregates
from sensorflow.sources.dimension import Snapshot
from sensorflow.sources.records import RECORD_KEY, distinct_records
from sensorflow.sources.sinks import BatchTable, ConsoleSink, TopicSink

log = logging.getLogger(__name__)


def closed_window_stream(raw: DataFrame, snap: Snapshot, minutes: int = 1, delay_seconds: int = 2,
                         text: str = "payload", key: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """Streaming aggregates of ``raw`` (records, or landed lines with ``text="line"``).

    ``key`` identifies a repeated delivery of the same input; pass ``()`` when every
    input row counts (landed files).
    """
    check_window(minutes, delay_seconds)
    parsed = parse_column(raw, text, keep=key).where(F.col("event_time").isNotNull())
    marked = parsed.withWatermark("event_time", f"{delay_seconds} seconds")
    windowed = marked.select(*key, "device_type_id", "temperature", "humidity", tumbling("event_time", minutes).alias("window"))
    once = distinct_records(windowed, "window") if key else windowed
    return window_aggregates(enrich(once, snap.lookup_side()), minutes)


@dataclass
class Delivery:
    """Where closed windows go: the aggregates table, the output topic and the console."""

    table: BatchTable
    topic: TopicSink | None = None
    console: ConsoleSink | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.table.write(batch, batch_id)
            if self.topic is not None:
                self.topic.write(to_messages(batch), batch_id)
            if self.console is not None:
                self.console.write(to_report_lines(batch), batch_id)
        finally:
            batch.unpersist()


@dataclass
class RunReport:
    """What one run of a streaming job did.

    ``dropped_late`` counts the rows that a stateful operator dropped behind the watermark: records
    where repeats are removed by key, else partial aggregates of a task's records.
    """

    batches: int = 0
    input_rows: int = 0
    dropped_late: int = 0
    watermark: str | None = None


class Progress(StreamingQueryListener):
    """Adds up every update of one query as it arrives; a query itself keeps only the last hundred."""

    def __init__(self) -> None:
        self.runs: dict[str, RunReport] = defaultdict(RunReport)
        self.ended: dict[str, Event] = defaultdict(Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        update, run = event.progress, self.runs[str(event.progress.runId)]
        late = sum(int(x.numRowsDroppedByWatermark) for x in update.stateOperators)
        run.batches += 1
        run.input_rows += int(update.numInputRows)
        run.dropped_late += late
        run.watermark = update.eventTime.get("watermark") or run.watermark
        if late:
            log.warning("batch %d: %d rows dropped as late, %d so far", update.batchId, late, run.dropped_late)

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def run_stream(spark: SparkSession, writer: DataStreamWriter) -> RunReport:
    """Start the stream, wait until it ends and report on all of its batches."""
    progress = Progress()
    spark.streams.addListener(progress)
    try:
        query = writer.start()
        query.awaitTermination()
        # Updates reach the listener in order and the end comes last, if a little later than here.
        progress.ended[str(query.runId)].wait(timeout=60)
        run = progress.runs[str(query.runId)]
    finally:
        spark.streams.removeListener(progress)
    log.info("stream run: %d batches, %d input rows, %d rows dropped as late, watermark %s",
             run.batches, run.input_rows, run.dropped_late, run.watermark)
    return run


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append",
                        name: str | None = None) -> RunReport:
    """Process everything available now, then stop; resumes from ``checkpoint`` when it exists."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return run_stream(stream.sparkSession, writer.trigger(availableNow=True))


def run_window_job(raw: DataFrame, snap: Snapshot, delivery: Delivery, checkpoint: str,
                   minutes: int = 1, delay_seconds: int = 2, text: str = "payload",
                   key: tuple[str, ...] = RECORD_KEY) -> RunReport:
    """Run the window job over what is available and deliver each closed window once."""
    stream = closed_window_stream(raw, snap, minutes, delay_seconds, text, key)
    return run_until_caught_up(stream, delivery, checkpoint)
