"""Where results go: the output topic, the console and append-only tables.

Streaming jobs deliver each micro-batch through ``foreachBatch``, which may run a
batch again after a failure.  Every writer here is keyed by the batch id, so a
repeated delivery replaces what the first attempt wrote instead of adding to it
(the Kafka writer is the exception: Kafka itself gives at-least-once delivery).
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


@dataclass
class BatchTable:
    """An append-only Parquet table written one micro-batch at a time.

    Each batch lands in its own ``batch_id=N`` folder and replaces it on redelivery.
    """

    folder: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(self.folder, batch_id))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.folder)


@dataclass
class TopicSink:
    """The output topic: Kafka when servers are given, else a folder of messages.

    Messages are keyless ``value`` strings.
    """

    topic: str = "iot_aggregates"
    bootstrap_servers: str | None = None
    folder: str | None = None

    def write(self, messages: DataFrame, batch_id: int) -> None:
        values = messages.select("value")
        if self.bootstrap_servers:
            (
                values.write.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("topic", self.topic)
                .save()
            )
        elif self.folder:
            BatchTable(self.folder).write(values, batch_id)
        else:
            raise ValueError("TopicSink needs bootstrap_servers or folder")


@dataclass
class ConsoleSink:
    """Prints report lines whole, one per row; optionally keeps a copy per batch.

    Lines are streamed to the driver one partition at a time, so printing a large
    batch never holds the whole batch in driver memory.
    """

    out: TextIO | None = None
    log_folder: str | None = None

    def write(self, lines: DataFrame, batch_id: int) -> None:
        out = self.out or sys.stdout
        for row in lines.select("line").toLocalIterator(prefetchPartitions=True):
            out.write(f"{row[0]}\n")
        out.flush()
        if self.log_folder:
            BatchTable(self.log_folder).write(lines.select("line"), batch_id)
