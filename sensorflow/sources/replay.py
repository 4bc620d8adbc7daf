"""Replay stored tables to streaming jobs, whole or in parts, as when they first arrived.

The stored topic becomes a folder of Parquet record files; the landed-lines table becomes one text
file per landed file.  A part that is replayed later stands for what arrives after a stop.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.sources.tables import read_table


def stage_topic(spark: SparkSession, tables: str, folder: str, where: Column | None = None) -> DataFrame:
    records = read_table(spark, tables, "sensor_messages")
    if where is not None:
        records = records.where(where)
    records.write.mode("append").parquet(folder)
    return records


def stage_landing(spark: SparkSession, tables: str, folder: str, where: Column | None = None) -> None:
    """Write each landed file as one text file, lines in ``line_no`` order.

    In a folder that all nodes mount the tasks write the files themselves: there Hadoop starts a process
    or two for each new file to set its permissions, which takes many times as long as writing it.
    """
    lines = read_table(spark, tables, "landing_lines")
    if where is not None:
        lines = lines.where(where)
    files = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file":
        _write_files(files, path.toUri().getPath())
    else:
        files.select("file_name", "line").write.mode("append").partitionBy("file_name").text(folder)


def _write_files(lines: DataFrame, folder: str) -> None:
    """Write sorted ``lines`` below a mounted ``folder``; a file appears under its name once it is whole."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, bytes | None]]:
        for batch in batches:
            yield from zip(batch["file_name"].to_pylist(), batch["line"].to_pylist())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, own in groupby(rows(batches), key=lambda r: r[0]):
            told = "unnamed" if name is None else f"file_name={quote(name, safe='')}"
            part = f"{folder}/{crc32(told.encode()) % 256:02x}"
            os.makedirs(part, exist_ok=True)
            with open(unfinished := f"{part}/.{uuid.uuid4().hex}", "wb") as out:
                out.writelines((line or b"") + b"\n" for _, line in own)
            os.replace(unfinished, f"{part}/{told}")
        yield from ()

    lines.select("file_name", F.col("line").cast("binary").alias("line")).mapInArrow(write, "done int").count()


def empty_folder(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return folder


def moment(text: str) -> Column:
    """A moment on the UTC clock, such as the stop between two runs of a job."""
    return F.lit(text).cast("timestamp")
