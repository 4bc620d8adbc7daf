"""Raw records of the reading topic.

A record is ``(kafka_partition, kafka_offset, kafka_ts, payload)``.  The same record
may be stored twice (a re-landed range); such copies are equal in every column, so a
record is identified by its partition and offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_KEY = ("kafka_partition", "kafka_offset")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def distinct_records(records: DataFrame, *extra_keys: str) -> DataFrame:
    """One row per record.

    Copies of a record are equal in every column, so any derived column (a parse, a
    window) is equal too; callers narrow the rows before calling this so the shuffle
    on the record key carries as few bytes as possible.  On a watermarked stream pass
    the window column as an extra key: the dedup state of a record is then dropped
    when its window closes.
    """
    return records.dropDuplicates([*RECORD_KEY, *extra_keys])


def latest_offsets(records: DataFrame, before: Column) -> DataFrame:
    """``kafka_partition, last``: the last offset of each partition that was appended before a moment."""
    return records.where(F.col("kafka_ts") < before).groupBy("kafka_partition").agg(F.max("kafka_offset").alias("last"))


def after_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records beyond ``offsets``, stored or as a stream; a partition that has none there is read whole."""
    # One row for each partition of the topic, so the table is small whatever the topic holds.
    joined = records.join(F.broadcast(offsets), "kafka_partition", "left")
    return joined.where("last is null or kafka_offset > last").select(*records.columns)


def up_to_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """The records that :func:`after_offsets` leaves out."""
    joined = records.join(F.broadcast(offsets), "kafka_partition")
    return joined.where("kafka_offset <= last").select(*records.columns)


def kafka_record_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """The topic as a stream of records; needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("payload"),
    )


def record_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records stored as Parquet files in ``folder``, read as a stream (a topic replay)."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
