"""Where a job begins on a topic that is already in use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.enrich import enrich
from sensorflow.operators.windows import with_window
from sensorflow.sources.dimension import Snapshot, path_exists


def offsets_of_first_start(folder: str, latest: DataFrame) -> DataFrame:
    """The offsets that the first start has skipped to: ``latest``, stored below the job's own folder.

    Each later start finds them there, and so reads on from the job's checkpoint without skipping anything
    that came while it stood still.  A first start that fails before they are whole begins anew.
    """
    spark = latest.sparkSession
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        latest.write.mode("overwrite").parquet(folder)
    return spark.read.schema(latest.schema).parquet(folder)


def with_skipped_records(aggregates: DataFrame, skipped: DataFrame, snap: Snapshot, minutes: int = 1) -> DataFrame:
    """Window aggregates with ``skipped_records``: how many readings of the window came before the start.

    ``skipped`` holds the skipped readings, each once, with an event time.  Zero marks a complete result.
    """
    windowed = with_window(enrich(skipped, snap.lookup_side()), minutes)
    counts = windowed.groupBy(F.col("window.start").alias("window_start"), "device_type").agg(F.count("*").alias("skipped"))
    joined = aggregates.join(counts, ["window_start", "device_type"], "left")
    return joined.select(*aggregates.columns, F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped_records"))
