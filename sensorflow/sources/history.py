"""The history of all readings: a table of partial results per minute, and the hours and days built from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.partials import roll_up

#: What the readings can come from; results count them by these names.
SOURCES = ("archive", "topic", "landed")


@dataclass(frozen=True)
class History:
    """Partials are added load by load; a load that is added again replaces itself.

    Each load and day has a folder of its own, so that new readings are taken in without those before
    them, and only the days that they belong to are built again.
    """

    folder: str

    def add(self, partials: DataFrame, load: str) -> None:
        dated = partials.withColumn("day", F.to_date("minute"))
        dated.repartition("day", F.hour("minute")).write.mode("overwrite").partitionBy("day").parquet(f"{self.folder}/minutes/load={load}")

    def partials(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/minutes")

    def refresh(self, spark: SparkSession, *loads: str) -> None:
        """Build hours and days again for the days that the loads have readings of."""
        partials = self.partials(spark)
        # One row for each calendar day, from the names of folders alone.
        days = [r["day"] for r in partials.where(F.col("load").isin(*loads)).select("day").distinct().toLocalIterator()]
        rolled = roll_up(partials.where(F.col("day").isin(days)), SOURCES).withColumn("day", F.to_date("period_start"))
        writer = rolled.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(f"{self.folder}/periods")

    def periods(self, spark: SparkSession) -> DataFrame:
        """Measures and counts per hour and day and device type."""
        return spark.read.parquet(f"{self.folder}/periods").drop("day")
