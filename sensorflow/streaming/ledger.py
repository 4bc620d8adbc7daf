"""Which offsets of a topic have arrived, kept as runs of consecutive ones.

An ingest job asks the ledger which records of a trigger are new.  The ledger grows with the gaps and
repeats of a topic, not with its records, and a trigger reads and writes only the stretches of offsets
that its own records lie in.  So recognising repeats costs the same after a year as on the first day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sensorflow.session import pin
from sensorflow.sources.dimension import path_exists
from sensorflow.sources.records import RECORD_KEY, distinct_records

#: Runs end at multiples of ``CELL`` offsets, so that no task handles more of them at once, and are
#: stored by ``AREA``, the offsets that are read and written together.
CELL = 1 << 16
AREA = CELL << 10

RUNS = "kafka_partition int, cell long, first_offset long, last_offset long, deliveries long, area long, batch_id long"


def _cell(offset: str) -> F.Column:
    return F.floor(F.col(offset) / CELL).cast("long")


def add_deliveries(runs: DataFrame, records: DataFrame) -> DataFrame:
    """``runs`` after another delivery of ``records`` (one row for each delivery, repeats included).

    Every run and every record raises the number of deliveries at its first offset and lowers it again
    behind its last one.  Summed up in the order of offsets, the steps give the new runs.
    """
    steps = lambda first, last, n: F.inline(F.array(F.struct(first.alias("at"), n.alias("step")), F.struct((last + 1).alias("at"), (-n).alias("step"))))
    counted = records.groupBy(*RECORD_KEY).agg(F.count("*").alias("n"))
    new = counted.select("kafka_partition", _cell("kafka_offset").alias("cell"), steps(F.col("kafka_offset"), F.col("kafka_offset"), F.col("n")))
    old = runs.select("kafka_partition", "cell", steps(F.col("first_offset"), F.col("last_offset"), F.col("deliveries")))
    edges = old.union(new).groupBy("kafka_partition", "cell", "at").agg(F.sum("step").alias("step")).where("step <> 0")
    line = Window.partitionBy("kafka_partition", "cell").orderBy("at")
    levels = edges.select(
        "kafka_partition", "cell", F.col("at").alias("first_offset"), (F.lead("at").over(line) - 1).alias("last_offset"),
        F.sum("step").over(line).alias("deliveries"),
    )
    return levels.where("deliveries > 0")


@dataclass
class OffsetLedger:
    """The offsets that an ingest job has taken in, below ``folder``.

    Each trigger adds a new version of the areas that it touches.  A trigger that is run again after a
    crash sees the versions before its own and replaces what it wrote, so it decides as it did at first.
    """

    folder: str

    def _stored(self, spark: SparkSession, paths: list[str], before: int | None) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], RUNS)
        stored = spark.read.schema(RUNS).option("basePath", self.folder).parquet(*paths)
        if before is not None:
            stored = stored.where(F.col("batch_id") < before)
        area = Window.partitionBy("kafka_partition", "area")
        return stored.withColumn("latest", F.max("batch_id").over(area)).where("batch_id = latest").drop("latest")

    def _touched(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The stored runs of the areas that the records lie in."""
        spark = records.sparkSession
        if not path_exists(spark, self.folder):
            return self._stored(spark, [], batch_id)
        area = F.floor(F.col("kafka_offset") / AREA).cast("long").alias("area")
        areas = records.select("kafka_partition", area).distinct().toLocalIterator()  # one for each AREA offsets at most
        paths = [f"{self.folder}/kafka_partition={r[0]}/area={r[1]}" for r in areas]
        return self._stored(spark, [p for p in paths if path_exists(spark, p)], batch_id)

    def new_records(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The records of a trigger that no earlier one had, once each."""
        seen = self._touched(records, batch_id).select(F.col("kafka_partition").alias("p"), F.col("cell").alias("c"), "first_offset", "last_offset")
        known = (
            (F.col("kafka_partition") == F.col("p")) & (_cell("kafka_offset") == F.col("c"))
            & F.col("kafka_offset").between(F.col("first_offset"), F.col("last_offset"))
        )
        return distinct_records(records).join(seen, known, "left_anti")

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Note all deliveries of a trigger; to be called when its records are safely stored."""
        runs = add_deliveries(self._touched(records, batch_id), records.select(*RECORD_KEY))
        stored = runs.withColumn("area", F.floor(F.col("first_offset") / AREA).cast("long")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        keys = ("kafka_partition", "area", "batch_id")
        stored.repartition(*keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(self.folder)

    def runs(self, spark: SparkSession) -> DataFrame:
        """All runs as they stand: ``kafka_partition, cell, first_offset, last_offset, deliveries``."""
        paths = [self.folder] if path_exists(spark, self.folder) else []
        return self._stored(spark, paths, None).drop("area", "batch_id")


def account(ledger: OffsetLedger, quarantined: DataFrame) -> DataFrame:
    """Every offset accounted for: the longest runs with equally many deliveries, and where their records went.

    ``quarantined`` holds the keys of the records that were set aside; all others are readings.  Offsets
    that lie in no run are missing from the topic.
    """
    runs = pin(ledger.runs(quarantined.sparkSession))
    aside = quarantined.select(F.col("kafka_partition").alias("p"), F.col("kafka_offset").alias("o"), _cell("kafka_offset").alias("c"))
    within = (F.col("kafka_partition") == F.col("p")) & (F.col("cell") == F.col("c")) & F.col("o").between(F.col("first_offset"), F.col("last_offset"))
    counts = runs.join(aside, within).groupBy("kafka_partition", "first_offset").agg(F.count("*").alias("aside"))
    line = Window.partitionBy("kafka_partition").orderBy("first_offset")
    # Runs are cut at the ends of cells; there they are joined again.
    joined = (F.lag("last_offset").over(line) == F.col("first_offset") - 1) & (F.lag("deliveries").over(line) == F.col("deliveries"))
    begun = runs.join(counts, ["kafka_partition", "first_offset"], "left").withColumn("new", F.when(joined, 0).otherwise(1))
    numbered = begun.withColumn("run", F.sum("new").over(line))
    total = numbered.groupBy("kafka_partition", "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.first("deliveries").alias("deliveries"),
        F.coalesce(F.sum("aside"), F.lit(0)).alias("quarantined"),
    )
    readings = F.col("last_offset") - F.col("first_offset") + 1 - F.col("quarantined")
    return total.select("kafka_partition", "first_offset", "last_offset", "deliveries", readings.alias("readings"), "quarantined")
