"""Maintenance and inspection of the device-type dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sensorflow.functions.names import fold_name
from sensorflow.session import pin
from sensorflow.sources.dimension import DIMENSION_SCHEMA

#: The five device types every deployment starts with (id, name).
SEED_TYPES = (
    (1, "Датчик температуры"),
    (2, "Датчик влажности"),
    (3, "Климат-контроль"),
    (4, "Метеостанция"),
    (5, "Датчик температуры и влажности"),
)


def seed_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(SEED_TYPES), DIMENSION_SCHEMA)


def upsert_types(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows of ``updates`` replace the rows of ``current`` with the same id; new ids are added.

    ``updates`` must hold each id once (see :func:`rejected_batches`).
    """
    upd = updates.select("id", "type_name")
    kept = current.select("id", "type_name").join(upd.select("id"), "id", "left_anti")
    return kept.unionByName(upd)


def batch_verdicts(updates: DataFrame) -> DataFrame:
    """One row per change batch: its row count and the first reason it is rejected, if any.

    ``null_id`` if a row has a null id, else ``null_name`` if a row has a null name,
    else ``duplicate_id`` if an id occurs twice in the batch.
    """
    per_id = updates.groupBy("batch_id", "id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("type_name").isNull()).alias("null_names")
    )
    per_batch = per_id.groupBy("batch_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
        F.sum("null_names").alias("null_names"),
        F.max(F.when(F.col("id").isNotNull(), F.col("n"))).alias("max_per_id"),
    )
    reason = (
        F.when(F.col("null_ids") > 0, "null_id")
        .when(F.col("null_names") > 0, "null_name")
        .when(F.col("max_per_id") > 1, "duplicate_id")
    )
    return per_batch.select("batch_id", reason.alias("reason"), F.col("rows").cast("bigint").alias("rows"))


def rejected_batches(updates: DataFrame) -> DataFrame:
    return batch_verdicts(updates).where(F.col("reason").isNotNull())


def apply_update_batches(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply accepted batches in ascending ``batch_id``; a rejected batch changes nothing.

    The last accepted batch that names an id sets its name, so the result equals
    applying the batches one by one, and applying them again changes nothing.
    """
    accepted = batch_verdicts(updates).where(F.col("reason").isNull()).select("batch_id")
    rows = updates.join(accepted, "batch_id", "left_semi")
    latest = rows.groupBy("id").agg(F.max_by("type_name", "batch_id").alias("type_name"))
    return upsert_types(current, latest)


def with_position(types: DataFrame, order_col: str = "id") -> DataFrame:
    """Add ``position``, the 1-based rank by ``order_col``, without a single-task sort.

    Rows are range-partitioned on the key; each range counts its rows, the counts
    become offsets (one small row per range) and each row adds its rank within its
    range to its range's offset.
    """
    # Pinned, so both uses below see the same range bounds and partition ids.
    ranged = pin(types.repartitionByRange(order_col).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .select(*types.columns, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("int").alias("position"))
    )


def list_types(types: DataFrame) -> DataFrame:
    """``id, type_name, position`` ordered by id."""
    return with_position(types.select("id", "type_name")).orderBy("id")


def count_types(types: DataFrame) -> DataFrame:
    return types.agg(F.count(F.lit(1)).cast("bigint").alias("type_count"))


def shared_type_names(types: DataFrame) -> DataFrame:
    """Names held by two or more ids (exact comparison), with those ids ascending."""
    grouped = types.groupBy("type_name").agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("_n") >= 2).select("type_name", "ids")


def near_duplicate_names(types: DataFrame) -> DataFrame:
    """Folded names shared by two or more distinct exact names.

    Folding is NFC normalization, lower case and white-space trimming and collapsing.
    ``names`` are the exact names sorted by code point; ``ids`` all their ids ascending.
    """
    folded = types.select("id", "type_name", fold_name("type_name").alias("folded_name"))
    grouped = folded.groupBy("folded_name").agg(
        F.sort_array(F.collect_set("type_name")).alias("names"),
        F.sort_array(F.collect_list("id")).alias("ids"),
    )
    return grouped.where(F.size("names") >= 2)


def accepted_changes(updates: DataFrame) -> DataFrame:
    """``batch_id, id, type_name, submitted_at`` of the batches that are not rejected; a batch counts from its latest row on."""
    accepted = batch_verdicts(updates).where(F.col("reason").isNull()).select("batch_id")
    times = updates.groupBy("batch_id").agg(F.max("submitted_at").alias("submitted_at")).join(accepted, "batch_id", "left_semi")
    return updates.select("batch_id", "id", "type_name").join(times, "batch_id")


def name_versions(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Every name of each id in turn, with the accepted batch that set it and the one that replaced it.

    ``current`` holds the names before all ``changes``.  Batches count in the order of their ids; one that
    sets the name which an id has already starts no version.
    """
    first = current.select(F.lit(None).cast("long").alias("batch_id"), "id", "type_name", F.lit(None).cast("timestamp").alias("submitted_at"))
    line = Window.partitionBy("id").orderBy(F.col("batch_id").asc_nulls_first())
    before = F.lag("type_name").over(line)
    steps = first.unionByName(changes.select(*first.columns)).withColumn("before", before)
    kept = steps.where("before is null or before <> type_name")
    return kept.select(
        "id", F.row_number().over(line).alias("version"), "type_name", F.col("batch_id").alias("from_batch"),
        F.lead("batch_id").over(line).alias("to_batch"), F.col("submitted_at").alias("changed_at"),
    )


def name_history(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Which name each id had from when until when: ``id, type_name, since, until`` (null: open).

    ``current`` holds from the beginning; an accepted change batch comes into force at the latest
    ``submitted_at`` of its rows.  Of the batches in force, the one with the highest ``batch_id`` names an id.
    """
    named = accepted_changes(updates).withColumnRenamed("submitted_at", "since")
    always = current.select("id", F.lit(None).cast("long").alias("batch_id"), "type_name", F.lit(None).cast("timestamp").alias("since"))
    changes = named.select(*always.columns).unionByName(always)
    line = Window.partitionBy("id").orderBy(F.col("since").asc_nulls_first())
    # Batches submitted at the same time come into force together: the range takes in all of them.
    in_force = F.max(F.struct("batch_id", "type_name")).over(line.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    steps = changes.select("id", "since", in_force["type_name"].alias("type_name")).distinct()
    return steps.withColumn("until", F.lead("since").over(line))
