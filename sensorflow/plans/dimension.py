"""Dimension jobs: snapshot, listing, size, upserts and name audits."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import dimension as ops
from sensorflow.operators.parse import parse_records
from sensorflow.operators.windows import window_aggregates
from sensorflow.plans import inputs
from sensorflow.plans.backfill import backfill_from_records
from sensorflow.session import pin, run_folder
from sensorflow.sources.dimension import ChangeLog, ParquetDimension, load_snapshot
from sensorflow.sources.records import RECORD_KEY, distinct_records
from sensorflow.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def dimension_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The dimension loaded once, validated (ids present and unique, names present) and pinned."""
    return inputs.snapshot(spark, tables).table


def dimension_listing(spark: SparkSession, tables: str) -> DataFrame:
    return ops.list_types(read_table(spark, tables, "device_types"))


def dimension_count(spark: SparkSession, tables: str) -> DataFrame:
    return ops.count_types(read_table(spark, tables, "device_types"))


def shared_type_names(spark: SparkSession, tables: str) -> DataFrame:
    return ops.shared_type_names(read_table(spark, tables, "device_types"))


def near_duplicate_type_names(spark: SparkSession, tables: str) -> DataFrame:
    return ops.near_duplicate_names(read_table(spark, tables, "device_types"))


def rejected_update_batches(spark: SparkSession, tables: str) -> DataFrame:
    return ops.rejected_batches(read_table(spark, tables, "device_type_updates"))


def _rewrite(spark: SparkSession, source, target, change: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``change`` of the source's rows; a Parquet store in place, so that no other writer's rows are lost."""
    if source == target and isinstance(target, ParquetDimension):
        target.update(spark, change)
    else:
        target.write(change(source.read(spark)))


def apply_updates(spark: SparkSession, source, updates: DataFrame, target) -> DataFrame:
    """Validate the change batches, log the rejected ones, write the updated dimension."""
    rejected = [r["batch_id"] for r in ops.rejected_batches(updates).select("batch_id").orderBy("batch_id").toLocalIterator()]
    if rejected:
        log.warning("rejected device-type batches: %s", rejected)
    _rewrite(spark, source, target, lambda current: ops.apply_update_batches(current, updates))
    return target.read(spark)


def dimension_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The dimension after applying every accepted change batch in order."""
    source = ParquetDimension(table_path(tables, "device_types"))
    target = ParquetDimension(run_folder(spark, "device_types"))
    return apply_updates(spark, source, read_table(spark, tables, "device_type_updates"), target)


def bootstrap(spark: SparkSession, source, target) -> DataFrame:
    """Create the dimension if absent, upsert the seed types, write it, read it back by id.

    ``source`` and ``target`` are dimension stores (Parquet or JDBC); they may be the
    same store.  Returns ``id, type_name, position`` and logs the row count.
    """
    source.ensure_table(spark)
    _rewrite(spark, source, target, lambda current: ops.upsert_types(current, ops.seed_types(spark)))
    back = target.read(spark)
    log.info("device-type dimension holds %d rows", back.count())
    return ops.list_types(back)


def dimension_bootstrap(spark: SparkSession, tables: str) -> DataFrame:
    source = ParquetDimension(table_path(tables, "device_types"))
    target = ParquetDimension(run_folder(spark, "device_types"))
    return bootstrap(spark, source, target)


def dimension_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every name a device type has had, from a log that each writer adds its own change batches to.

    The log holds accepted batches under their ids.  Writers never touch each other's, and a batch that is
    applied again replaces itself, so the history doesn't depend on who applies what when.
    """
    changes = ChangeLog(run_folder(spark, "changes"))
    changes.add(ops.accepted_changes(read_table(spark, tables, "device_type_updates")))
    return ops.name_versions(inputs.snapshot(spark, tables).table, changes.read(spark))


def upsert_then_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the change batches, then recompute the 1-minute backfill with the new names."""
    updated = dimension_upsert(spark, tables)
    return backfill_from_records(inputs.records(spark, tables), load_snapshot(updated), 1)


def backfill_names_in_force(spark: SparkSession, tables: str) -> DataFrame:
    """The 1-minute backfill with each reading under the name that its type had when the reading arrived."""
    history = pin(ops.name_history(inputs.snapshot(spark, tables).table, read_table(spark, tables, "device_type_updates")))
    parsed = parse_records(inputs.records(spark, tables), keep=("kafka_ts", *RECORD_KEY)).where("event_time is not null")
    then = (
        (F.col("device_type_id") == F.col("id"))
        & (F.col("since").isNull() | (F.col("since") <= F.col("kafka_ts")))
        & (F.col("until").isNull() | (F.col("kafka_ts") < F.col("until")))
    )
    named = distinct_records(parsed).join(history, then).withColumnRenamed("type_name", "device_type")
    return window_aggregates(named.select("event_time", "temperature", "humidity", "device_type"), 1)
