"""Audits of the raw inputs: repeats, unusable records, unknown types, landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.parsing import is_object, payload_entries
from sensorflow.operators.parse import parse_lines, parse_records
from sensorflow.session import pin
from sensorflow.sources.records import RECORD_KEY, distinct_records


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Payloads held by more than one stored row.

    ``records``: distinct (partition, offset) pairs holding the payload; ``stored_rows``:
    stored rows holding it.  Payloads are first counted by their hashes, so that only those whose
    hash repeats are shuffled and compared as text.  The next aggregate is keyed by payload and
    record, so a payload repeated across a third of the table still spreads over many tasks; the last
    is combined on the map side before its shuffle.
    """
    held = records.where(F.col("payload").isNotNull()).withColumn("_hash", F.xxhash64("payload"))
    repeated = held.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    per_record = (
        held.join(repeated, "_hash", "left_semi")
        .groupBy("payload", *RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_payload = per_record.groupBy("payload").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum("copies").cast("bigint").alias("stored_rows"),
    )
    return per_payload.where(F.col("stored_rows") > 1)


def payload_fields(records: DataFrame) -> DataFrame:
    """Field names and JSON types of all payloads that are objects, each record once.

    Repeats are removed by bits: for each name and type, 64 neighbouring offsets of a partition share one
    number, in which each offset sets its own bit however often it comes.  Records without an offset are
    told apart by their time.
    """
    parsed = records.select("kafka_ts", *RECORD_KEY, payload_entries("payload").alias("_raw")).where(is_object(F.col("_raw")))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = (
        F.when(F.col("value").isNull() | (kind == "VOID"), "null")
        .when(kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(kind))
        .otherwise("number")
    )
    fields = parsed.select("kafka_ts", *RECORD_KEY, F.explode(F.get(F.col("_raw.json.payload"), 0)).alias("field", "value"))
    offset = F.col("kafka_offset")
    held = fields.select(
        "kafka_ts", "kafka_partition", "field", json_type.alias("json_type"), F.shiftright(offset, 6).alias("_offsets"),
        F.when(offset.isNull(), F.col("kafka_ts")).alias("_apart"),
        F.coalesce(F.expr("shiftleft(1L, cast(kafka_offset & 63 as int))"), F.lit(1).cast("bigint")).alias("_bit"),
    )
    once = held.groupBy("field", "json_type", "kafka_partition", "_offsets", "_apart").agg(
        F.bit_or("_bit").alias("_bits"), F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen")
    )
    return once.groupBy("field", "json_type").agg(
        F.sum(F.bit_count("_bits")).cast("bigint").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def _known(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    ids = lookup.select(F.col("id").alias("_known_id"), F.lit(True).alias("_known"))
    return parsed.join(ids, parsed["device_type_id"] == ids["_known_id"], "left").drop("_known_id")


def quarantine(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records that cannot enter a window, with the first reason that applies.

    ``unparsed``: null payload or not a JSON object; ``no_time``: null event time;
    ``no_type``: null id; ``unknown_type``: id not in the dimension.  Records with a
    usable id and time but null measures are not quarantined.  Unusable records are
    a small share, so they are picked out before the shuffle that removes repeats.
    """
    parsed = parse_records(records, keep=(*RECORD_KEY, "payload"), flag=True)
    checked = _known(parsed, lookup)
    reason = (
        F.when(~F.col("is_object"), "unparsed")
        .when(F.col("event_time").isNull(), "no_time")
        .when(F.col("device_type_id").isNull(), "no_type")
        .when(F.col("_known").isNull(), "unknown_type")
    )
    flagged = checked.select(*RECORD_KEY, "payload", reason.alias("reason")).where(F.col("reason").isNotNull())
    return distinct_records(flagged)


def unknown_type_readings(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Readings with a time whose id is null or not in the dimension, per id value."""
    parsed = parse_records(records, keep=RECORD_KEY).where(F.col("event_time").isNotNull())
    unknown = parsed.join(lookup.select(F.col("id").alias("device_type_id")), "device_type_id", "left_anti")
    once = distinct_records(unknown.select(*RECORD_KEY, "device_type_id", "event_time"))
    return once.groupBy("device_type_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


#: Salts of the independent 64-bit line hashes that make up a file's content fingerprint.
_FINGERPRINT_SALTS = ("a", "b", "c", "d")


def _with_copies(lines: DataFrame, *about: F.Column) -> DataFrame:
    """One row per landed file: ``file_name, file_mtime, lines``, what else is asked ``about`` it, and ``copy_of``.

    A file's content fingerprint is its line count and four XORs of independent 64-bit hashes of
    ``(line_no, line)``: order-free, computed in a streaming aggregate, and equal exactly when the files
    hold the same line at every line number (barring a 256-bit collision).  ``copy_of`` is the earliest
    file by ``(file_mtime, file_name)`` with the same fingerprint, when that is not the file itself.  No
    pairs of files are formed.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "line")).alias(f"_h{i}") for i, salt in enumerate(_FINGERPRINT_SALTS)]
    files = lines.groupBy("file_name").agg(
        F.min("file_mtime").alias("file_mtime"), F.count(F.lit(1)).cast("bigint").alias("lines"), *about, *hashes
    )
    files = pin(files)  # one row per file, used twice
    fingerprint = ["lines", *[f"_h{i}" for i in range(len(_FINGERPRINT_SALTS))]]
    first = files.groupBy(*fingerprint).agg(F.min(F.struct("file_mtime", "file_name")).alias("_first"))
    copy_of = F.when(F.col("_first.file_name") != F.col("file_name"), F.col("_first.file_name"))
    return files.join(first, fingerprint, "left").withColumn("copy_of", copy_of).drop("_first", *fingerprint[1:])


def landing_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed file: time, line counts, event-time range and the file it copies."""
    parsed = parse_lines(lines, keep=("file_name", "file_mtime", "line_no", "line"))
    usable = F.col("device_type_id").isNotNull() & F.col("event_time").isNotNull()
    files = _with_copies(
        parsed, F.count_if(usable).cast("bigint").alias("usable_lines"),
        F.min("event_time").alias("min_event_time"), F.max("event_time").alias("max_event_time"),
    )
    return files.select("file_name", "file_mtime", "lines", "usable_lines", "min_event_time", "max_event_time", "copy_of")


def without_copied_files(lines: DataFrame) -> DataFrame:
    """The landed lines, without those of files that hold the same as an earlier one."""
    copies = _with_copies(lines).where("copy_of is not null").select("file_name")
    return lines.join(copies, "file_name", "left_anti").select(*lines.columns)
