"""Typed readings from raw payloads, lenient or strict."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.parsing import (
    PAYLOAD_FIELDS,
    is_object,
    payload_struct,
    payload_violation,
    typed_fields,
)

READING_COLUMNS = ("device_type_id", "event_time", "temperature", "humidity")


def parse_column(df: DataFrame, text: str, keep: Sequence[str], flag: bool = False) -> DataFrame:
    """``keep`` columns plus the four typed reading fields parsed from column ``text``.

    The JSON is parsed once per row and the typed fields come out of a one-element
    ``inline``: a later filter on a typed field then stays above the parse, where
    Catalyst would otherwise push it below a plain projection and parse every
    payload a second time inside the filter.  With ``flag`` an ``is_object`` column
    tells whether the text was a JSON object.
    """
    staged = df.select(*keep, payload_struct(text).alias("_raw"))
    raw = F.col("_raw")
    typed = typed_fields(raw)
    fields = [typed[name].alias(name) for name in READING_COLUMNS]
    if flag:
        fields.insert(0, is_object(raw).alias("is_object"))
    return staged.select(*keep, F.inline(F.array(F.struct(*fields))))


def parse_records(records: DataFrame, keep: Sequence[str] = ("kafka_partition", "kafka_offset"), flag: bool = False) -> DataFrame:
    """Lenient parse of each record's ``payload``: a bad field becomes null, no row is dropped."""
    return parse_column(records, "payload", keep, flag)


def parse_lines(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no"), flag: bool = False) -> DataFrame:
    """Lenient parse of each landed line; white space around the object (a CR) is allowed."""
    return parse_column(lines, "line", keep, flag)


def _parsed_once(records: DataFrame, *keep: str) -> DataFrame:
    """``keep``, ``payload`` and its parse, behind an ``inline`` that later expressions can't copy it through."""
    return records.select(*keep, "payload", F.inline(F.array(payload_struct("payload"))))


def parse_records_strict(records: DataFrame, keep: Sequence[str] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Strict parse: evaluating any unacceptable payload fails the job.

    Tombstones (null payloads) are skipped; missing fields and JSON nulls stay null.
    """
    staged = _parsed_once(records.where(F.col("payload").isNotNull()), *keep)
    raw = F.struct("json", "hash")
    typed = typed_fields(raw)
    violation = payload_violation("payload", raw)
    guard = F.when(
        violation.isNotNull(),
        F.raise_error(F.concat(F.lit("strict parse failed: "), violation, F.lit(" in payload "), F.col("payload"))),
    )
    fields = F.struct(*[typed[n].alias(n) for n in PAYLOAD_FIELDS], guard.alias("_guard"))
    checked = staged.select(*keep, F.inline(F.array(fields)))
    # The guard column is evaluated for every row, before any typed row leaves the stage.
    return checked.where(F.col("_guard").isNull()).select(*keep, *READING_COLUMNS)


def first_violation(records: DataFrame) -> str | None:
    """The first strict-mode violation among the records, or None; one scan, nothing written."""
    violation = payload_violation("payload", F.struct("json", "hash"))
    found = _parsed_once(records).select(violation.alias("v")).where("v is not null")
    row = found.first()
    return None if row is None else row["v"]
