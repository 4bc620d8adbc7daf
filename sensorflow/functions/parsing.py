"""Lenient parsing of a reading payload into typed columns.

A payload is one JSON object such as
``{"device_type_id": 7, "event_time": "2024-03-08T10:15:02.417", "temperature": 21.4, "humidity": 55.0}``.
The object is parsed once with ``from_json`` into an all-string struct, so that a
quoted number and a bare number read the same, and each field is then checked
against its accepted text form before it is cast.  A field that fails its check
becomes null; strict mode turns the same condition into a job failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The four top-level payload fields, in wire order.
PAYLOAD_FIELDS = ("device_type_id", "event_time", "temperature", "humidity")

#: The one accepted event-time text form: naive wall clock with milliseconds.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Accepted text forms of each field, after from_json has rendered the value as text.
_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

_RAW_SCHEMA = T.StructType(
    [
        T.StructField("payload", T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS]))),
        T.StructField("end", T.StringType()),
    ]
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    # NaN and Infinity are not JSON; a payload that uses them bare is broken.
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def payload_struct(payload: Column | str, schema: T.StructType | str = _RAW_SCHEMA) -> Column:
    """The payload parsed once: ``json`` holds its fields as strings, ``hash`` its hash.

    The parser stops after the first complete value and ignores what follows.  So the payload is put
    into one object twice, as the only entry of an array and as a plain value, before the payload's own
    hash: text that closes the array, or adds to it, breaks the plain value, so that the hash comes out
    again only if the payload is one whole value.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    digest = F.hex(F.xxhash64(payload))
    whole = F.concat(F.lit('{"payload":['), payload, F.lit('],"again":'), payload, F.lit(',"end":"'), digest, F.lit('"}'))
    return F.struct(F.from_json(whole, schema, _JSON_OPTIONS).alias("json"), digest.alias("hash"))


def payload_entries(payload: Column | str) -> Column:
    """The payload parsed like :func:`payload_struct`, as a map from every field name to its value as a variant."""
    return payload_struct(payload, "payload array<map<string, variant>>, end string")


def field_text(raw: Column, name: str) -> Column:
    """A payload field as text; null where it is missing or a JSON null."""
    return F.get(raw["json"]["payload"], 0)[name]


def is_object(raw: Column) -> Column:
    """True when the parsed payload was a well-formed JSON object."""
    entries = raw["json"]["payload"]
    whole = (F.size(entries) == 1) & F.get(entries, 0).isNotNull() & (raw["json"]["end"] == raw["hash"])
    return F.coalesce(whole, F.lit(False))


def typed_fields(raw: Column) -> dict[str, Column]:
    """Typed field expressions over :func:`payload_struct`; null where a check fails.

    ``device_type_id``: an integer, bare or quoted, within INT range.
    ``event_time``: exactly ``yyyy-MM-dd'T'HH:mm:ss.SSS``, read on the UTC clock.
    ``temperature``, ``humidity``: a decimal number, bare or quoted, or the string NaN.
    A payload that is not a JSON object gives four nulls.
    """
    ok = is_object(raw)
    id_text = field_text(raw, "device_type_id")
    time_text = field_text(raw, "event_time")
    out = {
        "device_type_id": F.when(ok & id_text.rlike(_INT_TEXT), id_text.try_cast("int")),
        "event_time": F.when(
            ok & time_text.rlike(_TIME_TEXT),
            F.try_to_timestamp(time_text, F.lit(EVENT_TIME_PATTERN)),
        ),
    }
    for name in ("temperature", "humidity"):
        text = field_text(raw, name)
        out[name] = F.when(ok & text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    return out


def payload_violation(payload: Column | str, raw: Column) -> Column:
    """Text of the first strict-mode violation of a payload, or null when it is acceptable.

    ``raw`` is :func:`payload_struct` of the same payload.  A null payload (a
    tombstone) is acceptable; so are missing fields and JSON nulls.  A payload that
    is not a JSON object, or a present field that fails its check, is a violation.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    typed = typed_fields(raw)
    checks = [(payload.isNotNull() & ~is_object(raw), "payload is not a JSON object")]
    for name in PAYLOAD_FIELDS:
        checks.append((field_text(raw, name).isNotNull() & typed[name].isNull(), f"unconvertible {name}"))
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr
