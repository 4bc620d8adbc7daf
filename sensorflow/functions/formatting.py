"""Rounding, window labels and the two text formats of a result and of a reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorflow.functions.parsing import EVENT_TIME_PATTERN

#: Labels of the console report line: window, type, events, mean temperature, median humidity.
REPORT_LABELS = ("окно ", " тип ", " событий ", " средняя темп ", " медиана влажн ")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_1(x: Column | str) -> Column:
    """Round half up to one decimal, after rounding to 9 decimals.

    Readings carry one decimal, so means and medians often fall on ``x.x5``; the first
    rounding removes binary noise such as ``30.549999999999997`` before the tie is
    broken.  NaN and null pass through.
    """
    return F.round(F.round(_col(x), 9), 1)


def window_label(window_start: Column | str) -> Column:
    """The window start as ``HH:mm`` on the session (UTC) clock."""
    return F.date_format(_col(window_start), "HH:mm")


def json_message(window_time, device_type, avg_temperature, median_humidity) -> Column:
    """Compact JSON object of a window result with all four keys, nulls kept, NaN as ``"NaN"``."""
    body = F.struct(
        _col(window_time).alias("window_time"),
        _col(device_type).alias("device_type"),
        _col(avg_temperature).alias("avg_temperature"),
        _col(median_humidity).alias("median_humidity"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def report_line(window_time, device_type, events_count, avg_temperature, median_humidity) -> Column:
    """Readable report line; null when any part is null."""
    parts = [window_time, device_type, events_count, avg_temperature, median_humidity]
    pieces = []
    for label, part in zip(REPORT_LABELS, parts):
        pieces += [F.lit(label), _col(part).cast("string")]
    return F.concat(*pieces)


def measure_text(x: Column | str) -> Column:
    """A measure as JSON text: shortest exact decimal, ``null``, or ``"NaN"``."""
    x = _col(x)
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x), F.lit('"NaN"'))
        .when(x == F.lit(float("inf")), F.lit('"Infinity"'))
        .when(x == F.lit(float("-inf")), F.lit('"-Infinity"'))
        .otherwise(x.cast("string"))
    )


def wire_value(device_type_id, event_time, temperature, humidity) -> Column:
    """A reading in the input wire format, with ``", "`` and ``": "`` separators.

    ``{"device_type_id": 1, "event_time": "2024-01-01T20:17:00.000", "temperature": 20.0, "humidity": 40.0}``
    """
    dev = _col(device_type_id)
    ts = _col(event_time)
    return F.concat(
        F.lit('{"device_type_id": '),
        F.coalesce(dev.cast("string"), F.lit("null")),
        F.lit(', "event_time": '),
        F.coalesce(F.concat(F.lit('"'), F.date_format(ts, EVENT_TIME_PATTERN), F.lit('"')), F.lit("null")),
        F.lit(', "temperature": '),
        measure_text(temperature),
        F.lit(', "humidity": '),
        measure_text(humidity),
        F.lit("}"),
    )
