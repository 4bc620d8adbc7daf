"""Column expressions: payload parsing, rounding, labels and wire formats."""

from sensorflow.functions.formatting import (
    half_up_1,
    json_message,
    measure_text,
    report_line,
    wire_value,
    window_label,
)
from sensorflow.functions.parsing import (
    EVENT_TIME_PATTERN,
    PAYLOAD_FIELDS,
    is_object,
    payload_struct,
    payload_violation,
    typed_fields,
)

__all__ = [
    "EVENT_TIME_PATTERN",
    "PAYLOAD_FIELDS",
    "half_up_1",
    "json_message",
    "measure_text",
    "is_object",
    "payload_struct",
    "payload_violation",
    "typed_fields",
    "report_line",
    "wire_value",
    "window_label",
]
