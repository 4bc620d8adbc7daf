"""Reading words from texts the same way in Spark expressions and in Python tasks."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are what stands between these: the space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A to Z in lower case and all else unchanged."""
    return (text or "").encode().translate(_LOWER).split()


def lower_ascii_text(text: str | None) -> str:
    """A text with A to Z in lower case and all else unchanged; empty if it is missing."""
    return (text or "").encode().translate(_LOWER).decode()


def lower_ascii(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
