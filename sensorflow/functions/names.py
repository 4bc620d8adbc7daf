"""Folding of device-type names for near-duplicate detection."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(names: pd.Series) -> pd.Series:
    # Spark has no Unicode normalization built in; this is the only Python step.
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def fold_name(name: Column | str) -> Column:
    """NFC form, lower case, trimmed, inner runs of white space collapsed to one space."""
    name = F.col(name) if isinstance(name, str) else name
    lowered = F.lower(_nfc(name))
    collapsed = F.regexp_replace(lowered, r"\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
