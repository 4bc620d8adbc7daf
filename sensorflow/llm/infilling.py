"""Documents turned around for fill-in-the-middle training, and turned back exactly."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What marks the start of each part of a document.
PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
#: Bytes exchanged at a time, so that turning a long text takes no second copy of it.
BLOCK = 1 << 16


def _reverse(view: memoryview, start: int, end: int) -> None:
    while end - start > 1:
        n = min(BLOCK, (end - start) // 2)
        left = bytes(view[start : start + n])
        view[start : start + n] = view[end - n : end][::-1]
        view[end - n : end] = left[::-1]
        start, end = start + n, end - n


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbours ``[start, middle)`` and ``[middle, end)`` in place: reverse each, then both."""
    with memoryview(buffer) as view:
        _reverse(view, start, middle)
        _reverse(view, middle, end)
        _reverse(view, start, end)


def rearranged(text: str, form: str, first: int, second: int) -> str:
    """The text with its marked parts in the order of ``form``; the cuts are counted in code points."""
    if form == "plain":
        return text
    buffer = bytearray(text.encode())
    a = len(text[:first].encode())
    b = a + len(text[first:second].encode())
    for at, mark in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    a, b = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    rotate(buffer, a if form == "psm" else 0, b, len(buffer))
    return buffer.decode()


def restored(output: str, form: str) -> str:
    """The text that :func:`rearranged` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output.encode())
    start = buffer.index(SUFFIX)
    moved = buffer.index(MIDDLE if form == "psm" else PREFIX, start)
    rotate(buffer, start, moved, len(buffer))
    suffix = len(buffer) - (moved - start)
    for at, mark in ((suffix, SUFFIX), (buffer.index(MIDDLE), MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(mark)]
    return buffer.decode()


@F.pandas_udf(T.StringType())
def _rearrange(texts: pd.Series, forms: pd.Series, first: pd.Series, second: pd.Series) -> pd.Series:
    return pd.Series([rearranged(*x) for x in zip(texts, forms, first, second)], dtype=object)


@F.pandas_udf(T.StringType())
def _restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
    return pd.Series([restored(*x) for x in zip(outputs, forms)], dtype=object)


def restore(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of :func:`fill_in_middle`."""
    return _restore(output, form)


def fill_in_middle(docs: DataFrame, seed: int = 1, moved: int = 90, suffix_first: int = 20) -> DataFrame:
    """Move the middle of documents to their end: ``row``, ``n``, ``form``, ``first``, ``second``, ``output``.

    Two places in a text of ``n`` code points cut it into a prefix, a middle and a suffix.  ``form`` is
    "psm" (prefix, suffix, middle), "spm" (suffix first; ``suffix_first`` percent of those moved) or
    "plain" (unchanged).  The hash of ``seed`` and ``doc_id`` decides, so reruns agree and equal ids fare
    alike; a missing id is hashed as empty.  ``moved`` percent are moved.  Empty and null texts stay
    plain and give an empty output; so do texts that hold a marker, since they couldn't be turned back.
    ``row`` is the document itself, with all of its columns.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    part = lambda i: F.conv(F.substr("digest", F.lit(8 * i + 1), F.lit(8)), 16, 10).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("whole"), digest.alias("digest"))
    rows = rows.withColumn("n", F.length("whole").cast("long"))
    one, other = (part(i) % (F.col("n") + 1) for i in (0, 1))
    plain = (F.col("n") == 0) | F.col("whole").rlike("<[PSM]>") | (part(2) % 100 >= moved)
    form = F.when(plain, "plain").when(part(3) % 100 < suffix_first, "spm").otherwise("psm")
    cut = rows.select("row", "whole", "n", form.alias("form"), F.least(one, other).alias("first"), F.greatest(one, other).alias("second"))
    return cut.select("row", "n", "form", "first", "second", _rearrange("whole", "form", "first", "second").alias("output"))
