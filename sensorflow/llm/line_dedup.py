"""Removing passages of lines that repeat across a corpus."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.session import pin

#: Bytes of the shortest passage that is removed, lines without any letter or digit aside.
LEAST = 120
#: In any lines of so many bytes together there is a boundary.
WINDOW = 50
#: A passage that this share of all repeated ones is equal to is matched by broadcast. There are no more than its inverse.
HOT = 1e-4

_WORD = re.compile(r"[^\W_]")
_NEIGHBOURS = pa.list_(pa.int64())


def _weights(lines: list[str]) -> list[int]:
    return [len(x.encode()) if _WORD.search(x) else 0 for x in lines]


def _boundaries(hashes: list[int], weights: list[int]) -> list[int]:
    """Where chunks begin, and the end: decided by a rolling hash over two neighbouring lines.

    Each window of lines that have ``WINDOW`` bytes puts a boundary where the rolling hash is smallest in
    it.  So boundaries depend on nearby lines alone, and no chunk is much longer than a window.  A line
    that is a passage by itself stands alone.
    """
    rolling = [(a * 31 + b) & 0xFFFFFFFFFFFFFFFF for a, b in zip(hashes, [*hashes[1:], 0])]
    found, least, end, total = {0, len(hashes)}, deque(), 0, 0
    for start, own in enumerate(weights):
        while end < len(weights) and total < WINDOW:
            while least and rolling[least[-1]] > rolling[end]:
                least.pop()
            least.append(end)
            total += weights[end]
            end += 1
        if own >= LEAST:
            found.update((start, start + 1))
        if total < WINDOW:
            continue
        while least[0] < start:
            least.popleft()
        found.add(least[0])
        total -= own
    return sorted(found)


def chunks(text: str | None) -> list[str]:
    """Cut a text into chunks of whole lines whose boundaries depend on nearby lines alone.

    A passage is cut alike wherever it stands, whatever stands before it.  Joining the chunks by
    newlines gives the text again.
    """
    lines = (text or "").split("\n")
    ends = _boundaries([_signed(x) for x in lines], _weights(lines))
    return ["\n".join(lines[a:b]) for a, b in zip(ends, ends[1:])]


def _signed(text: str) -> int:
    x = xxhash.xxh64_intdigest(text)
    return x - (1 << 64) if x >> 63 else x


def _neighbours(hashes: list[int], weights: list[int], at: int, step: int) -> list[int]:
    """Hashes of the lines next to a passage, as far as another passage may take to begin."""
    found, left = [], WINDOW + LEAST
    while 0 <= at < len(hashes) and left > 0:
        found.append(hashes[at])
        left -= max(1, weights[at])
        at += step
    return found


def _passages(lines: list[str]) -> Iterator[tuple[int, int, str | None, list[int], list[int]]]:
    """From each boundary the fewest chunks that have ``LEAST`` bytes: start, end, content, and hashes of the lines before and after.

    A passage that the text has had before comes without content, and reaches as far as it repeats.
    """
    hashes, weights, seen = [_signed(x) for x in lines], _weights(lines), {}
    ends = _boundaries(hashes, weights)
    last = total = 0
    for i, start in enumerate(ends):
        while last < len(ends) - 1 and total < LEAST:
            total += sum(weights[ends[last] : ends[last + 1]])
            last += 1
        if total < LEAST:
            return
        end, content = ends[last], "\n".join(lines[start : ends[last]])
        first, stop = seen.setdefault(content, (start, end))
        if start >= stop:
            while end < len(lines) and stop < start and lines[end] == lines[stop]:
                end, stop = end + 1, stop + 1
            while first and start > stop and lines[start - 1] == lines[first - 1]:
                start, first = start - 1, first - 1
            yield start, end, None, [], []
        else:
            yield start, end, content, _neighbours(hashes, weights, start - 1, -1), _neighbours(hashes, weights, end, 1)
        total -= sum(weights[ends[i] : ends[i + 1]])


def _held(batches: Iterator[pa.RecordBatch], texts: bool) -> Iterator[pa.RecordBatch]:
    """The passages of each text, a few hundred texts at a time to bound the memory."""
    names = ["doc_id", "text_hash", "hash", "start", "end", "before", "after", *(["chunk"] if texts else [])]
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part, rows = batch.slice(at, 200), []
            for i, text in enumerate(part.column("text").to_pylist()):
                found = _passages((text or "").split("\n"))
                rows += [(i, None if c is None else _signed(c), a, b, before, after, c) for a, b, c, before, after in found if c or not texts]
            columns = list(zip(*rows)) or [()] * 7
            own = pa.array(columns[0], pa.int64())
            kinds = (pa.int64(), pa.int32(), pa.int32(), _NEIGHBOURS, _NEIGHBOURS, pa.string())
            held = [pa.array(x, kind) for x, kind in zip(columns[1:], kinds)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(own), part.column("text_hash").take(own), *held[: len(names) - 2]], names)


def _without(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    out = []
    for text, repeated in zip(texts, ranges):
        if text is None or repeated is None:
            out.append((text, 0))
            continue
        lines = text.split("\n")
        kept = [True] * len(lines)
        for x in repeated:
            kept[x["start"] : x["end"]] = [False] * (x["end"] - x["start"])
        out.append(("\n".join(x for x, k in zip(lines, kept) if k), len(lines) - sum(kept)))
    return pd.DataFrame(out, columns=["text", "removed"])


def _common(own: str, other: str) -> F.Column:
    """How many lines agree, from the passage outwards."""
    differs = F.zip_with(own, other, lambda a, b: ~a.eqNullSafe(b))
    at = F.array_position(differs, True)
    return F.when(at > 0, at - 1).otherwise(F.size(differs)).cast("int")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove passages of lines that stand in an earlier document, or earlier in the same one.

    Texts are cut into chunks of lines at places that the lines themselves decide, so that a passage is
    cut alike everywhere.  Chunks that have ``LEAST`` bytes together are compared byte for byte across all
    documents, and a repeated one is extended line by line as far as the first document that has it
    agrees.  So passages of some ``2 * WINDOW + LEAST`` bytes are found however short their lines are, and
    single lines from ``LEAST`` bytes on.  Shorter repeats, such as closing brackets, stay; so does what is
    repeated only inside lines.

    Returns ``row``, a struct of all columns of ``docs`` (``doc_id``, ``text`` and any others), with
    ``text`` (what is left) and ``removed`` (lines removed).  The document with the smallest
    ``doc_id`` keeps a passage; rows that share an id are one document.  Every row is kept, even if nothing
    of its text is.  Null texts stay null.  Rows without an id lose what documents with an id have.
    """
    without = F.pandas_udf(_without, "struct<text: string, removed: int>")
    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, hash long, start int, end int, before array<long>, after array<long>"
    whole = narrow.mapInArrow(lambda batches: _held(batches, True), f"{schema}, chunk string").select("doc_id", "hash", "chunk")
    known = F.col("doc_id").isNotNull()
    same = whole.groupBy("hash", "chunk").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max(~known).alias("unnamed"), F.count("*").alias("n"))
    # A hash that stands for different passages removes none.
    one = same.groupBy("hash").agg(*(F.first(c).alias(c) for c in ("first", "last", "unnamed", "n")), F.count("*").alias("texts"))
    repeated = pin(one.where("texts = 1 and (first < last or first is not null and unnamed)").select("hash", "first", "n"))
    held = pin(narrow.mapInArrow(lambda batches: _held(batches, False), schema))  # without content, for several joins
    most = HOT * (repeated.agg(F.sum("n")).first()[0] or 0)
    theirs = F.min(F.when(F.col("doc_id") == F.col("first"), F.struct("start", "before", "after")))
    frequent = held.join(F.broadcast(repeated.where(F.col("n") > most)), "hash")
    frequent = frequent.join(F.broadcast(frequent.groupBy("hash").agg(theirs.alias("theirs"))), "hash")
    others = held.join(repeated.where(F.col("n") <= most), "hash").withColumn("theirs", theirs.over(Window.partitionBy("hash")))
    later = frequent.unionByName(others).where("doc_id is null or doc_id > first").select(
        "doc_id", "text_hash", (F.col("start") - _common("before", "theirs.before")).alias("start"), (F.col("end") + _common("after", "theirs.after")).alias("end")
    )
    again = held.where("hash is null").select("doc_id", "text_hash", "start", "end")
    drop = later.union(again).groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text")).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("whole_hash"))
    left = rows.join(drop, F.col("id").eqNullSafe(F.col("of")) & (F.col("whole_hash") == F.col("of_text")), "left")
    return left.select("row", without("row.text", "ranges").alias("left")).select("row", "left.text", "left.removed")
