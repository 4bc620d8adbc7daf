"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import Forest, components
from sensorflow.llm.text import lower_words
from sensorflow.session import pin

SEED = 42
#: A fingerprint falls into this many blocks of eight bits.
BLOCKS = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer.

    A bit is set if over half of the hashed shingles, repeats included, have it set.  A text of
    fewer words than a shingle counts as one shingle; a text without words gets zero.
    """
    words = lower_words(text)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return of(text)


def _close_pairs(prints: np.ndarray, bucket: np.ndarray, longest: int, radius: int) -> Iterator[tuple[int, int]]:
    """Positions i < j in the same bucket whose fingerprints differ in ``radius`` bits or fewer.

    Bit b of all fingerprints stands in one long integer, a bit plane.  A plane XORed with itself
    shifted by s tells for every position whether it differs from the one s places on.  Carry-save
    counters, themselves two or three such integers, add the planes up for all positions at once.
    They start so that a count above the radius carries out of the last digit; once that has
    happened to every pair of the shift, its other planes are skipped.
    """
    packed = lambda bits: int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    starts = np.searchsorted(bucket, bucket)
    relative = prints ^ prints[starts]  # distances within a bucket stay; bits that all share become zero
    varying = int(np.bitwise_or.reduce(relative))
    planes = [packed((relative >> np.uint64(b)) & np.uint64(1)) for b in range(64) if varying >> b & 1]
    digits = max(1, radius.bit_length())
    for shift in range(1, longest):
        close = every = packed(bucket[:-shift] == bucket[shift:])
        start = (1 << digits) - 1 - radius
        counter = [every if start >> d & 1 else 0 for d in range(digits)]
        for plane in planes:
            carry = (plane ^ (plane >> shift)) & close
            for d in range(digits):
                counter[d], carry = counter[d] ^ carry, counter[d] & carry
            close &= ~carry
            if not close:
                break
        if close:
            found = np.frombuffer(close.to_bytes(len(prints) // 8 + 1, "little"), np.uint8)
            for i in np.flatnonzero(np.unpackbits(found, bitorder="little")).tolist():
                yield i, i + shift


def _links(prints: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is close within the buckets: each fingerprint to one of its group."""
    sizes = np.bincount(bucket)
    size = sizes[bucket]
    found_a, found_b = [], []
    longest = 2
    while longest // 2 < sizes.max(initial=0):  # buckets of similar size are compared together
        part = np.flatnonzero((size > longest // 2) & (size <= longest))
        if len(part):
            forest = Forest(len(part))
            for i, j in _close_pairs(prints[part], bucket[part], longest, radius):
                forest.join(i, j)
            roots = np.array([forest.root(i) for i in range(len(part))])
            linked = np.flatnonzero(roots != np.arange(len(part)))
            found_a.append(prints[part][linked])
            found_b.append(prints[part][roots[linked]])
        longest *= 2
    both = (found_a, found_b)
    return tuple(np.concatenate(x) if x else np.empty(0, np.uint64) for x in both)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``print`` within the radius.

    Fingerprints that differ in ``radius`` bits agree outside some ``radius`` of the eight blocks, so
    each is put into a bucket for every choice of blocks left out, keyed by the other blocks.  With a
    radius of 2 a bucket leaves 16 bits free and thus never holds over 65,536 fingerprints, however
    many documents there are.  A bucket yields links to one fingerprint of each group, not all pairs.
    """
    free = [sum(0xFF << 8 * b for b in blocks) for blocks in combinations(range(BLOCKS), radius)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    choices = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(signed(~m & (2**64 - 1)))).alias("shared")) for i, m in enumerate(free)))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None

        def of(rows: pd.DataFrame) -> pd.DataFrame:
            new = (rows["choice"].diff().ne(0) | rows["shared"].diff().ne(0) | (rows["shared"] != rows["shared"].shift())).to_numpy()
            a, b = _links(rows["print"].to_numpy().view(np.uint64), np.cumsum(new) - 1, radius)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            last = (rows["choice"] == rows["choice"].iloc[-1]) & (rows["shared"] == rows["shared"].iloc[-1])
            rest, done = rows[last], rows[~last]  # the last bucket may go on in the next batch
            if len(done):
                yield of(done)
        if rest is not None:
            yield of(rest)

    buckets = prints.select("print", F.explode(choices).alias("c")).select("c.choice", "c.shared", "print")
    return (
        buckets.repartition("choice", "shared")
        .sortWithinPartitions("choice", "shared")
        .mapInPandas(link, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``print``, ``root`` and ``component_id`` for every row of ``docs``.

    Two documents are linked if their fingerprints differ in ``radius`` bits or fewer;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Empty and null texts have the
    fingerprint zero and are linked like others.  Repeated rows are kept.  A row without an id is
    linked too; only a component without any id has a null ``component_id``.  ``root``, one of its
    fingerprints, tells such components apart; ``text_hash`` tells rows apart that share an id.
    """
    prints = pin(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash(F.col("text"), shingle).alias("print")))
    distinct = pin(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = components(fingerprint_links(distinct.select("print"), radius))
    linked = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root")
    )
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = pin(linked.join(smallest, "root").select("print", "root", "component_id"))
    return prints.join(known, "print").select("doc_id", "text_hash", "print", "root", "component_id")
