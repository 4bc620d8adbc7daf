"""Near-duplicate vectors: all pairs above a cosine, by pigeonholes in subspaces."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import Forest, components
from sensorflow.session import pin

#: Subspaces that the rotated vectors are split into.
SUBSPACES = 4
#: Different vectors to a chunk, and rows of a chunk that are compared at once.
CHUNK, TILE = 30_000, 1024
#: Rotated components are rounded to this part of one, so that squared distances are exact integers.
UNIT = 1 << 20


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors after a fixed rotation that spreads every component over all, in whole units.

    Signs are flipped in a fixed pattern and a Walsh-Hadamard transform follows.  Each row comes out
    the same whatever rows stand beside it: all steps work by component.
    """
    count, width = vectors.shape
    size = 1 << max(SUBSPACES - 1, width - 1).bit_length()
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares neither vanish nor overflow
    x = np.zeros((count, size))
    x[:, :width] = vectors / largest
    squares = np.zeros(count)
    for k in range(width):
        squares += x[:, k] ** 2
    x *= np.where(np.random.default_rng(7).random(size) < 0.5, -1.0, 1.0) / np.sqrt(squares)[:, None]
    step = 1
    while step < size:
        pairs = x.reshape(count, size // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        step *= 2
    return np.rint(x * (UNIT / math.sqrt(size)))


def _budget(cosine: float) -> float:
    """Squared distance, in units, that one subspace of a linked pair can't exceed, with room for rounding."""
    return (2 - 2 * cosine) / SUBSPACES * (1 + 1e-4) * UNIT**2 + 1e3 * UNIT


def _strips(cosine: float):
    width = math.sqrt(_budget(cosine))

    def strips(embeddings: pd.Series) -> pd.Series:
        out: list = [None] * len(embeddings)
        lengths = embeddings.map(len).to_numpy()
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            x = rotated(np.stack(embeddings.iloc[rows].to_list()).astype(float))
            first = x[:, :: x.shape[1] // SUBSPACES]
            for i, strip in zip(rows, np.floor(first / width).astype(int).tolist()):
                out[i] = strip
        return pd.Series(out)

    return strips


def _compare(cosine: float):
    budget = _budget(cosine)

    def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        space = int(rows["space"].iloc[0])
        low, high = (np.flatnonzero(rows[x].to_numpy()) for x in ("low", "high"))
        same = bool((rows["low"] & rows["high"]).any())
        vectors = np.stack(rows["embedding"].to_list()).astype(float)
        turned = np.split(rotated(vectors), SUBSPACES, axis=1)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        copies, links, forest = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), Forest(len(rows))
        for at in range(0, len(low), TILE):
            for to in range(at if same else 0, len(high), TILE):
                i, j = low[at : at + TILE], high[to : to + TILE]
                near = squares(turned[space][i], turned[space][j]) <= budget
                if same and at == to:
                    near = np.triu(near, 1)
                if not near.any():
                    continue
                keep_i, keep_j = near.any(axis=1), near.any(axis=0)
                near, i, j = near[np.ix_(keep_i, keep_j)], i[keep_i], j[keep_j]
                for earlier in range(space):  # a pair counts in the first subspace that finds it
                    near &= squares(turned[earlier][i], turned[earlier][j]) > budget
                near &= vectors[i] @ vectors[j].T >= cosine
                np.add.at(links, i, near @ copies[j])
                np.add.at(links, j, copies[i] @ near)
                for a, b in _spanning(near, i, j):
                    forest.join(a, b)
        ids = rows["id"].to_numpy()
        found = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[[forest.root(k) for k in found]]})

    return compare


def _spanning(near: np.ndarray, i: np.ndarray, j: np.ndarray):
    """Few links that connect what a table of links connects: labels spread until none changes."""
    none = np.iinfo(np.int64).max
    left = np.where(near.any(axis=1), np.arange(len(i)), none)
    while True:
        right = np.where(near, left[:, None], none).min(axis=0, initial=none)
        new = np.minimum(left, np.where(near, right[None, :], none).min(axis=1, initial=none))
        if (new == left).all():
            break
        left = new
    yield from ((int(i[a]), int(i[k])) for k, a in enumerate(left) if a != none)
    yield from ((int(i[a]), int(j[k])) for k, a in enumerate(right) if a != none)


def linked_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Count each vector's links and name its component: ``id``, ``n_links``, ``component_id``.

    ``vectors`` has ``id`` (long) and ``embedding``.  Two rows are linked if their cosine is
    ``cosine`` or more.  The squared distance of such unit vectors has a bound, so in one of the
    subspaces that they are split into it is within that subspace's share of the bound.  For each
    subspace a range join on its first component brings together what may be so close: vectors in the
    same strip, as wide as the share allows, or the next.  What is close in a subspace is verified by
    the exact cosine.  Equal vectors are compared once.  A strip is split into chunks, and a task
    compares two of them; it returns counts and a few links, never all pairs.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing.
    Vectors of different lengths don't link.  Every row is kept; one without an id has a null component.
    """
    usable = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)")
    rows = pin(vectors.select("id", F.when(usable & F.col("id").isNotNull(), F.col("embedding")).alias("embedding")))
    distinct = pin(rows.where("embedding is not null").groupBy("embedding").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    chunks = max(1, -(-distinct.count() // CHUNK))
    # Rows that share an id may hold different vectors, so those are numbered.
    distinct = pin(distinct.withColumn("id", F.monotonically_increasing_id()))
    strips = F.pandas_udf(_strips(cosine), "array<int>")
    placed = distinct.select("id", "embedding", "copies", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), F.posexplode(strips("embedding")).alias("space", "strip"))
    every = F.sequence(F.lit(0), F.lit(chunks - 1))
    group = lambda s1, c1, s2, c2, low, high: F.struct(s1.alias("s1"), c1.alias("c1"), s2.alias("s2"), c2.alias("c2"), F.lit(low).alias("low") if isinstance(low, bool) else low.alias("low"), F.lit(high).alias("high") if isinstance(high, bool) else high.alias("high"))
    strip, chunk = F.col("strip"), F.col("chunk")
    groups = F.concat(
        F.transform(every, lambda c: group(strip, F.least(c, chunk), strip, F.greatest(c, chunk), chunk <= c, chunk >= c)),
        F.transform(every, lambda c: group(strip, chunk, strip + 1, c, True, False)),
        F.transform(every, lambda c: group(strip - 1, c, strip, chunk, False, True)),
    )
    dealt = placed.select("id", "embedding", "copies", "space", F.size("embedding").alias("width"), F.explode(groups).alias("g")).select("id", "embedding", "copies", "space", "width", "g.*")
    found = pin(dealt.groupBy("width", "space", "s1", "c1", "s2", "c2").applyInPandas(_compare(cosine), "id long, links long, root long"))
    counts = found.groupBy(F.col("id").alias("node_id")).agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = distinct.join(counts, F.col("id") == F.col("node_id"), "left").join(roots, F.col("id") == F.col("node"), "left")
    known = known.select("embedding", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("root"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    known = pin(known.join(smallest, "root").select(F.col("embedding").alias("of"), "n_links", "component_id"))
    return rows.join(known, F.col("embedding") == F.col("of"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
