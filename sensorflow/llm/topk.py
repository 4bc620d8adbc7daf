"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sensorflow.session import pin

#: Vectors to a tree, queries to a task, and vectors to a leaf.
SHARD, QUERIES, LEAF = 50_000, 4_000, 512


def scaled(embedding: Column, scale: float = 256.0) -> Column:
    """Each component times ``scale``, rounded down; null if any is null, NaN or infinite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


@dataclass
class Node:
    """A box around some vectors; a leaf holds their positions."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray | None = None
    below: list[Node] = field(default_factory=list)


def build(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A KD-tree: halves at the median of the widest component, each with a tight box."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    node = Node(own.min(axis=0), own.max(axis=0))
    if len(rows) <= LEAF or (node.low == node.high).all():
        node.rows = rows
    else:
        widest = int((node.high - node.low).argmax())
        halves = np.argpartition(own[:, widest], len(rows) // 2)
        node.below = [build(vectors, rows[halves[: len(rows) // 2]]), build(vectors, rows[halves[len(rows) // 2 :]])]
    return node


def search(tree: Node, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, floor: int | None) -> list[tuple[int, int]]:
    """The k best (score, id), ties to the smaller id, without ``own`` and what scores below ``floor``.

    Boxes are opened best first, by the highest inner product that any point in them could have.
    The search ends when no box can reach the k-th score found so far, here or in an earlier tree.
    """
    up, down = np.maximum(query, 0), np.minimum(query, 0)
    bound = lambda node: int(up @ node.high + down @ node.low)
    queue, order, found = [(-bound(tree), 0, tree)], 1, []
    while queue:
        best, _, node = heapq.heappop(queue)
        if floor is not None and -best < floor:
            break
        for x in node.below:
            heapq.heappush(queue, (-bound(x), order, x))
            order += 1
        if node.rows is not None:
            scores = vectors[node.rows] @ query
            near = np.flatnonzero((scores >= floor) if floor is not None else np.ones(len(scores), bool))
            near = near[ids[node.rows[near]] != own]
            near = near[np.lexsort((ids[node.rows[near]], -scores[near]))[:k]]
            found = sorted(found + [(-int(scores[i]), int(ids[node.rows[i]])) for i in near])[:k]
            if len(found) == k:
                floor = max(-found[-1][0], floor) if floor is not None else -found[-1][0]
    return [(-s, i) for s, i in found]


def _search_shard(k: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            ids = rows["id"].to_numpy(np.int64)
            widths = rows["vector"].map(len).to_numpy()
            for width, asked in queries.groupby(queries["query"].map(len)):
                here = np.flatnonzero(widths == width)
                if not len(here) or not width:
                    continue
                vectors = np.stack(rows["vector"].iloc[here].to_list()).astype(np.int64)
                tree = build(vectors)
                for own, query, floor in zip(asked["query_id"], asked["query"], asked["floor"]):
                    known = None if pd.isna(floor) else int(floor)
                    out += [(own, i, s) for s, i in search(tree, vectors, ids[here], np.asarray(query, np.int64), own, k, known)]
        return pd.DataFrame(out, columns=["query_id", "id", "score"]).astype("int64")

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner products: ``rank``, ``id``, ``score``.

    ``vectors`` has ``id`` and ``vector`` (an array of long), ``queries`` the same; a query's own id
    is no result for it.  Vectors are dealt to shards of bounded size, each with its own tree.  The
    first shard is searched alone; the k-th score of each query there prunes the search of all
    others.  Null vectors take no part, and vectors of different lengths don't meet.  Repeated
    queries are asked once; equal rows are results each.  Inner products must fit 64 bits.
    """
    vectors = pin(vectors.where("vector is not null and id is not null").select("id", "vector"))
    shards = max(1, -(-vectors.count() // SHARD))
    asked = pin(queries.where("vector is not null and id is not null").select(F.col("id").alias("query_id"), F.col("vector").alias("query")).dropDuplicates(["query_id"]))
    blocks = max(1, -(-asked.count() // QUERIES))
    dealt = vectors.select("*", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(shards)).alias("shard"))
    dealt = pin(dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))) if blocks > 1 else pin(dealt.withColumn("block", F.lit(0)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))

    def searched(rows: DataFrame, queries: DataFrame) -> DataFrame:
        return rows.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInPandas(_search_shard(k), "query_id long, id long, score long")

    first = pin(searched(dealt.where("shard = 0"), asked.select("*", F.lit(0).cast("long").alias("shard"), F.lit(None).cast("long").alias("floor"))))
    found = first
    if shards > 1:
        floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        others = asked.join(floors, "query_id", "left").select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
        found = first.union(searched(dealt.where("shard > 0"), others))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
