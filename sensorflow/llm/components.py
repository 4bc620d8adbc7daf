"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import pin


class Forest:
    """Union-find over small integers, for the links found within one task."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        if i != j:
            self.parent[max(i, j)] = min(i, j)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node``, ``component`` (its smallest node).

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and loops don't matter.
    Each round hangs a node's larger neighbours under its smallest one, then a node's smaller
    neighbours under the smallest of them, until every component is a star.  A node with very many
    links is aggregated before its links are joined to the result, so its links may spread over
    tasks.  Each round is checkpointed: a lost executor costs one round at most.
    """
    stars = pin(
        edges.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct()
    )
    state = _state(stars)
    while state[0]:
        links = stars.select(F.explode(F.array(F.struct(F.col("child").alias("u"), F.col("parent").alias("v")), F.struct(F.col("parent").alias("u"), F.col("child").alias("v")))).alias("l")).select("l.*")
        least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = links.where("v > u").join(least, "u").select(F.col("v").alias("child"), F.col("m").alias("parent")).distinct()
        first = large.groupBy("child").agg(F.min("parent").alias("m"))
        small = large.join(first, "child").where("parent <> m").select(F.col("parent").alias("child"), F.col("m").alias("parent"))
        stars = pin(small.union(first).distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
        stars.select("parent", "parent").distinct()
    )
