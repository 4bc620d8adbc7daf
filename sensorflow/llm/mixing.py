"""Mixing sources to target weights over the course of a training run."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sensorflow.llm.text import count_words
from sensorflow.session import pin

#: Each source's documents are spread over this many slices by a hash.
SLICES = 1024
#: Slice plans up to this size are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 << 20

#: A weight over the run: (progress from 0 to 1, weight) in ascending order, linear in between.
Schedule = Sequence[tuple[float, float]]


def _areas(schedule: Schedule) -> list[float]:
    return [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:])]


def targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most_repeats`` times its own size.

    What a full source can't take is shared by weight among the others, until none is above.
    """
    total = float(sum(sizes))
    out, open_ = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n and weights[i] > 0}
    while open_:
        rest, weight = total - sum(out), sum(weights[i] for i in open_)
        full = {i for i in open_ if rest * weights[i] / weight > most_repeats * sizes[i]}
        for i in full or open_:
            out[i] = float(most_repeats * sizes[i]) if full else rest * weights[i] / weight
        if not full:
            break
        open_ -= full
    return out


def _position(demand: Column, schedule: Column) -> Column:
    """Progress at which a source's cumulative demand reaches ``demand`` (0 to 1 of its target)."""
    at = F.element_at(F.filter(schedule, lambda s: s["before"] <= demand), -1)
    slope = (at["w1"] - at["w0"]) / (at["t1"] - at["t0"])
    rest = F.greatest(demand - at["before"], F.lit(0.0))
    root = F.sqrt(F.greatest(at["w0"] * at["w0"] + 2 * slope * rest, F.lit(0.0)))
    return F.least(at["t0"] + F.when(rest > 0, 2 * rest / (at["w0"] + root)).otherwise(0.0), at["t1"])


def mix(docs: DataFrame, schedules: Callable[[list[str | None]], list[Schedule]], most_repeats: int = 3) -> DataFrame:
    """Say how often, and when in the run, each document is trained on.

    ``schedules`` gets the sources (by code point, null last) and returns a weight schedule for each.
    A source's share of the run is the area under its schedule.  Its documents stand on a line in
    hashed order; the run reads the line, again from its start where needed, up to the source's
    target.  The training position is the progress at which the source's cumulative demand comes to
    the document.  The line is cut into slices that are taken whole or not at all, so what is taken
    differs from the target by half a slice at most, or half a document where sources are small.

    Returns ``row``, a struct of all columns of ``docs``, with ``size`` (words), ``source_size``,
    ``target`` and ``positions`` (one for each time the document is taken, ascending).  Null and
    empty texts have size 0 and are taken with their slice.  Equal rows get equal positions.
    One row for each source comes to the driver: a mix names its sources.
    """
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        docs["source"].alias("source"),
        count_words(docs["text"]).alias("size"),
        F.xxhash64(docs["doc_id"], docs["text"], docs["source"]).alias("place"),
    ).withColumn("slice", F.pmod(F.shiftright("place", 20), F.lit(SLICES)))
    slices = pin(rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    plans = schedules([r["source"] for r in sources])
    goals = targets([r["size"] for r in sources], [sum(_areas(p)) for p in plans], most_repeats)
    by_source = []
    for r, plan, goal in zip(sources, plans, goals):
        areas, parts, before = _areas(plan), [], 0.0
        for (t0, w0), (t1, w1), area in zip(plan, plan[1:], areas):
            parts.append((before, float(t0), float(t1), w0 / sum(areas), w1 / sum(areas)))
            before += area / sum(areas)
        by_source.append((r["source"], r["size"], goal, parts))
    part = "struct<before: double, t0: double, t1: double, w0: double, w1: double>"
    known = docs.sparkSession.createDataFrame(by_source, f"of string, source_size long, target double, schedule array<{part}>")
    line = W.partitionBy("source").orderBy("slice")
    starts = slices.withColumn("start", F.sum("slice_size").over(line) - F.col("slice_size"))
    known = starts.join(known, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", F.col("slice").alias("at"), "slice_size", "start", "source_size", "target", "schedule"
    )
    if len(by_source) * SLICES * 200 <= BROADCAST_BYTES:
        known = F.broadcast(known)
    start = F.col("start").cast("double")
    passes = F.filter(
        F.sequence(F.lit(0), F.lit(most_repeats - 1)),
        lambda k: start + F.col("slice_size") / 2 + k * F.col("source_size") < F.col("target"),
    )
    within = F.pmod("place", F.lit(1 << 20)) / float(1 << 20)
    reached = lambda k: F.least((start + within * F.col("slice_size") + k * F.col("source_size")) / F.col("target"), F.lit(1.0))
    return rows.join(known, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at"))).select(
        "row", "size", "source_size", "target",
        F.transform(passes, lambda k: _position(reached(k), F.col("schedule"))).alias("positions"),
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row each time a document is taken, range-sorted by training position."""
    return mixed.select("row", F.explode("positions").alias("position")).orderBy("position").select("row.*")


def curriculum(weights: Sequence[float]) -> Callable[[list[str | None]], list[Schedule]]:
    """Give the sources these mean weights in turn, repeating.

    The heaviest sources fade out over the run, the lightest come in, the others stay level.
    """

    def schedules(sources: list[str | None]) -> list[Schedule]:
        tilt = {max(weights): 0.5, min(weights): -0.5} if len(set(weights)) > 1 else {}
        mean = [weights[i % len(weights)] for i in range(len(sources))]
        return [((0.0, w * (1 + tilt.get(w, 0))), (1.0, w * (1 - tilt.get(w, 0)))) for w in mean]

    return schedules
