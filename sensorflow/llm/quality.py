"""A text quality classifier: naive Bayes weighted n-grams under a linear support vector machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: n-grams are hashed into 2 to this power buckets.
BITS = 16
#: Labelled rows taken of each class to fit on; the lowest hashes of their ids are taken.
ROWS_PER_CLASS = 3000


def ngrams(text: str | None) -> np.ndarray:
    """Buckets of what a text holds, each once: its byte pairs and triples, the magnitude of its length
    in words, and the share of its words that repeat the word before."""
    raw = (text or "").encode()
    b, words = np.frombuffer(raw, np.uint8).astype(np.uint32), raw.split()
    pairs = b[:-1] << 8 | b[1:]
    triples = b[:-2] << 16 | pairs[1:]
    repeats = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))
    whole = np.array([len(words).bit_length(), 64 + int(20 * repeats + 0.95)], np.uint32)
    seen = np.zeros(1 << BITS, bool)
    for kind, grams in enumerate((whole, pairs, triples)):
        seen[(grams * np.uint32(4) + np.uint32(kind)) * np.uint32(2654435761) >> np.uint32(32 - BITS)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """Scores are probabilities of label 1: a logistic curve over the margin."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum() / np.sqrt(len(grams) + 1.0)) + self.bias

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def _svm(rows: list[np.ndarray], sign: np.ndarray, cost: np.ndarray, ratio: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Hinge loss by dual coordinate descent over rows of scaled indicators, and a bias."""
    rng, alpha, w, bias = np.random.default_rng(0), np.zeros(len(rows)), np.zeros(len(ratio)), 0.0
    values = [ratio[x] / np.sqrt(len(x) + 1.0) for x in rows]
    norms = [float(v @ v) + 1.0 for v in values]
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            x, v, y = rows[i], values[i], sign[i]
            new = min(max(alpha[i] - (y * (w[x] @ v + bias) - 1) / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                alpha[i] = new
                w[x] += step * v
                bias += step
    return w * ratio, bias


def _fit(rows: list[np.ndarray], good: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == k] or [np.empty(0, int)]), minlength=1 << BITS) + 1.0 for k in (True, False)]
    ratio = np.log(counts[0] / (good.sum() + 2)) - np.log(counts[1] / ((~good).sum() + 2))
    return _svm(rows, np.where(good, 1.0, -1.0), weight, ratio)


def fit(rows: list[np.ndarray], labels: np.ndarray, shares: dict[int, float]) -> QualityModel:
    """Fit on rows of n-gram buckets and labels 0 or 1.

    The logistic curve is fitted to margins of rows that the model in question hasn't seen, with the
    classes weighted as in ``shares``.  With one class only, every text gets that class; without
    rows every text scores 1, so that nothing is rejected for want of labels.
    """
    good = labels == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(1 << BITS), 0.0, 0.0, 30.0 if good.all() else -30.0)
    weight = np.where(good, 0.5 / good.mean(), 0.5 / (~good).mean())
    fold, margins = np.arange(len(rows)) % 4, np.zeros(len(rows))
    for k in range(4):
        train = np.flatnonzero(fold != k)
        if len(set(good[train])) == 2:
            w, b = _fit([rows[i] for i in train], good[train], weight[train])
            for i in np.flatnonzero(fold == k):
                margins[i] = w[rows[i]].sum() / np.sqrt(len(rows[i]) + 1.0) + b
    w, b = _fit(rows, good, weight)
    natural = np.where(good, shares[1] / good.mean(), shares[0] / (~good).mean())
    slope, shift = 1.0, 0.0
    for _ in range(50):  # Newton steps; the small ridge keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        g, h = natural * (p - good), natural * p * (1 - p)
        gradient = np.array([g @ margins + 1e-2 * slope, g.sum()])
        curve = np.array([[h @ margins**2 + 1e-2, h @ margins], [h @ margins, h.sum() + 1e-6]])
        slope, shift = np.array([slope, shift]) - np.clip(np.linalg.solve(curve, gradient), -1, 1)
    return QualityModel(w, b, float(slope), float(shift))


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    Up to ``rows_per_class`` labelled rows of each class are used; their n-grams come to the driver.
    Rows with other or null labels or ids are left out.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    shares = {r["quality"]: r["n"] for r in usable.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    total = max(1, sum(shares.values()))
    taken = [usable.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for k in (0, 1)]
    grams = F.pandas_udf(lambda texts: pd.Series([ngrams(x).tobytes() for x in texts]), "binary")
    rows = docs.join(F.broadcast(taken[0].union(taken[1])), "doc_id").select("doc_id", "quality", grams("text").alias("grams"))
    found = sorted(rows.collect(), key=lambda r: (r["doc_id"], r["quality"], r["grams"]))
    order = np.random.default_rng(0).permutation(len(found))
    return fit(
        [np.frombuffer(found[i]["grams"], np.int32) for i in order],
        np.array([found[i]["quality"] for i in order], int), {k: shares.get(k, 0) / total for k in (0, 1)},
    )


def quality(text: Column, model: QualityModel, spark) -> Column:
    """The probability that a text is of good quality; null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        m = shared.value
        return pd.Series(m.score(np.array([m.margin(ngrams(x)) for x in texts], float)))

    return score(text)
