"""A hashed maximum-entropy language model for scoring documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.text import lower_words
from sensorflow.session import pin

#: Every task holds the counts of words with over this part of all tokens, which are fewer than this;
#: the counts of all others are joined.
FREQUENT = 1 << 17
#: Each class has as many classes below it, down to single words.
WAYS = 16
#: Most levels of classes.  Words beyond their last classes' number share one and are told apart by their counts.
LEVELS = 5
#: Fewest and most rows of weights; between them there is one for every sixteen different words.  Tasks hold
#: the weights and two tables as large, which is 200 MB at most.
LEAST_ROWS, MOST_ROWS = 1 << 12, 1 << 20
#: Odd numbers that spread hashes, of the last word, the one before it, both, and the class.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
#: Added to the counts that scale a step, so that contexts seen a few times weigh little.
DAMPING = 5
#: Added to each count.
PRIOR = 0.1
#: The driver gets the tokens of so many last classes, and the steps of so many rows of weights, as one string of bytes.
CLASS_BLOCK, ROW_BLOCK = 1 << 12, 64
#: The end of a text is a token; as a word it is empty, which no word is.
END = b""


@dataclass
class Model:
    """A tree of classes, and the weights that contexts give to the branches below a class.

    ``log_shares`` holds an array for each level: the logs of the shares that the branches of each class
    have in its tokens.  Without weights the probability of a word is thus its share of all tokens.
    ``log_masses`` holds the log count of the tokens in each last class.
    """

    log_shares: list[np.ndarray]
    log_masses: np.ndarray
    weights: np.ndarray

    def branches(self, words: np.ndarray, last: np.ndarray, skipped: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """For each level: the rows of active weights, the branch of each word, and the probabilities of all branches."""
        leaf, ones = (words % np.uint64(len(self.log_masses))).astype(np.int64), np.ones(WAYS, np.float32)
        contexts = [last * SPREAD[0], skipped * SPREAD[1], last * SPREAD[1] + skipped * SPREAD[2]]
        shift = np.uint64(64 - (len(self.weights) - 1).bit_length())
        for level, log_share in enumerate(self.log_shares):
            below = WAYS ** (len(self.log_shares) - level - 1)
            node, own = leaf // below // WAYS, leaf // below % WAYS
            place = (node + WAYS**level).astype(np.uint64) * SPREAD[3]
            rows = [((c ^ place) * SPREAD[0] >> shift).astype(np.int64) for c in contexts]
            x = log_share.take(node, axis=0)
            for row in rows:
                x += self.weights.take(row, axis=0)
            np.exp(x, out=x)  # weights are bounded, so this can't overflow
            x /= (x @ ones)[:, None]
            yield rows, own, x

    def log10(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probabilities of the words' last classes, each less the log count of all words in it."""
        out = np.empty(len(words))
        for at, part in _events(words, ends):
            found = np.zeros(len(part[0]))
            for _, own, p in self.branches(*part):
                found += np.log10(np.maximum(p.ravel().take(np.arange(len(own)) * WAYS + own), 1e-30))
            leaf = (part[0] % np.uint64(len(self.log_masses))).astype(np.int64)
            out[at : at + len(found)] = found - self.log_masses[leaf] / np.log(10)
        return out


def _events(words: np.ndarray, ends: np.ndarray, size: int = 1 << 14) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Hashes of the tokens, of the ones before them, and of those before these, in parts; before a text stand ends."""
    last, skipped = np.roll(words, 1), np.roll(words, 2)
    starts = np.append(0, ends[:-1])
    last[starts] = skipped[starts] = crc32(END)
    skipped[starts[ends - starts > 1] + 1] = crc32(END)
    for at in range(0, len(words), size):
        yield at, tuple(x[at : at + size] for x in (words, last, skipped))


def _hashes(words: list[list[bytes]]) -> np.ndarray:
    return np.fromiter((crc32(w) for x in words for w in x), np.uint64, sum(map(len, words)))


def _tokens(texts: list[str | None], rank: dict[bytes, int]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    words = [[*lower_words(x), END] for x in texts]
    ends = np.cumsum([len(x) for x in words])
    return words, np.fromiter((rank.get(w, FREQUENT) for x in words for w in x), np.int64, int(ends[-1])), ends


def _parts(texts: pd.Series, size: int = 2000) -> Iterator[list[str | None]]:
    for at in range(0, len(texts), size):
        yield texts.iloc[at : at + size].tolist()


def count_tokens(texts: DataFrame) -> DataFrame:
    """``word`` (UTF-8) and ``count`` over all rows of ``text``; tasks count before anything is shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter({END: len(batch)})
            for text in batch["text"]:
                found.update(lower_words(text))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count"))


def _class_masses(counts: DataFrame, classes: int) -> np.ndarray:
    """The smoothed counts of the words in each last class, which comes to the driver as bytes and not as rows."""
    size = min(classes, CLASS_BLOCK)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = defaultdict(lambda: np.zeros(size))
        for batch in batches:
            for block, some in batch.groupby("block"):
                found[block][some["leaf"].to_numpy() % size] = some["mass"].to_numpy()
        yield pd.DataFrame({"block": list(found), "masses": [x.tobytes() for x in found.values()]})

    leaves = counts.groupBy((F.crc32("word") % classes).cast("int").alias("leaf")).agg(F.sum(F.col("count") + PRIOR).alias("mass"))
    blocks = leaves.withColumn("block", F.floor(F.col("leaf") / size).cast("int")).repartition("block")
    mass = np.full(classes, PRIOR)
    for block, masses in blocks.mapInPandas(pack, "block int, masses binary").collect():
        mass[block * size : (block + 1) * size] += np.frombuffer(masses)
    return mass


def untrained(counts: DataFrame) -> Model:
    """A tree over the counted words, which fall into the last classes by their hash, without weights.

    Classes and rows of weights grow with the number of different words.  Each last class has room for an unseen word.
    """
    distinct = counts.count()
    levels = next((x for x in range(1, LEVELS) if WAYS**x >= distinct), LEVELS)
    mass = _class_masses(counts, WAYS**levels)
    branches = [mass.reshape(WAYS**x, WAYS, -1).sum(axis=2) for x in range(levels)]
    log_shares = [np.log(x / x.sum(axis=1, keepdims=True)).astype(np.float32) for x in branches]
    rows = min(max(1 << (distinct // WAYS).bit_length(), LEAST_ROWS), MOST_ROWS)
    return Model(log_shares, np.log(mass), np.zeros((rows, WAYS), np.float32))


def fit(texts: DataFrame, model: Model, steps: int = 4, rate: float = 0.5) -> Model:
    """Ascend the likelihood of ``text``, each step on its share of the partitions, so that all are read once.

    With fewer partitions than steps they are read again.  Tasks add up how often each branch was taken, and
    how often when the model itself draws one for each token, which is what it expects on average; Spark adds
    these up by blocks of weights.  A step goes along the gradient (observed less expected), scaled by the
    larger of the two.  Only the steps themselves come to the driver.
    """
    shares, width = min(steps, max(texts.rdd.getNumPartitions(), 1)), ROW_BLOCK * 2 * WAYS

    def gradient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, sums, draw = shared.value, None, np.random.default_rng(0)
        upto, ones = np.triu(np.ones((WAYS, WAYS), np.float32)), np.ones(WAYS, np.float32)
        for batch in batches:
            for part in _parts(batch["text"]):
                hashes = [_hashes([[*lower_words(x), END]]) for x in part]  # the words themselves are not kept
                ends = np.cumsum([len(x) for x in hashes])
                sums = np.zeros((len(now.weights), 2 * WAYS), np.float32) if sums is None else sums
                for _, event in _events(np.concatenate(hashes), ends):
                    for rows, own, p in now.branches(*event):
                        passed = (p @ upto < draw.random(len(p), np.float32)[:, None]).astype(np.float32) @ ones
                        drawn = np.minimum(passed.astype(np.int64), WAYS - 1)
                        for row in rows:
                            np.add.at(sums.reshape(-1), row * (2 * WAYS) + own, np.float32(1))
                            np.add.at(sums.reshape(-1), row * (2 * WAYS) + WAYS + drawn, np.float32(1))
        if sums is not None:
            sums = sums.reshape(-1, width)
            used = np.flatnonzero(sums.any(axis=1))
            for at in range(0, len(used), 1000):
                some = used[at : at + 1000]
                yield pd.DataFrame({"block": some, "sums": [x.tobytes() for x in sums[some]]})

    def step_along(sums: np.ndarray) -> bytes:
        observed, expected = sums.reshape(ROW_BLOCK, 2, WAYS).swapaxes(0, 1)
        return (rate * (observed - expected) / (np.maximum(observed, expected) + DAMPING)).tobytes()

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = defaultdict(lambda: np.zeros(width, np.float32))
        for batch in batches:
            for at, sums in zip(batch["block"], batch["sums"]):
                total[at] += np.frombuffer(sums, np.float32)
        yield pd.DataFrame({"block": list(total), "step": [step_along(x) for x in total.values()]})

    for step in range(steps):
        shared = texts.sparkSession.sparkContext.broadcast(model)
        some = texts.select("text").where(F.spark_partition_id() % shares == step % shares)
        parts = some.mapInPandas(gradient, "block int, sums binary").repartition("block")
        weights = model.weights.copy()
        for at, change in parts.mapInPandas(add, "block int, step binary").collect():
            weights[at * ROW_BLOCK : (at + 1) * ROW_BLOCK] += np.frombuffer(change, np.float32).reshape(ROW_BLOCK, WAYS)
        shared.destroy()
        model = Model(model.log_shares, model.log_masses, weights)
    return model


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all ``docs`` (``doc_id``, ``text``) by a model that learns from those not held out.

    Tokens are lower-cased words and one end for each text.  Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that the training texts have), ``train_tokens``, ``base_score``
    (log10 probability by smoothed counts of single tokens) and ``score`` (by the model).

    The model is a softmax over classes of words, then one over the classes within the chosen one, and so
    on.  Its features are the word before, the one before that, and both, hashed, however rare they are.
    The few words in one last class share its probability by their smoothed counts, and so does an unseen
    word, so a text of any words has a probability.
    Counts of the most frequent words are known to every task; those of others, none of which can
    be a large share of all tokens, are joined.  Null texts count as empty, and every row is kept.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train, context = docs.where("not held_out"), docs.sparkSession.sparkContext
    counts = pin(count_tokens(train))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.where((F.length("word") > 0) & (F.col("count") > total / FREQUENT)).toPandas()
    top = top.sort_values(["count", "word"], ascending=[False, True])
    ends = sum(r["count"] for r in counts.where(F.length("word") == 0).collect())
    rank = context.broadcast({END: 0, **{bytes(w): i for i, w in enumerate(top["word"], 1)}})
    known = np.append(ends, top["count"]).astype(float)
    weight = np.append(np.log10(known + PRIOR), np.zeros(FREQUENT + 1 - len(known)))
    mass = total + PRIOR * (distinct + 1)
    model = context.broadcast((fit(train, untrained(counts)), weight))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        maxent, weights = model.value
        seen = int(ends > 0)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                words, ranks, stops = _tokens(rows["text"].tolist(), rank.value)
                starts = np.append(0, stops[:-1])
                add = lambda x: np.add.reduceat(x, starts)
                own = weights[ranks]
                whole = pd.DataFrame({
                    "row": rows["row"].to_numpy(), "doc_id": rows["doc_id"].array, "held_out": rows["held_out"].to_numpy(), "word": None, "times": 0,
                    "n": stops - starts, "n_known": add((ranks < FREQUENT).astype(int)) - (1 - seen),
                    "base": add(own), "score": add(own + maxent.log10(_hashes(words), stops)),
                })
                rare = np.flatnonzero(ranks == FREQUENT)
                text = np.searchsorted(stops, rare, side="right")
                times = Counter((t, words[t][i]) for t, i in zip(text.tolist(), (rare - starts[text]).tolist()))
                at_row = np.fromiter((t for t, _ in times), np.int64, len(times))
                rest = pd.DataFrame({"row": rows["row"].to_numpy()[at_row], "word": [w for _, w in times], "times": list(times.values())})
                yield whole
                yield rest.assign(doc_id=None, held_out=None, n=0, n_known=0, base=0.0, score=0.0)[list(whole.columns)]

    schema = "row long, doc_id long, held_out boolean, word binary, times long, n long, n_known long, base double, score double"
    scored = docs.withColumn("row", F.monotonically_increasing_id()).mapInPandas(score, schema)
    # Rows for whole texts have a key that is no word, each its own, so they spread over the tasks.
    keyed = scored.withColumn("key", F.coalesce("word", F.concat(F.lit(" "), F.col("row").cast("string")).cast("binary")))
    joined = keyed.join(counts.select(F.col("word").alias("key"), "count"), "key", "left")
    rare = F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + PRIOR)
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + rare).alias("base"), F.sum(F.col("score") + rare).alias("score"),
    ).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(mass))).alias("base_score"), "score",
    )
