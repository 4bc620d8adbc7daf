"""Packing tokenized documents into as few sequences of a fixed length as possible."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorflow.session import pin

#: Pieces over this share of a sequence are grouped and packed by configurations.
LARGE = 1 / 8
#: So many groups of large pieces, each with about as many pieces.
GROUPS = 64
#: A worker forgets its words when it knows this many.
KNOWN_WORDS = 400_000


class WordTokenizer:
    """Token ids of texts, tokenizing each different word once.

    It is for tokenizers that lower the case, drop white space, split letters from other characters
    and mark the ends of words: there the ids of a text are those of its words in turn, and the marks
    tell apart the ids of words that are tokenized together.
    """

    #: ASCII punctuation, but for the apostrophe, after a letter or digit: always a new word.
    SPLIT = re.compile(r"(?<=[^\W_])([!-&(-/:-@\[-`{-~])")

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, new: list[str]) -> None:
        plain, other = [x for x in new if x.isalpha()], [x for x in new if not x.isalpha()]
        for at in range(0, len(plain), 2000):
            part = plain[at : at + 2000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            if len(ends) == len(part):
                self.known.update(zip(part, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
            else:
                other += part
        for at in range(0, len(other), 20_000):
            part = other[at : at + 20_000]
            for word, x in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(x.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        # The tokenizer lowers a capital sigma alike everywhere, and composes a dotted I with what follows first.
        lower = (x if "\u03a3" in x or "\u0130" in x else x.lower() for x in texts)
        split = [self.SPLIT.sub(r" \1", x).replace("\n", " ").split(" ") for x in lower]
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        self._learn(list(set().union(*split) - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _tokenizer(tokenizer: str) -> WordTokenizer:
    return WordTokenizer(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, keep_ids: bool = False, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Cut each document's tokens, closed by ``end_id``, into pieces of ``capacity``.

    Returns the columns to ``keep``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and ``ids`` (those bytes, or null unless they are to be
    kept).  Null texts count as empty: they have the end token alone.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    @F.pandas_udf("array<struct<length: int, ids_crc32: long, ids: binary>>")
    def cut(texts: pd.Series) -> pd.Series:
        encoder, out = _tokenizer(tokenizer.value), []
        texts = texts.fillna("").tolist()
        for at in range(0, len(texts), 500):
            for ids in encoder.encode(texts[at : at + 500]):
                ids += np.array([end_id], "<u4").tobytes()
                pieces = (ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity))
                out.append([{"length": len(x) // 4, "ids_crc32": zlib.crc32(x), "ids": x if keep_ids else None} for x in pieces])
        return pd.Series(out)

    return docs.select(*keep, F.posexplode(cut("text")).alias("piece", "p")).select(
        *keep, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        F.col("p.length").cast("long").alias("length"), "p.ids_crc32", "p.ids",
    )


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Combinations of few sizes, with how often to use each, that need few sequences in all.

    The linear programme over all combinations is solved by column generation: at the current prices
    of the sizes, the most valuable combination enters the basis until none is worth over one
    sequence.  The counts are rounded down, so up to one sequence of each combination stays open.
    """
    m, room = len(sizes), np.arange(capacity + 1)
    basis = np.diag(capacity // sizes).astype(float)
    used = demand / np.diag(basis)
    from_room = room[None, :] - sizes[:, None]
    fits, from_room = from_room >= 0, np.maximum(from_room, 0)
    for _ in range(40 * m):
        prices = np.linalg.solve(basis.T, np.ones(m))
        best, steps = np.zeros(capacity + 1), []
        for _ in range(capacity // int(sizes.min())):
            value = np.where(fits, best[from_room] + prices[:, None], -1.0)
            pick = value.argmax(axis=0)
            top = value[pick, room]
            steps.append(np.where(top > best, pick, -1))
            best = np.maximum(best, top)
        if best[capacity] <= 1 + 1e-9:
            break
        column, left = np.zeros(m), capacity
        for step in reversed(steps):
            if step[left] >= 0:
                column[step[left]] += 1
                left -= sizes[step[left]]
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * change, 0)
        used[out], basis[:, out] = ratio[out], column
    return [(basis[:, i].astype(int), int(used[i] + 1e-6)) for i in range(m) if used[i] + 1e-6 >= 1]


class Layout:
    """Where the pieces go, by length and rank among the pieces of that length.

    It is made from the number of pieces of each length alone, so its size depends on the capacity
    and not on the number of documents.  A run ``(length, rank, count, sequence, offset)`` puts the
    ``count`` pieces from ``rank`` on into as many consecutive sequences from ``sequence`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.runs, self.sequences = capacity, [], 0
        self.left = dict(counts)
        self.rank: dict[int, int] = defaultdict(int)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: runs of sequences with it
        self.rooms: list[int] = []
        self._large()
        for length in sorted(self.left, reverse=True):
            self._best_fit(length)

    def _put(self, length: int, count: int, sequence: int, free: int) -> None:
        self.runs.append((length, self.rank[length], count, sequence, self.capacity - free))
        self.rank[length] += count
        self.left[length] -= count

    def _keep(self, free: int, first: int, count: int) -> None:
        if free and count:
            if not self.open[free]:
                insort(self.rooms, free)
            self.open[free].append((first, count))

    def _large(self) -> None:
        """Round large lengths up within groups of equal cardinality and pack the rounded sizes."""
        lengths = sorted((x for x, n in self.left.items() if n and x > LARGE * self.capacity), reverse=True)
        total, seen, groups = sum(self.left[x] for x in lengths), 0, defaultdict(list)
        for x in lengths:  # a length with many pieces stands in one group, whole
            groups[seen * GROUPS // total].append(x)
            seen += self.left[x]
        members = list(groups.values())
        if not members:
            return
        sizes = np.array([g[0] for g in members])
        demand = np.array([float(sum(self.left[x] for x in g)) for g in members])
        for column, count in configurations(sizes, demand, self.capacity):
            slots = [members[g] for g in np.flatnonzero(column) for _ in range(column[g])]
            while count:  # as many sequences at once as take actual pieces of the same lengths
                actual = [next((x for x in slot if self.left[x]), None) for slot in slots]
                if None in actual:
                    break
                same = min(self.left[x] // actual.count(x) for x in actual)
                many = min(count, same)
                if not many:  # a length has fewer pieces than these slots ask for; best fit takes the rest
                    break
                free = self.capacity
                for x in actual:
                    self._put(x, many, self.sequences, free)
                    free -= x
                self._keep(free, self.sequences, many)
                self.sequences += many
                count -= many

    def _best_fit(self, length: int) -> None:
        """Put each remaining piece of this length where the least room is left, or open sequences."""
        while self.left[length]:
            at = bisect_left(self.rooms, length)
            if at < len(self.rooms):
                free = self.rooms[at]
                first, count = self.open[free].pop()
                if not self.open[free]:
                    self.rooms.pop(at)
            else:
                free, first = self.capacity, self.sequences
                count = -(-self.left[length] // (free // length))
                self.sequences += count
            each = min(free // length, self.left[length])
            many = min(count, self.left[length] // each)
            self._keep(free, first + many, count - many)
            for _ in range(each):
                self._put(length, many, first, free)
                free -= length
            if free == self.capacity:
                raise AssertionError("a sequence was opened for nothing")
            self._keep(free, first, many)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Linear grouping: large pieces are grouped by length into groups of about equal cardinality and
    rounded up; the best combinations of these few sizes are found by linear programming; actual
    pieces take the places of the rounded ones, and small pieces fill the room left, best fit first.
    The driver only sees how many pieces have each length.  Pieces are ranked by a range sort, so no
    length is gathered in one task.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    # Stored first, since a range sort reads its input twice.
    ordered = pin(pin(pieces).repartitionByRange("length", "doc_id", "piece").sortWithinPartitions("length", "doc_id", "piece"))
    ordered = ordered.withColumn("_at", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
    # Each part of the sorted table holds few lengths, so this has little more rows than there are lengths and parts.
    held = sorted(map(tuple, ordered.groupBy("_part", "length").agg(F.count("*"), F.min("_at")).collect()))
    counts: dict[int, int] = defaultdict(int)
    ranks = []
    for part, length, n, at in held:
        ranks.append((part, length, counts[length] - at))
        counts[length] += n
    layout = Layout(counts, capacity)
    ranks = spark.createDataFrame(ranks, "_part long, length long, _shift long")
    runs = spark.createDataFrame(layout.runs, "length long, _rank long, _count long, _sequence long, offset long")
    ranked = ordered.join(F.broadcast(ranks), ["_part", "length"]).withColumn("_at", F.col("_at") + F.col("_shift"))
    here = (ranked["length"] == runs["length"]) & (F.col("_at") >= F.col("_rank")) & (F.col("_at") < F.col("_rank") + F.col("_count"))
    return ranked.join(F.broadcast(runs), here).select(
        *(ranked[c] for c in pieces.columns), (F.col("_sequence") + F.col("_at") - F.col("_rank")).alias("sequence_id"), "offset"
    )


def _numbered(rows: DataFrame, *keys: str) -> DataFrame:
    """Add ``number``, from 0, in the order of ``keys``.  One number for each task comes to the driver."""
    at = F.monotonically_increasing_id()
    ordered = pin(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)).withColumn("part", F.shiftright(at, 33)).withColumn("number", at.bitwiseAND(F.lit((1 << 33) - 1)))
    before, starts = 0, []
    for part, n in sorted(map(tuple, ordered.groupBy("part").agg(F.count("*")).collect())):
        starts.append((part, before))
        before += n
    starts = rows.sparkSession.createDataFrame(starts, "part long, before long")
    return ordered.join(F.broadcast(starts), "part").withColumn("number", F.col("number") + F.col("before")).drop("part", "before")


def pack_in_order(docs: DataFrame, order: str, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` and pack them so that sequences follow the column ``order``, which tells all rows apart.

    Pieces of equal length may swap places.  So sequences are shuffled, which spreads the places for each
    length evenly over them, and of each length the pieces take these places in their order.
    The result is that of ``pack_documents`` with the ``ids`` of each piece, as little-endian unsigned 32-bit
    integers; sequences are numbered from 0.
    """
    pieces = pin(token_pieces(docs, tokenizer_file, capacity, end_id, True, ("doc_id", order)))
    placed = pin(pack(pieces.drop("ids"), capacity))  # tokens stay behind while pieces are sorted
    turns = placed.select(F.col("sequence_id").alias("was"), F.xxhash64("sequence_id").alias("turn")).distinct()
    turns = _numbered(turns, "turn", "was").select("was", F.col("number").alias("sequence_id"))
    slots = placed.select(F.col("sequence_id").alias("was"), "offset", "length").join(turns, "was").drop("was")
    slots = _numbered(slots, "length", "sequence_id", "offset").drop("length")
    dealt = _numbered(placed.drop("sequence_id", "offset"), "length", order, "piece").join(slots, "number")
    return dealt.join(pieces.select(order, "piece", "ids"), [order, "piece"]).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack all pieces; see ``token_pieces`` and ``pack``."""
    return pack(token_pieces(docs, tokenizer_file, capacity, end_id, keep_ids), capacity)
