"""Words that are one edit apart, and the usual form of each misspelt one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.text import lower_ascii_text
from sensorflow.session import pin

#: The letters of words: a to z and the accented ones of Latin-1. Each fits in a byte.
LETTERS = np.r_[np.arange(0x61, 0x7B), np.arange(0xC0, 0x100)].astype(np.uint8)
RUNS = re.compile("[a-zÀ-ÿ]+")

#: Bits of filter for each word, and the largest filter that is broadcast at once.
BITS_A_WORD, FILTER_BYTES = 16, 16 << 20
#: Distinct words that a task counts before it passes the counts on, and edits that it probes at once.
COUNTED, PROBED = 1 << 18, 1 << 20

_STEP = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``n``: how often each run of letters occurs in the column ``text``, in lower case."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        told = lambda: pd.DataFrame({"word": list(seen), "n": list(seen.values())})
        for batch in batches:
            for text in batch["text"]:
                seen.update(RUNS.findall(lower_ascii_text(text)))
                if len(seen) > COUNTED:
                    yield told()
                    seen.clear()
        if seen:
            yield told()

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _STEP, np.uint64))


def _blocks(hashes: np.ndarray, blocks: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in a filter of so many blocks, and its four bits there."""
    mixed = hashes ^ (hashes >> np.uint64(31))
    mixed = mixed * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros_like(mixed)
    for i in range(4):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return ((mixed >> np.uint64(24)) % np.uint64(blocks)).astype(np.int64), bits


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    """The words of each length, as a matrix of letters."""
    held = words.str.encode("latin-1")
    for length, group in held.groupby(held.str.len()):
        yield int(length), np.frombuffer(b"".join(group), np.uint8).reshape(-1, int(length))


class Filters:
    """Blocked Bloom filters, one for each length of words, that lie behind each other in one array.

    A block is one 64-bit integer, so that a probe reads one place only.
    """

    def __init__(self, words: dict[int, int]):
        self.size = {length: max(1, n * BITS_A_WORD // 64) for length, n in words.items()}
        self.start = dict(zip(self.size, np.cumsum([0, *self.size.values()]).tolist()))
        self.bits = np.zeros(sum(self.size.values()), np.uint64)

    def places(self, words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for length, letters in _by_length(words):
            if length in self.size:
                block, bits = _blocks(_VALUES[letters] @ _powers(length), self.size[length])
                yield block + self.start[length], bits

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        block, bits = _blocks(hashes, self.size[length])
        return self.bits[block + self.start[length]] & bits == bits


def edits(letters: np.ndarray, known: Filters) -> Iterator[tuple[np.ndarray, bytes]]:
    """Edits of words of one length that the filters may hold: numbers of words, and what they become.

    A letter is deleted or replaced by a later one.  Of two words that are one edit apart one
    always becomes the other that way, and one only.
    """
    n, length = letters.shape
    powers = _powers(length + 1)
    values = _VALUES[letters]
    shares = values * powers[:length]
    whole = shares.sum(axis=1, dtype=np.uint64)
    if length - 1 in known.size:
        # What follows the deleted letter moves down by one place; of equal neighbours the first goes.
        before = np.cumsum(shares, axis=1, dtype=np.uint64) - shares
        lower = values[:, 1:] * powers[: length - 1]
        after = np.zeros_like(shares)
        after[:, :-1] = np.cumsum(lower[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        first = np.ones(letters.shape, bool)
        first[:, 1:] = letters[:, 1:] != letters[:, :-1]
        for word, at in np.argwhere(first & known.may_hold(before + after, length - 1)):
            yield word, np.delete(letters[word], at).tobytes()
    if length in known.size:
        step = max(1, PROBED // (n * len(LETTERS)))
        for start in range(0, length, step):
            part = slice(start, start + step)
            left = (whole[:, None] - shares[:, part])[:, :, None]
            hashes = left + _VALUES[LETTERS] * powers[:length][part][None, :, None]
            found = known.may_hold(hashes, length) & (LETTERS > letters[:, part][:, :, None])
            for word, at, letter in np.argwhere(found):
                changed = letters[word].copy()
                changed[start + at] = LETTERS[letter]
                yield word, changed.tobytes()


def _filled(words: DataFrame, sizes: dict[int, int]) -> Filters:
    """Filters for the words, put together in Spark: the driver gets each block once."""
    known = Filters(sizes)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, bits in known.places(batch["word"]):
                yield pd.DataFrame({"block": block, "bits": bits.view(np.int64)})

    blocks = words.select("word").mapInPandas(place, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    found = blocks.toArrow()
    known.bits[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return known


def _shards(sizes: dict[int, int]) -> Iterator[tuple[dict[int, int], int]]:
    """Groups of lengths whose filters fit into one broadcast, with the number of parts of each."""
    most, group = FILTER_BYTES * 8 // BITS_A_WORD, {}
    for length, n in sorted(sizes.items()):
        if n > most:
            yield {length: n}, -(-n // most)
        elif sum(group.values()) + n > most:
            yield group, 1
            group = {length: n}
        else:
            group[length] = n
    if group:
        yield group, 1


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other``: all pairs of the distinct ``word`` that are one edit apart, each once.

    Edits of each word are probed against filters of the vocabulary; only those that pass are
    shuffled and joined to it, which removes the false ones.  Filters are broadcast, at most
    ``FILTER_BYTES`` of them at once; a larger vocabulary takes several passes.
    """
    spark = words.sparkSession
    # Words have few different lengths, next to their number.
    sizes = {r["length"]: r["n"] for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).toLocalIterator()}
    passed = None
    for lengths, parts in _shards(sizes):
        among = words.where(F.length("word").isin(list(lengths)))
        reach = words.where(F.length("word").isin([x + i for x in lengths for i in (0, 1)]))
        for part in range(parts):
            held = among.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part) if parts > 1 else among
            share = {length: -(-n // parts) for length, n in lengths.items()}
            known = spark.sparkContext.broadcast(_filled(held, share))

            def probe(batches: Iterator[pd.DataFrame], known=known) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    for length, letters in _by_length(batch["word"]):
                        for start in range(0, len(letters), 4096):
                            some = letters[start : start + 4096]
                            found = [(some[i].tobytes().decode("latin-1"), x.decode("latin-1")) for i, x in edits(some, known.value)]
                            yield pd.DataFrame(found, columns=["word", "other"], dtype=object)

            pairs = reach.select("word").mapInPandas(probe, "word string, other string")
            pairs = pairs.join(held.select(F.col("word").alias("other")), "other", "left_semi").select("word", "other")
            passed = pairs if passed is None else passed.union(pairs)
    return words.select("word", F.col("word").alias("other")).limit(0) if passed is None else passed


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where the chain of forms from each word ends.  Its steps are doubled each round."""
    roots = pin(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = pin(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def variant_groups(docs: DataFrame, shortest: int = 6, rarest: int = 5, ratio: int = 5) -> DataFrame:
    """Group spelling variants: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of Latin letters in ``text``, in lower case (accented capitals stay), of at least
    ``shortest`` letters and ``rarest`` occurrences ``n``.  Two are near if one inserted, deleted or
    replaced letter turns one into the other.  ``form`` is a word's most frequent near word (of equals
    the first in code-point order) if that is ``ratio`` times as frequent, else null; ``root`` is where
    the forms lead in the end, the word itself if it has none.  Null and empty texts hold no words, repeated
    rows count each time, and no text gives no rows.  ``ratio`` must exceed 1, so that no chain of forms is a ring.
    """
    if ratio <= 1:
        raise ValueError(f"a form must be more frequent than its variant, got a ratio of {ratio!r}")
    words = pin(word_counts(docs).where((F.length("word") >= shortest) & (F.col("n") >= rarest)))
    pairs = pin(near_words(words))
    both = pairs.union(pairs.select("other", "word"))
    counted = both.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = counted.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    told = pin(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    ))
    roots = _roots(told.where("form is not null"))
    return told.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
