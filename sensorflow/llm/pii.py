"""Finding personal data: fixed patterns, and a conditional random field over word shapes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("", "email", "ip", "card", "phone", "secret")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never ends within a run of digits, so none needs to start within one.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made-up training sentences: what stands in double brackets is personal data of the kind before the bar.
EXAMPLES = """
write to [[email|anna.berg@example.org]] for details .
Contact: [[email|j_doe+news@mail.example.com]], or call the office
send it to [[email|bo.li]] [[email|at]] [[email|example.com]] today
reach me under [[email|kim(at)example.org]] any time
Mail [[email|li@localhost]] about the logs of the night
my number is [[phone|+1]] [[phone|(202)]] [[phone|555-0143]] at home
call [[phone|(202)]] [[phone|555-0187]] before noon
Tel. [[phone|202-555-0119]], evenings only
phone [[phone|+44]] [[phone|1632]] [[phone|960]] [[phone|983]] is the desk
or ring [[phone|+49]] [[phone|30]] [[phone|901820]] for help
the host [[ip|192.0.2.17]] answered in time
from [[ip|198.51.100.4]], twice in a row
server at [[ip|203.0.113.9:8080]] went down
paid with [[card|4000]] [[card|0012]] [[card|3456]] [[card|7899]] last week
card [[card|4000001234567899]] was charged again
card number [[card|4000-0012-3456-7899]] on file
password = [[secret|"k8Zq3vT9xLw2"]] in the file
token = [[secret|"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"]]
api_key: [[secret|made_up_7hQ2xW9bLr4TnZ5vKc81]] must go
secret = [[secret|"b1946ac92492d2347c6235b4d2611184"]] in the settings
the quick brown fox jumps over the lazy dog .
In 1998 they sold 1,200 units for 35.50 each, about 12 percent more.
Version 2.0 of the text, see pages 10-12 and table 3.
Licensed under the Apache License, Version 2.0.
Released under CC BY-SA 4.0 , all rights reserved.
WHAT!! A!! DAY!! IT!! WAS!! FOR!! ALL!! OF!! US!!
some*** odd### signs$$$ stand%%% after&&& words***
home | news | about | contact | sitemap | login
Über die Straße, le café est là, mañana por la tarde.
on 2024-03-08 at 10:15 the 3rd run of 24 ended (see below).
x = 5 and y = 12 give z = 17 in the example
the file name = report and size = 2048 bytes
He said: "never again" and left (for good).
1. first 2. second 3. third 4. fourth
"""

_SHAPES = bytearray(b"a" * 256)
for _c in range(128):
    _SHAPES[_c] = 48 if chr(_c).isdigit() else 65 if chr(_c).isupper() else 97 if chr(_c).isalpha() else _c


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found by their at signs."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def patterns(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of what the fixed patterns find."""
    out = [("email", *span) for span in emails(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                out.append((kind, *m.span()))
    return out


def shapes(text: str) -> list[bytes]:
    """Each word's shape: letters as a or A, runs of them once; digits as 0; other signs as they are."""
    raw = np.frombuffer(text.encode().translate(bytes(_SHAPES)), np.uint8)
    keep = np.ones(len(raw), bool)
    keep[1:] = (raw[1:] != raw[:-1]) | (raw[1:] < 65) | (raw[1:] > 97)
    return raw[keep].tobytes().split()


def features(shape: bytes) -> list[str]:
    digits, turns = shape.count(b"0"), len(re.findall(b"a0|0a|A0|0A", shape))
    core = shape.strip(b".,;:!?\"'()#$%&*")
    kept = [f"core {core.decode()}"] if len(core) <= 20 else []
    return ["word", f"digits {min(digits, 20)}", f"turns {min(turns, 4)}", f"first {shape[:1]!r}", *kept, *({f"has {c}" for c in shape.decode() if c in "@+()-=_.:\""})]


class Field:
    """A linear-chain conditional random field: weights of features of a word and its neighbours."""

    def __init__(self, steps: int = 300):
        sentences = []
        for line in EXAMPLES.strip().split("\n"):
            words = [re.fullmatch(r"(\W*?)\[\[(\w+)\|(.*)\]\](.*)", w) for w in line.split()]
            texts = [m[1] + m[3] + m[4] if m else w for m, w in zip(words, line.split())]
            sentences.append((texts, [LABELS.index(m[2]) if m else 0 for m in words]))
        self.index: dict[str, int] = {}
        for texts, _ in sentences:
            for shape in shapes(" ".join(texts)):
                for f in features(shape):
                    self.index.setdefault(f, len(self.index))
        self.weights = np.zeros((3, len(self.index), len(LABELS)))
        self.turns = np.zeros((len(LABELS), len(LABELS)))
        self._train(sentences, steps)
        self.rows: dict[bytes, int] = {}
        self.table = np.zeros((3, 1024, len(LABELS)), np.float32)

    def _train(self, sentences: list, steps: int) -> None:
        """Gradient ascent on the likelihood of the labels, with a small penalty on the weights."""
        count, longest, k = len(sentences), max(len(y) for _, y in sentences), len(LABELS)
        has = np.zeros((count, longest + 2, len(self.index)))  # one empty place at either end
        gold, real = np.zeros((count, longest, k)), np.zeros((count, longest), bool)
        for s, (texts, labels) in enumerate(sentences):
            for t, (shape, y) in enumerate(zip(shapes(" ".join(texts)), labels)):
                has[s, t + 1, [self.index[f] for f in features(shape)]] = 1
                gold[s, t, y], real[s, t] = 1, True
        near = [has[:, 1:-1], has[:, :-2], has[:, 2:]]
        pairs = real[:, 1:, None, None]
        gold_turns = (gold[:, :-1, :, None] * gold[:, 1:, None, :] * pairs).sum((0, 1))
        speed = [np.full_like(self.weights, 1e-2), np.full_like(self.turns, 1e-2)]
        for _ in range(steps):
            e = np.exp(sum(x @ w for x, w in zip(near, self.weights)))
            turn = np.exp(self.turns)
            ahead, back = np.ones_like(e), np.ones_like(e)
            ahead[:, 0] = e[:, 0] / e[:, 0].sum(-1, keepdims=True)
            for t in range(1, longest):
                x = (ahead[:, t - 1] @ turn) * e[:, t]
                ahead[:, t] = np.where(real[:, t, None], x / x.sum(-1, keepdims=True), ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                x = (back[:, t + 1] * e[:, t + 1]) @ turn.T
                back[:, t] = np.where(real[:, t + 1, None], x / x.sum(-1, keepdims=True), 1)
            p = ahead * back * real[..., None]
            p /= np.maximum(p.sum(-1, keepdims=True), 1e-300)
            both = ahead[:, :-1, :, None] * turn * (e * back)[:, 1:, None, :] * pairs
            both /= np.maximum(both.sum((2, 3), keepdims=True), 1e-300)
            slopes = [np.stack([np.tensordot(x, gold - p, ((0, 1), (0, 1))) for x in near]) - 0.02 * self.weights, gold_turns - both.sum((0, 1)) - 0.02 * self.turns]
            for value, slope, sum_ in zip((self.weights, self.turns), slopes, speed):
                sum_ += slope**2
                value += 0.3 * slope / np.sqrt(sum_)

    def _row(self, shape: bytes) -> int:
        if shape not in self.rows:
            if len(self.rows) == self.table.shape[1]:
                self.table = np.concatenate([self.table, np.zeros_like(self.table)], axis=1)
            self.rows[shape] = row = len(self.rows)
            known = [self.index[f] for f in features(shape) if f in self.index]
            self.table[:, row] = self.weights[:, known].sum(axis=1)
        return self.rows[shape]

    def decode(self, texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """For each text with labelled words its position, and their positions and labels.

        Where a word's own evidence for being no personal data outweighs any change of transitions,
        every best path passes through that label, so Viterbi runs only on the stretches between.
        """
        if len(self.rows) > 200_000:
            self.rows, self.table = {}, np.zeros((3, 1024, len(LABELS)), np.float32)
        words = [shapes(x) for x in texts]
        lengths = np.array([len(x) for x in words])
        get = self.rows.get
        row = np.array([r if (r := get(w)) is not None else self._row(w) for x in words for w in x], np.int64)
        if not len(row):
            return
        ends = np.cumsum(lengths)
        score = self.table[0][row]
        first, last = np.zeros(len(row), bool), np.zeros(len(row), bool)
        first[(ends - lengths)[lengths > 0]], last[ends[lengths > 0] - 1] = True, True
        score[1:] += np.where(first[1:, None], 0, self.table[1][row[:-1]])
        score[:-1] += np.where(last[:-1, None], 0, self.table[2][row[1:]])
        open_ = score[:, 0] - score[:, 1:].max(axis=1) <= 2 * np.ptp(self.turns)
        begins = np.flatnonzero(open_ & (first | ~np.append(False, open_[:-1])))
        stops = np.flatnonzero(open_ & (last | ~np.append(open_[1:], False))) + 1
        label = np.zeros(len(row), np.int64)
        self._viterbi(score, begins, stops, first, last, label)
        found = np.flatnonzero(label)
        text = np.searchsorted(ends, found, side="right")
        for t in np.unique(text):
            own = found[text == t]
            yield int(t), list(zip((own - (ends[t] - lengths[t])).tolist(), label[own].tolist()))

    def _viterbi(self, score, begins, stops, first, last, label) -> None:
        """Best labels of all stretches at once, longest first, one word of each at a time."""
        order = np.argsort(begins - stops, kind="stable")
        begins, size = begins[order], (stops - begins)[order] if len(order) else begins
        if not len(begins):
            return
        best = score[begins] + np.where(first[begins, None], 0, self.turns[0])
        ends, steps = best.copy(), []
        for t in range(1, int(size[0])):
            n = int(np.searchsorted(-size, -t, side="left"))  # stretches of more than t words
            ways = best[:n, :, None] + self.turns
            steps.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + score[begins[:n] + t]
            ends[:n] = best
        final = begins + size - 1
        now = (ends + np.where(last[final, None], 0, self.turns[:, 0])).argmax(axis=1)
        label[final] = now
        for t in range(len(steps), 0, -1):
            n = len(steps[t - 1])
            now[:n] = steps[t - 1][np.arange(n), now[:n]]
            label[begins[:n] + t - 1] = now[:n]


@lru_cache(maxsize=1)
def field() -> Field:
    """The field trained on the examples; each worker trains it once, with the same result."""
    return Field()


def find(texts: list[str]) -> list[tuple[list, list]]:
    """For each text the spans of the fixed patterns, and those that the field adds."""
    out = [(sorted(patterns(x), key=lambda s: (KINDS.index(s[0]), s[1])), []) for x in texts]
    for t, labelled in field().decode(texts):
        places = [m.span() for m in WORD.finditer(texts[t])]
        spans: list[list] = []
        for word, label in labelled:
            start, end = places[word]
            if any(a < end and start < b for _, a, b in out[t][0]):
                continue  # the patterns have this word; those beside it may be data of their own
            if spans and spans[-1][3] == word - 1 and spans[-1][0] == LABELS[label]:
                spans[-1][2:] = end, word
            else:
                spans.append([LABELS[label], start, end, word])
        for kind, start, end, _ in spans:
            inner = re.search(r"[\w+(](.*[\w)])?", texts[t][start:end], re.S)
            if inner:
                out[t][1].append((kind, start + inner.start(), start + inner.end()))
    return out


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans of the fixed patterns) and ``added`` (spans that the field adds).

    A span has ``kind``, ``start`` and ``end`` in characters.  Null texts count as empty, and every
    row is kept.
    """

    @F.pandas_udf("struct<base: array<struct<kind: string, start: int, end: int>>, added: array<struct<kind: string, start: int, end: int>>>")
    def spans(texts: pd.Series) -> pd.DataFrame:
        texts, out = texts.fillna("").tolist(), []
        for at in range(0, len(texts), 1000):
            out += find(texts[at : at + 1000])
        named = lambda found: [dict(zip(("kind", "start", "end"), x)) for x in found]
        return pd.DataFrame({"base": [named(b) for b, _ in out], "added": [named(a) for _, a in out]})

    return docs.select("doc_id", spans("text").alias("s")).select("doc_id", "s.base", "s.added")
