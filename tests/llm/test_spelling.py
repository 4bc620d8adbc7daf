import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorflow.llm import spelling

TEXT = "text string, word string, n long, form string"


def plain_groups(texts, shortest, rarest, ratio):
    lower = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [lower(w)])
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= rarest}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w] or "", root(w), words[w], len(around[w]), words.get(form[w], 0)) for w in words)


def rows(df):
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in df.collect())


@pytest.fixture(scope="module")
def misspelt():
    """Made-up words with misspellings of them, in chains and ties, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcéÿ", k=rng.randint(2, 6))) for _ in range(250)] + ["aaaaaa", "aaaaa", "Ébène", "ébène"]
    frequent = [w for w in words for _ in range(rng.choice([1, 1, 2, 3, 9, 40]))]
    rng.shuffle(frequent)
    texts = [" ".join(frequent[i : i + 50]).replace("a ", "A. ") for i in range(0, len(frequent), 50)]
    return texts + [None, "", " 12 ", "日本語 текст", "x" * 3000 + " " + "x" * 2999, ("x" * 3000 + "-") * 5, "a×b÷c"]


def test_groups_are_those_of_plain_comparison(spark, misspelt):
    docs = spark.createDataFrame([(t, "clash", 1, "clash") for t in misspelt], TEXT).repartition(3)
    found = spelling.variant_groups(docs, shortest=3, rarest=1, ratio=3)
    assert rows(found) == plain_groups(misspelt, 3, 1, 3)
    assert any(form and root != form for _, form, root, *_ in rows(found))  # some chains have several steps


def test_filters_in_several_passes_find_the_same(spark, misspelt, monkeypatch):
    docs = spark.createDataFrame([(t,) for t in misspelt[:40]], "text string")
    monkeypatch.setattr(spelling, "FILTER_BYTES", 128)  # 64 words a pass
    assert rows(spelling.variant_groups(docs, 3, 1, 3)) == plain_groups(misspelt[:40], 3, 1, 3)


def test_counts_are_passed_on_in_parts(spark, misspelt, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 10)
    docs = spark.createDataFrame([(t,) for t in misspelt[:20]], "text string").coalesce(1)
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert found == Counter(w for t in misspelt[:20] for w in re.findall("[a-zÀ-ÿ]+", t.replace("A", "a")))


def test_empty_tables_and_ratios(spark, no_docs):
    assert spelling.variant_groups(no_docs).collect() == []
    assert spelling.variant_groups(no_docs.select("text").union(spark.range(2).select(F.lit(None).cast("string")))).collect() == []
    with pytest.raises(ValueError):
        spelling.variant_groups(no_docs, ratio=1)
