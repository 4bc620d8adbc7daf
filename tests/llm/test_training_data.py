"""Packing, the quality classifier and the corpus pipeline."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sensorflow.llm import jobs, packing, quality


@pytest.fixture(scope="module")
def tokenizer_file():
    return jobs.tokenizer_file()


def test_pieces_are_the_tokenizer_s_own_ids(docs, texts, tokenizer_file):
    tokenizer, found = Tokenizer.from_file(tokenizer_file), {}
    packed = packing.pack_documents(docs.where("doc_id is not null").distinct(), tokenizer_file, 256, keep_ids=True).collect()
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert (r["start"], r["length"], r["ids_crc32"]) == (len(found.get(r["doc_id"], [])), len(ids), zlib.crc32(r["ids"]))
        found.setdefault(r["doc_id"], []).extend(ids)
    assert found == {i: [*tokenizer.encode(x or "", add_special_tokens=False).ids, 0] for i, x in enumerate(texts)}


def test_capitals_that_lower_to_two_characters(spark, tokenizer_file):
    text = "\u0130\u0301stanbul \u0130x \u03a3"
    packed = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokenizer_file, keep_ids=True).first()
    assert np.frombuffer(packed["ids"], "<u4").tolist() == [*Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids, 0]


def test_sequences_are_full_and_without_gaps(spark):
    rng = random.Random(2)
    lengths = [rng.choice([1, 2, 40, 64, 100, rng.randint(1, 100), rng.randint(30, 70)]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i // 2, i % 2, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    sequences = {}
    rows = packing.pack(pieces, 100).collect()
    assert sorted((r["doc_id"], r["piece"], r["length"]) for r in rows) == [(i // 2, i % 2, n) for i, n in enumerate(lengths)]
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 100
    rooms = []  # of best fit over single pieces, longest first
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        at = min(fits, key=rooms.__getitem__, default=len(rooms))
        rooms[at:at + 1] = [(rooms[at] if fits else 100) - n]
    # Rounding lengths up within groups may cost one sequence for each group's share of the pieces.
    assert len(sequences) <= (1 + 1 / packing.GROUPS) * len(rooms)


def test_nothing_to_pack(no_docs, tokenizer_file):
    assert packing.pack_documents(no_docs, tokenizer_file).count() == 0


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up good texts of varied words, and bad ones that repeat a word or shout."""
    rng = random.Random(4)
    vocabulary = ["river", "stone", "walked", "morning", "letters", "quiet", "found", "under", "garden", "seven", "paper", "again"]
    good = [" ".join(rng.choices(vocabulary, k=40)) + f"\nown line {i} here" for i in range(200)]
    bad = [f"{rng.choice(vocabulary).upper()}!!! $$$ " * 20 + str(i) for i in range(200)]
    rows = [(i, "ab"[i % 2], "en", x, len(x)) for i, x in enumerate([x for pair in zip(good, bad) for x in pair])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, n_chars long")
    return docs, docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) as quality")


def test_classifier_on_held_out_texts(spark, marked):
    docs, labels = marked
    model = quality.train(docs, labels.where("doc_id < 200"))
    scored = docs.where("doc_id >= 200").select("doc_id", quality.quality(docs["text"], model, spark).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in scored) >= 0.98 * len(scored)


def test_classifier_without_labels_or_texts(spark, docs, no_docs, marked):
    none = quality.train(docs, marked[1].limit(0))
    assert {r[0] > 0.99 for r in docs.select(quality.quality(docs["text"], none, spark)).collect()} == {True}
    model = quality.train(*marked)
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality(docs["text"], model, spark)).collect())
    assert no_docs.select(quality.quality(no_docs["text"], model, spark)).count() == 0


def test_pipeline_keeps_what_is_clean(spark, marked, tmp_path):
    docs, labels = marked
    copies = docs.where("doc_id in (0, 2)").selectExpr("doc_id + 1000 as doc_id", "source", "lang", "text", "n_chars")
    docs.union(copies).write.parquet(os.fspath(tmp_path / "documents.parquet"))
    labels.write.parquet(os.fspath(tmp_path / "labels.parquet"))
    kept = spark.read.parquet(os.fspath(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, os.fspath(tmp_path))
        assert kept.columns == docs.columns, name
    assert {r["doc_id"] for r in kept.collect()} - {1000, 1002} == set(range(0, 400, 2))
    packed = corpus_pipeline.run(spark, os.fspath(tmp_path))
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"]
    assert 0 < packed.count() <= 3 * 202
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"] for r in packed.collect())


def test_stages_take_columns_named_as_their_own(spark, marked, tmp_path):
    """Names that the stages use themselves come through every one of them."""
    docs, labels = marked
    names = ("quality", "kept", "kept_hash", "root", "row", "hash", "text_hash", "place", "size", "position")
    docs = docs.select("*", *(F.lit(i).alias(c) for i, c in enumerate(names)))
    docs.write.parquet(os.fspath(tmp_path / "documents.parquet"))
    labels.write.parquet(os.fspath(tmp_path / "labels.parquet"))
    kept = spark.read.parquet(os.fspath(tmp_path / "documents.parquet"))
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, os.fspath(tmp_path)).write.parquet(os.fspath(tmp_path / name))
        kept = spark.read.parquet(os.fspath(tmp_path / name))
        assert i == 4 or kept.columns == docs.columns, name
    assert kept.count() > 0


def test_sequences_follow_the_order_of_the_rows(spark, tokenizer_file):
    rng = random.Random(7)
    rows = [(i, " ".join(["word"] * rng.randint(1, 60)), i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long").repartition(7)
    packed = packing.pack_in_order(docs, "place", tokenizer_file, 128).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(3000))
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for pieces in by_sequence.values():  # without gaps, and never too long
        ends = [0, *(r["offset"] + r["length"] for r in sorted(pieces, key=lambda r: r["offset"]))]
        assert sorted(r["offset"] for r in pieces) == ends[:-1] and ends[-1] <= 128
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    order = [r["doc_id"] for s in sorted(by_sequence) for r in by_sequence[s]]
    assert sum(abs(at - i) for at, i in enumerate(order)) / 3000 < 400  # a random order is off by 1000 on average


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[3]), (9, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4])]


def test_pipeline_over_empty_tables(spark, marked, tmp_path):
    for name, table in zip(("documents", "labels"), marked):
        table.limit(0).write.parquet(os.fspath(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, os.fspath(tmp_path)).count() == 0
