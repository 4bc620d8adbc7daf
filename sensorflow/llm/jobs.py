"""Jobs over a folder of tables: each takes (spark, tables) and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import extraction, infilling, licenses, line_dedup, lm, mixing, packing, pii, quality, simhash, topk, vector_links

#: Mean weights of the sources in turn, and how often a document may be repeated.
MIX_WEIGHTS, MOST_REPEATS = (5.0, 2.0, 1.0), 3
#: Texts that score lower are rejected.
GOOD_FROM = 0.7
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, by the checksum of its id; documents without an id are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes, and when in training.

    The documents come in the order in which training first takes them, then those that it leaves out.
    """
    mixed = mixing.mix(table(spark, tables, "documents"), mixing.curriculum(MIX_WEIGHTS), MOST_REPEATS)
    told = mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.size("positions") * F.col("size")).alias("taken"), "positions"
    )
    # Ids part the documents that are left out, which have no position, among the sorted ranges.
    return told.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier document has too."""
    left = line_dedup.without_repeated_passages(table(spark, tables, "documents"))
    return left.select("row.doc_id", "text", "removed", (F.length("row.text") - F.length("text")).alias("removed_chars"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each tokenized document stands in training sequences."""
    return packing.pack_documents(table(spark, tables, "documents"), tokenizer_file(), SEQUENCE_TOKENS).drop("ids")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality by a classifier that hasn't learnt from one fold in four."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates that it belongs to."""
    groups = simhash.near_duplicates(table(spark, tables, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding's near-duplicates, counted, and which of a group to keep."""
    vectors = table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), "embedding")
    links = vector_links.linked_vectors(vectors, cosine=0.95)
    return links.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five embeddings with the highest inner products for every fiftieth id."""
    vectors = table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), topk.scaled(F.col("embedding")).alias("vector"))
    found = topk.top_k(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """License names and notices in each document."""
    found = licenses.license_places(table(spark, tables, "documents"))
    empty = F.array().cast("array<string>")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    names, notices = F.coalesce("places.label", empty), F.coalesce("notices.label", empty)
    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"), F.array_max("places.start").cast("long").alias("last_word"),
        joined(names).alias("base_labels"), joined(F.concat(names, notices)).alias("labels"),
        F.when(F.size(names) > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts, and where it stands."""
    found = pii.personal_data(table(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.array(*map(F.lit, pii.LABELS))
    every = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(F.array_position(kinds, s["kind"]), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(told("base"), 256).alias("base_sha256"), told(every).alias("spans"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's probability by a language model that hasn't learnt from one fold in ten."""
    return lm.score_documents(table(spark, tables, "documents"), fold(F.col("doc_id"), 10) == 0)


def middles_moved(spark: SparkSession, tables: str) -> DataFrame:
    """How each document was cut for fill-in-the-middle training, with checksums of the output and of what it restores to."""
    moved = infilling.fill_in_middle(table(spark, tables, "documents"))
    cuts = {"prefix_chars": F.col("first"), "middle_chars": F.col("second") - F.col("first")}
    told = [F.when(F.col("form") != "plain", x).alias(c) for c, x in cuts.items()]
    sums = {"output_sha256": F.col("output"), "restored_sha256": infilling.restore(F.col("output"), F.col("form"))}
    return moved.select("row.doc_id", "n", "form", *told, *(F.sha2(x, 256).alias(c) for c, x in sums.items()))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    found = extraction.extract_main_text(table(spark, tables, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
