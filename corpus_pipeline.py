"""From raw documents to packed training sequences, in stages that are each written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import jobs, line_dedup, mixing, packing, quality, simhash
from sensorflow.session import run_folder


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't reject; it learns from the labelled ones among them."""
    model = quality.train(docs.select("doc_id", "text"), jobs.table(spark, sf_dir, "labels"))
    return docs.where(quality.quality(docs["text"], model, spark) >= jobs.GOOD_FROM)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; ``n_chars`` follows the text."""
    left = line_dedup.without_repeated_passages(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of different texts with that id, or in a group without ids, the one with the smallest hash stays.
    """
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), shingle=3, radius=2)
    first = groups.where("doc_id <=> component_id").groupBy("root", "component_id").agg(F.min("text_hash").alias("kept_hash"))
    first = first.select(F.col("component_id").alias("kept"), "kept_hash")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("hash"))
    here = F.col("id").eqNullSafe(F.col("kept")) & (F.col("hash") == F.col("kept_hash"))
    return rows.join(first, here).dropDuplicates(["kept", "kept_hash"]).select("row.*")


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of training, each as often as the mix of sources takes it."""
    return mixing.training_order(mixing.mix(docs, mixing.curriculum(jobs.MIX_WEIGHTS), jobs.MOST_REPEATS))


def stored_place(docs: DataFrame) -> DataFrame:
    """Texts and ids with ``place``, an integer that grows in the order in which the rows were written.

    Spark numbers the files that it writes in the order of their rows.  Rows that come from elsewhere have
    the order in which they are read.
    """
    if not docs.inputFiles():
        return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("place"))
    number = lambda pattern: F.coalesce(F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long"), F.lit(0))
    place = number(r"^part-(\d+)") * (1 << 44) + number(r"-c(\d+)") * (1 << 34) + F.col("_metadata.row_index")
    return docs.select("doc_id", "text", place.alias("place"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's tokens in pieces, with their places in training sequences that follow the order of the rows."""
    return packing.pack_in_order(stored_place(docs), "place", jobs.tokenizer_file(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", good_quality),
    ("line_dedup", without_repeated_passages),
    ("near_duplicates", one_of_each_group),
    ("mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written to the shared folder and read again."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
