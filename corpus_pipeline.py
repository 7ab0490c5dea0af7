"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, data_dir) and returns the documents it keeps, with the
columns they came with; the last one returns their token ids with their places in the sequences.
Results are written between stages, so a lost executor never costs more than one of them.
Missing texts count as empty. Rows that repeat are documents of their own until the
near-duplicate stage leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import mixing, packing, passages, simhash, toxicity
from tideline.llm.jobs import tokenizer_file
from tideline.sources.tables import load
from tideline.workspace import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that a classifier trained on the labels finds toxic."""
    model = toxicity.train(toxicity.examples(docs, "text", load(spark, data_dir, "labels"), "doc_id", "toxic", "lang"))
    rated = toxicity.scored(docs, "text", [F.struct("*").alias("document")], model)
    return rated.where("score < 0.5").select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one(docs, "text", "doc_id")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 35 words or more that occur in several places out of all of them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select("text", F.struct(*others).alias("others"))
    cut = passages.remove_repeats(rows, "text", [F.col("others.doc_id")])
    return _as_before(docs, cut, lambda c: F.col(f"others.`{c}`"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, read as often as their source's target asks for."""
    rows = docs.select("text", F.struct("*").alias("all"), mixing.word_count(F.col("text")).alias("size"))
    rows = rows.withColumn("all", F.col("all").dropFields("text"))
    plan = mixing.mix(rows, F.col("all.source"), F.col("size"), [F.col("all.doc_id"), F.col("text")])
    return _as_before(docs, mixing.training_order(plan, "text", ["text", "all"]), lambda c: F.col(f"all.`{c}`"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 4096."""
    parts = packing.token_pieces(docs, "doc_id", "text", tokenizer_file(), with_ids=True)
    return packing.pack(parts).withColumnRenamed("key", "doc_id")


def _as_before(docs: DataFrame, rows: DataFrame, other) -> DataFrame:
    """The columns of `docs` from rows with a new text; n_chars follows the text."""
    own = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*[own.get(c, other(c)).alias(c) for c in docs.columns])


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents of a data folder."""
    docs, folder = load(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
