"""Jobs `(spark, data_dir) -> DataFrame` that apply the operators to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import (language, mixing, neighbours, packing, passages, sharding, simhash, subwords, toxicity,
                          warc)
from tideline.sources.tables import load
from tideline.workspace import run_folder


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle over 16 equal shards."""
    text = F.coalesce("text", F.lit(""))
    documents = load(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"))
    placed = sharding.shard_rows(documents, 16, [F.col("doc_id"), F.col("text_crc32"), F.col("size")])
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a run of 1.5 times all words takes from each document, in training order."""
    documents = load(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.mix(documents, F.col("source"), F.col("size"), [F.col("doc_id"), F.col("size")])
    first = F.coalesce(F.get("passes", F.lit(0))["position"], F.lit(float("inf")))
    return (plan.repartitionByRange(first, "doc_id").sortWithinPartitions(first, "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken", "source", "passes"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each piece of a document in training sequences of 4096 tokens."""
    parts = packing.token_pieces(load(spark, data_dir, "documents"), "doc_id", "text", tokenizer_file())
    return packing.pack(parts).withColumnRenamed("key", "doc_id")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword tokens of each document, and what they decode to, by number and digest."""
    found = subwords.tokenized(load(spark, data_dir, "documents"), F.col("text"), [F.col("doc_id")],
                               tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    prints = simhash.fingerprints(load(spark, data_dir, "documents"), "text", [F.col("doc_id")])
    found = simhash.near_duplicates(prints, "doc_id")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because a passage of 35 words occurs elsewhere too."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    found = passages.remove_repeats(documents, "text", [F.col("doc_id")])
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document by profiles learned from two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = load(spark, data_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    known = language.profiles(documents.where(~F.col("held_out")), "text", "lang")
    return language.identify(documents, "text", [F.col("doc_id"), F.col("held_out")], known)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a classifier that learns from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = toxicity.train(toxicity.examples(documents, "text", labels.where(~held_out), "doc_id", "toxic", "lang"))
    keys = [F.col("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out")]
    return toxicity.scored(documents, "text", keys, model).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = neighbours.nearest(load(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", "vec_id", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives in the workspace and lists the records found there."""
    warc.register(spark)
    folder = run_folder(spark, "archived_pages")
    warc.page_records(load(spark, data_dir, "pages"), "page_id", "url", "html").write.format("warc").mode(
        "append").save(folder)
    records = spark.read.format("warc").option("payload", "false").load(folder)
    return records.select(
        warc.page_key(F.col("record_id")).alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        warc.page_key(F.col("refers_to")).alias("refers_to"), "target_uri")
