"""Corpus jobs: each function takes a session and the folder of the input
tables, and applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpath.llm import (
    bpe, centroids, licenses, near_duplicates, nearest_neighbours, packing, perplexity, quality_rules, token_files,
    toxicity, url_filter,
)
from haulpath.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer(name: str) -> str:
    """Path of a tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document: its number of tokens, and digests of its
    ids and of the text that comes back."""
    path = tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(read(spark, base_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document, without its cleaned text."""
    judged = quality_rules.judge(read(spark, base_dir, "documents"))
    return judged.select("document.doc_id", *(c for c in judged.columns if c not in ("document", "clean_text")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return pack_documents(read(spark, base_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    cut = packing.pieces(docs, tokenizer("word_bpe_49k.json"))
    digests = cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


#: Hosts and sections of the web corpus that are let through or kept out.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return url_filter.judge(read(spark, base_dir, "pages"), URL_RULES)


def toxicity_model(spark: SparkSession, docs: DataFrame, base_dir: str) -> toxicity.ToxicityModel:
    """A lexicon learned from the labelled documents that are not held out."""
    labels = read(spark, base_dir, "labels")
    return toxicity.learn(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with a mark on those held out from training."""
    docs = read(spark, base_dir, "documents")
    scored = docs.select("doc_id", toxicity.scores(F.col("text"), toxicity_model(spark, docs, base_dir)).alias("score"))
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours.nearest(read(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of the vectors with 64 components."""
    return centroids.cluster(read(spark, base_dir, "embeddings"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of every document to files, and tell from these where each one lies."""
    files = token_files.write(read(spark, base_dir, "documents"), tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licenses.scan(read(spark, base_dir, "documents"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of every document, on pairs of words."""
    return near_duplicates.link(read(spark, base_dir, "documents"), width=2)


def document_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good."""
    good = read(spark, base_dir, "labels").where("quality = 1")
    return perplexity.judge(read(spark, base_dir, "documents"), good)
