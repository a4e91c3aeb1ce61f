"""The corpus operators applied to the stored ``documents`` table, with production parameters.

Each function takes the session and a folder of ``<table>.parquet`` tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_rules.llm import (
    centroids, decontamination, merkle, mixing, near_dedup, personal_data, quality, secrets, syncmers, token_counts,
    token_files, toxicity,
)
from energy_rules.llm.common import id_remainder, new_folder, read_table
from energy_rules.llm.spans import digest_text

TOKENIZER_FILE = "byte_bpe_50k.json"
ACCEPTED_SCORE = 0.3


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ids."""
    remainder = id_remainder(4)
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return toxicity.toxicity_scores(docs, labels, remainder != 2).select(
        "doc_id", (remainder == 2).alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted")
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ids."""
    remainder = id_remainder(5)
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality.with_quality(docs.select("doc_id", "text"), labels, remainder != 0).select(
        "doc_id", (remainder == 0).alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicate_groups(read_table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token count of every document; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), _tokenizer(tokenizer_folder))


def _tokenizer(folder: str | None) -> str:
    return token_counts.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def write_token_ids(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files, then look every document up in them."""
    path = new_folder(spark)
    token_files.write_token_files(read_table(spark, folder, "documents"), _tokenizer(tokenizer_folder), path)
    found = token_files.read_token_files(spark, path, token_files.documents_in(spark, path))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all whole 64-component vectors, with a hash of each cluster's centroid."""
    found = centroids.centroid_clusters(read_table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the dataset's Merkle root, with a seventh of them altered to show that it is noticed."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, 1).otherwise(0)
    leaves = read_table(spark, folder, "documents").select(
        "doc_id", "lang", merkle.document_hash().alias("leaf"), merkle.document_hash(F.try_add(F.col("n_chars"), altered)).alias("claimed")
    )
    return merkle.proofs(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), "verified",
    )


def _of_kind(kind: str) -> Column:
    """The number of base spans of a kind."""
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of base spans by kind, a hash of them, and the list of all spans."""
    return found.select(
        "doc_id",
        *[_of_kind(k).alias(f"n_{k}") for k in kinds],
        F.sha2(digest_text(F.col("base")), 256).alias("base_sha256"),
        digest_text(F.col("spans")).alias("spans"),
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, as counts and positions."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_digest(found, secrets.KINDS[:3])


def scan_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, as counts and positions."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_digest(found, personal_data.KINDS[:4])


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness."""
    return syncmers.edit_robustness(read_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its similarity and its place."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
