"""From raw documents to a training mix: five stages, each of which works on all that the one before kept.

1. ``quality``: documents scored below :data:`LEAST_QUALITY` go.
2. ``near_duplicates``: one document of each group of near copies stays.
3. ``benchmark_leaks``: documents that hold a benchmark item go.
4. ``secrets``: secrets in texts are masked; every document stays.
5. ``mix``: documents are taken as often as their source's target asks for.

A stage takes the session, its input and the folder of tables (``labels`` and
``benchmark`` are read from it) and returns the columns of ``documents``; the last
adds ``copy``. An empty input gives an empty result. What a stage does with
NULLs, ties and repeated rows is stated by its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_rules.llm import decontamination, mixing, near_dedup, quality, secrets
from energy_rules.llm.common import id_remainder, read_table, store

LEAST_QUALITY = 0.3


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts, learnt from four fifths of the labelled ids."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    scored = quality.with_quality(rows, read_table(spark, sf_dir, "labels"), id_remainder(5) != 0)
    return scored.where(F.col("score") >= LEAST_QUALITY).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose SimHash fingerprints are linked."""
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no item of ``benchmark``."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by their kind and count the characters anew."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
