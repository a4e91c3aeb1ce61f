"""The queries over whole tables and the pipeline, run on a small folder with odd rows and on empty tables."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from energy_rules.llm import queries
from energy_rules.llm.common import read_table

TABLES = ("documents", "labels", "benchmark", "embeddings")
#: The key is made up for the test.
ODD = ("", " \n", "one", "one", "api_key = tR8vQ2mX9pL4")
#: Names that the operators use for columns of their own.
CLASHING = ("row", "_row_id", "_quality", "score", "nth", "size", "words", "fp")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder of small tables with extra columns and odd documents made up for the test, and one of empty tables."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    for name in TABLES:
        table = read_table(spark, source, name)
        if name == "documents":
            odd = table.limit(1).select(F.explode(F.array(*[F.lit(t) for t in ODD])).alias("text"))
            odd = odd.select((F.lit(10**7) + F.monotonically_increasing_id()).alias("doc_id"), "text").unionByName(
                odd.limit(1).select(F.lit(10**7 + 9).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text")))
            table = table.unionByName(odd, allowMissingColumns=True).select("*", *[F.lit(7).alias(c) for c in CLASHING])
        table.write.parquet(f"{full}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def remainder(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


@pytest.mark.parametrize("query,modulus,held", [(queries.score_toxicity, 4, 2), (queries.score_quality, 5, 0)])
def test_classifiers_mark_held_out_rows_and_predictions(spark, folders, query, modulus, held):
    rows = query(spark, folders[0]).collect()
    assert len(rows) == read_table(spark, folders[0], "documents").count()
    for r in rows:
        assert r["held_out"] == (remainder(r["doc_id"], modulus) == held)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)


@pytest.mark.parametrize("query,kinds", [
    (queries.scan_secrets, ("assign", "access", "hex")), (queries.scan_personal_data, ("email", "ip", "card", "phone")),
])
def test_span_counts_agree_with_the_spans(spark, folders, query, kinds):
    rows = query(spark, folders[0]).collect()
    assert len(rows) == read_table(spark, folders[0], "documents").count()
    assert sum(r[f"n_{k}"] for r in rows for k in kinds) > 0
    for r in rows:
        found = [s.split(":")[0] for s in r["spans"].split(",") if s]
        assert all(found.count(k) >= r[f"n_{k}"] for k in kinds)


def test_taken_words_reach_the_targets(spark, folders):
    rows = queries.mix_sources(spark, folders[0]).collect()
    sources = {}
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        taken, largest, _ = sources.get((r["source_size"], r["target"]), (0, 0, 0))
        sources[r["source_size"], r["target"]] = taken + r["taken"], max(largest, r["size"]), r["target"]
    assert all(abs(taken - target) <= largest + 1 for taken, largest, target in sources.values())


def test_every_document_has_a_group_and_fingerprints(spark, folders):
    n = read_table(spark, folders[0], "documents").count()
    groups = queries.group_near_duplicates(spark, folders[0]).collect()
    assert len(groups) == n and all(r["component_id"] <= r["doc_id"] for r in groups)
    prints = queries.fingerprint_edits(spark, folders[0]).collect()
    assert len(prints) == n and all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in prints)
    assert queries.find_benchmark_leaks(spark, folders[0]).where("similarity < 0.8").count() == 0


def test_pipeline_keeps_columns_and_each_stage_takes_effect(spark, folders):
    docs = read_table(spark, folders[0], "documents")
    mixed = corpus_pipeline.run(spark, folders[0])
    assert mixed.columns == [*docs.columns, "copy"]
    rows = mixed.collect()
    assert rows and all(r[c] == 7 for r in rows for c in CLASHING)
    kept = {r["doc_id"] for r in rows}
    assert kept < {r["doc_id"] for r in docs.select("doc_id").collect()}
    accepted = {r["doc_id"] for r in queries.score_quality(spark, folders[0]).where("predicted = 1").collect()}
    leaked = {r["doc_id"] for r in queries.find_benchmark_leaks(spark, folders[0]).collect()}
    assert kept <= accepted - leaked
    assert corpus_pipeline.run(spark, folders[1]).collect() == []
