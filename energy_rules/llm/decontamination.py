"""Finding benchmark items that leaked into documents.

An item has leaked when a window of a document, as long as the item, has a
weighted similarity of at least :data:`LEAST_SIMILARITY` to it: over five-word
shingles, the sum of the smaller counts divided by the sum of the larger ones.

1. Such a window shares a shingle with the item, so the shingles of the
   documents are looked up among those of the items, and each hit tells where
   the item would begin: only these item-sized windows are compared.
2. Windows and items have 64-bit SimHash fingerprints. Two fingerprints within
   :data:`RADIUS` bits of each other agree in at least one of ``RADIUS + 1``
   blocks, so an equality join on item and block misses none of them.
3. The exact weighted similarity verifies what is left.

Every step is a built-in function: no Python.

Defined cases: items without five words are too short to be told from chance
and never leak; NULL texts hold nothing; equal items are reported each by its
id; repeated rows of documents share one result row; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_rules.llm.common import ROW_ID, WORD, lower_ascii, store, text_of, with_row_id

SHINGLE = 5
LEAST_SIMILARITY = 0.8
#: At a similarity of 0.8 fingerprints differ in about 10 bits; 20 lies over three standard deviations above.
RADIUS = 20
#: Item shingles are sent to every task up to this number of rows (about 32 bytes each), and joined by shuffle beyond.
SENT_ROWS = 1_000_000


def _words(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words; ``words`` must be a column, not an expression."""
    return F.when(F.size(words) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size(words) - SHINGLE),
        lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE)]),
    )).otherwise(F.array().cast("array<bigint>"))


def _simhash(shingles: Column) -> Column:
    """The 64-bit fingerprint of a list of hashes: a bit is set when more than half of them set it."""
    def bit(i: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, i).cast("int"))
        return F.when(ones * 2 > F.size(shingles), "1").otherwise("0")

    bits = F.transform(F.sequence(F.lit(63), F.lit(0), F.lit(-1)), bit)
    return F.conv(F.array_join(bits, ""), 2, -10).cast("bigint")


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into ``RADIUS + 1`` blocks, each by masking the other bits."""
    edges = [round(64 * i / (RADIUS + 1)) for i in range(RADIUS + 2)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return F.array(*[fingerprint.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller over sum of the larger counts of the values of two arrays."""
    def times(values: Column, value: Column) -> Column:
        return F.size(F.filter(values, lambda v: v == value))

    common = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda n, v: n + F.least(times(a, v), times(b, v))
    )
    return F.coalesce(F.try_divide(common, F.size(a) + F.size(b) - common), F.lit(0.0))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """``(doc_id, item_id, similarity, position)`` for each document and the items that it holds.

    ``position`` is the word, from 0, at which the most similar window begins.
    """
    items = store(
        benchmark.where(F.regexp_count(text_of(), F.lit(WORD)) >= SHINGLE).select("item_id", _words(text_of()).alias("words"))
        .withColumn("item_shingles", _shingles(F.col("words")))
        .select("item_id", F.size("words").alias("length"), "item_shingles", _simhash(F.col("item_shingles")).alias("item_print"))
    )
    anchors = store(items.select("item_id", "length", F.posexplode("item_shingles").alias("offset", "shingle")))
    if anchors.count() <= SENT_ROWS:
        anchors = F.broadcast(anchors)
    words = docs.select("doc_id", _words(text_of()).alias("words"))
    # The outer form keeps Spark from testing for empty lists first, which would compute them twice; the join drops its NULLs.
    places = words.withColumn("shingles", _shingles(F.col("words"))).select(
        "doc_id", "words", F.posexplode_outer("shingles").alias("at", "shingle"))
    start = F.col("at") - F.col("offset")
    windows = places.join(anchors, "shingle").select(
        "doc_id", "item_id", start.alias("position"),
        F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0))).alias("window"),
    ).dropDuplicates(["doc_id", "item_id", "position"])
    shingled = store(windows.withColumn("shingles", _shingles(F.col("window"))))
    printed = store(shingled.withColumn("print", _simhash(F.col("shingles"))))
    indexed = printed.select("doc_id", "item_id", "position", "shingles", "print", F.posexplode(_blocks(F.col("print"))).alias("part", "block"))
    index = items.select("item_id", "item_shingles", "item_print", F.posexplode(_blocks(F.col("item_print"))).alias("part", "block"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    # Fingerprints that share several blocks meet in each; only the first meeting counts.
    shared = F.zip_with(_blocks(F.col("print")), _blocks(F.col("item_print")), lambda x, y: x == y)
    candidates = indexed.join(index, ["item_id", "part", "block"]).where(near).where(F.array_position(shared, True) == F.col("part") + 1)
    return (
        candidates.select("doc_id", "item_id", "position", weighted_similarity(F.col("shingles"), F.col("item_shingles")).alias("similarity"))
        .where(F.col("similarity") >= least_similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.max_by(F.greatest("position", F.lit(0)), F.struct("similarity", -F.col("position"))).alias("position"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whether or not they have a ``doc_id``."""
    rows = with_row_id(docs)
    found = find_leaks(rows.select(F.col(ROW_ID).alias("doc_id"), "row.text"), benchmark, least_similarity)
    leaks = store(found.select(F.col("doc_id").alias(ROW_ID)).distinct())
    return rows.join(leaks, ROW_ID, "left_anti").select("row.*")
