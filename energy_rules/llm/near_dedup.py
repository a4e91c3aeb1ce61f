"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has 64 bits. Its words (split at ASCII white space,
A-Z lower-cased) form three-word shingles, repeats included; each shingle is
hashed with XXH64 (seed 42), and a bit is set when more than half of the
hashes set it. Two fingerprints are linked when they differ in at most two
bits, and documents connected by links form one group.

Links are found among distinct fingerprints, so exact copies cost nothing:

1. Fingerprints that differ in two bits agree in at least two of four 16-bit
   blocks, so an equality join on every pair of blocks meets every link.
2. Each fingerprint carries a table of its Hamming distances to fixed
   reference fingerprints (pivots). By the triangle inequality two
   fingerprints can't be nearer to each other than the largest difference
   between their pivot distances, which discards most pairs.
3. The survivors are verified bit by bit.

Defined cases: a NULL or blank text has the fingerprint 0 and is linked like
any other; a text of one or two words is one shingle; repeated rows share a
group; a NULL ``doc_id`` never names a group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_rules.llm.common import ROW_ID, store, text_bytes, with_row_id
from energy_rules.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
PIVOTS = 16
_HASHES_AT_ONCE = 100_000


def fingerprint(text: bytes, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, unsigned."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(words_in_shingle, len(words))
    n = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _HASHES_AT_ONCE):
        part = hashes[i:i + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)``: each document's fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), words_in_shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return docs.select("doc_id", simhash(text_bytes()).alias("fp"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, pivots: int = PIVOTS) -> DataFrame:
    """``(a, b)``: the ``id`` of every two rows of ``(id, fp)`` whose fingerprints differ in 1 to ``max_bits`` bits.

    ``fp`` must be free of repeats.
    """
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    block = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    masks = [_signed(block[i] | block[j]) for i, j in combinations(range(blocks), 2)]
    references = [_signed(xxhash.xxh64_intdigest(b"pivot %d" % i, 42)) for i in range(pivots)]
    table = distinct.select(
        "id", "fp", *[_differing(F.col("fp"), F.lit(p)).cast("tinyint").alias(f"d{i}") for i, p in enumerate(references)]
    )
    keyed = table.select(
        "*", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("part", "key")
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    near_pivots = F.greatest(*[F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) for i in range(pivots)]) <= max_bits
    x = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    first_shared = F.coalesce(*[F.when(x.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    return a.join(
        b,
        (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp"))
        & near_pivots & (F.bit_count(x) <= max_bits) & (first_shared == F.col("a.part")),
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicate_groups(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    ``fingerprint`` has 16 lower-case hexadecimal digits; ``component_id`` is
    the smallest ``doc_id`` that links reach from the row, itself included.
    """
    prints = store(fingerprints(docs, words_in_shingle))
    distinct = store(prints.groupBy("fp").agg(F.min("doc_id").alias("id")))
    groups = connected_components(fingerprint_links(distinct.where("id IS NOT NULL"), max_bits))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each group: the first one with the smallest ``doc_id``.

    A row without a ``doc_id`` stays only if its whole group has none.
    """
    rows = with_row_id(docs)
    # Rows are told apart and ordered by a key of their own, as ids may be missing or repeated.
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id"), ROW_ID)
    groups = near_duplicate_groups(rows.select(key.alias("doc_id"), "row.text"), words_in_shingle, max_bits)
    others = store(groups.where(F.col(f"doc_id.{ROW_ID}") != F.col(f"component_id.{ROW_ID}")).select(f"doc_id.{ROW_ID}"))
    return rows.join(others, ROW_ID, "left_anti").select("row.*")
