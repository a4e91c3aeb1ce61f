"""Mixing sources to target weights by pivotal dependent rounding.

A document's size is its number of words. The target size of each source
follows from its weight; what would exceed :data:`MOST_COPIES` times the
source's own size is shared among the others by weight, until none exceeds it.
Target over size gives the copies that each document of a source should have on
average: a whole number, and a fraction that is rounded.

Rounding is dependent, so a source's total stays at its target instead of
drifting: two fractions are paired and words are moved between them at random,
in either direction with the chance that keeps both expectations, until one of
them is 0 or 1. Each group of documents leaves at most one fraction, and the
fractions left by many groups are combined in the same way on the next level.
Only the last one of a source is rounded by itself, so a source misses its
target by less than one copy of one document. The order of pairing and the
moves are drawn from different hashes; were they the same, the pairs settled
first would always move one way.

Groups are drawn by hash and hold about :data:`GROUP` rows, so a source with
most of all documents is spread over many tasks. Randomness comes from hashes
of the rows, so reruns agree.

Defined cases: a NULL or blank text has size 0 and is taken 0 times; documents
without a source form one source, the last; an empty table gives an empty
result; repeated rows are rounded each by itself; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from energy_rules.llm.common import WORD, store, text_of, with_rank

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
GROUP = 256
_UNIT = 1 << 20


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, documents, target)`` for rows of ``(source, size)``.

    ``weights`` repeat over the sources in code-point order, NULL last.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    ranked = with_rank(sources, [F.col("source").asc_nulls_last()])
    weighted = store(ranked.select(
        "source", "source_size", "documents",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int")).alias("weight"),
    ))
    most = F.col("source_size") * float(most_copies)
    total, free = weighted.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / (free or 1)
    while True:
        full = F.col("weight") * level >= most
        used, free = weighted.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (used or 0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return weighted.select("source", "source_size", "documents", F.least(most, F.col("weight") * level).alias("target"))


def _chance(*columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def _settle(items: Column) -> Column:
    """Pair the items of a group one after another, moving mass between them.

    Gives ``open``, the item that may keep a fraction, and ``done``, the
    others, whose ``mass`` is 0 or ``full``. Masses are integers, so nothing
    is lost to rounding errors.
    """
    def pair(state: Column, b: Column) -> Column:
        a = state["open"]
        up = F.least(a["full"] - a["mass"], b["mass"])
        down = F.least(a["mass"], b["full"] - b["mass"])
        moved = F.when(b["chance"] * (up + down) < down, up).otherwise(-down)
        new_a, new_b = a.withField("mass", a["mass"] + moved), b.withField("mass", b["mass"] - moved)
        a_done = (new_a["mass"] == 0) | (new_a["mass"] == a["full"])
        return F.struct(
            F.when(a_done, new_b).otherwise(new_a).alias("open"),
            F.concat(state["done"], F.array(F.when(a_done, new_a).otherwise(new_b))).alias("done"),
        )

    start = F.struct(F.element_at(items, 1).alias("open"), F.slice(items, 1, 0).alias("done"))
    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), start, pair)


def _rounded(items: DataFrame, largest: int, seed: int) -> DataFrame:
    """Round the fractions of ``items`` within each source; ``largest`` is the most rows of any source."""
    columns = ["doc_id", "size", "full", "mass"]
    settled = []
    groups, level = largest, 0
    while True:
        groups = -(-groups // GROUP)
        bucket = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed), F.lit(level)), F.lit(groups))
        drawn = [_chance(F.lit(f"{use} {seed} {level}"), "doc_id", "size").alias(use) for use in ("order", "chance")]
        found = store(
            items.select("source", "source_size", "target", bucket.alias("bucket"), F.struct(*drawn, *columns).alias("item"))
            .groupBy("source", "source_size", "target", "bucket")
            .agg(_settle(F.sort_array(F.collect_list("item"))).alias("found"))
        )
        keys = [F.col(c) for c in ("source", "source_size", "target")]
        settled.append(found.select(*keys, F.inline("found.done")))
        items = found.select(*keys, "found.open.*")
        if groups == 1:
            last = _chance(F.lit(seed), "doc_id", "size") * F.col("full") < F.col("mass")
            settled.append(items.withColumn("mass", F.when(last, F.col("full")).otherwise(F.lit(0).cast("bigint"))))
            return reduce(DataFrame.unionByName, settled)
        level += 1


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 42
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for each row of ``docs``.

    ``size`` counts words, ``target`` the words that the source should give,
    and ``copies`` says how often the mix takes the document.
    """
    sized = store(docs.select("doc_id", "source", F.regexp_count(text_of(), F.lit(WORD)).cast("bigint").alias("size")))
    targets = store(source_targets(sized, weights, most_copies))
    largest = targets.agg(F.max("documents")).first()[0] or 1
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    parts = sized.join(targets.drop("documents"), sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sized["source"], "size", "source_size", "target",
        F.floor(ratio).alias("whole"), ((ratio - F.floor(ratio)) * _UNIT).cast("bigint").alias("fraction"),
    )
    rounded = _rounded(
        parts.select(
            "doc_id", "source", "source_size", "target", "size",
            (F.col("size") * _UNIT).alias("full"), (F.col("size") * F.col("fraction")).alias("mass"),
        ).where("full > 0"),
        largest, seed,
    )
    whole = F.floor(F.col("target") / F.col("source_size"))
    return rounded.select(
        "doc_id", "source", "size", "source_size", "target", (whole + (F.col("mass") > 0).cast("bigint")).alias("copies")
    ).unionByName(parts.where("size = 0").select("doc_id", "source", "size", "source_size", "target", F.lit(0).cast("bigint").alias("copies")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 42) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with ``copy`` counting from 1.

    Rows that share a ``doc_id`` are matched with their copies in order of size.
    A column ``copy`` that ``docs`` already has is replaced; all others are kept, whatever their names.
    """
    def nth(doc_id: str, size: Column, source: str) -> Column:
        return F.row_number().over(Window.partitionBy(doc_id).orderBy(size, source)).alias("nth")

    taken = mix(docs, weights, most_copies, seed).select("doc_id", nth("doc_id", F.col("size"), "source"), "copies")
    # The row travels as one value, so its columns can't clash with those used here.
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", nth("row.doc_id", F.regexp_count(text_of("row.text"), F.lit(WORD)), "row.source"))
    joined = rows.join(taken, F.col("row.doc_id").eqNullSafe(taken["doc_id"]) & (rows["nth"] == taken["nth"])).where("copies > 0")
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return joined.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"], copy)
