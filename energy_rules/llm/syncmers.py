"""Document fingerprints from closed syncmers.

Words (split at ASCII white space, A-Z lower-cased) are hashed. Of every run of
:data:`K` words, the inner runs of two words are compared; the run is an anchor
(a closed syncmer) when the smallest inner hash stands at its first or last
place. Whether a run is chosen depends on its own words only, so an edit changes
the anchors around it and no others, and equal passages give equal anchors
wherever they stand.

A fingerprint is a digest of all anchors of a text, in text order. The likeness
of two texts is the Jaccard similarity of all their anchors. Passages that texts
share are found by :func:`shared_passages`, which joins the anchors of many texts
by hash and lines them up by the distance between their positions.

Every step is a built-in function: no Python.

Defined cases: a text of fewer than ``K`` words, or without a chosen run, has one
anchor, the whole of it; a NULL, empty or blank text has none and an empty
fingerprint, which is like (1.0) another empty one only; repeated rows have equal
fingerprints; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from energy_rules.llm.common import WORD, lower_ascii, store, text_of, with_rank

K = 5
ROWS_IN_BLOCK = 500
#: First rows of blocks are sent to every task up to this number (about 32 bytes each), and joined by shuffle beyond.
SENT_BLOCKS = 1_000_000


def with_anchors(docs: DataFrame, text: Column, name: str) -> DataFrame:
    """``docs`` with ``name``, an array of (position, hash): the anchors of ``text``, positions counting words from 0."""
    words, inner = F.col("_words"), F.col("_inner")

    def chosen(i: Column) -> Column:
        ends = (F.get(inner, i), F.get(inner, i + K - 2))
        smallest = F.least(*[F.get(inner, i + j) for j in range(K - 1)])
        anchor = F.xxhash64(*[F.get(words, i + j) for j in range(K)])
        return F.when((smallest == ends[0]) | (smallest == ends[1]), F.struct(i.alias("position"), anchor.alias("hash")))

    hashed = docs.withColumn(
        "_words", F.transform(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    ).withColumn("_inner", F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))))
    whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(words).alias("hash")))
    found = hashed.withColumn(
        name, F.when(F.size(words) >= K, F.array_compact(F.transform(F.sequence(F.lit(0), F.size(words) - K), chosen)))
    )
    return found.withColumn(
        name, F.when(F.size(name) > 0, F.col(name)).otherwise(F.slice(whole, 1, F.when(F.size(words) > 0, 1).otherwise(0)))
    ).drop("_words", "_inner")


def hashes(anchors: Column) -> Column:
    """The hashes of anchors, in text order."""
    return F.transform(anchors, lambda a: a["hash"])


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity, from 0 to 1, of two arrays of anchor hashes."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / both)


def as_text(values: Column) -> Column:
    """A digest of all anchor hashes of a text; empty without any."""
    return F.when(F.size(values) > 0, F.sha2(F.array_join(values.cast("array<string>"), " "), 256)).otherwise("")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` for each row of ``docs``."""
    found = with_anchors(docs.select("doc_id", text_of().alias("text")), F.col("text"), "anchors")
    return found.select("doc_id", as_text(hashes(F.col("anchors"))).alias("fingerprint"))


def anchor_table(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, position, hash)``: every anchor of every row of ``docs``, stored."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_of().alias("text"))
    # The outer form keeps Spark from testing for empty lists first, which would compute them anew for every word.
    found = with_anchors(rows, F.col("text"), "anchors").select("row", "doc_id", F.inline_outer("anchors"))
    return store(found.where("hash IS NOT NULL"))


def shared_passages(anchors: DataFrame, others: DataFrame) -> DataFrame:
    """Passages that texts of two anchor tables share.

    Returns ``doc_id`` and ``other_id``, ``position`` and ``other_position``
    (the words at which the first common anchor begins), ``words`` (from there to
    the end of the last one) and ``anchors``, the number of common anchors. Common
    anchors of two texts at the same distance make one row.
    """
    a, b = anchors.alias("a"), others.alias("b")
    return (
        a.join(b, F.col("a.hash") == F.col("b.hash"))
        .groupBy("a.row", "b.row", (F.col("b.position") - F.col("a.position")).alias("offset"))
        .agg(
            F.first("a.doc_id").alias("doc_id"), F.first("b.doc_id").alias("other_id"), F.min("a.position").alias("position"),
            F.max("a.position").alias("last"), F.count("*").alias("anchors"),
        )
        .select(
            "doc_id", "other_id", "position", (F.col("position") + F.col("offset")).alias("other_position"),
            (F.col("last") - F.col("position") + K).alias("words"), "anchors",
        )
    )


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with ``next_<column>``: the values of the row that follows by ``doc_id``; the first follows the last.

    Rows are grouped in blocks of neighbouring ids, and the first row of a
    block also visits the block before, so no task sorts more than a block.
    Rows without a ``doc_id`` are left out.
    """
    known = docs.where("doc_id IS NOT NULL")
    low, high, rows = known.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, (high - low + 1) * ROWS_IN_BLOCK // rows) if rows else 1
    block = F.floor((F.col("doc_id") - F.lit(low or 0)) / F.lit(width))
    firsts = with_rank(known.groupBy(block.alias("block")).agg(F.min("doc_id").alias("first")), [F.col("block")])
    firsts = store(firsts)
    blocks = firsts.count()
    visits = firsts.select("first", F.pmod(F.col("rank") - 1, F.lit(max(1, blocks))).alias("host")).join(
        firsts.select(F.col("rank").alias("host"), F.col("block").alias("visited")), "host"
    )
    visits = visits.select(F.col("first").alias("_first"), "visited")
    if blocks <= SENT_BLOCKS:
        visits = F.broadcast(visits)
    placed = known.join(visits, F.col("doc_id") == F.col("_first"), "left")
    spread = placed.withColumn("_at", F.explode_outer(F.array_compact(F.array(
        F.struct(block.alias("block"), F.lit(0).alias("guest")),
        F.when(F.col("visited").isNotNull(), F.struct(F.col("visited").alias("block"), F.lit(1).alias("guest"))),
    ))))
    order = Window.partitionBy("_at.block").orderBy("_at.guest", "doc_id")
    return spread.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("_at.guest = 0").drop(
        "_at", "_first", "visited"
    )


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one, for each row of ``docs``.

    The edited text has its last quarter of code points replaced by the
    beginning of the next document. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, the likeness of the fingerprint to those of the edited
    text and of the next document.
    """
    followed = with_next(docs.select("doc_id", text_of().alias("text")), "text")
    n = F.length("text")
    changed = F.floor(n / 4).cast("int")
    found = followed.select(
        "doc_id", n.cast("bigint").alias("n_chars"), "text", "next_text",
        F.concat(F.substring("text", F.lit(1), n - changed), F.substring("next_text", F.lit(1), changed)).alias("edited"),
    )
    # Anchors are found after the shuffle, which then carries texts only.
    for text, name in (("text", "own"), ("next_text", "next_own"), ("edited", "other")):
        found = with_anchors(found, F.col(text), name).withColumn(name, hashes(F.col(name)))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
