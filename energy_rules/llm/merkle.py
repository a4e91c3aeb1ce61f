"""A Merkle tree over the rows of a dataset, and proofs that single rows belong to it.

Every row is a leaf, the SHA-256 of its fields. The leaves of a language, in the
order of ``doc_id``, form a tree in which every two neighbours (the last may be
alone) are hashed to their parent; the languages' roots form one more tree, whose
root stands for the whole dataset. Hashes are hexadecimal text.

The built tree is stored as node rows. A row links a node to its ancestor
:data:`STEP` levels up and holds the siblings met on the way, so a block of
``2 ** STEP`` nodes is hashed in one task and the tree of any number of rows has a
handful of stored layers. To prove rows, a recursive query starts with every leaf's
own link and climbs link by link, adding siblings and folding the hash, until it
arrives at the root. Above the leaves there is one node for 256 of them, so these
nodes can be sent to every task and the climbing rows stay where they are.

Defined cases: a NULL field is hashed as ``-``, others with their length, so no two
different rows are hashed alike; a missing language is a language of its own and
comes first, as do rows without a ``doc_id``; rows that share an id are ordered by
their hashes; an empty dataset has no proofs; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_rules.llm.common import store, with_rank

STEP = 8
#: Languages are sent to every task up to this number (under 100 bytes each), and joined by shuffle beyond.
SENT_LANGUAGES = 100_000
#: Nodes above the leaves are sent to every task up to this number (under 1 kB each), and joined by shuffle beyond.
SENT_NODES = 100_000
_LAYER = 1 << 48
_TOP = 64

_FOLDED = """aggregate(n.path, {hash}, (hash, s) -> sha2(
        CASE WHEN s.sibling IS NULL THEN hash WHEN s.before THEN concat(lower(hex(s.sibling)), hash)
             ELSE concat(hash, lower(hex(s.sibling))) END, 256))"""
_MET = "aggregate(n.path, {siblings}, (met, s) -> concat(met, coalesce(s.sibling, X'')))"
_CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT n.doc_id, unhex(n.leaf) AS leaf, unhex({_FOLDED.format(hash="n.claimed")}) AS folded, n.parent AS node,
           {_MET.format(siblings="X''")} AS siblings, CASE WHEN n.is_subroot THEN unhex(n.reached) ELSE X'' END AS subroot
    FROM {{leaves}} n
    UNION ALL
    SELECT c.doc_id, c.leaf, unhex({_FOLDED.format(hash="lower(hex(c.folded))")}), n.parent,
           {_MET.format(siblings="c.siblings")}, CASE WHEN n.is_subroot THEN unhex(n.reached) ELSE c.subroot END
    FROM climb c JOIN {{nodes}} n ON c.node = n.node
)
SELECT doc_id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, lower(hex(folded)) AS folded, siblings
FROM climb WHERE node = {{root_node}}
"""


def row_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its UTF-8 length and value, or ``-`` if NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def document_hash(n_chars: Column | None = None) -> Column:
    """The leaf of a row of ``documents``, or the one it would have with another ``n_chars``."""
    return row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") if n_chars is None else n_chars, F.col("text"))


def _parents(level: Column) -> Column:
    """Hashes of every two neighbours of a level; the last may be alone."""
    return F.transform(
        F.sequence(F.lit(0), F.ceil(F.size(level) / 2).cast("int") - 1),
        lambda i: F.sha2(F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256),
    )


def _up_to(last: Column) -> Column:
    """0, 1, ... below ``last``; nothing for 0."""
    return F.slice(F.sequence(F.lit(0), last), F.lit(1), last)


def _blocks(nodes: DataFrame, layer: int, step: int) -> DataFrame:
    """Climb up to ``step`` levels: one row per block of neighbouring ``nodes`` (tree, width, place, node, hash).

    A tree of ``width`` nodes that fits into one block is climbed to its root. Other columns stay with their node.
    """
    kept = [c for c in nodes.columns if c not in ("tree", "width", "place")]
    run = F.array_sort(F.collect_list(F.struct("place", *kept)))
    levels_up = F.when(F.col("width") > 1 << step, step).when(F.col("width") == 1, 0).otherwise(F.length(F.bin(F.col("width") - 1)))
    grouped = nodes.groupBy("tree", "width", F.shiftright("place", step).alias("block")).agg(run.alias("run")).select(
        "*", levels_up.alias("up"), F.transform("run", lambda n: n["hash"]).alias("hashes")
    )
    levels = F.aggregate(
        _up_to(F.col("up")), F.array("hashes"), lambda built, _: F.concat(built, F.array(_parents(F.element_at(built, -1))))
    )

    def path(at: Column) -> Column:
        def met(level: Column) -> Column:
            place = F.floor(at / F.pow(F.lit(2), level)).cast("int")
            sibling = F.get(F.get("levels", level), place.bitwiseXOR(F.lit(1)))
            return F.struct(F.unhex(sibling).alias("sibling"), (place % 2 == 1).alias("before"))

        return F.transform(_up_to(F.col("up")), met)

    return grouped.withColumn("levels", levels).select(
        "tree", "width", "block",
        F.get(F.element_at("levels", -1), F.lit(0)).alias("reached"),
        (F.get("run", F.lit(0))["node"] % _LAYER + (layer + 1) * _LAYER).alias("parent"),
        F.transform("run", lambda n, i: F.struct(*[n[c].alias(c) for c in kept if c != "hash"], path(i).alias("path"))).alias("members"),
    )


def _climbed(nodes: DataFrame, widest: int, layer: int, step: int) -> tuple[list[DataFrame], DataFrame]:
    """The stored blocks of all layers of some trees, and ``(tree, node, hash)`` of the roots."""
    layers, roots = [], None
    while True:
        blocks = store(_blocks(nodes, layer, step))
        layers.append(blocks)
        done = blocks.where(F.col("width") <= 1 << step).select("tree", F.col("parent").alias("node"), F.col("reached").alias("hash"))
        roots = done if roots is None else roots.unionByName(done)
        if widest <= 1 << step:
            return layers, roots
        widest = -(-widest >> step)
        nodes = blocks.where(F.col("width") > 1 << step).select(
            "tree", F.ceil(F.col("width") / (1 << step)).alias("width"), F.col("block").alias("place"), F.col("parent").alias("node"),
            F.col("reached").alias("hash"),
        )
        layer += 1


def proofs(leaves: DataFrame, step: int = STEP) -> DataFrame:
    """Build the tree of ``leaves`` and climb it from every one of them.

    ``leaves`` has ``doc_id``, ``lang``, ``leaf`` (the stored row's hash) and
    ``claimed``, the hash of the row as it is now. Returns ``doc_id``, ``leaf``,
    ``subroot`` (its language's root), ``root``, ``siblings`` (the hashes needed to
    prove the leaf, from bottom to top, as bytes), ``folded`` (the root that the
    claimed hash leads to) and ``verified``, whether that is the root.
    """
    spark = leaves.sparkSession
    ranked = with_rank(leaves.select("doc_id", "lang", "leaf", "claimed"), [F.col("lang"), F.col("doc_id"), F.col("leaf")])
    languages = store(ranked.groupBy("lang").agg(F.min("rank").alias("tree"), F.count("*").alias("width")).withColumnRenamed("lang", "name"))
    count, widest = languages.agg(F.count("*"), F.max("width")).first()
    if not count:
        return ranked.select("doc_id", "leaf", *[F.lit("").alias(c) for c in ("subroot", "root")], F.lit(b"").alias("siblings"),
                             F.lit("").alias("folded"), F.lit(True).alias("verified"))
    placed = ranked.join(F.broadcast(languages) if count <= SENT_LANGUAGES else languages, F.col("lang").eqNullSafe(F.col("name")))
    layers, subroots = _climbed(
        placed.select(
            "tree", "width", (F.col("rank") - F.col("tree")).alias("place"), F.col("rank").alias("node"), F.col("leaf").alias("hash"),
            "doc_id", "leaf", "claimed",
        ),
        widest, 0, step,
    )
    top = with_rank(subroots, [F.col("tree")], "place").select(F.lit(-1).alias("tree"), F.lit(count).alias("width"), "place", "node", "hash")
    top_layers, roots = _climbed(top, count, _TOP, step)
    root = roots.first()

    def links(blocks: DataFrame, of_language: bool) -> DataFrame:
        ends = F.lit(of_language) & (F.col("width") <= 1 << step)
        return blocks.select("parent", "reached", ends.alias("is_subroot"), F.inline("members"))

    nodes = links(top_layers[0], False)
    for blocks, of_language in [(b, True) for b in layers[1:]] + [(b, False) for b in top_layers[1:]]:
        nodes = nodes.unionByName(links(blocks, of_language))
    if nodes.count() <= SENT_NODES:
        nodes = F.broadcast(nodes)
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # every leaf takes a row per layer
    try:
        climbed = store(spark.sql(_CLIMB, leaves=links(layers[0], True), nodes=nodes, root_node=root["node"]))
    finally:
        spark.conf.set(limit, before)
    return climbed.select(
        "doc_id", "leaf", "subroot", F.lit(root["hash"]).alias("root"), "siblings", "folded", (F.col("folded") == root["hash"]).alias("verified")
    )
