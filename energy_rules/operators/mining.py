"""Frequent itemsets, association rules, rule pruning and ranking.

Two itemset miners share one output shape ``(group..., items, freq)``:

* :func:`fpgrowth_itemsets` runs Spark ML's parallel FP-Growth on one set of
  baskets (one app, one file). Its result is materialized with a reliable
  checkpoint, because FP-Growth's output is lazy and would otherwise re-mine
  on every use.
* :func:`grouped_itemsets` mines many basket sets at once (every app, every
  request, every exclusion set). Each group is mined by tasks of its own, a
  large group in slices: an itemset that is frequent in the group is at least
  as frequent in some slice, so the slices name the candidates, and a second
  pass over the large groups counts these exactly. Where one basket is enough,
  the slices' own counts are complete and are only summed.

Rules, pruning and ranking are joins and windows on top of either.
A threshold ``min_support`` needs ``ceil(min_support * n)`` baskets, in double
arithmetic, where ``n`` counts every basket of the group, empty ones included.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from energy_rules.config import ensure_checkpoint_dir, materialize, store

TARGET_PREFIX = "rate="
SLICE_ROWS = 1 << 18
PACKED_BITS = 6

# A basket travels as one text and one number. Text: items separated by _NEXT, _NONE for a missing one. Both signs are escaped inside items.
# Number: for each feature whose items are known beforehand, the position of its item from 1 (0: none) in PACKED_BITS bits.
_NEXT, _NONE = "\x1f", "\x1e"
_FOUND = "_gid long, items array<string>, freq long"


def _num(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def min_count(min_support, n: Column) -> Column:
    """Smallest frequent count: ``ceil(min_support * n)`` in doubles, and at least one basket."""
    return F.greatest(F.ceil(_num(min_support) * n.cast("double")), F.lit(1).cast("long"))


def fpgrowth_itemsets(baskets: DataFrame, min_support: float, num_partitions: int | None = None) -> tuple[DataFrame, int, int]:
    """Mine one basket set with FP-Growth.

    Returns ``(itemsets, n, milliseconds)``: itemsets as ``(items sorted, freq)``
    checkpointed to shared storage, the basket count and the mining time.
    """
    from pyspark.ml.fpm import FPGrowth

    if not 0.0 <= min_support <= 1.0:
        raise ValueError(f"min_support must lie in [0, 1], got {min_support}")
    ensure_checkpoint_dir(baskets.sparkSession)
    items = baskets.select("items")
    start = time.monotonic()
    fp = FPGrowth(itemsCol="items", minSupport=float(min_support), minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(int(num_partitions))
    model = fp.fit(items)
    itemsets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))
    itemsets = materialize(itemsets)
    elapsed = int((time.monotonic() - start) * 1000)
    n = items.count()
    return itemsets, n, elapsed


_PROPER_SUBSETS = (
    "transform(sequence(1, shiftleft(1, size(antecedent)) - 2), "
    "m -> filter(antecedent, (x, i) -> (shiftright(m, i) & 1) = 1))"
)
_ONE_LESS = "transform(antecedent, x -> array_remove(antecedent, x))"


def grouped_itemsets(item_rows: DataFrame, group_cols: Sequence[str], item_cols: Sequence[str], min_support,
                     slice_rows: int = SLICE_ROWS, packed: Column | None = None, packed_items: Sequence[Sequence[str]] = ()) -> DataFrame:
    """Frequent itemsets of every group: ``(group..., items, freq, n)``.

    ``item_rows`` holds one row per basket with one column per feature
    (``item_cols``), NULL where the basket has no item of that feature.
    ``min_support`` is a number or a column constant per group. A task holds
    about ``slice_rows`` baskets at a time. Features whose items are known
    beforehand can come as numbers instead, all in one (:func:`pack`):
    ``packed_items`` lists the items of each.
    """
    keys = list(group_cols)
    support_col = min_support if isinstance(min_support, Column) else F.lit(float(min_support))
    with_support = item_rows.withColumn("_support", support_col)
    counts = with_support.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("_support").alias("_support"))
    groups = store(counts.select(
        *keys, "n", min_count(F.col("_support"), F.col("n")).alias("_min"), F.monotonically_increasing_id().alias("_gid"),
        F.ceil(F.col("n") / F.lit(slice_rows)).alias("_slices"),
    ))
    baskets = with_support.join(groups, keys).select(
        "_gid", "n", "_min", "_slices", F.pmod(F.monotonically_increasing_id(), "_slices").alias("_slice"),
        _basket_text(item_cols).alias("basket"), (F.lit(0) if packed is None else packed).cast("long").alias("packed"))
    mined = store(baskets.groupBy("_gid", "_slice").applyInArrow(lambda part: _mine_slice(packed_items, part), _FOUND))
    sliced = groups.where("_slices > 1")
    if not sliced.isEmpty():
        parts = mined.join(sliced.where("_min = 1").select("_gid"), "_gid")
        # A group that asks for one basket has every itemset of every slice listed with its count.
        large = sliced.where("_min > 1")
        if not large.isEmpty():
            candidates = mined.join(large, "_gid").select("_gid", "items", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice")).distinct()
            parts = parts.unionByName(baskets.where("_slices > 1 AND _min > 1").groupBy("_gid", "_slice").cogroup(
                candidates.groupBy("_gid", "_slice")).applyInArrow(lambda part, sets: _count_candidates(packed_items, part, sets), _FOUND))
        mined = mined.join(sliced, "_gid", "left_anti").unionByName(
            store(parts.groupBy("_gid", "items").agg(F.sum("freq").alias("freq"))))
    return mined.join(groups, "_gid").where(F.col("freq") >= F.col("_min")).select(*keys, "items", "freq", "n")


def pack(numbers: Sequence[Column]) -> Column:
    """One number for the item positions of several features; the sum of packs with no feature in common packs them all."""
    return reduce(lambda a, b: a + b, [F.shiftleft(n.cast("long"), PACKED_BITS * i) for i, n in enumerate(numbers)])


def _basket_text(item_cols: Sequence[str]) -> Column:
    def escaped(item: Column) -> Column:
        text = F.replace(F.replace(item, F.lit(_NONE), F.lit(_NONE + "0")), F.lit(_NEXT), F.lit(_NONE + "1"))
        return F.coalesce(text, F.lit(_NONE))

    # No higher-order function: Spark would interpret it, and the making of the items with it, for every basket.
    return F.concat_ws(_NEXT, *[escaped(F.col(c)) for c in item_cols])


def _mine_slice(packed_items: Sequence[Sequence[str]], baskets: pa.Table) -> pa.Table:
    """Itemsets whose share of the slice is at least the share that the group asks for."""
    n, least = baskets["n"][0].as_py(), baskets["_min"][0].as_py()
    return _itemsets(packed_items, baskets, lambda sets, freq, names: freq * n >= least * baskets.num_rows)


def _count_candidates(packed_items: Sequence[Sequence[str]], baskets: pa.Table, candidates: pa.Table) -> pa.Table:
    """How many baskets of the slice hold each candidate. Every subset of a candidate is one too."""
    if not baskets.num_rows:
        return pa.table({"_gid": pa.array([], pa.int64()), "items": pa.array([], pa.list_(pa.string())), "freq": pa.array([], pa.int64())})
    wanted = {tuple(items) for items in candidates["items"].to_pylist()}

    def keep(sets: np.ndarray, freq: np.ndarray, names: list[str]) -> np.ndarray:
        return np.fromiter((tuple(names[i] for i in sorted(s)) in wanted for s in sets.tolist()), bool, len(sets))

    return _itemsets(packed_items, baskets, keep)


def _itemsets(packed_items: Sequence[Sequence[str]], baskets: pa.Table,
              keep: Callable[[np.ndarray, np.ndarray, list[str]], np.ndarray]) -> pa.Table:
    """``(_gid, items sorted, freq)`` of the itemsets that ``keep`` chooses, given their item numbers and counts."""
    texts = baskets["basket"].combine_chunks().dictionary_encode()
    packs, pack_at = np.unique(baskets["packed"].to_numpy(), return_inverse=True)
    both, times = np.unique(pack_at * len(texts.dictionary) + texts.indices.to_numpy(), return_counts=True)
    packs, text_at = packs[both // len(texts.dictionary)], both % len(texts.dictionary)
    items = pc.split_pattern(texts.dictionary, _NEXT).flatten().dictionary_encode()
    names = [None if x == _NONE else x.replace(_NONE + "1", _NEXT).replace(_NONE + "0", _NONE) for x in items.dictionary.to_pylist()]
    ordered = sorted({x for x in names if x is not None}.union(*packed_items))  # by code point, as Spark sorts
    number = {x: i for i, x in enumerate(ordered)} | {None: -1}
    spelled = np.array([number[x] for x in names])[items.indices.to_numpy()].reshape(len(texts.dictionary), -1)[text_at]
    codes = np.column_stack([
        *[np.array([-1, *[number[x] for x in known]])[(packs >> (PACKED_BITS * i)) & ((1 << PACKED_BITS) - 1)] for i, known in enumerate(packed_items)],
        spelled,
    ])
    sets, freqs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    sizes = [np.empty(0, np.int64)]
    for found, freq in _grow(codes, times, len(ordered), lambda found, freq: keep(found, freq, ordered)):
        sets.append(np.sort(found, axis=1).ravel())
        sizes.append(np.full(len(found), found.shape[1]))
        freqs.append(freq)
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    values = pa.array(ordered, pa.string()).take(pa.array(np.concatenate(sets)))
    freq = np.concatenate(freqs)
    gid = baskets["_gid"][0].as_py()
    return pa.table({
        "_gid": pa.array(np.full(len(freq), gid)), "items": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), "freq": pa.array(freq),
    })


def _grow(codes: np.ndarray, times: np.ndarray, width: int, keep) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Extend kept itemsets feature by feature; only the rows that hold a kept itemset are counted further.

    ``codes`` has a row per distinct basket and a column per feature (-1: no item), ``times`` how often each occurs.
    """
    features = np.ascontiguousarray(codes.T)
    pending = [(0, np.arange(len(times)), np.zeros(len(times), np.int64), np.empty((1, 0), np.int64))]
    while pending:
        first, rows, held, sets = pending.pop()  # rows[i] holds the itemset sets[held[i]]
        for feature in range(first, len(features)):
            item = features[feature][rows]
            has = item >= 0
            members, key = rows[has], held[has] * width + item[has]
            if len(sets) * width <= 4 * len(key) + 1024:
                freq = np.bincount(key, times[members], len(sets) * width).astype(np.int64)
                found = np.flatnonzero(freq)
                place = np.zeros(len(freq), np.int64)
                place[found] = np.arange(len(found))
                at, freq = place[key], freq[found]
            else:
                found, at = np.unique(key, return_inverse=True)
                freq = np.bincount(at, times[members], len(found)).astype(np.int64)
            grown = np.column_stack([sets[found // width], found % width])
            kept = keep(grown, freq)
            if not kept.any():
                continue
            yield grown[kept], freq[kept]
            if feature + 1 < len(features):
                inside = kept[at]
                pending.append((feature + 1, members[inside], (np.cumsum(kept) - 1)[at[inside]], grown[kept]))


def holds_feature(items: Column, features: Column) -> Column:
    """Whether an itemset has an item of any of the named features; drain-rate items always stay."""
    return F.exists(
        items, lambda i: ~i.startswith(TARGET_PREFIX) & F.coalesce(F.array_contains(features, F.substring_index(i, "=", 1)), F.lit(False))
    )


def _join_items(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equality join on columns that hold item lists. Rows are sorted by a hash first, as comparing lists is slow."""
    hashed = F.xxhash64(*[c for c in on if c != "confidence"])
    return left.withColumn("_hash", hashed).join(right.withColumn("_hash", hashed), ["_hash", *on], how).drop("_hash")


def association_rules(
    itemsets: DataFrame,
    n,
    min_confidence,
    group_cols: Sequence[str] = (),
    consequent_prefix: str | None = None,
) -> DataFrame:
    """Single-consequent rules ``(group..., antecedent, consequent, confidence, support, lift)``.

    For a frequent itemset S and item x in S (|S| >= 2) the rule ``S - x => x``
    has confidence ``freq(S) / freq(S - x)``; it is kept at or above
    ``min_confidence``. ``n`` is the basket count, a number or a column of
    ``itemsets``. With ``consequent_prefix`` only consequents with that
    prefix are derived.
    """
    keys = list(group_cols)
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    sets = itemsets.withColumn("_n", n_col.cast("double"))
    if isinstance(min_confidence, Column):
        sets = sets.withColumn("_min_conf", min_confidence)
    else:
        sets = sets.withColumn("_min_conf", F.lit(float(min_confidence)))
    candidates = sets.where(F.size("items") >= 2).select(*keys, "items", "freq", "_n", "_min_conf", F.explode("items").alias("consequent"))
    if consequent_prefix is not None:
        candidates = candidates.where(F.col("consequent").startswith(consequent_prefix))
    candidates = candidates.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    antecedents = itemsets.select(*keys, F.col("items").alias("antecedent"), F.col("freq").alias("ant_freq"))
    found = _join_items(candidates, antecedents, keys + ["antecedent"])
    singles = itemsets.where(F.size("items") == 1).select(*keys, F.get(F.col("items"), 0).alias("consequent"), F.col("freq").alias("item_freq"))
    confidence = F.col("freq").cast("double") / F.col("ant_freq").cast("double")
    return (
        found.join(singles, keys + ["consequent"])
        .withColumn("confidence", confidence)
        .where(F.col("confidence") >= F.col("_min_conf"))
        .select(
            *keys,
            "antecedent",
            "consequent",
            "confidence",
            (F.col("freq").cast("double") / F.col("_n")).alias("support"),
            (F.col("confidence") / (F.col("item_freq").cast("double") / F.col("_n"))).alias("lift"),
        )
    )


def target_rules(rules: DataFrame, prefix: str = TARGET_PREFIX) -> DataFrame:
    """Rules whose consequent predicts a drain-rate bucket."""
    return rules.where(F.col("consequent").startswith(prefix))


def prune_rules(rules: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Drop a rule when a rule with the same consequent, exactly the same confidence and a proper
    subset of its antecedent exists.

    Subsets are looked up by equality on ``(group, consequent, confidence,
    subset)``, so no group of rules is compared pair by pair and a common
    confidence such as 1.0 is no hot key. Subsets with one item less come
    first: they drop most rules, and all subsets are needed only of the rest.
    A dropped rule needs no lookup, as the rule that dropped it stands in for it.
    """
    keys = list(group_cols)
    rules = store(rules)
    shortest = store(_without_dominated(rules, _ONE_LESS, keys))
    return _without_dominated(shortest, _PROPER_SUBSETS, keys)


def _without_dominated(rules: DataFrame, subsets: str, keys: list[str]) -> DataFrame:
    rule_keys = keys + ["consequent", "confidence"]
    exploded = rules.where(F.size("antecedent") >= 2).select(*rule_keys, "antecedent", F.explode(F.expr(subsets)).alias("sub"))
    general = rules.select(*rule_keys, F.col("antecedent").alias("sub"))
    dominated = _join_items(exploded, general, rule_keys + ["sub"], "left_semi").select(*keys, "consequent", "antecedent").distinct()
    return _join_items(rules, dominated, keys + ["consequent", "antecedent"], "left_anti")


def rank_rules(rules: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``position`` 1, 2, ... by confidence descending, consequent, then antecedent item by item.

    Without groups the window holds one app's rules, whose number is bounded
    by the feature spec and the support threshold, not by the data volume.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.desc("confidence"), F.asc("consequent"), F.asc("antecedent"))
    return rules.withColumn("position", F.row_number().over(w).cast("long"))
