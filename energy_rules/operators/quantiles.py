"""Equal-frequency cut points, exact or approximate, for any number of groups.

Cut ``i`` of a feature with ``b`` buckets and ``n`` population values is the
value at 1-based rank ``ceil(((1.0 / b) * i) * n)`` in ascending order.

Exact cuts are found without gathering a population in one place:

1. One aggregation sketches every (group, feature) population with
   ``percentile_approx`` and brackets each target rank between two sketch
   values a few rank-errors below and above it.
2. One more pass counts, per target, the values below the bracket and keeps
   the distinct values inside it with their multiplicities. Only the
   bracket (about ``4 n / accuracy`` values) is ranked with a window.
3. A bracket that missed its rank (the sketch broke its error bound) is
   redone over the whole population of that group and feature. The join
   against the, normally empty, set of missed targets is dropped at run time
   by adaptive execution.

Cuts of many groups come from value counts instead (:func:`_cuts_by_group`): every
task counts its own values, so a group that is in most rows is reduced before
anything is joined or moved, and the population is read once. The counted values
are sorted by range, which spreads a large group over many tasks; each of
them counts on from where the one before it ended.

Approximate cuts are the sketch values themselves, within ``n / accuracy``
ranks of the exact ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from energy_rules.config import store
from energy_rules.functions.features import DEFAULT_FEATURES, Feature, NumericFeature, cut_features

DEFAULT_ACCURACY = 10000


def population(df: DataFrame, features: Sequence[Feature] = DEFAULT_FEATURES, group_cols: Sequence[str] = ()) -> DataFrame:
    """Long table ``(group..., feature, buckets, value)`` of the values that feed each feature's cuts."""
    feats = cut_features(features)
    if not feats:
        raise ValueError("no feature with cut points")
    rows = [
        F.struct(
            F.lit(f.prefix).alias("feature"),
            F.lit(f.buckets).alias("buckets"),
            F.when(f.bucketed(F.col(f.column)), F.col(f.column).cast("double")).alias("value"),
        )
        for f in feats
    ]
    return df.select(*group_cols, F.inline(F.array(*rows))).where(F.col("value").isNotNull())


def _positions(buckets: int) -> list[float]:
    return [(1.0 / buckets) * i for i in range(1, buckets)]


def _clamp(p: float) -> float:
    return min(1.0, max(0.0, p))


def _by_buckets(bucket_values: Sequence[int], make) -> Column:
    """``CASE buckets WHEN b THEN make(b) ... END``."""
    expr = None
    for b in bucket_values:
        expr = F.when(F.col("buckets") == b, make(b)) if expr is None else expr.when(F.col("buckets") == b, make(b))
    return expr


def _feature_grid(df: DataFrame, feats: Sequence[NumericFeature], group_cols: Sequence[str]) -> DataFrame:
    """Every (group, feature) pair, so empty populations still give a row."""
    names = F.explode(F.array(*[F.lit(f.prefix) for f in feats])).alias("feature")
    if group_cols:
        return df.select(*group_cols).distinct().select(*group_cols, names)
    spark = df.sparkSession
    return spark.createDataFrame([(f.prefix,) for f in feats], "feature string")


def fit_cuts(
    df: DataFrame,
    features: Sequence[Feature] = DEFAULT_FEATURES,
    group_cols: Sequence[str] = (),
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
    fallback: bool = True,
    with_counts: bool = False,
) -> DataFrame:
    """Cut points per (group, feature): ``(group..., feature, cuts ARRAY<DOUBLE>)``.

    Only features with cut points get a row; an empty population gives an
    empty array. With ``exact=False`` every cut is within ``n / accuracy``
    ranks of the exact one. ``fallback=False`` leaves out the redo of
    missed brackets (a target then lacks its cut; callers that collect the
    result can check ``n`` from ``with_counts`` and redo). ``with_counts``
    adds the population size ``n``.
    """
    feats = cut_features(features)
    if group_cols and exact:
        return _cuts_by_group(df, feats, list(group_cols), with_counts)
    pop = population(df, feats, group_cols)
    keys = [*group_cols, "feature"]
    bucket_values = sorted({f.buckets for f in feats})
    delta = 2.0 / accuracy

    probs = set()
    for b in bucket_values:
        for p in _positions(b):
            probs.add(p)
            if exact:
                probs.update((_clamp(p - delta), _clamp(p + delta)))
    probs = sorted(probs)
    at = {p: k for k, p in enumerate(probs)}

    stats = pop.groupBy(*keys, "buckets").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", probs, accuracy).alias("sketch"),
    )
    grid = _feature_grid(df, feats, group_cols)

    if not exact:
        cuts = stats.select(
            *keys,
            _by_buckets(bucket_values, lambda b: F.array(*[F.col("sketch")[at[p]] for p in _positions(b)])).alias("cuts"),
        )
        return _complete(grid, cuts, keys, stats if with_counts else None)

    nt = max(bucket_values) - 1
    n = F.col("n").cast("double")
    brackets = stats.select(
        *keys,
        _by_buckets(bucket_values, lambda b: F.array(*[F.col("sketch")[at[_clamp(p - delta)]] for p in _positions(b)])).alias("lo"),
        _by_buckets(bucket_values, lambda b: F.array(*[F.col("sketch")[at[_clamp(p + delta)]] for p in _positions(b)])).alias("hi"),
        _by_buckets(bucket_values, lambda b: F.array(*[F.ceil(F.lit(p) * n) for p in _positions(b)])).alias("rank"),
    )

    value = F.col("value")
    lo_i = [F.get(F.col("lo"), i) for i in range(nt)]
    hi_i = [F.get(F.col("hi"), i) for i in range(nt)]
    at_or_above_lo = reduce(lambda a, b: a + b, [F.when(lo <= value, 1).otherwise(0) for lo in lo_i])
    in_band = reduce(lambda a, b: a | b, [(value >= lo) & (value <= hi) for lo, hi in zip(lo_i, hi_i)])

    # Pass 2: one scan gives both the count below every bracket and the bracket contents.
    # The brackets, a row for each feature, are sent to the values, which stay where they are read.
    histogram = (
        pop.join(F.broadcast(brackets.select(*keys, "lo", "hi")), keys)
        .groupBy(*keys, at_or_above_lo.alias("k"), F.when(in_band, value).alias("v"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    below = histogram.groupBy(*keys).agg(
        F.array(*[F.sum(F.when(F.col("k") <= i, F.col("cnt")).otherwise(0)) for i in range(nt)]).alias("below")
    )
    targets = brackets.join(below, keys, "left").select(
        *keys, "lo", "hi", "rank",
        F.coalesce(F.col("below"), F.array(*[F.lit(0).cast("long")] * nt)).alias("below"),
    )
    band = (
        histogram.where(F.col("v").isNotNull())
        .join(F.broadcast(targets), keys)
        .select(
            *keys, "v", "cnt", "below", "rank",
            F.explode(F.array_compact(F.array(*[
                F.when((F.col("v") >= lo) & (F.col("v") <= hi), F.lit(i)) for i, (lo, hi) in enumerate(zip(lo_i, hi_i))
            ]))).alias("t"),
        )
        .select(*keys, "t", "v", "cnt", F.get("below", F.col("t")).alias("below"), F.get("rank", F.col("t")).alias("rank"))
    )
    picked = _first_reaching(band, keys)
    # Targets whose bracket did not contain their rank are redone over the whole population.
    missed = (
        targets.select(*keys, "rank", "below", F.posexplode(F.col("rank")).alias("t", "r"))
        .join(picked.select(*keys, "t", F.lit(True).alias("ok")), [*keys, "t"], "left")
        .where(F.col("ok").isNull())
        .select(*keys, "t", F.col("r").alias("rank"))
    )
    redo = (
        pop.join(F.broadcast(missed), keys)
        .groupBy(*keys, "t", "rank", F.col("value").alias("v"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(*keys, "t", "v", "cnt", F.lit(0).cast("long").alias("below"), "rank")
    )
    found = picked.unionByName(_first_reaching(redo, keys)) if fallback else picked
    cuts = found.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("t", "cut"))), lambda s: s["cut"]).alias("cuts")
    )
    return _complete(grid, cuts, keys, stats if with_counts else None)


def _cuts_by_group(df: DataFrame, feats: Sequence[NumericFeature], group_cols: list[str], with_counts: bool) -> DataFrame:
    """Exact cuts of every group from counted values."""
    keys = [*group_cols, "feature"]
    counted = population(df, feats, group_cols).groupBy(*keys, "buckets", "value").agg(F.count(F.lit(1)).alias("cnt"))
    # A group without any value still needs its rows of empty cuts, so groups are counted along with the values.
    groups = df.select(*group_cols).distinct()
    grid = groups.select(*group_cols, F.explode(F.array(*[F.lit(f.prefix) for f in feats])).alias("feature"))
    placed = store(
        counted.repartitionByRange(*[F.col(c) for c in (*keys, "value")]).withColumn("_part", F.spark_partition_id())
    )
    # One row per group and partition that holds some of it.
    pieces = placed.groupBy(*keys, "buckets", "_part").agg(F.sum("cnt").alias("_size"))
    group = Window.partitionBy(*keys)
    starts = pieces.select(
        *keys, "_part", F.coalesce(F.sum("_size").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_size").over(group).alias("n"),
    )
    buckets = sorted({f.buckets for f in feats})
    ranks = _by_buckets(buckets, lambda b: F.array(*[F.ceil(F.lit(p) * F.col("n").cast("double")) for p in _positions(b)]))
    so_far = Window.partitionBy(*keys, "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.col("_start") + F.sum("cnt").over(so_far)
    names = {c: f"{c}_of_start" for c in (*keys, "_part")}
    hits = (
        placed.join(starts.withColumnsRenamed(names), [F.col(c).eqNullSafe(F.col(name)) for c, name in names.items()]).drop(*names.values())
        .withColumn("_reached", reached)
        .withColumn("_ranks", F.filter(ranks, lambda r: (r <= F.col("_reached")) & (r > F.col("_reached") - F.col("cnt"))))
        .where(F.size("_ranks") > 0)
    )
    cuts = hits.groupBy(*keys, "buckets", "n").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("value", F.size("_ranks").alias("times")))), lambda v: F.array_repeat(v["value"], v["times"])
    )).alias("cuts"))
    return _complete(grid, cuts.select(*keys, "cuts"), keys, cuts if with_counts else None)


def _first_reaching(band: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per target, the smallest band value whose cumulative rank reaches the target rank.

    A target qualifies only when fewer than ``rank`` values lie below its band.
    """
    w = Window.partitionBy(*keys, "t").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        band.where(F.col("below") < F.col("rank"))
        .withColumn("reached", F.col("below") + F.sum("cnt").over(w))
        .where(F.col("reached") >= F.col("rank"))
        .groupBy(*keys, "t")
        .agg(F.min("v").alias("cut"))
    )


def _complete(grid: DataFrame, cuts: DataFrame, keys: Sequence[str], stats: DataFrame | None = None) -> DataFrame:
    out = grid.join(cuts, keys, "left").select(
        *keys, F.coalesce(F.col("cuts"), F.array().cast("array<double>")).alias("cuts")
    )
    if stats is None:
        return out
    return out.join(stats.select(*keys, "n", "buckets"), keys, "left").select(
        *keys, "cuts", F.coalesce("n", F.lit(0).cast("long")).alias("n"), "buckets"
    )


def population_sizes(df: DataFrame, features: Sequence[Feature] = DEFAULT_FEATURES) -> DataFrame:
    """Per feature with cut points: values that feed the cuts, missing values, and other numbers."""
    feats = cut_features(features)
    aggs = []
    for f in feats:
        x = F.col(f.column)
        aggs += [
            F.count_if(f.bucketed(x)).alias(f"{f.prefix}__valid"),
            F.count_if(f.missing(x)).alias(f"{f.prefix}__missing"),
            F.count_if(f.invalid(x)).alias(f"{f.prefix}__invalid"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.prefix).alias("feature"),
            F.col(f"{f.prefix}__valid").alias("valid"),
            F.col(f"{f.prefix}__missing").alias("missing"),
            F.col(f"{f.prefix}__invalid").alias("invalid"),
        )
        for f in feats
    ]
    return wide.select(F.inline(F.array(*rows)))


def cuts_as_map(cuts: DataFrame) -> dict[str, list[float]]:
    """Collect a single group's cuts (a handful of doubles per feature) to the driver."""
    return {r["feature"]: list(r["cuts"]) for r in cuts.collect()}
