"""Baskets, per-feature item labels and reported bin edges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_rules.functions.features import (
    DEFAULT_FEATURES,
    Feature,
    basket_column,
    item_columns,
    literal_cuts,
)


def cuts_columns(cuts: dict[str, Sequence[float]] | None, features: Sequence[Feature] = DEFAULT_FEATURES) -> dict[str, Column]:
    """Constant cut arrays for a single group's cuts collected as ``{feature: [cuts]}``."""
    cuts = cuts or {}
    return {f.prefix: literal_cuts(cuts.get(f.prefix, [])) for f in features if f.fits_cuts}


def cuts_from_wide(features: Sequence[Feature] = DEFAULT_FEATURES, suffix: str = "__cuts") -> dict[str, Column]:
    """Cut arrays read from columns ``<prefix>__cuts`` (joined per group)."""
    return {f.prefix: F.col(f.prefix + suffix) for f in features if f.fits_cuts}


def widen_cuts(cuts: DataFrame, group_cols: Sequence[str], features: Sequence[Feature] = DEFAULT_FEATURES, suffix: str = "__cuts") -> DataFrame:
    """Turn ``(group..., feature, cuts)`` rows into one row per group with a ``<prefix>__cuts`` column each."""
    aggs = [
        F.max(F.when(F.col("feature") == f.prefix, F.col("cuts"))).alias(f.prefix + suffix)
        for f in features if f.fits_cuts
    ]
    return cuts.groupBy(*group_cols).agg(*aggs)


def build_baskets(
    features_df: DataFrame,
    cuts: dict[str, Column],
    excluded=(),
    features: Sequence[Feature] = DEFAULT_FEATURES,
    keep: Iterable[str] = ("sample_id",),
) -> DataFrame:
    """``(keep..., items)``: each row's non-NULL items in feature order (possibly empty)."""
    return features_df.select(*keep, basket_column(features, cuts, excluded).alias("items"))


def encode_features(features_df: DataFrame, cuts: dict[str, Column], features: Sequence[Feature] = DEFAULT_FEATURES) -> DataFrame:
    """``sample_id`` and one ``<column>_item`` label column per feature (NULL where no item)."""
    items = item_columns(features, cuts)
    return features_df.select("sample_id", *[c.alias(f"{f.column}_item") for f, c in zip(features, items)])


def bin_edges_rows(cuts: dict[str, Sequence[float]], excluded=(), features: Sequence[Feature] = DEFAULT_FEATURES) -> list[tuple[str, list[float]]]:
    """Reported bins ``[low, cuts..., high]`` of one group, leaving out bin names listed in ``excluded``.

    Bounds are labels: cuts are not clipped to them.
    """
    excluded = set(excluded or ())
    out = []
    for f in features:
        if f.bins is None:
            continue
        if f.excludable and f.bins.name in excluded:
            continue
        out.append((f.bins.name, [float(f.bins.low), *[float(c) for c in cuts.get(f.prefix, [])], float(f.bins.high)]))
    return out


def bin_edges_column(cuts: dict[str, Column], excluded=(), features: Sequence[Feature] = DEFAULT_FEATURES) -> Column:
    """The bins map ``MAP<STRING, ARRAY<DOUBLE>>`` built from cut columns (per group when joined)."""
    excluded_set = excluded if isinstance(excluded, Column) else set(excluded or ())
    entries = []
    for f in features:
        if f.bins is None:
            continue
        edges = F.concat(F.array(F.lit(float(f.bins.low))), cuts[f.prefix], F.array(F.lit(float(f.bins.high))))
        if isinstance(excluded_set, Column):
            keep = F.lit(not f.excludable) | ~F.coalesce(F.array_contains(excluded_set, F.lit(f.bins.name)), F.lit(False))
            entries.append(F.when(keep, F.struct(F.lit(f.bins.name).alias("key"), edges.alias("value"))))
        elif not (f.excludable and f.bins.name in excluded_set):
            entries.append(F.struct(F.lit(f.bins.name).alias("key"), edges.alias("value")))
    return F.map_from_entries(F.array_compact(F.array(*entries)))


def item_counts(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., item, baskets)``: how many baskets hold each item."""
    return (
        baskets.select(*group_cols, F.explode("items").alias("item"))
        .groupBy(*group_cols, "item")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
