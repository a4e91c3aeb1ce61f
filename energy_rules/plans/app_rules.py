"""Rule mining for one basket source (one app's cohort, one exported file).

The chain is: ten-feature rows -> cut points (fitted once and collected; a
few doubles per feature) -> baskets -> frequent itemsets -> rules -> rules
that predict a drain bucket -> pruning -> ranking. Cuts, thresholds and the
rule order are those of the mining route.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_rules.config import ensure_checkpoint_dir, materialize
from energy_rules.functions.features import DEFAULT_FEATURES, Feature
from energy_rules.operators.cohort import app_features
from energy_rules.operators.discretize import bin_edges_rows, build_baskets, cuts_columns
from energy_rules.operators.mining import (
    association_rules,
    fpgrowth_itemsets,
    prune_rules,
    rank_rules,
    target_rules,
)
from energy_rules.operators.quantiles import DEFAULT_ACCURACY, cuts_as_map, fit_cuts

DEFAULT_MIN_SUPPORT = 0.01
DEFAULT_MIN_CONFIDENCE = 0.5


def check_thresholds(min_support: float, min_confidence: float) -> None:
    for name, v in (("min_support", min_support), ("min_confidence", min_confidence)):
        if v is None or not (0.0 <= float(v) <= 1.0):
            raise ValueError(f"{name} must lie in [0, 1], got {v}")


@dataclass
class Mined:
    """Everything one mining run produces; DataFrames are lazy unless noted."""

    features: DataFrame          # checkpointed ten-feature rows
    cuts: dict[str, list[float]]
    baskets: DataFrame
    n: int
    itemsets: DataFrame          # checkpointed
    fp_growth_ms: int
    min_support: float
    min_confidence: float
    excluded: frozenset

    def rules(self) -> DataFrame:
        return association_rules(self.itemsets, self.n, self.min_confidence)

    def target_rules(self) -> DataFrame:
        return target_rules(association_rules(self.itemsets, self.n, self.min_confidence, consequent_prefix="rate="))

    def ranked(self, prune: bool = True) -> DataFrame:
        rules = self.target_rules().select("antecedent", "consequent", "confidence")
        if prune:
            rules = prune_rules(rules)
        return rank_rules(rules)

    def bins(self) -> list[tuple[str, list[float]]]:
        return bin_edges_rows(self.cuts, self.excluded)


def fit_source_cuts(features_df: DataFrame, exact: bool = True, accuracy: int = DEFAULT_ACCURACY,
                    features: Sequence[Feature] = DEFAULT_FEATURES) -> dict[str, list[float]]:
    """Fit and collect one basket source's cuts.

    Exact cuts are first fitted without the redo of missed brackets; only
    when a feature with values comes back short of cuts is the full plan run.
    """
    if not exact:
        return cuts_as_map(fit_cuts(features_df, features, exact=False, accuracy=accuracy))
    rows = fit_cuts(features_df, features, exact=True, accuracy=accuracy, fallback=False, with_counts=True).collect()
    if any(r["n"] > 0 and len(r["cuts"]) < r["buckets"] - 1 for r in rows):
        return cuts_as_map(fit_cuts(features_df, features, exact=True, accuracy=accuracy))
    return {r["feature"]: list(r["cuts"]) for r in rows}


def mine_features(
    features_df: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    excluded: Sequence[str] = (),
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
    num_partitions: int | None = None,
    features: Sequence[Feature] = DEFAULT_FEATURES,
) -> Mined:
    """Fit cuts, build baskets and mine itemsets for ten-feature rows."""
    check_thresholds(min_support, min_confidence)
    excluded = frozenset(excluded or ())
    # Cut fitting and basket building both read the rows: store the narrow
    # ten-feature projection once in shared storage and cut the lineage.
    ensure_checkpoint_dir(features_df.sparkSession)
    feats = materialize(features_df)
    cuts = fit_source_cuts(feats, exact, accuracy, features)
    baskets = build_baskets(feats, cuts_columns(cuts, features), excluded, features)
    itemsets, n, fp_ms = fpgrowth_itemsets(baskets, min_support, num_partitions)
    return Mined(feats, cuts, baskets, n, itemsets, fp_ms, float(min_support), float(min_confidence), excluded)


def mine_app(rates: DataFrame, app: str, **kwargs) -> Mined:
    """:func:`mine_features` over ``app``'s cohort."""
    return mine_features(app_features(rates, app), **kwargs)


RULE_STRUCT = "struct<antecedents:array<string>,consequents:array<string>,confidence:double>"


def report_rules(ranked: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ranked rules as one ordered list; returns ``(one-row DataFrame, milliseconds)``."""
    start = time.monotonic()
    listed = ranked.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "antecedent", "consequent", "confidence"))),
            lambda r: F.struct(
                r["antecedent"].alias("antecedents"),
                F.array(r["consequent"]).alias("consequents"),
                r["confidence"].alias("confidence"),
            ),
        ).alias("rules")
    )
    listed = materialize(listed)
    return listed, int((time.monotonic() - start) * 1000)


def bins_literal(bins: list[tuple[str, list[float]]]):
    """A constant ``MAP<STRING, ARRAY<DOUBLE>>`` column of reported bins."""
    if not bins:
        return F.create_map().cast("map<string,array<double>>")
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k, _ in bins]),
        F.array(*[F.array(*[F.lit(float(v)) for v in edges]) for _, edges in bins]),
    )


def release(mined: Mined) -> None:
    """Drop cached data of a run once no lazy result needs it."""
    mined.features.unpersist()
