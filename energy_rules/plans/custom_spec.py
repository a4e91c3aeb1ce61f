"""Discretize and mine any table with a caller-given feature specification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_rules.functions.features import (
    Bins,
    CategoryFeature,
    Feature,
    Interval,
    NumericFeature,
)
from energy_rules.operators.discretize import build_baskets, cuts_columns
from energy_rules.operators.mining import association_rules, fpgrowth_itemsets, prune_rules, rank_rules, target_rules
from energy_rules.plans.app_rules import fit_source_cuts
from energy_rules.sources import read_named_table
from energy_rules.config import ensure_checkpoint_dir, materialize


def mine_with_spec(df: DataFrame, features: Sequence[Feature], min_support: float = 0.01, min_confidence: float = 0.5,
                   target_prefix: str | None = None, exact: bool = True, prune: bool = True) -> DataFrame:
    """Ranked rules of ``df`` under ``features``.

    ``target_prefix`` keeps only rules whose consequent starts with it (for
    example ``"drain="``); pruning drops rules that a more general rule with
    equal confidence already states.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = sorted({f.column for f in features})
    rows = materialize(df.select(F.monotonically_increasing_id().alias("sample_id"), *cols))
    cuts = fit_source_cuts(rows, exact=exact, features=features)
    baskets = build_baskets(rows, cuts_columns(cuts, features), (), features)
    itemsets, n, _ = fpgrowth_itemsets(baskets, min_support)
    rules = association_rules(itemsets, n, min_confidence, consequent_prefix=target_prefix)
    if target_prefix:
        rules = target_rules(rules, target_prefix)
    rules = rules.select("antecedent", "consequent", "confidence")
    if prune:
        rules = prune_rules(rules)
    return rank_rules(rules).select("antecedent", "consequent", "confidence", "position")


# An example specification: drain in three buckets, CPU in five, the screen's
# automatic setting as its own label, charging (negative drain) as a fixed
# label, and the network type as a category.
EXAMPLE_SPEC: tuple[Feature, ...] = (
    NumericFeature("rate", "drain", 3, Interval(low=0.0), labels=((Interval(high=0.0, high_closed=False), "charging"),),
                   bins=Bins("drain", 0.0, 1.0), excludable=False),
    NumericFeature("cpu", "cpu", 5, Interval(0.0, 100.0)),
    NumericFeature("screen", "screen", 4, Interval(0.0, 1023.0), labels=((Interval(-1.0, -1.0), "auto"),)),
    CategoryFeature("network", "net", ("unknown", "null", "")),
)


def custom_feature_spec_job(spark: SparkSession, tables_dir: str, features: Sequence[Feature] = EXAMPLE_SPEC,
                            min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Mine all stored drain rates with a custom specification; rules predict the drain label."""
    rates = read_named_table(spark, tables_dir, "drain_rates")
    return mine_with_spec(rates, features, min_support, min_confidence, target_prefix="drain=")
