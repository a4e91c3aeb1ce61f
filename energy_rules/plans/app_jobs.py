"""Jobs over one app's cohort of stored drain rates.

Every job takes the folder of stored tables and the app and returns a
DataFrame; the mining jobs share :func:`energy_rules.plans.app_rules.mine_app`.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_rules.config import job_dir
from energy_rules.functions.features import DEFAULT_FEATURES
from energy_rules.operators.cohort import app_cohort, app_features
from energy_rules.operators.discretize import (
    bin_edges_rows,
    build_baskets,
    cuts_columns,
    encode_features,
    item_counts,
)
from energy_rules.operators.quantiles import DEFAULT_ACCURACY, fit_cuts, population_sizes
from energy_rules.plans.app_rules import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_SUPPORT,
    bins_literal,
    fit_source_cuts,
    mine_app,
    release,
    report_rules,
)
from energy_rules.sources import read_named_table
from energy_rules.sources.sinks import write_json_document

# The app the table-level jobs mine when none is named: a messaging app that
# runs on about a fifth of the devices.
DEFAULT_APP = "com.pelliq.chat"


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, "drain_rates")


def app_cohort_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP) -> DataFrame:
    """Stored drain rates recorded while ``app`` ran, all columns, repeats kept."""
    return app_cohort(_rates(spark, tables_dir), app)


def app_features_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP) -> DataFrame:
    """The cohort projected to the ten-feature record."""
    return app_features(_rates(spark, tables_dir), app)


def quantile_cuts_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP) -> DataFrame:
    """Exact equal-frequency cuts per numeric feature of the cohort."""
    return fit_cuts(app_features(_rates(spark, tables_dir), app), exact=True)


def approx_quantile_cuts_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP,
                             relative_error: float = 1.0 / DEFAULT_ACCURACY) -> DataFrame:
    """Cuts within ``relative_error * n`` ranks of the exact ones.

    A sketch alone can miss that bound by a rank, so it only narrows the
    search and the exact values are returned; the error sets its size.
    """
    feats = app_features(_rates(spark, tables_dir), app)
    return fit_cuts(feats, accuracy=max(1, int(round(1.0 / relative_error))) if relative_error > 0 else DEFAULT_ACCURACY)


def fit_all_cuts_job(spark: SparkSession, tables_dir: str, buckets: int = 4,
                     relative_error: float = 1.0 / DEFAULT_ACCURACY) -> DataFrame:
    """Cuts for all eight numeric features over every stored rate, one bucket count for all.

    Distance has no bucketed values, so its cuts are empty.
    """
    from dataclasses import replace

    from energy_rules.functions.features import NumericFeature
    from energy_rules.operators.cohort import to_features

    feats = []
    for f in DEFAULT_FEATURES:
        if isinstance(f, NumericFeature):
            feats.append(replace(f, buckets=buckets) if f.fits_cuts else f)
    cuts = fit_cuts(to_features(_rates(spark, tables_dir)), feats,
                    accuracy=max(1, int(round(1.0 / relative_error))))
    empty = spark.createDataFrame([(f.prefix, []) for f in feats if not f.fits_cuts], "feature string, cuts array<double>")
    return cuts.unionByName(empty)


def quantile_population_sizes_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP) -> DataFrame:
    """Per numeric feature: values feeding the cuts, missing values and out-of-range numbers."""
    return population_sizes(app_features(_rates(spark, tables_dir), app))


def _app_baskets(spark, tables_dir, app, excluded=()):
    feats = app_features(_rates(spark, tables_dir), app)
    cuts = fit_source_cuts(feats)
    return feats, cuts, build_baskets(feats, cuts_columns(cuts), excluded)


def build_baskets_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP, excluded: Sequence[str] = ()) -> DataFrame:
    """One basket of feature items per cohort row."""
    return _app_baskets(spark, tables_dir, app, excluded)[2]


def encode_features_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP) -> DataFrame:
    """Each feature's item (or NULL) per cohort row, for inspection."""
    feats = app_features(_rates(spark, tables_dir), app)
    return encode_features(feats, cuts_columns(fit_source_cuts(feats)))


def feature_item_counts_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP, excluded: Sequence[str] = ()) -> DataFrame:
    """How many of the app's baskets hold each item."""
    return item_counts(_app_baskets(spark, tables_dir, app, excluded)[2])


def bin_edges_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP, excluded: Sequence[str] = ()) -> DataFrame:
    """Reported bin edges: fixed bounds around the fitted cuts."""
    cuts = fit_source_cuts(app_features(_rates(spark, tables_dir), app))
    rows = bin_edges_rows(cuts, excluded)
    return spark.createDataFrame(rows, "bin_name string, edges array<double>")


def frequent_itemsets_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP,
                          min_support: float = DEFAULT_MIN_SUPPORT, excluded: Sequence[str] = ()) -> DataFrame:
    """Itemsets held by at least ``ceil(min_support * n)`` of the app's baskets."""
    m = mine_app(_rates(spark, tables_dir), app, min_support=min_support, excluded=excluded)
    release(m)
    return m.itemsets


def association_rules_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP,
                          min_support: float = DEFAULT_MIN_SUPPORT, min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                          excluded: Sequence[str] = ()) -> DataFrame:
    """All single-consequent rules with confidence, support and lift."""
    m = mine_app(_rates(spark, tables_dir), app, min_support=min_support, min_confidence=min_confidence, excluded=excluded)
    release(m)
    return m.rules()


def target_rules_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP,
                     min_support: float = DEFAULT_MIN_SUPPORT, min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                     excluded: Sequence[str] = ()) -> DataFrame:
    """Rules predicting a drain-rate bucket, unpruned and unordered."""
    m = mine_app(_rates(spark, tables_dir), app, min_support=min_support, min_confidence=min_confidence, excluded=excluded)
    release(m)
    return m.target_rules().select("antecedent", "consequent", "confidence")


def app_drain_rules(rates: DataFrame, app: str, min_support: float = DEFAULT_MIN_SUPPORT,
                    min_confidence: float = DEFAULT_MIN_CONFIDENCE, excluded: Sequence[str] = (), **kwargs) -> DataFrame:
    """Pruned, ranked drain rules of ``app`` over ``rates``."""
    m = mine_app(rates, app, min_support=min_support, min_confidence=min_confidence, excluded=excluded, **kwargs)
    release(m)
    return m.ranked().select("antecedent", "consequent", "confidence", "position")


def app_drain_rules_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP,
                        min_support: float = DEFAULT_MIN_SUPPORT, min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                        excluded: Sequence[str] = ()) -> DataFrame:
    """Pruned drain rules of the app, ranked by confidence, with exact cuts."""
    return app_drain_rules(_rates(spark, tables_dir), app, min_support, min_confidence, excluded)


def mine_recent_app_rules_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP, cutoff: str = "2016-06-22",
                              min_support: float = DEFAULT_MIN_SUPPORT, min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                              excluded: Sequence[str] = ()) -> DataFrame:
    """Pruned drain rules of the app over the recent, non-negative rates only."""
    from energy_rules.operators.rates import recent_rates

    return app_drain_rules(recent_rates(_rates(spark, tables_dir), cutoff), app, min_support, min_confidence, excluded)


REPORT_KEYS = ("applicationName", "minSupport", "minConfidence", "FPGrowthRunTime", "executionTime", "bins", "rules")


def rule_report(rates: DataFrame, app: str, min_support: float = DEFAULT_MIN_SUPPORT,
                min_confidence: float = DEFAULT_MIN_CONFIDENCE, excluded: Sequence[str] = (),
                accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """The mining route's one-row report: parameters, timings, bins and ordered pruned rules.

    Cuts are exact; ``accuracy`` sets the size of the sketch that narrows the search for them.
    """
    m = mine_app(rates, app, min_support=min_support, min_confidence=min_confidence, excluded=excluded,
                 exact=True, accuracy=accuracy)
    listed, exec_ms = report_rules(m.ranked())
    release(m)
    return listed.select(
        F.lit(app).alias("application_name"),
        F.lit(float(min_support)).alias("min_support"),
        F.lit(float(min_confidence)).alias("min_confidence"),
        F.lit(m.fp_growth_ms).cast("long").alias("fp_growth_run_time"),
        F.lit(exec_ms).cast("long").alias("execution_time"),
        bins_literal(m.bins()).alias("bins"),
        "rules",
    )


def report_json(report: DataFrame, with_app: bool = True) -> DataFrame:
    """The report as one JSON text column with the route's keys in order."""
    fields = []
    if with_app:
        fields.append(F.col("application_name").alias("applicationName"))
    fields += [
        F.col("min_support").alias("minSupport"),
        F.col("min_confidence").alias("minConfidence"),
    ]
    if with_app:
        fields.append(F.col("fp_growth_run_time").alias("FPGrowthRunTime"))
    fields += [
        F.col("execution_time").alias("executionTime"),
        F.col("bins").alias("bins"),
        F.col("rules").alias("rules"),
    ]
    return report.select(F.to_json(F.struct(*fields)).alias("value"))


def mine_app_rules_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP,
                       min_support: float = DEFAULT_MIN_SUPPORT, min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                       excluded: Sequence[str] = (), output: str | None = None) -> DataFrame:
    """Flagship: the rule report for one app, also written as one JSON document."""
    report = rule_report(_rates(spark, tables_dir), app, min_support, min_confidence, excluded)
    out = output or job_dir(spark, "mine_app_rules", tables_dir, app, min_support, min_confidence, sorted(excluded))
    write_json_document(report_json(report), out)
    return report
