"""What drain rates and mined rules say about apps, devices, models and battery states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_rules.config import job_dir, materialize
from energy_rules.functions.features import NumericFeature
from energy_rules.functions.parsing import trim_control
from energy_rules.functions.timecols import SECONDS_PER_DAY, midnight_epoch
from energy_rules.operators.cohort import app_cohort, app_features, app_membership, to_features
from energy_rules.operators.discretize import build_baskets, cuts_columns
from energy_rules.operators.feature_lines import FIELD_SEPARATOR, NUMERIC_FIELDS, ORDER, TEXT_FIELDS, parse_feature_lines
from energy_rules.operators.positions import with_position
from energy_rules.operators.quantiles import fit_cuts
from energy_rules.operators.rates import samples_to_rates
from energy_rules.plans.app_jobs import DEFAULT_APP
from energy_rules.plans.app_rules import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_SUPPORT, fit_source_cuts, mine_app
from energy_rules.plans.multi_app import basket_items, grouped_rules
from energy_rules.sources import read_named_table

HIGH_DRAIN = "rate=q4"


def _drains(rate: Column) -> Column:
    """Whether a rate is a number and not negative."""
    return ~F.isnan(rate) & (rate >= 0)


def _plain_model(model: Column) -> Column:
    """A device model without outer white space and case; NULL when nothing is left."""
    return F.nullif(F.lower(trim_control(model)), F.lit(""))


def _rate_cuts(rows: DataFrame, buckets: int, group_cols: Sequence[str] = (), column: str = "rate") -> DataFrame:
    """Exact equal-frequency cuts of one column, with the number ``n`` of its values."""
    return fit_cuts(rows, [NumericFeature(column, column, buckets)], group_cols, with_counts=True)


def app_drain_impact(rates: DataFrame, min_rates: int = 100) -> DataFrame:
    """Apps ranked by how much more often the battery drains fast while they run than while they don't.

    A rate is high when it lies above the third quartile of all rates that
    aren't negative. Repeated samples count once; apps with fewer than
    ``min_rates`` rates are left out.
    """
    kept = materialize(rates.where(_drains(F.col("rate"))).dropDuplicates(["sample_id"]).select("rate", "apps"))
    cut = _rate_cuts(kept, 4).first()
    high = F.col("rate") > F.lit(cut["cuts"][2] if cut["cuts"] else None).cast("double")
    n, n_high = kept.agg(F.count("*"), F.count_if(high)).first()
    with_app = app_membership(kept.withColumn("high", high), keep=("high",)).groupBy("app").agg(
        F.count("*").alias("rates_with"), F.count_if("high").alias("_high")
    ).where(F.col("rates_with") >= min_rates)
    shares = with_app.select(
        "app", "rates_with", (F.lit(n) - F.col("rates_with")).cast("long").alias("rates_without"),
        F.try_divide("_high", "rates_with").alias("high_with"),
        F.try_divide(F.lit(n_high) - F.col("_high"), F.lit(n) - F.col("rates_with")).alias("high_without"),
    ).withColumn("impact", F.col("high_with") - F.col("high_without"))
    return with_position(shares, [F.col("impact").desc_nulls_last(), F.col("app").asc()])


def app_drain_impact_job(spark: SparkSession, tables_dir: str, min_rates: int = 100) -> DataFrame:
    """Apps ranked by their impact on fast drain, over all stored rates."""
    return app_drain_impact(read_named_table(spark, tables_dir, "drain_rates"), min_rates)


def app_rules_by_model(rates: DataFrame, app: str, min_support: float = DEFAULT_MIN_SUPPORT,
                       min_confidence: float = DEFAULT_MIN_CONFIDENCE, excluded: Sequence[str] = (),
                       min_rows: int = 100) -> DataFrame:
    """One app's pruned drain rules for each device model with at least ``min_rows`` rates.

    Cuts are those of the app's whole cohort, so a bucket means the same on every model.
    """
    feats = materialize(to_features(app_cohort(rates, app), keep=("sample_id", "model")))
    cuts = fit_source_cuts(feats)
    baskets = feats.select(_plain_model(F.col("model")).alias("model"), *basket_items(cuts_columns(cuts), excluded))
    sizes = materialize(
        baskets.where("model IS NOT NULL").groupBy("model").agg(F.count("*").alias("model_rows")).where(F.col("model_rows") >= min_rows)
    )
    rules = grouped_rules(baskets.join(sizes.select("model"), "model", "left_semi"), ["model"], min_support, min_confidence)
    return rules.join(sizes, "model").select("model", "model_rows", "antecedent", "consequent", "confidence", "position")


def app_rules_by_model_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP, **params) -> DataFrame:
    """Compare hardware: the app's drain rules on each device model."""
    return app_rules_by_model(read_named_table(spark, tables_dir, "drain_rates"), app, **params)


def applying_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``baskets`` (with ``items``) beside each of ``rules`` whose antecedent it holds.

    A basket meets only the rules that begin with one of its items.
    """
    keyed = rules.withColumn("_item", F.get("antecedent", F.lit(0)))
    return (
        baskets.withColumn("_item", F.explode("items")).join(keyed, "_item")
        .where(F.size(F.array_except("antecedent", "items")) == 0).drop("_item")
    )


def device_drain_advice(rates: DataFrame, app: str, min_support: float = DEFAULT_MIN_SUPPORT,
                        min_confidence: float = DEFAULT_MIN_CONFIDENCE, excluded: Sequence[str] = ()) -> DataFrame:
    """For each device that runs ``app``: the rules for the highest drain that its latest conditions meet."""
    mined = mine_app(rates, app, min_support=min_support, min_confidence=min_confidence, excluded=excluded)
    rules = materialize(mined.ranked().where(F.col("consequent") == HIGH_DRAIN).select(
        "antecedent", "confidence", F.col("position").alias("_rank")))
    rows = to_features(app_cohort(rates, app), keep=("uuid", "time", "sample_id"))
    baskets = build_baskets(rows, cuts_columns(mined.cuts), excluded, keep=("uuid", "time", "sample_id"))
    latest = baskets.groupBy("uuid").agg(F.max(F.struct("time", "sample_id", "items")).alias("last")).select("uuid", "last.*")
    per_device = applying_rules(latest, rules).groupBy("uuid", "sample_id", "time").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "antecedent", "confidence"))).alias("rules")
    )
    return per_device.select("uuid", "sample_id", "time", F.posexplode("rules").alias("_at", "rule")).select(
        "uuid", "sample_id", "time", "rule.antecedent", "rule.confidence", (F.col("_at") + 1).cast("long").alias("position")
    )


def device_drain_advice_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP, **params) -> DataFrame:
    """Tell each device which of its latest conditions go with the highest drain."""
    return device_drain_advice(read_named_table(spark, tables_dir, "drain_rates"), app, **params)


def device_rate_outliers(rates: DataFrame, factor: float = 2.0, min_rates: int = 10) -> DataFrame:
    """Devices whose median drain exceeds ``factor`` times the median of their model's devices.

    Each device weighs the same in its model's median, however many rates it has.
    """
    kept = materialize(rates.select("uuid", _plain_model(F.col("model")).alias("model"), "rate").where(
        _drains(F.col("rate")) & F.col("model").isNotNull()))
    devices = materialize(_rate_cuts(kept, 2, ["uuid", "model"]).where(F.col("n") >= min_rates).select(
        "uuid", "model", F.col("n").alias("rates"), F.get("cuts", F.lit(0)).alias("device_median")))
    models = _rate_cuts(devices, 2, ["model"], "device_median").select(
        "model", F.col("n").alias("model_devices"), F.get("cuts", F.lit(0)).alias("model_median"))
    return devices.join(models, "model").where(F.col("device_median") > factor * F.col("model_median")).select(
        "uuid", "model", "rates", "device_median", "model_devices", "model_median")


def device_rate_outliers_job(spark: SparkSession, tables_dir: str, factor: float = 2.0, min_rates: int = 10) -> DataFrame:
    """Devices that drain far faster than others of their model, from raw samples."""
    rates = samples_to_rates(
        read_named_table(spark, tables_dir, "device_samples"), read_named_table(spark, tables_dir, "registrations"))
    return device_rate_outliers(rates, factor, min_rates)


def drain_by_battery_state(rates: DataFrame, samples: DataFrame) -> DataFrame:
    """Drain-rate quartiles by the battery state of each rate's sample, as uploaded last.

    Rates without a sample or a state belong to ``unknown``; repeats count once.
    """
    states = samples.groupBy("sample_id").agg(F.max(F.struct("received_at", "battery_state")).alias("last"))
    rated = materialize(
        rates.dropDuplicates(["sample_id"]).select("sample_id", "rate").join(states, "sample_id", "left")
        .select(F.coalesce("last.battery_state", F.lit("unknown")).alias("battery_state"), "rate")
    )
    missing = rated.groupBy("battery_state").agg(F.count_if(F.col("rate").isNull() | F.isnan("rate")).alias("missing"))
    cuts = _rate_cuts(rated, 4, ["battery_state"])
    return missing.join(cuts, "battery_state").select(
        "battery_state", F.col("n").alias("rates"), "missing", *[F.get("cuts", F.lit(i)).alias(f"q{i + 1}") for i in range(3)])


def drain_by_battery_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare drain-rate quartiles across battery states over all stored rates."""
    return drain_by_battery_state(
        read_named_table(spark, tables_dir, "drain_rates"), read_named_table(spark, tables_dir, "rate_samples"))


def feature_lines_of(features: DataFrame) -> DataFrame:
    """``features`` with ``value``, each row as an exported line; NULL when its text can't be written in one.

    NULL numbers become ``NaN`` and NULL texts ``null``.
    """
    names = {**NUMERIC_FIELDS, **TEXT_FIELDS}
    texts = [
        F.coalesce(F.col(names[i]).cast("string"), F.lit("null" if i in TEXT_FIELDS else "NaN")) for i in range(len(ORDER))
    ]
    broken = F.coalesce(F.concat_ws("", *TEXT_FIELDS.values()).rlike(rf"[{FIELD_SEPARATOR}\r\n]"), F.lit(False))
    return features.withColumn("value", F.when(~broken, F.concat_ws(FIELD_SEPARATOR, *texts)))


def export_app_features_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP, first_day: str = "2016-08-26",
                            last_day: str = "2016-10-03", output: str | None = None) -> DataFrame:
    """Export an app's finite, non-negative rates of a period as text lines, and return what the lines say.

    Lines go to ``lines``; rows whose text can't be written go to ``set_aside``. A rerun replaces both.
    """
    root = output or job_dir(spark, "export_app_features", tables_dir, app, first_day, last_day)
    rates = read_named_table(spark, tables_dir, "drain_rates").where(
        (F.col("time") >= midnight_epoch(first_day)) & (F.col("time") < midnight_epoch(last_day) + SECONDS_PER_DAY))
    features = app_features(rates, app).where(_drains(F.col("rate")))
    for column in NUMERIC_FIELDS.values():
        features = features.where(F.coalesce(F.abs(column) != float("inf"), F.lit(True)))
    lines = feature_lines_of(features)
    lines.where("value IS NOT NULL").select("value").write.mode("overwrite").text(f"{root}/lines")
    lines.where("value IS NULL").drop("value").write.mode("overwrite").parquet(f"{root}/set_aside")
    written = spark.read.text(f"{root}/lines").select(
        F.lit(app).alias("file_name"), F.lit(0).cast("long").alias("line_no"), F.col("value").alias("line"))
    return parse_feature_lines(written).select(*ORDER)


def validate_drain_rules(rates: DataFrame, app: str, day: str, min_support: float = DEFAULT_MIN_SUPPORT,
                         min_confidence: float = DEFAULT_MIN_CONFIDENCE, excluded: Sequence[str] = ()) -> DataFrame:
    """An app's drain rules mined from the rates up to ``day`` (00:00 UTC), with their confidence on later rates."""
    split = midnight_epoch(day)
    mined = mine_app(rates.where(F.col("time") <= split), app, min_support=min_support, min_confidence=min_confidence,
                     excluded=excluded)
    rules = materialize(mined.ranked().select("antecedent", "consequent", "confidence", "position"))
    later = build_baskets(app_features(rates.where(F.col("time") > split), app), cuts_columns(mined.cuts), excluded)
    # Equal baskets are counted before they meet the rules, so the work grows with the kinds of baskets, not with the rates.
    kinds = later.groupBy("items").agg(F.count("*").alias("_rows"))
    held = applying_rules(kinds, rules).groupBy("position").agg(
        F.sum("_rows").alias("later_rows"),
        F.sum(F.when(F.array_contains("items", F.col("consequent")), F.col("_rows")).otherwise(0)).alias("_right"),
    )
    return rules.join(held, "position", "left").select(
        "antecedent", "consequent", "confidence", "position", F.coalesce("later_rows", F.lit(0).cast("long")).alias("later_rows"),
        F.try_divide("_right", "later_rows").alias("later_confidence"))


def validate_drain_rules_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP, day: str = "2016-08-22",
                             **params) -> DataFrame:
    """Check whether an app's drain rules hold on the rates after a date."""
    return validate_drain_rules(read_named_table(spark, tables_dir, "drain_rates"), app, day, **params)
