"""Drain rates: from pairs of consecutive samples to rates with device details.

``rate = (prev.battery_level - curr.battery_level) / (curr.time - prev.time)``
in percentage points per second; pairs without elapsed time are dropped and
negative rates (charging) are kept. Readings come from the later sample and
the app list is the sorted union of both samples' apps.

Device details come from an as-of join: the registration of the same device
with the latest time at or before the later sample, ties going to the
greatest ``(model, os_version)``. Registrations are first turned into
validity intervals ``[time, next time)`` per device, so each rate matches at
most one interval and the join stays an equi-join on the device id with a
range check. A device with very many rates is split by adaptive execution's
skew handling, and the registrations side is broadcast when its measured
size allows. Rates that come straight from samples are already distributed by
device and stretch of time; there the intervals are moved to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from energy_rules.functions.timecols import midnight_epoch, utc_day
from energy_rules.operators.samples import (
    DEFAULT_BUCKET_SECONDS,
    STRETCH_ROWS,
    android_only,
    busy_devices,
    flat_readings,
    flatten_samples,
    pair_consecutive,
    pair_in_stretches,
    stretch_at,
)

RATE_COLUMNS = (
    "sample_id", "uuid", "time", "rate", "cpu", "distance", "temp", "voltage", "screen",
    "mobile_network", "network", "wifi_strength", "wifi_speed", "apps", "model", "os_version",
)


def union_apps(a: Column, b: Column) -> Column:
    """Distinct non-NULL app names of both lists, sorted by code point."""
    both = F.concat(F.coalesce(a, F.array().cast("array<string>")), F.coalesce(b, F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(F.filter(both, lambda x: x.isNotNull())))


def drain_rate(prev_level: Column, curr_level: Column, prev_time: Column, curr_time: Column) -> Column:
    """Percentage points per second; NULL when a level is NULL or no time elapsed."""
    return F.try_divide(prev_level - curr_level, (curr_time - prev_time).cast("double"))


def registration_intervals(registrations: DataFrame) -> DataFrame:
    """``(uuid, valid_from, valid_until, model, os_version)``: one row per distinct registration time.

    Among registrations with the same time the greatest ``(model,
    os_version)`` wins, NULL ordered lowest; ``valid_until`` is the device's
    next registration time (NULL for the last one).
    """
    best = registrations.groupBy("uuid", "time").agg(F.max(F.struct("model", "os_version")).alias("reg"))
    w = Window.partitionBy("uuid").orderBy("time")
    return best.select(
        "uuid",
        F.col("time").alias("valid_from"),
        F.lead("time").over(w).alias("valid_until"),
        F.col("reg.model").alias("model"),
        F.col("reg.os_version").alias("os_version"),
    )


def attach_as_of(df: DataFrame, registrations: DataFrame, time_col: str = "time", busy: DataFrame | None = None) -> DataFrame:
    """Left as-of join: add ``registered``, ``model`` and ``os_version`` valid at ``time_col``.

    With ``busy`` (see :func:`busy_devices`) ``df`` is distributed by ``uuid`` and ``stretch``, and stays where it is.
    """
    iv = registration_intervals(registrations)
    if busy is not None:
        last = F.when(F.col("valid_until").isNotNull(), stretch_at(F.col("valid_until"))).otherwise(F.coalesce(F.size("starts"), F.lit(0)))
        iv = iv.join(F.broadcast(busy), "uuid", "left").select(
            *iv.columns, F.explode(F.sequence(stretch_at(F.col("valid_from")), last)).alias("_reg_stretch"))
    iv = iv.withColumnRenamed("uuid", "_reg_uuid")
    t = F.col(time_col)
    cond = (
        (F.col("uuid") == F.col("_reg_uuid"))
        & (F.col("valid_from") <= t)
        & (F.col("valid_until").isNull() | (t < F.col("valid_until")))
    )
    if busy is not None:
        cond = (F.col("stretch") == F.col("_reg_stretch")) & cond
    return (
        df.join(iv, cond, "left")
        .withColumn("registered", F.col("_reg_uuid").isNotNull())
        .drop("_reg_uuid", "_reg_stretch", "valid_from", "valid_until")
    )


def flatten_pairs(pairs: DataFrame) -> DataFrame:
    """Stored pairs as flat columns: the later sample's fields plus ``prev_*`` fields."""
    curr, prev = F.col("curr"), F.col("prev")
    return pairs.select(
        "uuid",
        curr["sample_id"].alias("sample_id"),
        curr["time"].alias("time"),
        curr["battery_level"].alias("battery_level"),
        curr["apps"].alias("apps"),
        *flat_readings(curr),
        prev["sample_id"].alias("prev_sample_id"),
        prev["time"].alias("prev_time"),
        prev["battery_level"].alias("prev_battery_level"),
        prev["apps"].alias("prev_apps"),
    )


def rates_from_flat_pairs(flat: DataFrame, registrations: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Rates (with ``day``) from flat pairs; zero-elapsed pairs are dropped."""
    kept = flat.where(F.col("time") != F.col("prev_time"))
    rated = kept.select(
        "sample_id", "uuid", "time",
        drain_rate(F.col("prev_battery_level"), F.col("battery_level"), F.col("prev_time"), F.col("time")).alias("rate"),
        "cpu", "distance", "temp", "voltage", "screen", "mobile_network", "network", "wifi_strength", "wifi_speed",
        union_apps(F.col("prev_apps"), F.col("apps")).alias("apps"),
        *([] if busy is None else ["stretch"]),
    )
    with_regs = attach_as_of(rated, registrations, busy=busy)
    return with_regs.select(*RATE_COLUMNS, utc_day(F.col("time")).alias("day"))


def pairs_to_rates(pairs: DataFrame, registrations: DataFrame, dedupe: bool = True) -> DataFrame:
    """Rates from stored pairs; exact repeat pairs count once (unless the caller already removed them).

    No device filter.
    """
    return rates_from_flat_pairs(flatten_pairs(pairs.dropDuplicates() if dedupe else pairs), registrations)


def flat_samples_to_pairs(flat: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive pairs of already flattened samples (no device filter)."""
    return paired_to_flat(pair_consecutive(flat, ["battery_level", "apps"], bucket_seconds))


def paired_to_flat(paired: DataFrame) -> DataFrame:
    """Flattened samples with their predecessor ``prev`` as flat columns (see :func:`flatten_pairs`)."""
    return paired.select(
        "uuid", "sample_id", "time", "battery_level", "apps",
        "distance", "cpu", "screen", "temp", "voltage", "mobile_network", "network", "wifi_strength", "wifi_speed",
        F.col("prev.sample_id").alias("prev_sample_id"),
        F.col("prev.time").alias("prev_time"),
        F.col("prev.battery_level").alias("prev_battery_level"),
        F.col("prev.apps").alias("prev_apps"),
        *[c for c in paired.columns if c == "stretch"],
    )


def samples_to_rates(samples: DataFrame, registrations: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Rates straight from raw samples: Android ids, re-uploads once, pairs by ``(time, sample_id)``."""
    return flat_samples_to_rates(android_only(flatten_samples(samples)), registrations, bucket_seconds, stretch_rows)


def flat_samples_to_rates(flat: DataFrame, registrations: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                          stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Rates of already flattened samples (no device filter)."""
    busy = busy_devices(flat, bucket_seconds, stretch_rows)
    return rates_from_flat_pairs(paired_to_flat(pair_in_stretches(flat, ["battery_level", "apps"], busy)), registrations, busy)


def recent_rates(rates: DataFrame, cutoff: str = "2016-06-22") -> DataFrame:
    """Rates strictly after 00:00 UTC of ``cutoff`` with ``rate >= 0`` (0 and +Infinity kept).

    The time bound is a plain comparison with a constant, so it reaches the
    parquet scan; on a day-partitioned table the matching ``day`` bound
    prunes whole folders.
    """
    bound = midnight_epoch(cutoff)
    cond = (F.col("time") > F.lit(bound)) & (F.col("rate") >= 0) & ~F.isnan("rate")
    if "day" in rates.columns:
        import datetime as dt
        cond = cond & (F.col("day") >= F.lit(dt.date.fromisoformat(cutoff)))
        return rates.where(cond)
    return rates.where(cond).withColumn("day", utc_day(F.col("time")))


def attach_registrations(pairs: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per distinct stored pair, the device details valid at the later sample's time."""
    flat = pairs.dropDuplicates().select(
        "uuid",
        F.col("prev.sample_id").alias("prev_sample_id"),
        F.col("curr.sample_id").alias("curr_sample_id"),
        F.col("curr.time").alias("curr_time"),
    )
    return attach_as_of(flat, registrations, "curr_time").select(
        "uuid", "prev_sample_id", "curr_sample_id", "curr_time", "registered", "model", "os_version"
    )


def pair_rate_quality(pairs: DataFrame, registrations: DataFrame) -> DataFrame:
    """One row of counts describing what happens to the distinct stored pairs on the way to rates."""
    flat = flatten_pairs(pairs.dropDuplicates())
    rate = drain_rate(F.col("prev_battery_level"), F.col("battery_level"), F.col("prev_time"), F.col("time"))
    judged = attach_as_of(flat.select("uuid", "time", "prev_time", rate.alias("rate")), registrations)
    kept = F.col("time") != F.col("prev_time")
    return judged.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("time") == F.col("prev_time")).alias("zero_elapsed"),
        F.count_if(F.col("time") < F.col("prev_time")).alias("negative_elapsed"),
        F.count_if(kept & F.col("rate").isNull()).alias("null_rate"),
        F.count_if(kept & (F.col("rate") < 0)).alias("negative_rate"),
        F.count_if(kept & (F.col("rate") == 0)).alias("zero_rate"),
        F.count_if(kept & ~F.col("registered")).alias("unregistered"),
        F.count_if(F.length("uuid") > 16).alias("non_android"),
    )
