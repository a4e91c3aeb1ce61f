"""App cohorts: the stored drain rates recorded while a given app was running."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The ten-feature record used for discretization, in field order.
FEATURE_COLUMNS = (
    "rate", "cpu", "distance", "temp", "voltage", "screen",
    "mobile_network", "network", "wifi_strength", "wifi_speed",
)


def app_cohort(rates: DataFrame, app: str) -> DataFrame:
    """Rates whose app list holds ``app`` exactly (case, spaces and Unicode form count).

    NULL lists and NULL elements never match; repeated rows stay repeated.
    """
    if app is None:
        raise ValueError("an app name is required")
    return rates.where(F.array_contains(F.col("apps"), F.lit(app)))


def to_features(rates: DataFrame, keep: tuple[str, ...] = ("sample_id",)) -> DataFrame:
    """Project rates to the ten-feature record; Wi-Fi readings become doubles, nothing is cleaned."""
    cols = [F.col(c) for c in keep]
    for c in FEATURE_COLUMNS:
        col = F.col(c)
        if c in ("wifi_strength", "wifi_speed"):
            col = col.cast("double")
        cols.append(col.alias(c))
    return rates.select(*cols)


def app_features(rates: DataFrame, app: str) -> DataFrame:
    """``to_features`` of ``app_cohort``."""
    return to_features(app_cohort(rates, app))


def app_membership(rates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (rate row, distinct non-NULL app name in its list): the input of per-app work."""
    apps = F.array_distinct(F.filter(F.col("apps"), lambda a: a.isNotNull()))
    return rates.select(F.explode(apps).alias("app"), *keep)
