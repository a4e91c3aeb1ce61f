"""Hand-checked discretization cases: bucket edges, guards, labels, exclusions, missing values."""

import math

import pytest
from pyspark.sql import functions as F

from energy_rules.functions.features import DEFAULT_FEATURES, literal_cuts
from energy_rules.operators.discretize import bin_edges_rows, build_baskets, cuts_columns

BY_PREFIX = {f.prefix: f for f in DEFAULT_FEATURES}


def labels(spark, prefix, values, cuts=()):
    f = BY_PREFIX[prefix]
    dtype = "string" if prefix in ("mobileNetType", "netType") else "double"
    rows = [(v if v is None or dtype == "string" else float(v),) for v in values]
    df = spark.createDataFrame(rows, f"x {dtype}")
    col = f.item(F.col("x"), literal_cuts(list(cuts)) if f.fits_cuts else None)
    return [r[0] for r in df.select(col).collect()]


def test_buckets_are_closed_on_the_right(spark):
    assert labels(spark, "rate", [10, 10.5, 30, 31], [10, 20, 30]) == ["rate=q1", "rate=q2", "rate=q3", "rate=q4"]


def test_duplicate_cuts_skip_a_label(spark):
    assert labels(spark, "wifiSpeed", [72, 73], [54, 72, 72]) == ["wifiSpeed=q2", "wifiSpeed=q4"]


def test_no_cuts_is_bucket_one(spark):
    assert labels(spark, "rate", [5.0, -3.0], []) == ["rate=q1", "rate=q1"]


def test_range_guards(spark):
    assert labels(spark, "cpu", [-0.1, 0, 100, 100.1], [50]) == [None, "cpu=q1", "cpu=q2", None]
    assert labels(spark, "temp", [4.9, 5, 100, 100.1], [50]) == [None, "temp=q1", "temp=q2", None]
    assert labels(spark, "wifiStrength", [-101, -100, 0, 1], [-50]) == [None, "wifiStrength=q1", "wifiStrength=q2", None]
    assert labels(spark, "wifiSpeed", [-1, 0], [10]) == [None, "wifiSpeed=q1"]


def test_distance_is_yes_or_no(spark):
    assert labels(spark, "distance", [-5, 99.9, 100, float("inf")]) == [
        "distance=no", "distance=no", "distance=yes", "distance=yes"]


def test_screen_auto_and_range(spark):
    assert labels(spark, "screen", [-2, -1, -0.5, 255, 256], [100]) == [
        None, "screen=auto", "screen=q1", "screen=q2", None]


def test_network_categories(spark):
    assert labels(spark, "mobileNetType", ["18", "17", "null", "UNKNOWN", None]) == [
        "mobileNetType=unknown", "mobileNetType=17", "mobileNetType=unknown", "mobileNetType=UNKNOWN", "mobileNetType=unknown"]
    assert labels(spark, "netType", ["null", "0", "WIFI", " lte"]) == [
        "netType=unknown", "netType=0", "netType=WIFI", "netType= lte"]


def test_nan_and_null_give_no_item(spark):
    for prefix in ("rate", "cpu", "distance", "temp", "voltage", "screen", "wifiStrength", "wifiSpeed"):
        assert labels(spark, prefix, [math.nan, None], [1.0]) == [None, None], prefix


def test_infinite_rate_is_top_bucket(spark):
    assert labels(spark, "rate", [float("inf")], [1, 2, 3]) == ["rate=q4"]


def test_exclusions_remove_items_by_prefix(spark):
    # Made-up readings for a single row.
    df = spark.createDataFrame(
        [(1, 0.5, 40.0, 10.0, 30.0, 3.9, 100.0, "lte", "wifi", -60.0, 72.0)],
        "sample_id long, rate double, cpu double, distance double, temp double, voltage double, screen double, "
        "mobile_network string, network string, wifi_strength double, wifi_speed double",
    )
    cuts = cuts_columns({})
    full = build_baskets(df, cuts).first()["items"]
    assert full == ["rate=q1", "cpu=q1", "distance=no", "temp=q1", "voltage=q1", "screen=q1",
                    "mobileNetType=lte", "netType=wifi", "wifiStrength=q1", "wifiSpeed=q1"]
    no_temp = build_baskets(df, cuts, ["temp"]).first()["items"]
    assert "temp=q1" not in no_temp and len(no_temp) == 9
    assert build_baskets(df, cuts, ["temperature"]).first()["items"] == full
    assert build_baskets(df, cuts, ["rate"]).first()["items"] == full
    assert build_baskets(df, cuts, [" screen"]).first()["items"] == full


def test_bin_exclusion_uses_bin_names():
    cuts = {"rate": [1.0], "temp": [20.0], "wifiSpeed": [54.0]}
    names = [n for n, _ in bin_edges_rows(cuts, ["temp"])]
    assert "temperature" in names
    names = [n for n, _ in bin_edges_rows(cuts, ["temperature", "rate"])]
    assert "temperature" not in names and "rate" in names
    edges = dict(bin_edges_rows(cuts))
    assert edges["wifiSpeed"] == [0.0, 54.0, math.inf]
    assert edges["cpu"] == [0.0, 100.0]
