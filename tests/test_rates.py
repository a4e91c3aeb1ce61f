"""Pairing, rates and the registration as-of join on small made-up devices."""

from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from energy_rules.operators.rates import (
    attach_as_of,
    flat_samples_to_pairs,
    flat_samples_to_rates,
    pairs_to_rates,
    rates_from_flat_pairs,
    recent_rates,
    registration_intervals,
    samples_to_rates,
)
from energy_rules.operators.samples import android_only, busy_devices, samples_to_pairs
from energy_rules.operators.upsert import merge_rates, read_rates_table
from energy_rules.schemas import FLAT_SAMPLES, RATES_BY_DAY, REGISTRATIONS
from energy_rules.sources import read_named_table

# Made-up device ids and readings.
A = "aaaaaaaaaaaaaaaa"
IOS = "4AC78209-F185-42C9-A0A8-1BB4C9D7CFA0"


def flat_samples(spark, rows):
    full = [
        (sid, uuid, t, None, level, None, 0.0, apps, 10.0, 100.0, 30.0, 4.0, "lte", "wifi", -60, 72)
        for sid, uuid, t, level, apps in rows
    ]
    return spark.createDataFrame(full, FLAT_SAMPLES)


def regs(spark, rows):
    return spark.createDataFrame([(u, t, m, o, "android") for u, t, m, o in rows], REGISTRATIONS)


def test_pairs_cross_time_buckets_and_drop_copies(spark):
    rows = [
        (1, A, 100, 90.0, ["x"]),
        (2, A, 3700, 80.0, ["y", None]),     # next hour bucket
        (2, A, 3700, 80.0, ["y", None]),     # re-upload
        (3, A, 90000, 70.0, None),           # next day
        (4, A, 90000, 60.0, ["x"]),          # same time, ordered by id
    ]
    pairs = flat_samples_to_pairs(flat_samples(spark, rows), bucket_seconds=3600)
    got = sorted((r["prev_sample_id"], r["sample_id"]) for r in pairs.collect())
    assert got == [(1, 2), (2, 3), (3, 4)]
    rates = {r["sample_id"]: r for r in rates_from_flat_pairs(pairs, regs(spark, [])).collect()}
    assert set(rates) == {2, 3}                       # zero elapsed pair (3, 4) dropped
    assert rates[2]["rate"] == (90.0 - 80.0) / 3600
    assert rates[2]["apps"] == ["x", "y"]
    assert rates[3]["apps"] == ["y"]


def test_busy_devices_are_paired_in_stretches(spark):
    times = [7, 9, 3700, 3701, 3702, 7300, 90000, 90001, 200000]
    rows = [(i, A, t, 100.0 - i, [f"app{i}"]) for i, t in enumerate(times)] + [(20, A[:-1] + "c", 5, 9.0, []), (21, A[:-1] + "c", 8, 8.0, [])]
    flat = flat_samples(spark, rows + rows[2:4])
    r = regs(spark, [(A, 8, "m1", "o1"), (A, 3702, "m2", "o2"), (A, 90001, "m3", "o3")])
    assert [tuple(b["starts"]) for b in busy_devices(flat, stretch_rows=3).collect()] == [(7200, 198000)]
    whole = flat_samples_to_rates(flat, r).collect()
    assert rows_of(flat_samples_to_rates(flat, r, stretch_rows=3).collect()) == rows_of(whole)
    assert {x["sample_id"]: x["model"] for x in whole} == {
        1: "m1", 2: "m1", 3: "m1", 4: "m2", 5: "m2", 6: "m2", 7: "m3", 8: "m3", 21: None}


def test_android_filter_keeps_sixteen_characters(spark):
    rows = [(1, A, 1, 1.0, []), (2, A + "b", 2, 1.0, []), (3, IOS, 3, 1.0, []), (4, A[:15], 4, 1.0, [])]
    kept = {r["sample_id"] for r in android_only(flat_samples(spark, rows)).collect()}
    assert kept == {1, 4}


def test_registration_as_of_with_ties(spark):
    r = regs(spark, [
        (A, 100, "m1", "o1"),
        (A, 200, "m2", None),
        (A, 200, "m2", "o9"),     # same time: greatest (model, os_version) wins
        (A, 200, None, "zz"),
        (A, 200, "m2", "o9"),     # a repeat changes nothing
        ("other", 50, "q", "q"),
    ])
    iv = {(x["uuid"], x["valid_from"]): x for x in registration_intervals(r).collect()}
    assert iv[(A, 200)]["model"] == "m2" and iv[(A, 200)]["os_version"] == "o9"
    assert iv[(A, 100)]["valid_until"] == 200
    probe = spark.createDataFrame([(A, 99), (A, 100), (A, 199), (A, 200), (A, 10**9), ("nobody", 5)], "uuid string, time long")
    got = {(x["uuid"], x["time"]): (x["registered"], x["model"]) for x in attach_as_of(probe, r).collect()}
    assert got == {
        (A, 99): (False, None), (A, 100): (True, "m1"), (A, 199): (True, "m1"),
        (A, 200): (True, "m2"), (A, 10**9): (True, "m2"), ("nobody", 5): (False, None),
    }


def test_samples_to_rates_equals_pairing_then_pairs_to_rates(spark):
    rows = [(i, A if i % 2 else A[:-1] + "c", 1000 + 37 * i, 100.0 - i, [f"app{i % 3}"]) for i in range(40)]
    flat = flat_samples(spark, rows)
    r = regs(spark, [(A, 1200, "m", "o")])
    direct = rates_from_flat_pairs(flat_samples_to_pairs(flat), r)
    paired = flat_samples_to_pairs(flat).collect()

    def side(sid, t, level, apps):
        return (sid, t, level, None, 0.0, apps, None)

    stored = spark.createDataFrame(
        [(p["uuid"], side(p["prev_sample_id"], p["prev_time"], p["prev_battery_level"], p["prev_apps"]),
          side(p["sample_id"], p["time"], p["battery_level"], p["apps"])) for p in paired],
        "uuid string, prev struct<sample_id:long,time:long,battery_level:double,battery_state:string,"
        "distance_traveled:double,apps:array<string>,android:struct<cpu_usage:double,screen_brightness:double,"
        "battery:struct<temperature:double,voltage:double>,network_info:struct<mobile_network_type:string,"
        "network_type:string,wifi_signal_strength:int,wifi_link_speed:int>>>, curr struct<sample_id:long,time:long,"
        "battery_level:double,battery_state:string,distance_traveled:double,apps:array<string>,android:struct<"
        "cpu_usage:double,screen_brightness:double,battery:struct<temperature:double,voltage:double>,network_info:"
        "struct<mobile_network_type:string,network_type:string,wifi_signal_strength:int,wifi_link_speed:int>>>",
    )
    via_pairs = pairs_to_rates(stored, r)
    key = ["sample_id", "uuid", "time", "rate", "apps", "model", "os_version", "day"]
    assert sorted(map(tuple, direct.select(*key).collect())) == sorted(map(tuple, via_pairs.select(*key).collect()))


def test_recent_filter_edges(spark):
    cutoff = 1466553600
    rows = [(1, cutoff, 0.5), (2, cutoff + 1, 0.0), (3, cutoff + 1, -0.1), (4, cutoff + 1, float("nan")),
            (5, cutoff + 1, None), (6, cutoff + 1, float("inf"))]
    df = spark.createDataFrame(rows, "sample_id long, time long, rate double")
    kept = {r["sample_id"] for r in recent_rates(df, "2016-06-22").collect()}
    assert kept == {2, 6}


def _stored(spark, folder, ids, day="2016-07-01"):
    rows = spark.createDataFrame([(i,) for i in ids], "sample_id long")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RATES_BY_DAY.fields if f.name not in ("sample_id", "day")]
    return rows.select("sample_id", *missing, F.lit(day).cast("date").alias("day")).select(*RATES_BY_DAY.fieldNames())


def test_merging_twice_into_a_uri_keeps_stored_rows(spark, tmp_path):
    path = f"file://{tmp_path}/rates"
    merge_rates(spark, path, _stored(spark, path, [1, 2]))
    merge_rates(spark, path, _stored(spark, path, [2, 3]))
    assert sorted(r[0] for r in read_rates_table(spark, path).select("sample_id").collect()) == [1, 2, 3]


def test_inserting_into_a_stored_day_leaves_its_files(spark, tmp_path):
    path = f"file://{tmp_path}/rates"
    merge_rates(spark, path, _stored(spark, path, [1, 2]).unionByName(_stored(spark, path, [3], "2016-07-02")))
    before = set(tmp_path.glob("rates/day=2016-07-01/*.parquet"))
    new = _stored(spark, path, [4]).unionByName(_stored(spark, path, [3], "2016-07-03"))
    merge_rates(spark, path, new)
    assert before and before < set(tmp_path.glob("rates/day=2016-07-01/*.parquet"))
    merge_rates(spark, path, new)
    days = sorted((r["sample_id"], r["day"].day) for r in read_rates_table(spark, path).select("sample_id", "day").collect())
    assert days == [(1, 1), (2, 1), (3, 3), (4, 1)]


def test_deleting_the_only_row_of_a_day_empties_it(spark, tmp_path):
    path = f"file://{tmp_path}/rates"
    merge_rates(spark, path, _stored(spark, path, [1]).unionByName(_stored(spark, path, [2], "2016-07-02")))
    merge_rates(spark, path, _stored(spark, path, []), spark.createDataFrame([(1,)], "sample_id long"))
    assert [r[0] for r in read_rates_table(spark, path).select("sample_id").collect()] == [2]


def test_stored_pairs_give_the_rates_of_their_samples(spark):
    folder = data_dir("sf0.001")
    samples = read_named_table(spark, folder, "device_samples")
    registrations = read_named_table(spark, folder, "registrations")
    by_pairs = pairs_to_rates(samples_to_pairs(samples), registrations)
    straight = samples_to_rates(samples, registrations)
    assert rows_of(by_pairs.collect()) == rows_of(straight.select(*by_pairs.columns).collect())
    assert by_pairs.count() > 0
