"""Insight jobs against their expected-result SQL, or against a plain computation from the rules."""

import pytest
from conftest import assert_same_rows, data_dir
from pyspark.sql import functions as F

from energy_rules.functions.timecols import midnight_epoch
from energy_rules.operators.positions import with_position
from energy_rules.plans import insights, insights_sql
from energy_rules.plans.app_jobs import DEFAULT_APP, app_drain_rules, app_drain_rules_job, build_baskets_job
from energy_rules.sources import read_named_table

CASES = [
    (insights.app_drain_impact_job, insights_sql.APP_DRAIN_IMPACT_SQL),
    (insights.device_rate_outliers_job, insights_sql.DEVICE_RATE_OUTLIERS_SQL),
    (insights.drain_by_battery_state_job, insights_sql.DRAIN_BY_BATTERY_STATE_SQL),
    (insights.export_app_features_job, insights_sql.EXPORT_APP_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, duck, folder, job, sql):
    tables = data_dir(folder)
    assert_same_rows(job(spark, tables), duck(tables).sql(sql))


def test_advice_lists_the_rules_that_the_latest_basket_meets(spark):
    folder = data_dir("sf0.001")
    rules = [r for r in app_drain_rules_job(spark, folder).orderBy("position").collect() if r["consequent"] == "rate=q4"]
    items = {r["sample_id"]: set(r["items"]) for r in build_baskets_job(spark, folder).collect()}
    latest = {}
    for r in read_named_table(spark, folder, "drain_rates").where(F.array_contains("apps", DEFAULT_APP)).collect():
        latest[r["uuid"]] = max(latest.get(r["uuid"], (0, 0)), (r["time"], r["sample_id"]))
    expected = {
        (uuid, sample, time, position, tuple(rule["antecedent"]), rule["confidence"])
        for uuid, (time, sample) in latest.items()
        for position, rule in enumerate((r for r in rules if set(r["antecedent"]) <= items[sample]), 1)
    }
    got = insights.device_drain_advice_job(spark, folder).collect()
    assert len(got) == len(expected) > 0
    assert expected == {
        (r["uuid"], r["sample_id"], r["time"], r["position"], tuple(r["antecedent"]), r["confidence"]) for r in got
    }


def test_later_rates_do_not_change_the_validated_rules(spark):
    folder, day = data_dir("sf0.001"), "2016-08-22"
    rates = read_named_table(spark, folder, "drain_rates")
    got = insights.validate_drain_rules_job(spark, folder, day=day).orderBy("position").collect()
    alone = app_drain_rules(rates.where(F.col("time") <= midnight_epoch(day)), DEFAULT_APP).orderBy("position").collect()
    columns = ["antecedent", "consequent", "confidence", "position"]
    assert [[r[c] for c in columns] for r in got] == [[r[c] for c in columns] for r in alone]
    assert any(r["later_rows"] for r in got)
    # Tested on the rates that they come from, rules keep their confidence.
    earlier = rates.where(F.col("time") <= midnight_epoch(day))
    again = earlier.unionByName(earlier.withColumn("time", F.lit(midnight_epoch(day) + 1).cast("long")))
    for r in insights.validate_drain_rules(again, DEFAULT_APP, day).collect():
        assert r["later_confidence"] == r["confidence"]


def test_rules_by_model_equal_mining_with_one_model_only(spark):
    rates = read_named_table(spark, data_dir("sf0.001"), "drain_rates")
    columns = ["antecedent", "consequent", "confidence", "position"]
    same = rates.withColumn("model", F.when(F.col("sample_id") % 2 == 0, " Nova 5\t").otherwise("nova 5"))
    got = insights.app_rules_by_model(same, DEFAULT_APP, min_rows=1).orderBy("position").collect()
    alone = app_drain_rules(rates, DEFAULT_APP).orderBy("position").collect()
    assert {r["model"] for r in got} == {"nova 5"}
    assert [[r[c] for c in columns] for r in got] == [[r[c] for c in columns] for r in alone]


def test_positions_run_over_all_partitions(spark):
    rows = with_position(spark.range(1000, numPartitions=7), [F.desc("id")]).collect()
    assert sorted((r["position"], r["id"]) for r in rows) == [(i + 1, 999 - i) for i in range(1000)]
    assert with_position(spark.range(0), [F.desc("id")]).collect() == []
