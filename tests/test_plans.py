"""Physical plans: no Python UDFs, no Cartesian products, filters reaching the Parquet scan."""

import pytest

from conftest import data_dir
from energy_rules.operators.rates import recent_rates
from energy_rules.plans import app_jobs, table_jobs
from energy_rules.sources import read_named_table


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    table_jobs.samples_to_rates_job,
    table_jobs.pair_rate_quality_job,
    table_jobs.attach_registrations_job,
    table_jobs.app_counts_json_job,
    table_jobs.resolve_mining_requests_job,
    app_jobs.build_baskets_job,
    app_jobs.app_drain_rules_job,
])
def test_no_python_udf_or_cartesian_product(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_recent_slice_pushes_time_filter_and_prunes_days(spark, tmp_path):
    rates = read_named_table(spark, data_dir("sf0.001"), "drain_rates")
    plan = plan_of(recent_rates(rates, "2016-08-01"))
    assert "GreaterThan(time,1470009600)" in plan.split("PushedFilters:")[1]
    stored = table_jobs.write_rates_by_day_job(spark, data_dir("sf0.001"), output=str(tmp_path / "by_day"))
    plan = plan_of(recent_rates(stored, "2016-08-01"))
    assert "PartitionFilters: [isnotnull(day" in plan and "2016-08-01" in plan


def test_projection_reads_only_needed_columns(spark):
    plan = plan_of(app_jobs.app_features_job(spark, data_dir("sf0.001")))
    assert "model" not in plan.split("ReadSchema:")[1].split("\n")[0]
