"""Files that jobs write for other programs, read back as plain text."""

import json
from pathlib import Path

import pytest
from conftest import data_dir
from energy_rules.plans.app_jobs import mine_app_rules_job
from energy_rules.plans.table_jobs import app_counts_json_job, app_stats_tsv_job
from energy_rules.sources import read_named_table
from energy_rules.sources.tables import SchemaMismatchError


def joined(folder) -> str:
    """All part files, in the order of their names."""
    return "".join(p.read_text(encoding="utf-8") for p in sorted(Path(folder).glob("part-*")))


def test_usage_files_hold_every_app_in_order(spark, tmp_path):
    counts = {r["app"]: r["count"] for r in app_counts_json_job(spark, data_dir("odd"), output=f"{tmp_path}/json").collect()}
    assert json.loads(joined(tmp_path / "json")) == counts
    stats = sorted(app_stats_tsv_job(spark, data_dir("odd"), output=f"{tmp_path}/tsv").collect(), key=lambda r: r["position"])
    assert joined(tmp_path / "tsv") == "".join(f"{r['app']}\t{r['count']}\n" for r in stats)
    assert {r["app"]: r["count"] for r in stats} == counts


def test_a_wrong_column_type_in_any_file_fails_up_front(spark, tmp_path):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/registrations.parquet").limit(5)
    path = f"{tmp_path}/registrations.parquet"
    table.coalesce(1).write.parquet(path)
    assert read_named_table(spark, str(tmp_path), "registrations").count() == 5
    table.withColumn("time", table["time"].cast("string")).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError, match="differ"):
        read_named_table(spark, str(tmp_path), "registrations")


def test_a_missing_column_fails_up_front(spark, tmp_path):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/registrations.parquet").limit(5)
    table.drop("model").write.parquet(f"{tmp_path}/registrations.parquet")
    with pytest.raises(SchemaMismatchError, match="missing column model"):
        read_named_table(spark, str(tmp_path), "registrations")


def test_rule_report_is_one_json_document_with_its_keys_in_order(spark, tmp_path):
    report = mine_app_rules_job(spark, data_dir("sf0.001"), output=f"{tmp_path}/report").first()
    written = json.loads(joined(tmp_path / "report"))
    assert list(written) == ["applicationName", "minSupport", "minConfidence", "FPGrowthRunTime", "executionTime", "bins", "rules"]
    assert written["bins"]["wifiSpeed"][-1] == "Infinity"
    assert [r["confidence"] for r in written["rules"]] == [r["confidence"] for r in report["rules"]]
