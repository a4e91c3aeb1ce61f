"""Rule mining over exported ten-feature text files (one file at a time)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_rules.config import job_dir
from energy_rules.operators.cohort import FEATURE_COLUMNS
from energy_rules.operators.feature_lines import parse_feature_lines, quarantine_feature_lines
from energy_rules.plans.app_jobs import report_json
from energy_rules.plans.app_rules import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_SUPPORT,
    bins_literal,
    mine_features,
    release,
    report_rules,
)
from energy_rules.sources import read_named_table
from energy_rules.sources.sinks import write_json_document


class MalformedLineError(ValueError):
    """An exported file holds a line that does not parse."""


def _file_rows(lines: DataFrame, file_name: str) -> DataFrame:
    rows = parse_feature_lines(lines.where(F.col("file_name") == file_name))
    return rows.select(F.col("line_no").alias("sample_id"), *FEATURE_COLUMNS)


def first_file(lines: DataFrame, clean_only: bool = False) -> str | None:
    """The first file name in code-point order (optionally among files without malformed lines)."""
    files = lines.select("file_name").distinct()
    if clean_only:
        bad = quarantine_feature_lines(lines).select("file_name").distinct()
        files = files.join(bad, "file_name", "left_anti")
    row = files.agg(F.min("file_name").alias("f")).first()
    return row["f"] if row else None


def mine_csv_report(lines: DataFrame, file_name: str, min_support: float = DEFAULT_MIN_SUPPORT,
                    min_confidence: float = DEFAULT_MIN_CONFIDENCE, excluded: Sequence[str] = ()) -> DataFrame:
    """Unpruned drain rules of one file with bins and timing; fails on the file's first malformed line."""
    of_file = lines.where(F.col("file_name") == file_name)
    bad = quarantine_feature_lines(of_file).orderBy("line_no").limit(1).collect()
    if bad:
        raise MalformedLineError(f"{file_name}: line {bad[0]['line_no']} does not parse: {bad[0]['line']!r}")
    m = mine_features(_file_rows(lines, file_name), min_support, min_confidence, excluded, exact=True, num_partitions=10)
    listed, exec_ms = report_rules(m.ranked(prune=False))
    release(m)
    return listed.select(
        F.lit(float(min_support)).alias("min_support"),
        F.lit(float(min_confidence)).alias("min_confidence"),
        F.lit(exec_ms).cast("long").alias("execution_time"),
        bins_literal(m.bins()).alias("bins"),
        "rules",
    )


def mine_csv_rules_job(spark: SparkSession, tables_dir: str, file_name: str | None = None,
                       min_support: float = DEFAULT_MIN_SUPPORT, min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                       excluded: Sequence[str] = (), output: str | None = None) -> DataFrame:
    """Report of one exported file's drain rules, also written as one JSON document.

    Without ``file_name`` the first file free of malformed lines is mined.
    """
    lines = read_named_table(spark, tables_dir, "feature_lines")
    file_name = file_name or first_file(lines, clean_only=True)
    report = mine_csv_report(lines, file_name, min_support, min_confidence, excluded)
    path = output or job_dir(spark, "mine_csv_rules", tables_dir, file_name, min_support, min_confidence, sorted(excluded))
    write_json_document(report_json(report, with_app=False), path)
    return report


def csv_drain_rules_job(spark: SparkSession, tables_dir: str, file_name: str | None = None,
                        min_support: float = DEFAULT_MIN_SUPPORT, min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                        excluded: Sequence[str] = ()) -> DataFrame:
    """Ranked, unpruned drain rules of one file with exact cuts, skipping its malformed lines.

    Without ``file_name`` the first file in name order is mined.
    """
    lines = read_named_table(spark, tables_dir, "feature_lines")
    file_name = file_name or first_file(lines)
    m = mine_features(_file_rows(lines, file_name), min_support, min_confidence, excluded, exact=True)
    release(m)
    return m.ranked(prune=False).select("antecedent", "consequent", "confidence", "position")
