"""Jobs that turn stored tables into stored tables: samples, pairs, rates, usage counts, feature files.

Each job reads its inputs with declared schemas, writes its result under
the job's output folder (replacing any earlier or partial output) and
returns the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_rules.config import job_dir, materialize
from energy_rules.operators import rates as rate_ops
from energy_rules.operators.feature_lines import parse_feature_lines, quarantine_feature_lines
from energy_rules.operators.requests import resolve_mining_requests
from energy_rules.operators.samples import load_device_samples, one_per_sample, samples_to_pairs
from energy_rules.operators.usage import app_stats, counts_json_lines, stats_tsv_lines
from energy_rules.schemas import RATES_BY_DAY, SAMPLE_PAIRS
from energy_rules.sources import read_named_table
from energy_rules.sources.sinks import (
    with_day,
    write_partitioned_by_day,
    write_text_lines,
)

DEFAULT_CUTOFF = "2016-06-22"


def _out(spark: SparkSession, job: str, tables_dir: str, *params, output: str | None = None) -> str:
    return output or job_dir(spark, job, tables_dir, *params)


def _write_rates(spark: SparkSession, rates: DataFrame, path: str) -> DataFrame:
    write_partitioned_by_day(rates, path)
    return spark.read.schema(RATES_BY_DAY).parquet(path)


def load_device_samples_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Flattened samples, one row per sample id, stored as parquet."""
    path = _out(spark, "load_device_samples", tables_dir, output=output)
    samples = load_device_samples(read_named_table(spark, tables_dir, "device_samples"))
    samples.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_rates_by_day_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The drain rates table stored with one folder per UTC day."""
    path = _out(spark, "write_rates_by_day", tables_dir, output=output)
    return _write_rates(spark, with_day(read_named_table(spark, tables_dir, "drain_rates")), path)


def recent_rates_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, output: str | None = None) -> DataFrame:
    """The recent, non-negative slice of the drain rates, stored by day."""
    path = _out(spark, "recent_rates", tables_dir, cutoff, output=output)
    sliced = rate_ops.recent_rates(read_named_table(spark, tables_dir, "drain_rates"), cutoff)
    return _write_rates(spark, sliced, path)


def pairs_to_rates_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rates from the stored sample pairs and registrations, stored by day."""
    path = _out(spark, "pairs_to_rates", tables_dir, output=output)
    rates = rate_ops.pairs_to_rates(
        read_named_table(spark, tables_dir, "sample_pairs"),
        read_named_table(spark, tables_dir, "registrations"),
    )
    return _write_rates(spark, rates, path)


def samples_to_pairs_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Pairs of consecutive samples of each Android device, stored for later rate computations."""
    path = _out(spark, "samples_to_pairs", tables_dir, output=output)
    samples_to_pairs(read_named_table(spark, tables_dir, "device_samples")).write.mode("overwrite").parquet(path)
    return spark.read.schema(SAMPLE_PAIRS).parquet(path)


def samples_to_rates_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rates straight from raw samples and registrations, stored by day."""
    path = _out(spark, "samples_to_rates", tables_dir, output=output)
    rates = rate_ops.samples_to_rates(
        read_named_table(spark, tables_dir, "device_samples"),
        read_named_table(spark, tables_dir, "registrations"),
    )
    return _write_rates(spark, rates, path)


def samples_to_recent_rates_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF,
                                output: str | None = None) -> DataFrame:
    """Rates from raw samples, keeping the recent non-negative ones; pairing sees all samples."""
    path = _out(spark, "samples_to_recent_rates", tables_dir, cutoff, output=output)
    rates = rate_ops.samples_to_rates(
        read_named_table(spark, tables_dir, "device_samples"),
        read_named_table(spark, tables_dir, "registrations"),
    )
    return _write_rates(spark, rate_ops.recent_rates(rates.drop("day"), cutoff), path)


def upsert_rates_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge rates computed from the raw samples into the stored rates, keyed by sample id.

    The stored rates (one row per sample id) are written as the day-partitioned
    table first; the merge then rewrites only the days it touches.
    """
    from energy_rules.operators.upsert import merge_rates

    path = _out(spark, "upsert_rates", tables_dir, output=output)
    old = with_day(one_per_sample(read_named_table(spark, tables_dir, "drain_rates")))
    write_partitioned_by_day(old, path)
    new = rate_ops.samples_to_rates(
        read_named_table(spark, tables_dir, "device_samples"),
        read_named_table(spark, tables_dir, "registrations"),
    )
    merge_rates(spark, path, new)
    return spark.read.schema(RATES_BY_DAY).parquet(path)


def attach_registrations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device details valid at each distinct stored pair's later sample."""
    return rate_ops.attach_registrations(
        read_named_table(spark, tables_dir, "sample_pairs"),
        read_named_table(spark, tables_dir, "registrations"),
    )


def pair_rate_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of dropped, negative, missing, unregistered and non-Android pairs."""
    return rate_ops.pair_rate_quality(
        read_named_table(spark, tables_dir, "sample_pairs"),
        read_named_table(spark, tables_dir, "registrations"),
    )


def app_counts_json_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per-app counts over stored rates, also written as one JSON object."""
    path = _out(spark, "app_counts_json", tables_dir, output=output)
    stats = materialize(app_stats(read_named_table(spark, tables_dir, "drain_rates")))
    write_text_lines(counts_json_lines(stats), path)
    return stats.select("app", "count")


def _stats_job(spark, rates, path) -> DataFrame:
    stats = app_stats(rates)
    stats = materialize(stats)
    write_text_lines(stats_tsv_lines(stats), path)
    return stats


def app_stats_tsv_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """App counts by name descending, also written as ``app<TAB>count`` lines."""
    path = _out(spark, "app_stats_tsv", tables_dir, output=output)
    return _stats_job(spark, read_named_table(spark, tables_dir, "drain_rates"), path)


def recent_app_stats_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, output: str | None = None) -> DataFrame:
    """App counts over the recent, non-negative rates, by name descending."""
    path = _out(spark, "recent_app_stats", tables_dir, cutoff, output=output)
    rates = rate_ops.recent_rates(read_named_table(spark, tables_dir, "drain_rates"), cutoff)
    return _stats_job(spark, rates, path)


def parse_feature_lines_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed rows of the exported feature lines that parse; the others are written to quarantine."""
    root = _out(spark, "feature_lines", tables_dir, output=output)
    lines = read_named_table(spark, tables_dir, "feature_lines")
    parse_feature_lines(lines).write.mode("overwrite").parquet(f"{root}/parsed")
    quarantine_feature_lines(lines).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/parsed")


def quarantine_feature_lines_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every exported feature line that does not parse, as stored, written as its own table."""
    path = _out(spark, "quarantine_feature_lines", tables_dir, output=output)
    quarantine_feature_lines(read_named_table(spark, tables_dir, "feature_lines")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def resolve_mining_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged requests with their resolved, validated parameters."""
    return resolve_mining_requests(read_named_table(spark, tables_dir, "mining_requests"))



