"""The streaming jobs. Each has a builder that starts the query over a stream
source (a landing folder, a glob or one parquet file) and a table-level
runner that processes everything available and returns the output table."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from energy_rules.config import store
from energy_rules.functions.timecols import utc_day
from energy_rules.operators.cohort import app_cohort
from energy_rules.operators.feature_lines import parse_feature_lines, quarantine_feature_lines
from energy_rules.operators.rates import (
    paired_to_flat,
    pairs_to_rates,
    rates_from_flat_pairs,
    recent_rates,
)
from energy_rules.operators.requests import resolve_mining_requests
from energy_rules.operators.samples import (
    android_only,
    busy_devices,
    flatten_samples,
    one_per_sample,
    pair_consecutive,
    pair_in_stretches,
)
from energy_rules.operators.upsert import merge_rates, read_rates_table, table_exists
from energy_rules.operators.usage import app_counts
from energy_rules.plans.app_jobs import DEFAULT_APP, app_drain_rules
from energy_rules.plans.app_rules import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_SUPPORT
from energy_rules.schemas import DRAIN_RATES, FLAT_SAMPLES, RATES_BY_DAY
from energy_rules.sources import read_named_table, stream_named_table, table_path
from energy_rules.streaming.runner import StreamPaths, run_available

DEVICE_PARTS = 16


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


# Samples -----------------------------------------------------------------

def ingest_samples(spark: SparkSession, source: str, paths: StreamPaths, once: bool = True, max_files: int | None = None):
    """Flatten arriving samples and append each ``sample_id`` once, however late its repeat arrives.

    The seen ids live in the streaming state store, so the de-duplication is
    exact across restarts; the file sink's commit log makes the append
    exactly-once.
    """
    flat = flatten_samples(stream_named_table(spark, source, "device_samples", max_files))
    deduped = flat.dropDuplicates(["sample_id"])
    writer = deduped.writeStream.format("parquet").outputMode("append")
    return run_available(writer, paths, "ingest", paths.out("samples"), once)


def stream_ingest_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the uploaded samples table as a stream; returns the clean samples table."""
    paths = StreamPaths.for_job(spark, "stream_ingest_samples", tables_dir)
    ingest_samples(spark, table_path(tables_dir, "device_samples"), paths)
    return spark.read.schema(FLAT_SAMPLES).parquet(paths.out("samples"))


def _device_part() -> Column:
    """The folder of a device's days: batches of few devices read few folders."""
    return F.pmod(F.xxhash64("uuid"), F.lit(DEVICE_PARTS)).cast("int")


def _values(df: DataFrame, column: str) -> list:
    return [r[0] for r in df.select(column).distinct().collect()]


def _changed_rates(fresh: DataFrame, same_days: DataFrame, other_days: DataFrame, registrations: DataFrame):
    """Rates that new samples bring or change, and the samples that have no rate any more.

    A new sample can only change the pairs of its own device and day and the
    first pair of the device's next day. ``same_days`` holds the stored
    samples of those days, ``other_days`` the first and last sample of all
    other days of the devices.
    """
    columns = FLAT_SAMPLES.fieldNames()
    rows = (
        fresh.select(*columns).unionByName(same_days.select(*columns)).withColumn("changed", F.lit(True))
        .unionByName(other_days.select(*columns).withColumn("changed", F.lit(False)))
    )
    changed = F.col("changed") | F.col("prev.changed")
    busy = busy_devices(rows)
    pairs = paired_to_flat(pair_in_stretches(rows, ["battery_level", "apps", "changed"], busy).where(changed))
    # Pairs without elapsed time have no rate; a stored rate of their later sample goes.
    unrated = pair_consecutive(rows.select("uuid", "time", "sample_id", "changed"), ["changed"]).where(
        changed & (F.col("time") == F.col("prev.time")))
    return rates_from_flat_pairs(pairs, registrations, busy), unrated.select("sample_id", utc_day(F.col("time")).alias("day"))


def samples_to_rates_stream(spark: SparkSession, source: str, registrations: DataFrame, paths: StreamPaths,
                            once: bool = True, max_files: int | None = None):
    """Keep the rates table equal to the batch rates of all samples seen so far.

    The state of the devices lies in the job's checkpoint folder: all samples
    by day, and the first and last sample of each device and day by a hash of
    the device. A micro-batch reads the days it has samples of, and the day
    ends of its devices; new samples are paired with their neighbours and the
    affected rates are upserted by ``sample_id`` in the days concerned (a late
    sample replaces the pair it splits).

    Each batch writes state of its own and reads that of earlier batches only,
    so a batch that is replayed after a stop does the same work again and
    leaves the same tables. Repeats of a sample are whole rows, hence of the
    same day; they are left out.
    """
    samples_path, ends_path = (os.path.join(paths.checkpoint, "devices", name) for name in ("samples", "day_ends"))
    rates_path = paths.out("rates")
    columns = FLAT_SAMPLES.fieldNames()

    def earlier(path: str, partition: str, batch_id: int) -> DataFrame:
        schema = StructType([*FLAT_SAMPLES, *StructType.fromDDL(partition), StructField("batch_id", LongType())])
        if not table_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived = android_only(batch).select(*columns, utc_day(F.col("time")).alias("day"), _device_part().alias("part"))
        days = _values(arrived, "day")
        stored = earlier(samples_path, "day date", batch_id).where(F.col("day").isin(days))
        fresh = store(one_per_sample(arrived).join(stored.select("sample_id"), "sample_id", "left_anti"))
        if fresh.isEmpty():
            return
        touched = fresh.select("uuid", "day").distinct()
        same_days = store(stored.join(touched, ["uuid", "day"], "left_semi").select(*columns, "day"))
        ends = earlier(ends_path, "part int", batch_id).where(F.col("part").isin(_values(fresh, "part"))).withColumn("day", utc_day(F.col("time")))
        other_days = _day_ends(
            ends.join(touched.select("uuid").distinct(), "uuid", "left_semi").join(touched, ["uuid", "day"], "left_anti"))
        rates, unrated = _changed_rates(fresh, same_days, other_days, registrations)
        merge_rates(spark, rates_path, rates, unrated, same_day=True)
        in_day = Window.partitionBy("day", "uuid").orderBy("time", "sample_id")
        is_end = F.lag("time").over(in_day).isNull() | F.lead("time").over(in_day).isNull()
        batch_path = _batch_dir(samples_path, batch_id)
        fresh.select(*columns, "day").repartition("day").withColumn("is_end", is_end).write.mode("overwrite").partitionBy("day").parquet(batch_path)
        ends = spark.read.schema(StructType([*FLAT_SAMPLES, StructField("is_end", BooleanType())])).parquet(batch_path).where("is_end")
        ends.select(*columns, _device_part().alias("part")).write.mode("overwrite").partitionBy("part").parquet(_batch_dir(ends_path, batch_id))

    flat = flatten_samples(stream_named_table(spark, source, "device_samples", max_files))
    writer = flat.writeStream.foreachBatch(process)
    return run_available(writer, paths, "samples_to_rates", None, once)


def _day_ends(samples: DataFrame) -> DataFrame:
    """The first and the last sample of each device and day (the same row twice if there is one)."""
    row = F.struct("time", "sample_id", *[c for c in FLAT_SAMPLES.fieldNames() if c not in ("time", "sample_id")])
    ends = samples.groupBy("uuid", "day").agg(F.array(F.min(row), F.max(row)).alias("ends"))
    return ends.select(F.inline("ends")).select(*FLAT_SAMPLES.fieldNames())


def stream_samples_to_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates kept current from the uploaded samples stream; returns the rates table."""
    paths = StreamPaths.for_job(spark, "stream_samples_to_rates", tables_dir)
    regs = read_named_table(spark, tables_dir, "registrations")
    samples_to_rates_stream(spark, table_path(tables_dir, "device_samples"), regs, paths)
    return read_rates_table(spark, paths.out("rates"))


# Pairs and rates -----------------------------------------------------------

def pairs_to_rates_stream(spark: SparkSession, source: str, registrations: DataFrame, paths: StreamPaths,
                          once: bool = True, max_files: int | None = None):
    """Rates from arriving pairs; a pair repeated in a later batch is dropped by the state store."""
    pairs = stream_named_table(spark, source, "sample_pairs", max_files)
    row_key = F.sha2(F.to_json(F.struct(*[F.col(c) for c in pairs.columns])), 256)
    unique = pairs.withColumn("_row", row_key).dropDuplicates(["_row"]).drop("_row")
    rates = pairs_to_rates(unique, registrations, dedupe=False)
    writer = rates.writeStream.format("parquet").outputMode("append").partitionBy("day")
    return run_available(writer, paths, "pairs_to_rates", paths.out("rates"), once)


def stream_pairs_to_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = StreamPaths.for_job(spark, "stream_pairs_to_rates", tables_dir)
    regs = read_named_table(spark, tables_dir, "registrations")
    pairs_to_rates_stream(spark, table_path(tables_dir, "sample_pairs"), regs, paths)
    return read_rates_table(spark, paths.out("rates"))


def recent_rates_stream(spark: SparkSession, source: str, paths: StreamPaths, cutoff: str = "2016-06-22",
                        once: bool = True, max_files: int | None = None):
    """Append the recent, non-negative arriving rates to a day-partitioned table (stateless)."""
    rates = recent_rates(stream_named_table(spark, source, "drain_rates", max_files), cutoff)
    writer = rates.writeStream.format("parquet").outputMode("append").partitionBy("day")
    return run_available(writer, paths, "recent_rates", paths.out("rates"), once)


def stream_recent_rates_job(spark: SparkSession, tables_dir: str, cutoff: str = "2016-06-22") -> DataFrame:
    paths = StreamPaths.for_job(spark, "stream_recent_rates", tables_dir, cutoff)
    recent_rates_stream(spark, table_path(tables_dir, "drain_rates"), paths, cutoff)
    return read_rates_table(spark, paths.out("rates"))


def app_counts_stream(spark: SparkSession, source: str, paths: StreamPaths, once: bool = True, max_files: int | None = None):
    """Running per-app counts in the state store; each batch rewrites the counts table."""
    counts = app_counts(stream_named_table(spark, source, "drain_rates", max_files))
    target = paths.out("counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return run_available(writer, paths, "app_counts", None, once)


def stream_app_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = StreamPaths.for_job(spark, "stream_app_counts", tables_dir)
    app_counts_stream(spark, table_path(tables_dir, "drain_rates"), paths)
    return spark.read.parquet(paths.out("counts"))


def app_drain_rules_stream(spark: SparkSession, source: str, paths: StreamPaths, app: str = DEFAULT_APP,
                           min_support: float = DEFAULT_MIN_SUPPORT, min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                           excluded: Sequence[str] = (), once: bool = True, max_files: int | None = None):
    """Keep one app's pruned rules current: store each batch's cohort rows under its batch id,
    then refit cuts and re-mine over the whole cohort so far and replace the rules table."""
    cohort_root = paths.out("cohort")
    rules_path = paths.out("rules")

    def process(batch: DataFrame, batch_id: int) -> None:
        app_cohort(batch, app).write.mode("overwrite").parquet(_batch_dir(cohort_root, batch_id))
        cohort = spark.read.schema(DRAIN_RATES).parquet(cohort_root)
        rules = app_drain_rules(cohort, app, min_support, min_confidence, excluded)
        rules.write.mode("overwrite").parquet(rules_path)

    rates = stream_named_table(spark, source, "drain_rates", max_files)
    writer = rates.writeStream.foreachBatch(process)
    return run_available(writer, paths, "app_drain_rules", None, once)


def stream_app_drain_rules_job(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP) -> DataFrame:
    paths = StreamPaths.for_job(spark, "stream_app_drain_rules", tables_dir, app)
    app_drain_rules_stream(spark, table_path(tables_dir, "drain_rates"), paths, app)
    return spark.read.parquet(paths.out("rules"))


# Feature files and requests ------------------------------------------------

def feature_files_stream(spark: SparkSession, source: str, paths: StreamPaths, once: bool = True, max_files: int | None = None):
    """Route arriving feature lines to the parsed and quarantine tables, one folder per batch id."""
    parsed_root, bad_root = paths.out("parsed"), paths.out("quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        parse_feature_lines(batch).write.mode("overwrite").parquet(_batch_dir(parsed_root, batch_id))
        quarantine_feature_lines(batch).write.mode("overwrite").parquet(_batch_dir(bad_root, batch_id))

    lines = stream_named_table(spark, source, "feature_lines", max_files)
    return run_available(lines.writeStream.foreachBatch(process), paths, "feature_files", None, once)


def stream_feature_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = StreamPaths.for_job(spark, "stream_feature_files", tables_dir)
    feature_files_stream(spark, table_path(tables_dir, "feature_lines"), paths)
    return spark.read.parquet(paths.out("parsed")).drop("batch_id")


def resolve_requests_stream(spark: SparkSession, source: str, paths: StreamPaths, once: bool = True, max_files: int | None = None):
    """Resolve arriving mining requests and append them (ids are unique; the file sink is exactly-once)."""
    resolved = resolve_mining_requests(stream_named_table(spark, source, "mining_requests", max_files))
    writer = resolved.writeStream.format("parquet").outputMode("append")
    return run_available(writer, paths, "resolve_requests", paths.out("requests"), once)


def stream_resolve_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = StreamPaths.for_job(spark, "stream_resolve_requests", tables_dir)
    resolve_requests_stream(spark, table_path(tables_dir, "mining_requests"), paths)
    return spark.read.parquet(paths.out("requests"))
