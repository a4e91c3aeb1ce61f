"""Streaming jobs fed in several batches, stopped and restarted, against the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import data_dir, rows_of
from energy_rules.operators.rates import recent_rates
from energy_rules.plans.app_jobs import app_drain_rules
from energy_rules.plans.table_jobs import pairs_to_rates_job, samples_to_rates_job
from energy_rules.sources import read_named_table
from energy_rules.streaming import jobs as S
from energy_rules.streaming.runner import StreamPaths

FOLDER = "sf0.001"


def land_in_batches(table: str, parts: int, order_by: str | None = None) -> list[str]:
    """Split a stored table into ``parts`` files (in arrival order when given) in a new folder."""
    t = pq.read_table(os.path.join(data_dir(FOLDER), f"{table}.parquet"))
    if order_by:
        t = t.sort_by(order_by)
    root = tempfile.mkdtemp(prefix=f"er-land-{table}-")
    step = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        f = os.path.join(root, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), f)
        files.append(f)
    return files


def run_with_restart(start, files):
    """Feed the first half of the files, stop, then feed the rest in one-file batches."""
    landing = tempfile.mkdtemp(prefix="er-stream-src-")
    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    start(landing, 1)
    for f in files[half:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    start(landing, 1)


def paths():
    return StreamPaths.under(tempfile.mkdtemp(prefix="er-stream-"))


def test_ingest_samples(spark):
    p = paths()
    run_with_restart(lambda src, m: S.ingest_samples(spark, src, p, max_files=m),
                     land_in_batches("device_samples", 6, "received_at"))
    got = spark.read.parquet(p.out("samples"))
    from energy_rules.operators.samples import load_device_samples

    expected = load_device_samples(read_named_table(spark, data_dir(FOLDER), "device_samples"))
    assert rows_of(got.select(*expected.columns).collect()) == rows_of(expected.collect())


def test_samples_to_rates_stream_handles_late_samples(spark):
    p = paths()
    regs = read_named_table(spark, data_dir(FOLDER), "registrations")
    run_with_restart(lambda src, m: S.samples_to_rates_stream(spark, src, regs, p, max_files=m),
                     land_in_batches("device_samples", 6, "received_at"))
    got = spark.read.parquet(p.out("rates"))
    expected = samples_to_rates_job(spark, data_dir(FOLDER))
    assert rows_of(got.select(*expected.columns).collect()) == rows_of(expected.collect())


def test_a_replayed_batch_leaves_the_same_rates(spark):
    """A stop between the writes of a batch and its commit makes Spark run the batch again."""
    p = paths()
    regs = read_named_table(spark, data_dir(FOLDER), "registrations")
    files = land_in_batches("device_samples", 3, "received_at")
    source = os.path.dirname(files[0])
    S.samples_to_rates_stream(spark, source, regs, p, max_files=1)
    before = rows_of(spark.read.parquet(p.out("rates")).collect())
    commits = os.path.join(p.checkpoint, "samples_to_rates", "commits")
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(commits, name))
    S.samples_to_rates_stream(spark, source, regs, p, max_files=1)
    assert os.path.exists(os.path.join(commits, "2"))
    assert rows_of(spark.read.parquet(p.out("rates")).collect()) == before


def test_pairs_to_rates_stream(spark):
    p = paths()
    regs = read_named_table(spark, data_dir(FOLDER), "registrations")
    files = land_in_batches("sample_pairs", 4)
    # The first batch arrives again later under another name: its pairs must not be added twice.
    again = files[0].replace("part-000", "part-999")
    pq.write_table(pq.read_table(files[0]), again)
    run_with_restart(lambda src, m: S.pairs_to_rates_stream(spark, src, regs, p, max_files=m), files + [again])
    got = spark.read.parquet(p.out("rates"))
    expected = pairs_to_rates_job(spark, data_dir(FOLDER))
    assert rows_of(got.select(*expected.columns).collect()) == rows_of(expected.collect())


def test_app_drain_rules_stream_refits_on_the_whole_cohort(spark):
    files = land_in_batches("drain_rates", 3)
    p = paths()
    run_with_restart(lambda src, m: S.app_drain_rules_stream(spark, src, p, max_files=m), files)
    expected = app_drain_rules(read_named_table(spark, data_dir(FOLDER), "drain_rates"), "com.pelliq.chat")
    got = spark.read.parquet(p.out("rules"))
    assert rows_of(got.select(*expected.columns).collect()) == rows_of(expected.collect())


@pytest.mark.parametrize("name", ["stream_recent_rates_job", "stream_resolve_requests_job"])
def test_table_runner_is_idempotent(spark, name):
    job = getattr(S, name)
    first = job(spark, data_dir(FOLDER)).count()
    assert job(spark, data_dir(FOLDER)).count() == first
