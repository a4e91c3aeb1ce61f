import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("drain_rates", "rate_samples", "device_samples", "sample_pairs", "registrations", "feature_lines", "mining_requests")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("energy-rules-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="er-test-ckpt-"))
    session.conf.set("spark.energy_rules.outputDir", tempfile.mkdtemp(prefix="er-test-out-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    conns = {}

    def connect(folder: str):
        if folder not in conns:
            c = duckdb.connect()
            for t in TABLES:
                c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            conns[folder] = c
        return conns[folder]

    return connect


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(spark_rows):
    return Counter(tuple(_norm(x) for x in r) for r in spark_rows)


def assert_same_rows(spark_df, duck_rel, columns=None):
    """Compare a Spark DataFrame with a DuckDB relation as multisets of rows."""
    cols = columns or spark_df.columns
    got = rows_of(spark_df.select(*cols).collect())
    expected = Counter(tuple(_norm(x) for x in r) for r in duck_rel.fetchall())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
