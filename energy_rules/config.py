"""Where jobs keep their outputs, checkpoints and intermediate tables.

Everything lives under shared storage named by the session:
``spark.energy_rules.outputDir`` when set, else a folder under the cluster's
``spark.checkpoint.dir``. Nothing is written to machine-local temp folders.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.energy_rules.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when the cluster names none."""
    # Spark keeps a session's checkpoints in a subfolder of its own; outputs must outlive the session.
    root = spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(spark.sparkContext.getCheckpointDir() or "")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for checkpoints and outputs"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder so ``DataFrame.checkpoint`` works."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    return os.path.join(_strip_scheme(checkpoint_root(spark)), "energy_rules")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def run_key(*parts: object) -> str:
    """Stable short key for a job's inputs and parameters, so reruns land in the same place."""
    digest = hashlib.sha1("\x1f".join(repr(p) for p in parts).encode()).hexdigest()
    return digest[:16]


def job_dir(spark: SparkSession, job: str, *parts: object) -> str:
    """Output folder for ``job`` run over ``parts`` (inputs and parameters)."""
    return os.path.join(output_root(spark), job, run_key(*parts))


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    The rows are cached while the checkpoint is written, so the input is
    computed once (an eager checkpoint alone computes it twice), and the
    cache is released afterwards: later reads come from the checkpoint files.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it from there.

    Later steps then don't compute it again, and a lost executor costs only
    the tasks it ran. The folder is deleted when the Python process ends.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession) -> str:
    """A path of its own below the shared checkpoint folder, deleted when the Python process ends."""
    path = f"{checkpoint_root(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    atexit.register(_delete, spark, path)
    return path


def _delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_folder` named, if Spark still runs."""
    context = spark.sparkContext
    if context._jsc is None:
        return
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
