"""Run a streaming job over what has arrived, and where its files live."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from energy_rules.config import job_dir


@dataclass(frozen=True)
class StreamPaths:
    """A streaming job's checkpoint folder and output root."""

    checkpoint: str
    output: str

    def out(self, name: str) -> str:
        return os.path.join(self.output, name)

    @classmethod
    def under(cls, root: str) -> StreamPaths:
        return cls(os.path.join(root, "_checkpoint"), os.path.join(root, "data"))

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, *parts: object) -> StreamPaths:
        return cls.under(job_dir(spark, "streams/" + job, *parts))


def run_available(writer: DataStreamWriter, paths: StreamPaths, name: str, path: str | None = None,
                  once: bool = True) -> StreamingQuery:
    """Start ``writer`` with the job's checkpoint; with ``once`` process what is available and stop."""
    w = writer.option("checkpointLocation", os.path.join(paths.checkpoint, name))
    if once:
        w = w.trigger(availableNow=True)
    query = w.start(path) if path else w.start()
    if once:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise err
    return query
