"""Writers. Every batch write replaces its target folder, so a rerun after a
failure replaces partial output instead of adding to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_rules.functions.timecols import utc_day


def with_day(rates: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of ``time`` (epoch seconds)."""
    return rates.withColumn("day", utc_day(rates["time"]))


def write_partitioned_by_day(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store rates as parquet with one folder per UTC ``day``.

    Rows are clustered by day before the write, so each task writes few files;
    adaptive execution splits a day that is too large for one task.
    """
    (
        df.hint("rebalance", F.col("day"))
        .write.mode(mode)
        .partitionBy("day")
        .parquet(path)
    )


def merge_partitions_by_day(df: DataFrame, path: str) -> None:
    """Replace only the day folders present in ``df`` (dynamic partition overwrite)."""
    (
        df.hint("rebalance", F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def write_json_document(doc: DataFrame, path: str) -> None:
    """Write a one-row, one-string-column DataFrame as a single text file in ``path``."""
    doc.coalesce(1).write.mode("overwrite").text(path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of text lines in its sort order, no header or quoting.

    Every range of the order is written by a task of its own. The part files are
    numbered alike, so read in the order of their names they give all lines in order.
    """
    lines.write.mode("overwrite").text(path)
