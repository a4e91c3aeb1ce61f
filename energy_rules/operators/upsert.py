"""Keyed merge into a day-partitioned rates table.

Rows of ``new`` replace stored rows with the same ``sample_id``; other new
rows are inserted; rows listed in ``deleted`` are removed. Only the day
folders that hold a replaced or removed row are rewritten (dynamic partition
overwrite); the other new rows are added to their days as files of their own.
The rows of rewritten days are stored before the write, so the folders being
replaced are never read while they are overwritten. Applying the same merge
twice, or again after a stop, gives the same table.

A day folder is replaced by the rows that remain in it; a day that keeps none
is overwritten with an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_rules.config import store
from energy_rules.schemas import RATES_BY_DAY
from energy_rules.sources.sinks import merge_partitions_by_day, write_partitioned_by_day


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``, on whatever file system it names."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    return files.exists(folder) and len(files.listStatus(folder)) > 0


def read_rates_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RATES_BY_DAY).parquet(path)


def merge_rates(spark: SparkSession, path: str, new: DataFrame, deleted: DataFrame | None = None,
                same_day: bool = False) -> None:
    """Upsert ``new`` (rates with ``day``) into the table at ``path`` by ``sample_id``.

    ``deleted`` is an optional table of the ``sample_id`` values to remove.
    With ``same_day`` a key never changes its day, and ``deleted`` also has
    ``day``: then only the days of the given rows are read.
    """
    columns = RATES_BY_DAY.fieldNames()
    if not table_exists(spark, path):
        write_partitioned_by_day(new.select(*columns), path)
        return
    new = store(new.select(*columns))
    existing = read_rates_table(spark, path)
    keys = new.select("sample_id")
    if deleted is not None:
        keys = keys.unionByName(deleted.select("sample_id"))
        if same_day:
            existing = existing.where(_on(_days(new.select("day").unionByName(deleted.select("day")))))
    elif same_day:
        existing = existing.where(_on(_days(new)))
    replaced = store(existing.select("sample_id", "day").join(keys, "sample_id", "left_semi"))
    rewritten = _days(replaced)
    if rewritten:
        kept = existing.where(_on(rewritten)).join(replaced.select("sample_id"), "sample_id", "left_anti")
        merged = store(kept.select(*columns).unionByName(new.where(_on(rewritten))))
        merge_partitions_by_day(merged, path)
        for day in set(rewritten) - set(_days(merged)):
            folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day
            merged.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={folder}")
    added = new.where(~_on(rewritten))
    if not added.isEmpty():
        write_partitioned_by_day(added, path, "append")


def _days(rows: DataFrame) -> list:
    return [r["day"] for r in rows.select("day").distinct().collect()]  # one row per day


def _on(days: list) -> Column:
    """Whether a row's ``day`` is one of ``days``, which may include NULL."""
    return F.when(F.col("day").isNull(), F.lit(None in days)).otherwise(F.col("day").isin([d for d in days if d is not None]))
