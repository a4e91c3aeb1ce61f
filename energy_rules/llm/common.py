"""Reading text tables, storing intermediate results and splitting rows for learning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_rules.config import new_folder as new_folder
from energy_rules.config import store as store

#: What separates words: the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
ROW_ID = "_row_id"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """The text's UTF-8 bytes with NULL as the empty text."""
    return text_of(column).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that the result doesn't depend on a locale."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def id_remainder(modulus: int, doc_id: str = "doc_id") -> Column:
    """``crc32(doc_id as text) mod modulus``: a split of the rows that reruns repeat (0 for a NULL id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus, F.lit(0))


def with_row_id(df: DataFrame) -> DataFrame:
    """Each row of ``df`` as one value ``row`` beside :data:`ROW_ID`, an integer of its own.

    Stored, so that every later read gives the same ids. As the row is one
    value, its columns can have any names.
    """
    return store(df.select(F.monotonically_increasing_id().alias(ROW_ID), F.struct("*").alias("row")))


def with_rank(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """``df`` with ``rank``, each row's place (from 0) in the order, found by a range-partitioned sort.

    Unlike a window over all rows this never gathers them in one task: each
    partition counts its own rows and starts after those before it.
    """
    placed = store(df.orderBy(*order).withColumn(rank, F.monotonically_increasing_id()))
    part = F.shiftright(rank, 33)
    starts, before = [], 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row per partition
        starts += [F.lit(row["part"]), F.lit(before)]
        before += row["count"]
    if not starts:
        return placed
    return placed.withColumn(rank, F.col(rank).bitwiseAND(F.lit((1 << 33) - 1)) + F.element_at(F.create_map(*starts), part))
