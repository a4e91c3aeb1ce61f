"""Positions over a whole table without gathering it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_rules.config import materialize

_ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name``, 1, 2, ... in ``order``.

    The rows are sorted by range partitions; each partition numbers its own
    rows and starts after those before it. Only one count per partition
    reaches the driver.
    """
    sorted_rows = materialize(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, _ROW_BITS)
    counts = sorted_rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    if not counts:
        return sorted_rows
    starts, before = [], 1
    for row in counts:
        starts += [F.lit(row["part"]), F.lit(before).cast("long")]
        before += row["count"]
    in_part = F.col(name).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return sorted_rows.withColumn(name, in_part + F.element_at(F.create_map(*starts), part))
