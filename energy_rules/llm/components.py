"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_rules.llm.common import store


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``(u, m)``: per node the smallest of its neighbours and itself. Counted map-side before the shuffle."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link; a component is named by its smallest node.

    ``links`` has two columns of one sortable type, in any order, repeats and links of
    a node to itself allowed. Each pass ties larger neighbours, then smaller
    ones, to the smallest node in sight, until every component is a star.
    The number of passes grows with the logarithm of a component's size, and
    no pass makes more than two rows of a link.
    """
    a, b = links.columns
    now = store(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    )
    signature = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == signature:
            break
        signature = found
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            both.where("v > u").join(_smallest_neighbour(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        smallest = _smallest_neighbour(larger)
        now = store(
            larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v")))
            .where("u > v").distinct()
        )
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
