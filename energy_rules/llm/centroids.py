"""k-means on integer vectors, the same on every run and cluster.

Components are scaled to integers, so that distances and sums are exact and don't
depend on the order of rows. In every round, built-in array functions compute the
distance of each vector to the centroids, which stand as literals in the plan; the
nearest one is the least (distance, number) pair; one aggregation sums the
components by cluster, in each task before the shuffle. Only one row per cluster
comes to the driver.

Defined cases: vectors that are NULL, have another number of components, or hold a
NULL, NaN or infinite one are left out; a component beyond :data:`BOUND` after
scaling counts as that bound, so that no distance overflows; with fewer vectors
than clusters each vector starts one; repeated rows count and appear each by
itself, and ties go to the smaller number; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_rules.llm.common import store

BOUND = 1 << 27
_GREATEST = (1 << 63) - 1


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``(vec_id, vector)``: the whole vectors of ``embedding`` as ``floor(scale * x)``."""
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    scaled = F.transform(
        "embedding", lambda x: F.greatest(F.lit(-BOUND), F.least(F.lit(BOUND), F.floor(x.cast("double") * scale))).cast("bigint")
    )
    return vectors.where((F.size("embedding") == size) & whole).select("vec_id", scaled.alias("vector"))


def _array(values: Sequence[int]) -> str:
    return f"array({', '.join(f'{v}L' for v in values)})"


def nearest(centroids: Sequence[Sequence[int]]) -> Column:
    """``(distance, cluster)`` of the centroid nearest to ``vector`` by squared Euclidean distance; ties go to the smaller number."""
    distance = "aggregate(zip_with(vector, {}, (a, b) -> (a - b) * (a - b)), 0L, (total, square) -> total + square)"
    # Parsed as one text: calls for every component of every centroid would take longer than the round.
    return F.expr(f"array_min(array({', '.join(
        f'named_struct("distance", {distance.format(_array(c))}, "cluster", {i})' for i, c in enumerate(centroids)
    )}))")


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes; ``seed`` chooses among such orders."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    return [list(r["vector"]) for r in vectors.orderBy(order, "vector").limit(clusters).collect()]


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the floor of the mean of the vectors nearest to it; those without vectors stay."""
    size = len(centroids[0])
    sums = (
        vectors.select("vector", nearest(centroids)["cluster"].alias("cluster"))
        .groupBy("cluster").agg(F.count("*").alias("n"), *[F.expr(f"sum(vector[{i}])").alias(f"s{i}") for i in range(size)])
    )
    after = list(centroids)
    for row in sums.collect():  # one row per cluster
        after[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return after


def centroid_clusters(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to its centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all vectors; sums beyond a bigint count as the greatest one) and ``centroid``.
    """
    kept = store(integer_vectors(vectors, size, scale))
    centroids = first_centroids(kept, clusters, seed)
    if not centroids:
        return kept.select(
            "vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("bigint").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
            F.col("vector").alias("centroid"),
        )
    for _ in range(rounds):
        centroids = moved(kept, centroids)
    assigned = store(kept.select("vec_id", nearest(centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"))
    inertia = [0] * len(centroids)
    for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect():
        inertia[row["cluster"]] = int(row["inertia"])

    return assigned.select(
        "vec_id", "cluster", "distance",
        F.expr(f"{_array([min(i, _GREATEST) for i in inertia])}[cluster]").alias("cluster_inertia"),
        F.lit(min(sum(inertia), _GREATEST)).cast("bigint").alias("inertia"),
        F.expr(f"array({', '.join(map(_array, centroids))})[cluster]").alias("centroid"),
    )
