"""Deterministic k-means clustering.

MLlib's k-means initializes from a random sample, which depends on how rows are partitioned, and may
return fewer clusters than requested.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.operators.ranking import number_rows
from skylag.operators.sizes import estimate_num_partitions
from skylag.workspace import materialize

Centroid = list[float]
CONVERGENCE_TOLERANCE = 1e-9


def k_means(points: DataFrame, key: str, features: Sequence[str], k: int) -> DataFrame:
    """Add a zero-based `cluster_no`. Produces `k` clusters, or one per distinct point if there are fewer.

    Lloyd's algorithm is initialized with k equal-sized buckets of the points, sorted by feature sum.
    Iterations can only improve on that split, so convergence is guaranteed and there is no iteration
    limit. Each iteration is one aggregation that returns k rows.
    """
    points = materialize(points)
    num_rows = points.count()
    points = points.coalesce(estimate_num_partitions(num_rows))
    centroids = sorted(map(list, points.select(*features).distinct().take(k + 1)))
    if not centroids:
        return points.withColumn("cluster_no", F.lit(0))
    if len(centroids) > k:
        numbered = number_rows(
            points, [], [sum(map(F.col, features)), key], "_position"
        )
        centroids = _compute_centroids(
            numbered, features, _ntile(F.col("_position"), num_rows, k)
        )
        while True:
            while len(centroids) < k:
                farthest = points.orderBy(
                    F.array_min(_squared_distances(features, centroids)).desc(), key
                )
                centroids.append(list(farthest.select(*features).first()))
            previous = centroids
            centroids = _compute_centroids(
                points, features, _nearest_centroid(features, centroids)
            )
            if (
                len(centroids) == k
                and max(map(math.dist, previous, centroids)) < CONVERGENCE_TOLERANCE
            ):
                break
    return points.withColumn("cluster_no", _nearest_centroid(features, centroids))


def _ntile(row_number: Column, num_rows: int, k: int) -> Column:
    """Map a one-based row number to its bucket when `num_rows` rows are split into k buckets, larger ones first."""
    upper_bounds = [
        bucket * (num_rows // k) + min(bucket, num_rows % k) for bucket in range(1, k)
    ]
    return sum(((row_number > bound).cast("int") for bound in upper_bounds), F.lit(0))


def _squared_distances(features: Sequence[str], centroids: list[Centroid]) -> Column:
    """Return the squared distance to each centroid. Centroids form one literal, so iterations reuse generated code."""
    coordinates = (
        ", ".join(f"{value}D" for value in centroid) for centroid in centroids
    )
    centroids_sql = ", ".join(f"array({coords})" for coords in coordinates)
    distance_sql = " + ".join(
        f"pow(`{name}` - centre[{index}], 2)" for index, name in enumerate(features)
    )
    return F.expr(f"transform(array({centroids_sql}), centre -> {distance_sql})")


def _nearest_centroid(features: Sequence[str], centroids: list[Centroid]) -> Column:
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_centroids(
    points: DataFrame, features: Sequence[str], cluster: Column
) -> list[Centroid]:
    means = points.groupBy(cluster.alias("_cluster")).avg(*features).collect()
    return [list(row[1:]) for row in sorted(means)]
