"""Weighted k-means that converges to a fixed point with no empty clusters."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    desc,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    zip_with,
)

MAX_ITERATIONS = 1_000

# Differences within this tolerance are treated as floating-point error.
_CONVERGENCE_TOLERANCE = 1e-12

Point = list[float]


def weighted_kmeans(
    points: DataFrame, key: str, features_col: str, weight_col: str, k: int
) -> DataFrame:
    """Add `cluster`, numbered from 0 by each cluster's lowest `key`, and centroid `distance`.

    `features_col` is an array of doubles. `points` is read many times, so materialize it.
    MLlib provides the initial centroids. It may stop early or leave a cluster empty, so Lloyd's
    algorithm continues until every centroid is the weighted mean of the points nearest to it.
    """
    if points.isEmpty():
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    vectors = points.select(
        array_to_vector(col(features_col)).alias("features"), weight_col
    )
    model = KMeans(k=k, weightCol=weight_col, seed=1, maxIter=100, tol=0.0).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    for _ in range(MAX_ITERATIONS):
        assigned = _assign_clusters(points, features_col, centroids)
        updated = _update_centroids(assigned, key, features_col, weight_col, k)
        if _has_converged(centroids, updated):
            return assigned
        centroids = updated
    raise RuntimeError(f"k-means did not settle within {MAX_ITERATIONS} iterations")


def _assign_clusters(
    points: DataFrame, features_col: str, centroids: Sequence[Point]
) -> DataFrame:
    def build_candidate(centroid, cluster):
        squared_diffs = zip_with(features_col, centroid, lambda a, b: (a - b) * (a - b))
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), cluster.alias("cluster"))

    nearest = array_min(transform(lit(list(centroids)), build_candidate))
    return points.withColumn("nearest", nearest).select(
        *points.columns, "nearest.cluster", "nearest.distance"
    )


def _update_centroids(
    assigned: DataFrame, key: str, features_col: str, weight_col: str, k: int
) -> list[Point]:
    """Return cluster means ordered by lowest key, adding the farthest point if fewer than `k`."""
    coordinates = assigned.select("*", posexplode(features_col).alias("axis", "value"))
    summary = (
        coordinates.groupBy("cluster", "axis")
        .agg(
            F.min(key).alias("lowest_key"),
            (F.sum(col("value") * col(weight_col)) / F.sum(weight_col)).alias("mean"),
        )
        .collect()
    )
    means: dict[int, Point] = {}
    for row in sorted(summary, key=lambda row: (row.lowest_key, row.axis)):
        means.setdefault(row.cluster, []).append(row.mean)
    centroids = list(means.values())
    if len(centroids) < k:
        farthest = assigned.orderBy(desc("distance"), key).first()
        if farthest.distance > _CONVERGENCE_TOLERANCE:
            centroids.append(farthest[features_col])
    return centroids


def _has_converged(previous: Sequence[Point], current: Sequence[Point]) -> bool:
    return len(previous) == len(current) and all(
        abs(a - b) <= _CONVERGENCE_TOLERANCE
        for old, new in zip(previous, current)
        for a, b in zip(old, new)
    )
