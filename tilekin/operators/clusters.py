"""Deterministic k-means over unit-scaled embeddings, independent of partitioning.

MLlib's k-means depends on the partitioning and may leave clusters empty. This implementation
initializes centroids from a hash-based sample, uses fixed-point coordinates so that sums are exact,
and reinitializes an empty cluster at the point farthest from its centroid.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, rint, struct, transform

from tilekin.functions import arrow
from tilekin.functions.distances import euclidean
from tilekin.operators.ordering import hash_sample
from tilekin.session import materialize

CLUSTERS = 12

# Fixed-point scale. Each coordinate's sum of squares is 1, so its sums fit in 64 bits at this scale.
_UNITS = 2.0**38
_SEED_POINTS_PER_CLUSTER = 64
_SEED_PASSES = 20


def cluster_tiles(
    tiles: DataFrame, num_clusters: int = CLUSTERS, tolerance: float = 0.008
) -> DataFrame:
    """Return each tile's `cluster_id` and its `distance` from that cluster's centroid.

    Iterates until at most a `tolerance` fraction of the tiles would be reassigned to another centroid.
    """
    fixed_point = transform(
        "embedding", lambda value: rint(value * _UNITS).cast("bigint")
    )
    tiles = tiles.withColumn("point", fixed_point)
    points = materialize(tiles.groupBy("point").agg(count("*").alias("tiles")))
    sample = hash_sample(
        points, "point", num_clusters * _SEED_POINTS_PER_CLUSTER, points.count()
    )
    seeds = sample.toArrow()
    if not seeds.num_rows:
        return tiles.selectExpr("tile_id", "0 AS cluster_id", "0D AS distance")

    prev_centroids = None
    centroids = _seed(
        arrow.lists_to_matrix(seeds["point"]), seeds["tiles"].to_numpy(), num_clusters
    )
    while True:
        sizes, sums, num_reassigned = _compute_cluster_stats(
            points, centroids, prev_centroids
        )
        if prev_centroids is not None and num_reassigned <= tolerance * sizes.sum():
            break
        if sizes.all():
            prev_centroids = centroids
            centroids = sums / sizes[:, None]
        else:
            prev_centroids = None
            centroids[sizes.argmin()] = _find_farthest_point(points, centroids)

    centroid = lit((centroids / _UNITS).tolist())[col("cluster_id")]
    assigned = tiles.withColumn("cluster_id", _nearest_centre(prev_centroids))
    return assigned.select(
        "tile_id", "cluster_id", euclidean("embedding", centroid).alias("distance")
    )


def _compute_cluster_stats(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each cluster's tile count and coordinate sums, and the total number of reassigned tiles."""
    prev_cluster = (
        lit(-1) if prev_centroids is None else _nearest_centre(prev_centroids)
    )
    assigned = points.withColumns(
        {"cluster": _nearest_centre(centroids), "before": prev_cluster}
    )
    sum_exprs = ", ".join(
        f"sum(tiles * point[{axis}])" for axis in range(centroids.shape[1])
    )
    rows = (
        assigned.groupBy("cluster")
        .agg(
            F.sum("tiles"),
            expr(f"array({sum_exprs})"),
            expr("sum(if(cluster = before, 0, tiles))"),
        )
        .collect()
    )
    sizes = np.zeros(len(centroids))
    sums = np.zeros(centroids.shape)
    for cluster, size, total, _ in rows:
        sizes[cluster], sums[cluster] = size, total
    return sizes, sums, sum(num_reassigned for *_, num_reassigned in rows)


def _find_farthest_point(points: DataFrame, centroids: np.ndarray) -> list[int]:
    distance = euclidean("point", lit(centroids.tolist())[col("cluster")])
    assigned = points.withColumn("cluster", _nearest_centre(centroids))
    return assigned.agg(F.max(struct(distance, "point"))["point"]).first()[0]


def _nearest_centre(centroids: np.ndarray) -> Column:
    @arrow.arrow_column_udf("int")
    def assign_cluster(points: pa.Array) -> pa.Array:
        return pa.array(
            _squared_distances(arrow.lists_to_matrix(points), centroids).argmin(axis=1),
            pa.int32(),
        )

    return assign_cluster("point")


def _seed(points: np.ndarray, weights: np.ndarray, num_clusters: int) -> np.ndarray:
    """Initialize centroids from the sample alone.

    Runs k-means++ (Arthur and Vassilvitskii, SODA 2007) followed by a few Lloyd iterations.
    """
    rng = np.random.default_rng(0)
    sampling_weights = weights
    selected = []
    for _ in range(min(num_clusters, len(points))):
        selected.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[selected]).min(
            axis=1
        )
    centroids = points[selected].astype(float)
    for _ in range(_SEED_PASSES):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                points, axis=0, weights=weights * (labels == cluster)
            )
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids, dtype=float).sum(axis=2)
