"""Pairwise tile distances, candidate ranking and exact k-nearest-neighbour search."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    row_number,
)

from tilekin.functions.distances import DISTANCE_EPSILON, euclidean
from tilekin.functions.vectors import as_matrix
from tilekin.operators.ordering import rank_within_group, top_n_per_group
from tilekin.operators.skew import scan_for_probes, skew_join, get_slice_row_limit

DEFAULT_NEIGHBOURS = 20
PERCENTILES = (1, 5, 25, 50, 90)

_QUANTILE_ACCURACY = 2000
_MAX_RANK_PARTITION_ROWS = 200_000
_UNPACK_BATCH_ROWS = 128


def join_pair_tiles(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Inner-join each distinct pair to both of its tiles, prefixing the probe's columns with `probe_`."""
    distinct_pairs = pairs.select("probe_id", "candidate_id").dropna().distinct()
    value_cols = [name for name in tiles.columns if name != "tile_id"]
    probes = tiles.withColumnsRenamed(
        {"tile_id": "probe_id"} | {c: f"probe_{c}" for c in value_cols}
    )
    candidates = tiles.withColumnRenamed("tile_id", "candidate_id")
    return skew_join(
        skew_join(distinct_pairs, probes, "probe_id"), candidates, "candidate_id"
    )


def with_distance(pairs: DataFrame) -> DataFrame:
    """Replace `probe_embedding` and `embedding` with the Euclidean `distance` between them."""
    distance = euclidean("probe_embedding", "embedding")
    return pairs.withColumn("distance", distance).drop("probe_embedding", "embedding")


def compute_pair_distances(pairs: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return the `distance` for each distinct pair whose tiles both have an `embedding`."""
    scored = with_distance(
        join_pair_tiles(pairs, embeddings.select("tile_id", "embedding"))
    )
    return scored.select("probe_id", "candidate_id", "distance")


def rank_candidates(
    distances: DataFrame, top_k: int | None = None, rank_type: str = "int"
) -> DataFrame:
    """Add a per-probe `rank` by ascending distance, breaking ties by id. Keep all rows unless `top_k` is set.

    Range partitioning requires materialization, so it is used only if a probe has too many rows for one task.
    """
    order_cols = ["distance", "candidate_id"]
    skewed_probes = (
        distances.groupBy("probe_id")
        .count()
        .filter(col("count") > get_slice_row_limit(distances, _MAX_RANK_PARTITION_ROWS))
    )
    if top_k:
        ranked = top_n_per_group(distances, "probe_id", order_cols, top_k)
    elif skewed_probes.isEmpty():
        window = Window.partitionBy("probe_id").orderBy(*order_cols)
        ranked = distances.withColumn("rank", row_number().over(window))
    else:
        ranked = rank_within_group(distances, "probe_id", order_cols)
    return ranked.withColumn("rank", col("rank").cast(rank_type))


def find_nearest_by_features(
    tiles: DataFrame, probes: DataFrame, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return each probe's exact `k` nearest other tiles by `squared_distance` between packed vectors."""
    nearest = _find_nearest(tiles, probes, "vector", _squared_feature_distances, k)
    return nearest.withColumn("squared_distance", col("distance").cast("int")).drop(
        "distance"
    )


def find_nearest_by_embedding(
    tiles: DataFrame, probes: DataFrame, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return each probe's exact `k` nearest other tiles by `distance` between embeddings."""
    return _find_nearest(tiles, probes, "embedding", _embedding_distances, k)


def compute_distance_quantiles(
    tiles: DataFrame, probes: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of the embedding distances from each probe to all other tiles.

    Distances are aggregated into quantile sketches on the map side, so only the sketches are shuffled.
    """

    def compute_distances(
        tile_batch: pa.RecordBatch, probe_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        distances = _embedding_distances(
            probe_batch["embedding"], tile_batch["embedding"]
        )
        ids = tile_batch["tile_id"].to_numpy(zero_copy_only=False)
        non_self_distances = [
            row[ids != probe_id]
            for probe_id, row in zip(probe_batch["tile_id"].to_pylist(), distances)
        ]
        distance_lists = pa.array(non_self_distances, pa.list_(pa.float64()))
        yield pa.record_batch(
            {"probe_id": probe_batch["tile_id"], "distances": distance_lists}
        )

    inputs = (df.select("tile_id", "embedding") for df in (tiles, probes))
    probe_distances = scan_for_probes(
        *inputs, compute_distances, "probe_id string, distances array<double>"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        probe_distances.select("probe_id", explode("distances").alias("distance"))
        .groupBy("probe_id")
        .agg(
            count("*").alias("tile_count"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("distance", fractions, _QUANTILE_ACCURACY).alias(
                "distance"
            ),
        )
    )
    exploded = quantiles.select(
        "probe_id", "tile_count", inline(arrays_zip("percentile", "distance"))
    )
    return exploded.select("probe_id", "percentile", "tile_count", "distance")


def _find_nearest(
    tiles: DataFrame,
    probes: DataFrame,
    column: str,
    distance_fn: Callable[[pa.Array, pa.Array], np.ndarray],
    k: int,
) -> DataFrame:
    def find_local_top_k(
        tile_batch: pa.RecordBatch, probe_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        tile_batch = tile_batch.sort_by("tile_id")
        distances = distance_fn(probe_batch[column], tile_batch[column])
        # Keep k + 1, since the probe itself may be among the nearest tiles.
        nearest_idx = np.argsort(distances, axis=1, kind="stable")[:, : k + 1]
        yield pa.record_batch(
            {
                "probe_id": probe_batch["tile_id"].take(
                    np.indices(nearest_idx.shape)[0].ravel()
                ),
                "neighbour_id": tile_batch["tile_id"].take(nearest_idx.ravel()),
                "distance": np.take_along_axis(distances, nearest_idx, axis=1)
                .astype(float)
                .ravel(),
            }
        )

    inputs = (df.select("tile_id", column) for df in (tiles, probes))
    candidates = scan_for_probes(
        *inputs,
        find_local_top_k,
        "probe_id string, neighbour_id string, distance double",
    )
    non_self_matches = candidates.filter("probe_id != neighbour_id")
    nearest = top_n_per_group(
        non_self_matches, "probe_id", ["distance", "neighbour_id"], k
    )
    return nearest.select("probe_id", "rank", "neighbour_id", "distance")


def _squared_feature_distances(probes: pa.Array, tiles: pa.Array) -> np.ndarray:
    """Return pairwise squared Euclidean distances, which are exact in float32 as every sum is a small integer."""
    left = as_matrix(probes).astype(np.float32)
    chunks = []
    for start in range(0, len(tiles), _UNPACK_BATCH_ROWS):
        right = as_matrix(tiles.slice(start, _UNPACK_BATCH_ROWS)).astype(np.float32)
        chunks.append(np.vecdot(right, right) - 2 * (left @ right.T))
    return np.vecdot(left, left)[:, None] + np.hstack(chunks)


def _embedding_distances(probes: pa.Array, tiles: pa.Array) -> np.ndarray:
    left, right = as_matrix(probes), as_matrix(tiles)
    distances = np.sqrt(
        sum(np.subtract.outer(a, b) ** 2 for a, b in zip(left.T, right.T))
    )
    return np.where(distances < DISTANCE_EPSILON, 0.0, distances)
