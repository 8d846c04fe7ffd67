"""Per-feature means, population standard deviations and z-scores of packed vectors.

Features are -1, 0 or 1, so the counts of rises (1) and falls (-1) are sufficient statistics. These
counts are exact, can be summed across tasks, and can be subtracted when tiles are removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, posexplode, stddev_pop

from tilekin.functions import arrow
from tilekin.functions.distances import zero_below
from tilekin.functions.vectors import FEATURE_COUNT, as_matrix, is_packed
from tilekin.operators import summaries
from tilekin.operators.skew import (
    SliceSizes,
    compare_blocks,
    paired_blocks,
    estimate_row_bytes,
    shard_groups,
)
from tilekin.session import materialize

NOISE_THRESHOLD = 1e-12

_COUNT_COLUMNS = ("tile_count", "rises", "falls")
_SHARD_ROWS = 16_384
_SCORING_BLOCK_ROWS = 1024
_CACHE_BLOCK_ROWS = 128
_FINALIZE_BATCH_GROUPS = 32


@dataclass(frozen=True)
class ScalerModel:
    """Fitted statistics for converting vectors to z-scores. Constant features get a z-score of 0."""

    row_count: int
    means: np.ndarray
    stds: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """Scale factor for each centred feature: 1 / std, or 0 if the feature is constant."""
        return np.divide(
            1, self.stds, out=np.zeros_like(self.stds), where=self.stds > 0
        )

    def z_matrix(self, vectors: arrow.ArrowColumn) -> np.ndarray:
        """Return the z-scores of a batch of vectors as a matrix."""
        centred = as_matrix(vectors) - self.means
        return np.multiply(centred, self.weights, out=centred)

    def z_lists(self, vectors: pa.Array) -> pa.Array:
        """Return `z_matrix` as an Arrow column, setting magnitudes below `NOISE_THRESHOLD` to 0."""
        scores = self.z_matrix(vectors)
        scores[np.abs(scores) < NOISE_THRESHOLD] = 0
        return arrow.matrix_to_lists(scores)

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace `vector` with `z` in small batches, as z-scores use 32 times the memory of packed features."""
        for batch in arrow.split_batches(batches, _CACHE_BLOCK_ROWS):
            yield batch.drop_columns("vector").append_column(
                "z", self.z_lists(batch["vector"])
            )

    def scatter(
        self, directions: np.ndarray, features: np.ndarray | arrow.ArrowColumn
    ) -> np.ndarray:
        """Multiply `directions` by Z'Z, where Z holds the z-scores of `features`, unpacking in small blocks."""
        weights = self.weights
        scaled_directions = directions * weights
        total = np.zeros_like(directions)
        buffer = np.empty((min(len(features), _CACHE_BLOCK_ROWS), len(weights)))
        for start in range(0, len(features), _CACHE_BLOCK_ROWS):
            block = features[start : start + _CACHE_BLOCK_ROWS]
            centred = buffer[: len(block)]
            np.subtract(
                block if isinstance(block, np.ndarray) else as_matrix(block),
                self.means,
                out=centred,
            )
            total += (scaled_directions @ centred.T) @ centred
        return total * weights

    def energy(self, vector: Column | str) -> Column:
        """Return a column with the sum of each vector's squared z-scores."""

        @arrow.arrow_column_udf("double")
        def squared_length(vectors: pa.Array) -> pa.Array:
            scores = self.z_matrix(vectors)
            return pa.array(np.square(scores, out=scores).sum(axis=1))

        return squared_length(vector)


EMPTY_SCALER = ScalerModel(0, np.zeros(FEATURE_COUNT), np.zeros(FEATURE_COUNT))


def tally(vectors: DataFrame) -> DataFrame:
    """Count the tiles (`tile_count`), `rises` and `falls` at each feature position `pos`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(_count_steps(batch["vector"]) for batch in batches)
        if isinstance(counts, np.ndarray):
            positions = np.arange(counts.shape[1], dtype=np.int32)
            yield pa.record_batch(
                {"pos": positions, **dict(zip(_COUNT_COLUMNS, counts))}
            )

    schema = "pos int, tile_count bigint, rises bigint, falls bigint"
    projected_df = vectors.select("vector")
    return _sum_step_counts(
        arrow.map_wide_rows(
            projected_df, estimate_row_bytes(projected_df), count_partition, schema
        )
    )


def update_step_counts(
    stored_counts: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Incrementally update the counts from `tally`, scanning only the added and removed vectors."""
    negated_df = tally(removed).select(
        "pos", *((-col(name)).alias(name) for name in _COUNT_COLUMNS)
    )
    return _sum_step_counts(
        stored_counts.unionByName(tally(added)).unionByName(negated_df)
    ).filter("tile_count > 0")


def compute_stats_from_counts(counts: DataFrame) -> DataFrame:
    """Compute `tile_count`, `mean` and `std` per feature position from the output of `tally`."""
    mean, std = _compute_mean_and_std(
        *(col(name).cast("double") for name in _COUNT_COLUMNS)
    )
    stat_cols = {
        "mean": zero_below(mean, NOISE_THRESHOLD),
        "std": zero_below(std, NOISE_THRESHOLD),
    }
    return counts.withColumns(stat_cols).drop("rises", "falls")


def compute_feature_stats(vectors: DataFrame) -> DataFrame:
    """Compute `tile_count`, `mean` and `std` per feature position for packed or real-valued vectors."""
    if is_packed(vectors):
        return compute_stats_from_counts(tally(vectors))
    values_df = vectors.select(posexplode("vector").alias("pos", "value"))
    return values_df.groupBy("pos").agg(
        F.count("*").alias("tile_count"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("std"),
    )


def compute_group_feature_stats(vectors: DataFrame, by: str) -> DataFrame:
    """Compute `tile_count` and the `means` and `stds` arrays per group. Large groups are sharded."""
    if not is_packed(vectors):
        raise TypeError("statistics per group need packed vectors")

    def count_shard(shard: pa.Table) -> pa.Table:
        counts = summaries.encode(_count_steps(shard["vector"]))
        return (
            shard.select([by, "shard"]).slice(0, 1).append_column("summary", [[counts]])
        )

    def finalize_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.split_batches(batches, _FINALIZE_BATCH_GROUPS):
            counts = np.stack(
                [summaries.decode(c) for c in batch["summary"].to_pylist()], axis=1
            )
            means, stds = map(
                arrow.matrix_to_lists, _compute_mean_and_std(*counts.astype(float))
            )
            tile_counts = counts[0, :, 0].astype(np.int64)
            yield pa.record_batch(
                {by: batch[by], "tile_count": tile_counts, "means": means, "stds": stds}
            )

    sharded_df, num_shards = shard_groups(
        vectors.select("tile_id", by, "vector"), by, _SHARD_ROWS
    )
    group_ddl = vectors.select(by).schema.toDDL()
    partials_df = sharded_df.groupBy(by, "shard").applyInArrow(
        count_shard, f"{group_ddl}, shard int, summary binary"
    )
    return summaries.merge(partials_df, [by], num_shards).mapInArrow(
        finalize_stats,
        f"{group_ddl}, tile_count bigint, means array<double>, stds array<double>",
    )


def fit_scaler(vectors: DataFrame) -> ScalerModel:
    """Fit a scaler by collecting `compute_feature_stats`: one row per feature, regardless of table size."""
    stats = compute_feature_stats(vectors).toArrow().sort_by("pos")
    if not stats.num_rows:
        return EMPTY_SCALER
    return ScalerModel(
        stats["tile_count"][0].as_py(),
        stats["mean"].to_numpy(),
        stats["std"].to_numpy(),
    )


def standardize(vectors: DataFrame, by: str | None = None) -> DataFrame:
    """Return `tile_id` and z-scores `z`, computed over all vectors or within each `by` group."""
    if by is None:
        schema = f"{vectors.select('tile_id').schema.toDDL()}, z array<double>"
        return vectors.select("tile_id", "vector").mapInArrow(
            fit_scaler(vectors).scored, schema
        )

    def standardize_block(
        tiles: pa.RecordBatch, stats: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        scaler_params = (
            arrow.lists_to_matrix(stats[name])[0] for name in ("means", "stds")
        )
        scaler = ScalerModel(stats["tile_count"][0].as_py(), *scaler_params)
        return scaler.scored(iter([tiles]))

    tiles_df = vectors.select("tile_id", by, "vector")
    stats_df = materialize(compute_group_feature_stats(tiles_df, by))
    blocks_df = paired_blocks(
        tiles_df, stats_df, by, SliceSizes(left=_SCORING_BLOCK_ROWS, right=None)
    )
    return compare_blocks(
        blocks_df,
        standardize_block,
        f"{tiles_df.drop('vector').schema.toDDL()}, z array<double>",
    )


def _count_steps(vectors: arrow.ArrowColumn) -> np.ndarray:
    signed_sum = nonzero_count = 0
    for start in range(0, len(vectors), _CACHE_BLOCK_ROWS):
        features = as_matrix(vectors.slice(start, _CACHE_BLOCK_ROWS))
        signed_sum += features.sum(axis=0, dtype=np.int32)
        nonzero_count += np.abs(features).sum(axis=0, dtype=np.int32)
    counts = [
        np.full_like(signed_sum, len(vectors)),
        (nonzero_count + signed_sum) // 2,
        (nonzero_count - signed_sum) // 2,
    ]
    return np.stack(counts, dtype=np.int64)


def _sum_step_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("pos").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _compute_mean_and_std(count, rises, falls):
    """Compute the mean and standard deviation from count columns or arrays, avoiding catastrophic cancellation."""
    nonzero_count = rises + falls
    return (rises - falls) / count, (
        (count - nonzero_count) * nonzero_count + 4 * rises * falls
    ) ** 0.5 / count
