"""PCA fitted separately for each group, such as a scene or a batch of tiles.

Embeddings from different groups lie in different spaces, so distances across groups are only approximate.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tilekin.functions.arrow import coalesce_batches
from tilekin.functions.eigen import leading_eigenpairs
from tilekin.functions.vectors import as_matrix
from tilekin.operators.basis import DEFAULT_COMPONENTS, Basis
from tilekin.operators.ordering import number_and_count
from tilekin.operators.pca import GroupSizes, fit_groups
from tilekin.operators.skew import (
    SliceSizes,
    compare_blocks,
    fits_broadcast,
    paired_blocks,
    skew_join,
    get_slice_row_limit,
)
from tilekin.operators.stats import ScalerModel
from tilekin.session import materialize

BATCHES = 46

# Small groups are always fitted in a single task; medium groups only if that keeps the load balanced.
_SMALL_GROUP_ROWS = 4096
_MEDIUM_GROUP_ROWS = 32_768
_BLOCK_ROWS = 2048
_FEW_ROWS = 512
_STRIP_COLUMNS = 512


def svd_by_group(
    vectors: DataFrame,
    by: str,
    k: int = DEFAULT_COMPONENTS,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Fit a basis per group and replace `vector` with `components` and `embedding`.

    Each small group is fitted in a single task. Large groups use the same distributed fit as whole tables.
    Their models are broadcast if small enough, and otherwise joined to blocks of rows in a shuffle.
    `vectors` is scanned several times; passing the group `sizes` saves one scan.
    """
    passthrough = vectors.drop("vector").columns
    schema = f"{vectors.select(passthrough).schema.toDDL()}, components int, embedding array<double>"

    def embed(batch: pa.RecordBatch, basis: Basis) -> pa.RecordBatch:
        ranks = pa.array(np.full(batch.num_rows, basis.rank, np.int32))
        result = batch.select(passthrough).append_column("components", ranks)
        return result.append_column("embedding", basis.projection()(batch["vector"]))

    def fit_and_embed(group: pa.Table) -> pa.Table:
        basis = _fit_in_memory(as_matrix(group["vector"]), k)
        return pa.Table.from_batches(
            [embed(batch, basis) for batch in group.to_batches(_BLOCK_ROWS)]
        )

    def embed_block(
        batch: pa.RecordBatch, model: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        yield embed(batch, Basis.from_row(model))

    def embed_with_broadcast(df: DataFrame, models: DataFrame) -> DataFrame:
        bc_models = df.sparkSession.sparkContext.broadcast(models.toArrow())

        def embed_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in coalesce_batches(batches, _MEDIUM_GROUP_ROWS):
                for group_no in block["group_no"].unique():
                    group, model = (
                        t.filter(pc.equal(t["group_no"], group_no))
                        for t in (block, bc_models.value)
                    )
                    for start in range(0, group.num_rows, _BLOCK_ROWS):
                        yield from embed_block(group.slice(start, _BLOCK_ROWS), model)

        return df.mapInArrow(embed_partition, schema)

    counts = vectors.groupBy(by).agg(F.count("*").alias("group_rows"))
    group_sizes = sizes or _compute_group_sizes(counts)
    target_rows = group_sizes.total // (
        2 * vectors.sparkSession.sparkContext.defaultParallelism
    )
    max_task_rows = get_slice_row_limit(
        vectors, min(max(target_rows, _SMALL_GROUP_ROWS), _MEDIUM_GROUP_ROWS)
    )
    if group_sizes.largest <= max_task_rows:
        return vectors.groupBy(by).applyInArrow(fit_and_embed, schema)

    oversized = counts.filter(col("group_rows") > max_task_rows)
    large_groups = materialize(
        oversized.withColumn("group_no", monotonically_increasing_id())
    )
    joined = skew_join(vectors, large_groups, by, "left")
    small_df = joined.filter("group_rows IS NULL")
    large_df = joined.filter("group_rows IS NOT NULL")
    fit_input = large_df.select(
        "group_no", "group_rows", xxhash64(*passthrough).alias("draw"), "vector"
    )
    models = materialize(
        fit_groups(fit_input, "group_no", k, _compute_group_sizes(large_groups))
    )
    embedded = small_df.groupBy(by).applyInArrow(fit_and_embed, schema)
    if fits_broadcast(models):
        return embedded.unionByName(embed_with_broadcast(large_df, models))
    blocks = paired_blocks(
        large_df, models, "group_no", SliceSizes(left=_BLOCK_ROWS, right=None)
    )
    return embedded.unionByName(compare_blocks(blocks, embed_block, schema))


def svd_by_batch(
    vectors: DataFrame, batches: int = BATCHES, k: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Assign each tile a `batch_id` round-robin in `tile_id` order, then run `svd_by_group` on it."""
    if batches < 1:
        raise ValueError(f"the batch count must be positive, not {batches}")
    ids = vectors.select("tile_id", lit(0).alias("batch_id"))
    # Joining row numbers that are too large to broadcast would shuffle all vectors on every scan.
    can_broadcast = fits_broadcast(ids)
    numbered, count = number_and_count(
        ids if can_broadcast else vectors, "tile_id", "batch_id"
    )
    batched = numbered.withColumn(
        "batch_id", ((col("batch_id") - 1) % batches).cast("int")
    )
    sizes = GroupSizes(min(batches, count), count, math.ceil(count / batches))
    return svd_by_group(
        vectors.join(broadcast(batched), "tile_id") if can_broadcast else batched,
        "batch_id",
        k,
        sizes,
    )


def leading_rows(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the top `k` right singular vectors of a matrix with few rows, scaled by their singular values."""
    _, eigvecs = np.linalg.eigh(matrix @ matrix.T)
    return eigvecs.T[::-1][:k].copy() @ matrix


def _compute_group_sizes(counts: DataFrame) -> GroupSizes:
    stats = counts.agg(F.count("*"), F.sum("group_rows"), F.max("group_rows")).first()
    return GroupSizes(*(value or 0 for value in stats))


def _principal_rows(features: np.ndarray, scaler: ScalerModel, k: int) -> np.ndarray:
    """Compute `leading_rows` of a block's z-scores, using the cheaper exact solver for its size."""
    if len(features) <= _FEW_ROWS:
        return leading_rows((features - scaler.means) * scaler.weights, k)
    eigvals, eigvecs = leading_eigenpairs(
        lambda rows: scaler.scatter(rows, features), features.shape[1], k
    )
    return np.sqrt(eigvals.clip(0))[:, None] * eigvecs


def _fit_in_memory(features: np.ndarray, k: int) -> Basis:
    def compute_moments(columns: np.ndarray) -> np.ndarray:
        shifted = columns - columns[0]
        return np.stack([shifted.mean(axis=0), np.square(shifted).mean(axis=0)])

    column_chunks = np.array_split(
        features, math.ceil(features.shape[1] / _STRIP_COLUMNS), axis=1
    )
    means, mean_squares = np.hstack([compute_moments(chunk) for chunk in column_chunks])
    stds = np.sqrt((mean_squares - means**2).clip(0))
    scaler = ScalerModel(len(features), features[0] + means, stds)
    components = _principal_rows(features, scaler, k)
    return Basis.from_eigenpairs(
        scaler, np.vecdot(components, components), components, k
    )
