"""Near-optimal approximate PCA with cost linear, rather than quadratic, in the vector dimension.

Both methods scan the input several times, so persist it first.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tilekin.functions.eigen import random_directions, refine_eigenpairs
from tilekin.operators import summaries
from tilekin.operators.basis import DEFAULT_COMPONENTS, Basis
from tilekin.operators.group_pca import BATCHES, leading_rows
from tilekin.operators.skew import get_slice_row_limit
from tilekin.operators.stats import ScalerModel, fit_scaler
from tilekin.session import materialize

_OVERSAMPLING = 3
_WORTHWHILE_GAIN = 1e-3

_SHARD_ROWS = 1024
_MERGED_ROWS = 4096
_SCORED_ROWS = 128
# Stop widening the sketches once they retain this fraction of the variance captured by their merged basis,
# or once quadrupling their width improves the captured variance by less than 1%.
_FAITHFUL_SHARE = 0.95
_WIDENING = 4
_WORTHWHILE_WIDENING = 1.01


def fit_randomized(vectors: DataFrame, k: int = DEFAULT_COMPONENTS) -> Basis:
    """Fit randomized PCA, iteratively refining random directions until the captured variance converges."""
    scaler = fit_scaler(vectors)

    def scatter_product(directions: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        return scaler.scatter(directions, batch["vector"])

    return _fit_leading_basis(vectors.select("vector"), scatter_product, scaler, k)


def fit_merged_batches(
    vectors: DataFrame, batches: int = BATCHES, k: int = DEFAULT_COMPONENTS
) -> Basis:
    """Fit PCA by computing a low-rank sketch of each batch and merging the sketches into one basis.

    The basis is fitted to the sketches alone. The original rows are only used to evaluate it, to detect a
    spectrum flat enough to require wider sketches.
    """

    def scatter_product(directions: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        sketches = (summaries.decode(summary.as_py()) for summary in batch["summary"])
        return sum((directions @ sketch.T) @ sketch for sketch in sketches)

    scaler = fit_scaler(vectors)
    width, prev_captured = k * _OVERSAMPLING, 0.0
    while scaler.row_count:
        sketches_df = materialize(_summarise_batches(vectors, scaler, batches, width))
        basis = _fit_leading_basis(sketches_df, scatter_product, scaler, k, step=1)
        captured = vectors.agg(F.sum(basis.captured())).first()[0]
        sketch_variance = np.square(basis.singular_values).sum()
        if (
            sketch_variance >= _FAITHFUL_SHARE * captured
            or captured <= prev_captured * _WORTHWHILE_WIDENING
        ):
            return basis
        width, prev_captured = width * _WIDENING, captured
    return Basis.empty(k)


def _summarise_batches(
    vectors: DataFrame, scaler: ScalerModel, batches: int, width: int
) -> DataFrame:
    """Compute each batch's `summary` sketch: its top `width` singular vectors scaled by their singular values.

    Stacked sketches can be sketched again like ordinary rows, so batches too large for one task are sharded.
    """

    def sketch_shard(shard: pa.Table) -> pa.Table:
        summary = summaries.encode(
            leading_rows(_float32_z_scores(shard["vector"], scaler), width)
        )
        return (
            shard.select(["batch", "shard"])
            .slice(0, 1)
            .append_column("summary", [[summary]])
        )

    def merge_sketches(sketches: Iterator[np.ndarray]) -> np.ndarray:
        return leading_rows(np.vstack(list(sketches)), width)

    num_shards = math.ceil(
        scaler.row_count / batches / get_slice_row_limit(vectors, _SHARD_ROWS)
    )
    bucket = pmod(xxhash64("tile_id"), lit(batches * num_shards))
    group_keys = {
        "batch": (bucket % batches).cast("int"),
        "shard": (bucket / batches).cast("int"),
    }
    shard_sketches = (
        vectors.withColumns(group_keys)
        .select("batch", "shard", "vector")
        .groupBy("batch", "shard")
        .applyInArrow(sketch_shard, "batch int, shard int, summary binary")
    )
    return summaries.merge(
        shard_sketches,
        ["batch"],
        num_shards,
        merge_sketches,
        fan_in=_MERGED_ROWS // width,
    )


def _float32_z_scores(vectors: pa.ChunkedArray, scaler: ScalerModel) -> np.ndarray:
    """Compute float32 z-scores in chunks, so only a few rows are held as float64 at a time."""
    z_scores = np.empty((len(vectors), len(scaler.means)), np.float32)
    for start in range(0, len(vectors), _SCORED_ROWS):
        z_scores[start : start + _SCORED_ROWS] = scaler.z_matrix(
            vectors.slice(start, _SCORED_ROWS)
        )
    return z_scores


def _fit_leading_basis(
    df: DataFrame,
    scatter_product: Callable[[np.ndarray, pa.RecordBatch], np.ndarray],
    scaler: ScalerModel,
    k: int,
    step: int = summaries.SUMMARY_BATCH_ROWS,
) -> Basis:
    """Fit the top `k` eigenvectors of an implicit matrix, applied by summing `scatter_product` over `df`."""
    if not scaler.row_count:
        return Basis.empty(k)

    def matmul(directions: np.ndarray) -> np.ndarray:
        return summaries.sum_over_rows(df, partial(scatter_product, directions), step)

    captured = 0.0
    initial_directions = random_directions(k * _OVERSAMPLING, len(scaler.means))
    for eigenvalues, loadings in refine_eigenpairs(matmul, initial_directions, k):
        if eigenvalues.sum() <= captured * (1 + _WORTHWHILE_GAIN):
            break
        captured = eigenvalues.sum()
    return Basis(
        scaler.row_count,
        scaler.means,
        scaler.stds,
        np.sqrt(eigenvalues.clip(0)),
        loadings,
    )
