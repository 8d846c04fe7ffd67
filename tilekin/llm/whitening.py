"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

Embeddings are first quantized to an integer grid. This makes the scatter matrix exact regardless of their
mean or partitioning, and `exact_spectrum` derives the axes from its characteristic polynomial. Quantized
vectors are deduplicated before fitting, so heavily duplicated documents do not bias the axes.

Vectors are shuffled once, for deduplication, after map-side duplicates have been dropped. After that only
partial sums are transferred, and their number depends only on the embedding dimension.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, floor, forall, transform, when

from tilekin.functions import arrow
from tilekin.llm.corpus import unique_column_name
from tilekin.llm.exact_spectrum import leading_eigenpairs
from tilekin.operators.summaries import sum_over_rows
from tilekin.session import materialize_as_table
from tilekin.sources.outputs import publish, read_output

# Products of two limbs, summed over a block of rows, stay below 2^53 and so are exact as doubles.
_LIMB_BITS = 20
_BLOCK_ROWS = 4096
_GRID_LIMIT = 2**61

_WHITENED_TYPE = pa.struct(
    {"whitened": pa.list_(pa.float64()), "deviation": pa.int64()}
)
_MODEL_SCHEMA = (
    "scale double, offset bigint, count bigint, sums array<decimal(38, 0)>, axes array<array<double>>, "
    "variances array<double>, explained array<double>, identity_error double"
)


@dataclass(frozen=True)
class QuantisationGrid:
    """Quantizes a value x to the integer floor(`scale` * x) + `offset`."""

    scale: float = 2.0**16
    offset: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.scale < math.inf or abs(self.offset) >= _GRID_LIMIT:
            raise ValueError(
                "the scale must be positive and finite, and the offset below 2^61"
            )

    def points(self) -> Column:
        """Quantize `embedding`. Null if any element is null, non-finite, or scales to a magnitude >= 2^61."""
        scaled = transform("embedding", lambda x: x.cast("double") * self.scale)
        in_range = forall(scaled, lambda x: F.abs(x) < float(_GRID_LIMIT))
        return when(in_range, transform(scaled, lambda x: floor(x) + self.offset))


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted to `count` distinct quantized vectors with per-dimension `sums`.

    `axes` are the unit eigenvectors of the covariance matrix, in descending order of `variances`.
    `explained` holds the explained variance ratios. `identity_error` is the maximum absolute difference
    between the measured covariance of the whitened vectors and the identity matrix.
    """

    grid: QuantisationGrid
    count: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def save(self, spark: SparkSession, table: str) -> None:
        """Publish the model as a single-row table so later batches can be projected into the same space."""
        grid_params = (float(self.grid.scale), self.grid.offset)
        sums = list(map(Decimal, self.sums))
        spectrum = (
            values.tolist() for values in (self.axes, self.variances, self.explained)
        )
        row = (*grid_params, self.count, sums, *spectrum, self.identity_error)
        publish(spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1), table)

    @staticmethod
    def load(spark: SparkSession, table: str) -> "Whitening":
        """Load the model most recently saved to `table`, with no loss of precision."""
        scale, offset, count, sums, axes, variances, explained, error = read_output(
            spark, table
        ).first()
        spectrum = (
            np.reshape(axes, (len(variances), len(sums))),
            np.array(variances),
            np.array(explained),
        )
        return Whitening(
            QuantisationGrid(scale, offset),
            count,
            tuple(map(int, sums)),
            *spectrum,
            error
        )

    def project(self, points: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row of quantized `points`."""
        centered, remainders = self._from_mean(points)
        return (centered - remainders / self.count) @ (
            self.axes.T / np.sqrt(self.variances)
        )

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Return each row's exact sum of (count * x - sum)^2 across dimensions, or null on int64 overflow."""
        centered, remainders = self._from_mean(points)
        float_sums = np.square(centered * float(self.count) - remainders).sum(axis=1)
        int_sums = np.square(centered * self.count - remainders).sum(axis=1)
        return pa.array(int_sums, mask=(float_sums > 1.5 * 2.0**63) | (int_sums < 0))

    def _from_mean(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return `points` minus the floor of the mean, and the mean's fractional part times `count`."""
        mean_floor, remainders = np.array(
            [divmod(total, self.count) for total in self.sums], np.int64
        ).T
        return points - mean_floor, remainders


def fit_whitening(
    vectors: DataFrame,
    components: int = 16,
    grid: QuantisationGrid = QuantisationGrid(),
) -> Whitening:
    """Fit the top `components` principal components to the distinct quantized values of `embedding`.

    Embeddings are excluded if they cannot be quantized, are empty, or do not have the most common dimension
    (ties go to the largest). Zero-variance directions cannot be scaled, so the model has fewer components
    if the rank is lower, and none if there are fewer than two distinct points. For equal variances, the
    choice of axes is arbitrary but deterministic. Other columns are ignored.
    """
    points = materialize_as_table(
        vectors.select(grid.points().alias("point")).distinct()
    )
    dim_counts = (
        points.groupBy(array_size("point").alias("length")).count().filter("length > 0")
    )
    dim, _ = dim_counts.orderBy(desc("count"), desc("length")).first() or (0, 0)
    if not dim:
        return Whitening(grid, 0, (), np.empty((0, 0)), np.empty(0), np.empty(0))
    points = points.filter(array_size("point") == dim)

    gram = _exact_gram_matrix(points, dim + 1)
    count, sums = gram[-1, -1], gram[-1, :-1]
    # With integer arithmetic, this is exactly count^2 times the covariance of the centered points.
    scatter = count * gram[:-1, :-1] - np.outer(sums, sums)
    eigenvalues, axes = leading_eigenpairs(vectors.sparkSession, scatter, components)
    variances = np.array([eigenvalue / count**2 for eigenvalue in eigenvalues], float)
    explained = np.array(
        [eigenvalue / scatter.trace() for eigenvalue in eigenvalues], float
    )
    model = Whitening(grid, count, tuple(sums), axes, variances, explained)
    return replace(model, identity_error=_identity_error(points, model))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add `whitened` and `deviation` columns computed from `embedding`, replacing any existing ones.

    `deviation` is the squared distance from the mean multiplied by `model.count` squared, which is always an
    integer. Both columns are null for embeddings that would be excluded from the fit. All rows are kept,
    including duplicates, and no shuffle is required.
    """

    @arrow.arrow_column_udf("struct<whitened: array<double>, deviation: bigint>")
    def whiten_batch(points: pa.Array) -> pa.Array:
        is_valid = points.value_lengths().fill_null(0).to_numpy() == (
            len(model.sums) or -1
        )
        if not is_valid.any():
            return pa.nulls(len(points), _WHITENED_TYPE)
        matrix = arrow.lists_to_matrix(points.filter(is_valid))
        columns = arrow.matrix_to_lists(model.project(matrix)), model.deviations(matrix)
        row_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return pa.StructArray.from_arrays(columns, _WHITENED_TYPE.names).take(
            row_indices
        )

    temp_col = unique_column_name(vectors, "measured")
    output_cols = {name: col(temp_col)[name] for name in _WHITENED_TYPE.names}
    return (
        vectors.withColumn(temp_col, whiten_batch(model.grid.points()))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _exact_gram_matrix(points: DataFrame, dim: int) -> np.ndarray:
    """Compute X'X as Python integers, appending a column of ones to X to also get the sums and row count."""
    triu_idx = np.triu_indices(dim)

    def multiply_limbs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrow.coalesce_batches(arrow.split_batches(batches), _BLOCK_ROWS):
            limbs = list(
                enumerate(
                    _split_into_limbs(
                        _append_ones_column(arrow.lists_to_matrix(block["point"]))
                    )
                )
            )
            for (i, left_limb), (j, right_limb) in itertools.product(limbs, repeat=2):
                values = arrow.matrix_to_lists(
                    (left_limb.T @ right_limb)[triu_idx].astype(np.int64)[None]
                )
                yield pa.record_batch(
                    {"shift": [_LIMB_BITS * (i + j)], "values": values}
                )

    cells = points.mapInArrow(
        multiply_limbs, "shift bigint, values array<bigint>"
    ).selectExpr("shift", "posexplode(values) AS (cell, value)")
    totals = (
        cells.groupBy("shift", "cell")
        .agg(F.sum(col("value").cast("decimal(38, 0)")))
        .toArrow()
    )
    upper_triangle = np.zeros(len(triu_idx[0]), object)
    gram = np.zeros((dim, dim), object)
    for shift, cell, total in zip(*totals.to_pydict().values()):
        upper_triangle[cell] += int(total) << shift
    gram[triu_idx] = gram.T[triu_idx] = upper_triangle
    return gram


def _split_into_limbs(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the base-2^20 limbs of integers as doubles, least significant first. The last limb is signed."""
    while np.abs(values).max() >= 2**_LIMB_BITS:
        yield (values & (2**_LIMB_BITS - 1)).astype(float)
        values = values >> _LIMB_BITS
    yield values.astype(float)


def _append_ones_column(matrix: np.ndarray) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, 1)), constant_values=1)


def _identity_error(points: DataFrame, model: Whitening) -> float:
    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        whitened = _append_ones_column(
            model.project(arrow.lists_to_matrix(batch["point"]))
        )
        return whitened.T @ whitened

    moments = sum_over_rows(points, compute_batch_gram) / model.count
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
