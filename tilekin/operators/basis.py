"""Fitted PCA model, with methods to save it, load it and apply it to columns."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tilekin.functions import arrow
from tilekin.functions.distances import norm
from tilekin.functions.vectors import as_matrix
from tilekin.operators.stats import EMPTY_SCALER, ScalerModel
from tilekin.sources import outputs

DEFAULT_COMPONENTS = 10
BASIS_SCHEMA = (
    "row_count bigint, means array<double>, stds array<double>, "
    "singular_values array<double>, loadings array<array<double>>"
)

# Singular values at or below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-6
_UNPACK_BATCH_ROWS = 128


@dataclass(frozen=True)
class Basis(ScalerModel):
    """Fitted PCA model holding the z-score matrix's top singular values and right singular vectors."""

    singular_values: np.ndarray
    loadings: np.ndarray

    @classmethod
    def from_eigenpairs(
        cls, scaler: ScalerModel, eigvals: np.ndarray, eigvecs: np.ndarray, k: int
    ) -> "Basis":
        """Build a model, zero-padding beyond the rank and making each component's largest loading positive."""
        singular_values = np.zeros(k)
        loadings = np.zeros((k, len(scaler.means)))
        rank = np.count_nonzero(eigvals > _RANK_TOLERANCE**2 * eigvals.max(initial=0))
        singular_values[:rank] = np.sqrt(eigvals[:rank])
        for loading, eigvec in zip(loadings, eigvecs[:rank]):
            largest = eigvec[np.abs(eigvec).argmax()]
            loading[:] = eigvec / np.copysign(np.linalg.norm(eigvec), largest)
        return cls(
            scaler.row_count, scaler.means, scaler.stds, singular_values, loadings
        )

    @classmethod
    def empty(cls, k: int) -> "Basis":
        """Return the model for an empty table, which maps every vector to zeros."""
        return cls.from_eigenpairs(EMPTY_SCALER, np.empty(0), np.empty(0), k)

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> "Basis":
        """Deserialize a model from the output of `to_row`."""
        arrays = (
            row[name][0].values.to_numpy()
            for name in ("means", "stds", "singular_values")
        )
        loadings = arrow.lists_to_matrix(row["loadings"][0].values)
        return cls(row["row_count"][0].as_py(), *arrays, loadings)

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> "Basis":
        """Load the model most recently written by `save`."""
        return cls.from_row(outputs.read_output(spark, table).toArrow())

    @property
    def rank(self) -> int:
        """Number of non-zero components."""
        return np.count_nonzero(self.singular_values)

    def to_row(self) -> pa.Table:
        """Serialize the model to a single-row Arrow table."""
        return pa.table(
            {name: [np.asarray(value).tolist()] for name, value in vars(self).items()}
        )

    def save(self, spark: SparkSession, table: str) -> None:
        """Publish the model as a single-row table."""
        outputs.publish(spark.createDataFrame(self.to_row(), BASIS_SCHEMA), table)

    def spectrum(self, spark: SparkSession) -> DataFrame:
        """Return one row per `component` with its `singular_value`, `variance_share` and `loadings`."""
        total_sum_squares = self.row_count * np.count_nonzero(self.stds)
        columns = {
            "component": np.arange(1, len(self.loadings) + 1, dtype=np.int32),
            "singular_value": self.singular_values,
            "variance_share": self.singular_values**2 / max(total_sum_squares, 1),
            "loadings": arrow.matrix_to_lists(self.loadings),
        }
        return spark.createDataFrame(pa.table(columns))

    def projection(self, scale: str = "unit") -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps vectors to rows of U (`scale="unit"`) or U * S (`scale="scores"`)."""
        if scale not in ("unit", "scores"):
            raise ValueError(f"scale must be 'unit' or 'scores', not {scale!r}")
        weights = (self.loadings * self.weights).T
        if scale == "unit":
            weights = weights / np.where(
                self.singular_values > 0, self.singular_values, 1
            )
        # Quantize the weights so their sums are exact in any order and equal vectors embed identically.
        step_size = 2 * np.spacing(np.abs(weights).sum(axis=0))
        weights = np.round(weights / step_size) * step_size
        offset = self.means @ weights

        def project(vectors: pa.Array) -> pa.Array:
            chunks = (
                vectors.slice(i, _UNPACK_BATCH_ROWS)
                for i in range(0, len(vectors), _UNPACK_BATCH_ROWS)
            )
            projected = np.vstack(
                [as_matrix(chunk).astype(float) @ weights for chunk in chunks]
            )
            return arrow.matrix_to_lists(projected - offset)

        return project

    def embed(self, vector: Column | str = "vector", scale: str = "unit") -> Column:
        """Project a vector to an `embedding` column. The vector need not be in the training data."""
        project_udf = arrow.arrow_column_udf("array<double>")(self.projection(scale))
        return project_udf(vector).alias("embedding")

    def captured(self, vector: Column | str = "vector") -> Column:
        """Return the part of a vector's `energy` explained by the principal components."""
        return norm(self.embed(vector, "scores")) ** 2
