"""Test whitening against NumPy, and the exact eigensolver against matrices with known eigenpairs."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import collect_sorted, embeddings, with_clashing_columns
from tilekin.llm import jobs
from tilekin.llm.exact_spectrum import (
    characteristic_polynomial,
    largest_root,
    leading_eigenpairs,
)
from tilekin.llm.whitening import QuantisationGrid, Whitening, fit_whitening, whiten

# An orthogonal matrix scaled by 2, so that integer eigenvalues produce an integer matrix.
HADAMARD = np.array(
    [[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object
)


def matrix_with_eigenvalues(*values: int) -> np.ndarray:
    """Return a matrix with four times `values` as eigenvalues and the rows of `HADAMARD` as eigenvectors."""
    return HADAMARD.T @ np.diag(np.array(values, object)) @ HADAMARD


def faddeev_leverrier_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial with the Faddeev-LeVerrier recurrence in integer arithmetic."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // step)
    return coefficients


def matrix_to_rows(matrix) -> list[tuple]:
    return [(n, list(values), 0) for n, values in enumerate(matrix)]


@pytest.mark.parametrize(
    "size, rank, density", [(1, 1, 1), (24, 24, 1), (20, 7, 1), (30, 30, 0.04)]
)
def test_characteristic_polynomial_is_exact(spark, size, rank, density):
    rng = np.random.default_rng(size)
    factor = rng.integers(-(2**40), 2**40, (rank, size)) * (
        rng.random((rank, size)) < density
    )
    matrix = factor.astype(object).T @ factor.astype(object)
    assert characteristic_polynomial(spark, matrix) == faddeev_leverrier_polynomial(
        matrix
    )


def test_largest_root_counts_multiplicity_and_exceeds_double_precision():
    values = [10**30 + 1, 10**30, 10**30, 1]
    polynomial = faddeev_leverrier_polynomial(matrix_with_eigenvalues(*values))
    for k, value in enumerate(values, 1):
        assert abs(largest_root(polynomial, k) / (4 * value) - 1) < Fraction(1, 10**45)
    assert abs((largest_root([1, -4, 2], 1) - 2) ** 2 - 2) < Fraction(1, 10**45)


def test_eigenvectors_are_accurate_when_eigengap_is_below_double_precision(spark):
    _, eigenvectors = leading_eigenpairs(
        spark, matrix_with_eigenvalues(10**25 + 1, 10**25, 2, 1), 4
    )
    assert np.abs(eigenvectors @ HADAMARD.astype(float).T / 2) == pytest.approx(
        np.eye(4), abs=1e-15
    )


@pytest.mark.parametrize("bits", [10, 27, 28, 29, 45, 60])
def test_eigenvectors_are_accurate_across_double_precision_eigengap_threshold(
    spark, bits
):
    _, eigenvectors = leading_eigenpairs(
        spark, matrix_with_eigenvalues(2**bits + 1, 2**bits, 7, 1), 4
    )
    assert (
        np.abs(eigenvectors @ HADAMARD.astype(float).T / 2).tolist()
        == np.eye(4).tolist()
    )


def test_large_matrix_matches_known_eigenpairs_to_full_precision(spark):
    # A Householder reflection scaled by its denominator is an integer matrix, so these eigenpairs are exact.
    normal = np.random.default_rng(3).integers(-99, 99, 256).astype(object)
    norm_sq = normal @ normal
    values = 10**6 // np.arange(1, 257).astype(object)
    householder = norm_sq * np.eye(256, dtype=object) - 2 * np.outer(normal, normal)
    matrix = norm_sq * householder * values - 2 * np.outer(
        householder @ (values * normal), normal
    )
    eigenvalues, eigenvectors = leading_eigenpairs(spark, matrix, 8)
    assert list(map(float, eigenvalues)) == [
        float(value * norm_sq**2) for value in values[:8]
    ]
    assert (
        np.abs(eigenvectors - (householder[:8] / norm_sq).astype(float)).max() < 1e-30
    )


def test_repeated_eigenvalues_get_orthogonal_eigenvectors_and_zeros_are_dropped(spark):
    matrix = matrix_with_eigenvalues(5, 5, 5, 0)
    eigenvalues, eigenvectors = leading_eigenpairs(spark, matrix, 4)
    assert list(map(float, eigenvalues)) == [20, 20, 20]
    assert eigenvectors @ eigenvectors.T == pytest.approx(np.eye(3), abs=1e-15)
    assert eigenvectors @ matrix.astype(float) == pytest.approx(
        20 * eigenvectors, abs=1e-14
    )


def test_whitening_job_matches_numpy(spark, sample_dir, tmp_path):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    vectors = table["embedding"].to_pylist()
    vectors += [vectors[0]] * 300 + [[0.0] * 64]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        *([bad] + [1.0] * 63 for bad in (None, math.nan, -math.inf, 3e38)),
    ]
    rows = [(n, values, None) for n, values in enumerate(vectors + invalid_vectors)]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")

    points = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    unique_points = np.unique(points, axis=0)
    variances, axes = np.linalg.eigh(np.cov(unique_points.T, bias=True))
    expected = (points - unique_points.mean(axis=0)) @ (axes / np.sqrt(variances))[
        :, :-17:-1
    ]

    result = (
        jobs.whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(vectors), 16)
        for name in result.column_names
    }
    assert (actual["vec_id"].T == np.arange(len(vectors))).all() and (
        actual["component"] == np.arange(1, 17)
    ).all()
    assert (actual["n"] == len(unique_points)).all() and (
        actual["identity_error"] < 1e-12
    ).all()
    assert (
        actual["deviation"].T
        == ((len(unique_points) * points - unique_points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(
        actual["explained"], variances[:-17:-1] / variances.sum(), 1e-12, 0
    )
    assert np.allclose(
        actual["whitened"],
        expected * np.sign(expected[0] * actual["whitened"][0]),
        0,
        1e-8,
    )


def test_model_is_invariant_to_partitioning_and_large_mean_shift(spark, cramped_spark):
    matrix = np.random.default_rng(1).integers(-9, 9, (9000, 5)) * [1, 1, 1e3, 1e6, 1e9]
    baseline = fit_whitening(
        embeddings(spark, matrix_to_rows(matrix), pa.float64()).coalesce(1),
        grid=QuantisationGrid(1),
    )
    shifted = embeddings(
        cramped_spark, matrix_to_rows(matrix - 2.0**50), pa.float64()
    ).repartition(7)
    shifted = fit_whitening(shifted, grid=QuantisationGrid(1, offset=-(2**60)))
    assert np.array_equal(baseline.axes, shifted.axes) and np.array_equal(
        baseline.variances, shifted.variances
    )
    assert len(shifted.axes) == 5 and shifted.identity_error < 1e-12


@pytest.mark.parametrize("fitted_rows", [0, 1, 200])
def test_reloaded_model_transforms_new_batches_identically(
    spark, tmp_path, fitted_rows
):
    rows = matrix_to_rows(np.random.default_rng(2).normal(size=(250, 6)).tolist())
    # This offset makes the sums exceed 64 bits.
    model = fit_whitening(
        embeddings(spark, rows[:fitted_rows]), 4, QuantisationGrid(64, offset=2**60)
    )
    model.save(spark, str(tmp_path))
    loaded_model = Whitening.load(spark, str(tmp_path))
    new_batch_df = embeddings(spark, rows[200:])
    assert all(
        np.array_equal(value, vars(loaded_model)[name])
        for name, value in vars(model).items()
    )
    assert sorted(whiten(new_batch_df, loaded_model).collect()) == sorted(
        whiten(new_batch_df, model).collect()
    )


def test_deviation_is_exact_or_null_on_overflow(spark):
    train_df = embeddings(spark, matrix_to_rows([[0.0], [2.0]]), pa.float64())
    max_distance = math.isqrt(2**63 - 1) // 2
    test_df = embeddings(
        spark,
        matrix_to_rows(
            [[1.0 + max_distance], [2.0 + max_distance], [1.0 + 2**31], [1e15]]
        ),
        pa.float64(),
    )
    actual = (
        whiten(test_df, fit_whitening(train_df, grid=QuantisationGrid(1)))
        .orderBy("vec_id")
        .collect()
    )
    assert [row.deviation for row in actual] == [
        (2 * max_distance) ** 2,
        None,
        None,
        None,
    ]
    assert [row.whitened for row in actual] == [
        [max_distance],
        [max_distance + 1],
        [2**31],
        [1e15 - 1],
    ]


def test_edge_case_rows_keep_input_columns_and_low_rank_yields_fewer_components(spark):
    rows = [
        (1, [1.0, 2.0, 3.0], 0),
        (1, [1.0, 2.0, 3.0], 0),
        (None, [3.0, 2.0, 1.0], None),
        (2, None, 0),
    ]
    vectors_df = with_clashing_columns(embeddings(spark, rows + [(3, [1.0], 0)]))
    model = fit_whitening(vectors_df)
    assert (model.count, model.explained.tolist()) == (2, [1.0])
    result_df = whiten(vectors_df, model)
    assert collect_sorted(result_df.select(vectors_df.columns)) == collect_sorted(
        vectors_df
    )
    actual = {
        row.vec_id: row.whitened and abs(row.whitened[0]) for row in result_df.collect()
    }
    assert actual == pytest.approx({1: 1, None: 1, 2: None, 3: None})


@pytest.mark.parametrize(
    "lists, whitened", [([], []), ([None, []], [None, None]), ([[1.0, 2.0]], [[]])]
)
def test_zero_variance_inputs(spark, tmp_path, lists, whitened):
    vectors_df = embeddings(spark, [(n, values, 0) for n, values in enumerate(lists)])
    assert [
        row.whitened for row in whiten(vectors_df, fit_whitening(vectors_df)).collect()
    ] == whitened
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []
