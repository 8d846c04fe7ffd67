"""Leading eigenvalues and eigenvectors of a positive semi-definite integer matrix.

1. **Polynomial.** Each task reduces the matrix to Hessenberg form modulo a prime, using only matrix-vector
   products (Wilkinson, The Algebraic Eigenvalue Problem, chapter 6). This gives the characteristic polynomial
   modulo that prime, and the Chinese remainder theorem recovers the exact coefficients.
2. **Roots.** All roots are real, so Descartes' rule of signs gives the exact number above any point. Each
   task isolates one root by bisection and refines it far beyond double precision.
3. **Vectors.** Shifted by such a root, the matrix is nearly singular, and inverse iteration converges to its
   null space. For a well-separated root only the residuals need high-precision decimals; otherwise the whole
   solve does. Roots that are indistinguishable in double precision share a task and get orthogonal vectors.

As a result, the rank is exact, and small or clustered eigenvalues are as accurate as the largest one.
"""

import decimal
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import SparkSession

_ROOT_BITS = 160
_CLOSE_ROOT_TOLERANCE = Fraction(1, 2**64)
_GUARD_DIGITS = 100
_ITERATIONS = 3
# Relative to the trace: the minimum gap for a well-separated root, and a shift much smaller than that gap.
_MIN_EIGENGAP = 2.0**-30
_SHIFT_PERTURBATION = 2.0**-45


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to `count` of the largest non-zero eigenvalues, and their unit eigenvectors as rows.

    `matrix` must hold Python integers. Each eigenvector's largest-magnitude entry is positive.
    """
    polynomial = np.trim_zeros(characteristic_polynomial(spark, matrix), "b")
    roots = _parallel_map(
        spark, partial(largest_root, polynomial), range(1, len(polynomial))[:count]
    )
    boundaries = [
        i
        for i in range(1, len(roots))
        if roots[i] < roots[i - 1] * (1 - _CLOSE_ROOT_TOLERANCE)
    ]
    clusters = [
        roots[start:end]
        for start, end in itertools.pairwise([0, *boundaries, len(roots)])
        if end
    ]
    vectors = _parallel_map(spark, partial(_null_vectors, matrix), clusters)
    return roots, np.vstack([np.empty((0, len(matrix))), *vectors])


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the exact coefficients of det(xI - matrix), highest power first."""
    # Coefficients are bounded by the product of all (1 + eigenvalue), which is largest for equal eigenvalues.
    bound = (2 + sum(matrix.diagonal()) // max(len(matrix), 1)) ** len(matrix)
    primes, modulus, prime_iter = (
        [],
        1,
        _primes_below(math.isqrt(2**53 // (len(matrix) + 2))),
    )
    while modulus <= 2 * bound:
        primes.append(next(prime_iter))
        modulus *= primes[-1]

    residues = _parallel_map(spark, partial(_polynomial_modulo, matrix), primes)
    crt_terms = [
        (r * pow(modulus // prime, -1, prime) % prime, prime)
        for r, prime in zip(residues, primes)
    ]
    return [
        value - modulus if 2 * value > modulus else value
        for value in _sum_fractions(crt_terms)[0] % modulus
    ]


def largest_root(polynomial: Sequence[int], place: int) -> Fraction:
    """Return the `place`-th largest root, with multiplicity, of a monic polynomial whose roots are all positive."""
    low = Fraction(0)
    high = Fraction(2 ** polynomial[1].bit_length())
    num_above_low = len(polynomial) - 1
    num_above_high = 0
    while (high - low) * 2**_ROOT_BITS > low:
        mid = (low + high) / 2
        if num_above_low - num_above_high > 1:
            signs = [
                value > 0 for value in _taylor_coefficients(polynomial, mid) if value
            ]
            num_above = sum(a != b for a, b in itertools.pairwise(signs))
        else:
            # Only one root remains in the interval, so the polynomial's sign determines which half contains it.
            num_above = (
                num_above_low
                if next(_taylor_coefficients(polynomial, mid)) * (-1) ** place > 0
                else num_above_high
            )
        if num_above >= place:
            low, num_above_low = mid, num_above
        else:
            high, num_above_high = mid, num_above
    return (low + high) / 2


def _parallel_map(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Map `func` over `items` on the cluster, using an RDD because the results do not fit any numeric column type."""
    num_partitions = min(len(items), spark.sparkContext.defaultParallelism)
    return (
        spark.sparkContext.parallelize(items, num_partitions).map(func).collect()
        if num_partitions
        else []
    )


def _primes_below(limit: int) -> Iterator[int]:
    divisors = np.arange(2, math.isqrt(limit) + 1)
    return (
        number
        for number in range(limit - 1, divisors[-1], -1)
        if (number % divisors).all()
    )


def _sum_fractions(fractions: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, int]:
    """Sum (numerators, denominator) pairs by divide and conquer, so few multiplications have large operands."""
    if len(fractions) == 1:
        return fractions[0]
    (left_num, left_den), (right_num, right_den) = _sum_fractions(
        fractions[::2]
    ), _sum_fractions(fractions[1::2])
    return left_num * right_den + right_num * left_den, left_den * right_den


def _modulo(values: np.ndarray, prime: int) -> np.ndarray:
    return (values.astype(np.int64) % prime).astype(float)


def _hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce a matrix of residues to Hessenberg form modulo `prime`, using a Krylov basis.

    Each basis vector is the image of the previous one with the existing basis vectors eliminated, so it is 1 at
    its own pivot and 0 at all earlier pivots. `basis_inverse` is the inverse of that triangular matrix, and
    maps an image's entries at the pivots to a column of the result.
    """
    size = len(matrix)
    mod_prime = partial(_modulo, prime=prime)
    hessenberg = np.zeros((size, size))
    basis = np.zeros((size, size))
    basis_inverse = np.eye(size)
    pivots = np.empty(size, int)
    residual = np.zeros(size)
    for step in range(size):
        if residual.any():
            pivot = pivots[step] = residual.argmax()
            hessenberg[step, step - 1], basis[step] = residual[pivot], mod_prime(
                residual * pow(int(residual[pivot]), -1, prime)
            )
        else:
            pivot = pivots[step] = np.setdiff1d(np.arange(size), pivots[:step])[0]
            basis[step, pivot] = 1
        prefix = slice(step + 1)
        image = mod_prime(matrix @ basis[step])
        basis_inverse[step, :step] = mod_prime(
            -basis[:step, pivot] @ basis_inverse[:step, :step]
        )
        column = hessenberg[prefix, step] = mod_prime(
            basis_inverse[prefix, prefix] @ image[pivots[prefix]]
        )
        residual = mod_prime(image - column @ basis[prefix])
    return hessenberg


def _polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return the characteristic polynomial modulo a prime small enough for dot products to be exact in doubles."""
    hessenberg = _hessenberg((matrix % prime).astype(float), prime)
    size = len(matrix)

    # Row m holds the characteristic polynomial of the leading m x m block, lowest power first.
    block_polys = np.eye(size + 1)
    subdiag_products = np.empty(0)
    for col in range(size):
        subdiag_products = np.append(
            _modulo(subdiag_products * hessenberg[col, col - 1], prime), 1
        )
        weights = _modulo(hessenberg[: col + 1, col] * subdiag_products, prime)
        block_polys[col + 1] = _modulo(
            np.roll(block_polys[col], 1) - weights @ block_polys[: col + 1], prime
        )
    return block_polys[size, ::-1].astype(np.int64).astype(object)


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at `point`, starting with the constant term."""
    numerator = point.numerator
    shift = point.denominator.bit_length() - 1
    quotient = [value << shift * power for power, value in enumerate(polynomial)]
    while quotient:
        *quotient, remainder = itertools.accumulate(
            quotient, lambda acc, value: acc * numerator + value
        )
        yield remainder


def _null_vectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """Return orthonormal eigenvectors for a cluster of equal or nearly equal roots."""
    trace = sum(matrix.diagonal())
    initial_vectors = np.random.default_rng(0).integers(
        1, 2**62, (len(roots), len(matrix))
    )
    eigenvectors = []
    with decimal.localcontext(
        prec=_GUARD_DIGITS + int(trace / roots[-1]).bit_length() // 3
    ):
        for root, initial_vector in zip(roots, initial_vectors):
            shift = decimal.Decimal(root.numerator) / root.denominator
            shifted = (matrix - shift * np.eye(len(matrix), dtype=object)) / trace
            if (
                np.linalg.matrix_rank(shifted.astype(float), _MIN_EIGENGAP)
                == len(matrix) - 1
            ):
                eigenvectors.append(_refine_with_residuals(shifted, initial_vector))
            else:
                eigenvectors.append(
                    _iterate_in_decimals(shifted, initial_vector, eigenvectors)
                )
    return np.array(
        [
            vector * np.sign(max(vector, key=abs))
            for vector in np.array(eigenvectors, float)
        ]
    )


def _refine_with_residuals(
    shifted: np.ndarray, initial_vector: np.ndarray
) -> np.ndarray:
    """Run inverse iteration in doubles, then refine with high-precision residuals (Neumaier, SINUM 1985)."""
    shifted_float = shifted.astype(float)
    vector = initial_vector.astype(float)
    for _ in range(_ITERATIONS):
        vector = np.linalg.solve(
            shifted_float - _SHIFT_PERTURBATION * np.eye(len(shifted_float)), vector
        )
        vector /= np.linalg.norm(vector)
    inverse = np.linalg.inv(shifted_float + np.outer(vector, vector))
    vector = _as_decimals(vector)
    for _ in range(_ITERATIONS):
        vector -= _as_decimals(inverse @ (shifted @ vector).astype(float))
    return vector / (vector @ vector).sqrt()


def _as_decimals(values: np.ndarray) -> np.ndarray:
    return np.array([decimal.Decimal(value) for value in values.tolist()])


def _iterate_in_decimals(
    shifted: np.ndarray, initial_vector: np.ndarray, orthogonal_to: list
) -> np.ndarray:
    solve = _make_lu_solver(shifted)
    vector = initial_vector.astype(object)
    for _ in range(_ITERATIONS):
        vector = solve(vector)
        for basis_vector in orthogonal_to:
            vector = vector - (vector @ basis_vector) * basis_vector
        vector = vector / (vector @ vector).sqrt()
    return vector


def _make_lu_solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize a matrix of decimals in place with partial pivoting, and return a linear solver for it."""
    permutation = np.arange(len(matrix))
    for row in range(len(matrix) - 1):
        pivot = row + np.abs(matrix[row:, row]).argmax()
        matrix[[row, pivot]], permutation[[row, pivot]] = (
            matrix[[pivot, row]],
            permutation[[pivot, row]],
        )
        matrix[row + 1 :, row] /= matrix[row, row]
        matrix[row + 1 :, row + 1 :] -= np.outer(
            matrix[row + 1 :, row], matrix[row, row + 1 :]
        )

    def solve(values: np.ndarray) -> np.ndarray:
        values = values[permutation]
        for row in range(len(matrix)):
            values[row] -= sum(matrix[row, :row] * values[:row])
        for row in reversed(range(len(matrix))):
            values[row] = (
                values[row] - sum(matrix[row, row + 1 :] * values[row + 1 :])
            ) / matrix[row, row]
        return values

    return solve
