"""Matrix-free solver for the leading eigenvectors of a symmetric matrix.

Each matrix product may require a full table scan, so the solver uses block Krylov iteration (Musco and
Musco, NeurIPS 2015) to minimise the number of products. Vectors are stored as rows throughout.
"""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

_RESIDUAL_TOLERANCE = 1e-12
_DIRECT_SOLVE_SIZE = 160
_RESTART_SIZE = 384
_OVERSAMPLING = 4


def random_directions(count: int, dim: int) -> np.ndarray:
    """Generate random initial vectors, using a fixed seed for reproducibility."""
    return np.random.default_rng(0).standard_normal((count, dim))


def leading_eigenpairs(
    matmul: MatrixProduct, dim: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues and their eigenvectors."""
    if dim <= _DIRECT_SOLVE_SIZE:
        values, vectors = np.linalg.eigh(matmul(np.eye(dim)))
        return values[::-1][:count], vectors.T[::-1][:count]
    estimates = refine_eigenpairs(
        matmul, random_directions(count + _OVERSAMPLING, dim), count
    )
    return deque(estimates, maxlen=1).pop()


def refine_eigenpairs(
    matmul: MatrixProduct, initial: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield an improved estimate of the leading eigenpairs after each matrix product, until convergence."""
    basis = products = np.empty((0, initial.shape[1]))
    next_block = _orthonormalize_against(initial, basis)
    while len(next_block):
        basis = np.vstack([basis, next_block])
        products = np.vstack([products, matmul(next_block)])
        values, coeffs = np.linalg.eigh(basis @ products.T)
        should_restart = len(basis) >= _RESTART_SIZE
        num_retained = len(initial) * (3 if should_restart else 1)
        values = values[::-1][:num_retained]
        coeffs = coeffs.T[::-1][:num_retained].copy()
        ritz_vectors = coeffs @ basis
        ritz_products = coeffs @ products
        yield values[:count], ritz_vectors[:count]

        residuals = (ritz_products - values[:, None] * ritz_vectors)[: len(initial)]
        unconverged = np.linalg.norm(residuals, axis=1) > _RESIDUAL_TOLERANCE * abs(
            values[0]
        )
        if not unconverged[:count].any():
            return
        if should_restart:
            basis, products = ritz_vectors, ritz_products
        next_block = _orthonormalize_against(residuals[unconverged], basis)


def _orthonormalize_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal rows spanning the components of `candidates` orthogonal to the orthonormal `basis`."""
    directions = candidates / np.linalg.norm(candidates, axis=1, keepdims=True)
    for _ in range(2):
        directions = directions - (directions @ basis.T) @ basis
        values, coeffs = np.linalg.eigh(directions @ directions.T)
        independent = values > 1e-12
        directions = (
            coeffs[:, independent] / np.sqrt(values[independent])
        ).T @ directions
    return directions
