"""Product quantisation of feature vectors (Jégou, Douze and Schmid, TPAMI 2011).

Each vector is first projected to a *point*: its coordinates on a few principal axes, followed by the norm of
the projection residual. The point is assigned to the inverted list of its nearest centre, and its residual
from that centre is encoded as one byte per two dimensions. Axes, points, centres and codewords are fixed-point
values, so all sums are exact and results do not depend on how rows are batched.
"""

import math
from typing import NamedTuple

import numpy as np

DIMENSIONS = 32
CODE_BYTES = 16

_CODEBOOK_SIZE = 256
_AXIS_SCALE = 2**14
_POINT_SCALE = 2**10
_POWER_ITERATIONS = 3
_LLOYD_ITERATIONS = 8
_BLOCK_ROWS = 2048


def fit_axes(features: np.ndarray) -> np.ndarray:
    """Estimate a sample's uncentred principal axes by subspace iteration and return them as rows."""
    sample = features.astype(np.float32)
    basis = np.random.default_rng(0).standard_normal(
        (sample.shape[1], 2 * DIMENSIONS), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(sample.T @ (sample @ basis)).Q
    projected = sample @ basis
    components = np.linalg.eigh(projected.T @ projected).eigenvectors[
        :, :-DIMENSIONS:-1
    ]
    return np.rint(_AXIS_SCALE * basis @ components).T


def project_features(features: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project each feature row onto `axes` and append the norm of its residual."""
    coordinates = (features.astype(np.float32) @ axes.T).astype(float) / _AXIS_SCALE
    squared_residuals = np.count_nonzero(features, axis=1) - np.square(coordinates).sum(
        axis=1
    )
    return np.rint(
        _POINT_SCALE
        * np.column_stack([coordinates, np.sqrt(squared_residuals.clip(0))])
    )


def pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance between each row of `points` and each row of `others`."""
    return (
        np.vecdot(points, points)[:, None]
        + np.vecdot(others, others)
        - 2 * points @ others.T
    )


class Codebook(NamedTuple):
    """A trained quantiser: projection `axes`, inverted list `centres`, and the `codewords` for each code byte."""

    axes: np.ndarray
    centres: np.ndarray
    codewords: np.ndarray

    @staticmethod
    def fit(axes: np.ndarray, points: np.ndarray, lists: int) -> "Codebook":
        """Fit a codebook to a shuffled sample.

        Low-texture tiles are close to all other tiles, so they get a dedicated list centred at the origin.
        """
        centres = np.vstack([np.zeros_like(points[:1]), _k_means(points, lists)])
        residuals = points - centres[_nearest_centres(points, centres)]
        codewords = [
            _k_means(subvectors, _CODEBOOK_SIZE)
            for subvectors in np.hsplit(residuals, CODE_BYTES)
        ]
        return Codebook(axes, centres, np.stack(codewords))

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's inverted list index and its code as a row of bytes."""
        lists = _nearest_centres(points, self.centres)
        subvectors = np.hsplit(points - self.centres[lists], CODE_BYTES)
        return lists, np.column_stack(
            list(map(_nearest_centres, subvectors, self.codewords))
        ).astype(np.uint8)

    def decode(self, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate points from the output of `encode`."""
        return self.centres[lists] + self.codewords[
            np.arange(CODE_BYTES), codes
        ].reshape(len(codes), -1)


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = points[:num_clusters].copy()
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centres(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centres)) for column in points.T]
        )
        centres[sizes > 0] = np.rint(sums[sizes > 0] / sizes[sizes > 0, None])
    return centres


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = np.vecdot(centres, centres) / 2
    blocks = np.array_split(points, math.ceil(len(points) / _BLOCK_ROWS))
    return np.concatenate(
        [(half_squared_norms - block @ centres.T).argmin(axis=1) for block in blocks]
    )
