"""Epsilon grid ordering of vectors, and the similarity join of two intervals of that order within a task.

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other, as do their
projections onto any orthonormal axes. When vectors are sorted by their cells in a grid of side epsilon,
neighbours share their leading cell coordinates, so an interval has a narrow bounding box. Two intervals whose
boxes are more than epsilon apart contain no linked pair (Böhm, Braunmüller, Krebs and Kriegel, SIGMOD 2001).
Conversely, if the bounding balls of two intervals lie entirely within epsilon of each other, all pairs link.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tilekin.operators.components import min_reachable_index

# Rounding tolerance, so that the distance bounds never disagree with the cosine comparison on any pair.
_SLACK = 1e-6
_LEAF_ROWS = 256


@dataclass(frozen=True)
class EpsilonGrid:
    """A grid along the orthonormal columns of `axes`, sized for the minimum cosine similarity `threshold`."""

    threshold: float
    axes: np.ndarray

    @property
    def reach(self) -> float:
        """The distance above which unit vectors are guaranteed not to be linked."""
        return math.sqrt(2 - 2 * self.threshold) + _SLACK

    @property
    def safe_reach(self) -> float:
        """The distance below which unit vectors are guaranteed to be linked."""
        return self.reach - 2 * _SLACK

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the axes. Truncating the vectors or the axes never increases a distance."""
        return unit_vectors[:, : len(self.axes)] @ self.axes[: unit_vectors.shape[1]]

    def sort_keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return big-endian cell indices whose bytes sort in grid order.

        Cells are centred on 0 because a cluster large enough to determine the first axis lies at 0 on all others.
        """
        return (np.rint(self.project(unit_vectors) / self.reach) + 2**31).astype(">u4")


@dataclass(frozen=True)
class Interval:
    """A contiguous range of vectors in grid order, with their task-local indices in `rows`."""

    rows: np.ndarray
    values: np.ndarray
    units: np.ndarray
    coordinates: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray, grid: EpsilonGrid, first_row: int = 0) -> "Interval":
        values = rescale_vectors(vectors)
        unit_vectors = l2_normalize(values)
        rows = first_row + np.arange(len(values))
        return Interval(
            rows, values, unit_vectors.astype(np.float32), grid.project(unit_vectors)
        )

    @cached_property
    def halves(self) -> list["Interval"]:
        """The two halves of the interval, or an empty list if it is small enough to compare directly."""
        columns = (
            np.array_split(c, 2)
            for c in (self.rows, self.values, self.units, self.coordinates)
        )
        return (
            [Interval(*parts) for parts in zip(*columns)]
            if len(self.rows) > _LEAF_ROWS
            else []
        )

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        """The bounding box, as the minimum and maximum coordinates."""
        return self.coordinates.min(axis=0), self.coordinates.max(axis=0)

    @cached_property
    def ball(self) -> tuple[np.ndarray, float]:
        """The centre and radius of a bounding ball around the unit vectors."""
        unit_vectors = l2_normalize(self.values)
        return (
            unit_vectors.mean(axis=0),
            np.linalg.norm(unit_vectors - unit_vectors.mean(axis=0), axis=1).max(),
        )

    def distance_bounds(self, other: "Interval") -> tuple[float, float]:
        """Return lower and upper bounds on the distance between unit vectors of this interval and `other`."""
        (low, high), (other_low, other_high) = self.box, other.box
        (centre, radius), (other_centre, other_radius) = self.ball, other.ball
        gaps = np.maximum(other_low - high, low - other_high).clip(0)
        return (
            np.linalg.norm(gaps),
            np.linalg.norm(centre - other_centre) + radius + other_radius,
        )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to doubles and scale each row by a power of two to a moderate magnitude, preserving its exact direction."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(values: np.ndarray) -> np.ndarray:
    """Divide each row by its L2 norm. Expects the output of `rescale_vectors`."""
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def join_intervals(
    left: Interval, right: Interval, weights: np.ndarray, grid: EpsilonGrid
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the summed `weights` of its linked rows and the smallest row index in its component.

    Pass the same interval as both sides for a self-join. Links are counted with matrices, never listed as pairs.
    """
    totals = np.zeros_like(weights)
    roots = np.arange(len(weights))
    for left_rows, right_rows, linked in _find_links(left, right, grid):
        if linked is None:
            totals[left_rows] += weights[right_rows].sum()
            totals[right_rows] += (
                -weights[left_rows]
                if left_rows is right_rows
                else weights[left_rows].sum()
            )
            merged_roots = roots[np.append(left_rows, right_rows)]
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
            continue
        totals[left_rows] += linked @ weights[right_rows]
        totals[right_rows] += weights[left_rows] @ linked
        while (linked := linked & (roots[left_rows, None] != roots[right_rows])).any():
            # Adding one edge per row on each side at least halves the number of components left to merge.
            forward_edges = np.stack([left_rows, right_rows[linked.argmax(axis=1)]])[
                :, linked.any(axis=1)
            ]
            backward_edges = np.stack([left_rows[linked.argmax(axis=0)], right_rows])[
                :, linked.any(axis=0)
            ]
            roots = min_reachable_index(
                roots[np.hstack([forward_edges, backward_edges])], len(roots)
            )[roots]
    return totals, roots


def _find_links(left: Interval, right: Interval, grid: EpsilonGrid) -> Iterator[tuple]:
    """Yield left rows, right rows and their adjacency matrix (None if all pairs link). No pair is yielded twice."""
    min_distance, max_distance = left.distance_bounds(right)
    if min_distance > grid.reach:
        return
    if max_distance < grid.safe_reach:
        yield left.rows, right.rows, None
    elif left is right and left.halves:
        for left_child, right_child in itertools.combinations_with_replacement(
            left.halves, 2
        ):
            yield from _find_links(left_child, right_child, grid)
    elif left.halves or right.halves:
        for left_child, right_child in itertools.product(
            left.halves or [left], right.halves or [right]
        ):
            yield from _find_links(left_child, right_child, grid)
    else:
        yield from _compared(left, right, grid)


def _compared(left: Interval, right: Interval, grid: EpsilonGrid) -> Iterator[tuple]:
    # Prefilter in single precision, then verify the few candidate rows in double precision.
    tolerance = (left.units.shape[1] + 4) * np.finfo(np.float32).eps
    candidates = left.units @ right.units.T >= grid.threshold - tolerance
    if left is right:
        candidates = np.triu(candidates, 1)
    if candidates.any():
        left_idx = np.flatnonzero(candidates.any(axis=1))
        right_idx = np.flatnonzero(candidates.any(axis=0))
        a = left.values[left_idx]
        b = right.values[right_idx]
        cosines = a @ b.T / np.sqrt(np.outer(np.vecdot(a, a), np.vecdot(b, b)))
        yield left.rows[left_idx], right.rows[right_idx], (
            cosines >= grid.threshold
        ) & candidates[left_idx][:, right_idx]
