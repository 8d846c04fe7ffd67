"""Column expressions and NumPy helpers for tile footprints (axis-aligned bounding boxes on the map).

The `overlap` of two footprints is their intersection over union (IoU). Values below `OVERLAP_NOISE` are
treated as 0, so that edges which only touch, or cross by a rounding error, do not count.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import greatest, hypot, least, lit, struct, try_divide, when

from tilekin.functions.distances import zero_below

EDGES = ("min_east", "min_north", "max_east", "max_north")
OVERLAP_NOISE = 1e-9
# IoU threshold above which two tiles are considered to cover the same location.
SAME_PLACE = 0.5

_AXES = ("east", "north")
_GROUND_NOISE = 1e-6
_LEAF_ROWS = 16
_LEAF_PAIRS = 8192


def box() -> Column:
    """Return a `box` struct of the row's four edges, or null unless they enclose a positive, finite area."""
    edges = struct(*EDGES)
    is_valid = (
        (edges["max_east"] > edges["min_east"])
        & (_area(edges) > 0)
        & (_area(edges) < math.inf)
    )
    return when(is_valid, edges).alias("box")


def centre(bbox: Column, axis: str) -> Column:
    """Return the midpoint of a box along the `east` or `north` axis."""
    return (bbox[f"min_{axis}"] + bbox[f"max_{axis}"]) / 2


def ground_distance(one: Column, other: Column) -> Column:
    """Return the distance between the centres of two boxes."""
    return zero_below(
        hypot(*(centre(one, axis) - centre(other, axis) for axis in _AXES)),
        _GROUND_NOISE,
    )


def overlap(one: Column, other: Column) -> Column:
    """Return the IoU of two boxes, from 0 to 1, or null if either box is null."""

    def intersection_length(low: str, high: str) -> Column:
        return greatest(
            least(one[high], other[high]) - greatest(one[low], other[low]), lit(0.0)
        )

    intersection = intersection_length("min_east", "max_east") * intersection_length(
        "min_north", "max_north"
    )
    return zero_below(
        try_divide(intersection, _area(one) + _area(other) - intersection),
        OVERLAP_NOISE,
    )


def compute_overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the IoU of broadcastable arrays whose last axis holds the `EDGES`, ignoring `OVERLAP_NOISE`."""
    sides = np.minimum(left[..., 2:], right[..., 2:]) - np.maximum(
        left[..., :2], right[..., :2]
    )
    return _share(
        sides, _side_lengths(left).prod(axis=-1) + _side_lengths(right).prod(axis=-1)
    )


def overlapping_sets(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    partners: np.ndarray,
    min_iou: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find the pairs of boxes from `left[rows]` and `right[partners]` with an IoU of at least `min_iou`.

    `partners` must be sorted in ascending order. Yields (rows, partners) index sets in which every row
    matches every partner; no pair is yielded twice. Partners are split recursively as in a k-d tree, and a
    row stops at the first node whose bounds show that it matches all or none of the node's boxes. A dense
    cluster of n footprints therefore costs about O(n^1.5) instead of O(n^2).
    """
    if len(partners) <= _LEAF_ROWS or len(rows) * len(partners) <= _LEAF_PAIRS:
        is_match = compute_overlap(right[partners, None], left[rows]) >= min_iou
        for i in np.flatnonzero(is_match.any(axis=1)):
            yield rows[is_match[i]], partners[i : i + 1]
        return

    queries, node = left[rows], right[partners]
    all_match, may_match = (
        _overlap_bound(queries, node, *ops) >= min_iou
        for ops in ((np.min, np.max), (np.max, np.min))
    )
    if all_match.any():
        yield rows[all_match], partners
    if len(undecided := rows[may_match & ~all_match]):
        split_order = np.argsort(node[:, np.ptp(node, axis=0).argmax()])
        for half in np.array_split(partners[split_order], 2):
            yield from overlapping_sets(left, right, undecided, np.sort(half), min_iou)


def _overlap_bound(
    queries: np.ndarray, node: np.ndarray, agg: Callable, opposite_agg: Callable
) -> np.ndarray:
    """Bound each query box's IoU with a node's boxes: from below if `agg` is min, from above if it is max."""
    extents = agg(node[:, 2:], axis=0) - queries[:, :2], queries[:, 2:] - opposite_agg(
        node[:, :2], axis=0
    )
    sides = np.minimum(
        np.minimum(*extents),
        np.minimum(_side_lengths(queries), agg(_side_lengths(node), axis=0)),
    )
    return _share(
        sides,
        _side_lengths(queries).prod(axis=1)
        + opposite_agg(_side_lengths(node).prod(axis=1)),
    )


def _share(common_sides: np.ndarray, both_areas: np.ndarray) -> np.ndarray:
    intersection = common_sides[..., 0].clip(0) * common_sides[..., 1].clip(0)
    with np.errstate(divide="ignore"):
        return intersection / (both_areas - intersection)


def _side_lengths(boxes: np.ndarray) -> np.ndarray:
    return boxes[..., 2:] - boxes[..., :2]


def _area(bbox: Column) -> Column:
    return (bbox["max_east"] - bbox["min_east"]) * (
        bbox["max_north"] - bbox["min_north"]
    )
