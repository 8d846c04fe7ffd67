"""Comparing two blocks of tiles that all share one band, inside a task.

A block has the columns `tile_id`, `signature`, `vector` and `band`. A pair counts only in the first
band that it shares, so findings from different bands never overlap.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilekin.functions import arrow
from tilekin.functions.vectors import as_bit_planes, count_differing

PAIR_FIELDS = "tile_a string, tile_b string, equal_bands int, differing int"
CLOSEST_FIELDS = "kind string, tiles bigint, differing int, best_id string"

_MIN_PRUNING_ROWS = 8
# Measuring holds several numbers for every pair, so asked vectors take turns.
_DISTANCE_BATCH_ROWS = 128


def pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, bands: int
) -> Iterator[pa.RecordBatch]:
    """The pairs whose left id comes before their right id."""
    left_order, right_order = _joint_ranks(left["tile_id"], right["tile_id"])
    equal_bands = _count_equal_bands(left, right, bands) * (
        left_order[:, None] < right_order
    )
    a, b = np.nonzero(equal_bands)
    if len(a):
        planes = as_bit_planes(left["vector"]), as_bit_planes(right["vector"])
        yield pa.record_batch(
            {
                "tile_a": left["tile_id"].take(a),
                "tile_b": right["tile_id"].take(b),
                "equal_bands": equal_bands[a, b].astype(np.int32),
                "differing": _count_differing_masked(*planes, equal_bands > 0)[a, b],
            }
        )


def closest(
    asked: pa.RecordBatch, stock: pa.RecordBatch, bands: int
) -> Iterator[pa.RecordBatch]:
    """For each asked `kind` of vector: the `tiles` of the other kinds that match it, and the closest."""
    stock = stock.sort_by("tile_id")
    asked_kinds, stock_kinds = _joint_ranks(asked["kind"], stock["kind"])
    matched = (_count_equal_bands(asked, stock, bands) > 0) & (
        asked_kinds[:, None] != stock_kinds
    )
    answered = np.flatnonzero(matched.any(axis=1))
    if not len(answered):
        return
    left = as_bit_planes(asked["vector"])
    right = as_bit_planes(stock["vector"])
    may_be_closest = _make_pruner(right)
    for start in range(0, len(answered), _DISTANCE_BATCH_ROWS):
        rows = answered[start : start + _DISTANCE_BATCH_ROWS]
        differing = _count_differing_masked(
            left[rows], right, may_be_closest(left[rows], matched[rows])
        )
        yield pa.record_batch(
            {
                "kind": asked["kind"].take(rows),
                "tiles": matched[rows] @ stock["tiles"].to_numpy(),
                "differing": differing.min(axis=1),
                "best_id": stock["tile_id"].take(differing.argmin(axis=1)),
            }
        )


def _count_equal_bands(
    left: pa.RecordBatch, right: pa.RecordBatch, bands: int
) -> np.ndarray:
    """How many bands each pair of a block shares; 0 if the pair belongs to an earlier band."""
    bits = np.vstack(
        [arrow.bytes_to_matrix(side["signature"]) for side in (left, right)]
    )
    width = bits.shape[1] // bands
    patterns = np.ascontiguousarray(bits[:, : bands * width]).view(f"S{width}")
    _, codes = np.unique(patterns, return_inverse=True)
    codes = np.ascontiguousarray(codes.reshape(patterns.shape).T, np.int32)
    shared = np.zeros((left.num_rows, right.num_rows), np.uint8)
    is_first = np.ones(shared.shape, bool)
    own_band = left["band"][0].as_py()
    for band, numbers in enumerate(codes):
        equal = numbers[: left.num_rows, None] == numbers[left.num_rows :]
        shared += equal
        if band < own_band:
            is_first &= ~equal
    return shared * is_first


def _joint_ranks(left: pa.Array, right: pa.Array) -> list[np.ndarray]:
    """Numbers for the two sides' strings that compare as the strings do."""
    ranks = pc.rank(pa.concat_arrays([left, right]), tiebreaker="dense").to_numpy()
    return np.split(ranks, [len(left)])


def _make_pruner(right: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that takes from `wanted` pairs of bit planes those that cannot be a left one's closest.

    Near copies depart from the block's typical vector in a few bytes each. Two vectors differ at
    least once for every byte in which only one of them departs, and that is cheap to count. A pair
    is out if even that count loses to a good guess.
    """
    if len(right) < _MIN_PRUNING_ROWS:
        return lambda left, wanted: wanted
    typical = np.sort(right, axis=0)[len(right) // 2]

    def departures(planes: np.ndarray) -> np.ndarray:
        return (planes ^ typical).view(np.uint8).any(axis=1).astype(np.float32)

    theirs = departures(right)
    their_counts = theirs.sum(axis=1)

    def may_be_closest(left: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        ours = departures(left)
        at_least = ours.sum(axis=1)[:, None] + their_counts - 2 * ours @ theirs.T
        guess = np.where(wanted, their_counts, np.inf).argmin(axis=1)
        loses_ties = np.arange(len(right)) > guess[:, None]
        return wanted & (
            at_least + loses_ties <= count_differing(left, right[guess])[:, None]
        )

    return may_be_closest


def _count_differing_masked(
    left: np.ndarray, right: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Differing positions for the `wanted` pairs of bit planes; the largest integer for the rest."""
    differing = np.full(wanted.shape, np.iinfo(np.int32).max, np.int32)
    for counts, planes, chosen in zip(differing, left, wanted):
        if chosen.any():
            counts[chosen] = count_differing(planes, right[chosen])
    return differing
