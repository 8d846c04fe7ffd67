"""Feature vector transforms for the eight rotations and reflections of a square tile.

Imagery captured on a different flight heading, or scanned face down, shows the same area rotated or mirrored.
Block means and the step threshold are symmetric, so the resulting features are a signed permutation of the
original ones. They can be computed from the vector alone, without reading any pixels.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tilekin.functions import arrow
from tilekin.functions.brightness import GRID_SIDE
from tilekin.functions.vectors import as_matrix, pack_matrix

# Name -> (number of 90-degree anticlockwise rotations, whether to mirror horizontally before rotating).
ORIENTATIONS = {
    "upright": (0, False),
    "turned_left": (1, False),
    "half_turn": (2, False),
    "turned_right": (3, False),
    "mirrored": (0, True),
    "transposed": (1, True),
    "flipped": (2, True),
    "transverse": (3, True),
}


def all_orientations(vector: Column | str) -> Column:
    """Return an array of the packed vector transformed to each of the `ORIENTATIONS`, in order."""
    indices, signs = _orientation_permutations()

    @arrow.arrow_column_udf("array<binary>")
    def reorient(vectors: pa.Array) -> pa.Array:
        variants = pack_matrix(
            (as_matrix(vectors)[:, indices] * signs).reshape(-1, indices.shape[1])
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * len(indices), variants
        )

    return reorient(vector)


@cache
def _orientation_permutations() -> tuple[np.ndarray, np.ndarray]:
    """Return the source index in the upright vector and the sign for each orientation and feature."""

    def get_adjacent_pairs(grid: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.append(grid[:, :-1], grid[:-1]), np.append(grid[:, 1:], grid[1:])], -1
        )

    upright = np.arange(GRID_SIDE**2).reshape(GRID_SIDE, GRID_SIDE)
    index_by_pair = {
        frozenset(pair): index
        for index, pair in enumerate(get_adjacent_pairs(upright).tolist())
    }
    grids = (
        np.rot90(upright[:, ::-1] if mirror else upright, k)
        for k, mirror in ORIENTATIONS.values()
    )
    cell_pairs = np.array([get_adjacent_pairs(grid) for grid in grids])
    indices = np.array(
        [
            [index_by_pair[frozenset(pair)] for pair in pairs]
            for pairs in cell_pairs.tolist()
        ]
    )
    return indices, np.sign(cell_pairs[..., 1] - cell_pairs[..., 0]).astype(np.int8)
