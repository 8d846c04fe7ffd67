"""Brightness step features, implemented as column expressions and as NumPy code for packed images.

A single differing feature can change a tile's buckets, so both implementations use the same arithmetic:
intensities are computed as doubles and truncated, exact block sums are divided once, and comparisons are strict.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, transform, when

CHANNELS = ("r", "g", "b", "ir")
GRID_SIDE = 50
STEP_THRESHOLD = 1.0

# Precomputed intensities, indexed by 256 * (r + g + b) + ir. A lookup is faster than two divisions.
_INTENSITY_LOOKUP = (
    np.outer(np.arange(3 * 255 + 1) / 3, np.arange(256) / 100).astype(np.int16).ravel()
)
_CACHE_BLOCK_PIXELS = 32_768


def intensity(r: Column, g: Column, b: Column, ir: Column) -> Column:
    """Return the mean RGB value weighted by infrared, from 0 to 650."""
    return (((r + g + b) / 3.0) * (ir / 100.0)).cast("int")


def step(difference: Column, threshold: float = STEP_THRESHOLD) -> Column:
    """Quantise a difference to 1 if above `threshold`, -1 if below `-threshold`, and 0 otherwise."""
    direction = (
        when(difference > threshold, 1).when(difference < -threshold, -1).otherwise(0)
    )
    return direction.cast("tinyint")


def row_steps(
    cells: Column, side: int = GRID_SIDE, threshold: float = STEP_THRESHOLD
) -> Column:
    """Return the step from each cell of a square, row-major grid to its right neighbour."""
    indices = F.filter(
        sequence(lit(0), lit(side * side - 1)), lambda i: (i + 1) % side > 0
    )
    return transform(indices, lambda i: step(cells[i + 1] - cells[i], threshold))


def col_steps(
    cells: Column, side: int = GRID_SIDE, threshold: float = STEP_THRESHOLD
) -> Column:
    """Return the step from each cell of a square, row-major grid to the cell below."""
    indices = sequence(lit(0), lit(side * (side - 1) - 1))
    return transform(indices, lambda i: step(cells[i + side] - cells[i], threshold))


def image_intensity(image: np.ndarray) -> np.ndarray:
    """Compute the `intensity` of every pixel in a (height, width, 4) image."""
    pixels = image.view("<u4")[..., 0]
    intensities = np.empty(image.shape[:2], np.int16)
    block_rows = max(1, _CACHE_BLOCK_PIXELS // pixels.shape[1])
    for start in range(0, len(pixels), block_rows):
        words = pixels[start : start + block_rows]
        rgb_offset = (words << 8 & 0xFF00) + (words & 0xFF00) + (words >> 8 & 0xFF00)
        intensities[start : start + block_rows] = _INTENSITY_LOOKUP.take(
            rgb_offset + (words >> 24)
        )
    return intensities


def image_block_means(image: np.ndarray, grid_shape: tuple[int, int]) -> np.ndarray:
    """Compute the mean intensity of each block in a (rows, columns) grid of equal-sized blocks."""
    return intensity_block_means(image_intensity(image), grid_shape)


def intensity_block_means(
    intensities: np.ndarray, grid_shape: tuple[int, int]
) -> np.ndarray:
    """Compute `image_block_means` from precomputed intensities."""
    rows, cols = grid_shape
    partial_sums = intensities.reshape(rows, -1, intensities.shape[1]).sum(
        axis=1, dtype=np.int64
    )
    return partial_sums.reshape(rows, cols, -1).sum(axis=2) / (
        intensities.size // (rows * cols)
    )


def image_features(image: np.ndarray, side: int = GRID_SIDE) -> np.ndarray:
    """Return the `row_steps` of an image's block means, followed by their `col_steps`."""
    return intensity_features(image_intensity(image), side)


def intensity_features(intensities: np.ndarray, side: int) -> np.ndarray:
    """Compute `image_features` from precomputed intensities."""
    means = intensity_block_means(intensities, (side, side))
    diffs = np.concatenate(
        [means[:, 1:] - means[:, :-1], means[1:] - means[:-1]], axis=None
    )
    return (diffs > STEP_THRESHOLD).view(np.int8) - (diffs < -STEP_THRESHOLD).view(
        np.int8
    )
