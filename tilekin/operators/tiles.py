"""Operators for packed tiles: one row per tile, with r, g, b and ir bytes in `pixels` in row-major order."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    expr,
    lit,
    nvl,
    octet_length,
    posexplode,
    shiftright,
    substr,
    when,
)

from tilekin.functions import arrow, brightness
from tilekin.functions.brightness import CHANNELS, GRID_SIDE
from tilekin.functions.vectors import pack_matrix
from tilekin.operators.skew import broadcast_if_small, get_slice_row_limit
from tilekin.operators.versions import transform_latest_images

_PIXEL_BYTES = len(CHANNELS)
_MAX_FILTER_IDS = 256


def tile_status(side_multiple: int = 1) -> Column:
    """Return the validation status of a tile: `ok`, or the name of the first failed check.

    A valid tile has four channels, complete pixel data and sides that are positive multiples of `side_multiple`.
    """
    height = col("height").cast("bigint")
    width = col("width")
    is_positive = (height > 0) & (width > 0)
    checks = {
        "bad_channels": col("channels") == _PIXEL_BYTES,
        "bad_size": is_positive
        & (height % side_multiple == 0)
        & (width % side_multiple == 0),
        "bad_pixels": octet_length("pixels") / _PIXEL_BYTES == height * width,
    }
    failures = (
        when(~passed.eqNullSafe(True), status) for status, passed in checks.items()
    )
    return coalesce(*failures, lit("ok"))


def is_usable(side_multiple: int = 1) -> Column:
    """Return a predicate that is true for tiles whose `tile_status` is `ok`."""
    return tile_status(side_multiple) == "ok"


def get_usable_tiles(tiles: DataFrame) -> DataFrame:
    """Deduplicate tiles by `tile_id` and keep the usable ones.

    For transforms that reduce the row size, it is cheaper to deduplicate afterwards.
    """
    return transform_latest_images(tiles, ["tile_id"]).filter(is_usable())


def filter_tiles(df: DataFrame, ids: DataFrame | Iterable[str]) -> DataFrame:
    """Keep the rows whose `tile_id` is in `ids`, a DataFrame or a Python collection.

    A short list becomes an `isin` filter, so predicate pushdown can skip data that cannot match.
    """
    if isinstance(ids, DataFrame):
        ids_df = ids.select("tile_id").dropna()
        limit = get_slice_row_limit(df, _MAX_FILTER_IDS)
        ids = [row.tile_id for row in ids_df.take(limit + 1)]
        if len(ids) > limit:
            return df.join(broadcast_if_small(ids_df.distinct()), "tile_id", "semi")
    return df.filter(col("tile_id").isin(sorted(set(ids))))


def pixel_at(y: int = 0, x: int = 0) -> Column:
    """Return the four channel values of one pixel as an array, or null if it is out of bounds."""
    start = (col("width") * y + x) * _PIXEL_BYTES + 1
    samples = (
        substr("pixels", start + channel, lit(1)) for channel in range(_PIXEL_BYTES)
    )
    in_bounds = lit(y).between(0, col("height") - 1) & lit(x).between(
        0, col("width") - 1
    )
    return when(
        in_bounds, array([conv(F.hex(byte), 16, 10).cast("int") for byte in samples])
    )


def explode_lines(tiles: DataFrame) -> DataFrame:
    """Explode tiles into one row per scanline, with `tile_id`, `y` and the bytes of the `line`."""
    lines = _apply_tile_udf(
        lambda image: [line.tobytes() for line in image], "array<binary>"
    )
    return _replace_pixels(tiles, "lines", lines).select(
        "tile_id", _posexplode_computed("lines").alias("y", "line")
    )


def explode_pixels(tiles: DataFrame) -> DataFrame:
    """Explode tiles into one row per pixel, with `tile_id`, `y`, `x` and the four channel values."""
    words = _apply_tile_udf(lambda image: image.reshape(-1).view("<i4"), "array<int>")
    unpacked = _replace_pixels(tiles, "words", words)
    pixels = unpacked.select(
        "tile_id", "width", _posexplode_computed("words").alias("place", "word")
    )
    return pixels.select(
        "tile_id",
        expr("int(place div width)").alias("y"),
        (col("place") % col("width")).alias("x"),
        *(
            shiftright("word", 8 * i).bitwiseAND(255).alias(c)
            for i, c in enumerate(CHANNELS)
        ),
    )


def tile_intensity(tiles: DataFrame) -> DataFrame:
    """Replace `pixels` with `cells`, the intensity of every pixel in row-major order."""
    cells = _apply_tile_udf(
        lambda image: brightness.image_intensity(image).ravel(), "array<smallint>"
    )
    return _replace_pixels(tiles, "cells", cells)


def block_means(
    tiles: DataFrame, side: int = GRID_SIDE, block: int | None = None
) -> DataFrame:
    """Replace `pixels` with `cells`, a row-major grid of mean intensities, and add the block size.

    The grid has `side` x `side` cells. If `block` is set, each cell covers `block` x `block` pixels instead.
    """

    def compute_means(image: np.ndarray) -> np.ndarray:
        grid_shape = (
            (image.shape[0] // block, image.shape[1] // block)
            if block
            else (side, side)
        )
        return brightness.image_block_means(image, grid_shape).ravel()

    block_sizes = {
        f"block_{name}": lit(block or col(name) / side).cast("int")
        for name in ("height", "width")
    }
    cells = _apply_tile_udf(compute_means, "array<double>", block or side)
    return _replace_pixels(tiles.withColumns(block_sizes), "cells", cells)


def tile_features(tiles: DataFrame, side: int = GRID_SIDE) -> DataFrame:
    """Replace `pixels` with the tile's `status`, packed feature `vector` and `corner` pixel."""

    def extract_features(image: np.ndarray) -> bytes:
        return pack_matrix(brightness.image_features(image, side)[None])[0].as_py()

    columns = {
        "status": tile_status(side),
        "vector": lit(None),
        "corner": when(is_usable(), pixel_at()),
    }
    return _replace_pixels(
        tiles.withColumns(columns),
        "vector",
        _apply_tile_udf(extract_features, "binary", side),
    )


def _replace_pixels(tiles: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace `pixels` with an `_apply_tile_udf` column, sending Python a few megabytes of pixels per batch."""
    return arrow.with_column_from_wide(tiles, "pixels", name, value).drop("pixels")


def _posexplode_computed(array_col: str) -> Column:
    """Apply `posexplode` to a computed array column.

    With a bare column reference, Spark would infer a filter on the array and compute it twice.
    """
    return posexplode(nvl(array_col, array()))


def _apply_tile_udf(
    func: Callable[[np.ndarray], object], return_type: str, side_multiple: int = 1
) -> Column:
    """Return a column that applies `func` to each tile's (height, width, 4) image, or null for unusable tiles."""

    @arrow.arrow_column_udf(return_type, skip_nulls=True)
    def tile_udf(pixels: pa.Array, heights: pa.Array) -> pa.Array:
        results = [
            func(
                np.frombuffer(data.as_buffer(), np.uint8).reshape(
                    height, -1, _PIXEL_BYTES
                )
            )
            for data, height in zip(pixels, heights.to_pylist())
        ]
        return pa.array(results)

    return tile_udf(when(is_usable(side_multiple), col("pixels")), "height")
