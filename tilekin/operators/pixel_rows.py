"""Operators for imagery stored as one row per pixel (`tile_id`, `y`, `x`, `r`, `g`, `b`, `ir`).

The input may contain duplicate rows, and row-level deduplication would shuffle every pixel. Instead,
pixels are bit-packed into the words of their block with a bitwise OR. OR is idempotent, so the partial
aggregate removes duplicates and only one row per block is shuffled. No step groups by tile alone until
the tile has been reduced to a fixed size, so very large tiles do not cause skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    transform,
    when,
)

from tilekin.functions import arrow, brightness
from tilekin.functions.brightness import CHANNELS, GRID_SIDE, STEP_THRESHOLD
from tilekin.operators.scenes import TILES_PER_SIDE
from tilekin.operators.skew import skew_join, get_slice_row_limit
from tilekin.session import materialize

BLOCK_SIDE = 10
BLOCK_KEY = ("tile_id", "block_y", "block_x")

# Slot encoding: 0 for a missing pixel, 1 for an unusable pixel, otherwise 2 + its intensity.
_SLOT_BITS = 10
_SLOTS_PER_WORD = 6
_FIRST_USABLE = 2
_SEGMENT_BLOCKS = 4096
_SUMMED_BLOCKS = 16_384
_PATCHES_PER_SIDE = GRID_SIDE // BLOCK_SIDE


def is_usable() -> Column:
    """Return whether all four channels of a pixel are non-null and within 0-255. The result is never null."""
    in_range = " AND ".join(f"{channel} BETWEEN 0 AND 255" for channel in CHANNELS)
    return coalesce(expr(in_range), lit(False))


def pixel_intensity() -> Column:
    """Return a pixel's intensity, or null if the pixel is unusable."""
    return when(is_usable(), brightness.intensity(*map(col, CHANNELS)))


def tile_grid(
    pixels: DataFrame, rows: int = TILES_PER_SIDE, cols: int = TILES_PER_SIDE
) -> DataFrame:
    """Treat each `tile_id` as a scene and split it into `rows` x `cols` equal tiles."""
    size_exprs = f"height div {rows} AS high", f"width div {cols} AS wide"
    return _retile(pixels, f"{rows} AS tile_rows", f"{cols} AS tile_cols", *size_exprs)


def tile_by_size(pixels: DataFrame, size: int, ragged: bool = False) -> DataFrame:
    """Treat each `tile_id` as a scene and split it into tiles of `size` x `size` pixels.

    As with packed scenes, scenes that do not divide evenly are dropped unless `ragged` is set. In that case
    every pixel with non-negative coordinates is kept, and the last row and column may hold partial tiles.
    """
    count_exprs = (
        f"ceil(height / {size}) AS tile_rows",
        f"ceil(width / {size}) AS tile_cols",
    )
    input_pixels = pixels.filter("y >= 0 AND x >= 0") if ragged else pixels
    return _retile(
        input_pixels, *count_exprs, f"{size} AS high", f"{size} AS wide", ragged=ragged
    )


def deduplicate_intensities(pixels: DataFrame) -> DataFrame:
    """Return one row per pixel position, with its `intensity`."""
    return _explode_block_pixels(_group_into_blocks(pixels, BLOCK_SIDE), BLOCK_SIDE)


def compute_block_means(pixels: DataFrame, block: int = BLOCK_SIDE) -> DataFrame:
    """Return `pixel_count` and `mean_intensity` of the usable pixels per square block, omitting blocks with none."""
    totals = _group_into_blocks(pixels, block).select(
        *BLOCK_KEY, inline(array(_block_totals()))
    )
    mean = (col("intensity_sum") / col("pixel_count")).alias("mean_intensity")
    return totals.filter("pixel_count > 0").select(*BLOCK_KEY, "pixel_count", mean)


def compute_row_differences(
    blocks: DataFrame, threshold: float = STEP_THRESHOLD
) -> DataFrame:
    """Return the `step` from each block of `compute_block_means` to its right neighbour, if it has one."""
    return _compute_brightness_steps(blocks, "block_x", "block_y", threshold)


def compute_col_differences(
    blocks: DataFrame, threshold: float = STEP_THRESHOLD
) -> DataFrame:
    """Return the `step` from each block of `compute_block_means` to the block below, if there is one."""
    return _compute_brightness_steps(blocks, "block_y", "block_x", threshold)


def compute_coverage(pixels: DataFrame, side_multiple: int = GRID_SIDE) -> DataFrame:
    """Return each tile's dimensions, its duplicate, unusable and missing pixel counts, and an `is_ready` flag."""
    # Each 8 x 8 patch is a 64-bit mask with one bit per pixel, so duplicate rows are counted once.
    pixel_bit = expr("shiftleft(1L, (y & 7) * 8 + (x & 7))")
    patches = pixels.groupBy("tile_id", shiftright("y", 3), shiftright("x", 3)).agg(
        count("*").alias("row_count"),
        bit_count(bit_or(pixel_bit)).alias("positions"),
        bit_count(bit_or(when(is_usable(), 0).otherwise(pixel_bit))).alias("unusable"),
        F.max("y").cast("bigint").alias("y"),
        F.max("x").cast("bigint").alias("x"),
    )
    is_negative = least("y", "x") < 0
    tiles = patches.groupBy("tile_id").agg(
        (F.max("y") + 1).alias("height"),
        (F.max("x") + 1).alias("width"),
        F.sum(col("row_count") - col("positions")).alias("repeated_rows"),
        F.sum("unusable").alias("unusable"),
        F.sum(when(is_negative, 0).otherwise(col("positions"))).alias("inside"),
        bool_or(is_negative).alias("has_negative"),
    )
    missing = expr("greatest(height, 0) * greatest(width, 0) - inside")
    is_divisible = (col("height") % side_multiple == 0) & (
        col("width") % side_multiple == 0
    )
    is_ready = (
        (col("unusable") == 0) & (missing == 0) & ~col("has_negative") & is_divisible
    )
    return tiles.withColumns({"missing": missing, "is_ready": is_ready}).drop(
        "inside", "has_negative"
    )


def compute_grid_means(pixels: DataFrame) -> DataFrame:
    """Downsample each complete tile to `cells`, the standard row-major grid of mean intensities.

    A tile is complete if its usable pixels fill a rectangle from (0, 0) that the grid divides evenly.
    """
    blocks = materialize(_group_into_blocks(pixels, BLOCK_SIDE))
    extents = blocks.groupBy("tile_id").agg(
        ((F.max("block_y") + 1).cast("bigint") * BLOCK_SIDE).alias("height"),
        ((F.max("block_x") + 1).cast("bigint") * BLOCK_SIDE).alias("width"),
        F.min(least("block_y", "block_x")).alias("origin"),
        F.sum(_block_totals()["pixel_count"]).alias("usable"),
    )
    cell_sizes = extents.filter(
        f"origin = 0 AND usable = height * width "
        f"AND height % {GRID_SIDE} = 0 AND width % {GRID_SIDE} = 0"
    ).selectExpr(
        "tile_id",
        f"height div {GRID_SIDE} AS cell_height",
        f"width div {GRID_SIDE} AS cell_width",
    )
    complete_blocks = skew_join(blocks, materialize(cell_sizes), "tile_id")
    patches = complete_blocks.mapInArrow(
        _sum_blocks_into_patches,
        "tile_id string, area bigint, patch bigint, sums array<bigint>",
    )
    return patches.groupBy("tile_id", "area").applyInArrow(
        _compute_tile_means, "tile_id string, cells array<double>"
    )


def build_feature_vectors(grids: DataFrame, side: int = GRID_SIDE) -> DataFrame:
    """Replace a square grid's `cells` with `features`: the row steps followed by the column steps."""
    # Binding the grid to a lambda variable keeps Spark from recomputing it for every feature.
    features = transform(
        array("cells"),
        lambda cells: concat(
            brightness.row_steps(cells, side), brightness.col_steps(cells, side)
        ),
    )
    return grids.withColumn("features", features[0]).drop("cells")


def _retile(pixels: DataFrame, *layout_exprs: str, ragged: bool = False) -> DataFrame:
    """Assign new tile ids and tile-local coordinates, dropping scenes that do not tile exactly unless `ragged`.

    `layout_exprs` derive `tile_rows`, `tile_cols`, `high` and `wide` from a scene's `height` and `width`.
    """
    extents = pixels.groupBy("tile_id").agg(
        (F.max("y").cast("bigint") + 1).alias("height"),
        (F.max("x").cast("bigint") + 1).alias("width"),
        F.min(least("y", "x")).alias("origin"),
    )
    is_exact_fit = expr(
        "origin >= 0 AND tile_rows * high = height AND tile_cols * wide = width"
    )
    layouts = extents.selectExpr("*", *layout_exprs).filter(is_exact_fit | ragged)
    layouts = layouts.select("tile_id", "high", "wide", "tile_cols")
    return skew_join(pixels, materialize(layouts), "tile_id").selectExpr(
        "concat(tile_id, '-', y div high * tile_cols + x div wide) AS tile_id",
        "int(y % high) AS y",
        "int(x % wide) AS x",
        *CHANNELS,
    )


def _group_into_blocks(pixels: DataFrame, block: int) -> DataFrame:
    """Return one row per block, with its encoded pixels in `slots` in row-major order."""
    slot_index = pmod("y", lit(block)) * block + pmod("x", lit(block))
    slot_value = coalesce(pixel_intensity() + _FIRST_USABLE, lit(1)).cast("bigint")
    encoded = pixels.select(
        "tile_id",
        floor(col("y") / block).cast("int").alias("block_y"),
        floor(col("x") / block).cast("int").alias("block_x"),
        (slot_index / _SLOTS_PER_WORD).cast("int").alias("word"),
        call_function(
            "shiftleft", slot_value, slot_index % _SLOTS_PER_WORD * _SLOT_BITS
        ).alias("bits"),
    )
    word_count = math.ceil(block * block / _SLOTS_PER_WORD)
    word_exprs = ", ".join(
        f"bit_or(if(word = {i}, bits, 0L))" for i in range(word_count)
    )
    packed = encoded.groupBy(*BLOCK_KEY).agg(
        expr(f"array({word_exprs})").alias("words")
    )
    shifts = range(0, _SLOTS_PER_WORD * _SLOT_BITS, _SLOT_BITS)
    slot_exprs = ", ".join(
        f"smallint(shiftright(word, {n}) & {2**_SLOT_BITS - 1})" for n in shifts
    )
    return packed.selectExpr(
        *BLOCK_KEY, f"flatten(transform(words, word -> array({slot_exprs}))) AS slots"
    )


def _block_totals() -> Column:
    usable = F.filter("slots", lambda slot: slot >= _FIRST_USABLE)
    total = aggregate(usable, lit(0), lambda acc, slot: acc + slot - _FIRST_USABLE)
    return struct(F.size(usable).alias("pixel_count"), total.alias("intensity_sum"))


def _sum_blocks_into_patches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the intensities of complete blocks per patch and cell. A patch of 10 x 10 cells is block-aligned."""
    for blocks in arrow.coalesce_batches(batches, _SUMMED_BLOCKS):
        patch_coords, cell_coords = [], []
        for block_col, size_col in (
            ("block_y", "cell_height"),
            ("block_x", "cell_width"),
        ):
            pixel_coords = blocks[block_col].to_numpy()[
                :, None
            ] * BLOCK_SIDE + np.arange(BLOCK_SIDE)
            patches, cells = np.divmod(
                pixel_coords // blocks[size_col].to_numpy()[:, None], BLOCK_SIDE
            )
            patch_coords.append(patches[:, 0])
            cell_coords.append(cells)
        patch_idx = patch_coords[0] * _PATCHES_PER_SIDE + patch_coords[1]
        tile_idx = blocks["tile_id"].dictionary_encode().indices.to_numpy()
        _, first_rows, group_idx = np.unique(
            tile_idx * _PATCHES_PER_SIDE**2 + patch_idx,
            return_index=True,
            return_inverse=True,
        )

        bins = (
            group_idx[:, None, None] * BLOCK_SIDE + cell_coords[0][:, :, None]
        ) * BLOCK_SIDE + cell_coords[1][:, None]
        intensities = (
            arrow.lists_to_matrix(blocks["slots"])[:, : BLOCK_SIDE**2] - _FIRST_USABLE
        )
        sums = np.bincount(
            bins.ravel(), intensities.ravel(), len(first_rows) * BLOCK_SIDE**2
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "tile_id": blocks["tile_id"].take(first_rows),
                "area": np.multiply(blocks["cell_height"], blocks["cell_width"])[
                    first_rows
                ],
                "patch": patch_idx[first_rows],
                "sums": arrow.matrix_to_lists(sums.reshape(len(first_rows), -1)),
            }
        )


def _compute_tile_means(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((_PATCHES_PER_SIDE**2, BLOCK_SIDE**2), np.int64)
    for batch in batches:
        np.add.at(sums, batch["patch"].to_numpy(), arrow.lists_to_matrix(batch["sums"]))
    grid = sums.reshape(
        _PATCHES_PER_SIDE, _PATCHES_PER_SIDE, BLOCK_SIDE, BLOCK_SIDE
    ).swapaxes(1, 2)
    tile_id, area = (part.as_py() for part in key)
    yield pa.record_batch({"tile_id": [tile_id], "cells": [grid.ravel() / area]})


def _explode_block_pixels(blocks: DataFrame, block: int) -> DataFrame:
    """Explode the output of `_group_into_blocks` back into one row per non-missing pixel."""
    slots = blocks.select("*", posexplode("slots").alias("place", "slot")).filter(
        "slot > 0"
    )
    pixel_columns = {
        "y": expr(f"int(block_y * {block}L + place div {block})"),
        "x": expr(f"int(block_x * {block}L + place % {block})"),
        "intensity": when(col("slot") >= _FIRST_USABLE, col("slot") - _FIRST_USABLE),
    }
    return slots.withColumns(pixel_columns).drop(
        "block_y", "block_x", "slots", "place", "slot"
    )


def _compute_brightness_steps(
    blocks: DataFrame, order_col: str, partition_col: str, threshold: float
) -> DataFrame:
    # Split each row or column into segments that overlap by one block, to bound the window partition size.
    segment_size = get_slice_row_limit(blocks, _SEGMENT_BLOCKS)
    segments = array(
        floor(col(order_col) / segment_size), floor((col(order_col) - 1) / segment_size)
    )
    window = Window.partitionBy("tile_id", partition_col, "segment").orderBy(order_col)
    adjacent_blocks = (
        blocks.withColumn("segment", explode(array_distinct(segments)))
        .withColumn("next", lead(struct(order_col, "mean_intensity")).over(window))
        .filter(col("next")[order_col] == col(order_col) + 1)
    )
    difference = col("next.mean_intensity") - col("mean_intensity")
    return adjacent_blocks.select(
        *BLOCK_KEY, brightness.step(difference, threshold).alias("step")
    )
