"""Stateful aggregation of a pixel stream into mean intensity per block. State shrinks as blocks complete.

State is keyed by patch of 8 x 8 blocks and holds the buffered pixels of open blocks plus a bitmask of closed
blocks. A block closes when its last pixel arrives, or when an invalid pixel means it can never complete.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tilekin.functions.arrow import coalesce_batches
from tilekin.operators.pixel_rows import BLOCK_SIDE, pixel_intensity

BLOCK_SCHEMA = "tile_id string, block_y int, block_x int, mean_intensity double"

_PATCH_KEY = ["tile_id", "patch_y", "patch_x"]
_BLOCKS_PER_PATCH_SIDE = 8
_PIXELS_PER_BLOCK = BLOCK_SIDE**2
# Each pixel is packed into one integer: block index, offset in the block, and one of `_LEVELS` intensity levels.
_LEVELS = 1024
_INVALID_LEVEL = _LEVELS - 1
_PIXEL_BUFFER_SIZE = 2**18


def aggregate_completed_blocks(pixels_df: DataFrame) -> DataFrame:
    """Emit each block's mean intensity exactly once, when all its pixels have arrived and are valid."""
    patch_side = _BLOCKS_PER_PATCH_SIDE * BLOCK_SIDE
    y = f"pmod(y, {patch_side})"
    x = f"pmod(x, {patch_side})"
    block = f"{y} div {BLOCK_SIDE} * {_BLOCKS_PER_PATCH_SIDE} + {x} div {BLOCK_SIDE}"
    offset = expr(
        f"({block}) * {_PIXELS_PER_BLOCK} + {y} % {BLOCK_SIDE} * {BLOCK_SIDE} + {x} % {BLOCK_SIDE}"
    )
    encoded_df = pixels_df.select(
        "tile_id",
        *(
            floor(col(axis) / patch_side).cast("int").alias(f"patch_{axis}")
            for axis in "yx"
        ),
        (offset * _LEVELS + coalesce(pixel_intensity(), lit(_INVALID_LEVEL)))
        .cast("int")
        .alias("code"),
    )
    patches_df = encoded_df.mapInArrow(
        _group_pixels_by_patch,
        "tile_id string, patch_y int, patch_x int, code_distinct array<int>",
    )
    state_schema = "closed bigint, waiting binary"
    return patches_df.groupBy(_PATCH_KEY).applyInPandasWithState(
        _update_patch_state,
        BLOCK_SCHEMA,
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _group_pixels_by_patch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch into one row per patch to avoid shuffling individual pixels."""
    for batch in coalesce_batches(batches, _PIXEL_BUFFER_SIZE):
        grouped = pa.table(batch).group_by(_PATCH_KEY, use_threads=False)
        yield from grouped.aggregate([("code", "distinct")]).to_batches()


def _update_patch_state(
    patch: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    closed_bitmask, buffered_codes = state.getOption or (0, b"")
    levels = np.full((_BLOCKS_PER_PATCH_SIDE**2, _PIXELS_PER_BLOCK), -1, np.int32)
    levels.put(*np.divmod(np.frombuffer(buffered_codes, "<i4"), _LEVELS))
    for pdf in arrivals:
        levels.put(*np.divmod(np.concatenate(pdf["code_distinct"].to_numpy()), _LEVELS))

    is_closed = np.unpackbits(np.array([closed_bitmask], "<i8").view(np.uint8)).view(
        bool
    ) | (levels == _INVALID_LEVEL).any(axis=1)
    completed_blocks = np.flatnonzero(~is_closed & (levels >= 0).all(axis=1))
    is_closed[completed_blocks] = True
    pending_offsets = np.flatnonzero((levels >= 0) & ~is_closed[:, None])
    pending_codes = (pending_offsets * _LEVELS + levels.take(pending_offsets)).astype(
        "<i4"
    )
    state.update((np.packbits(is_closed).view("<i8").item(), pending_codes.tobytes()))

    if len(completed_blocks):
        tile_id, patch_y, patch_x = patch
        yield pd.DataFrame(
            {
                "tile_id": tile_id,
                "block_y": patch_y * _BLOCKS_PER_PATCH_SIDE
                + completed_blocks // _BLOCKS_PER_PATCH_SIDE,
                "block_x": patch_x * _BLOCKS_PER_PATCH_SIDE
                + completed_blocks % _BLOCKS_PER_PATCH_SIDE,
                "mean_intensity": levels[completed_blocks].sum(axis=1)
                / _PIXELS_PER_BLOCK,
            }
        )
