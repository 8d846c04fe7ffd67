"""Sharded storage for packed tiles that supports lookups by ID without a full scan."""

from pyspark.sql import DataFrame

from tilekin.operators.tiles import filter_tiles
from tilekin.sources.outputs import Draft, Snapshot
from tilekin.sources.shards import sharded, shards_holding

_TABLE = "tiles"


def store_tiles(tiles: DataFrame, output_dir: str) -> Snapshot:
    """Write valid tiles sharded by `tile_id`. Pixels are shuffled once here, so later lookups need not."""
    total_bytes = tiles.selectExpr(
        "nvl(sum(bigint(height) * width * channels), 0)"
    ).first()[0]
    draft = Draft(tiles.sparkSession, output_dir)
    draft.write({_TABLE: sharded(tiles, "tile_id", total_bytes)})
    return draft.commit()


def fetch_tiles(snapshot: Snapshot, ids: DataFrame) -> DataFrame:
    """Return each stored tile whose `tile_id` is in `ids` once, reading at most one shard per ID."""
    return filter_tiles(shards_holding(snapshot, _TABLE, ids), ids)
