"""LSH bucket index stored as compressed bitmaps, with a bounded row size regardless of bucket size.

Tiles are numbered in id order, and the numbers are partitioned into fixed-size ranges. Each row stores one
bucket's `members` within one range in at most 4 kB: as an array of two-byte offsets if that is smaller, and
otherwise as a bitmap with one bit per tile in the range (Roaring bitmaps; Chambi, Lemire et al., 2016). A
probe's candidates are the union of its buckets within each range, so tile pairs are never enumerated.

When read in range order, the rows yield the same sorted lists as `lsh.bucket_members` and
`lsh.collect_candidate_sets`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    collect_list,
    sort_array,
    struct,
)

from tilekin.functions import arrow
from tilekin.functions.hashing import BANDS, BUCKETS
from tilekin.operators import lsh
from tilekin.operators.ordering import number_and_count
from tilekin.operators.skew import SliceSizes, compare_blocks, paired_blocks, skew_join
from tilekin.session import materialize
from tilekin.sources.outputs import Draft, Snapshot
from tilekin.sources.shards import sharded, shards_holding

TABLE = "bucket_bitmaps"
# Matches the number of bits in Spark's built-in bitmaps.
RANGE_TILES = 32_768

_BITMAP_BYTES = RANGE_TILES // 8
_ID_LOOKUP_SLICE_SIZES = SliceSizes(left=1024, right=None)
_ID_LOOKUP_BATCH_ROWS = 8


def build_postings(
    tiles: DataFrame,
    output_dir: str,
    bands: int = BANDS,
    buckets: int = BUCKETS,
    range_tiles: int = RANGE_TILES,
) -> Snapshot:
    """Index a materialized table of `tile_id` and `signature`, committing two tables atomically to `output_dir`.

    `bucket_bitmaps` has `band`, `bucket`, `id_range`, `tile_count` and `members`, and `id_ranges` has each
    range's sorted `tile_ids`.
    """
    if not 0 < range_tiles <= RANGE_TILES:
        raise ValueError(f"a range holds 1 to {RANGE_TILES} tiles")
    numbered, tile_count = number_and_count(
        tiles.select("tile_id", "signature"), "tile_id", "number"
    )
    with_offsets = numbered.selectExpr(
        "*",
        f"(number - 1) div {range_tiles} AS id_range",
        f"(number - 1) % {range_tiles} AS place",
    )
    # Tiles are already ordered by number, so the partial aggregate completes most bitmaps before the shuffle.
    entries = lsh.hash_bands(lsh.split_bands(with_offsets, bands), buckets).groupBy(
        "band", "bucket", "id_range"
    )
    bitmaps = _compress_bitmap_column(
        entries.agg(bitmap_construct_agg("place").alias("bitmap"))
    )
    ranges = with_offsets.groupBy("id_range").agg(
        sort_array(collect_list("tile_id")).alias("tile_ids")
    )

    draft = Draft(tiles.sparkSession, output_dir)
    draft.write(
        {TABLE: sharded(bitmaps, "bucket", 2 * bands * tile_count), "id_ranges": ranges}
    )
    return draft.commit(bands=bands, buckets=buckets)


def get_candidate_bitmaps(index: Snapshot, probes: DataFrame) -> DataFrame:
    """Return `tile_count` and `members` of each `probe_id`'s candidates, one row per non-empty `id_range`.

    `probes` must have `tile_id` and `signature` columns, and need not be in the index.
    """
    join_key = struct("band", "bucket").alias("where")
    entries = lsh.build_index_entries(
        probes, index.facts["bands"], index.facts["buckets"]
    )
    probe_keys = materialize(entries.select(col("tile_id").alias("probe_id"), join_key))
    postings = shards_holding(index, TABLE, probe_keys.select("where.bucket")).select(
        join_key, "id_range", "members"
    )
    matched = skew_join(postings, probe_keys, "where").repartition(
        "probe_id", "id_range"
    )
    decompressed = matched.select(
        "probe_id", "id_range", _decompress_bitmaps("members").alias("bitmap")
    )
    unions = decompressed.groupBy("probe_id", "id_range").agg(
        bitmap_or_agg("bitmap").alias("bitmap")
    )
    return _compress_bitmap_column(unions)


def with_tile_ids(index: Snapshot, bitmaps: DataFrame) -> DataFrame:
    """Replace the `members` column of a materialized table with the corresponding sorted `tile_ids`."""

    def lookup_tile_ids(
        batch: pa.RecordBatch, ranges: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, batch.num_rows, _ID_LOOKUP_BATCH_ROWS):
            chunk = batch.slice(start, _ID_LOOKUP_BATCH_ROWS)
            positions = pa.array(
                list(map(_get_set_bit_positions, chunk["members"].to_pylist())),
                pa.list_(pa.int64()),
            )
            ids = pa.ListArray.from_arrays(
                positions.offsets, ranges["tile_ids"].flatten().take(positions.values)
            )
            yield chunk.drop_columns("members").append_column("tile_ids", ids)

    blocks = paired_blocks(
        bitmaps, index.table("id_ranges"), "id_range", _ID_LOOKUP_SLICE_SIZES
    )
    return compare_blocks(
        blocks,
        lookup_tile_ids,
        f"{bitmaps.drop('members').schema.toDDL()}, tile_ids array<string>",
    )


def _compress_bitmap_column(df: DataFrame) -> DataFrame:
    columns = {
        "tile_count": bitmap_count("bitmap"),
        "members": _compress_bitmaps("bitmap"),
    }
    return df.withColumns(columns).drop("bitmap")


def _get_set_bit_positions(members: bytes) -> np.ndarray:
    if len(members) < _BITMAP_BYTES:
        return np.frombuffer(members, "<u2").astype(np.int64)
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(members, np.uint8), bitorder="little").view(bool)
    )


@arrow.arrow_column_udf("binary")
def _compress_bitmaps(bitmaps: pa.Array) -> pa.Array:
    """Encode each bitmap as an array of set-bit positions if that is strictly smaller; otherwise keep it as is."""
    encodings = (
        (bitmap, _get_set_bit_positions(bitmap).astype("<u2").tobytes())
        for bitmap in bitmaps.to_pylist()
    )
    return pa.array([min(pair, key=len) for pair in encodings])


@arrow.arrow_column_udf("binary")
def _decompress_bitmaps(members: pa.Array) -> pa.Array:
    bitmaps = np.zeros((len(members), _BITMAP_BYTES), np.uint8)
    for bitmap, positions in zip(
        bitmaps, map(_get_set_bit_positions, members.to_pylist())
    ):
        np.bitwise_or.at(
            bitmap, positions >> 3, (1 << (positions & 7)).astype(np.uint8)
        )
    return arrow.matrix_to_bytes(bitmaps)
