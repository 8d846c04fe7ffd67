"""Joins and groupings that keep partitions balanced under data skew.

Hot keys are the norm here: flat tiles hash to the same buckets, mosaics are far larger than other
scenes and some probes are queried very often. Skew is never handled by dropping rows. Inputs are read
twice, once for statistics and once for processing, so they should be materialized or cheap to compute.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tilekin.functions.arrow import map_wide_rows, split_batches
from tilekin.session import materialize, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.tilekin.broadcastMaxBytes"
SLICE_LIMIT_SETTING = "spark.tilekin.maxSliceRows"

_BROADCAST_LIMIT = 64 * 2**20
_ROW_OVERHEAD_BYTES = 32
_MAX_SALTS = 1024
_LEAST_SALTED_ROWS = 64

BatchComparator = Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]]
BatchStreamHandler = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


class SliceSizes(NamedTuple):
    """Target rows per key and task for each side of a join. None leaves the right side unsliced."""

    left: int
    right: int | None


_LOOKUP_SLICES = SliceSizes(left=200_000, right=200)
_PROBE_SCAN_SLICES = SliceSizes(left=4096, right=1024)


def get_slice_row_limit(rows: DataFrame, default_limit: int) -> int:
    """Return the maximum rows per key and task: `default_limit`, or the session's limit if lower."""
    return min(
        default_limit,
        int(rows.sparkSession.conf.get(SLICE_LIMIT_SETTING, str(default_limit))),
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return a column that estimates the in-memory size of each row in bytes."""
    field_sizes = (
        _size_expression(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return F.expr(f"{_ROW_OVERHEAD_BYTES}L + {' + '.join(field_sizes)}")


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan `rows` and return whether their estimated size is within the session's broadcast limit."""
    limit = int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_BROADCAST_LIMIT))
    )
    return (rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0) <= limit


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` fit the limit. Intended for joins whose other side has no hot keys."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop unmatched rows early with a broadcast semi join. No-op if `keys` is too large to broadcast."""
    return (
        rows.join(broadcast(keys), keys.columns, "semi")
        if fits_broadcast(keys)
        else rows
    )


def skew_join(
    rows: DataFrame, other: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, broadcasting `other` if it fits and salting hot keys otherwise."""
    if fits_broadcast(other):
        return rows.join(broadcast(other), on, how)
    return sliced_join(rows, other, on, how, _LOOKUP_SLICES)


def sliced_join(
    left: DataFrame, right: DataFrame, on: str, how: str, sizes: SliceSizes
) -> DataFrame:
    """Join with hot keys salted, so a task handles only about `sizes` left and right rows per key."""
    if how not in ("inner", "left"):
        raise ValueError(f"cannot slice a {how} join")
    # A left join needs all right rows of a key to detect unmatched rows, so the right side is not sliced.
    left, right = _salt_join_sides(
        left, right, on, sizes if how == "inner" else sizes._replace(right=None)
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        side.repartitionById(num_partitions, "_task") for side in (left, right)
    )
    return left.join(right, [on, "_cell", "_task"], how).drop("_cell", "_task")


def salted_join(
    rows: DataFrame, few: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join by replicating `few` across all salts. `rows` is never counted, so it may be a stream."""
    num_salts = min(get_shuffle_partitions(few.sparkSession), _MAX_SALTS)
    salted_df = rows.withColumn(
        "_salt", _deterministic_slice_id(rows.columns, lit(num_salts))
    )
    replicated_df = few.withColumn("_salt", _explode_slice_ids(lit(num_salts)))
    return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")


def compute_hot_key_salts(counts: DataFrame, key: str) -> DataFrame | None:
    """Return the number of `salts` for the keys with the highest `count`, or None if no key needs salting.

    The result has at most two keys per partition, so it can always be broadcast, and every other
    key holds less than half a partition's share of the rows.
    """
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    frequent_keys_df = counts.select(key, "count").filter(
        col("count") > _LEAST_SALTED_ROWS
    )
    hot_keys_df = materialize(
        frequent_keys_df.orderBy(desc("count"), key).limit(2 * num_partitions)
    )
    hot_row_count = hot_keys_df.agg(F.sum("count")).first()[0]
    if hot_row_count is None:
        return None
    rows_per_salt = max(_LEAST_SALTED_ROWS, hot_row_count // (4 * num_partitions))
    return hot_keys_df.select(
        key, ceil(col("count") / rows_per_salt).cast("int").alias("salts")
    )


def salted_join_with_counts(rows: DataFrame, counts: DataFrame, on: str) -> DataFrame:
    """Join `rows` to `counts`, salting hot keys.

    `counts` is a materialized table with one row per key and that key's `count` in `rows`.
    Unlike `skew_join`, this reads `rows` only once and suits tables of similar size.
    """
    hot_keys_df = compute_hot_key_salts(counts, on)
    if hot_keys_df is None:
        return rows.join(counts, on)
    left, right = (
        side.join(broadcast(hot_keys_df), on, "left").fillna({"salts": 1})
        for side in (rows, counts)
    )
    left = left.withColumn(
        "_salt", _deterministic_slice_id(rows.columns, col("salts"))
    ).drop("salts")
    right = right.withColumn("_salt", _explode_slice_ids(col("salts"))).drop("salts")
    return left.join(right, [on, "_salt"]).drop("_salt")


def shard_groups(
    rows: DataFrame, by: str, rows_per_shard: int
) -> tuple[DataFrame, int]:
    """Add a `shard` column that splits large groups, and also return the maximum shard count of any group."""
    num_shards = (
        ceil(count("*") / get_slice_row_limit(rows, rows_per_shard))
        .cast("int")
        .alias("_shards")
    )
    large_groups_df = materialize(
        rows.groupBy(by).agg(num_shards).filter("_shards > 1")
    )
    max_shards = large_groups_df.agg(F.max("_shards")).first()[0]
    if max_shards is None:
        return rows.withColumn("shard", lit(0)), 1
    shard_id = _deterministic_slice_id(rows.columns, coalesce("_shards", lit(1)))
    return (
        skew_join(rows, large_groups_df, by, "left")
        .withColumn("shard", shard_id)
        .drop("_shards"),
        max_shards,
    )


def paired_blocks(
    left: DataFrame, right: DataFrame, on: str, sizes: SliceSizes
) -> DataFrame:
    """Cogroup rows into `left` and `right` arrays so that each pair with equal keys appears exactly once.

    Each array holds at most about `sizes` rows, regardless of skew. Use a right size of None only
    if the number of right rows per key is already bounded.
    """
    input_cols = left.columns, right.columns
    left, right = _salt_join_sides(left, right, on, sizes)
    cell_cols = [on, "_cell", "_task"]
    union_df = left.select(
        *cell_cols, struct(*input_cols[0]).alias("left")
    ).unionByName(
        right.select(*cell_cols, struct(*input_cols[1]).alias("right")),
        allowMissingColumns=True,
    )
    return (
        union_df.repartitionById(get_shuffle_partitions(union_df.sparkSession), "_task")
        .groupBy(*cell_cols)
        .agg(collect_list("left").alias("left"), collect_list("right").alias("right"))
        .filter((F.size("left") > 0) & (F.size("right") > 0))
        .select("left", "right")
    )


def compare_blocks(
    blocks: DataFrame, compare: BatchComparator, schema: str
) -> DataFrame:
    """Apply `compare` to each row of `paired_blocks`, emitting its results without expanding every pair."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_pair in zip(batch["left"], batch["right"]):
                yield from compare(
                    *(
                        pa.RecordBatch.from_struct_array(block.values)
                        for block in block_pair
                    )
                )

    return map_wide_rows(blocks, estimate_row_bytes(blocks), process_partition, schema)


def stream_past(
    left: DataFrame,
    right: DataFrame,
    on: str,
    sizes: SliceSizes,
    handler: BatchStreamHandler,
    schema: str,
) -> DataFrame:
    """Call `handler(left_block, right_batches)` so that each pair of rows with equal keys is processed once.

    Only the left block is held in memory. Right slices can therefore be much larger than in
    `paired_blocks`, which reduces replication of the left rows accordingly. Keys must be integers.
    """
    input_cols = left.columns, right.columns
    left, right = _salt_join_sides(
        left.dropna(subset=on), right.dropna(subset=on), on, sizes
    )
    cell_cols = [on, "_cell", "_task"]
    union_df = left.select(
        *cell_cols, lit(0).alias("_side"), struct(*input_cols[0]).alias("left")
    ).unionByName(
        right.select(
            *cell_cols, lit(1).alias("_side"), struct(*input_cols[1]).alias("right")
        ),
        allowMissingColumns=True,
    )
    sort_cols = [on, "_cell", "_side"]

    def split_by_sort_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in split_batches(batches):
            keys = np.column_stack([batch[name] for name in sort_cols])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in itertools.pairwise([0, *boundaries, len(keys)]):
                rows = batch["right" if keys[start, -1] else "left"][start:end]
                yield keys[start].tolist(), pa.RecordBatch.from_struct_array(rows)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_key = None
        for (*cell_key, is_right), group in itertools.groupby(
            split_by_sort_key(batches), lambda item: item[0]
        ):
            group_batches = (rows for _, rows in group)
            if not is_right:
                buffered_key = cell_key
                left_block = pa.concat_batches(list(group_batches))
            elif cell_key == buffered_key:
                yield from handler(left_block, group_batches)
                del left_block

    partitioned_df = union_df.repartitionById(
        get_shuffle_partitions(union_df.sparkSession), "_task"
    )
    return partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
        process_partition, schema
    )


def scan_for_probes(
    tiles: DataFrame, probes: DataFrame, compare: BatchComparator, schema: str
) -> DataFrame:
    """Call `compare(tile_batch, probe_batch)` so that every tile is compared with every probe once.

    If the probes fit in one block, they are shipped in the task closure and the tiles are not shuffled.
    Otherwise both sides are shuffled and compared block by block.
    """
    max_block_rows = get_slice_row_limit(probes, _PROBE_SCAN_SLICES.right)
    probe_block = probes.limit(max_block_rows + 1).toArrow().combine_chunks()
    if probe_block.num_rows > max_block_rows:
        sides = (side.withColumn("_scan", lit(0)) for side in (tiles, probes))
        blocks = paired_blocks(*sides, "_scan", _PROBE_SCAN_SLICES)
        return compare_blocks(blocks, compare, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for probe_batch in probe_block.to_batches():
                if probe_batch.num_rows:
                    yield from compare(batch, probe_batch)

    return map_wide_rows(tiles, estimate_row_bytes(tiles), process_partition, schema)


def _salt_join_sides(
    left: DataFrame, right: DataFrame, on: str, sizes: SliceSizes
) -> tuple[DataFrame, DataFrame]:
    """Split each hot key into a grid of cells, one per pair of left and right slices.

    Each row is replicated to every `_cell` of its slice. Cells are few and expensive, so a key's cells are
    assigned to `_task` round-robin; hashing them would give some tasks several and others none.
    """

    def count_slices(side: str, size: int | None) -> Column:
        num_slices = (
            ceil(count_if(col("_side") == side) / get_slice_row_limit(left, size))
            if size
            else 1
        )
        return greatest(lit(num_slices), lit(1)).cast("int").alias(f"_{side}_slices")

    keys_df = left.select(on, lit("left").alias("_side")).union(
        right.select(on, lit("right"))
    )
    hot_keys_df = materialize(
        keys_df.filter(col(on).isNotNull())
        .groupBy(on)
        .agg(count_slices("left", sizes.left), count_slices("right", sizes.right))
        .filter("_left_slices > 1 OR _right_slices > 1")
    )
    has_hot_keys = not hot_keys_df.isEmpty()
    can_broadcast = has_hot_keys and fits_broadcast(hot_keys_df)

    def assign_cells(rows: DataFrame, side: str, other: str) -> DataFrame:
        if can_broadcast:
            with_counts_df = rows.join(broadcast(hot_keys_df), on, "left")
        else:
            with_counts_df = salted_join(rows, hot_keys_df, on, "left")
        return (
            with_counts_df.fillna(1, ["_left_slices", "_right_slices"])
            .withColumn(
                f"_{side}_slice",
                _deterministic_slice_id(rows.columns, col(f"_{side}_slices")),
            )
            .withColumn(f"_{other}_slice", _explode_slice_ids(col(f"_{other}_slices")))
            .selectExpr(
                *rows.columns,
                "bigint(_left_slice) * _right_slices + _right_slice AS _cell",
            )
        )

    def assign_partitions(rows: DataFrame, side: str, other: str) -> DataFrame:
        cells_df = (
            assign_cells(rows, side, other)
            if has_hot_keys
            else rows.withColumn("_cell", lit(0).cast("bigint"))
        )
        # Null keys never match, so those rows can be spread across all partitions.
        base_hash = when(isnull(on), F.hash(*rows.columns)).otherwise(F.hash(on))
        partition_id = pmod(
            base_hash + col("_cell"), lit(get_shuffle_partitions(rows.sparkSession))
        )
        return cells_df.withColumn("_task", partition_id.cast("int"))

    return assign_partitions(left, "left", "right"), assign_partitions(
        right, "right", "left"
    )


def _size_expression(expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes. Fixed-width values are not read."""
    if isinstance(kind, StringType | BinaryType):
        return f"8L + nvl(octet_length({expr}), 0)"
    if isinstance(kind, StructType):
        field_sizes = (
            _size_expression(f"{expr}.`{field.name}`", field.dataType) for field in kind
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _size_expression(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        element_size = _size_expression("element", kind.elementType)
        if "element" not in element_size:
            return f"16L + nvl(array_size({expr}), 0) * ({element_size})"
        return f"16L + nvl(aggregate({expr}, 0L, (total, element) -> total + {element_size}), 0)"
    return "8L"


def _deterministic_slice_id(columns: Sequence[str], num_slices: Column) -> Column:
    """Derive a slice ID by hashing the row's content, so that task retries produce the same ID."""
    return pmod(xxhash64(*columns), num_slices).cast("int")


def _explode_slice_ids(num_slices: Column) -> Column:
    return explode(sequence(lit(0), num_slices - 1))
