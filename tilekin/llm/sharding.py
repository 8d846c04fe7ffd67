"""Balance shards by bytes, tokens and rows simultaneously using vector bin packing.

Identical texts form a group, whose load is a (bytes, tokens, rows) vector. Among the shards with enough
byte capacity, each group is assigned to the one whose remaining capacity has the highest dot product with
its load (Panigrahy, Talwar, Uyeda and Wieder, 2011).

For parallelism, groups are hash-partitioned into lanes of bounded size, and each lane fills its own share of
every shard's remaining capacity. Groups are placed in passes from heavy to light. Each pass starts from the
actual loads after the previous ones, so light groups correct any imbalance caused by heavy ones.

Byte balance takes priority over keeping groups together. A group too large for any shard is split into
individual documents, as are the groups of any shard that is still overfull after placement.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tilekin.llm.corpus import text_or_empty
from tilekin.operators.ordering import rank_within_group
from tilekin.operators.skew import skew_join, get_slice_row_limit
from tilekin.session import materialize_as_table

LOAD_DIMENSIONS = ("size", "tokens", "rows")
ROW_OVERHEAD_BYTES = 8

_LANE_GROUPS_PER_SHARD = 128
_SORTED_GROUPS_PER_SHARD = 8
_OVERFILL_FACTOR = 1.01


def balance_shards(
    docs: DataFrame, num_shards: int, token_count: Column, **extra_columns: Column
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `tokens`, `shard`, consecutive `slot` and `extra_columns`.

    A row's size is the UTF-8 length of its text plus 8 bytes. Identical texts share a shard and have
    adjacent slots, unless they alone would overfill it by more than 1%, or their shard would be overfull by
    more than 1% plus its largest document. Individual texts are never split, regardless of length.

    Null text is treated as empty and a null token count as 0. Rows with a null or duplicate id are each
    assigned, and tie-breaking is independent of input partitioning. Other columns are ignored, and empty
    input gives empty output. No text is shuffled.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = materialize_as_table(
        docs.select(
            "doc_id",
            (octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
                "size"
            ),
            coalesce(token_count.cast("bigint"), lit(0)).alias("tokens"),
            unhex(sha2(text_or_empty(), 256)).alias("group"),
            *(column.alias(name) for name, column in extra_columns.items()),
        )
    )
    totals = np.array([total or 1 for total in _aggregate_loads(rows).first()], float)
    max_shard_bytes = _OVERFILL_FACTOR * totals[0] / num_shards
    groups = materialize_as_table(_aggregate_loads(rows, "group"))
    groups_to_split = groups.filter((col("size") > max_shard_bytes) & (col("rows") > 1))
    placed = None
    while (must_split := not groups_to_split.isEmpty()) or placed is None:
        if must_split:
            rows = materialize_as_table(_split_into_singletons(rows, groups_to_split))
            groups = materialize_as_table(_aggregate_loads(rows, "group"))
        placed = _place(groups, num_shards, totals)
        groups_to_split = _find_overfull_shard_groups(placed, max_shard_bytes)

    assigned = skew_join(rows, placed.select("group", "shard"), "group")
    ranked = rank_within_group(assigned, "shard", ["group", "doc_id"], "slot")
    return ranked.select(
        "doc_id",
        "size",
        "tokens",
        "shard",
        (col("slot") - 1).alias("slot"),
        *extra_columns,
    )


def pack_greedily(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row of `loads` to a bin, in order, given each bin's `capacity`. The first dimension must fit."""
    capacity = capacity.copy()
    bins = np.empty(len(loads), np.int32)
    for index, load in enumerate(loads):
        fits = capacity[:, 0] >= min(load[0], capacity[:, 0].max())
        bins[index] = np.where(fits, capacity @ load, -np.inf).argmax()
        capacity[bins[index]] -= load
    return bins


def _aggregate_loads(rows: DataFrame, *group_columns: str) -> DataFrame:
    return rows.groupBy(*group_columns).agg(
        F.sum("size").alias("size"),
        F.sum("tokens").alias("tokens"),
        F.count("*").alias("rows"),
    )


def _split_into_singletons(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Split the given groups into single-row groups."""
    flagged = skew_join(
        rows, groups.select("group", lit(True).alias("dissolved")), "group", "left"
    )
    numbered = rank_within_group(
        flagged.filter("dissolved"), "group", ["doc_id"], "copy"
    )
    singletons = numbered.withColumn(
        "group", concat("group", col("copy").cast("string").cast("binary"))
    )
    return (
        flagged.filter("dissolved IS NULL")
        .select(rows.columns)
        .union(singletons.select(rows.columns))
    )


def _find_overfull_shard_groups(placed: DataFrame, max_shard_bytes: float) -> DataFrame:
    """Return multi-row groups in shards that exceed `max_shard_bytes` even without their largest document."""
    is_overfull = F.sum("size") - F.max(col("size") / col("rows")) > max_shard_bytes
    overfull_shards = [
        shard
        for shard, exceeds in placed.groupBy("shard").agg(is_overfull).collect()
        if exceeds
    ]
    return placed.filter(col("shard").isin(overfull_shards) & (col("rows") > 1))


def _place(groups: DataFrame, num_shards: int, totals: np.ndarray) -> DataFrame:
    """Assign each group a `shard`, in passes from the heaviest groups to the lightest."""
    weight = greatest(
        *(col(name) / total for name, total in zip(LOAD_DIMENSIONS, totals.tolist()))
    )
    groups = groups.withColumn("weight", weight)
    # The first pass has at most 8 groups per shard and dimension, so it runs in a single lane.
    is_huge = col("weight") > 1 / (8 * num_shards)
    is_heavy = col("weight") * groups.count() > 4
    pass_column = when(is_huge, 0).when(is_heavy, 1).otherwise(2)
    placed = groups.limit(0).select("*", lit(0).alias("shard"))
    for pass_index, count in sorted(groups.groupBy(pass_column).count().collect()):
        capacity = np.full((num_shards, len(LOAD_DIMENSIONS)), 1 / num_shards)
        for shard, *load in placed.groupBy("shard").sum(*LOAD_DIMENSIONS).collect():
            capacity[shard] -= load / totals
        num_lanes = (
            math.ceil(
                count
                / (num_shards * get_slice_row_limit(groups, _LANE_GROUPS_PER_SHARD))
            )
            if pass_index
            else 1
        )
        packed = _assign_shards(
            groups.filter(pass_column == pass_index),
            capacity,
            totals,
            num_lanes,
            light=pass_index == 2,
        )
        placed = placed.union(materialize_as_table(packed))
    return placed


def _assign_shards(
    groups: DataFrame,
    capacity: np.ndarray,
    totals: np.ndarray,
    num_lanes: int,
    light: bool,
) -> DataFrame:
    """Assign each group a `shard`. Each lane fills the shards in proportion to their remaining `capacity`.

    Heavy groups are packed largest first. `light` groups are packed in hash order, so that a shard short of
    rows can receive small groups while it still has byte capacity; only the last few are sorted by weight.
    """
    shares = np.maximum(capacity, 1e-12)
    shares /= shares.sum(axis=0)

    def pack_lane(key: tuple, lane: pa.Table) -> pa.Table:
        lane = lane.drop_columns("lane").sort_by("group")
        tail_start = (
            max(len(lane) - _SORTED_GROUPS_PER_SHARD * len(shares), len(lane) // 2)
            if light
            else 0
        )
        sorted_tail = lane[tail_start:].sort_by(
            [("weight", "descending"), ("size", "descending")]
        )
        lane = pa.concat_tables([lane[:tail_start], sorted_tail])
        loads = (
            np.column_stack([lane[name].to_numpy() for name in LOAD_DIMENSIONS])
            / totals
        )
        # Ties go to the first shard, so each lane uses a different permutation of the shards.
        shard_order = (
            np.random.default_rng(key[0].as_py())
            .permutation(len(shares))
            .astype(np.int32)
        )
        shard_ids = shard_order[
            pack_greedily(loads, shares[shard_order] * loads.sum(axis=0))
        ]
        return lane.append_column("shard", pa.array(shard_ids))

    partitioned = groups.withColumn("lane", pmod(xxhash64("group"), lit(num_lanes)))
    return partitioned.groupBy("lane").applyInArrow(
        pack_lane, f"{groups.schema.toDDL()}, shard int"
    )
