"""Cluster a whole catalogue into connected components of tiles that differ in a few percent of their features.

Candidates are the distinct vectors that share a `tolerant_index` key. Keys are heavily skewed, and one can
hold a third of the catalogue, so candidate pairs are never enumerated:

1. **Hubs.** Each member of a key is compared with a single pivot, the key's hub. This takes linear time and
   already merges each dense cluster of near-duplicates into one component.
2. **Pruning.** The distance satisfies the triangle inequality, so a member that is much closer to the hub than
   any member of another component cannot match any of them. Keys with one component left are resolved.
3. **Block comparison.** Members of the remaining keys are compared block by block, skipping pairs within the
   same large component. Each block emits at most one edge per component.

The resulting groups are identical to those from comparing every candidate pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    md5,
    struct,
    unhex,
)

from tilekin.functions.vectors import as_bit_planes, count_differing, differing
from tilekin.operators.components import connected_components
from tilekin.operators.ordering import number_presorted_rows, rank_within_group
from tilekin.operators.skew import (
    SliceSizes,
    broadcast_if_small,
    compare_blocks,
    paired_blocks,
    skew_join,
    get_slice_row_limit,
)
from tilekin.operators.tolerant_index import RECALL, TOLERANCE, SignSampling, sign_keys
from tilekin.session import materialize, materialize_as_table

_BLOCKS = SliceSizes(left=2048, right=2048)
# A component with more members than this under one key counts as large and is not compared with itself.
_CROWD_ROWS = 1024


def find_tolerant_groups(
    tiles: DataFrame, tolerance: int = TOLERANCE, recall: float = RECALL
) -> DataFrame:
    """Return each tile's `group_id`, the minimum id in its connected component, and its `group_size`.

    `tiles` must be a materialized table of unique `tile_id`s and packed `vector`s. Two tiles share an edge if
    at most `tolerance` of their features differ. Every edge is verified exactly, identical vectors are always
    connected, and any other edge is found with probability at least `recall`. The result does not depend on
    how the input is partitioned.
    """
    distinct_vectors = tiles.groupBy("vector").agg(
        F.min("tile_id").alias("least"), count("*").alias("tiles")
    )
    nodes, _ = number_presorted_rows(distinct_vectors, "node")
    vectors = nodes.select("node", "vector")

    members = _measure_from_hubs(vectors, SignSampling.reaching(tolerance, recall))
    hub_edges = members.filter(col("gap").between(1, tolerance)).selectExpr(
        "hub AS a", "node AS b"
    )
    labels = connected_components(hub_edges.distinct())
    unresolved = _find_unresolved_members(
        _with_component_labels(members, labels), tolerance
    )
    if not unresolved.isEmpty():
        cross_edges = _find_cross_component_edges(unresolved, vectors, tolerance)
        labels = connected_components(
            labels.selectExpr("component AS a", "node AS b").union(cross_edges)
        )
    return _assign_group_ids(tiles, nodes, labels)


def _measure_from_hubs(vectors: DataFrame, sampling: SignSampling) -> DataFrame:
    """Return one row per shared `key` and `node`, with the key's `hub` and the distance to it as `gap`."""
    keys = explode(sign_keys("vector", sampling.draw_positions())).alias("key")
    entries = materialize_as_table(vectors.select("node", keys))
    hubs = entries.groupBy("key").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    members = materialize(
        skew_join(entries, materialize(hubs.filter("nodes > 1").drop("nodes")), "key")
    )

    # Near-duplicates share most of their keys, so deduplicate the pairs to compute each distance once.
    hub_pairs = materialize(
        members.filter("node != hub").select("hub", "node").distinct()
    )
    with_hubs = skew_join(vectors.toDF("hub", "hub_vector"), hub_pairs, "hub")
    distances = with_hubs.join(vectors, "node").select(
        "hub", "node", differing("hub_vector", "vector").alias("gap")
    )
    return materialize_as_table(
        members.join(distances, ["hub", "node"], "left").fillna({"gap": 0})
    )


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(labels), "node", "left")
    return materialize_as_table(
        joined.withColumn("component", coalesce("component", "node"))
    )


def _find_unresolved_members(members: DataFrame, tolerance: int) -> DataFrame:
    """Return `key`, `component` and `node` for members that could still match another component of their key."""
    # Vectors are distinct, so only the hub's component has a minimum distance of 0.
    other_components = (
        members.groupBy("key", "component")
        .agg(F.min("gap").alias("gap"))
        .filter("gap > 0")
    )
    nearest = materialize(
        other_components.groupBy("key").agg(F.min("gap").alias("nearest_other"))
    )
    may_match = col("gap") + tolerance >= col("nearest_other")
    candidates = materialize(
        skew_join(members, nearest, "key")
        .filter(may_match)
        .select("key", "component", "node")
    )
    mixed_keys = (
        candidates.groupBy("key")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return materialize_as_table(
        skew_join(candidates, materialize(mixed_keys.select("key")), "key")
    )


def _find_cross_component_edges(
    members: DataFrame, vectors: DataFrame, tolerance: int
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all components that have members within `tolerance` under some key.

    The large components of each key are ranked from 1, and all other members get rank 0. In round t (the
    `turn` column), members of rank t are compared with those of higher rank. In round 0 they are also
    compared with each other.
    """

    def find_edges(
        left: pa.RecordBatch, right: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        components = pa.concat_arrays(
            [left["component"], right["component"]]
        ).dictionary_encode()
        left_ids, right_ids = np.split(components.indices.to_numpy(), [left.num_rows])
        planes = as_bit_planes(left["vector"])
        roots = np.arange(len(components.dictionary))
        for right_id, vector in zip(right_ids, as_bit_planes(right["vector"])):
            unmerged = np.flatnonzero(roots[left_ids] != roots[right_id])
            matched_roots = roots[
                left_ids[
                    unmerged[count_differing(planes[unmerged], vector) <= tolerance]
                ]
            ]
            if len(matched_roots):
                roots[np.isin(roots, matched_roots)] = roots[right_id]
        edges = pa.record_batch(
            {"a": components.dictionary.take(roots), "b": components.dictionary}
        )
        yield edges.filter(roots != np.arange(len(roots)))

    join_key = struct("key", "component").alias("part")
    sizes = members.groupBy("key", "component").count()
    large_components = rank_within_group(
        sizes.filter(col("count") > get_slice_row_limit(members, _CROWD_ROWS)),
        "key",
        ["component"],
    )
    ranks = materialize(large_components.select(join_key, "rank"))
    ranked = skew_join(members.select(join_key, "node"), ranks, "part", "left")
    ranked = materialize(ranked.selectExpr("part.*", "node", "nvl(rank, 0) AS turn"))
    left_df = materialize(vectors.join(broadcast_if_small(ranked), "node"))
    right_df = left_df.withColumn(
        "turn", expr("explode(sequence(0L, greatest(turn - 1, 0)))")
    )
    sides = (
        side.selectExpr("(key, turn) AS meeting", "component", "vector")
        for side in (left_df, right_df)
    )
    return compare_blocks(
        paired_blocks(*sides, "meeting", _BLOCKS), find_edges, "a bigint, b bigint"
    )


def _assign_group_ids(
    tiles: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    vector_hash = unhex(md5("vector")).alias("kind")
    labelled = _with_component_labels(
        nodes.select("node", "least", "tiles", vector_hash), labels
    )
    aggregates = F.min("least").alias("group_id"), F.sum("tiles").alias("group_size")
    # Most tiles are singletons, so leave them out of the lookup table and fill in defaults after the join.
    groups = materialize(
        labelled.groupBy("component").agg(*aggregates).filter("group_size > 1")
    )
    group_lookup = materialize(
        skew_join(labelled, groups, "component").select(
            "kind", "group_id", "group_size"
        )
    )
    return skew_join(
        tiles.select("tile_id", vector_hash), group_lookup, "kind", "left"
    ).selectExpr(
        "tile_id",
        "nvl(group_id, tile_id) AS group_id",
        "nvl(group_size, 1) AS group_size",
    )
