"""Tile similarity graph. Two tiles are connected if their signatures match in at least one LSH band.

Nodes are distinct signatures, so duplicate tiles add no cost. Nodes are connected through their shared
band keys, so a hot key needs one edge per node instead of one per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from tilekin.functions import hashing
from tilekin.functions.hashing import BANDS
from tilekin.functions.vectors import differing
from tilekin.operators.components import connected_components
from tilekin.operators.skew import (
    SliceSizes,
    compare_blocks,
    paired_blocks,
    shard_groups,
    skew_join,
)
from tilekin.session import materialize, materialize_as_table

_BLOCK_NODES = 16_384
_FRONTIER_SLICE_SIZES = SliceSizes(left=128, right=None)
_UNREACHED = np.iinfo(np.int32).max


def find_connected_groups(tiles: DataFrame, bands: int = BANDS) -> DataFrame:
    """Return each tile's `group_id` (the smallest tile id in its connected component) and `group_size`."""
    nodes = _build_component_nodes(tiles, bands)
    groups = nodes.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("tiles").alias("group_size")
    )
    # Most tiles are singletons, so leave them out of the lookup table and fill in defaults after the join.
    lookup = skew_join(nodes, materialize(groups.filter("group_size > 1")), "component")
    lookup = materialize(lookup.select("signature", "group_id", "group_size"))
    return skew_join(tiles, lookup, "signature", "left").selectExpr(
        "tile_id",
        "nvl(group_id, tile_id) AS group_id",
        "nvl(group_size, 1) AS group_size",
    )


def reach(tiles: DataFrame, probes: DataFrame, bands: int = BANDS) -> DataFrame:
    """Return every tile reachable from each probe, with its minimum `hops` and `differing` feature count.

    Components that contain a probe are sharded into blocks of bounded size. Each iteration fully traverses
    every block, then propagates band keys whose hop count improved to the other blocks that contain
    them. The number of iterations depends on block boundary crossings, not on hops.
    """
    nodes = _build_component_nodes(tiles, bands).select(
        "signature", "keys", "component"
    )
    probe_signatures = probes.select(col("tile_id").alias("probe_id"), "signature")
    start_nodes = materialize(skew_join(nodes, probe_signatures, "signature"))
    reachable_nodes = materialize(
        skew_join(nodes, start_nodes.select("component").distinct(), "component")
    )
    sharded, _ = shard_groups(reachable_nodes, "component", _BLOCK_NODES)
    blocks = sharded.selectExpr("keys", "(component, shard) AS block")
    block_keys = materialize(
        blocks.select("block", explode("keys").alias("key")).distinct()
    )
    boundary_keys = block_keys.groupBy("key").count().filter("count > 1").select("key")

    # A band key's `hops` is the hop count of the nodes reached through it.
    min_hops = frontier = start_nodes.select(
        "probe_id", explode("keys").alias("key"), lit(1).alias("hops")
    )
    while not frontier.isEmpty():
        block_pairs = paired_blocks(
            materialize(skew_join(block_keys, frontier, "key")),
            blocks,
            "block",
            _FRONTIER_SLICE_SIZES,
        )
        propagated = compare_blocks(
            block_pairs, _propagate_hops, "probe_id string, key string, hops int"
        )
        combined = propagated.unionByName(
            min_hops.withColumn("before", col("hops")), allowMissingColumns=True
        )
        min_exprs = (F.min(name).alias(name) for name in ("hops", "before"))
        min_hops = materialize_as_table(
            combined.groupBy("probe_id", "key").agg(*min_exprs)
        )
        frontier = materialize_as_table(
            min_hops.filter("NOT hops <=> before")
            .drop("before")
            .join(boundary_keys, "key", "semi")
        )

    node_keys = reachable_nodes.select("signature", explode("keys").alias("key"))
    node_hops = (
        skew_join(node_keys, min_hops, "key")
        .groupBy("probe_id", "signature")
        .agg(F.min("hops").alias("hops"))
    )
    reachable_tiles = skew_join(tiles, materialize(node_hops), "signature")
    probe_vectors = probes.select(
        col("tile_id").alias("probe_id"), col("vector").alias("origin")
    )
    return skew_join(reachable_tiles, probe_vectors, "probe_id").select(
        "probe_id",
        "tile_id",
        expr("if(tile_id = probe_id, 0, greatest(hops, 1))").alias("hops"),
        differing("vector", "origin").alias("differing"),
    )


def _build_component_nodes(tiles: DataFrame, bands: int) -> DataFrame:
    """Return one row per `signature` with `node` (its smallest tile id), `tiles`, band `keys` and `component`."""
    signatures = tiles.groupBy("signature").agg(
        F.min("tile_id").alias("node"), count("*").alias("tiles")
    )
    keys = hashing.band_keys("signature", bands, buckets=None)
    nodes = materialize(signatures)
    node_keys = nodes.select("node", explode(keys).alias("key"))
    hubs = node_keys.groupBy("key").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    edges = skew_join(
        node_keys, materialize(hubs.filter("nodes > 1").drop("nodes")), "key"
    )
    labels = connected_components(
        edges.filter("node != hub").selectExpr("hub AS a", "node AS b")
    )
    component = coalesce("component", "node")
    labeled = materialize(
        nodes.join(labels, "node", "left").withColumn("component", component)
    )
    return labeled.withColumn("keys", keys)


def _propagate_hops(
    offers: pa.RecordBatch, nodes: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Compute the minimum hops from each probe to each band key in a block, vectorized across probes."""
    probes = offers["probe_id"].dictionary_encode()
    keys = nodes["keys"].flatten().dictionary_encode()
    node_keys = keys.indices.to_numpy().reshape(nodes.num_rows, -1)
    nodes_by_key = np.argsort(node_keys, axis=None) // node_keys.shape[1]
    key_counts = np.bincount(node_keys.ravel())
    key_offsets = np.cumsum(key_counts) - key_counts

    num_keys = len(keys.dictionary)
    min_hops = np.full(len(probes.dictionary) * num_keys, _UNREACHED, np.int32)
    indices = (
        probes.indices.to_numpy() * num_keys
        + pc.index_in(offers["key"], keys.dictionary).to_numpy()
    )
    hops = offers["hops"].to_numpy()
    while len(frontier := np.unique(indices[hops < min_hops[indices]])):
        np.minimum.at(min_hops, indices, hops)
        key_ids = frontier % num_keys
        counts = key_counts[key_ids]
        neighbors = nodes_by_key[
            np.arange(counts.sum())
            + np.repeat(key_offsets[key_ids] - counts.cumsum() + counts, counts)
        ]
        indices = (
            np.repeat(frontier - key_ids, counts)[:, None] + node_keys[neighbors]
        ).ravel()
        hops = np.repeat(min_hops[frontier] + 1, counts * node_keys.shape[1])

    reached = np.flatnonzero(min_hops < _UNREACHED)
    id_columns = probes.dictionary.take(reached // num_keys), keys.dictionary.take(
        reached % num_keys
    )
    yield pa.record_batch(
        [*id_columns, min_hops[reached]], names=["probe_id", "key", "hops"]
    )
