"""Storage tables and search helpers shared by all persisted indexes of packed vectors.

Vectors are deduplicated by their hash, stored in the `kind` column. Indexing and search operate on distinct
vectors, so uniform tiles and other duplicates cost the same as one tile until results are expanded to tile IDs.

An index consists of one or more commits. Each update commits only its changes, as a delta segment with the
same tables, and records the segments it depends on. Lookups read shards from every segment, so the deltas
are compacted into one when too many accumulate. The large base segment is not rewritten.
"""

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, md5, struct, unhex

from tilekin.operators.catalog import (
    CHANGE_ORDER,
    with_null_change_columns,
    get_latest_changes,
)
from tilekin.operators.skew import broadcast_if_small, skew_join
from tilekin.operators.tiles import filter_tiles
from tilekin.operators.versions import get_latest_rows
from tilekin.session import materialize
from tilekin.sources import filesystem
from tilekin.sources.outputs import Draft, Snapshot, read_commit
from tilekin.sources.shards import get_shard_key, sharded, shards_holding

KIND_BYTES = 16

_MAX_SEGMENTS = 8


class Questions(NamedTuple):
    """Search queries: `probes` maps `probe_id` to `probe_kind`, and `kinds` maps that hash to its `probe_vector`."""

    probes: DataFrame
    kinds: DataFrame

    @staticmethod
    def of(probes: DataFrame) -> "Questions":
        """Build search queries from a materialized table of `tile_id` and `vector`."""
        queries = probes.select(
            col("tile_id").alias("probe_id"),
            _vector_hash("probe_kind"),
            col("vector").alias("probe_vector"),
        )
        return Questions(
            queries.drop("probe_vector"),
            materialize(queries.drop("probe_id").distinct()),
        )


def write_vectors(draft: Draft, tiles: DataFrame) -> DataFrame:
    """Write the tile-to-hash and hash-to-tile lookup tables, and return each distinct `kind` and `vector`.

    `tiles` may be the output of `contents`, in which case its change-ordering columns are preserved.
    """
    versioned = (
        tiles
        if set(CHANGE_ORDER) <= set(tiles.columns)
        else with_null_change_columns(tiles)
    )
    inserts = versioned.withColumns(
        {"kind": _vector_hash("kind"), "old_kind": lit(None).cast("binary")}
    )
    return _write_segment(
        draft, inserts, inserts.select("kind", "vector").dropna().distinct()
    )


def contents(index: Snapshot) -> DataFrame:
    """Return every `tile_id` in the index with its latest change and its `vector` (null if deleted)."""
    parts = segments(index)
    tiles = materialize(
        get_latest_rows(
            _union_segments(parts, "kinds_by_tile"), ["tile_id"], CHANGE_ORDER
        )
    )
    return materialize(
        skew_join(tiles, _union_segments(parts, "vectors"), "kind", "left").drop("kind")
    )


def get_unapplied_changes(index: Snapshot, changes: DataFrame) -> DataFrame:
    """Return each tile's latest change, with `kind` and `old_kind`, unless the index has it or a newer one."""
    incoming = materialize(
        get_latest_changes(changes).withColumn("kind", _vector_hash("kind"))
    )
    order = struct(*CHANGE_ORDER)
    stored = _lookup_hash_records(index, incoming).select(
        "tile_id", col("kind").alias("old_kind"), order.alias("seen")
    )
    joined = incoming.join(broadcast_if_small(stored), "tile_id", "left")
    return materialize(joined.filter(isnull("seen") | (order > col("seen"))))


def write_changes(draft: Draft, index: Snapshot, changes: DataFrame) -> DataFrame:
    """Write the output of `get_unapplied_changes` as a segment, and return each new `kind` and `vector`."""
    incoming_vectors = changes.select("kind", "vector").dropna().distinct()
    existing_hashes = materialize(
        _lookup_by_vector_hash(index, "vectors", changes).select("kind")
    )
    return _write_segment(
        draft,
        changes,
        incoming_vectors.join(broadcast_if_small(existing_hashes), "kind", "anti"),
    )


def turnover(draft: Draft, index: Snapshot) -> DataFrame:
    """Return each `kind` and `vector` that gains its first tile (`move` 1) or loses its last (-1) in the draft."""
    deltas = draft.table("tiles_by_kind")
    prior_deltas = _lookup_by_vector_hash(index, "tiles_by_kind", deltas).selectExpr(
        "kind", "move", "move AS earlier"
    )
    grouped = prior_deltas.union(deltas.selectExpr("kind", "move", "0")).groupBy("kind")
    net_changes = grouped.agg(expr("int(sign(sum(move)) - sign(sum(earlier))) AS move"))
    changed_hashes = materialize(net_changes.filter("move != 0"))
    vectors = holding(index, "vectors", changed_hashes).unionByName(
        draft.table("vectors")
    )
    return materialize(vectors.join(broadcast_if_small(changed_hashes), "kind"))


def commit_segment(draft: Draft, index: Snapshot, **facts) -> Snapshot:
    """Commit a draft as the newest segment of the index, merging `facts` into the commit metadata."""
    prior_versions = [*index.facts.get("builds_on", []), index.version]
    updated = draft.commit(**index.facts | facts | {"builds_on": prior_versions})
    return (
        compact_segments(updated) if len(prior_versions) >= _MAX_SEGMENTS else updated
    )


def compact_segments(index: Snapshot) -> Snapshot:
    """Merge all delta segments into one. The cost depends only on their size, not on the base segment's."""
    base, *deltas = segments(index)
    if len(deltas) < 2:
        return index

    def compact_table(table_name: str) -> DataFrame:
        key = get_shard_key(index, table_name)
        df = _union_segments(deltas, table_name)
        if key is None:
            # An unsharded table describes the whole index, so its latest version is complete.
            return index.table(table_name)
        if "move" in df.columns:
            net_changes = df.groupBy(df.drop("move").columns).agg(
                F.sum("move").cast("int").alias("move")
            )
            df = net_changes.filter("move != 0")
        elif key == "tile_id":
            df = get_latest_rows(df, [key], CHANGE_ORDER)
        return sharded(
            df,
            key,
            sum(
                filesystem.get_total_bytes(index.spark, d.folder(table_name))
                for d in deltas
            ),
        )

    draft = index.successor()
    draft.write({table_name: compact_table(table_name) for table_name in index.schemas})
    return draft.commit(**index.facts | {"builds_on": [base.version]})


def segments(index: Snapshot) -> list[Snapshot]:
    """Return the commits that make up the index, oldest first."""
    prior_segments = [
        read_commit(index.spark, index.output, version)
        for version in index.facts.get("builds_on", [])
    ]
    return [*prior_segments, index]


def read_all_segments(index: Snapshot, table_name: str) -> DataFrame:
    """Read a table from all segments, without shard pruning."""
    return _union_segments(segments(index), table_name)


def holding(index: Snapshot, table_name: str, keys: DataFrame) -> DataFrame:
    """Read a table from all segments, using `shards_holding` to prune to the shards that may contain `keys`."""
    return functools.reduce(
        DataFrame.unionByName,
        (shards_holding(s, table_name, keys) for s in segments(index)),
    )


def lookup_tile_vectors(index: Snapshot, ids: DataFrame) -> DataFrame:
    """Return one row of `tile_id` and `vector` for each indexed tile in `ids`."""
    return materialize(
        with_vectors(index, lookup_tile_vector_hashes(index, ids)).select(
            "tile_id", "vector"
        )
    )


def lookup_tile_vector_hashes(index: Snapshot, ids: DataFrame) -> DataFrame:
    """Return one row of `tile_id` and `kind` for each indexed tile in `ids`."""
    return _lookup_hash_records(index, ids).select("tile_id", "kind").dropna()


def with_vectors(index: Snapshot, df: DataFrame) -> DataFrame:
    """Add the `vector` column to a materialized table by joining on `kind`."""
    return skew_join(holding(index, "vectors", df), df, "kind")


def with_both_vectors(
    index: Snapshot, pairs: DataFrame, queries: Questions
) -> DataFrame:
    """Deduplicate pairs of `probe_kind` and indexed `kind`, and add their `probe_vector` and `vector`."""
    distinct_pairs = materialize(pairs.select("probe_kind", "kind").distinct())
    return skew_join(with_vectors(index, distinct_pairs), queries.kinds, "probe_kind")


def tiles_of(index: Snapshot, kinds: DataFrame) -> DataFrame:
    """Return `tile_id` and `kind` for all tiles whose vector hash is in the materialized table `kinds`."""
    deltas = _lookup_by_vector_hash(index, "tiles_by_kind", kinds)
    if "builds_on" in index.facts:
        deltas = deltas.groupBy("tile_id", "kind").agg(F.sum("move").alias("move"))
    return deltas.filter("move > 0").select("tile_id", "kind")


def _write_segment(
    draft: Draft, changes: DataFrame, new_vectors: DataFrame
) -> DataFrame:
    """Write a segment. Deleted tiles keep a tombstone (null `kind`) so that an older change cannot restore them."""
    mapping_bytes, vector_bytes = changes.selectExpr(
        *(
            f"nvl(sum(octet_length({column}) + {KIND_BYTES}), 0)"
            for column in ("tile_id", "vector")
        )
    ).first()
    deltas = changes.selectExpr(
        "tile_id", "stack(2, kind, 1, old_kind, -1) AS (kind, move)"
    ).dropna()
    tables = {
        "kinds_by_tile": sharded(
            changes.select("tile_id", "kind", *CHANGE_ORDER), "tile_id", mapping_bytes
        ),
        "tiles_by_kind": sharded(deltas, "kind", mapping_bytes),
        "vectors": sharded(new_vectors, "kind", vector_bytes),
    }
    return draft.write(tables)["vectors"]


def _union_segments(parts: list[Snapshot], table_name: str) -> DataFrame:
    return functools.reduce(
        DataFrame.unionByName, (segment.table(table_name) for segment in parts)
    )


def _lookup_hash_records(index: Snapshot, ids: DataFrame) -> DataFrame:
    records = filter_tiles(holding(index, "kinds_by_tile", ids), ids)
    return materialize(
        get_latest_rows(records, ["tile_id"], CHANGE_ORDER)
        if "builds_on" in index.facts
        else records
    )


def _lookup_by_vector_hash(
    index: Snapshot, table_name: str, kinds: DataFrame
) -> DataFrame:
    lookup_keys = broadcast_if_small(kinds.select("kind").distinct())
    return holding(index, table_name, kinds).join(lookup_keys, "kind", "semi")


def _vector_hash(alias: str) -> Column:
    return unhex(md5("vector")).alias(alias)
