"""Find tiles that cover the same area, identified by signatures that are equal in at least one band.

Vectors that share a band are compared blockwise within tasks, and only the results are emitted as
rows. Operators take stored `tiles` with a `signature` and, if they count differences, a `vector`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    posexplode,
    sha2,
    sort_array,
    struct,
    when,
)

from tilekin.functions import blocks, hashing
from tilekin.functions.hashing import BANDS
from tilekin.operators import skew
from tilekin.operators.ordering import top_n_per_group
from tilekin.session import materialize

_BLOCK_SIZES = skew.SliceSizes(left=1024, right=1024)


def find_duplicate_groups(tiles: DataFrame) -> DataFrame:
    """Return one row per `digest` shared by multiple tiles, with its tile and scene counts."""
    per_scene = tiles.groupBy("digest", "is_flat", "scene_id").agg(
        count("*").alias("tiles"), F.min("tile_id").alias("tile_id")
    )
    groups = per_scene.groupBy("digest").agg(
        F.sum("tiles").alias("tile_count"),
        count("*").alias("scene_count"),
        F.min("tile_id").alias("first_tile_id"),
        bool_and("is_flat").alias("is_flat"),
    )
    return groups.filter("tile_count > 1")


def find_matching_pairs(tiles: DataFrame, bands: int = BANDS) -> DataFrame:
    """Return `tile_a`, `tile_b`, `equal_bands` and `differing` for each pair of tiles that share a band.

    The work is evenly distributed, but n copies of a tile still produce n(n-1)/2 rows. For data with
    many duplicates, `graph.find_connected_groups` reports the matches in one row per tile.
    """
    block_pairs = _self_join_blocks(
        tiles.select("tile_id", "signature", "vector"), bands
    )
    return skew.compare_blocks(
        block_pairs, partial(blocks.pairs, bands=bands), blocks.PAIR_FIELDS
    )


def find_best_matches(
    tiles: DataFrame, catalog: DataFrame, bands: int = BANDS
) -> DataFrame:
    """Return each tile's `match_count` in `catalog`, its closest match `best_id` and their `differing` count.

    `catalog` is read once and may contain duplicate rows.
    """
    candidates = _group_by_vector(_prefilter_by_shared_band(catalog, tiles, bands))
    matches = _aggregate_matches(
        _join_blocks(_group_by_vector(tiles), candidates, bands),
        candidates,
        copies=candidates,
        bands=bands,
    )
    return skew.skew_join(
        tiles.select("tile_id", _vector_key()), matches, "kind", "left"
    ).selectExpr(
        "tile_id",
        "nvl(matches, 0) AS match_count",
        "get(closest, 0).best_id AS best_id",
        "get(closest, 0).differing AS differing",
    )


def find_best_matches_excluding_self(
    tiles: DataFrame, probes: DataFrame, bands: int = BANDS
) -> DataFrame:
    """Like `find_best_matches`, but for `probes` that are a subset of `tiles`, excluding self-matches."""
    prefiltered = materialize(_prefilter_by_shared_band(tiles, probes, bands))
    candidates = _group_by_vector(prefiltered)
    probe_keys = probes.select("tile_id", _vector_key())
    # Keep two tile IDs per vector, so a probe that is itself the first can fall back to the second.
    first_two = top_n_per_group(
        prefiltered.select("tile_id", _vector_key()), "kind", ["tile_id"], 2
    )
    matches = _aggregate_matches(
        _join_blocks(_group_by_vector(probes), candidates, bands),
        candidates,
        copies=first_two,
        bands=bands,
    )
    best_match = get(
        F.filter("closest", lambda match: match["best_id"] != col("tile_id")), 0
    )
    probe_matches = skew.skew_join(probe_keys, matches, "kind").withColumn(
        "best", best_match
    )
    return probe_matches.selectExpr(
        "tile_id", "matches - 1 AS match_count", "best.best_id", "best.differing"
    )


def compute_scene_overlaps(tiles: DataFrame, bands: int = BANDS) -> DataFrame:
    """Return pairs of scenes with matching tiles, the matched tile count of each, and their `overlap`.

    Tiles are joined to the scenes that contain one of their bands, which avoids a tile-level self-join.
    """
    signature_counts = materialize(
        tiles.groupBy("scene_id", "signature").agg(count("*").alias("tiles"))
    )
    entries = _explode_bands(signature_counts, bands).drop("band")
    scene_keys = materialize(
        entries.select("key", col("scene_id").alias("other")).distinct()
    )
    matched = (
        skew.sliced_join(entries, scene_keys, "key", "inner", _BLOCK_SIZES)
        .filter("scene_id != other")
        .drop("key")
        .distinct()
    )
    is_scene_a = col("scene_id") < col("other")
    pairs = matched.groupBy(
        least("scene_id", "other").alias("scene_a"),
        greatest("scene_id", "other").alias("scene_b"),
    ).agg(
        F.sum(when(is_scene_a, col("tiles"))).alias("matched_a"),
        F.sum(when(~is_scene_a, col("tiles"))).alias("matched_b"),
    )
    scene_sizes = signature_counts.groupBy("scene_id").agg(F.sum("tiles"))
    for side in "ab":
        pairs = skew.skew_join(
            pairs, scene_sizes.toDF(f"scene_{side}", f"size_{side}"), f"scene_{side}"
        )
    overlap_expr = "(matched_a + matched_b) / (size_a + size_b) AS overlap"
    return pairs.selectExpr(
        "scene_a", "scene_b", "matched_a", "matched_b", overlap_expr
    )


def _vector_key() -> Column:
    """Hash `vector` into the compact key `kind`, so identical vectors are compared only once."""
    return sha2("vector", 256).alias("kind")


def _prefilter_by_shared_band(
    catalog: DataFrame, probes: DataFrame, bands: int
) -> DataFrame:
    """Deduplicate `catalog`. If the probe keys fit in a broadcast, drop non-matching tiles before any shuffle."""
    catalog = catalog.select("tile_id", "signature", "vector")
    probe_keys = materialize(_explode_bands(probes, bands).select("key").distinct())
    if skew.fits_broadcast(probe_keys):
        catalog = (
            _explode_bands(catalog, bands)
            .join(broadcast(probe_keys), "key", "semi")
            .drop("band", "key")
        )
    return catalog.distinct()


def _group_by_vector(tiles: DataFrame) -> DataFrame:
    """Return one row per distinct vector (`kind`), with its count of `tiles` and minimum `tile_id`."""
    grouped = tiles.groupBy("signature", "vector")
    distinct_vectors = grouped.agg(
        count("*").alias("tiles"), F.min("tile_id").alias("tile_id")
    )
    return materialize(distinct_vectors.select("*", _vector_key()))


def _aggregate_matches(
    block_pairs: DataFrame, candidates: DataFrame, copies: DataFrame, bands: int
) -> DataFrame:
    """Count each `kind`'s `matches` in `candidates`, including exact copies, and keep the two `closest`."""
    near_matches = skew.compare_blocks(
        block_pairs, partial(blocks.closest, bands=bands), blocks.CLOSEST_FIELDS
    )
    copy_counts = candidates.selectExpr(
        "kind", "tiles", "null AS differing", "null AS best_id"
    )
    copy_ids = copies.selectExpr(
        "kind", "0 AS tiles", "0 AS differing", "tile_id AS best_id"
    )
    match = when(col("best_id").isNotNull(), struct("differing", "best_id"))
    closest = F.slice(sort_array(collect_list(match)), 1, 2)
    grouped = (
        near_matches.unionByName(copy_counts).unionByName(copy_ids).groupBy("kind")
    )
    return materialize(
        grouped.agg(F.sum("tiles").alias("matches"), closest.alias("closest"))
    )


def _explode_bands(tiles: DataFrame, bands: int) -> DataFrame:
    keys = hashing.band_keys("signature", bands, buckets=None)
    return tiles.select("*", posexplode(keys).alias("band", "key"))


def _self_join_blocks(tiles: DataFrame, bands: int) -> DataFrame:
    entries = _explode_bands(tiles, bands)
    shared_keys = materialize(
        entries.groupBy("key").count().filter("count > 1").select("key")
    )
    entries = skew.prefilter_by_keys(entries, shared_keys)
    block_pairs = skew.paired_blocks(entries, entries, "key", _BLOCK_SIZES)
    return block_pairs.filter("size(left) > 1 OR left.tile_id != right.tile_id")


def _join_blocks(left: DataFrame, right: DataFrame, bands: int) -> DataFrame:
    left = _explode_bands(left, bands)
    right = _explode_bands(right, bands)
    return skew.paired_blocks(left, right, "key", _BLOCK_SIZES)
