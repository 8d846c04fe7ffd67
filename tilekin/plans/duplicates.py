"""Jobs that detect duplicate and near-duplicate imagery."""

from pyspark.sql import DataFrame, SparkSession

from tilekin.operators import catalog, graph, lsh, matching
from tilekin.operators.tolerant_groups import find_tolerant_groups
from tilekin.operators.tolerant_index import TOLERANCE
from tilekin.plans import inputs
from tilekin.session import materialize
from tilekin.sources.tables import read_table


def identical_tile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vectors shared by two or more distinct tiles.

    Returns the vector's `digest`, its `tile_count` and `scene_count`, the `first_tile_id`, and `is_flat`,
    which marks the all-zero vector.
    """
    digests = inputs.load_catalog_tiles(
        spark, data_dir, "scene_id", "digest", "is_flat"
    )
    return matching.find_duplicate_groups(digests)


def near_identical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of textured tiles that match on at least one LSH band.

    Returns `tile_a` and `tile_b` (with `tile_a < tile_b`), their `equal_bands` and their `differing` features.
    Output grows quadratically with the copies of a tile; `similar_tile_groups` returns one row per tile.
    """
    return matching.find_matching_pairs(
        materialize(_load_textured_tiles(spark, data_dir, "vector"))
    )


def overlapping_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of scenes that cover the same area, and measure their overlap.

    Returns `scene_a` and `scene_b` (with `scene_a < scene_b`), how many textured tiles of each match the
    other (`matched_a`, `matched_b`), and `overlap`, the matched fraction of both scenes' textured tiles.
    """
    return matching.compute_scene_overlaps(
        _load_textured_tiles(spark, data_dir, "scene_id")
    )


def similar_tile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group textured tiles into connected components of near-duplicates.

    Returns `tile_id`, the group's minimum id as `group_id`, and `group_size`. A tile with no matches forms
    a singleton group.
    """
    return graph.find_connected_groups(
        materialize(_load_textured_tiles(spark, data_dir))
    )


def tolerant_tile_groups(
    spark: SparkSession, data_dir: str, tolerance: int = TOLERANCE
) -> DataFrame:
    """Group textured tiles into connected components, linking tiles that differ in up to 5% of their features.

    This also merges retouched tiles that `similar_tile_groups` keeps separate. Returns `tile_id`, the
    group's minimum id as `group_id`, and `group_size`. There are no false-positive links, and at most about
    one link in a thousand is missed.
    """
    textured_tiles = catalog.select_textured_tiles(
        read_table(spark, data_dir, "tile_vectors"), "vector"
    )
    return find_tolerant_groups(materialize(textured_tiles), tolerance)


def probe_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tiles transitively reachable from each probe through near-duplicate matches.

    Returns `probe_id`, `tile_id`, the minimum `hops` between them and their `differing` features, which
    measures the drift along a chain of matches. Flat tiles are excluded.
    """
    textured_tiles = materialize(_load_textured_tiles(spark, data_dir, "vector"))
    return graph.reach(
        textured_tiles, inputs.filter_to_probes(textured_tiles, data_dir)
    )


def new_tile_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every newly delivered tile against the catalog (query by example).

    Tiles match if at least one LSH band is equal. Returns `tile_id`, `match_count`, and the closest match as
    `best_id` with its `differing` features, both null if there is no match.
    """
    new_tiles = materialize(
        lsh.chunk_signatures(inputs.load_delivered_tile_features(spark, data_dir))
    )
    return matching.find_best_matches(
        new_tiles, inputs.load_catalog_tiles(spark, data_dir, "vector", "signature")
    )


def _load_textured_tiles(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return catalog.select_textured_tiles(
        read_table(spark, data_dir, "tile_vectors"), "signature", *columns
    )
