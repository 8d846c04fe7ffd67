"""Survey jobs: repeated flights over one area, each scene georeferenced by the world file in its archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from tilekin.functions import footprints
from tilekin.functions.brightness import GRID_SIDE
from tilekin.functions.vectors import differing, is_packed_flat
from tilekin.operators import (
    deliveries,
    overlaps,
    ranking,
    scenes,
    tolerant_index,
    vector_store,
)
from tilekin.operators.ordering import rank_within_group
from tilekin.operators.skew import skew_join
from tilekin.operators.tiles import filter_tiles
from tilekin.plans import search
from tilekin.session import materialize
from tilekin.sources.outputs import resolve_output_folder, write_results
from tilekin.sources.tables import read_table


def located_look_alikes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: search.SearchSettings = search.STANDARD,
) -> DataFrame:
    """Rank and geolocate each probe's matches, to distinguish repeat coverage from similar terrain elsewhere.

    Returns `probe_id`, `candidate_id`, `distance` and `rank`, and the candidate's centre as `east` and
    `north`. If both tiles are georeferenced it adds the `ground_distance` between their centres, their
    `overlap`, and `same_place` for an overlap above 0.5. Tiles without georeferencing are still searched.
    Writes `located` and `skipped`.
    """
    decoded, ranked = _decode_and_search_scenes(spark, data_dir, settings)
    pairs = _join_pair_values(
        ranked, _get_georeferenced_tiles(decoded).select("tile_id", "box")
    )
    probe_box = col("here")
    candidate_box = col("there")
    located = pairs.select(
        *ranked.columns,
        *(
            footprints.centre(candidate_box, axis).alias(axis)
            for axis in ("east", "north")
        ),
        footprints.ground_distance(probe_box, candidate_box).alias("ground_distance"),
        footprints.overlap(probe_box, candidate_box).alias("overlap"),
    ).withColumn("same_place", col("overlap") > footprints.SAME_PLACE)
    tables = {"located": located, "skipped": deliveries.get_skipped_files(decoded)}
    return write_results(tables, resolve_output_folder(spark, output))["located"]


def look_alike_places(
    spark: SparkSession,
    data_dir: str,
    settings: search.SearchSettings = search.STANDARD,
) -> DataFrame:
    """Rank each probe's matches by place, so that frequently surveyed places do not dominate the results.

    Returns `probe_id`, a place's nearest `candidate_id`, its `place_id` as in `ground_places`, its number
    of candidate tiles as `matches`, `distance` and `rank`. The probe's own place is excluded. A tile
    without georeferencing counts as a separate place.
    """
    decoded, ranked = _decode_and_search_scenes(spark, data_dir, settings)
    places = overlaps.places(
        materialize(_get_georeferenced_tiles(decoded).select("tile_id", "box"))
    )
    pairs = _join_pair_values(ranked, materialize(places.select("tile_id", "place_id")))
    cross_place_pairs = pairs.withColumn(
        "place_id", coalesce("there", "candidate_id")
    ).filter(col("place_id") != coalesce("here", "probe_id"))
    nearest = cross_place_pairs.groupBy("probe_id", "place_id").agg(
        F.min(struct("distance", "candidate_id")).alias("nearest"),
        count("*").alias("matches"),
    )
    columns = (
        "probe_id",
        "nearest.candidate_id",
        "place_id",
        "matches",
        "nearest.distance",
    )
    return ranking.rank_candidates(materialize(nearest.select(*columns)))


def turned_look_alikes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: int = tolerant_index.TOLERANCE,
) -> DataFrame:
    """Find each probe's near-duplicates, including those in rotated or mirrored scenes.

    Returns `probe_id`, `candidate_id`, the number of `differing` features (at most 5% of all features), and
    the `orientation` in which the probe matches best. Flat tiles are excluded. Writes `survey_index`.
    """
    tiles = scenes.explode_tile_features(
        _decode_current_scenes(spark, data_dir)
    ).select("tile_id", "vector")
    textured = materialize(tiles.filter(~is_packed_flat("vector")))
    index = tolerant_index.build_index(
        textured, f"{resolve_output_folder(spark, output)}/survey_index"
    )
    probes = vector_store.lookup_tile_vectors(
        index, read_table(spark, data_dir, "survey_probes")
    )
    return tolerant_index.look_alikes_turned(index, probes, tolerance)


def ground_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tiles of each place into a time series, to track that place across flights.

    A place is a connected component of tiles linked by overlaps above 0.5. Returns one row per georeferenced
    tile: `tile_id`, its `place_id` (the component's minimum tile id), the place's tile count as `pictures`,
    and the tile's `picture_no`, ordered by time and then id.
    """
    georeferenced = _get_georeferenced_tiles(_decode_current_scenes(spark, data_dir))
    tiles = materialize(georeferenced.select("tile_id", "modified_at", "box"))
    places = overlaps.places(tiles)
    timestamped = places.join(tiles.drop("box"), "tile_id")
    series = rank_within_group(
        timestamped, "place_id", ["modified_at", "tile_id"], "picture_no"
    )
    return series.select(*places.columns, "picture_no")


def ground_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tile's overlapping tiles, and compare it with the previous tile of the same place.

    Returns one row per georeferenced tile: `tile_id`, the `overlap_count` of tiles from other scenes that
    intersect it, and for the latest earlier tile of the same place its `previous_id`, `previous_at`,
    `overlap` and the number of `differing` features. Those four are null if there is no earlier tile.
    """
    tiles = materialize(
        _get_georeferenced_tiles(_decode_current_scenes(spark, data_dir))
    )
    coverage = materialize(overlaps.compute_coverage(tiles))
    changes = _with_feature_differences(
        coverage.select("tile_id", "previous_id").dropna(), "previous_id", tiles
    )
    return coverage.join(changes.drop("previous_id"), "tile_id", "left")


def probe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tiles that overlap each probe's footprint, regardless of visual similarity.

    Returns `probe_id`, the `tile_id` of each overlapping tile from another scene, its `modified_at`, their
    `overlap` and the number of `differing` features.
    """
    tiles = materialize(
        _get_georeferenced_tiles(_decode_current_scenes(spark, data_dir))
    )
    probes = materialize(
        filter_tiles(tiles, read_table(spark, data_dir, "survey_probes"))
    )
    pairs = materialize(overlaps.find_overlapping_pairs(probes, tiles)).toDF(
        "probe_id", "tile_id", "overlap"
    )
    probe_vectors = probes.selectExpr(
        "tile_id AS probe_id", "scene_id AS probe_scene", "vector AS probe_vector"
    )
    joined = skew_join(
        skew_join(tiles, pairs, "tile_id"), probe_vectors, "probe_id"
    ).filter("scene_id != probe_scene")
    differing_count = differing("probe_vector", "vector").alias("differing")
    return joined.select(
        "probe_id", "tile_id", "modified_at", "overlap", differing_count
    )


def _decode_current_scenes(
    spark: SparkSession, data_dir: str, grid_side: int = GRID_SIDE
) -> DataFrame:
    archives = read_table(spark, data_dir, "survey_archives")
    return deliveries.get_latest_versions(
        archives,
        lambda latest: scenes.extract_georeferenced_features(latest, grid_side),
    )


def _decode_and_search_scenes(
    spark: SparkSession, data_dir: str, settings: search.SearchSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the decoded scenes and the probes' ranked candidates, both materialized."""
    decoded = search.materialize_with_signatures(
        _decode_current_scenes(spark, data_dir, settings.grid_side), settings.signature
    )
    results = search.search_scenes(
        decoded, read_table(spark, data_dir, "survey_probes"), settings
    )
    return decoded, materialize(results["ranked"])


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Left-join per-tile `values` to each pair, as `here` for the probe and `there` for the candidate."""
    joined = pairs
    for join_key, value_col in (("probe_id", "here"), ("candidate_id", "there")):
        lookup = materialize(
            filter_tiles(values, pairs.selectExpr(f"{join_key} AS tile_id").distinct())
        )
        joined = skew_join(joined, lookup.toDF(join_key, value_col), join_key, "left")
    return joined


def _get_georeferenced_tiles(decoded: DataFrame) -> DataFrame:
    with_edges = scenes.explode_tile_features(decoded).select(
        "*", *scenes.footprint_edges()
    )
    return with_edges.select(
        "tile_id", "scene_id", "modified_at", "vector", footprints.box()
    )


def _with_feature_differences(
    pairs: DataFrame, other_id_col: str, tiles: DataFrame
) -> DataFrame:
    """Add the number of features `differing` between each `tile_id` and its single match in `other_id_col`."""
    with_other_vector = skew_join(
        pairs,
        tiles.selectExpr(f"tile_id AS {other_id_col}", "vector AS theirs"),
        other_id_col,
    )
    joined = with_other_vector.join(tiles.select("tile_id", "vector"), "tile_id")
    return joined.select(
        *pairs.columns, differing("vector", "theirs").alias("differing")
    )
