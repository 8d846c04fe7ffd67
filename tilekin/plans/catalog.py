"""Jobs that validate, list and profile the catalog of feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from tilekin.functions.vectors import is_valid
from tilekin.operators import catalog, stats
from tilekin.plans import inputs
from tilekin.sources.outputs import resolve_output_folder, publish, write_results
from tilekin.sources.tables import read_table


def vector_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every tile's vector; write the accepted tiles and quarantine the rest.

    Returns `tile_id`, its number of `copies`, its `feature_count` and its `status`. Tiles that are `ok`
    or `flat` go to `accepted`; `missing`, `bad_length`, `null_value` and `bad_value` go to `quarantine`.
    """
    vectors = read_table(spark, data_dir, "tile_vectors")
    has_valid_features = is_valid("features")
    tables = {
        "accepted": vectors.filter(has_valid_features),
        "quarantine": vectors.filter(~has_valid_features),
    }
    audited = {name: catalog.audit_vectors(df) for name, df in tables.items()}
    written = write_results(audited, resolve_output_folder(spark, output))
    all_tiles = written["accepted"].unionByName(written["quarantine"])
    return all_tiles.select("tile_id", "copies", "feature_count", "status")


def sorted_tile_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a numbered listing of all tiles sorted by id, with feature previews.

    Ids sort lexicographically, so `a-10` comes before `a-2`. Returns the `listing`: `tile_id`, a 1-based
    `sort_no`, and three values each in `first_features` and `last_features`.
    """
    valid_vectors = read_table(spark, data_dir, "tile_vectors").filter(
        is_valid("features")
    )
    previews = valid_vectors.select(
        "tile_id", *catalog.feature_preview("features")
    ).distinct()
    listing = catalog.sort_tiles(previews).select(
        "tile_id", "sort_no", *previews.columns[1:]
    )
    return publish(listing, f"{resolve_output_folder(spark, output)}/listing")


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and population standard deviation over the catalog.

    These statistics are used to compute z-scores. Returns `pos`, `tile_count`, `mean` and `std`.
    """
    return stats.compute_feature_stats(
        inputs.load_catalog_tiles(spark, data_dir, "vector")
    )


def scene_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and population standard deviation per scene.

    Returns `scene_id`, `tile_count`, and `means` and `stds` in feature order.
    """
    tiles = inputs.materialize_catalog(spark, data_dir, "scene_id", "vector")
    return stats.compute_group_feature_stats(tiles, "scene_id")


def standardized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score every feature of every tile against the whole catalog.

    Returns `tile_id` and `z`. Zero-variance features get a z-score of 0.
    """
    return stats.standardize(inputs.materialize_catalog(spark, data_dir, "vector"))


def scene_standardized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score every feature of every tile against the tile's own scene.

    Shows how a tile deviates from the rest of its scene. Returns `tile_id`, `scene_id` and `z`.
    """
    return stats.standardize(
        inputs.materialize_catalog(spark, data_dir, "scene_id", "vector"), "scene_id"
    )
