"""Loaders for the cleaned inputs shared by many jobs."""

from pyspark.sql import DataFrame, SparkSession

from tilekin.functions.brightness import GRID_SIDE
from tilekin.operators import catalog, deliveries, pca, scenes, tiles, tuning
from tilekin.session import materialize
from tilekin.sources.tables import read_table


def load_current_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest delivery of each scene."""
    return deliveries.get_latest_versions(read_table(spark, data_dir, "scene_archives"))


def load_current_scene_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `scene_features` for the latest delivery of each scene."""
    return deliveries.get_latest_versions(
        read_table(spark, data_dir, "scene_archives"), scenes.scene_features
    )


def load_delivered_tile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `tile_id`, packed `vector` and `corner` for each usable tile in `raster_tiles`."""
    usable = read_table(spark, data_dir, "raster_tiles").filter(
        tiles.is_usable(GRID_SIDE)
    )
    return tiles.tile_features(usable).select("tile_id", "vector", "corner").distinct()


def load_catalog_tiles(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the valid, deduplicated catalogue tiles with the stored or derived `columns`."""
    return catalog.select_distinct_tiles(
        read_table(spark, data_dir, "tile_vectors"), *columns
    )


def materialize_catalog(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the result of `load_catalog_tiles` for jobs that read it several times."""
    return materialize(load_catalog_tiles(spark, data_dir, *columns))


def materialize_catalog_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each catalogue tile's `embedding` in the shared ten-dimensional PCA space."""
    return materialize(pca.pca_embed(materialize_catalog(spark, data_dir, "vector")))


def filter_to_probes(df: DataFrame, data_dir: str) -> DataFrame:
    """Filter `df` to the tiles listed in `probe_tiles` and materialize the result."""
    probe_ids = read_table(df.sparkSession, data_dir, "probe_tiles")
    return materialize(tiles.filter_tiles(df, probe_ids))


def load_catalog_probes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load only the probes from the catalogue, without deriving `columns` for any other tile."""
    return catalog.select_distinct_tiles(
        filter_to_probes(read_table(spark, data_dir, "tile_vectors"), data_dir),
        *columns
    )


def load_valid_lsh_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid LSH configurations to evaluate."""
    return tuning.get_valid_configs(read_table(spark, data_dir, "lsh_configs"))
