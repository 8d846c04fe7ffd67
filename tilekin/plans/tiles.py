"""Jobs over pre-cut tiles, stored as one row of packed pixels per tile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tilekin.functions.brightness import CHANNELS, GRID_SIDE
from tilekin.functions.vectors import unpack
from tilekin.operators import tiles
from tilekin.session import materialize, clone_session
from tilekin.sources.outputs import resolve_output_folder, publish, write_results
from tilekin.sources.tables import read_table

_EXPORT_TASKS_PER_CORE = 8


def probe_corner_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the top-left pixel of each listed probe, as a spot check of the tile store.

    IDs must match exactly. Returns `tile_id`, `r`, `g`, `b` and `ir`.
    """
    valid_tiles = read_table(spark, data_dir, "raster_tiles").filter(tiles.is_usable())
    probes = tiles.filter_tiles(valid_tiles, read_table(spark, data_dir, "probe_tiles"))
    corners = probes.select("tile_id", tiles.pixel_at().alias("corner")).distinct()
    return corners.select(
        "tile_id", *(corners.corner[i].alias(c) for i, c in enumerate(CHANNELS))
    )


def tile_scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the tiles into one row per scan line.

    Returns `tile_id`, `y` (0 at the top) and the raw bytes of the `line`.
    """
    return tiles.explode_lines(_load_usable_tiles(spark, data_dir))


def tile_pixel_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the tiles as one row per pixel, and return each tile's row count and checksum as written.

    The `pixels` output can be read like `tile_pixels`. Returns `tile_id`, `pixel_count` and `checksum`,
    which downstream consumers can use to reconcile the export.
    """
    # Exploding greatly expands the input. With about one task per core, one leftover task doubles the runtime.
    min_partitions = _EXPORT_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    export_session = clone_session(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    )
    pixels = tiles.explode_pixels(_load_usable_tiles(export_session, data_dir))
    exported = publish(pixels, f"{resolve_output_folder(spark, output)}/pixels")
    # Weight by position and channel so that a misplaced sample changes the checksum.
    checksum_term = expr("(7L * y + x + 1) * (r + 2 * g + 3 * b + 5 * ir)")
    return exported.groupBy("tile_id").agg(
        count("*").alias("pixel_count"), F.sum(checksum_term).alias("checksum")
    )


def tile_intensity_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each tile's four channels into a single intensity grid.

    Returns `tile_id`, `height`, `width` and the row-major `cells`, each from 0 to 650.
    """
    return tiles.tile_intensity(_load_usable_tiles(spark, data_dir)).select(
        "tile_id", "height", "width", "cells"
    )


def tile_block_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each tile to 50 x 50 mean intensities, regardless of its resolution.

    Height and width must be multiples of 50. Returns `tile_id`, `block_height`, `block_width` and the
    row-major `cells`.
    """
    grids = tiles.block_means(
        read_table(spark, data_dir, "raster_tiles").filter(tiles.is_usable(GRID_SIDE))
    )
    return grids.select(
        "tile_id", "block_height", "block_width", "cells"
    ).dropDuplicates(["tile_id"])


def tile_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each tile's 4,900 quantized brightness gradients as features, and quarantine invalid tiles.

    Gradients capture texture and ignore overall brightness, so shadows have little effect. Returns and writes
    `features`: `tile_id`, `scene_id` and `features`. The `quarantine` table has each invalid tile's `status`.
    """
    features_df = tiles.tile_features(read_table(spark, data_dir, "raster_tiles"))
    features_df = materialize(
        features_df.select("tile_id", "scene_id", "status", "vector").distinct()
    )
    features_col = unpack("vector").alias("features")
    tables = {
        "features": features_df.filter("status = 'ok'").select(
            "tile_id", "scene_id", features_col
        ),
        "quarantine": features_df.filter("status != 'ok'").drop("vector"),
    }
    return write_results(tables, resolve_output_folder(spark, output))["features"]


def _load_usable_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiles.get_usable_tiles(read_table(spark, data_dir, "raster_tiles"))
