"""Jobs over imagery stored as one row per pixel."""

from pyspark.sql import DataFrame, SparkSession

from tilekin.functions.brightness import GRID_SIDE
from tilekin.operators import pixel_rows
from tilekin.sources.tables import read_table


def pixel_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each tile's export for missing, unusable or duplicate pixels.

    Returns `tile_id`, the `height` and `width` that its rows span, its counts of `repeated_rows`,
    `unusable` pixels and `missing` pixels, and `is_ready` if features can be extracted from it.
    """
    return pixel_rows.compute_coverage(read_table(spark, data_dir, "tile_pixels"))


def pixel_intensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's intensity, or null if a sample is missing or out of range.

    Returns `tile_id`, `y`, `x` and `intensity`, deduplicated by position.
    """
    return pixel_rows.deduplicate_intensities(
        read_table(spark, data_dir, "tile_pixels")
    )


def pixel_block_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample by a factor of ten, averaging the usable pixels in each block.

    Returns `tile_id`, `block_y`, `block_x`, `pixel_count` and `mean_intensity`.
    """
    return pixel_rows.compute_block_means(read_table(spark, data_dir, "tile_pixels"))


def pixel_row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the brightness difference between each block and its right neighbour.

    Returns `tile_id`, `block_y`, `block_x` and `step`: 1 or -1 for a change of more than 1, otherwise 0.
    A block whose neighbour is missing has no row.
    """
    return pixel_rows.compute_row_differences(pixel_block_means(spark, data_dir))


def pixel_col_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the brightness difference between each block and the one below it.

    Returns the same columns as `pixel_row_differences`.
    """
    return pixel_rows.compute_col_differences(pixel_block_means(spark, data_dir))


def pixel_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 4,900 features of each complete tile from its pixel rows.

    Returns `tile_id` and `features`, identical to the result for the same pixels packed into one row.
    """
    grids = pixel_rows.compute_grid_means(read_table(spark, data_dir, "tile_pixels"))
    return pixel_rows.build_feature_vectors(grids)


def pixel_subtile_features(
    spark: SparkSession, data_dir: str, size: int = GRID_SIDE
) -> DataFrame:
    """Split large tiles into square subtiles of side `size`, and compute features for each complete one.

    This keeps long strips searchable in detail, and a bad pixel invalidates only its own subtile.
    Returns `tile_id`, which combines the parent tile's id and the subtile number, and `features`.
    """
    subtiles = pixel_rows.tile_by_size(
        read_table(spark, data_dir, "tile_pixels"), size, ragged=True
    )
    return pixel_rows.build_feature_vectors(pixel_rows.compute_grid_means(subtiles))
