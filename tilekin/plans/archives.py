"""Jobs over delivered archives. Each scene uses its latest delivery, with no fallback to older versions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, md5, octet_length

from tilekin.functions.vectors import unpack
from tilekin.operators import deliveries, scenes, tiles
from tilekin.operators.skew import prefilter_by_keys
from tilekin.plans import inputs
from tilekin.session import materialize, new_scratch_path
from tilekin.sources import folders
from tilekin.sources.outputs import Draft, resolve_output_folder, publish, write_results
from tilekin.sources.tables import read_table


def archive_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current archives as files, then read back each file's name, size and MD5.

    Returns `scene_id`, `byte_count` and `content_md5`, which verify that names and contents are preserved
    in a round trip through a directory. Empty deliveries produce no row.
    """
    landing_dir = new_scratch_path(spark, "archives")
    folders.write_archives(inputs.load_current_archives(spark, data_dir), landing_dir)
    return deliveries.with_scene_id(folders.scan_archives(spark, landing_dir)).select(
        "scene_id",
        octet_length("file_bytes").cast("bigint").alias("byte_count"),
        md5("file_bytes").alias("content_md5"),
    )


def archive_audit(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate every delivered version and quarantine those that the search cannot use.

    Returns `file_path`, `modified_at`, `scene_id`, `is_current` and `status`. The status is `ok` or the
    first check that failed: `no_bytes`, `bad_zip`, `no_tif`, `bad_member`, `bad_tif`, `bad_channels`, or
    `bad_size` for sides that are not multiples of 250. With `strict`, raises an error naming the first
    invalid file after the quarantine table is written.
    """
    archives = read_table(spark, data_dir, "scene_archives")
    audited = materialize(
        deliveries.deduplicate_versions(archives, scenes.check_scenes)
    )
    publish(
        audited.filter("status != 'ok'"),
        f"{resolve_output_folder(spark, output)}/quarantine",
    )
    if strict:
        deliveries.require_usable(audited)

    version_columns = list(deliveries.VERSION_ORDER)
    current = deliveries.get_latest_versions(audited).select(
        *version_columns, lit(True).alias("is_current")
    )
    flagged = audited.join(current, version_columns, "left").fillna(
        {"is_current": False}
    )
    return flagged.select(
        "file_path", "modified_at", "scene_id", "is_current", "status"
    )


def extracted_tiffs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract and write the image file of every current archive; return each file's name, size and MD5.

    The image is not decoded, so it need not be valid. Returns `scene_id`, `member_name`, `byte_count` and
    `content_md5`, and writes `members` and `skipped`.
    """
    archives = inputs.load_current_archives(spark, data_dir)
    extract = partial(scenes.extract_rasters, part_bytes=scenes.PART_BYTES)
    first_parts = _write_step_output(extract, "members", archives, output).filter(
        "part_no = 0"
    )
    return first_parts.select("scene_id", "member_name", "byte_count", "content_md5")


def decoded_scenes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the decoded scenes; return each scene's shape, channel sums and MD5.

    Accepts any image size and channel count. Returns `scene_id`, `height`, `width`, `channels`,
    `channel_sums` and `pixels_md5`, and writes `scenes` and `skipped`.
    """
    archives = inputs.load_current_archives(spark, data_dir)
    decode = partial(scenes.load_scenes, part_bytes=scenes.PART_BYTES)
    first_parts = _write_step_output(decode, "scenes", archives, output).filter(
        "part_no = 0"
    )
    return first_parts.select(
        "scene_id", "height", "width", "channels", "channel_sums", "pixels_md5"
    )


def scene_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current scenes by shape, to help choose a tiling strategy for a delivery.

    Returns `height`, `width`, `channels`, `scene_count` and, as an example, `first_scene_id`.
    """
    archives = read_table(spark, data_dir, "scene_archives")
    shapes = deliveries.get_latest_versions(archives, scenes.raster_shapes).filter(
        "status = 'ok'"
    )
    return shapes.groupBy("height", "width", "channels").agg(
        count("*").alias("scene_count"), F.min("scene_id").alias("first_scene_id")
    )


def archive_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each scene as a 5 x 5 grid of tiles; return each tile's shape, corner pixel and MD5.

    The `tiles` output can be read like `raster_tiles`; scenes whose sides are not divisible by five go to
    `skipped`. Returns `tile_id`, `scene_id`, `tile_no`, `height`, `width`, `corner` and `pixels_md5`.
    """
    archives = inputs.load_current_archives(spark, data_dir)
    return _write_step_output(scenes.tile_grid, "tiles", archives, output).select(
        *("tile_id", "scene_id", "tile_no", "height", "width"),
        tiles.pixel_at().alias("corner"),
        md5("pixels").alias("pixels_md5"),
    )


def fixed_size_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each scene as tiles of 500 x 500 pixels; return each tile's position and MD5.

    Nothing is padded or cropped, so scenes that do not divide evenly are listed in `skipped` and not in
    `tiles`. Returns `tile_id`, `scene_id`, `tile_no`, `top_y`, `left_x` and `pixels_md5`.
    """
    archives = inputs.load_current_archives(spark, data_dir)
    return _write_step_output(scenes.tile_by_size, "tiles", archives, output).select(
        "tile_id",
        "scene_id",
        "tile_no",
        "top_y",
        "left_x",
        md5("pixels").alias("pixels_md5"),
    )


def archive_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract 4,900 features per tile from the archives and write them to a table.

    Writes and returns `features` with the catalog schema: `tile_id`, `scene_id` and `features`.
    Unusable files are listed in `skipped` with their status.
    """
    scene_features = materialize(inputs.load_current_scene_features(spark, data_dir))
    features = unpack("vector").alias("features")
    tables = {
        "features": scenes.explode_tile_features(scene_features).select(
            "tile_id", "scene_id", features
        ),
        "skipped": deliveries.get_skipped_files(scene_features),
    }
    return write_results(tables, resolve_output_folder(spark, output))["features"]


def tile_footprints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each tile's bounding box in map coordinates, so that similar regions can be geolocated.

    Coordinates come from the world file zipped with the image. Writes and returns `footprints`: `tile_id`,
    `scene_id`, `min_east`, `max_east`, `min_north` and `max_north`. Bounds are null without a world file.
    """
    footprints = scenes.compute_tile_footprints(
        inputs.load_current_archives(spark, data_dir)
    )
    return publish(footprints, f"{resolve_output_folder(spark, output)}/footprints")


def scene_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each usable redelivery of a scene with its previous version, tile by tile.

    Detects changes in the terrain or in the image processing. Returns `scene_id`, `version_no` (from 2),
    `tile_no`, the version's `modified_at` and the number of `differing` features.
    """
    return deliveries.count_version_changes(
        read_table(spark, data_dir, "scene_archives")
    )


def _write_step_output(
    step: Callable[..., DataFrame],
    table_name: str,
    archives: DataFrame,
    output: str | None,
) -> DataFrame:
    """Run a `step` from `scenes` and commit its images, plus a `skipped` table with each failed archive's `status`.

    Images are written directly to their table. Archives that produced none are then reprocessed to get
    the failure reason.
    """
    draft = Draft(
        archives.sparkSession, resolve_output_folder(archives.sparkSession, output)
    )
    written = draft.write({table_name: step(archives).drop("file_size")})[table_name]
    missing_scene_ids = materialize(
        archives.select("scene_id").subtract(written.select("scene_id").distinct())
    )
    retried = step(prefilter_by_keys(archives, missing_scene_ids), on_error="keep")
    draft.write({"skipped": deliveries.get_skipped_files(retried)})
    draft.commit()
    return written
