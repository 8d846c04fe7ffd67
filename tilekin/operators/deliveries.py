"""Versioning of delivered scene files. Each version is identified by `file_path` and `modified_at`.

The `transform` argument is a transformation from `scenes` that retains unusable files. Passing it in,
rather than applying it afterwards, avoids shuffling the archives even if their rows have no row address.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    posexplode,
    substring_index,
)

from tilekin.functions.vectors import differing
from tilekin.operators.ordering import rank_within_group
from tilekin.operators.scenes import scene_features
from tilekin.operators.skew import prefilter_by_keys
from tilekin.operators.versions import RowWiseTransform, transform_latest_images
from tilekin.session import materialize
from tilekin.sources.rasters import UnusableFileError

VERSION_ORDER = ("modified_at", "file_path")
STATUS_SCHEMA = (
    "scene_id string, modified_at timestamp, file_path string, status string"
)


def with_scene_id(archives: DataFrame) -> DataFrame:
    """Add a `scene_id` column containing the file name, including its extension."""
    return archives.withColumn("scene_id", substring_index("file_path", "/", -1))


def get_latest_versions(
    archives: DataFrame, transform: RowWiseTransform = lambda df: df
) -> DataFrame:
    """Return the latest version of each scene, whether or not it is usable."""
    return transform_latest_images(
        with_scene_id(archives), ["scene_id"], VERSION_ORDER, transform
    )


def deduplicate_versions(
    archives: DataFrame, transform: RowWiseTransform = lambda df: df
) -> DataFrame:
    """Drop duplicate rows, keeping one per version."""
    return transform_latest_images(
        with_scene_id(archives), VERSION_ORDER, then=transform
    )


def get_skipped_files(status_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the files whose `status` marks them as unusable."""
    return status_df.filter("status != 'ok'").select(
        "scene_id", *VERSION_ORDER, *extra_columns, "status"
    )


def require_usable(status_df: DataFrame) -> None:
    """Raise `UnusableFileError` for the earliest skipped file, if there is one."""
    skipped = get_skipped_files(status_df).orderBy(*VERSION_ORDER).first()
    if skipped:
        raise UnusableFileError(f"{skipped.file_path}: {skipped.status}")


def count_version_changes(archives: DataFrame) -> DataFrame:
    """Number each scene's usable versions and count the features per tile that differ from the previous one."""
    redelivered = (
        with_scene_id(archives)
        .groupBy("scene_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    decoded = deduplicate_versions(
        prefilter_by_keys(with_scene_id(archives), redelivered), scene_features
    )
    usable = materialize(
        decoded.filter("status = 'ok'").select("scene_id", *VERSION_ORDER, "vectors")
    )
    ranked = rank_within_group(usable, "scene_id", VERSION_ORDER)

    # Emit each version under its own number and the next, so each group collects at most two versions.
    version_no = explode(array("rank", col("rank") + 1).cast("array<int>")).alias(
        "version_no"
    )
    version_pairs = (
        ranked.select("scene_id", version_no, "modified_at", "vectors")
        .groupBy("scene_id", "version_no")
        .agg(
            F.max("modified_at").alias("modified_at"),
            collect_list("vectors").alias("sides"),
        )
        .filter("size(sides) = 2")
    )
    vector_pairs = arrays_zip(
        col("sides")[0].alias("one"), col("sides")[1].alias("other")
    )
    tiles = version_pairs.select("*", posexplode(vector_pairs).alias("tile_no", "tile"))
    diff_count = differing("tile.one", "tile.other").alias("differing")
    return tiles.select("scene_id", "version_no", "tile_no", "modified_at", diff_count)
