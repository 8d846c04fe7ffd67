"""Streaming jobs that ingest imagery as zipped scenes or individual pixel rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tilekin.functions.hashing import digest
from tilekin.operators import deliveries, scenes
from tilekin.operators.incremental import open_scene_feature_table
from tilekin.session import materialize
from tilekin.sources.outputs import resolve_output_folder, publish_batch
from tilekin.streaming import sinks
from tilekin.streaming.pixel_blocks import BLOCK_SCHEMA, aggregate_completed_blocks
from tilekin.streaming.replay import StreamReplayer


def upsert_scene_features(archives_df: DataFrame, output: str) -> DataStreamWriter:
    """Upsert incoming scenes into the scene feature table at `features`.

    A newer version replaces a scene's tiles, or deletes them if it is unusable; older versions are
    ignored. Unusable files are recorded in `quarantine`. Archives are decoded during the scan, so each
    is read once and only features are shuffled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = materialize(batch_df)
        publish_batch(
            deliveries.get_skipped_files(decoded_df), f"{output}/quarantine", batch_id
        )
        open_scene_feature_table(batch_df.sparkSession, f"{output}/features").merge(
            decoded_df
        )

    return sinks.for_each_batch(
        scenes.scene_features(deliveries.with_scene_id(archives_df)),
        output,
        process_batch,
    )


def read_quarantined_files(spark: SparkSession, output: str) -> DataFrame:
    """Return the files quarantined by `upsert_scene_features`, deduplicated across redeliveries."""
    return sinks.read_append_only_table(
        spark, f"{output}/quarantine", deliveries.STATUS_SCHEMA
    ).distinct()


def write_completed_blocks(pixels: DataFrame, output: str) -> DataStreamWriter:
    """Append each 10 x 10 block to `blocks` exactly once, when all its pixels have arrived and are valid."""
    return sinks.to_batches(aggregate_completed_blocks(pixels), output, "blocks")


def stream_archive_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archives into the feature table and return each tile's version and digest.

    Returns `tile_id`, `scene_id`, `modified_at` and `digest` for the tiles written by `upsert_scene_features`.
    """
    output = resolve_output_folder(spark, output)
    replayer = StreamReplayer(spark, data_dir)
    replayer.run(upsert_scene_features(replayer.stream("scene_archives"), output))
    tiles_df = scenes.explode_tile_features(
        open_scene_feature_table(spark, f"{output}/features").rows()
    )
    return tiles_df.select(
        "tile_id", "scene_id", "modified_at", digest("vector").alias("digest")
    )


def stream_pixel_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the pixel rows and return the completed blocks.

    Returns `tile_id`, `block_y`, `block_x` and `mean_intensity` for blocks with 100 valid pixels.
    """
    output = resolve_output_folder(spark, output)
    replayer = StreamReplayer(spark, data_dir)
    replayer.run(write_completed_blocks(replayer.stream("tile_pixels"), output))
    return sinks.read_append_only_table(spark, f"{output}/blocks", BLOCK_SCHEMA)
