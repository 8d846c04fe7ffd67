"""Input table schemas and readers. Each table is stored in the data folder as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from tilekin.session import (
    FEED_SETTINGS,
    WIDE_SCAN_SETTINGS,
    configure,
    scan_wide_table,
    clone_session,
)

SCHEMAS = {
    "scene_archives": (
        "file_path string, modified_at timestamp, file_size bigint, file_bytes binary"
    ),
    "raster_tiles": (
        "tile_id string, scene_id string, tile_no int, "
        "height int, width int, channels int, pixels binary"
    ),
    "tile_pixels": "tile_id string, y int, x int, r int, g int, b int, ir int",
    "tile_vectors": (
        "tile_id string, scene_id string, features array<tinyint>, created_at timestamp"
    ),
    "vector_updates": (
        "update_id bigint, tile_id string, scene_id string, is_delete boolean, "
        "features array<tinyint>, changed_at timestamp"
    ),
    "search_requests": "request_id bigint, tile_id string, requested_at timestamp",
    "tile_pairs": "probe_id string, candidate_id string",
    "probe_tiles": "tile_id string, remark string",
    "lsh_configs": "config_id bigint, band_count int, bucket_count int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
SCHEMAS |= {
    "survey_archives": SCHEMAS["scene_archives"],
    "survey_probes": SCHEMAS["probe_tiles"],
}

# Identifies a row's physical location, so jobs can deduplicate rows without shuffling image data.
ROW_ADDRESS = "row_address"
_IMAGE_TABLES = ("scene_archives", "survey_archives", "raster_tiles")
_WIDE_TABLES = (*_IMAGE_TABLES, "tile_vectors", "vector_updates")


def read_table(
    spark: SparkSession, data_dir: str, name: str, addressed: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, adding `row_address` if `addressed` or for image tables."""

    def read(session: SparkSession) -> DataFrame:
        df = session.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
        row_address = struct(
            xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
        )
        return (
            df.withColumn(ROW_ADDRESS, row_address)
            if addressed or name in _IMAGE_TABLES
            else df
        )

    return scan_wide_table(spark, read) if name in _WIDE_TABLES else read(spark)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 2**36
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, using the schema of table `name`.

    The stream runs in a cloned session configured for wide rows and large state.
    """
    settings = FEED_SETTINGS | (WIDE_SCAN_SETTINGS if name in _WIDE_TABLES else {})
    return (
        configure(clone_session(spark, settings))
        .readStream.schema(SCHEMAS[name])
        .options(recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
        .parquet(folder)
    )
