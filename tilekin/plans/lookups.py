"""Jobs that query a persisted index, so that their cost scales with the size of the request.

Each job builds its index under `output` unless one already exists there. Pass `rebuild` after the
tiles have changed; readers keep using the old index until the new one is committed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import md5, unix_micros

from tilekin.operators import (
    catalog,
    nearest_index,
    postings,
    tile_store,
    tiles,
    tolerant_index,
    vector_store,
)
from tilekin.operators.ranking import DEFAULT_NEIGHBOURS
from tilekin.plans import inputs
from tilekin.session import materialize
from tilekin.sources.outputs import Snapshot, read_latest_commit, resolve_output_folder
from tilekin.sources.tables import read_table

_DAY_MICROS = 86_400 * 10**6


def tolerant_tile_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: int = tolerant_index.TOLERANCE,
    rebuild: bool = False,
) -> DataFrame:
    """Find each requested tile's near-duplicates, allowing up to 5% of their features to differ.

    Chunk signatures miss most such matches. Flat tiles are featureless and are excluded. Returns `probe_id`,
    `candidate_id` and the exact number of `differing` features. The false negative rate is at most about
    0.1%, and identical vectors are never missed. Writes `tolerant_index`.
    """
    index = _load_or_build_tolerant_index(spark, data_dir, output, rebuild)
    return tolerant_index.look_alikes(
        index, _lookup_requested_tiles(index, data_dir), tolerance
    )


def updated_tolerant_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed incrementally to the stored `tolerant_index`, then search it.

    Returns the same result as `tolerant_tile_search` on the tiles of `catalog_merge`. A tile that becomes
    flat is removed from the index. The job is idempotent.
    """
    textured = catalog.select_textured_changes(
        read_table(spark, data_dir, "vector_updates")
    )
    index = tolerant_index.update_index(
        _load_or_build_tolerant_index(spark, data_dir, output, rebuild=False), textured
    )
    return tolerant_index.look_alikes(index, _lookup_requested_tiles(index, data_dir))


def indexed_nearest_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = DEFAULT_NEIGHBOURS,
    rebuild: bool = False,
) -> DataFrame:
    """Find each requested tile's `k` approximate nearest neighbours over all features, without a full scan.

    Returns `probe_id`, `rank`, `neighbour_id` and the exact `squared_distance`. The stored `nearest_index`
    is tuned until sample probes reach 97% recall against `exact_nearest_tiles`.
    """
    index = _load_or_build_nearest_index(spark, data_dir, output, k, rebuild)
    return nearest_index.find_nearest_tiles(
        index, _lookup_requested_tiles(index, data_dir), k
    )


def updated_nearest_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Apply the change feed to the stored `nearest_index`, encoding only changed tiles, then search it.

    Returns the columns of `indexed_nearest_tiles` for the tiles of `catalog_merge`: deleted tiles are
    excluded, and distances use current vectors only. The job is idempotent.
    """
    changes = catalog.select_valid_changes(
        read_table(spark, data_dir, "vector_updates"), "vector"
    )
    index = nearest_index.update_index(
        _load_or_build_nearest_index(spark, data_dir, output, k, rebuild=False), changes
    )
    return nearest_index.find_nearest_tiles(
        index, _lookup_requested_tiles(index, data_dir), k
    )


def recent_nearest_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = DEFAULT_NEIGHBOURS,
    days: int = 90,
) -> DataFrame:
    """Find each requested tile's `k` approximate nearest neighbours among recent textured tiles.

    The window covers the `days` days up to the latest textured tile, both bounds inclusive. Returns the
    columns of `indexed_nearest_tiles`, using the same stored `nearest_index`.
    """
    index = _load_or_build_nearest_index(spark, data_dir, output, k, rebuild=False)
    textured = materialize(
        catalog.select_textured_tiles(
            read_table(spark, data_dir, "tile_vectors"), "created_at"
        )
    )
    created_micros = unix_micros("created_at")
    latest_micros = textured.agg(F.max(created_micros)).first()[0] or 0
    recent = textured.filter(created_micros >= latest_micros - days * _DAY_MICROS)
    return nearest_index.find_nearest_tiles_filtered(
        index, _lookup_requested_tiles(index, data_dir), recent, k
    )


def stored_tile_fetch(
    spark: SparkSession, data_dir: str, output: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Fetch the probe tiles' pixels from the `tile_store`, pruning shards that cannot contain them.

    Returns `tile_id`, `scene_id`, `height`, `width` and `pixels_md5` for each usable probe tile.
    """

    def build(folder: str) -> Snapshot:
        return tile_store.store_tiles(
            tiles.get_usable_tiles(read_table(spark, data_dir, "raster_tiles")), folder
        )

    store = _load_or_build(spark, output, "tile_store", build, rebuild)
    fetched = tile_store.fetch_tiles(store, read_table(spark, data_dir, "probe_tiles"))
    return fetched.select(
        "tile_id", "scene_id", "height", "width", md5("pixels").alias("pixels_md5")
    )


def bucket_member_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Write the buckets as a `bitmap_index`, and list their tiles per range of 32,768 sorted ids.

    Returns `band`, `bucket`, the zero-based `id_range`, `tile_count` and the sorted `tile_ids`. Row size is
    bounded, and concatenating a bucket's rows in order gives its list in `bucket_members`.
    """
    index = _load_or_build_bitmap_index(spark, data_dir, output, rebuild)
    return postings.with_tile_ids(index, index.table(postings.TABLE))


def probe_candidate_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None, rebuild: bool = False
) -> DataFrame:
    """List each probe's candidates per id range, as the union of its buckets in the `bitmap_index`.

    Returns `probe_id`, `id_range`, `candidate_count` and the sorted `candidates`. Row size is bounded,
    and concatenating a probe's rows in order gives its list in `probe_candidate_sets`.
    """
    index = _load_or_build_bitmap_index(spark, data_dir, output, rebuild)
    bitmaps = postings.get_candidate_bitmaps(
        index, inputs.load_catalog_probes(spark, data_dir, "signature")
    )
    candidates = postings.with_tile_ids(index, materialize(bitmaps))
    return candidates.toDF("probe_id", "id_range", "candidate_count", "candidates")


def _load_or_build(
    spark: SparkSession,
    output: str | None,
    name: str,
    build: Callable[[str], Snapshot],
    rebuild: bool,
) -> Snapshot:
    folder = f"{resolve_output_folder(spark, output)}/{name}"
    return (not rebuild and read_latest_commit(spark, folder)) or build(folder)


def _load_or_build_tolerant_index(
    spark: SparkSession, data_dir: str, output: str | None, rebuild: bool
) -> Snapshot:
    def build(folder: str) -> Snapshot:
        textured = catalog.select_textured_tiles(
            read_table(spark, data_dir, "tile_vectors"), "vector"
        )
        return tolerant_index.build_index(materialize(textured), folder)

    return _load_or_build(spark, output, "tolerant_index", build, rebuild)


def _load_or_build_nearest_index(
    spark: SparkSession, data_dir: str, output: str | None, k: int, rebuild: bool
) -> Snapshot:
    def build(folder: str) -> Snapshot:
        return nearest_index.build_index(
            inputs.materialize_catalog(spark, data_dir, "vector"), folder, k=k
        )

    return _load_or_build(spark, output, "nearest_index", build, rebuild)


def _load_or_build_bitmap_index(
    spark: SparkSession, data_dir: str, output: str | None, rebuild: bool
) -> Snapshot:
    def build(folder: str) -> Snapshot:
        return postings.build_postings(
            inputs.materialize_catalog(spark, data_dir, "signature"), folder
        )

    return _load_or_build(spark, output, "bitmap_index", build, rebuild)


def _lookup_requested_tiles(index: Snapshot, data_dir: str) -> DataFrame:
    return vector_store.lookup_tile_vectors(
        index, read_table(index.spark, data_dir, "search_requests")
    )
