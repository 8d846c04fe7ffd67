"""Jobs that compute tile signatures, build the LSH index and look up candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tilekin.functions import hashing
from tilekin.operators import lsh, tuning
from tilekin.plans import inputs
from tilekin.sources.outputs import (
    resolve_output_folder,
    publish,
    read_output,
    versions,
)


def chunk_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tile's 128-bit signature, as an array of 0 and 1.

    Each bit depends on one chunk of 38 or 39 features, so tiles that differ in few positions share most
    bits. Returns `tile_id` and `signature`.
    """
    tiles = inputs.load_catalog_tiles(spark, data_dir, "signature")
    return tiles.withColumn("signature", hashing.bit_array("signature"))


def short_first_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tile's alternative signature, in which all short chunks come first.

    Returns `tile_id` and `signature`, which is not comparable with those of `chunk_signatures`.
    """
    tiles = inputs.load_catalog_tiles(spark, data_dir, "short_first_signature")
    return tiles.select(
        "tile_id", hashing.bit_array("short_first_signature").alias("signature")
    )


def digest_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each tile's full vector to a 16-byte digest, which only identical tiles share.

    Returns `tile_id` and `signature`, the bytes of the vector's MD5 as integers.
    """
    tiles = inputs.load_catalog_tiles(spark, data_dir, "digest")
    return tiles.select("tile_id", hashing.digest_bytes("digest").alias("signature"))


def signature_bands(
    spark: SparkSession, data_dir: str, band_counts: tuple[int, ...] = (4, 3)
) -> DataFrame:
    """Split the signatures into bands, by default for one band count that divides 128 and one that doesn't.

    Returns `tile_id`, `band_count`, `band` and `band_values`. Leftover bits are dropped.
    """
    tiles = inputs.load_catalog_tiles(spark, data_dir, "signature")
    tiles = tiles.withColumn("band_count", explode(lit(list(band_counts))))
    return lsh.split_bands(tiles, "band_count").select(
        "tile_id", "band_count", "band", hashing.bit_array("bits").alias("band_values")
    )


def band_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each tile's band bits, grouped by band, and count the bit patterns in each band.

    A frequent pattern indicates duplicates or featureless terrain. Writes `band_members` and returns
    `band`, `bits`, `tile_count` and `first_tile_id`.
    """
    members = lsh.band_members(inputs.load_catalog_tiles(spark, data_dir, "signature"))
    return lsh.count_band_patterns(
        publish(members, f"{resolve_output_folder(spark, output)}/band_members")
    )


def bucket_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bands: int = hashing.BANDS,
    buckets: int = hashing.BUCKETS,
) -> DataFrame:
    """Write the index with its settings, sorted so that lookups by band and bucket can skip most data.

    Returns `tile_id`, `band` and `bucket`. The stored `index` also has `band_count` and `bucket_count`.
    """
    index = lsh.build_sorted_index(
        inputs.load_catalog_tiles(spark, data_dir, "signature"), bands, buckets
    )
    return publish(index, f"{resolve_output_folder(spark, output)}/index").select(
        "tile_id", "band", "bucket"
    )


def stored_index_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Query the index at `output` with the newly delivered probe tiles, building it first if it is missing.

    The catalogue is not rehashed, and only the requested buckets are read. Returns `probe_id`,
    `candidate_id` and `shared_bands`.
    """
    output = resolve_output_folder(spark, output)
    if not versions(spark, f"{output}/index"):
        bucket_index(spark, data_dir, output)
    probes = inputs.filter_to_probes(
        inputs.load_delivered_tile_features(spark, data_dir), data_dir
    )
    return lsh.query_index(
        read_output(spark, f"{output}/index"), lsh.chunk_signatures(probes)
    )


def bucket_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index, listing the tiles in each bucket.

    Returns `band`, `bucket`, `tile_count` and the sorted `tile_ids`. Each list must fit in one row;
    `bucket_member_pages` has no such limit.
    """
    return lsh.bucket_members(
        lsh.build_index_entries(inputs.load_catalog_tiles(spark, data_dir, "signature"))
    )


def bucket_member_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate the tiles in each bucket, for catalogues whose largest buckets do not fit in one row.

    Returns `band`, `bucket`, the zero-based `page` and the sorted `tile_ids` on that page.
    """
    index = lsh.build_index_entries(
        inputs.load_catalog_tiles(spark, data_dir, "signature")
    )
    return lsh.paginate_buckets(index, page_size)


def probe_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each probe's buckets, separating exact band matches from hash collisions.

    Returns `probe_id`, `band`, `bucket`, the bucket's `tile_count`, and the `equal_count` of those tiles
    whose band bits equal the probe's. Both counts include the probe.
    """
    tiles = inputs.materialize_catalog(spark, data_dir, "signature")
    return lsh.get_probe_bucket_stats(tiles, inputs.filter_to_probes(tiles, data_dir))


def probe_candidate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each probe's candidates into one sorted list, including the probe itself.

    Returns `probe_id`, `candidate_count` and `candidates`. Each list must fit in one row; the
    `candidates` table of `ranked_neighbours` has no such limit.
    """
    tiles = inputs.materialize_catalog(spark, data_dir, "signature")
    return lsh.collect_candidate_sets(
        lsh.find_lsh_candidates(tiles, inputs.filter_to_probes(tiles, data_dir))
    )


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates that the index would return for each tile if it were a probe.

    Returns `tile_id`, the exact `candidate_count` including the tile itself, and `in_range` for 10 to 30.
    """
    counts = lsh.count_candidates(
        inputs.load_catalog_tiles(spark, data_dir, "signature")
    )
    return counts.select("tile_id", "candidate_count", tuning.in_range())
