"""Locality-sensitive hashing (LSH) index: banding, bucketing and candidate generation.

These operators take `tiles` with one row per `tile_id` and a `signature`. With a bucket count,
unrelated tiles collide by chance (3% of all pairs under the default settings), so candidate lists
grow with the catalogue. `buckets=None` matches on equal bands only and suits large catalogues.

With `multi_probe`, a probe also matches bands at Hamming distance 1 from its own. This adds lookups
without growing the index, and helps when similar tiles have similar signatures, as with projections.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tilekin.functions import arrow, hashing
from tilekin.functions.hashing import BANDS, BUCKETS
from tilekin.operators.ordering import sort_globally, collect_sorted_pages
from tilekin.operators.skew import prefilter_by_keys, skew_join, get_slice_row_limit
from tilekin.session import materialize

PAGE_SIZE = 1000

_MAX_FILTER_KEYS = 4096


def chunk_signatures(vectors: DataFrame, kind: str = "chunks") -> DataFrame:
    """Add the `signature` of each packed `vector`, reusing an existing column for the default `kind`."""
    if kind == "chunks" and "signature" in vectors.columns:
        return vectors
    return arrow.with_column_from_wide(
        vectors, "vector", "signature", hashing.compute_signature("vector", kind)
    )


def split_bands(tiles: DataFrame, bands: str | int = BANDS) -> DataFrame:
    """Explode signatures into one row per tile and `band`, with the band's `bits`."""
    bits = hashing.band_bits("signature", bands)
    return tiles.select("*", posexplode(bits).alias("band", "bits"))


def band_members(tiles: DataFrame, bands: int = BANDS) -> DataFrame:
    """Return every tile's `bits`, sorted by `band`. Rows are not aggregated, as each band holds all tiles."""
    return sort_globally(
        split_bands(tiles, bands).drop("signature"), "band", "bits", "tile_id"
    )


def count_band_patterns(members: DataFrame) -> DataFrame:
    """Return the `tile_count` and `first_tile_id` of each distinct `bits` pattern per `band`."""
    patterns = members.groupBy("band", "bits")
    return patterns.agg(
        count("*").alias("tile_count"), F.min("tile_id").alias("first_tile_id")
    )


def hash_bands(bands: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add each band's `bucket`."""
    return bands.withColumn("bucket", hashing.band_bucket("bits", buckets))


def build_index_entries(
    tiles: DataFrame, bands: int = BANDS, buckets: int = BUCKETS
) -> DataFrame:
    """Build the index entries (`tile_id`, `band`, `bucket`) without a shuffle."""
    return hash_bands(split_bands(tiles, bands), buckets).select(
        "tile_id", "band", "bucket"
    )


def build_sorted_index(
    tiles: DataFrame, bands: int = BANDS, buckets: int = BUCKETS
) -> DataFrame:
    """Build the index entries with their settings, sorted so lookups by band and bucket can skip data."""
    entries = sort_globally(
        build_index_entries(tiles, bands, buckets), "band", "bucket", "tile_id"
    )
    return entries.withColumns({"band_count": lit(bands), "bucket_count": lit(buckets)})


def query_index(index: DataFrame, probes: DataFrame) -> DataFrame:
    """Find LSH candidates in an index from `build_sorted_index`, using its settings. Probes need not be indexed."""
    settings = index.select("band_count", "bucket_count").first() or (BANDS, BUCKETS)
    join_key = struct("band", "bucket").alias("place")
    probe_entries = materialize(
        build_index_entries(probes, *settings).select(
            col("tile_id").alias("probe_id"), join_key
        )
    )
    # Safe to collect: a bucket is a sum of 16 bytes modulo the bucket count, so there are at most 4,081.
    probe_buckets = probe_entries.agg(collect_set("place.bucket")).first()[0]
    entries = index.filter(col("bucket").isin(probe_buckets)).select(
        col("tile_id").alias("candidate_id"), join_key
    )
    pairs = skew_join(entries, probe_entries, "place").groupBy(
        "probe_id", "candidate_id"
    )
    return pairs.agg(count("*").cast("int").alias("shared_bands"))


def with_join_keys(
    tiles: DataFrame,
    bands: int = BANDS,
    buckets: int | None = BUCKETS,
    kind: str = "chunks",
    multi_probe: bool = False,
) -> DataFrame:
    """Replace `signature` with `keys`, the tile's join keys in band order."""
    keys = hashing.band_keys("signature", bands, buckets, kind, multi_probe)
    return tiles.withColumn("keys", keys).drop("signature")


def explode_keys(df: DataFrame, prefix: str = "") -> DataFrame:
    """Explode `keys` into one row per `key`, and add `prefix` to all other column names."""
    prefixed_columns = (col(name).alias(prefix + name) for name in df.columns)
    # A plain explode would make Spark add a filter for empty arrays that hashes every band again.
    return df.select(*prefixed_columns, explode(concat("keys")).alias("key"))


def deduplicate_pairs(matches: DataFrame) -> DataFrame:
    """Keep only the row for each pair's first shared band, and add `shared_bands`.

    Both sides carry all their keys, so duplicates are detected without another shuffle.
    """
    shared_keys = array_intersect("keys", "probe_keys")
    deduplicated = matches.filter(get(shared_keys, 0).eqNullSafe(col("key")))
    return deduplicated.withColumn("shared_bands", size(shared_keys)).drop(
        "key", "keys", "probe_keys"
    )


def join_candidates_on_keys(tiles: DataFrame, probes: DataFrame) -> DataFrame:
    """Return one row per probe and tile that share any of their `keys`. Probe columns are prefixed `probe_`."""
    probe_keys = materialize(explode_keys(probes, "probe_"))
    return deduplicate_pairs(skew_join(explode_keys(tiles), probe_keys, "key"))


def prefilter_by_probe_keys(
    tiles: DataFrame,
    probes: DataFrame,
    bands: int = BANDS,
    buckets: int | None = BUCKETS,
    kind: str = "chunks",
    multi_probe: bool = False,
) -> DataFrame:
    """Filter out tiles that share no key with any probe, without a shuffle, if there are few probe keys.

    This does not change the result of `find_lsh_candidates`, but skips any preceding work for those tiles.
    """
    max_probes = get_slice_row_limit(probes, _MAX_FILTER_KEYS) // (
        bands + multi_probe * hashing.SIGNATURE_BITS
    )
    probe_rows = with_join_keys(
        probes.select("signature"), bands, buckets, kind, multi_probe
    ).take(max_probes + 1)
    if len(probe_rows) > max_probes:
        return tiles
    probe_keys = sorted({key for row in probe_rows for key in row["keys"]})
    tile_keys = hashing.band_keys("signature", bands, buckets, kind)
    return tiles.filter(exists(tile_keys, lambda key: key.isin(probe_keys)))


def find_lsh_candidates(
    tiles: DataFrame,
    probes: DataFrame,
    bands: int = BANDS,
    buckets: int | None = BUCKETS,
    include_self: bool = True,
    kind: str = "chunks",
    multi_probe: bool = False,
) -> DataFrame:
    """Return `probe_id`, `candidate_id` and `shared_bands` for pairs that match in at least one band.

    Other columns of `tiles` are kept, and those of `probes` are kept with the prefix `probe_`.
    """
    settings = bands, buckets, kind
    pairs = join_candidates_on_keys(
        with_join_keys(tiles, *settings), with_join_keys(probes, *settings, multi_probe)
    )
    pairs = pairs.withColumnsRenamed(
        {"probe_tile_id": "probe_id", "tile_id": "candidate_id"}
    )
    return pairs if include_self else pairs.filter("probe_id != candidate_id")


def get_probe_bucket_stats(
    tiles: DataFrame, probes: DataFrame, bands: int = BANDS, buckets: int = BUCKETS
) -> DataFrame:
    """Return each probe's bucket per band, its `tile_count`, and the `equal_count` of tiles with equal bits."""

    def build_entries(df: DataFrame) -> DataFrame:
        bucketed = hash_bands(split_bands(df, bands), buckets)
        join_keys = {
            "place": struct("band", "bucket"),
            "pattern": struct("band", "bits"),
        }
        return bucketed.withColumns(join_keys)

    probe_entries = materialize(
        build_entries(probes).select(
            col("tile_id").alias("probe_id"), "place", "pattern"
        )
    )
    tile_entries = prefilter_by_keys(
        build_entries(tiles), probe_entries.select("place")
    )
    pattern_counts = materialize(
        tile_entries.groupBy("place", "pattern").agg(count("*").alias("equal_count"))
    )
    bucket_counts = pattern_counts.groupBy("place").agg(
        F.sum("equal_count").alias("tile_count")
    )
    stats = skew_join(
        skew_join(probe_entries, bucket_counts, "place"),
        pattern_counts.drop("place"),
        "pattern",
    )
    return stats.select("probe_id", "place.*", "tile_count", "equal_count")


def count_candidates(
    tiles: DataFrame, bands: int = BANDS, buckets: int | None = BUCKETS
) -> DataFrame:
    """Compute each tile's exact `candidate_count`, including itself, in time linear in the catalogue size."""
    tile_keys = materialize(
        with_join_keys(tiles.select("tile_id", "signature"), bands, buckets)
    )
    key_counts = materialize(tile_keys.groupBy("keys").agg(count("*").alias("tiles")))
    subsets = key_counts.select(
        "keys", "tiles", inline(hashing.band_subsets("keys", bands))
    )
    subset_counts = materialize(
        subsets.groupBy("subset").agg(F.sum("tiles").alias("sharing"))
    )
    candidate_counts = (
        skew_join(subsets, subset_counts, "subset")
        .groupBy("keys")
        .agg(F.sum(col("sign") * col("sharing")).alias("candidate_count"))
    )
    return skew_join(tile_keys, materialize(candidate_counts), "keys").drop("keys")


def bucket_members(index: DataFrame) -> DataFrame:
    """Build the inverted index: `tile_count` and the sorted `tile_ids` of each band and bucket."""
    return _collect_sorted_lists(
        index, ["band", "bucket"], "tile_id", "tile_count", "tile_ids"
    )


def paginate_buckets(index: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return `bucket_members` in numbered pages, which bounds the row size for large buckets."""
    pages = collect_sorted_pages(index, ["band", "bucket"], "tile_id", page_size)
    return pages.withColumnRenamed("items", "tile_ids")


def collect_candidate_sets(pairs: DataFrame) -> DataFrame:
    """Return the `candidate_count` and sorted `candidates` of each probe."""
    return _collect_sorted_lists(
        pairs, ["probe_id"], "candidate_id", "candidate_count", "candidates"
    )


def _collect_sorted_lists(
    df: DataFrame, group_by: Sequence[str], item_col: str, count_col: str, list_col: str
) -> DataFrame:
    """Sort and collect items in pages across the cluster, then concatenate each group's pages into one row.

    The final row must fit in a single task. For larger groups, use `collect_sorted_pages` directly.
    """
    pages = collect_sorted_pages(df, group_by, item_col, PAGE_SIZE)
    sorted_items = flatten(sort_array(collect_list(struct("page", "items")))["items"])
    return pages.groupBy(*group_by).agg(
        F.sum(size("items")).alias(count_col), sorted_items.alias(list_col)
    )
