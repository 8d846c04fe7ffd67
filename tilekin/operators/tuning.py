"""Tune LSH index configs by measuring candidate volume, bucket skew and candidate quality.

A config is a row of `config_id`, `band_count` and `bucket_count`. A null bucket count means that
bands must match exactly. Tiles with identical signatures behave the same under every config, so they
are deduplicated and weighted by their count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    conv,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tilekin.functions import arrow, hashing
from tilekin.functions.hashing import BANDS, BUCKETS, SIGNATURE_BITS
from tilekin.functions.vectors import differing
from tilekin.operators import lsh
from tilekin.operators.ranking import join_pair_tiles
from tilekin.operators.skew import scan_for_probes, skew_join
from tilekin.session import materialize

# Target number of candidates per probe, and the acceptable range.
TARGET_CANDIDATES = 20
MIN_CANDIDATES = 10
MAX_CANDIDATES = 30

_HASH_VALUES = 16 * 255 + 1
_TILES_PER_SAMPLE_GROUP = 2048
_SAMPLE_PAIRS = 1_000_000
_MIN_SAMPLE_PARTNERS = 8


def in_range(count_col: str = "candidate_count") -> Column:
    """Return an `in_range` column that is true when the candidate count is in the acceptable range."""
    return col(count_col).between(MIN_CANDIDATES, MAX_CANDIDATES).alias("in_range")


def config_status() -> Column:
    """Return the validation status of a config: `ok`, or the name of the first failed check."""
    return (
        when(
            ~col("band_count").between(1, SIGNATURE_BITS).eqNullSafe(True),
            "bad_band_count",
        )
        .when(col("bucket_count") <= 0, "bad_bucket_count")
        .otherwise("ok")
    )


def get_valid_configs(configs: DataFrame) -> DataFrame:
    """Return the configs that pass validation."""
    return configs.filter(config_status() == "ok")


def get_rejected_configs(configs: DataFrame) -> DataFrame:
    """Return the configs that fail validation, with the reason in `status`."""
    return configs.withColumn("status", config_status()).filter("status != 'ok'")


def tune_lsh(tiles: DataFrame, probes: DataFrame, configs: DataFrame) -> DataFrame:
    """Return `candidate_count` per config and probe, with `is_best` flagging the recommended config.

    The best config has the most probes in range. Ties go to the smallest total deviation from the target.
    """
    counts = materialize(
        _count_candidates(tiles, probes, configs).select("*", in_range())
    )
    scores = counts.groupBy("config_id").agg(
        count_if("in_range").alias("hits"),
        F.sum(F.abs(col("candidate_count") - TARGET_CANDIDATES)).alias("miss"),
    )
    best = scores.orderBy(desc("hits"), "miss", "config_id").take(1)
    return counts.withColumn(
        "is_best", col("config_id").isin([row.config_id for row in best])
    )


def compute_lsh_recall(
    tiles: DataFrame, probes: DataFrame, configs: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Compute recall per config and probe against ground-truth `neighbours` (`probe_id`, `neighbour_id`)."""
    signatures = tiles.select(col("tile_id").alias("neighbour_id"), "signature")
    ground_truth = (
        skew_join(signatures, materialize(neighbours), "neighbour_id")
        .groupBy(col("probe_id").alias("tile_id"))
        .agg(collect_list("signature").alias("wanted"))
    )
    pairs = _find_candidates_by_config(
        tiles, probes.join(ground_truth, "tile_id"), configs, "wanted"
    )
    true_positives = size("probe_wanted") - size(
        array_remove("probe_wanted", col("signature"))
    )
    counts = pairs.groupBy("config_id", "probe_id").agg(
        (F.sum("tiles") - 1).alias("retrieved"),
        F.sum(true_positives).cast("int").alias("found"),
        F.max(size("probe_wanted")).alias("wanted"),
    )
    metrics = {
        "recall": col("found") / col("wanted"),
        "hit_share": try_divide("found", "retrieved"),
    }
    return counts.withColumns(metrics).drop("wanted")


def compute_bucket_load(tiles: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute the non-empty bucket count, largest bucket size and total pair count per config and band."""
    keyed = _build_keys_by_config(
        _count_tiles_by_signature(tiles), configs, _collect_band_counts(configs)
    )
    entries = keyed.select(
        "config_id", "tiles", posexplode("keys").alias("band", "key")
    )
    bucket_sizes = entries.groupBy("config_id", "band", "key").agg(
        F.sum("tiles").alias("size")
    )
    return bucket_sizes.groupBy("config_id", "band").agg(
        count("*").alias("used_buckets"),
        F.max("size").alias("largest_bucket"),
        F.sum(expr("size * (size - 1) div 2")).alias("pair_count"),
    )


def estimate_candidate_volume(tiles: DataFrame, configs: DataFrame) -> DataFrame:
    """Estimate the number of `candidate_pairs` among `all_pairs` of tiles for each config.

    Tiles are hashed into random groups, and each is compared with the same number of other tiles in
    its group. Sampling at least a million pairs keeps the standard error at or below about 0.0005 of
    all pairs. The count is exact for up to a thousand tiles.
    """
    tiles = materialize(tiles.select(xxhash64("tile_id").alias("draw"), "signature"))
    tile_count = tiles.count()
    all_pairs = lit(math.comb(tile_count, 2)).cast("bigint").alias("all_pairs")
    if tile_count < 2:
        return configs.select(
            "config_id", all_pairs, all_pairs.alias("candidate_pairs")
        )
    pairs_per_tile = max(_MIN_SAMPLE_PARTNERS, math.ceil(_SAMPLE_PAIRS / tile_count))

    def count_collisions(group: pa.Table) -> pa.Table:
        keys = np.ascontiguousarray(
            arrow.lists_to_matrix(group.sort_by("draw")["keys"]).T
        )
        shifts = range(1, min(pairs_per_tile + 1, group.num_rows))
        collisions = sum(
            (keys == np.roll(keys, shift, axis=1)).any(axis=0).sum() for shift in shifts
        )
        comparisons = group.num_rows * len(shifts)
        return pa.table(
            {
                "config_id": group["config_id"][:1],
                "hits": [collisions],
                "tried": [comparisons],
            }
        )

    keyed = _build_keys_by_config(tiles, configs, _collect_band_counts(configs))
    group = pmod("draw", lit(math.ceil(tile_count / _TILES_PER_SAMPLE_GROUP))).alias(
        "group"
    )
    keys = transform("keys", lambda key: xxhash64(key)).alias("keys")
    group_counts = (
        keyed.select("config_id", group, "draw", keys)
        .groupBy("config_id", "group")
        .applyInArrow(count_collisions, "config_id bigint, hits bigint, tried bigint")
    )
    estimate = F.round(F.sum("hits") / F.sum("tried") * all_pairs).cast("bigint")
    return group_counts.groupBy("config_id").agg(
        all_pairs, estimate.alias("candidate_pairs")
    )


def select_adaptive_bands(
    tiles: DataFrame, probes: DataFrame, max_bands: int = 64
) -> DataFrame:
    """Select the smallest `band_count` per probe whose exact band matches yield enough candidates.

    Short bands match almost every tile, so joining on them would approach a cross join. Instead, a single
    scan tests every band count with bit masks and keeps only the counts.
    """
    masks, layouts = _build_band_masks(max_bands)

    def count_matches(
        tile_batch: pa.RecordBatch, probe_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        words = _pack_signatures(tile_batch["signature"])
        weights = tile_batch["tiles"].to_numpy()
        counts = []
        for probe in _pack_signatures(probe_batch["signature"]):
            diff_bits = words ^ probe
            band_matches = (
                (diff_bits[:, :1] & masks[:, 0]) | (diff_bits[:, 1:] & masks[:, 1])
            ) == 0
            counts.append(weights @ (band_matches.astype(np.float32) @ layouts > 0))
        yield pa.record_batch(
            {
                "probe_id": probe_batch["tile_id"],
                "counts": arrow.matrix_to_lists(np.array(counts)),
            }
        )

    partial_counts = scan_for_probes(
        _count_tiles_by_signature(tiles),
        probes.select("tile_id", "signature"),
        count_matches,
        "probe_id string, counts array<bigint>",
    )
    totals = (
        partial_counts.select("probe_id", posexplode("counts").alias("place", "count"))
        .groupBy("probe_id", (col("place") + 1).alias("band_count"))
        .agg(F.sum("count").alias("candidate_count"))
    )
    is_eligible = (col("candidate_count") >= MIN_CANDIDATES) | (
        col("band_count") == max_bands
    )
    min_bands = F.min(struct("band_count", "candidate_count")).alias("least")
    selected = (
        totals.filter(is_eligible)
        .groupBy("probe_id")
        .agg(min_bands)
        .select("probe_id", "least.*")
    )
    return selected.select("*", in_range())


def compute_collision_curve(
    tiles: DataFrame, pairs: DataFrame, bands: int = BANDS, buckets: int = BUCKETS
) -> DataFrame:
    """Count LSH collisions among `pairs`, binned by differing feature count rounded down to a power of two."""
    keyed = tiles.select(
        "tile_id",
        "vector",
        array([_word(substring("signature", start, 64)) for start in (1, 65)]).alias(
            "words"
        ),
        hashing.band_keys("signature", bands, buckets=None).alias("patterns"),
        hashing.band_keys("signature", bands, buckets).alias("places"),
    )
    joined = join_pair_tiles(
        pairs.filter("probe_id != candidate_id"), materialize(keyed)
    )
    hamming_distance = expr(
        "bit_count(words[0] ^ probe_words[0]) + bit_count(words[1] ^ probe_words[1])"
    )
    pair_metrics = joined.select(
        differing("vector", "probe_vector").alias("differing"),
        (SIGNATURE_BITS - hamming_distance).alias("equal_bits"),
        arrays_overlap("patterns", "probe_patterns").alias("equal_band"),
        arrays_overlap("places", "probe_places").alias("is_candidate"),
    )
    highest_bit = expr("differing & shiftleft(1, length(bin(differing)) - 1)")
    return pair_metrics.groupBy(highest_bit.alias("differing_from")).agg(
        count("*").alias("pair_count"),
        avg("equal_bits").alias("mean_equal_bits"),
        count_if("equal_band").alias("equal_band_pairs"),
        count_if("is_candidate").alias("candidate_pairs"),
    )


def _count_tiles_by_signature(tiles: DataFrame) -> DataFrame:
    return tiles.groupBy("signature").agg(count("*").alias("tiles"))


def _collect_band_counts(configs: DataFrame) -> list[int]:
    """Collect the distinct band counts to the driver. Valid configs have at most 128 of them."""
    return configs.agg(sort_array(collect_set("band_count"))).first()[0]


def _build_keys_by_config(
    signatures: DataFrame, configs: DataFrame, band_counts: list[int]
) -> DataFrame:
    """Return one row per input row and config, with join `keys` that only match within that config.

    Bands are hashed once per band count, regardless of how many configs share it.
    """

    def build_key(bits: Column, band: Column) -> Column:
        bucket = col("hashes")[band] % col("bucket_count")
        return concat_ws(":", "config_id", band, coalesce(bucket.cast("string"), bits))

    hashed = (
        signatures.withColumn(
            "band_count", explode(lit(band_counts).cast("array<int>"))
        )
        .withColumn("bands", hashing.band_bits("signature", "band_count"))
        .withColumn("hashes", hashing.band_hashes("signature", "band_count"))
    )
    with_configs = skew_join(hashed, configs, "band_count")
    return with_configs.select(
        *signatures.columns, "config_id", transform("bands", build_key).alias("keys")
    )


def _count_candidates(
    tiles: DataFrame, probes: DataFrame, configs: DataFrame
) -> DataFrame:
    """Compute `candidate_count` per config and probe in a single scan.

    With short bands a probe matches almost every tile many times, so pairs are never materialized as rows.
    """
    # Buckets beyond the number of possible band hashes have no effect, so cap them to bound the distinct layouts.
    buckets = expr(
        f"nvl2(bucket_count, least(bucket_count, {_HASH_VALUES}), 0) AS buckets"
    )
    config_layouts = configs.select(
        "config_id", struct("band_count", buckets).alias("layout")
    )
    layouts = [
        tuple(layout) for layout in config_layouts.agg(collect_set("layout")).first()[0]
    ]

    def count_matches(
        tile_batch: pa.RecordBatch, probe_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        bits = np.vstack(
            [
                arrow.bytes_to_matrix(batch["signature"])
                for batch in (probe_batch, tile_batch)
            ]
        )
        band_codes = {
            bands: hashing.band_codes(bits, bands)
            for bands in {bands for bands, _ in layouts}
        }
        for bands, buckets in layouts:
            patterns, hashes = band_codes[bands]
            matched = np.zeros((probe_batch.num_rows, tile_batch.num_rows), bool)
            for keys in np.ascontiguousarray(
                (hashes % buckets if buckets else patterns).T
            ):
                matched |= (
                    keys[: probe_batch.num_rows, None] == keys[probe_batch.num_rows :]
                )
            layout_columns = (
                np.full(probe_batch.num_rows, value, np.int32)
                for value in (bands, buckets)
            )
            columns = [
                probe_batch["tile_id"],
                *layout_columns,
                matched @ tile_batch["tiles"].to_numpy(),
            ]
            yield pa.record_batch(
                columns, names=["probe_id", "band_count", "buckets", "tiles"]
            )

    schema = "probe_id string, band_count int, buckets int, tiles bigint"
    partial_counts = scan_for_probes(
        _count_tiles_by_signature(tiles),
        probes.select("tile_id", "signature"),
        count_matches,
        schema,
    )
    totals = partial_counts.groupBy(
        struct("band_count", "buckets").alias("layout"), "probe_id"
    ).agg(F.sum("tiles").alias("candidate_count"))
    return skew_join(totals, config_layouts, "layout").select(
        "config_id", "probe_id", "candidate_count"
    )


def _find_candidates_by_config(
    tiles: DataFrame, probes: DataFrame, configs: DataFrame, *probe_columns: str
) -> DataFrame:
    """Return one row per config, probe and candidate `signature`, with the signature's tile count in `tiles`."""
    band_counts = _collect_band_counts(configs)
    tile_keys = _build_keys_by_config(
        _count_tiles_by_signature(tiles), configs, band_counts
    )
    probe_keys = _build_keys_by_config(
        probes.select("tile_id", "signature", *probe_columns), configs, band_counts
    )
    pairs = lsh.join_candidates_on_keys(
        tile_keys, probe_keys.drop("signature", "config_id")
    )
    return pairs.withColumnRenamed("probe_tile_id", "probe_id")


def _pack_signatures(signatures: pa.Array) -> np.ndarray:
    return np.packbits(arrow.bytes_to_matrix(signatures) == ord("1"), axis=1).view(
        np.uint64
    )


def _build_band_masks(max_bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit mask of each distinct band, and a matrix indicating which masks each band count uses."""
    layouts = [
        {(SIGNATURE_BITS // bands, band) for band in range(bands)}
        for bands in range(1, max_bands + 1)
    ]
    spans = sorted(set().union(*layouts))
    bits = np.array(
        [np.arange(SIGNATURE_BITS) // width == band for width, band in spans]
    )
    membership = np.array(
        [[span in layout for layout in layouts] for span in spans], np.float32
    )
    return np.packbits(bits, axis=1).view(np.uint64), membership


def _word(bits: Column) -> Column:
    return conv(bits, 2, -10).cast("bigint")
