"""Jobs that evaluate LSH index configurations on the catalogue before one is deployed."""

from pyspark.sql import DataFrame, SparkSession

from tilekin.operators import ranking, tuning
from tilekin.plans import inputs
from tilekin.sources.outputs import resolve_output_folder, publish
from tilekin.sources.tables import read_table


def lsh_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the LSH config that gives the most probes 10 to 30 candidates, and write the rejected configs.

    Returns `config_id`, `probe_id`, `candidate_count`, `in_range`, and `is_best`, which flags the rows of
    the selected config. Invalid configs are written to `rejected_settings`.
    """
    rejected = tuning.get_rejected_configs(read_table(spark, data_dir, "lsh_configs"))
    publish(rejected, f"{resolve_output_folder(spark, output)}/rejected_settings")
    tiles = inputs.materialize_catalog(spark, data_dir, "signature")
    probes = inputs.filter_to_probes(tiles, data_dir)
    return tuning.tune_lsh(
        tiles, probes, inputs.load_valid_lsh_configs(spark, data_dir)
    )


def bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the catalogue's bucket skew under each LSH config.

    Returns `config_id`, `band`, `used_buckets`, the size of the `largest_bucket`, and `pair_count`, the
    number of pairwise comparisons within buckets.
    """
    tiles = inputs.load_catalog_tiles(spark, data_dir, "signature")
    return tuning.compute_bucket_load(
        tiles, inputs.load_valid_lsh_configs(spark, data_dir)
    )


def lsh_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each LSH config's recall against the 20 exact nearest neighbours of each probe.

    Returns `config_id`, `probe_id`, the number of other tiles `retrieved`, the number of true neighbours
    `found`, `recall` (found / true neighbours) and the precision `hit_share` (found / retrieved).
    """
    tiles = inputs.materialize_catalog(spark, data_dir, "vector", "signature")
    probes = inputs.filter_to_probes(tiles, data_dir)
    ground_truth = ranking.find_nearest_by_features(tiles, probes)
    return tuning.compute_lsh_recall(
        tiles, probes, inputs.load_valid_lsh_configs(spark, data_dir), ground_truth
    )


def collision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the LSH collision probability falls as more features differ between two tiles.

    The pairs in `tile_pairs` are binned by powers of two. Returns `differing_from`, `pair_count`,
    `mean_equal_bits`, `equal_band_pairs` and `candidate_pairs`.
    """
    tiles = inputs.materialize_catalog(spark, data_dir, "vector", "signature")
    return tuning.compute_collision_curve(
        tiles, read_table(spark, data_dir, "tile_pairs")
    )


def adaptive_band_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increase each probe's band count, shortening its bands, until it has at least ten candidates.

    A single config rarely suits both common and rare terrain. Returns `probe_id`, the selected `band_count`
    (1 to 64), the resulting `candidate_count` from exact band matches, and `in_range`.
    """
    tiles = inputs.materialize_catalog(spark, data_dir, "signature")
    return tuning.select_adaptive_bands(tiles, inputs.filter_to_probes(tiles, data_dir))


def approx_candidate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many candidate pairs an all-pairs search would produce under each LSH config.

    Use it to check whether such a search is affordable. Returns `config_id`, the exact number of
    `all_pairs` and the estimated `candidate_pairs`.
    """
    tiles = inputs.load_catalog_tiles(spark, data_dir, "signature")
    return tuning.estimate_candidate_volume(
        tiles, inputs.load_valid_lsh_configs(spark, data_dir)
    )
