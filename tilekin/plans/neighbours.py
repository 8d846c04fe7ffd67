"""Jobs that compute distances between catalogue tiles without using the index."""

from pyspark.sql import DataFrame, SparkSession

from tilekin.operators import ranking
from tilekin.operators.neighbour_graph import neighbour_graph
from tilekin.plans import inputs
from tilekin.sources.tables import read_table


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the pairs in `tile_pairs` by ten-dimensional embedding distance, and rank them per probe.

    Pairs with an unknown tile are dropped, and a reversed pair counts separately. Returns `probe_id`,
    `candidate_id`, `distance` and `rank`.
    """
    pairs = read_table(spark, data_dir, "tile_pairs")
    scored = ranking.compute_pair_distances(
        pairs, inputs.materialize_catalog_embeddings(spark, data_dir)
    )
    return ranking.rank_candidates(scored)


def exact_nearest_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each probe's 20 exact nearest neighbours over all features, as ground truth for the index.

    Returns `probe_id`, `rank`, `neighbour_id` and `squared_distance`. Ties are broken by ascending id.
    """
    tiles = inputs.materialize_catalog(spark, data_dir, "vector")
    return ranking.find_nearest_by_features(
        tiles, inputs.filter_to_probes(tiles, data_dir)
    )


def embedding_nearest_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each probe's 20 nearest neighbours by ten-dimensional embedding, regardless of shared buckets.

    This finds weaker similarities than the index can. Returns `probe_id`, `rank`, `neighbour_id` and
    `distance`.
    """
    tiles = inputs.materialize_catalog_embeddings(spark, data_dir)
    return ranking.find_nearest_by_embedding(
        tiles, inputs.filter_to_probes(tiles, data_dir)
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each probe's distances to the catalogue, to help choose a similarity threshold.

    Returns `probe_id`, `percentile` (1, 5, 25, 50 and 90), the `tile_count` of other tiles and the
    `distance`, whose rank error is at most 0.05% of that count.
    """
    tiles = inputs.materialize_catalog_embeddings(spark, data_dir)
    return ranking.compute_distance_quantiles(
        tiles, inputs.filter_to_probes(tiles, data_dir)
    )


def approx_neighbour_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every tile in the catalogue.

    Distances are exact, but a few of the farthest neighbours may be missed. Returns `tile_id`, `rank`,
    `neighbour_id` and `distance`.
    """
    return neighbour_graph(inputs.materialize_catalog_embeddings(spark, data_dir))
