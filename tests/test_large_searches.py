"""Tests for searches with many probes or long shortlists, which compute distances within each shard."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from tests.comparisons import as_rows
from tests.test_index_upkeep import changes
from tests.test_stored_indexes import make_terrain_tiles, make_packed_df, spy_on
from tests.test_tolerant_groups import make_near_duplicates
from tilekin.functions import quantisation, shelves
from tilekin.operators import nearest_index, skew, vector_store
from tilekin.operators.nearest_index import SearchParams

TERRAIN_TILES = make_terrain_tiles(700, themes=12)
TILES = (
    {"water": np.zeros(4900, np.int8)}
    | TERRAIN_TILES
    | make_near_duplicates("copy", TERRAIN_TILES["t0"], 200)
)
PROBES = dict(itertools.islice(TILES.items(), 0, None, 2)) | {
    "t0": TERRAIN_TILES["t0"],
    "stranger": -TERRAIN_TILES["t3"],
}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Build a two-segment index with tile `t1` deleted."""
    base_index = nearest_index.build_index(
        make_packed_df(spark, TILES), str(tmp_path_factory.mktemp("index")), recall=0
    )
    return nearest_index.update_index(base_index, changes(spark, 5, {"t1": None}))


def search(index, effort: SearchParams) -> list[tuple]:
    neighbours_df = nearest_index.find_nearest_tiles(
        index, make_packed_df(index.spark, PROBES), effort=effort
    )
    return sorted(as_rows(neighbours_df.toArrow()))


def test_sharded_search_matches_pairwise_search_without_fetching_vectors_per_pair(
    index, monkeypatch
):
    monkeypatch.setattr(nearest_index, "_VECTOR_SHELF_ROWS", 40)
    monkeypatch.setattr(nearest_index, "_LEAST_VISITORS", 1)
    fetched_dfs = spy_on(monkeypatch, vector_store, "with_vectors")
    rows = search(index, SearchParams(lists=12, shortlist=30))
    assert sum(df.count() for df in fetched_dfs) <= len(TILES) + len(PROBES)
    monkeypatch.setattr(nearest_index, "_SMALL_SEARCH", 10**9)
    assert len(rows) == 20 * len(PROBES) and rows == search(
        index, SearchParams(lists=12, shortlist=30)
    )


def test_sharding_codes_preserves_shortlisted_entries(index, monkeypatch):
    pairwise_rows = search(index, SearchParams())
    monkeypatch.setattr(nearest_index, "_SMALL_SEARCH", 0)
    monkeypatch.setattr(nearest_index, "_CODE_SHELF_ROWS", 50)
    assert search(index, SearchParams()) == pairwise_rows
    monkeypatch.setattr(nearest_index, "_MARKS", 5)
    for row, baseline_row in zip(
        search(index, SearchParams()), pairwise_rows, strict=True
    ):
        assert row[:2] == baseline_row[:2] and row[3] <= baseline_row[3]


def test_streamed_rows_join_each_buffered_row_with_same_key_once(cramped_spark):
    def cross_join(block, batches):
        for batch in batches:
            pairs = itertools.product(block["a"].to_pylist(), batch["b"].to_pylist())
            yield pa.record_batch(list(zip(*pairs)), ["a", "b"])

    left_df = cramped_spark.range(80).selectExpr("nullif(id % 4, 3) AS key", "id AS a")
    right_df = cramped_spark.range(100).selectExpr(
        "nullif(id % 5, 0) AS key", "id AS b"
    )
    joined_df = skew.stream_past(
        left_df,
        right_df,
        "key",
        skew.SliceSizes(8, 8),
        cross_join,
        "a bigint, b bigint",
    )
    assert sorted(joined_df.collect()) == [
        (a, b) for a in range(80) for b in range(100) if 0 < a % 4 == b % 5 < 3
    ]


def test_nearest_lists_span_few_shards_regardless_of_list_count():
    def compute_mean_fan_out(num_lists: int) -> float:
        centroids = np.random.default_rng(0).normal(size=(num_lists, 3))
        sizes = np.full(num_lists, 10.0)
        shard_by_list = shelves.assign_shards_by_proximity(centroids, sizes, 500)
        assert np.bincount(shard_by_list, sizes).max() <= 510
        nearest_lists = np.argsort(
            quantisation.pairwise_squared_distances(centroids, centroids), axis=1
        )[:, :8]
        return np.mean(
            [len(set(shard_ids)) for shard_ids in shard_by_list[nearest_lists]]
        )

    assert compute_mean_fan_out(200) < 2.5 and compute_mean_fan_out(2000) < 2.5


def test_empty_lists_use_no_shard_capacity():
    centroids = np.random.default_rng(0).normal(size=(400, 3))
    sizes = np.where(centroids[:, 0] > 0, 10.0, 0)
    shard_sizes = np.bincount(
        shelves.assign_shards_by_proximity(centroids, sizes, 300), sizes
    )
    assert shard_sizes.max() <= 310 and np.count_nonzero(shard_sizes) == np.ceil(
        sizes.sum() / 300
    )
    assert not shelves.assign_shards_by_proximity(centroids, 0 * sizes, 300).any()


def test_probe_vectors_are_routed_only_to_shards_with_shortlisted_entries(
    index, monkeypatch
):
    monkeypatch.setattr(nearest_index, "_VECTOR_SHELF_ROWS", 40)
    search_space = nearest_index._Stock.whole(index)
    search_params = SearchParams(lists=30, shortlist=21)
    queries_df = vector_store.Questions.of(make_packed_df(index.spark, PROBES)).kinds
    list_by_vector = dict(
        vector_store.read_all_segments(index, "coded_lists")
        .select("kind", "list")
        .collect()
    )
    shard_by_list = search_space.vector_shelves().numbers
    shortlists_df = nearest_index._shortlists(search_space, queries_df, search_params)
    expected_routes = {
        (probe_key, shard_by_list[list_by_vector[vector_key]])
        for probe_key, vector_key in shortlists_df.collect()
    }
    actual_routes = []

    def record_routes(entries_df, probes_df, *args):
        if "probe_vector" in probes_df.columns:
            actual_routes.extend(probes_df.select("probe_kind", "shelf").collect())
        return skew.stream_past(entries_df, probes_df, *args)

    monkeypatch.setattr(nearest_index, "stream_past", record_routes)
    nearest_index._compute_distances_by_shard(
        search_space, queries_df, search_params, 22
    )
    assert (
        len(actual_routes) == len(expected_routes)
        and set(actual_routes) == expected_routes
    )
