"""Tests that product sums match whether vectors are shuffled into shards or multiplied per partition."""

import numpy as np

from tests.test_stored_indexes import make_terrain_tiles, make_packed_df, spy_on
from tilekin.operators import pca
from tilekin.operators.skew import SLICE_LIMIT_SETTING
from tilekin.session import materialize, clone_session


def test_large_partitions_are_multiplied_without_shuffling_vectors(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    session = clone_session(spark, {SLICE_LIMIT_SETTING: "20"})
    tiles = make_terrain_tiles(30 * cores, themes=3)
    shuffled_sums = (
        pca.product_sums(make_packed_df(spark, tiles))
        .selectExpr("panel", "md5(summary)")
        .collect()
    )

    shuffle_calls = spy_on(monkeypatch, pca, "_group_products")
    # Leave one partition empty.
    assigned_df = make_packed_df(session, tiles).selectExpr(
        "*", f"pmod(hash(tile_id), {cores}) AS place"
    )
    map_side_sums = pca.product_sums(
        materialize(assigned_df.repartitionById(cores + 1, "place"))
    )
    assert sorted(
        map_side_sums.selectExpr("panel", "md5(summary)").collect()
    ) == sorted(shuffled_sums)
    assert not shuffle_calls


def test_pca_on_float_vectors_with_large_mean_matches_with_and_without_shuffle(
    spark, monkeypatch
):
    def fit_model(num_partitions: int):
        df = session.range(0, 30 * cores, 1, num_partitions)
        return pca.fit_pca(
            df.selectExpr("array(1e9 + sin(id), cos(id), id % 7) AS vector"), k=2
        )

    cores = spark.sparkContext.defaultParallelism
    session = clone_session(spark, {SLICE_LIMIT_SETTING: "20"})
    shuffle_calls = spy_on(monkeypatch, pca, "_group_products")
    map_side_model = fit_model(cores)
    shuffled_model = fit_model(4 * cores)
    assert len(shuffle_calls) == 1
    for actual, expected in zip(
        map_side_model.to_row().columns, shuffled_model.to_row().columns
    ):
        assert np.allclose(actual[0].as_py(), expected[0].as_py(), rtol=1e-9, atol=1e-9)
