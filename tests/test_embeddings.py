"""Tests for PCA and the neighbour search and clustering built on its embeddings."""

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import SvdSpace
from tests.comparisons import as_rows, assert_valid_embeddings
from tilekin.functions.arrow import matrix_to_lists
from tilekin.functions.vectors import pack_matrix
from tilekin.operators import approximate_pca, clusters, group_pca, pca, stats
from tilekin.operators.basis import Basis
from tilekin.operators.neighbour_graph import neighbour_graph
from tilekin.operators.skew import SLICE_LIMIT_SETTING
from tilekin.session import materialize, clone_session


def assign_tile_ids(matrix: np.ndarray) -> dict:
    return {f"t{i:05}": row for i, row in enumerate(matrix)}


def make_packed_df(spark, features: np.ndarray, num_partitions: int = 4):
    table = pa.table(
        {"tile_id": list(assign_tile_ids(features)), "vector": pack_matrix(features)}
    )
    return materialize(spark.createDataFrame(table).repartition(num_partitions))


def make_points_df(spark, points: np.ndarray, num_partitions: int = 4):
    table = pa.table(
        {"tile_id": list(assign_tile_ids(points)), "embedding": matrix_to_lists(points)}
    )
    return materialize(spark.createDataFrame(table).repartition(num_partitions))


def random_features(num_rows: int, num_features: int) -> np.ndarray:
    """Generate random ternary features, whose flat spectrum is the worst case for every PCA method."""
    return np.random.default_rng(num_rows).integers(
        -1, 2, (num_rows, num_features), np.int8
    )


def test_constant_feature_has_zero_z_score(spark):
    standardized_df = stats.standardize(
        make_packed_df(spark, np.array([[-1, 1], [1, 1]]))
    )
    assert sorted(row.z for row in standardized_df.collect()) == [[-1, 0], [1, 0]]


def test_standardize_supports_real_valued_vectors(spark):
    df = spark.createDataFrame(
        [("a", [1.0, 0.7]), ("b", [3.0, 0.7])], ["tile_id", "vector"]
    )
    assert sorted(stats.standardize(df).collect()) == [("a", [-1, 0]), ("b", [1, 0])]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_svd_by_group_supports_real_valued_vectors(request, session):
    values = np.random.default_rng(0).normal(size=(60, 20))
    table = pa.table(
        {
            "id": np.arange(60),
            "label": np.arange(60) % 2,
            "vector": matrix_to_lists(values),
        }
    )
    actual = group_pca.svd_by_group(
        request.getfixturevalue(session).createDataFrame(table), "label"
    ).collect()
    for label in (0, 1):
        group_rows = [
            (*row, np.linalg.norm(row.embedding))
            for row in actual
            if row.label == label
        ]
        assert_valid_embeddings(
            group_rows, SvdSpace({i: values[i] for i in range(label, 60, 2)})
        )


def test_pca_model_is_independent_of_partitioning(spark, cramped_spark):
    features = random_features(300, 200)
    first = pca.fit_pca(make_packed_df(spark, features, 1))
    second = pca.fit_pca(make_packed_df(cramped_spark, features, 7))
    assert first.to_row() == second.to_row()
    assert np.allclose(
        first.singular_values, SvdSpace(assign_tile_ids(features)).values, rtol=1e-12
    )
    assert (first.loadings.max(axis=1) >= -first.loadings.min(axis=1)).all()


def test_reloaded_model_produces_unit_and_scaled_embeddings(spark, tmp_path):
    vectors_df = make_packed_df(spark, random_features(40, 180))
    fitted = pca.fit_pca(vectors_df, k=3)
    fitted.save(spark, str(tmp_path))
    basis = Basis.load(spark, str(tmp_path))
    embeddings = np.array(
        vectors_df.select(basis.embed(), basis.embed(scale="scores")).collect()
    )
    assert basis.to_row() == fitted.to_row()
    assert np.allclose(embeddings[:, 0].T @ embeddings[:, 0], np.eye(3))
    assert np.allclose(embeddings[:, 0] * basis.singular_values, embeddings[:, 1])


@pytest.mark.parametrize("rows", [1, 3, 700])
def test_batch_embeddings_are_zero_padded_beyond_rank(spark, rows):
    features = random_features(rows, 300)
    actual = as_rows(
        group_pca.svd_by_batch(make_packed_df(spark, features), batches=1).toArrow()
    )
    assert {row[2] for row in actual} == {min(rows - 1, 10)}
    assert_valid_embeddings(
        [(*row, np.linalg.norm(row[-1])) for row in actual],
        SvdSpace(assign_tile_ids(features)),
    )


def test_large_batch_embeddings_are_valid_with_and_without_broadcast(
    spark, cramped_spark, monkeypatch
):
    def compute_embeddings(session) -> list[tuple]:
        return sorted(
            as_rows(
                group_pca.svd_by_batch(
                    make_packed_df(session, features), batches=3
                ).toArrow()
            )
        )

    # The two nine-row batches count as large; the eight-row batch does not.
    features = random_features(26, 300)
    shuffle_rows = compute_embeddings(cramped_spark)
    monkeypatch.delattr(group_pca, "paired_blocks")
    for rows in (
        shuffle_rows,
        compute_embeddings(clone_session(spark, {SLICE_LIMIT_SETTING: "8"})),
    ):
        assert [row[1] for row in rows] == [i % 3 for i in range(26)]
        for batch in range(3):
            space = SvdSpace(dict(list(assign_tile_ids(features).items())[batch::3]))
            assert_valid_embeddings(
                [(*row, np.linalg.norm(row[-1])) for row in rows[batch::3]], space
            )


@pytest.mark.parametrize(
    "fit", [approximate_pca.fit_randomized, approximate_pca.fit_merged_batches]
)
def test_approximate_pca_is_near_optimal_on_random_features(spark, fit):
    features = random_features(2500, 600)
    explained_variance = (
        fit(make_packed_df(spark, features)).singular_values ** 2
    ).sum()
    assert (
        0.99
        <= explained_variance / (SvdSpace(assign_tile_ids(features)).values ** 2).sum()
        <= 1
    )


def captured_share(basis: Basis, features: np.ndarray) -> float:
    space = SvdSpace(assign_tile_ids(features))
    return ((space.z @ basis.loadings.T) ** 2).sum() / (space.values**2).sum()


def test_merging_large_batches_retains_variance_on_flat_spectrum(spark):
    features = random_features(6000, 600)
    assert (
        captured_share(
            approximate_pca.fit_merged_batches(
                make_packed_df(spark, features), batches=4
            ),
            features,
        )
        >= 0.95
    )


def test_merged_basis_degrades_with_random_batch_summaries(spark, monkeypatch):
    def make_random_summary(matrix: np.ndarray, k: int) -> np.ndarray:
        return 100 * np.random.default_rng(len(matrix)).normal(size=matrix[:k].shape)

    monkeypatch.setattr(approximate_pca, "leading_rows", make_random_summary)
    features = random_features(500, 600)
    assert (
        captured_share(
            approximate_pca.fit_merged_batches(make_packed_df(spark, features)),
            features,
        )
        < 0.5
    )


@pytest.mark.parametrize(
    ("options", "recall"), [({"thoroughness": 1.0}, 1.0), ({}, 0.97)]
)
def test_neighbour_graph_finds_neighbours_across_cells(
    spark, monkeypatch, options, recall
):
    monkeypatch.setattr("tilekin.operators.neighbour_graph._FAN_OUT", 6)
    session = spark.newSession()
    session.conf.set("spark.tilekin.maxSliceRows", "60")
    points = np.random.default_rng(0).normal(size=(2000, 10))
    graph = (
        neighbour_graph(make_points_df(session, points), **options)
        .orderBy("tile_id", "rank")
        .toArrow()
    )
    distances = graph["distance"].to_numpy().reshape(len(points), 20)
    kth_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[20] for point in points]
    )
    assert (distances <= kth_distances[:, None] + 1e-12).mean() >= recall


def test_clustering_converges_and_is_independent_of_partitioning(spark):
    points = np.random.default_rng(0).normal(size=(1500, 3)) / 40
    first, second = (
        sorted(clusters.cluster_tiles(make_points_df(spark, points, n), 4).collect())
        for n in (1, 5)
    )
    labels = np.array([row.cluster_id for row in first])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert first == second
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99


def test_empty_cluster_is_reseeded_from_a_point(spark, monkeypatch):
    monkeypatch.setattr(
        clusters, "_seed", lambda points, weights, count: np.zeros((count, 2))
    )
    points = np.array([[0.1, 0.0], [0.1, 0.01], [-0.5, 0.0], [0.0, 0.6]])
    labels = [
        row.cluster_id
        for row in sorted(
            clusters.cluster_tiles(make_points_df(spark, points), 3).collect()
        )
    ]
    assert labels[0] == labels[1] and sorted(labels[1:]) == [0, 1, 2]
