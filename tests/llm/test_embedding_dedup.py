"""Tests for the epsilon grid order join, checked against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    collect_sorted,
    embeddings,
    sort_rows,
    with_clashing_columns,
)
from tilekin.llm import embedding_dedup, grid_order, jobs
from tilekin.llm.embedding_dedup import (
    drop_similar_embeddings,
    group_similar_embeddings,
)


def all_pairs(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    ids, raw_vectors, labels = map(np.array, zip(*sorted(rows)))
    vectors = raw_vectors.astype(np.float32).astype(float)
    squared_norms = (vectors**2).sum(axis=1)
    cosines = vectors @ vectors.T / np.sqrt(np.outer(squared_norms, squared_norms))
    adjacency = (cosines >= threshold) & (labels[:, None] == labels)
    component = {}
    for start in range(len(ids)):
        stack = [start]
        while stack:
            if (row := stack.pop()) not in component:
                component[row] = int(ids[start])
                stack += np.flatnonzero(adjacency[row]).tolist()
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return sort_rows(
        (vec_id, degrees[i], component[i], vec_id == component[i])
        for i, vec_id in enumerate(ids.tolist())
    )


def make_clustered_vectors(count: int, dim: int, num_labels: int) -> list[tuple]:
    """Generate random vectors, clusters near the threshold, a chain, and many near and exact duplicates."""
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, dim))
    chunk = count // 6
    vectors[:chunk] = vectors[-8:][rng.integers(8, size=chunk)] + 0.14 * vectors[:chunk]
    angles = np.linspace(0, 3, chunk)[:, None]
    vectors[chunk : 2 * chunk] = (
        np.cos(angles) * vectors[-9] + np.sin(angles) * vectors[-10]
    )
    vectors[2 * chunk : 4 * chunk] = (
        vectors[-1] + 0.002 * vectors[2 * chunk : 4 * chunk]
    )
    vectors[4 * chunk : 4 * chunk + chunk // 2] = vectors[
        rng.integers(3 * chunk, size=4)
    ].repeat(chunk, 0)[::8]
    vectors[::7] *= 32
    ids = rng.permutation(count) - count // 2
    labels = rng.integers(-num_labels, num_labels, count).clip(0)
    return list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))


@pytest.mark.parametrize("count, length, labels", [(6000, 64, 3), (3000, 4, 1)])
def test_groups_match_brute_force(spark, count, length, labels):
    rows = make_clustered_vectors(count, length, labels)
    assert collect_sorted(
        group_similar_embeddings(embeddings(spark, rows))
    ) == all_pairs(rows)


@pytest.mark.parametrize("threshold", [0.98, 0.6])
def test_groups_match_brute_force_with_many_small_blocks_and_levels(
    cramped_spark, threshold
):
    rows = make_clustered_vectors(720, 6, 3)
    result = group_similar_embeddings(embeddings(cramped_spark, rows), threshold)
    assert collect_sorted(result) == all_pairs(rows, threshold)


def test_prunes_distant_blocks_and_near_duplicate_clusters(cramped_spark, monkeypatch):
    pair_counts = []
    original_compare = embedding_dedup._compare
    monkeypatch.setattr(
        embedding_dedup,
        "_compare",
        lambda *a: pair_counts.append(a[0].count()) or original_compare(*a),
    )
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(800, 3)), [5, 0, 0] + 0.001 * rng.normal(size=(800, 3))]
    )
    rows = [(n, values, 0) for n, values in enumerate(vectors.tolist())]
    assert collect_sorted(
        group_similar_embeddings(embeddings(cramped_spark, rows))
    ) == all_pairs(rows)
    assert pair_counts[0] < 0.15 * math.comb(1600 // 8, 2)


def test_interval_join_prunes_comparisons_using_bounds(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(6000, 3)), [5, 0, 0] + 0.001 * rng.normal(size=(3000, 3))]
    )
    grid, unit_vectors = grid_order.EpsilonGrid(
        0.98, np.eye(3)
    ), grid_order.l2_normalize(vectors)
    unit_vectors, weights = unit_vectors[
        np.lexsort(grid.sort_keys(unit_vectors).T[::-1])
    ], rng.integers(1, 4, 9000)
    pair_counts = []
    original_compare = grid_order._compared
    monkeypatch.setattr(
        grid_order,
        "_compared",
        lambda *a: pair_counts.append(len(a[0].rows) ** 2) or original_compare(*a),
    )
    interval = grid_order.Interval.of(unit_vectors, grid)
    totals, roots = grid_order.join_intervals(interval, interval, weights, grid)
    assert (totals + weights).tolist() == [
        weights[unit_vectors @ vector >= 0.98].sum() for vector in unit_vectors
    ]
    assert not roots.any() and sum(pair_counts) < 0.3 * math.comb(9000, 2)


def test_threshold_uses_double_precision_at_any_magnitude(spark):
    rows = [
        (1, [7.0, 1.0, 0.0], 0),
        (2, [7.0, 0.0, 1.0], 0),
        (3, [7.0, 1.0, 0.0], 1),
        (4, [7.0, 0.0, 1.0 + 1e-12], 1),
        (5, [1e300, 1e300, 0.0], 2),
        (6, [1e-310, 1e-310, 0.0], 2),
    ]
    result = collect_sorted(
        group_similar_embeddings(embeddings(spark, rows, pa.float64()))
    )
    assert [row[:3] for row in result] == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (6, 1, 5),
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    singletons = [(100 + n, values, 0) for n, values in enumerate(invalid_vectors * 2)]
    singletons += [(200, [1.0, 1.0], None), (201, [1.0, 1.0], None), (202, [1.0], 0)]
    rows = [
        *[(1, [1.0, 1.0], 0)] * 3,
        (2, [-1.0, 1.0], 0),
        (2, [2.0, 2.0], 0),
        (None, [1.0, 1.0], 0),
        (-(2**63), [1.0, 1.0, 0.0], 0),
        (2**63 - 1, [1.0, 1.0, 0.01], 0),
    ]
    vectors = with_clashing_columns(embeddings(spark, rows + singletons))
    linked = [
        (n, 1, group[0], n == group[0])
        for group in ((1, 2), (-(2**63), 2**63 - 1))
        for n in group
    ]
    assert collect_sorted(group_similar_embeddings(vectors)) == sort_rows(
        linked + [(n, 0, n, True) for n, _, _ in singletons]
    )
    deduplicated = drop_similar_embeddings(vectors)
    assert deduplicated.columns == vectors.columns
    expected_ids = [1, None, -(2**63), *(n for n, _, _ in singletons)]
    assert sort_rows(row.vec_id for row in deduplicated.collect()) == sort_rows(
        expected_ids
    )


def test_label_column_is_optional_and_accepts_any_type(spark):
    vectors = embeddings(
        spark, [(1, [1.0, 1.0], 1), (2, [1.0, 1.01], 2), (3, [1.0, 1.02], 2)]
    )
    by_lang = group_similar_embeddings(
        vectors.withColumn("lang", col("label").cast("string")), by="lang"
    )
    assert [row[2] for row in collect_sorted(by_lang)] == [1, 2, 2]
    assert [
        row[2]
        for row in collect_sorted(
            group_similar_embeddings(vectors.drop("label"), by=None)
        )
    ] == [1, 1, 1]


def test_empty_table(spark):
    assert group_similar_embeddings(embeddings(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    assert collect_sorted(
        jobs.similar_embedding_groups(spark, sample_dir)
    ) == all_pairs(rows)
