"""Tests that near-duplicate grouping matches brute-force results without comparing all pairs."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.brute_force import find_connected_groups
from tests.comparisons import as_rows
from tests.test_stored_indexes import make_packed_df, spy_on
from tilekin.operators import tolerant_groups

BASE_VECTORS = np.random.default_rng(0).integers(-1, 2, (8, 4900)).astype(np.int8)


def perturb_vector(vector: np.ndarray, *positions) -> np.ndarray:
    perturbed = vector.copy()
    indices = np.r_[positions]
    perturbed[indices] = (perturbed[indices] + 2) % 3 - 1
    return perturbed


def make_near_duplicates(prefix: str, vector: np.ndarray, count: int) -> dict:
    """Generate distinct near duplicates that each differ from `vector` in two features."""
    return {
        f"{prefix}-{n}": perturb_vector(vector, 4000 + n // 100, 4800 + n % 100)
        for n in range(count)
    }


def collect_groups(session, vectors: dict, tolerance: int = 245) -> list[tuple]:
    groups_df = tolerant_groups.find_tolerant_groups(
        make_packed_df(session, vectors), tolerance
    )
    return sorted(as_rows(groups_df.toArrow()))


@pytest.fixture(scope="module")
def editions() -> dict:
    """Build test vectors for the grouping edge cases.

    Covers a long chain, pairs at the tolerance boundary, exact duplicates, clusters just
    inside or outside the tolerance of each other, and sparse vectors.
    """
    rng = np.random.default_rng(1)
    vectors = {
        f"chain-{n}": perturb_vector(BASE_VECTORS[0], slice(0, 150 * n))
        for n in range(25)
    }
    vectors |= {
        f"edge-{n}": perturb_vector(BASE_VECTORS[1], slice(0, n)) for n in (0, 245, 491)
    }
    vectors |= {f"copy-{n}": BASE_VECTORS[2] for n in range(30)}
    for prefix, num_changes in (("a", 0), ("b", 300), ("c", 545), ("d", 800)):
        vectors |= make_near_duplicates(
            prefix, perturb_vector(BASE_VECTORS[3], slice(0, num_changes)), 20
        )
    sparse_vectors = {
        f"bare-{n}": BASE_VECTORS[4] * (rng.random(4900) < 0.02 + n / 1000)
        for n in range(30)
    }
    return vectors | sparse_vectors | {"alone": BASE_VECTORS[5]}


@pytest.mark.parametrize("tolerance", [0, 245])
def test_groups_match_brute_force(spark, editions, tolerance):
    assert collect_groups(spark, editions, tolerance) == sorted(
        find_connected_groups(editions, tolerance)
    )


def test_no_edges_are_lost_within_hot_key(cramped_spark, editions, monkeypatch):
    # With a single key for all tiles, most edges must be found via distance bounds and block comparisons.
    monkeypatch.setattr(tolerant_groups, "sign_keys", lambda *_: expr("array(0L)"))
    assert collect_groups(cramped_spark, editions) == sorted(
        find_connected_groups(editions, 245)
    )


def test_clusters_sharing_keys_are_resolved_without_block_comparisons(
    spark, monkeypatch
):
    member_dfs = spy_on(monkeypatch, tolerant_groups, "_measure_from_hubs")
    block_dfs = spy_on(monkeypatch, tolerant_groups, "paired_blocks")
    vectors = make_near_duplicates("a", BASE_VECTORS[0], 2000) | make_near_duplicates(
        "b", perturb_vector(BASE_VECTORS[0], slice(0, 300)), 2000
    )
    assert {row[1:] for row in collect_groups(spark, vectors)} == {
        ("a-0", 2000),
        ("b-0", 2000),
    }
    assert member_dfs[0].filter("gap > 245").count() > 2000 and not block_dfs


def test_large_component_is_compared_with_other_key_members_but_not_itself(
    spark, monkeypatch
):
    block_dfs = spy_on(monkeypatch, tolerant_groups, "paired_blocks")
    singletons = [perturb_vector(BASE_VECTORS[0], slice(0, 243)), BASE_VECTORS[1]]
    vectors = dict(
        enumerate(
            [*singletons, *make_near_duplicates("a", BASE_VECTORS[0], 3000).values()]
        )
    )
    nodes_df = make_packed_df(spark, vectors).toDF("node", "vector")
    members_df = nodes_df.selectExpr("0L AS key", "least(node, 2) AS component", "node")
    edges_df = tolerant_groups._find_cross_component_edges(members_df, nodes_df, 245)
    assert {frozenset(edge) for edge in edges_df.collect()} == {frozenset((0, 2))}
    assert (
        block_dfs[0].selectExpr("sum(size(left) * size(right))").first()[0] == 2 * 3002
    )
