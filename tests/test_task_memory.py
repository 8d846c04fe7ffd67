"""Tests that Python worker memory usage does not scale with the input batch size."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from tilekin.functions import arrow
from tilekin.functions.vectors import FEATURE_COUNT, as_matrix, pack_matrix
from tilekin.operators import catalog, group_pca, stats, summaries

# Spark's default number of rows per Arrow batch.
BATCH_ROWS = 10_000
UNPACKED_BYTES = BATCH_ROWS * FEATURE_COUNT


@pytest.fixture(scope="module")
def tiles() -> pa.RecordBatch:
    features = np.random.default_rng(0).integers(
        -1, 2, (BATCH_ROWS, FEATURE_COUNT), np.int8
    )
    feature_columns = {
        "features": arrow.matrix_to_lists(features),
        "vector": pack_matrix(features),
    }
    id_columns = {
        "tile_id": [f"t{n}" for n in range(BATCH_ROWS)],
        "scene_id": ["scene"] * BATCH_ROWS,
    }
    return pa.record_batch(id_columns | feature_columns)


@pytest.fixture
def task_of(spark, tiles, monkeypatch) -> Callable:
    """Return a helper that captures the last function an operator passes to `mapInArrow`."""
    df = spark.createDataFrame(pa.table(tiles[:8]))
    tasks = []
    original = type(df).mapInArrow
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda *args: tasks.append(args[1]) or original(*args)
    )

    def capture_last_task(operator: Callable) -> Callable:
        operator(df)
        return tasks[-1]

    return capture_last_task


def measure_peak_bytes(func: Callable) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def assert_bounded_memory(
    task: Callable, batch: pa.RecordBatch, expected_count: int
) -> None:
    row_counts = []
    peak_bytes = measure_peak_bytes(
        lambda: row_counts.extend(result.num_rows for result in task(iter([batch])))
    )
    assert sum(row_counts) == expected_count and peak_bytes < 0.7 * UNPACKED_BYTES


def test_standardize_uses_bounded_memory(task_of, tiles):
    assert_bounded_memory(
        task_of(stats.standardize), tiles.select(["tile_id", "vector"]), BATCH_ROWS
    )


def test_feature_validation_and_packing_use_bounded_memory(task_of, tiles):
    task = task_of(lambda df: catalog.select_valid_rows(df, "vector"))
    assert_bounded_memory(task, tiles.select(["tile_id", "features"]), BATCH_ROWS)


def test_tally_uses_bounded_memory(task_of, tiles):
    assert_bounded_memory(task_of(stats.tally), tiles.select(["vector"]), FEATURE_COUNT)


def test_feature_stats_for_many_scenes_use_bounded_memory(task_of):
    summary = summaries.encode(np.repeat([[25], [7], [9]], FEATURE_COUNT, axis=1))
    scenes = pa.record_batch(
        {"scene_id": [f"s{n}" for n in range(1000)], "summary": [summary] * 1000}
    )
    assert_bounded_memory(
        task_of(lambda df: stats.compute_group_feature_stats(df, "scene_id")),
        scenes,
        1000,
    )


def test_standardizing_large_scene_uses_bounded_memory(task_of, tiles):
    scene_stats = {
        "tile_count": [1024],
        "means": [[0.0] * FEATURE_COUNT],
        "stds": [[1.0] * FEATURE_COUNT],
    }
    sides = {
        "left": tiles[:1024].drop_columns("features"),
        "right": pa.record_batch(scene_stats),
    }
    block = pa.record_batch({name: [side.to_pylist()] for name, side in sides.items()})
    assert_bounded_memory(
        task_of(lambda df: stats.standardize(df, "scene_id")), block, 1024
    )


def test_group_pca_holds_one_copy_while_unpacking_and_scaling(tiles, monkeypatch):
    monkeypatch.setattr(
        group_pca,
        "_principal_rows",
        lambda _features, _scaler, k: np.eye(k, FEATURE_COUNT),
    )
    assert (
        measure_peak_bytes(
            lambda: group_pca._fit_in_memory(as_matrix(tiles["vector"]), 10)
        )
        < 1.5 * UNPACKED_BYTES
    )
