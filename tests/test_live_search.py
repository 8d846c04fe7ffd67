"""Tests for live search: sizing tasks by micro-batch row count and handling late, duplicate and null rows."""

from datetime import datetime

import pytest

from tests import samples
from tilekin.streaming.search import stream_live_search

RISING, FLAT = [1] * 4900, [0] * 4900


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


@pytest.fixture(scope="module")
def searched(spark, tmp_path_factory):
    requests = [(request_id, "a", day(request_id)) for request_id in range(1, 13)]
    catalog_entries = [("a", RISING), ("a", RISING), ("b", FLAT), ("c", None)]
    tables = {
        "tile_vectors": [
            (tile_id, "s", features, day(1)) for tile_id, features in catalog_entries
        ],
        "vector_updates": [
            (2, "b", "s", True, None, day(9)),
            (2, "b", "s", True, None, day(9)),
            (1, "b", "s", False, RISING, day(4)),
        ],
        "search_requests": [
            *requests,
            requests[0],
            (13, None, day(5)),
            (14, "c", day(5)),
            (15, "b", day(5)),
        ],
    }
    data_dir = samples.write_tables(tmp_path_factory.mktemp("tables"), tables)
    output_dir = tmp_path_factory.mktemp("output")
    return (
        sorted(stream_live_search(spark, data_dir, str(output_dir)).collect()),
        output_dir,
    )


def test_small_micro_batch_is_written_by_single_task(searched):
    _, output_dir = searched
    version_dirs = list(output_dir.glob("*/batch=*/version=*"))
    assert {version_dir.parts[-3] for version_dir in version_dirs} == {
        "answers",
        "changes",
        "moves",
    }
    assert {len(list(version_dir.glob("part-*"))) for version_dir in version_dirs} == {
        1
    }


def test_returns_one_result_per_request_despite_late_duplicate_and_null_rows(searched):
    results, _ = searched
    assert results[:12] == [
        (request_id, True, None, int(4 <= request_id < 9))
        for request_id in range(1, 13)
    ]
    assert results[12:] == [
        (13, False, None, 0),
        (14, False, None, 0),
        (15, True, 1, 1),
    ]
