"""Tests for the spatial join of tile footprints against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force, samples
from tests.comparisons import as_rows, assert_same_rows
from tilekin.functions import footprints
from tilekin.operators import overlaps
from tilekin.operators.skew import SLICE_LIMIT_SETTING
from tilekin.session import configure, materialize

TILE_SCHEMA = "tile_id string, scene_id string, modified_at timestamp, " + ", ".join(
    f"{edge} double" for edge in ("min_east", "max_east", "min_north", "max_north")
)


def make_footprint_rows() -> list[tuple]:
    """Build footprints in equal thirds: mixed sizes near the origin, an edge-touching grid and a hotspot."""
    rng = np.random.default_rng(4)
    corners = [rng.normal(0, 900, (200, 2)), rng.integers(-4, 4, (200, 2)) * 128.0]
    sides = [10 ** rng.uniform(-2, 6, (200, 1)) * rng.uniform(0.3, 1, (200, 2))]
    sides += [rng.integers(1, 3, (200, 2)) * 128.0, np.full((200, 2), 150.0)]
    corners += [rng.integers(-1, 1, (200, 2)) * 150 + rng.normal(0, 20, (200, 2))]
    boxes = zip(np.vstack(corners).tolist(), np.vstack(sides).tolist())
    return [
        (f"t{n}", f"s{n % 97}", samples.day(n % 97 // 3), x, x + width, y, y + height)
        for n, ((x, y), (width, height)) in enumerate(boxes)
    ]


@pytest.fixture(scope="module", params=[10**6, 60], ids=["whole cells", "sliced cells"])
def tiles(request, spark):
    session = configure(spark.newSession())
    session.conf.set(SLICE_LIMIT_SETTING, str(request.param))
    invalid_boxes = [
        (None,) * 4,
        (1.0, 1.0, 0.0, 5.0),
        (2.0, 1.0, 2.0, 1.0),
        (-1e308, 1e308, 0.0, np.nan),
    ]
    rows = make_footprint_rows() + [
        (f"u{n}", "s0", samples.day(0), *box) for n, box in enumerate(invalid_boxes)
    ]
    return materialize(
        session.createDataFrame(rows, TILE_SCHEMA).withColumn("box", footprints.box())
    )


@pytest.mark.parametrize("least", [footprints.OVERLAP_NOISE, 0.5])
def test_each_overlapping_pair_is_found_once(tiles, least):
    rows = make_footprint_rows()
    pairs = (
        (a[0], b[0], brute_force.overlap(a[3:], b[3:]))
        for a in rows
        if a[0][-1] < "4"
        for b in rows
    )
    actual_df = overlaps.find_overlapping_pairs(
        tiles.filter("right(tile_id, 1) < '4'"), tiles, least
    )
    assert sorted(as_rows(actual_df.toArrow())) == sorted(
        pair for pair in pairs if pair[2] >= least
    )


def test_coverage_matches_brute_force(tiles):
    expected, rows = [], make_footprint_rows()
    for tile_id, scene_id, modified_at, *box in rows:
        ratios = [
            (r[0], r[2], brute_force.overlap(box, r[3:]))
            for r in rows
            if r[1] != scene_id
        ]
        earlier = [
            (modified_at - ts, other, ts, ratio)
            for other, ts, ratio in ratios
            if ratio > 0.5 and ts < modified_at
        ]
        expected.append(
            (
                tile_id,
                sum(ratio > 0 for *_, ratio in ratios),
                *min(earlier, default=[None] * 4)[1:],
            )
        )
    assert_same_rows(as_rows(overlaps.compute_coverage(tiles).toArrow()), expected)


def test_places_group_tiles_transitively_across_cells_grids_and_slices(tiles):
    # In `chain`, only adjacent tiles overlap enough to link; in `borderline`, they overlap by exactly half.
    chain = [
        (f"d{n}", "d", None, 1e5 + 30.0 * n, 1e5 + 30.0 * n + 120 + n / 4, 0.0, 99.0)
        for n in range(60)
    ]
    borderline = [
        (f"r{n}", "r", None, 2e5 + 32 * n, 2e5 + 32 * n + 96, 0.0, 64.0)
        for n in range(5)
    ]
    extra_df = tiles.sparkSession.createDataFrame(
        chain + borderline, TILE_SCHEMA
    ).withColumn("box", footprints.box())
    place_by_tile = brute_force.places(
        {tile[0]: tile[3:] for tile in make_footprint_rows() + chain + borderline}
    )
    place_sizes = Counter(place_by_tile.values())
    assert (place_sizes["d0"], place_sizes["r0"]) == (60, 1)
    actual = as_rows(overlaps.places(materialize(tiles.union(extra_df))).toArrow())
    assert sorted(actual) == sorted(
        (tile, place, place_sizes[place]) for tile, place in place_by_tile.items()
    )


def test_dense_cell_emits_one_edge_per_tile_per_join_side(monkeypatch):
    rng = np.random.default_rng(0)
    cluster_ids = rng.integers(0, 3, (3000, 1))
    corners = cluster_ids * 150 + rng.normal(0, 8, (3000, 2))
    boxes = pa.StructArray.from_arrays(
        np.hstack([corners, corners + 150]).T, footprints.EDGES
    )
    batch = pa.record_batch(
        {"tile_id": np.arange(3000), "box": boxes, "starts": np.full(3000, 0b11)}
    )
    monkeypatch.setattr(overlaps, "_WAITING_LINKS", 5000)
    (edges,) = overlaps._link_colocated_tiles(batch, batch)
    assert edges.num_rows == 2 * 3000 and len(edges["a"].unique()) == 3
    assert (cluster_ids[edges["a"]] == cluster_ids[edges["b"]]).all()


def test_skewed_cells_are_split_into_bounded_blocks(tiles):
    blocks = overlaps._join_by_grid_cell(
        *[tiles.select("tile_id", "box")] * 2, overlaps._COUNT_SLICES
    )
    max_block_size = blocks.selectExpr(
        "max(greatest(size(left), size(right)))"
    ).first()[0]
    assert (
        50
        < max_block_size
        <= 1.5 * int(tiles.sparkSession.conf.get(SLICE_LIMIT_SETTING))
    )


@pytest.mark.parametrize("least", [footprints.OVERLAP_NOISE, 0.8])
def test_dense_overlap_counts_are_exact_with_most_comparisons_pruned(
    monkeypatch, least
):
    rng = np.random.default_rng(0)
    corners = rng.integers(0, 3, (8000, 2)) * 150 + rng.normal(0, 4, (8000, 2)).round(1)
    boxes = np.hstack([corners, corners + 150])
    indices = np.arange(8000)
    expected = [
        (footprints.compute_overlap(box, boxes) >= least).sum() for box in boxes
    ]

    comparisons = []
    original_share = footprints._share
    counts = np.zeros(8000, int)
    monkeypatch.setattr(
        footprints,
        "_share",
        lambda *args: comparisons.append(args[1].size) or original_share(*args),
    )
    for left_indices, right_indices in footprints.overlapping_sets(
        boxes, boxes, indices, indices, least
    ):
        counts[left_indices] += len(right_indices)
    assert counts.tolist() == expected and sum(comparisons) < 0.15 * 8000**2
