"""Tests for nearest-neighbour search over a stored index, filtered by tile ID."""

import itertools

import pytest

from tests.comparisons import as_rows, assert_approximate_neighbours
from tests.test_index_upkeep import changes
from tests.test_stored_indexes import make_terrain_tiles, make_packed_df, spy_on
from tests.test_tolerant_groups import make_near_duplicates
from tilekin import cli
from tilekin.operators import nearest_index

TILES = make_terrain_tiles(900, themes=5)
NEAR_DUPLICATES = make_near_duplicates("copy", TILES["t0"], 300) | {"twin": TILES["t0"]}
PROBES = dict(itertools.islice(TILES.items(), 0, None, 25))


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Build a two-segment index with tile `t1` deleted."""
    base_index = nearest_index.build_index(
        make_packed_df(spark, TILES | NEAR_DUPLICATES),
        str(tmp_path_factory.mktemp("index")),
    )
    return nearest_index.update_index(base_index, changes(spark, 5, {"t1": None}))


def search(index, ids: list) -> list[tuple]:
    filter_df = index.spark.createDataFrame(
        [(tile_id,) for tile_id in ids], "tile_id string"
    )
    return as_rows(
        nearest_index.find_nearest_tiles_filtered(
            index, make_packed_df(index.spark, PROBES), filter_df
        ).toArrow()
    )


def test_filtered_out_near_duplicates_do_not_displace_candidates(index, monkeypatch):
    allowed_ids = list(TILES)[2::2]
    shortlists = spy_on(monkeypatch, nearest_index, "_shortlists")
    assert_approximate_neighbours(
        search(index, allowed_ids), TILES, PROBES, allowed_ids
    )
    assert shortlists[-1].distinct().count() < len(PROBES) * len(allowed_ids) / 2


def test_small_filter_returns_all_tiles_and_ignores_duplicate_or_invalid_ids(index):
    allowed_ids = ["t25", "t899", "twin"]
    rows = search(index, [*allowed_ids, "t25", "t1", "unknown", None])
    assert_approximate_neighbours(rows, TILES | NEAR_DUPLICATES, PROBES, allowed_ids)
    assert ("t0", 1, "twin", 0) in rows


def test_cli_lookup_applies_id_filter(index, tmp_path, capsys):
    (filter_path := tmp_path / "wanted.txt").write_text("t25\nt26\nunknown\n")
    cli.main(
        [
            "lookup",
            index.output,
            str(tmp_path),
            "--probe",
            "t0",
            "--among",
            str(filter_path),
        ]
    )
    assert "wrote 2 rows for 1 indexed probes" in capsys.readouterr().out


def test_rejects_out_of_range_recall(index):
    probes_df = make_packed_df(index.spark, PROBES)
    with pytest.raises(ValueError, match="share"):
        nearest_index.find_nearest_tiles_filtered(
            index, probes_df, probes_df, recall=1.5
        )
