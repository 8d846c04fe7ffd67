"""Tests for search options that the jobs leave at their defaults, and for skewed LSH bands."""

import os

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force, samples
from tests.comparisons import as_rows, assert_ranking
from tilekin.functions.vectors import pack_matrix
from tilekin.operators import catalog, graph, lsh, matching, ranking
from tilekin.plans import inputs, search
from tilekin.session import materialize
from tilekin.sources.rasters import UnusableFileError
from tilekin.sources.tables import read_table


@pytest.fixture(scope="module")
def signed(spark, awkward_dir):
    return inputs.materialize_catalog(spark, awkward_dir, "signature")


@pytest.mark.parametrize(
    ("bands", "buckets"), [(4, 135), (1, None), (3, None), (8, 50)]
)
def test_candidate_pairs_are_symmetric_and_match_counts(signed, bands, buckets):
    candidates = lsh.find_lsh_candidates(
        signed, signed, bands, buckets, include_self=False
    )
    pairs = [
        tuple(pair) for pair in candidates.select("probe_id", "candidate_id").collect()
    ]
    assert pairs and sorted(pairs) == sorted({(b, a) for a, b in pairs if a != b})
    candidates_by_probe = brute_force.group_by_key(pairs)
    for tile_id, count in lsh.count_candidates(signed, bands, buckets).collect():
        assert count == len(candidates_by_probe[tile_id]) + 1


def test_loose_settings_have_higher_recall_and_fewer_false_positives_than_standard(
    spark,
):
    rng = np.random.default_rng(0)
    originals = rng.integers(-1, 2, (500, 4900))
    change_mask = rng.permuted(np.tile(np.arange(4900) < 245, (500, 1)), axis=1)
    near_duplicates = np.where(
        change_mask,
        (originals + rng.integers(2, 4, originals.shape)) % 3 - 1,
        originals,
    )
    ids = [f"{prefix}{index}" for prefix in "oe" for index in range(500)]
    table = pa.table(
        {"tile_id": ids, "vector": pack_matrix(np.vstack([originals, near_duplicates]))}
    )

    def compute_recall_and_fpr(settings: search.SearchSettings) -> tuple[float, float]:
        signatures_df = materialize(
            lsh.chunk_signatures(spark.createDataFrame(table), settings.signature)
        )
        options = (
            settings.bands,
            settings.buckets,
            False,
            settings.signature,
            settings.multi_probe,
        )
        pairs = lsh.find_lsh_candidates(
            signatures_df, signatures_df.filter("tile_id LIKE 'o%'"), *options
        ).collect()
        true_positives = sum(
            pair.probe_id[1:] == pair.candidate_id[1:] for pair in pairs
        )
        return true_positives / 500, (len(pairs) - true_positives) / (500 * 998)

    loose = compute_recall_and_fpr(search.LOOSE)
    standard = compute_recall_and_fpr(search.STANDARD)
    assert loose[0] > 0.95 and standard[0] < 0.1
    assert loose[1] < 0.003 < standard[1]


def test_top_k_keeps_nearest_and_breaks_ties_by_id(spark):
    rows = [
        ("p", "c", 0.5),
        ("p", "b", 0.5),
        ("p", "a", 0.9),
        ("p", "p", 0.0),
        ("q", "a", 1.0),
    ]
    distances = spark.createDataFrame(rows, ["probe_id", "candidate_id", "distance"])
    ranked = ranking.rank_candidates(distances, top_k=2).select(
        "probe_id", "rank", "candidate_id"
    )
    assert sorted(ranked.collect()) == [("p", 1, "p"), ("p", 2, "b"), ("q", 1, "a")]


def test_sort_tiles_applies_limit(spark):
    tiles = spark.createDataFrame([("a-2",), ("a-10",), ("a-1",)], ["tile_id"])
    assert catalog.sort_tiles(tiles, limit=2).collect() == [("a-1", 1), ("a-10", 2)]


@pytest.mark.parametrize(
    "setting",
    [
        {"bands": 129},
        {"buckets": 0},
        {"batches": -1},
        {"grid_side": 8},
        {"signature": "digest", "bands": 5},
    ],
)
def test_invalid_settings_are_rejected_on_construction(setting):
    with pytest.raises(ValueError):
        search.SearchSettings(**setting)


def test_strict_search_reports_first_unusable_file(spark, awkward_dir, tmp_path):
    archives = read_table(spark, awkward_dir, "scene_archives")
    with pytest.raises(UnusableFileError, match="/in/4/checksum.zip: bad_member"):
        search.search_archives(archives, str(tmp_path), ["a.zip-0"], strict=True)


def test_feature_store_skips_already_decoded_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    content = samples.archive(samples.make_image(1, 250, 250))

    def find_similar_tiles() -> list[str]:
        paths = str(landing_dir), f"{tmp_path}/results"
        settings = search.SearchSettings(buckets=None)
        results = search.search_folder(
            spark, *paths, ["a.zip-0"], settings, feature_store=f"{tmp_path}/store"
        )
        return [row.candidate_id for row in results["ranked"].orderBy("rank").collect()]

    landing_dir.mkdir()
    (landing_dir / "a.zip").write_bytes(content)
    os.utime(landing_dir / "a.zip", (1, 1))
    assert find_similar_tiles() == ["a.zip-0"]

    # Corrupt the old file but keep its mtime: if it were decoded again, its tiles would be lost.
    (landing_dir / "a.zip").write_bytes(b"junk")
    os.utime(landing_dir / "a.zip", (1, 1))
    (landing_dir / "b.zip").write_bytes(content)
    assert find_similar_tiles() == ["a.zip-0", "b.zip-0"]


@pytest.mark.parametrize(("session", "length"), [("spark", 500), ("cramped_spark", 20)])
def test_reach_traverses_long_chain_of_near_duplicates(request, session, length):
    # Tile n shares its first band with one neighbour and its second band with the other.
    signatures = [
        "".join(f"{band:032b}" for band in (n // 2, (n + 1) // 2, n, n))
        for n in range(length)
    ]
    ids = [f"t{n:03}" for n in range(length)]
    vectors = pack_matrix(np.tri(length, k=-1, dtype=np.int8))
    table = pa.table({"tile_id": ids, "signature": signatures, "vector": vectors})
    tiles_df = request.getfixturevalue(session).createDataFrame(table)
    reachable_df = graph.reach(tiles_df, tiles_df.filter("tile_id IN ('t000', 't007')"))
    assert sorted(reachable_df.collect()) == [
        (ids[p], ids[n], abs(n - p), abs(n - p)) for p in (0, 7) for n in range(length)
    ]


@pytest.mark.parametrize("changes", [3, 2000], ids=["near copies", "half blank"])
def test_best_matches_are_exact_in_skewed_band(spark, changes):
    rng = np.random.default_rng(changes)
    features = np.zeros((150, 4900), np.int8)
    for row in features:
        row[rng.integers(0, max(changes, 300), changes)] = rng.integers(-1, 2, changes)
    ids = [f"t{index:03}" for index in range(len(features))]
    vectors = spark.createDataFrame(
        pa.table({"tile_id": ids, "vector": pack_matrix(features)})
    )

    distances = np.array(
        [(features != row).sum(axis=1) for row in features]
    ) + 9999 * np.eye(len(ids), dtype=int)
    expected = [
        (tile_id, len(ids) - 1, ids[row.argmin()], row.min())
        for tile_id, row in zip(ids, distances)
    ]
    signatures_df = materialize(lsh.chunk_signatures(vectors))
    assert (
        sorted(
            matching.find_best_matches_excluding_self(
                signatures_df, signatures_df
            ).collect()
        )
        == expected
    )


def test_only_probe_tiles_are_compared_in_skewed_band(spark, monkeypatch):
    features = np.pad(
        np.random.default_rng(0).integers(-1, 2, (3000, 2450), np.int8),
        ((0, 0), (0, 2450)),
    )
    table = pa.table(
        {"tile_id": [f"t{n:04}" for n in range(3000)], "vector": pack_matrix(features)}
    )
    signatures_df = materialize(lsh.chunk_signatures(spark.createDataFrame(table)))
    block_dfs = []
    original_compare = matching.skew.compare_blocks
    monkeypatch.setattr(
        matching.skew,
        "compare_blocks",
        lambda df, *args: block_dfs.append(df) or original_compare(df, *args),
    )
    distances = (features[1:] != features[0]).sum(axis=1)
    matches_df = matching.find_best_matches_excluding_self(
        signatures_df, signatures_df.filter("tile_id = 't0000'")
    )
    assert matches_df.collect() == [
        ("t0000", 2999, f"t{distances.argmin() + 1:04}", distances.min())
    ]
    assert (
        block_dfs[0].selectExpr("sum(size(left) * size(right))").first()[0] <= 4 * 3000
    )


def test_every_file_in_folder_is_searched_or_reported_as_skipped(spark, tmp_path):
    content = samples.archive(samples.make_image(1, 250, 250))
    files = {
        "a.zip": content,
        "_b.zip": content,
        ".c.zip": content,
        "_old/d é.zip": content,
        "more/empty.zip": b"",
    }
    (tmp_path / "landing" / "nothing here").mkdir(parents=True)
    for name, data in files.items():
        (tmp_path / "landing" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(data)
    results = search.search_folder(
        spark, f"{tmp_path}/landing", f"{tmp_path}/results", ["a.zip-0"]
    )
    assert not results["ranked"].isEmpty()
    assert dict(results["skipped"].select("scene_id", "status").collect()) == {
        **dict.fromkeys(["_b.zip", ".c.zip", "d é.zip"], "hidden_file"),
        "empty.zip": "empty_file",
    }


def test_search_at_custom_resolution_matches_brute_force(spark, awkward_dir, tmp_path):
    reference = brute_force.ExpectedResults(awkward_dir)
    vectors = {
        row[0]: brute_force.extract_features(
            brute_force.compute_intensities(row[-1]), 25
        )
        for row in reference.cut(125, None)
    }
    archives, probes = (
        read_table(spark, awkward_dir, name)
        for name in ("scene_archives", "probe_tiles")
    )
    results = search.search_archives(
        archives, str(tmp_path), probes, search.SearchSettings(grid_side=25)
    )
    assert_ranking(
        as_rows(results["ranked"].toArrow()), reference.holding(vectors).distances()
    )


def test_digest_search_with_per_scene_bases_finds_exact_duplicates(
    spark, awkward_dir, tmp_path
):
    settings = search.SearchSettings(buckets=None, signature="digest", per_scene=True)
    results = search.search_archives(
        read_table(spark, awkward_dir, "scene_archives"),
        str(tmp_path),
        ["a.zip-1"],
        settings,
    )
    vectors = brute_force.ExpectedResults(awkward_dir).archives.vectors
    distances = dict(results["ranked"].select("candidate_id", "distance").collect())
    assert set(distances) == {
        tile for tile in vectors if np.array_equal(vectors[tile], vectors["a.zip-1"])
    }
    assert (
        distances["a.zip-1"]
        == distances["a-copy.zip-1"]
        == 0
        < distances["edited.zip-1"]
    )
