"""Tests for stored indexes: result correctness and how much data a search scans."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests import brute_force, samples
from tests.comparisons import (
    as_rows,
    assert_similar_pairs,
    assert_approximate_neighbours,
)
from tilekin import cli
from tilekin.functions import quantisation
from tilekin.functions.vectors import pack_matrix
from tilekin.operators import (
    nearest_index,
    postings,
    tile_store,
    tolerant_index,
    vector_store,
)
from tilekin.operators.tolerant_index import SignSampling
from tilekin.plans import inputs, lookups
from tilekin.session import materialize, clone_session
from tilekin.sources.outputs import read_latest_commit
from tilekin.sources.shards import SHARD_BYTES_SETTING


def session_with_shard_bytes(spark: SparkSession, shard_bytes: int) -> SparkSession:
    return clone_session(spark, {SHARD_BYTES_SETTING: str(shard_bytes)})


def make_packed_df(spark: SparkSession, vectors: dict) -> DataFrame:
    table = pa.table(
        {
            "tile_id": list(vectors),
            "vector": pack_matrix(np.array(list(vectors.values()))),
        }
    )
    return materialize(spark.createDataFrame(table))


def spy_on(monkeypatch, module, name: str) -> list:
    """Patch a module's function and return a list that records the result of each later call."""
    results, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: results.append(original(*args)) or results[-1]
    )
    return results


@pytest.fixture(scope="module")
def editions() -> dict:
    """Dense, half-zero and nearly flat vectors, each with variants that have scattered or contiguous changes."""
    rng, vectors = np.random.default_rng(1), {}
    for i in range(90):
        original = rng.integers(-1, 2, 4900) * (
            np.arange(4900) < (4900, 2450, 60)[i % 3]
        )
        vectors[f"o{i}"] = original
        for num_changes in (0, 30, 150, 245, 246, 450):
            contiguous = rng.integers(4900 - num_changes) + np.arange(num_changes)
            positions = (
                contiguous if i % 2 else rng.choice(4900, num_changes, replace=False)
            )
            vectors[f"o{i}-{num_changes}"] = variant = original.copy()
            variant[positions] = (
                variant[positions] + rng.integers(2, 4, num_changes)
            ) % 3 - 1
    return vectors


@pytest.fixture(scope="module")
def sign_index(spark, editions, tmp_path_factory):
    session = session_with_shard_bytes(spark, 8000)
    index_dir = str(tmp_path_factory.mktemp("signs"))
    tolerant_index.build_index(make_packed_df(session, editions), index_dir)
    return read_latest_commit(session, index_dir)


@pytest.mark.parametrize(
    "tolerance, recall", [(245, 0.999), (450, 0.99)], ids=["own keys", "nearby keys"]
)
def test_finds_near_duplicates_within_tolerance(
    sign_index, editions, tolerance, recall
):
    originals = {
        tile_id: vector for tile_id, vector in editions.items() if "-" not in tile_id
    }
    matches_df = tolerant_index.look_alikes(
        sign_index, make_packed_df(sign_index.spark, originals), tolerance, recall
    )
    ranges = [range(1, tolerance), range(tolerance, tolerance + 1)]
    assert_similar_pairs(as_rows(matches_df.toArrow()), editions, originals, ranges)


def test_new_tile_lookup_prunes_shards_and_compares_only_near_duplicates(
    sign_index, editions, monkeypatch
):
    scanned_dfs = spy_on(monkeypatch, vector_store, "shards_holding")
    compared_dfs = spy_on(monkeypatch, vector_store, "with_both_vectors")
    matches_df = tolerant_index.look_alikes(
        sign_index, make_packed_df(sign_index.spark, {"new": editions["o0"]})
    )
    assert sorted(row.differing for row in matches_df.collect()) == [0, 0, 30, 150, 245]
    assert (
        len(scanned_dfs[0].inputFiles())
        < len(sign_index.table("sign_keys").inputFiles()) / 2
    )
    assert compared_dfs[0].count() <= 6


def test_updates_are_incremental_and_handle_late_or_replayed_changes(
    spark, editions, tmp_path
):
    def apply_changes(index, *changes: tuple):
        rows = [
            (
                tile_id,
                samples.day(day),
                0,
                source_id and pack_matrix(editions[source_id][None])[0].as_py(),
            )
            for tile_id, day, source_id in changes
        ]
        schema = "tile_id string, changed_at timestamp, update_id bigint, vector binary"
        return tolerant_index.update_index(index, spark.createDataFrame(rows, schema))

    def collect_matches(index) -> list:
        probe_df = make_packed_df(spark, {"probe": editions["o0"]})
        return sorted(
            row[1:] for row in tolerant_index.look_alikes(index, probe_df).collect()
        )

    first = tolerant_index.build_index(
        make_packed_df(spark, dict.fromkeys("abc", editions["o0"])), str(tmp_path)
    )
    second = apply_changes(
        first, ("a", 5, None), ("b", 5, "o0-30"), ("c", 5, "o0"), ("d", 5, "o3")
    )
    third = apply_changes(
        second, ("a", 4, "o0"), ("b", 6, "o0"), ("d", 6, "o0-30"), ("e", 6, None)
    )
    assert [index.table("vectors").count() for index in (first, second, third)] == [
        1,
        2,
        0,
    ]
    assert apply_changes(third, ("a", 5, None), ("e", 1, "o0")) is third
    assert collect_matches(second) == [("b", 30), ("c", 0)]
    assert collect_matches(third) == [("b", 0), ("c", 0), ("d", 30)]


def test_cli_lookup_queries_stored_index(sign_index, tmp_path, capsys):
    probe_args = ["--probe", "o0", "--probe", "unknown", "--tolerance", "30"]
    cli.main(["lookup", sign_index.output, str(tmp_path), *probe_args])
    assert "wrote 2 rows for 1 indexed probes" in capsys.readouterr().out
    cli.main(["lookup", sign_index.output, str(tmp_path), *probe_args, "--turned"])
    assert capsys.readouterr().out.count("upright") == 2
    with pytest.raises(SystemExit, match="a nearest index"):
        cli.main(
            [
                "lookup",
                sign_index.output,
                str(tmp_path),
                *probe_args,
                "--among",
                "wanted.txt",
            ]
        )
    with pytest.raises(SystemExit, match="holds no"):
        cli.main(["lookup", str(tmp_path), str(tmp_path), *probe_args])


def test_rejects_tolerance_that_cannot_meet_recall_target(sign_index):
    default_sampling = SignSampling.reaching()
    assert (
        SignSampling(default_sampling.samples - 1).recall(245)
        < 0.999
        <= default_sampling.recall(245)
    )
    assert (
        default_sampling.recall(450)
        < 0.9
        < default_sampling.recall(450, probe_neighbours=True)
    )
    with pytest.raises(ValueError, match="finds only"):
        tolerant_index.look_alikes(sign_index, sign_index.spark.range(0), tolerance=900)


def make_terrain_tiles(count: int, themes: int) -> dict:
    """Generate noisy mixtures of `themes` terrain patterns, including some near duplicates. No tile is flat."""
    rng = np.random.default_rng(count)
    mixtures = rng.normal(size=(count, themes)) @ rng.normal(size=(themes, 4900))
    values = mixtures + 2 * rng.standard_normal((count, 4900), np.float32)
    values[-count // 10 :] = values[: count // 10] + 0.2 * rng.normal(
        size=(count // 10, 4900)
    )
    return {
        f"t{n}": row
        for n, row in enumerate(
            (np.sign(values) * (np.abs(values) > 1)).astype(np.int8)
        )
    }


def test_nearest_neighbour_search_scans_small_fraction_of_index(
    spark, tmp_path, monkeypatch
):
    session = session_with_shard_bytes(spark, 2**20)
    vectors = make_terrain_tiles(5000, themes=5)
    monkeypatch.setattr(nearest_index, "_AXIS_SAMPLE", 1000)
    original_sharded = nearest_index.sharded
    monkeypatch.setattr(
        nearest_index,
        "sharded",
        lambda df, key, _: original_sharded(df, key, 64 * 2**20),
    )
    index = nearest_index.build_index(make_packed_df(session, vectors), str(tmp_path))
    assert index.facts["measured_recall"] >= nearest_index.RECALL

    compared_dfs = spy_on(monkeypatch, vector_store, "with_both_vectors")
    probes = dict(itertools.islice(vectors.items(), 0, None, 50))
    rows = as_rows(
        nearest_index.find_nearest_tiles(
            index, make_packed_df(session, probes)
        ).toArrow()
    )
    assert_approximate_neighbours(rows, vectors, probes)
    assert compared_dfs[0].count() < 0.05 * len(probes) * len(vectors)

    scanned_dfs = spy_on(monkeypatch, vector_store, "shards_holding")
    single_result_df = nearest_index.find_nearest_tiles(
        index, make_packed_df(session, {"t0": vectors["t0"]})
    )
    assert sorted(as_rows(single_result_df.toArrow())) == sorted(
        row for row in rows if row[0] == "t0"
    )
    assert (
        len(scanned_dfs[0].inputFiles())
        < len(index.table("coded_lists").inputFiles()) / 2
    )


def test_near_duplicate_cluster_is_spread_across_inverted_lists():
    features = np.array(list(make_terrain_tiles(3000, themes=5).values()))
    rng = np.random.default_rng(0)
    features[:1000] = np.where(rng.random((1000, 4900)) < 0.002, 0, features[0])
    axes = quantisation.fit_axes(features)
    points = rng.permutation(quantisation.project_features(features, axes))
    list_ids, _ = quantisation.Codebook.fit(axes, points, lists=55).encode(points)
    assert np.bincount(list_ids).max() < 200


def test_index_of_pure_noise_probes_more_lists_to_maintain_recall(spark, tmp_path):
    vectors = make_terrain_tiles(600, themes=0) | {"water": np.zeros(4900, np.int8)}
    index = nearest_index.build_index(make_packed_df(spark, vectors), str(tmp_path))
    assert index.facts["effort"]["lists"] > nearest_index.SearchParams().lists
    probes = dict(itertools.islice(vectors.items(), 0, None, 10))
    neighbours_df = nearest_index.find_nearest_tiles(
        index, make_packed_df(spark, probes)
    )
    assert_approximate_neighbours(as_rows(neighbours_df.toArrow()), vectors, probes)


def test_index_is_reused_until_rebuild_is_requested(spark, tiny_dir, tmp_path):
    def fetch_and_get_version(**options) -> int:
        assert (
            lookups.stored_tile_fetch(spark, tiny_dir, str(tmp_path), **options).count()
            == 1
        )
        return read_latest_commit(spark, f"{tmp_path}/tile_store").version

    assert [
        fetch_and_get_version(),
        fetch_and_get_version(),
        fetch_and_get_version(rebuild=True),
    ] == [1, 1, 2]


def test_fetch_reads_at_most_one_file_per_requested_id(cramped_spark, tmp_path):
    session = session_with_shard_bytes(cramped_spark, 400)
    columns = "string(id) AS tile_id", "1 AS height", "1 AS width", "4 AS channels"
    tiles_df = session.range(8000).selectExpr(
        *columns, "binary(lpad(string(id), 4, '0')) AS pixels"
    )
    store = tile_store.store_tiles(tiles_df, str(tmp_path))
    assert len(store.table("tiles").inputFiles()) == 80

    for count in (0, 1, 5, 30, 3000):
        ids_df = session.range(count).selectExpr(
            "explode(array(string(id), string(id), NULL)) AS tile_id"
        )
        fetched_df = tile_store.fetch_tiles(store, ids_df)
        expected_rows = sorted((str(n), b"%04d" % n) for n in range(count))
        assert sorted(fetched_df.select("tile_id", "pixels").collect()) == expected_rows
        assert len(fetched_df.inputFiles()) <= count
    unknown_df = session.range(1).select(lit("unknown").alias("tile_id"))
    assert tile_store.fetch_tiles(store, unknown_df).isEmpty()


def merge_id_ranges(rows: list[tuple]) -> list[tuple]:
    """Merge (key..., id_range, count, ids) rows into one (key..., count, ids) row per key."""
    assert all(0 < row[-2] == len(row[-1]) for row in rows)
    ids_by_key = brute_force.group_by_key(
        (row[:-3], tile_id) for row in sorted(rows) for tile_id in row[-1]
    )
    return [(*key, len(tile_ids), tile_ids) for key, tile_ids in ids_by_key.items()]


def test_range_bitmaps_merge_into_complete_posting_lists(spark, awkward_dir, tmp_path):
    expected = brute_force.ExpectedResults(awkward_dir)
    signatures_df = inputs.materialize_catalog(spark, awkward_dir, "signature")
    index = postings.build_postings(signatures_df, str(tmp_path), range_tiles=7)
    members = as_rows(
        postings.with_tile_ids(index, index.table(postings.TABLE)).toArrow()
    )
    assert merge_id_ranges(members) == sorted(expected.bucket_members())
    bitmaps_df = materialize(
        postings.get_candidate_bitmaps(
            index, inputs.filter_to_probes(signatures_df, awkward_dir)
        )
    )
    candidates = as_rows(postings.with_tile_ids(index, bitmaps_df).toArrow())
    assert merge_id_ranges(candidates) == sorted(expected.probe_candidate_sets())
    assert max(row[-2] for row in members + candidates) == 7


def test_row_size_stays_bounded_for_skewed_bucket(spark, tmp_path):
    signature_expr = "repeat(lpad(bin(xxhash64(if(id % 3 = 0, 0, id))), 64, '0'), 2)"
    signatures_df = spark.range(70_000).selectExpr(
        "lpad(string(id), 5, '0') AS tile_id", f"{signature_expr} AS signature"
    )
    index = postings.build_postings(signatures_df, str(tmp_path), bands=1)
    sizes = (
        index.table(postings.TABLE)
        .selectExpr("tile_count", "length(members)")
        .collect()
    )
    assert all(length == min(2 * count, 4096) for count, length in sizes)
    assert sum(count for count, _ in sizes) == 70_000

    bitmaps_df = materialize(
        postings.get_candidate_bitmaps(index, signatures_df.limit(1))
    )
    ((_, _, tile_ids),) = merge_id_ranges(
        as_rows(postings.with_tile_ids(index, bitmaps_df).toArrow())
    )
    assert bitmaps_df.count() == 3 and tile_ids == sorted(set(tile_ids))
    assert [tile_id for tile_id in tile_ids if int(tile_id) % 3 == 0] == [
        f"{n:05}" for n in range(0, 70_000, 3)
    ]
