"""Tests for stored index maintenance: segments, deletes, crash recovery and compaction."""

import itertools

import pytest

from tests import samples
from tests.comparisons import as_rows, assert_approximate_neighbours
from tests.test_stored_indexes import make_terrain_tiles, make_packed_df
from tests.test_tolerant_groups import (
    BASE_VECTORS,
    make_near_duplicates,
    perturb_vector,
)
from tilekin import cli
from tilekin.functions.vectors import pack_matrix
from tilekin.operators import nearest_index, tolerant_index, vector_store
from tilekin.sources.outputs import CommitConflictError, Draft, read_latest_commit
from tilekin.streaming.replay import catch_up
from tilekin.streaming.search import apply_index_updates


def changes(spark, day: int, vectors: dict):
    """Build a DataFrame of changes for the given day. A None vector deletes the tile."""
    rows = [
        (
            tile_id,
            samples.day(day),
            0,
            None if vector is None else pack_matrix(vector[None])[0].as_py(),
        )
        for tile_id, vector in vectors.items()
    ]
    schema = "tile_id string, changed_at timestamp, update_id bigint, vector binary"
    return spark.createDataFrame(rows, schema)


def nearest(index, probes: dict) -> list[tuple]:
    return as_rows(
        nearest_index.find_nearest_tiles(
            index, make_packed_df(index.spark, probes)
        ).toArrow()
    )


def test_deleted_vectors_are_excluded_from_shortlists_and_can_be_reinserted(
    spark, tmp_path
):
    tiles = make_terrain_tiles(900, themes=5)
    new_tiles = dict(itertools.islice(tiles.items(), 1, 41))
    near_duplicates = make_near_duplicates("copy", tiles["t0"], 200)
    initial_tiles = {
        tile_id: vector for tile_id, vector in tiles.items() if tile_id not in new_tiles
    } | {"twin": tiles["t0"]}
    base_index = nearest_index.build_index(
        make_packed_df(spark, initial_tiles | near_duplicates), str(tmp_path)
    )

    changes_df = changes(
        spark, 5, dict.fromkeys([*near_duplicates, "twin"]) | new_tiles
    )
    updated_index = nearest_index.update_index(base_index, changes_df)
    assert dict(
        updated_index.table("coded_lists").groupBy("move").count().collect()
    ) == {1: 40, -1: 200}
    assert (
        nearest_index.update_index(
            updated_index, changes_df.union(changes(spark, 4, near_duplicates))
        )
        is updated_index
    )

    tiles["back"] = near_duplicates["copy-7"]
    reinserted_index = nearest_index.update_index(
        updated_index, changes(spark, 6, {"back": tiles["back"]})
    )
    assert (
        reinserted_index.table("vectors").isEmpty()
        and len(vector_store.segments(reinserted_index)) == 3
    )
    probes = dict(itertools.islice(tiles.items(), 0, None, 10))
    rows = nearest(reinserted_index, probes)
    assert_approximate_neighbours(rows, tiles, probes)
    assert ("t0", 1, "back") in [row[:3] for row in rows]

    compacted_index = vector_store.compact_segments(reinserted_index)
    assert dict(
        compacted_index.table("coded_lists").groupBy("move").count().collect()
    ) == {1: 40, -1: 199}
    assert sorted(nearest(compacted_index, probes)) == sorted(rows)


def test_codebook_is_refitted_after_large_update(spark, tmp_path):
    tiles = make_terrain_tiles(300, themes=5)
    base_index = nearest_index.build_index(
        make_packed_df(spark, {"old": BASE_VECTORS[0]}), str(tmp_path)
    )
    refitted_index = nearest_index.update_index(
        base_index, changes(spark, 5, tiles | {"old": None})
    )
    assert len(vector_store.segments(refitted_index)) == 1
    assert (refitted_index.facts["fitted"], refitted_index.facts["turnover"]) == (
        300,
        0,
    )
    assert (
        nearest_index.update_index(
            refitted_index, changes(spark, 4, {"old": BASE_VECTORS[0]})
        )
        is refitted_index
    )
    probes = dict(itertools.islice(tiles.items(), 0, None, 10))
    assert_approximate_neighbours(nearest(refitted_index, probes), tiles, probes)


def test_segment_merge_and_compaction_preserve_results_after_crash(
    spark, tmp_path, monkeypatch, capsys
):
    def find_matches() -> list:
        index = read_latest_commit(spark, str(tmp_path))
        probe_df = make_packed_df(spark, {"probe": BASE_VECTORS[0]})
        return sorted(
            row[1:] for row in tolerant_index.look_alikes(index, probe_df).collect()
        )

    def commit_unless_segment_merge(draft, **metadata):
        if metadata["builds_on"] == [base_index.version]:
            raise ConnectionError("the folding is cut off")
        return original_commit(draft, **metadata)

    tiles = {"a": BASE_VECTORS[0], "b": BASE_VECTORS[1], "c": BASE_VECTORS[0]}
    base_index = tolerant_index.build_index(make_packed_df(spark, tiles), str(tmp_path))
    original_commit = Draft.commit
    monkeypatch.setattr(vector_store, "_MAX_SEGMENTS", 2)
    updated_index = tolerant_index.update_index(
        base_index, changes(spark, 5, {"a": None, "d": BASE_VECTORS[0]})
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Draft, "commit", commit_unless_segment_merge)
        tolerant_index.update_index(
            updated_index,
            changes(spark, 5, {"b": perturb_vector(BASE_VECTORS[0], 1, 2)}),
        )
    assert find_matches() == [("b", 2), ("c", 0), ("d", 0)]

    merged_index = tolerant_index.update_index(
        read_latest_commit(spark, str(tmp_path)), changes(spark, 6, {"d": None})
    )
    assert merged_index.facts["builds_on"] == [base_index.version]
    assert {row.tile_id for row in merged_index.table("tiles_by_kind").collect()} == {
        "a",
        "b",
    }
    assert find_matches() == [("b", 2), ("c", 0)]

    cli.main(["compact", str(tmp_path)])
    assert "rewrote 2 segments" in capsys.readouterr().out
    compacted_index = read_latest_commit(spark, str(tmp_path))
    assert (
        len(vector_store.segments(compacted_index)) == 1
        and compacted_index.table("vectors").count() == 2
    )
    assert (
        tolerant_index.update_index(
            compacted_index, changes(spark, 4, {"a": BASE_VECTORS[0], "b": None})
        )
        is compacted_index
    )
    assert find_matches() == [("b", 2), ("c", 0)]


def test_concurrent_writers_do_not_lose_updates(spark, tmp_path, monkeypatch):
    def read_contents_with_concurrent_update(index):
        tolerant_index.update_index(index, changes(spark, 5, {"b": BASE_VECTORS[1]}))
        return original_contents(index)

    base_index = tolerant_index.build_index(
        make_packed_df(spark, {"a": BASE_VECTORS[0]}), str(tmp_path)
    )
    original_contents = vector_store.contents
    monkeypatch.setattr(vector_store, "contents", read_contents_with_concurrent_update)
    with pytest.raises(CommitConflictError):
        tolerant_index.compact_index(base_index)
    with pytest.raises(CommitConflictError):
        tolerant_index.update_index(base_index, changes(spark, 6, {"a": None}))
    active_df = original_contents(read_latest_commit(spark, str(tmp_path))).filter(
        "vector IS NOT NULL"
    )
    assert {row.tile_id for row in active_df.collect()} == {"a", "b"}


def test_stream_retries_batch_after_commit_conflict_with_compaction(spark, tmp_path):
    def update_after_compaction(index, batch_df):
        if index.version == base_index.version:
            tolerant_index.compact_index(index)
        return tolerant_index.update_index(index, batch_df)

    index_dir = f"{tmp_path}/index"
    changes_df = changes(spark, 5, {"b": BASE_VECTORS[1]})
    changes_df.write.parquet(f"{tmp_path}/feed")
    stream_df = spark.readStream.schema(changes_df.schema).parquet(f"{tmp_path}/feed")
    with pytest.raises(FileNotFoundError):
        apply_index_updates(stream_df, index_dir, tolerant_index.update_index)
    base_index = tolerant_index.build_index(
        make_packed_df(spark, {"a": BASE_VECTORS[0]}), index_dir
    )
    catch_up(apply_index_updates(stream_df, index_dir, update_after_compaction))
    compacted_segment, update_segment = vector_store.segments(
        read_latest_commit(spark, index_dir)
    )
    assert compacted_segment.version == base_index.version + 1
    assert [row.tile_id for row in update_segment.table("kinds_by_tile").collect()] == [
        "b"
    ]
