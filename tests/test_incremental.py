"""Tests for incremental table merges, idempotency and crash recovery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import ExpectedResults, group_by_key
from tests.comparisons import as_rows, verify_job_result
from tilekin.jobs import JOBS
from tilekin.operators import deliveries, incremental, scenes
from tilekin.sources import outputs
from tilekin.sources.tables import read_table
from tilekin.streaming import replay, sinks


def list_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def test_merge_ignores_stale_and_duplicate_changes_after_compaction(spark, tmp_path):
    schema = "key string, time int, content string"
    table = incremental.KeyedTable(
        spark, str(tmp_path), schema, "key", ["time"], compact_after=2
    )

    def merge(*rows) -> int:
        return table.merge(spark.createDataFrame(rows, schema)).count()

    assert table.rows().isEmpty()
    assert merge(("a", None, "first"), ("b", 1, "first"), ("c", 1, "first")) == 3
    assert merge(("a", 2, "second"), ("a", 3, "third"), ("b", 5, None)) == 2
    snapshot_df = table.rows()
    assert merge(("a", 4, "fourth"), ("d", 1, "first")) == 2
    assert len(outputs.versions(spark, f"{tmp_path}/base")) == 2

    files_before = list_files(tmp_path)
    assert merge(("a", 4, "fourth"), ("b", 4, "too late")) == 0
    assert list_files(tmp_path) == files_before
    assert [row.content for row in sorted(table.rows().collect())] == [
        "fourth",
        None,
        "first",
        "first",
    ]
    assert [row.content for row in sorted(snapshot_df.collect())] == [
        "third",
        None,
        "first",
    ]


def test_restarted_ingestion_decodes_each_scene_once(spark, awkward_dir, tmp_path):
    archives_df = read_table(spark, awkward_dir, "scene_archives")
    table = incremental.open_scene_feature_table(spark, str(tmp_path))
    decoded_ids = []

    def decode(pending_df):
        decoded_ids.extend(
            row.scene_id for row in pending_df.select("scene_id").collect()
        )
        return scenes.scene_features(pending_df)

    scene_ids = sorted(scene.name for scene in ExpectedResults(awkward_dir).current)
    num_remaining = incremental.ingest_scenes(
        archives_df, table, decode, installments=3, stop_after=1
    )
    assert (
        0 < num_remaining < len(scene_ids)
        and table.rows().count() == len(scene_ids) - num_remaining
    )

    # Simulate a crash mid-write: data files exist, but there is no _SUCCESS marker.
    uncommitted_writer = scenes.scene_features(
        deliveries.get_latest_versions(archives_df)
    ).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{tmp_path}/changes-since-1/version=1")

    assert incremental.ingest_scenes(archives_df, table, decode, installments=2) == 0
    files_before = list_files(tmp_path)
    assert incremental.ingest_scenes(archives_df, table, decode) == 0
    assert list_files(tmp_path) == files_before
    assert (
        sorted(decoded_ids)
        == sorted(row.scene_id for row in table.rows().collect())
        == scene_ids
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("catalog_merge", "catalog"),
        ("scene_index_upsert", "index"),
        ("bucket_index_changes", "index"),
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job, table):
    JOBS[job](spark, awkward_dir, str(tmp_path))
    files_before = list_files(tmp_path / table)
    rerun_df = JOBS[job](spark, awkward_dir, str(tmp_path))
    assert list_files(tmp_path / table) == files_before
    verify_job_result(job, as_rows(rerun_df.toArrow()), ExpectedResults(awkward_dir))


@pytest.mark.parametrize("job", ["scene_index_upsert", "bucket_index_changes"])
def test_merge_recovers_from_crash_after_write(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    original_append = incremental.KeyedTable.append

    def append_then_fail(table, rows):
        is_merge = table.exists()
        original_append(table, rows)
        if is_merge:
            raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental.KeyedTable, "append", append_then_fail)
        JOBS[job](spark, awkward_dir, str(tmp_path))
    verify_job_result(
        job,
        as_rows(JOBS[job](spark, awkward_dir, str(tmp_path)).toArrow()),
        ExpectedResults(awkward_dir),
    )


def test_state_store_buffers_pixels_only_for_incomplete_blocks(
    spark, awkward_dir, tmp_path
):
    JOBS["stream_pixel_blocks"](spark, awkward_dir, str(tmp_path))
    pixels = ExpectedResults(awkward_dir).pixels
    blocks = group_by_key(
        ((tile_id, y // 10, x // 10), level)
        for tile_id in pixels
        for (y, x), level in pixels[tile_id].items()
    )
    num_buffered = sum(
        len(levels)
        for levels in blocks.values()
        if len(levels) < 100 and None not in levels
    )
    state_rows = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/checkpoint")
        .select("value.groupState.*")
        .collect()
    )
    assert (
        sum(len(row.waiting) for row in state_rows) == 4 * num_buffered
        and len(state_rows) < len(blocks) / 10
    )


@pytest.mark.parametrize("job", ["bucket_index_changes", "stream_bucket_sizes"])
def test_updated_index_matches_full_rebuild(spark, awkward_dir, tmp_path, job):
    JOBS[job](spark, awkward_dir, str(tmp_path))
    rows = incremental.open_index_table(spark, f"{tmp_path}/index").rows().collect()
    entries = {
        (row.tile_id, band): bucket
        for row in rows
        for band, bucket in enumerate(row.buckets or [])
    }
    assert entries == ExpectedResults(awkward_dir).merged_index


@pytest.mark.parametrize("job", [job for job in JOBS if job.startswith("stream_")])
def test_stream_recovers_from_crash_between_sink_write_and_checkpoint(
    spark, awkward_dir, monkeypatch, job
):
    original_for_each_batch = sinks.for_each_batch
    original_catch_up = replay.catch_up
    written_batch_ids = []

    def for_each_batch_failing_once(stream, output, store):
        def write_then_fail(batch_df, batch_id):
            store(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            if written_batch_ids == [0, 1]:
                raise OSError("the machine is gone")

        return original_for_each_batch(stream, output, write_then_fail)

    def catch_up_with_restart(writer):
        try:
            original_catch_up(writer)
        except StreamingQueryException:
            original_catch_up(writer)

    monkeypatch.setattr(sinks, "for_each_batch", for_each_batch_failing_once)
    monkeypatch.setattr(replay, "catch_up", catch_up_with_restart)
    result_df = JOBS[job](spark, awkward_dir)
    assert written_batch_ids == [0, 1, 1, 2]
    verify_job_result(job, as_rows(result_df.toArrow()), ExpectedResults(awkward_dir))
