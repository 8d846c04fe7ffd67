"""Tests for session configuration, archive folders and versioned output tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, spark_partition_id

from tests import samples
from tilekin import session
from tilekin.jobs import JOBS
from tilekin.operators import deliveries
from tilekin.sources import filesystem, folders, listing, outputs


def test_configure_preserves_user_settings(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.configure(new_session)
    assert new_session.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "7"
    assert new_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"


def test_shuffle_partitions_scale_with_input_size(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "file").write_bytes(bytes(1000))
    assert filesystem.get_total_bytes(spark, str(tmp_path)) == 1000
    new_session = spark.newSession()
    new_session.conf.unset("spark.sql.shuffle.partitions")
    assert (
        session.get_shuffle_partitions(
            session.configure(new_session, input_bytes=2**40)
        )
        == 4096
    )
    assert (
        session.get_shuffle_partitions(
            session.configure(spark.newSession(), input_bytes=2**40)
        )
        == 8
    )


@pytest.mark.parametrize(
    "job", ["archive_tiles", "pixel_block_means", "stream_repeated_tiles"]
)
def test_job_does_not_modify_session_config(spark, tiny_dir, job):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    assert (
        JOBS[job](new_session, tiny_dir).sparkSession is new_session
        and new_session.conf.getAll == original_conf
    )


def test_wide_scan_config_does_not_affect_other_scans(spark, tmp_path):
    spark.range(100).coalesce(1).write.parquet(f"{tmp_path}/rows")

    def read(scan_session):
        scan_session.conf.set("spark.sql.files.maxPartitionBytes", "100")
        return scan_session.read.parquet(f"{tmp_path}/rows")

    assert session.scan_wide_table(spark, read).rdd.getNumPartitions() > 1
    assert spark.read.parquet(f"{tmp_path}/rows").rdd.getNumPartitions() == 1


def test_scratch_paths_use_configured_shared_folder(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set(session.SHARED_FOLDER_SETTING, str(tmp_path))
    first, second = (session.new_scratch_path(new_session, "job") for _ in range(2))
    assert first != second and first.startswith(f"{tmp_path}/")


def test_cluster_requires_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.tilekin.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_folder(spark)


def test_edge_case_file_names_round_trip(spark, tmp_path):
    names = [
        "plain name.zip",
        "..",
        "x._COPYING_",
        "line\n",
        "encoded-names",
        "a.gz",
        *samples.EDGE_CASE_FILE_NAMES,
    ]
    files = {name: f"content of {name}".encode() for name in names}
    rows = [*files.items(), ("empty.zip", b""), ("null.zip", None)]
    folder = str(tmp_path / "landing zone é%41")
    archives = spark.createDataFrame(rows, "scene_id string, file_bytes binary")

    assert sorted(folders.write_archives(archives, folder).collect()) == [
        ("empty.zip",),
        ("null.zip",),
    ]
    assert Path(folder, "plain name.zip").read_bytes() == files["plain name.zip"]
    scanned = deliveries.with_scene_id(folders.scan_archives(spark, folder))
    assert dict(scanned.select("scene_id", "file_bytes").collect()) == files
    listed = deliveries.with_scene_id(
        folders.scan_archives(spark, folder, direct=True)
    ).collect()
    assert {row.scene_id: folders.read_file(row.file_uri) for row in listed} == files
    with pytest.raises(FileExistsError):
        folders.write_archives(archives, folder)


def test_task_retry_does_not_duplicate_files(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 3)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")
            yield batch.slice(3)

    files = spark.range(0, 6, 1, 1).selectExpr(
        "string(id) AS scene_id", "binary('content') AS file_bytes"
    )
    assert folders.write_archives(
        files.mapInArrow(fail_first_attempt, files.schema), f"{tmp_path}/in"
    ).isEmpty()
    assert folders.scan_archives(spark, f"{tmp_path}/in").count() == 6


@pytest.fixture
def tree(tmp_path) -> dict[str, int]:
    """Create a nested directory tree and return a mapping of file URI to size in bytes."""
    names = [
        f"{year}/{month}/{n}.zip" for year in "ab" for month in "xyz" for n in range(3)
    ]
    names += [
        "top.txt",
        "_old/1.zip",
        "_day=1/2.zip",
        "a/.3.zip",
        "a/4.zip._COPYING_",
        "a/x/b/c/d/é %41.zip",
    ]
    for size, name in enumerate(names):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    (tmp_path / "nothing here").mkdir()
    return {f"file:{tmp_path}/{name}": size for size, name in enumerate(names)}


@pytest.mark.parametrize("in_tasks", [True, False])
def test_multi_pass_listing_matches_spark_listing(
    spark, tmp_path, tree, monkeypatch, in_tasks
):
    monkeypatch.setattr(listing, "_TASK_ENTRIES", 9)
    if in_tasks:
        monkeypatch.delattr(filesystem, "children")
    else:
        monkeypatch.setattr(filesystem, "is_open_to_tasks", lambda uri: False)
    listed = listing.list_files(spark, str(tmp_path))
    assert sorted(listed.select("path", "file_size").collect()) == sorted(tree.items())
    assert listed.select(spark_partition_id()).distinct().count() > 1

    for pattern in ("*", "{1,2}.z?p"):
        scanned = (
            folders.scan_archives(spark, str(tmp_path), pattern)
            .drop("file_bytes")
            .collect()
        )
        assert sorted(
            folders.archives_from_listing(listed, pattern).drop("file_uri").collect()
        ) == sorted(scanned)
    skipped_statuses = sorted(
        row.status for row in folders.find_skipped_files(listed).collect()
    )
    assert skipped_statuses == ["empty_file", *["hidden_file"] * 3]


def test_list_files_supports_globs_and_raises_on_missing_folder(spark, tmp_path, tree):
    assert listing.list_files(spark, f"{tmp_path}/{{b,top*}}").count() == 10
    with pytest.raises(FileNotFoundError):
        listing.list_files(spark, f"{tmp_path}/missing")


@pytest.mark.parametrize("dies", ["writing a table", "before the record"])
def test_failed_run_preserves_previous_commit(spark, tmp_path, monkeypatch, dies):
    def run(rows: int, doomed: bool = False) -> None:
        second = spark.range(rows).filter(
            assert_true(col("id") >= int(doomed)).isNull()
        )
        outputs.write_results(
            {"first": spark.range(rows), "second": second}, str(tmp_path)
        )

    def get_row_counts() -> set[int]:
        names = ("first", "second")
        snapshot = outputs.read_latest_commit(spark, str(tmp_path))
        individual_tables = (
            outputs.read_output(spark, f"{tmp_path}/{name}") for name in names
        )
        return {
            table.count() for table in (*individual_tables, *map(snapshot.table, names))
        }

    run(3)
    with monkeypatch.context() as patch, pytest.raises((PySparkException, OSError)):
        if dies == "before the record":
            patch.setattr(filesystem, "move", Mock(side_effect=OSError))
        run(5, doomed=dies == "writing a table")
    assert spark.read.parquet(f"{tmp_path}/first/version=2").count() == 5
    assert get_row_counts() == {3}
    run(7)
    assert (
        get_row_counts() == {7}
        and len(outputs.versions(spark, f"{tmp_path}/first")) == 2
    )
    assert outputs.read_commit(spark, str(tmp_path), 1).table("second").count() == 3


def test_commit_stores_metadata_and_excludes_concurrent_draft_tables(spark, tmp_path):
    assert outputs.read_latest_commit(spark, str(tmp_path)) is None
    draft, concurrent_draft = (outputs.Draft(spark, str(tmp_path)) for _ in range(2))
    draft.write({"ours": spark.range(0)})
    concurrent_draft.write({"theirs": spark.range(2)})
    draft.commit(bands=4)
    with pytest.raises(FileExistsError):
        concurrent_draft.commit()
    snapshot = outputs.read_latest_commit(spark, str(tmp_path))
    assert snapshot.facts == {"bands": 4} and snapshot.table("ours").isEmpty()
    assert not outputs.versions(spark, f"{tmp_path}/theirs")


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_new_version_supersedes_old_without_affecting_existing_readers(
    spark, tmp_path, file_format
):
    previous_df = outputs.publish(spark.range(3), str(tmp_path), file_format)
    outputs.publish(spark.range(5), str(tmp_path), file_format)
    assert outputs.read_output(spark, str(tmp_path), file_format).count() == 5
    assert previous_df.count() == 3


def test_incomplete_versions_are_ignored(spark, tmp_path):
    table_path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        outputs.read_output(spark, table_path)
    outputs.publish(spark.range(3), table_path)
    with pytest.raises(PySparkException):
        outputs.publish(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), table_path
        )
    no_marker_writer = spark.range(4).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table_path}/version=9")
    assert outputs.read_output(spark, table_path).count() == 3
    outputs.publish(spark.range(6), table_path)
    assert outputs.read_output(spark, table_path).count() == 6


def test_micro_batch_replay_is_idempotent(spark, tmp_path):
    assert outputs.read_batches(spark, str(tmp_path), "id bigint").isEmpty()
    for batch_id in (0, 1, 1):
        outputs.publish_batch(
            spark.range(batch_id, batch_id + 1), str(tmp_path), batch_id
        )
    assert sorted(
        outputs.read_batches(spark, str(tmp_path), "id bigint").collect()
    ) == [(0, 0), (1, 1)]
