"""Tests for the side outputs that jobs write in addition to their result, and for the CLI."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.brute_force import ExpectedResults
from tilekin import cli
from tilekin.jobs import JOBS
from tilekin.sources.outputs import read_output, versions
from tilekin.sources.rasters import UnusableFileError
from tilekin.streaming.imagery import read_quarantined_files


@pytest.fixture(scope="module")
def expected(awkward_dir) -> ExpectedResults:
    return ExpectedResults(awkward_dir)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a function that runs a job and returns a reader for its output tables."""

    def run_job(job: str, **options):
        JOBS[job](spark, awkward_dir, str(tmp_path), **options)
        return (
            lambda table, *columns: read_output(spark, f"{tmp_path}/{table}")
            .select(*columns)
            .collect()
        )

    return run_job


def test_skipped_files_are_reported_by_name(run, expected):
    skipped = run("archive_features")("skipped", "scene_id", "status")
    assert sorted(skipped) == sorted(
        (s.name, s.status) for s in expected.current if s.status != "ok"
    )
    skipped = run("archive_tiles")("skipped", "scene_id")
    assert sorted(skipped) == sorted(
        (s.name,) for s in expected.current if not s.divides(5)
    )


@pytest.mark.parametrize(
    "job, needed", [("extracted_tiffs", "member"), ("decoded_scenes", "pixels")]
)
def test_full_image_jobs_report_skip_reasons(run, expected, job, needed):
    expected_rows = [
        (scene.name, scene.status)
        for scene in expected.current
        if getattr(scene, needed) is None
    ]
    assert sorted(run(job)("skipped", "scene_id", "status")) == sorted(expected_rows)


@pytest.mark.parametrize("job, side", [("archive_tiles", 5), ("fixed_size_tiles", 500)])
def test_tiling_reports_skip_reasons_without_broadcast_joins(
    cramped_spark, awkward_dir, expected, tmp_path, job, side
):
    JOBS[job](cramped_spark, awkward_dir, str(tmp_path))
    skipped = (
        read_output(cramped_spark, f"{tmp_path}/skipped")
        .select("scene_id", "status")
        .collect()
    )
    expected_rows = [
        (s.name, s.status.replace("ok", "bad_size"))
        for s in expected.current
        if not s.divides(side)
    ]
    assert sorted(skipped) == sorted(expected_rows)


def test_end_to_end_search_writes_spot_checks_and_reports_all_skipped_files(
    run, expected
):
    read_rows = run("similar_tiles_search")
    expected_catalog = expected.archives
    skipped = read_rows("skipped", "scene_id") + read_rows(
        "skipped_as_empty", "scene_id"
    )
    assert sorted(skipped) == sorted(
        (scene.name,) for scene in expected.current if scene.status != "ok"
    )
    assert sorted(read_rows("candidates", "probe_id", "candidate_id")) == sorted(
        expected_catalog.pairs()
    )
    corners = {row[0]: row[-2].tolist() for row in expected.archive_tiles()}
    assert dict(read_rows("corners", "tile_id", "corner")) == {
        probe: corners[probe] for probe in expected_catalog.probes
    }
    assert sorted(
        read_rows("previews", "tile_id", "first_features", "last_features")
    ) == [
        (
            probe,
            expected_catalog.vectors[probe][:3].tolist(),
            expected_catalog.vectors[probe][-3:].tolist(),
        )
        for probe in expected_catalog.probes
    ]


def test_stream_quarantines_each_invalid_file_once(spark, run, expected, tmp_path):
    run("stream_archive_features")
    quarantined = (
        read_quarantined_files(spark, str(tmp_path))
        .select("file_path", "status")
        .collect()
    )
    assert sorted(quarantined) == sorted(
        (v.path, v.status) for v in expected.versions if v.status != "ok"
    )


def test_archive_audit_quarantines_invalid_files_and_raises_in_strict_mode(
    run, expected
):
    rejected = [
        (v.path, v.status, v.content) for v in expected.versions if v.status != "ok"
    ]
    assert sorted(
        run("archive_audit")("quarantine", "file_path", "status", "file_bytes")
    ) == sorted(rejected)
    with pytest.raises(UnusableFileError, match="/in/1/mended.zip: no_bytes"):
        run("archive_audit", strict=True)


def test_each_vector_is_either_accepted_or_quarantined(run, expected):
    read_rows = run("vector_audit")
    assert sorted(read_rows("accepted", "tile_id", "features")) == sorted(
        (tile_id, row["features"]) for tile_id, row in expected.entries.items()
    )
    assert sorted(read_rows("quarantine", "tile_id")) == [
        (f"bad-{n}",) for n in range(9)
    ]


def test_invalid_tiles_are_quarantined_with_a_reason(run):
    reasons = dict(run("tile_feature_vectors")("quarantine", "tile_id", "status"))
    assert reasons == {
        **dict.fromkeys(["t-null", "t-cut", "t-huge"], "bad_pixels"),
        **dict.fromkeys(
            ["t-one", "t-odd", "t-empty", "t-negative", "t-no-height"], "bad_size"
        ),
        **dict.fromkeys(["t-three", "t-no-channels"], "bad_channels"),
    }


def test_ignored_updates_are_quarantined(run, expected):
    all_ids = {row["update_id"] for row in expected.rows("vector_updates")}
    ignored_ids = all_ids - {change["update_id"] for change in expected.changes}
    assert sorted(run("catalog_merge")("quarantine", "update_id")) == [
        (n,) for n in sorted(ignored_ids)
    ]


def test_rejected_settings_are_reported(run):
    assert dict(run("lsh_tuning")("rejected_settings", "config_id", "status")) == {
        **dict.fromkeys([8, 9, 11], "bad_band_count"),
        **dict.fromkeys([10, 12], "bad_bucket_count"),
    }


@pytest.mark.parametrize(
    ("job", "table", "order"),
    [
        ("sorted_tile_catalog", "listing", ["tile_id"]),
        ("bucket_index", "index", ["band", "bucket"]),
        ("band_groups", "band_members", ["band", "bits"]),
    ],
)
def test_output_files_are_sorted(spark, run, tmp_path, job, table, order):
    run(job)
    (version_dir,) = versions(spark, f"{tmp_path}/{table}")
    keys = [
        tuple(row.values())
        for row in pq.read_table(version_dir, columns=order).to_pylist()
    ]
    assert keys and keys == sorted(keys)


def test_index_is_stored_with_its_settings(run):
    assert set(
        run("bucket_index", bands=8, buckets=50)("index", "band_count", "bucket_count")
    ) == {(8, 50)}


def test_batch_distances_match_stored_embeddings(run):
    read_rows = run("similar_tiles_by_batch", batches=5)
    embeddings = {
        tile_id: np.array(values)
        for tile_id, values in read_rows("embeddings", "tile_id", "embedding")
    }
    assert set(read_rows("embeddings", "batch_id")) == {
        (batch_id,) for batch_id in range(5)
    }
    for probe, candidate, distance in read_rows(
        "ranked", "probe_id", "candidate_id", "distance"
    ):
        assert distance == pytest.approx(
            np.linalg.norm(embeddings[probe] - embeddings[candidate]), abs=1e-9
        )


def test_rerunning_report_overwrites_previous_output(run, expected):
    run("tile_search_report")
    pairs = run("tile_search_report")("candidates", "probe_id", "candidate_id")
    assert sorted(pairs) == sorted(expected.delivered.pairs(8, 50))


def test_cli_searches_input_directory(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    scene = samples.make_image(1, 250, 250)
    (landing_dir / "later").mkdir(parents=True)
    (landing_dir / "north.zip").write_bytes(samples.archive(scene))
    (landing_dir / "later" / "north again.zip").write_bytes(
        samples.archive(scene, order=">")
    )
    (landing_dir / "south.zip").write_bytes(
        samples.archive(samples.make_image(2, 250, 250))
    )
    (landing_dir / "notes.txt").write_text("not imagery")
    (tmp_path / "probes.txt").write_text("north.zip-18\n")

    options = [
        "--probe-file",
        f"{tmp_path}/probes.txt",
        "--equal-bands",
        "--format",
        "json",
    ]
    cli.main(["search", str(landing_dir), output_dir, *options])

    def read_rows(table: str, *columns: str) -> list:
        return sorted(
            read_output(spark, f"{output_dir}/{table}", "json")
            .select(*columns)
            .collect()
        )

    assert read_rows("ranked", "rank", "candidate_id", "distance") == [
        (1, "north again.zip-18", 0.0),
        (2, "north.zip-18", 0.0),
    ]
    assert read_rows("corners", "corner") == [(scene[150, 150].tolist(),)]
    assert read_rows("skipped", "scene_id", "status") == [("notes.txt", "bad_zip")]
    assert "north again.zip-18" in capsys.readouterr().out


def test_cli_runs_and_lists_jobs(spark, awkward_dir, expected, tmp_path, capsys):
    cli.main(["run", "bucket_index", awkward_dir, str(tmp_path)])
    assert sorted(read_output(spark, f"{tmp_path}/result").collect()) == sorted(
        expected.bucket_index()
    )
    capsys.readouterr()
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    cli.main(["jobs", "bucket_index"])
    assert "`bucket_count`" in capsys.readouterr().out
