"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest

from tilekin.operators import catalog, lsh, pixel_rows, ranking, scenes, tiles, versions
from tilekin.plans import inputs
from tilekin.plans.tiles import probe_corner_pixels, tile_pixel_export
from tilekin.sources.tables import read_table
from tilekin.streaming.replay import StreamReplayer


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle (Exchange node) in a formatted plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_index_entries_are_built_from_archives_without_shuffle(
    spark, awkward_dir, plan_of
):
    features_df = scenes.scene_features(
        inputs.load_current_archives(spark, awkward_dir)
    )
    signatures_df = lsh.chunk_signatures(scenes.explode_tile_features(features_df))
    assert not get_shuffle_columns(plan_of(lsh.build_index_entries(signatures_df)))


def test_archives_are_not_shuffled_when_file_list_exceeds_broadcast_limit(
    cramped_spark, awkward_dir, plan_of
):
    assert not get_shuffle_columns(
        plan_of(
            scenes.tile_grid(inputs.load_current_archives(cramped_spark, awkward_dir))
        )
    )


@pytest.mark.parametrize("superseded", [20, 400])
def test_saturated_filters_shuffle_few_images_and_decode_only_latest(
    cramped_spark, monkeypatch, superseded
):
    monkeypatch.setattr(versions, "_FILTER_WORDS", 64)
    filtered_dfs, original_sift = [], versions._sift
    monkeypatch.setattr(
        versions,
        "_sift",
        lambda *args, caught: filtered_dfs.append(original_sift(*args, caught))
        or filtered_dfs[-1],
    )
    images = cramped_spark.range(4000 + superseded).selectExpr(
        "id % 4000 AS key", "id AS time", "id AS row_address"
    )
    latest_df = versions.transform_latest_images(
        images, ["key"], ["time"], then=lambda df: df.select("time")
    )
    assert sorted(row.time for row in latest_df.collect()) == list(
        range(superseded, 4000 + superseded)
    )
    _, _, joined_count, bypassed_count = (df.count() for df in filtered_dfs)
    assert (
        0 < joined_count <= 2.5 * superseded and joined_count + bypassed_count >= 4000
    )


def test_excluding_many_keys_shuffles_only_possible_matches(cramped_spark, monkeypatch):
    filtered_dfs, original_sift = {}, versions._sift
    monkeypatch.setattr(
        versions,
        "_sift",
        lambda *a, caught: filtered_dfs.setdefault(caught, original_sift(*a, caught)),
    )
    df = cramped_spark.range(5000).selectExpr("nullif(id, 7) AS id", "'mine' AS _word")
    result = versions.exclude_keys(df, df.id, cramped_spark.range(0, 5000, 10))
    assert (
        result.columns == df.columns
        and result.count() == 4500
        and result.filter("id % 10 = 0").isEmpty()
    )
    assert 500 <= filtered_dfs[True].count() < 510


def test_small_probe_list_is_pushed_down_to_scan(spark, awkward_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(tile_id",
        plan_of(probe_corner_pixels(spark, awkward_dir)),
    )


def test_tiles_are_deduplicated_without_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(
        tiles.tile_features(
            tiles.get_usable_tiles(read_table(spark, awkward_dir, "raster_tiles"))
        )
    )
    assert not get_shuffle_columns(plan)


def test_features_are_read_once_and_never_shuffled(spark, awkward_dir, plan_of):
    signatures_df = catalog.select_distinct_tiles(
        read_table(spark, awkward_dir, "tile_vectors"), "signature"
    )
    plan = plan_of(lsh.build_index_entries(signatures_df))
    (columns,) = get_shuffle_columns(plan)
    assert "features" not in columns
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<tile_id:string,features:array<tinyint>>"
    ]


def test_pixels_are_shuffled_once_as_blocks(spark, awkward_dir, plan_of):
    (columns,) = get_shuffle_columns(
        plan_of(
            pixel_rows.compute_block_means(
                read_table(spark, awkward_dir, "tile_pixels")
            )
        )
    )
    assert "block_x" in columns and not re.search(r"\bx#", columns)


def test_candidate_search_broadcasts_small_probe_set(spark, awkward_dir, plan_of):
    signatures_df = inputs.materialize_catalog(spark, awkward_dir, "signature")
    plan = plan_of(
        lsh.find_lsh_candidates(
            signatures_df, inputs.filter_to_probes(signatures_df, awkward_dir)
        )
    )
    assert "BroadcastHashJoin" in plan and not get_shuffle_columns(plan)
    assert plan.count("md5(") == 1


def test_candidate_search_does_not_broadcast_large_probe_set(
    cramped_spark, awkward_dir, plan_of
):
    signatures_df = inputs.materialize_catalog(cramped_spark, awkward_dir, "signature")
    plan = plan_of(lsh.find_lsh_candidates(signatures_df, signatures_df))
    assert "Broadcast" not in plan and "Cartesian" not in plan
    assert (
        len([columns for columns in get_shuffle_columns(plan) if "_task" in columns])
        == 2
    )


def test_tiles_are_prefiltered_to_candidates_without_join(spark, awkward_dir, plan_of):
    signatures_df = inputs.materialize_catalog(spark, awkward_dir, "signature")
    probes = inputs.filter_to_probes(signatures_df, awkward_dir)
    prefiltered_df = lsh.prefilter_by_probe_keys(signatures_df, probes)
    candidates = (
        lsh.find_lsh_candidates(signatures_df, probes).select("candidate_id").distinct()
    )
    assert sorted(prefiltered_df.select("tile_id").collect()) == sorted(
        candidates.collect()
    )
    assert prefiltered_df.count() < signatures_df.count() and "Exchange" not in plan_of(
        prefiltered_df
    )


def test_only_large_rankings_are_range_partitioned(spark, cramped_spark, plan_of):
    columns = "id % 2 AS probe_id", "id AS candidate_id", "double(id % 7) AS distance"
    unsplit_df, split_df = (
        ranking.rank_candidates(s.range(60).selectExpr(*columns))
        for s in (spark, cramped_spark)
    )
    assert len(get_shuffle_columns(plan_of(unsplit_df))) == 1 and "_piece" in plan_of(
        split_df
    )
    assert sorted(unsplit_df.collect()) == sorted(split_df.collect())


def test_top_k_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    vectors_df = inputs.materialize_catalog(spark, awkward_dir, "vector")
    plan = plan_of(
        ranking.find_nearest_by_features(
            vectors_df, inputs.filter_to_probes(vectors_df, awkward_dir)
        )
    )
    (columns,) = get_shuffle_columns(plan)
    assert "vector" not in columns and "Join" not in plan
    assert re.search(r"row_number\(\), 20, Partial", plan)


def test_stream_replay_partitions_deliveries_without_sorting(spark, awkward_dir):
    StreamReplayer(spark, awkward_dir).stream("tile_pixels")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan


def test_export_runs_multiple_tasks_per_core(spark, tmp_path):
    num_files = 6 * spark.sparkContext.defaultParallelism
    columns = (
        "string(id) AS tile_id",
        "1 AS height",
        "1 AS width",
        "4 AS channels",
        "X'01020304' AS pixels",
    )
    spark.range(0, num_files, 1, num_files).selectExpr(*columns).write.parquet(
        f"{tmp_path}/raster_tiles.parquet"
    )
    exported = tile_pixel_export(spark, str(tmp_path), f"{tmp_path}/export")
    assert [row[1:] for row in exported.collect()] == [(1, 34)] * num_files
    assert len(exported.inputFiles()) >= num_files / 2
