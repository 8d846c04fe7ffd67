"""Tests for archive extraction, scene decoding and tiling."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests import brute_force, samples
from tilekin.functions.vectors import unpack
from tilekin.operators import deliveries, pixel_rows, scenes, tiles
from tilekin.sources.rasters import UnusableFileError, decode_image, first_member
from tilekin.sources.tables import SCHEMAS

SMALL_TIFF = samples.tiff(samples.make_image(0, 6, 5), strip_height=2)
SMALL_ARCHIVE = samples.make_zip({"a.tif": SMALL_TIFF})


@pytest.fixture
def deliver(spark):
    def make_archives_df(**files):
        rows = [(f"/in/{name}", content) for name, content in files.items()]
        return deliveries.with_scene_id(
            spark.createDataFrame(rows, "file_path string, file_bytes binary")
        )

    return make_archives_df


@settings(deadline=None)
@given(
    st.integers(1, 30),
    st.integers(1, 30),
    st.integers(1, 5),
    st.sampled_from("<>"),
    st.integers(1, 40),
)
def test_decoding_is_independent_of_byte_order_and_strip_height(
    height, width, channels, order, strip_height
):
    pixels = samples.make_image(height, height, width, channels)
    assert np.array_equal(
        decode_image(samples.tiff(pixels, order, strip_height)), pixels
    )


def test_strips_may_be_stored_in_any_order():
    offsets = np.array([8, 48, 88], "<u4")
    reordered_tiff = SMALL_TIFF.replace(offsets.tobytes(), offsets[::-1].tobytes())
    assert np.array_equal(
        decode_image(reordered_tiff), decode_image(SMALL_TIFF)[[4, 5, 2, 3, 0, 1]]
    )


def test_truncated_files_are_rejected():
    for length in range(len(SMALL_TIFF)):
        with pytest.raises(UnusableFileError, match="bad_tif"):
            decode_image(SMALL_TIFF[:length])
    for length in range(len(SMALL_ARCHIVE)):
        with pytest.raises(UnusableFileError, match="bad_zip"):
            first_member(SMALL_ARCHIVE[:length])


@pytest.mark.parametrize(
    ("read", "intact"),
    [(decode_image, SMALL_TIFF), (first_member, SMALL_ARCHIVE)],
    ids=["tiff", "zip"],
)
def test_corruption_raises_only_known_error_statuses(read, intact):
    # Corrupt each byte in turn; the files are synthetic test data.
    for offset in range(len(intact)):
        for value in (0, 1, 14, 128, 255):
            try:
                read(intact[:offset] + bytes([value]) + intact[offset + 1 :])
            except UnusableFileError as error:
                assert str(error) in {
                    "bad_zip",
                    "no_tif",
                    "bad_member",
                    "bad_tif",
                    "bad_channels",
                }


def test_each_corruption_type_gets_expected_status(deliver):
    cases = samples.make_corrupt_archives()
    status_df = scenes.check_scenes(
        deliver(**{name: content for name, (content, _) in cases.items()})
    )
    assert dict(status_df.select("scene_id", "status").collect()) == {
        n: s for n, (_, s) in cases.items()
    }


def test_on_error_fail_reports_file_path(deliver):
    with pytest.raises(PythonException, match="/in/broken: bad_zip"):
        scenes.tile_grid(deliver(broken=b"junk"), on_error="fail").collect()
    with pytest.raises(ValueError, match="on_error"):
        scenes.tile_grid(deliver(broken=b"junk"), on_error="ignore")


def test_custom_decoder_handles_unsupported_formats(deliver):
    compressed = deliver(
        scene=samples.archive(samples.make_image(0, 5, 5), compression=5)
    )
    assert scenes.raster_shapes(compressed, on_error="keep").first().status == "bad_tif"
    shapes = scenes.raster_shapes(
        compressed, decoder=lambda content: np.zeros((7, 9), np.uint8)
    )
    assert shapes.select("height", "width", "channels").collect() == [(7, 9, 1)]


@pytest.mark.parametrize(
    ("cut", "count"),
    [
        (lambda df: scenes.tile_grid(df, 3, 2), 6),
        (lambda df: scenes.tile_by_size(df, 10), 12),
    ],
    ids=["grid", "size"],
)
def test_tiles_cover_scene_exactly_once(deliver, cut, count):
    scene = samples.make_image(3, 30, 40)
    reconstructed = np.zeros(scene.shape, int)
    tile_rows = (
        cut(deliver(s=samples.archive(scene))).orderBy("top_y", "left_x").collect()
    )
    for tile in tile_rows:
        region = reconstructed[tile.top_y :, tile.left_x :][: tile.height, : tile.width]
        region += np.frombuffer(tile.pixels, np.uint8).reshape(region.shape)
    assert np.array_equal(reconstructed, scene)
    assert [tile.tile_id for tile in tile_rows] == [
        f"s-{index}" for index in range(count)
    ]


def test_all_extraction_pipelines_produce_same_features(deliver):
    archives = deliver(s=samples.archive(samples.make_image(4, 250, 500)))
    rasters_df = scenes.extract_rasters(archives, part_bytes=40_000)
    tiles_df = scenes.tile_grid(scenes.load_scenes(rasters_df, part_bytes=40_000))
    feature_dfs = [
        scenes.explode_tile_features(scenes.scene_features(archives)).select(
            "tile_id", unpack("vector")
        ),
        tiles.tile_features(tiles_df).select("tile_id", unpack("vector")),
        pixel_rows.build_feature_vectors(
            tiles.block_means(tiles_df).select("tile_id", "cells")
        ),
        pixel_rows.build_feature_vectors(
            pixel_rows.compute_grid_means(tiles.explode_pixels(tiles_df))
        ),
    ]
    first, *others = (dict(df.collect()) for df in feature_dfs)
    assert len(first) == 25 and all(other == first for other in others)


def test_full_size_scene_tiles_are_numbered_in_row_major_order(deliver):
    scene = samples.make_image(5, 250, 250).repeat(10, axis=0).repeat(10, axis=1)
    features_df = scenes.explode_tile_features(
        scenes.scene_features(deliver(s=samples.archive(scene)))
    )
    actual = {
        row[0]: row[1:]
        for row in features_df.select("tile_id", "corner", unpack("vector")).collect()
    }
    assert len(actual) == 25
    for index, (y, x) in {
        0: (0, 0),
        1: (0, 500),
        18: (1500, 1500),
        19: (1500, 2000),
    }.items():
        features = brute_force.extract_features(
            brute_force.compute_intensities(scene[y : y + 500, x : x + 500])
        )
        assert actual[f"s-{index}"] == (scene[y, x].tolist(), features.tolist())


def test_double_size_scene_yields_25_tiles_by_grid_and_100_by_size(deliver):
    archives = deliver(s=samples.archive(np.zeros((5000, 5000, 4), np.uint8)))
    assert scenes.explode_tile_features(scenes.scene_features(archives)).count() == 25
    assert (
        scenes.explode_tile_features(
            scenes.scene_features(archives, tile_size=500)
        ).count()
        == 100
    )


def test_pixel_at_reads_filtered_tiles_and_is_null_out_of_bounds(deliver):
    scene = samples.make_image(6, 10, 15)
    filtered_df = tiles.filter_tiles(
        scenes.tile_grid(deliver(s=samples.archive(scene))), ["s-6", "S-0"]
    )
    pixels_df = filtered_df.select(
        tiles.pixel_at(1, 2), tiles.pixel_at(2, 0), tiles.pixel_at(0, 3)
    )
    assert pixels_df.collect() == [(scene[3, 5].tolist(), None, None)]


@pytest.mark.parametrize(
    ("name", "layout"), [("tile_grid", (2, 3)), ("tile_by_size", (2,))]
)
def test_pixel_rows_are_tiled_like_packed_scenes(spark, deliver, name, layout):
    images = {
        "fits": samples.make_image(7, 4, 6),
        "does not": samples.make_image(7, 5, 6),
    }
    rows = [
        row
        for scene, image in images.items()
        for row in samples.image_to_pixel_rows(scene, image)
    ]
    pixels_df = getattr(pixel_rows, name)(
        spark.createDataFrame(rows, SCHEMAS["tile_pixels"]), *layout
    )
    packed_df = getattr(scenes, name)(
        deliver(**{s: samples.archive(i) for s, i in images.items()}), *layout
    )
    assert pixels_df.count() == 24
    assert sorted(pixels_df.collect()) == sorted(
        tiles.explode_pixels(packed_df).collect()
    )


def test_block_means_supports_fixed_block_size(deliver):
    scene = samples.make_image(8, 20, 30)
    single_tile_df = scenes.tile_grid(deliver(s=samples.archive(scene)), 1, 1)
    expected = (
        brute_force.compute_intensities(scene).reshape(2, 10, 3, 10).mean(axis=(1, 3))
    )
    assert (
        tiles.block_means(single_tile_df, block=10).first().cells
        == expected.ravel().tolist()
    )
    assert tiles.block_means(single_tile_df, block=4).first().cells is None


def test_truncated_strip_keeps_complete_tiles(spark):
    rows = [
        *samples.image_to_pixel_rows("strip", samples.make_image(0, 999, 50)),
        ("strip", -1, 0, 1, 1, 1, 1),
    ]
    tiled_df = pixel_rows.tile_by_size(
        spark.createDataFrame(rows, SCHEMAS["tile_pixels"]), 50, ragged=True
    )
    complete_tiles = pixel_rows.compute_grid_means(tiled_df).select("tile_id").collect()
    assert sorted(complete_tiles) == sorted((f"strip-{index}",) for index in range(19))


def test_footprints_require_valid_world_file(deliver):
    image = samples.tiff(samples.make_image(0, 10, 20))
    world_files = {
        "rotated": {"in/a.tfw": b" 2\r\n1e0 -.5 -3.\t100 +200\n"},
        "elsewhere": {"a.tfw": b"1 0 0 1 0 0", "in/a.TFW": b"1 0 0 1 0 0"},
        **{
            f"bad {last_value}": {"in/a.tfw": b"1 0 0 1 0 " + last_value.encode()}
            for last_value in ("", "0 0", "nan", "1e999", "1_0", "1,5")
        },
    }
    archives = deliver(
        **{
            name: samples.make_zip({"in/a.tif": image, **files})
            for name, files in world_files.items()
        }
    )
    actual = {
        row.scene_id: row[2:]
        for row in scenes.compute_tile_footprints(archives)
        .filter("tile_id LIKE '%-7'")
        .collect()
    }
    assert actual == dict.fromkeys(world_files, (None,) * 4) | {
        "rotated": (113.25, 122.25, 197.0, 207.0)
    }
