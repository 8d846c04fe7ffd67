"""Tests for the features of rotated and mirrored tiles, and for finding them in a standard index."""

import numpy as np

from tests import brute_force, samples
from tests.comparisons import as_rows, assert_oriented_similar_pairs
from tests.test_stored_indexes import make_packed_df
from tests.test_tolerant_groups import BASE_VECTORS, perturb_vector
from tilekin.functions.orientations import ORIENTATIONS, all_orientations
from tilekin.functions.vectors import as_matrix
from tilekin.operators import tolerant_index

PIXEL_TRANSFORMS = {
    "upright": lambda pixels: pixels,
    "turned_left": np.rot90,
    "half_turn": lambda pixels: pixels[::-1, ::-1],
    "turned_right": lambda pixels: np.rot90(pixels, -1),
    "mirrored": np.fliplr,
    "transposed": lambda pixels: pixels.swapaxes(0, 1),
    "flipped": np.flipud,
    "transverse": lambda pixels: pixels[::-1, ::-1].swapaxes(0, 1),
}


def extract_pixel_features(pixels: np.ndarray) -> np.ndarray:
    return brute_force.extract_features(brute_force.compute_intensities(pixels))


def test_vector_orientations_match_pixel_transforms(spark):
    pixels = samples.make_image(3, 100, 100)
    variants = (
        make_packed_df(spark, {"tile": extract_pixel_features(pixels)})
        .select(all_orientations("vector"))
        .toArrow()
    )
    for orientation, features in zip(
        ORIENTATIONS, as_matrix(variants[0][0].values), strict=True
    ):
        assert (
            features.any()
            and features.tolist()
            == extract_pixel_features(PIXEL_TRANSFORMS[orientation](pixels)).tolist()
        )


def test_finds_near_duplicates_in_every_orientation(cramped_spark, tmp_path):
    tiles = {"probe": BASE_VECTORS[0], "unrelated": BASE_VECTORS[1]}
    for orientation, features in brute_force.features_by_orientation(
        BASE_VECTORS[0]
    ).items():
        tiles |= {
            f"{orientation}-{num_changes}": perturb_vector(features, slice(num_changes))
            for num_changes in (0, 100, 245, 246)
        }
    left_half = samples.make_image(5, 100, 50)
    tiles["even"] = tiles["even twin"] = extract_pixel_features(
        np.hstack([left_half, np.fliplr(left_half)])
    )

    index = tolerant_index.build_index(
        make_packed_df(cramped_spark, tiles), str(tmp_path)
    )
    probes = {tile_id: tiles[tile_id] for tile_id in ("probe", "even", "unrelated")}
    rows = as_rows(
        tolerant_index.look_alikes_turned(
            index, make_packed_df(cramped_spark, probes)
        ).toArrow()
    )
    assert_oriented_similar_pairs(rows, tiles, probes)
    assert len(rows) == 8 * 3 + 1 and ("even", "even twin", 0, "upright") in rows
