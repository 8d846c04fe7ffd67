"""Example-based and property-based tests for the feature, hashing and eigenvector functions."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import array, col, expr, lit, struct, transform

from tests import brute_force, samples
from tilekin.functions import arrow, brightness, distances, eigen, hashing, vectors

TERNARY_MATRICES = arrays(
    np.int8,
    array_shapes(min_dims=2, max_dims=2, max_side=140),
    elements=st.integers(-1, 1),
)


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, **columns):
        df = spark.range(1).withColumns(
            {name: lit(value) for name, value in columns.items()}
        )
        return df.select(expression).first()[0]

    return evaluate_expression


@pytest.mark.parametrize(
    ("pixel", "wanted"),
    [
        ((10, 20, 30, 65), 13),
        ((255, 255, 255, 255), 650),
        ((100, 100, 100, 29), 28),
        ((0, 0, 0, 255), 0),
    ],
)
def test_intensity_truncates_double_precision_product(evaluate, pixel, wanted):
    assert evaluate(brightness.intensity(*map(lit, pixel))) == wanted
    assert brightness.image_intensity(np.array([[pixel]], np.uint8)) == wanted


def test_spark_and_numpy_intensity_match_for_all_pixels(spark):
    rgb_sum, infrared = np.divmod(np.arange(766 * 256), 256)
    rgb_channels = [np.clip(rgb_sum - offset, 0, 255) for offset in (0, 255, 510)]
    pixels = (
        np.stack([*rgb_channels, infrared], axis=1)
        .astype(np.uint8)
        .reshape(766, 256, 4)
    )
    intensity_col = brightness.intensity(
        expr("id div 256"), lit(0), lit(0), col("id") % 256
    )
    spark_intensities = (
        spark.range(766 * 256).select(intensity_col).toArrow()[0].to_numpy()
    )
    assert np.array_equal(
        brightness.image_intensity(pixels), brute_force.compute_intensities(pixels)
    )
    assert np.array_equal(brightness.image_intensity(pixels).ravel(), spark_intensities)


@pytest.mark.parametrize(
    ("means", "wanted"),
    [
        ([10, 5, 4, 10, 1], [-1, 0, 1, -1]),
        ([1.0, 2.0], [0]),
        ([2.0, 1.0], [0]),
        ([1.14, 2.14], [1]),
    ],
)
def test_step_uses_strict_comparison_without_tolerance(evaluate, means, wanted):
    steps = [
        brightness.step(lit(float(b)) - lit(float(a))) for a, b in zip(means, means[1:])
    ]
    assert evaluate(array(steps)) == wanted


def test_row_steps_come_before_column_steps(evaluate):
    grid = lit([0.0, 5.0, 3.0, 3.0])
    assert evaluate(brightness.row_steps(grid, side=2)) == [1, 0]
    assert evaluate(brightness.col_steps(grid, side=2)) == [1, -1]
    image = np.array(
        [[(level, level, level, 100) for level in row] for row in ([0, 5], [3, 3])],
        np.uint8,
    )
    assert brightness.image_features(image, side=2).tolist() == [1, 0, 1, -1]


def test_block_means_average_equal_sized_blocks():
    levels = np.arange(16).reshape(4, 4)
    image = np.stack([levels, levels, levels, np.full((4, 4), 100)], axis=2).astype(
        np.uint8
    )
    assert brightness.image_block_means(image, (2, 2)).tolist() == [
        [2.5, 4.5],
        [10.5, 12.5],
    ]


def test_image_features_support_non_square_images():
    image = samples.make_image(0, 100, 350)
    expected = brute_force.extract_features(brute_force.compute_intensities(image))
    assert np.array_equal(brightness.image_features(image), expected)


@settings(deadline=None)
@given(TERNARY_MATRICES)
def test_packing_is_lossless(features):
    packed = vectors.pack_matrix(features)
    assert np.array_equal(vectors.as_matrix(packed), features)
    assert np.array_equal(vectors.as_matrix(packed[-1:]), features[-1:])
    planes = vectors.as_bit_planes(pa.chunked_array([packed[:1], packed[1:]]))
    assert np.array_equal(
        vectors.count_differing(planes[0], planes), (features != features[0]).sum(1)
    )


def test_deduplication_drops_only_exact_duplicate_rows():
    batch = pa.record_batch(
        {"id": ["a\0b", "a\0c", "a\0b", "a\0b"], "n": [2**62, 2**62, 2**62, 2**62 + 1]}
    )
    assert (
        sum(
            deduplicated.num_rows
            for deduplicated in arrow.without_repeats([batch, batch[:0]])
        )
        == 3
    )


def test_chunks_have_38_or_39_features():
    sizes = np.diff(hashing.chunk_boundaries(4900, 128)).tolist()
    assert (sizes.count(38), sizes.count(39), sizes[:4]) == (92, 36, [38, 38, 38, 39])
    with pytest.raises(ValueError, match="cannot cut"):
        hashing.chunk_boundaries(127, 128)


def test_signatures_of_all_zero_features():
    zero_features = np.zeros((1, 4900), np.int8)
    sizes = np.diff(hashing.chunk_boundaries(4900, 128))
    assert hashing.sign_matrix(zero_features).to_pylist() == [
        "".join(str(size - 38) for size in sizes)
    ]
    assert hashing.sign_matrix(zero_features, short_first=True).to_pylist() == [
        "0" * 92 + "1" * 36
    ]


@settings(deadline=None)
@given(st.integers(0, 4899))
def test_changing_one_feature_flips_at_most_one_signature_bit(position):
    features = (
        np.random.default_rng(position)
        .integers(-1, 2, 4900, np.int8)[None]
        .repeat(2, axis=0)
    )
    features[1, position] = (features[0, position] + 2) % 3 - 1
    before, after = hashing.sign_matrix(features).to_pylist()
    assert before == "".join(map(str, brute_force.signature(features[0])))
    assert sum(a != b for a, b in zip(before, after)) <= 1


def test_digest_encodes_features_as_int64(evaluate):
    expected = "369dd41b5239e5ba679609a9a8604d09"
    assert evaluate(hashing.digest("features"), features=[-1, 0, 1, -1]) == expected
    assert evaluate(hashing.digest_bytes(lit(expected))) == list(
        bytes.fromhex(expected)
    )


def test_all_zero_band_hashes_to_bucket_113(evaluate):
    assert evaluate(hashing.band_bucket("bits"), bits="0" * 32) == 113


@pytest.mark.parametrize(
    ("bands", "buckets"), [(1, 135), (3, 7), (4, 135), (12, 5000), (128, 2)]
)
def test_bands_and_buckets_drop_leftover_bits(evaluate, bands, buckets):
    bits = tuple(np.random.default_rng(bands).integers(0, 2, 128).tolist())
    bands_and_buckets = struct(
        transform(
            hashing.band_bits("signature", bands), lambda band: hashing.bit_array(band)
        ),
        hashing.band_buckets("signature", bands, buckets),
    )
    bit_patterns, bucket_ids = evaluate(
        bands_and_buckets, signature="".join(map(str, bits))
    )
    assert tuple(map(tuple, bit_patterns)) == brute_force.keys(bits, bands, None)
    assert tuple(bucket_ids) == brute_force.keys(bits, bands, buckets)


def test_band_keys_do_not_collide_across_bands(evaluate):
    bits = "".join(
        f"{int(value, 36):010b}" for value in ["5", "10", *"555555555", "0"]
    ).ljust(128, "0")
    keys = evaluate(hashing.band_keys("signature", 12, buckets=None), signature=bits)
    assert len(set(keys)) == 12


@pytest.mark.parametrize(("bands", "buckets"), [(0, 135), (129, 135), (4, 0)])
def test_rejects_invalid_band_and_bucket_counts(spark, bands, buckets):
    with pytest.raises(ValueError, match="count must be"):
        hashing.band_keys("signature", bands, buckets)


def test_euclidean_distance_rounds_numerical_noise_to_zero(evaluate):
    assert evaluate(distances.euclidean("a", "b"), a=[0.0, 0.0], b=[3.0, 4.0]) == 5
    assert evaluate(distances.euclidean("a", "b"), a=[0.0, 0.0], b=[3e-10, 4e-10]) == 0


@pytest.mark.parametrize(
    "spectrum",
    [
        pytest.param(0.8 ** np.arange(500), id="decaying"),
        pytest.param(np.linspace(1, 0.9, 500), id="nearly flat"),
        pytest.param(np.repeat([3.0, 2.0, 1.0, 0.0, 0.0], 100), id="repeated"),
        pytest.param(np.pad([5.0, 1e-3], (0, 498)), id="low rank"),
        pytest.param(np.zeros(500), id="zero"),
        pytest.param(np.linspace(2, 1, 170), id="barely iterative"),
        pytest.param(np.linspace(2, 1, 12), id="direct"),
    ],
)
def test_leading_eigenpairs_are_exact(spectrum):
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(spectrum), len(spectrum)))
    )
    matrix = basis * spectrum @ basis.T
    eigenvalues, eigenvectors = eigen.leading_eigenpairs(
        lambda rows: rows @ matrix, len(matrix), 10
    )
    assert np.allclose(eigenvalues, spectrum[:10], rtol=0, atol=1e-12)
    assert np.allclose(eigenvectors @ eigenvectors.T, np.eye(10), rtol=0, atol=1e-12)
    assert np.allclose(
        eigenvectors @ matrix, eigenvalues[:, None] * eigenvectors, rtol=0, atol=1e-11
    )
