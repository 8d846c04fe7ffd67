"""Tests that lookup tables give short vectors the same signatures without hashing each chunk."""

import numpy as np
import pytest

from tests.test_stored_indexes import spy_on
from tilekin.functions import hashing
from tilekin.functions.vectors import pack_matrix


def features(length: int) -> np.ndarray:
    constant_rows = np.repeat(np.int8([[-1], [0], [1]]), length, axis=1)
    return np.vstack(
        [
            constant_rows,
            np.random.default_rng(length).integers(-1, 2, (40, length), np.int8),
        ]
    )


@pytest.mark.parametrize("length", [128, 144, 180, 1200, 1280])
def test_short_chunks_use_lookup_table(monkeypatch, length):
    expected = hashing.sign_matrix(features(length))
    signer = hashing.make_lookup_signer([length])
    md5_calls = spy_on(monkeypatch, hashing, "md5")
    assert signer(features(length)) == expected
    assert not md5_calls


def test_null_duplicate_long_and_undeclared_length_vectors_get_default_signatures(
    spark,
):
    rows = [
        (pack_matrix(features(length)).to_pylist(),)
        for length in (180, 180, 144, 1200, 4900)
    ]
    df = spark.createDataFrame([(None,), *rows], "vectors array<binary>").coalesce(1)
    actual = df.select(
        hashing.compute_signatures("vectors", lengths=[180, 1200, 4900])
    ).collect()
    assert actual == df.select(hashing.compute_signatures("vectors")).collect()
    assert actual[0] == (None,)
