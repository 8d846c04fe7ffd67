"""Feature vectors in their storage format and in the bit-packed format used within jobs.

Tables store `features`, an array of -1, 0 and 1. Jobs convert it to `vector`, a binary value a
quarter of the size: a 64-bit feature count, then one bit plane for the 1s (rises) and one for the
-1s (falls). Packed vectors are cheap to shuffle, work as grouping keys and are compared by popcount.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    exists,
    expr,
    forall,
    isnull,
    lit,
    when,
)

from tilekin.functions import arrow

FEATURE_COUNT = 4900
_WORD_BITS = 64
_UNPACK_BATCH_ROWS = 256


def pack_matrix(features: np.ndarray) -> pa.Array:
    """Pack each row of a matrix of -1, 0 and 1."""
    num_rows, width = features.shape
    planes = np.zeros((num_rows, 2, width + -width % _WORD_BITS), bool)
    planes[:, 0, :width] = features > 0
    planes[:, 1, :width] = features < 0
    header = np.full((num_rows, 1), width, "<u8").view(np.uint8)
    return arrow.matrix_to_bytes(
        np.hstack([header, np.packbits(planes.reshape(num_rows, -1), axis=1)])
    )


def as_matrix(column: arrow.ArrowColumn) -> np.ndarray:
    """Convert a column of packed vectors or numeric arrays to a matrix with one row per vector."""
    if pa.types.is_list(column.type):
        return arrow.lists_to_matrix(column)
    packed = arrow.bytes_to_matrix(column)
    width = int.from_bytes(packed[0, :8], "little")
    features = np.empty((len(packed), width), np.int8)
    for start in range(0, len(packed), _UNPACK_BATCH_ROWS):
        batch = packed[start : start + _UNPACK_BATCH_ROWS, 8:]
        planes = np.unpackbits(batch, axis=1).view(np.int8).reshape(len(batch), 2, -1)
        np.subtract(
            planes[:, 0, :width],
            planes[:, 1, :width],
            out=features[start : start + len(batch)],
        )
    return features


def as_bit_planes(column: arrow.ArrowColumn) -> np.ndarray:
    """Return a zero-copy view of packed vectors as 64-bit words, shaped (vector, rises or falls, word)."""
    words = arrow.bytes_to_matrix(column).view(np.uint64)[:, 1:]
    return words.reshape(len(words), 2, -1)


def count_differing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the positions at which bit planes differ (Hamming distance), with NumPy broadcasting."""
    changed = left ^ right
    return np.bitwise_count(changed[..., 0, :] | changed[..., 1, :]).sum(
        axis=-1, dtype=np.int32
    )


def sum_squared_differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared distances between bit planes, row by row or from one vector to many."""
    changed = left ^ right
    # Opposite signs differ in both planes and contribute 4; other differences affect one and contribute 1.
    opposite_signs = np.bitwise_count(changed[:, 0] & changed[:, 1]).sum(
        axis=1, dtype=np.int32
    )
    return (
        np.bitwise_count(changed).sum(axis=(1, 2), dtype=np.int32) + 2 * opposite_signs
    )


@arrow.arrow_column_udf("binary")
def pack(features: pa.Array) -> pa.Array:
    """Pack valid feature arrays into binary vectors."""
    return pack_matrix(as_matrix(features))


@arrow.arrow_column_udf("array<tinyint>")
def unpack(vector: pa.Array) -> pa.Array:
    """Unpack binary vectors into feature arrays."""
    return arrow.matrix_to_lists(as_matrix(vector))


@arrow.arrow_column_udf("int")
def differing(left: pa.Array, right: pa.Array) -> pa.Array:
    """Count the positions at which two packed vectors differ (Hamming distance)."""
    return pa.array(count_differing(as_bit_planes(left), as_bit_planes(right)))


@arrow.arrow_column_udf("int")
def squared_distance(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the squared Euclidean distance between two packed vectors."""
    return pa.array(sum_squared_differences(as_bit_planes(left), as_bit_planes(right)))


@arrow.arrow_column_udf("struct<rises: int, falls: int>")
def step_counts(vector: pa.Array) -> pa.Array:
    """Count the features of a packed vector that are 1 (`rises`) and -1 (`falls`)."""
    rises, falls = np.bitwise_count(as_bit_planes(vector)).sum(axis=2, dtype=np.int32).T
    return pa.StructArray.from_arrays([rises, falls], ["rises", "falls"])


def is_packed(df: DataFrame, column: str = "vector") -> bool:
    """Return whether a column holds packed vectors rather than numeric arrays."""
    return dict(df.dtypes)[column] == "binary"


def is_valid(features: str, length: int = FEATURE_COUNT) -> Column:
    """Check that an array has exactly `length` values from -1, 0 and 1. The result is never null."""
    in_range = (array_min(features) >= -1) & (array_max(features) <= 1)
    # For an absent value, `array_contains` returns null if and only if the array contains a null.
    no_nulls = array_contains(features, lit(2).cast("tinyint")).isNotNull()
    return coalesce((array_size(features) == length) & in_range & no_nulls, lit(False))


def is_flat(features: str) -> Column:
    """Check that all features are zero, meaning the tile has uniform brightness, as over open water."""
    return (array_min(features) == 0) & (array_max(features) == 0)


def is_packed_flat(vector: str) -> Column:
    """Like `is_flat`, for a packed vector: check that every byte after the feature count is zero."""
    return expr(f"{vector} = rpad(substr({vector}, 1, 8), length({vector}), X'00')")


def vector_status(features: str, length: int = FEATURE_COUNT) -> Column:
    """Return `ok` or `flat` for valid features, otherwise the first validation failure."""
    return (
        when(
            is_valid(features, length), when(is_flat(features), "flat").otherwise("ok")
        )
        .when(isnull(features), "missing")
        .when(array_size(features) != length, "bad_length")
        .when(exists(features, isnull), "null_value")
        .otherwise("bad_value")
    )


def is_finite(column: str, length: int) -> Column:
    """Check that an array has exactly `length` numbers, none of them null, NaN or infinite."""
    all_finite = forall(column, lambda value: F.abs(value) < float("inf"))
    return coalesce((array_size(column) == length) & all_finite, lit(False))
