"""Arrow helpers for Spark tasks: batch sizing and conversion between fixed-width columns and matrices."""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    explode,
    inline,
    least,
    lit,
    nvl,
    octet_length,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

ArrowColumn = pa.Array | pa.ChunkedArray
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_MAX_BATCH_ROWS = 1024
_BATCH_BYTES = 2 * 2**20


def arrow_column_udf(return_type: str, skip_nulls: bool = False) -> Callable:
    """Return a decorator that wraps a function of Arrow arrays as a UDF usable in any Spark session.

    The function receives at most `_MAX_BATCH_ROWS` rows per call, regardless of the session's Arrow batch
    size. With `skip_nulls`, rows whose first column is null are not passed to it and produce null.
    """

    def decorator(func: Callable[..., pa.Array]) -> Callable[..., Column]:
        @functools.wraps(func)
        def apply_batched(*arrays: pa.Array) -> pa.Array:
            starts = range(0, len(arrays[0]), _MAX_BATCH_ROWS)
            return pa.concat_arrays(
                [
                    func(*(a.slice(start, _MAX_BATCH_ROWS) for a in arrays))
                    for start in starts
                ]
            )

        @functools.wraps(func)
        def apply_non_null(*arrays: pa.Array) -> pa.Array:
            is_valid = arrays[0].is_valid().to_numpy(zero_copy_only=False)
            if is_valid.all():
                return apply_batched(*arrays)
            if not is_valid.any():
                return pa.nulls(len(is_valid))
            results = apply_batched(*(array.filter(is_valid) for array in arrays))
            return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

        @functools.wraps(func)
        def wrapper(*columns: Column | str) -> Column:
            return arrow_udf(
                apply_non_null if skip_nulls else apply_batched, return_type
            )(*columns)

        return wrapper

    return decorator


def map_wide_rows(
    df: DataFrame, row_bytes: Column, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` on rows of about `row_bytes`, limiting each batch to a few megabytes plus one row.

    Spark's default batches of wide rows reach 64 MB, and a worker holds several at once. Jobs do not modify
    the session config, so each row is instead followed by null padding rows, in proportion to its size, that
    count towards the batch's record limit. The padding is dropped before `func` is called, and none is added
    if the session sets its own byte limit.
    """
    padding = _batch_padding(df, row_bytes)
    if padding is None:
        return df.mapInArrow(func, schema)

    data_row = F.array(struct("*", lit(True).alias("_filled")))
    padded_df = df.select(inline(concat(data_row, padding)))
    return padded_df.mapInArrow(lambda batches: func(_drop_padding(batches)), schema)


def with_column_from_wide(
    df: DataFrame, wide_col: str, output_col: str, value: Column
) -> DataFrame:
    """Add a column computed by a null-skipping UDF that reads the large binary column `wide_col`.

    Batch size is limited as in `map_wide_rows`, but the other columns are not sent to Python, and filters
    on them are still pushed down to the scan.
    """
    padding = _batch_padding(df, octet_length(wide_col))
    if padding is None or dict(df.dtypes).get(wide_col) != "binary":
        return df.withColumn(output_col, value)

    padded_df = df.select(
        "*", posexplode(concat(F.array(wide_col), padding)).alias("_blank", "_wide")
    )
    # Use explode because Spark would push a filter below the UDF and drop the padding rows too early.
    result = explode(when(col("_blank") == 0, F.array(value)))
    return (
        padded_df.withColumn(wide_col, col("_wide"))
        .withColumn(output_col, result)
        .drop("_blank", "_wide")
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = _MAX_BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` to limit memory use when their vectors are unpacked."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    )


def lists_to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return _to_contiguous(column).flatten().to_numpy().reshape(len(column), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    num_rows, width = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1) * width, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def bytes_to_matrix(column: ArrowColumn) -> np.ndarray:
    """Return a zero-copy uint8 matrix with one row per equal-length binary or string value."""
    column = _to_contiguous(column).cast(pa.binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data, np.uint8)[start:end].reshape(len(column), -1)


def matrix_to_bytes(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a binary array with one value per entry along the first axis."""
    data = np.ascontiguousarray(matrix).reshape(-1).view(np.uint8)
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix[0].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge batches until each has at least `min_rows`. The last may be smaller, but is never empty."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffered)


def fixed_size_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly `batch_size` rows, followed by a final batch with any remainder."""
    remainder = []
    for batch in coalesce_batches(split_batches(batches, batch_size), batch_size):
        combined = pa.concat_batches([*remainder, batch])
        split_index = combined.num_rows // batch_size * batch_size
        yield from split_batches(iter([combined[:split_index]]), batch_size)
        remainder = [combined[split_index:]]
    yield from split_batches(iter(remainder), batch_size)


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate the rows within each batch.

    Streaming deduplication has no partial aggregation step. Dropping duplicates before the shuffle
    prevents a heavily repeated row from causing skew in a single task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _batch_padding(df: DataFrame, row_bytes: Column) -> Column | None:
    """Return a null array sized in proportion to `row_bytes`, or None if the session config rules out padding."""
    conf = df.sparkSession.conf
    max_records = int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    if (
        max_records <= 1
        or conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is not None
    ):
        return None
    padding_count = least(
        nvl(row_bytes, lit(0)) * (max_records / _BATCH_BYTES), lit(max_records - 1)
    )
    return array_repeat(lit(None), padding_count.cast("int"))


def _drop_padding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def filter_column(column: pa.Array, is_data: pa.Array) -> pa.Array:
        if not pa.types.is_list(column.type):
            return column.filter(is_data)
        # Padding rows have no elements, so only the offsets change. Filtering would index every element.
        lengths = column.value_lengths().filter(is_data)
        offsets = pa.array(
            np.append(0, lengths.fill_null(0).to_numpy().cumsum()), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, column.flatten(), column.type, mask=lengths.is_null()
        )

    for batch in batches:
        *columns, is_data = batch.columns
        if is_data.true_count:
            yield pa.record_batch(
                [filter_column(c, is_data) for c in columns], batch.column_names[:-1]
            )


def _to_contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
