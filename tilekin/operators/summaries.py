"""Fixed-size NumPy summaries used as partial aggregates, and tree aggregation to merge them."""

import io
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tilekin.functions.arrow import fixed_size_batches, map_wide_rows
from tilekin.operators.skew import estimate_row_bytes, get_slice_row_limit

_FAN_IN = 64
SUMMARY_BATCH_ROWS = 1024


def encode(summary: np.ndarray) -> bytes:
    """Serialize an array for the binary `summary` column, downcasting integers to the smallest type that fits."""
    if summary.dtype.kind == "i":
        summary = summary.astype(np.min_scalar_type(-1 - int(np.abs(summary).max())))
    buffer = io.BytesIO()
    np.save(buffer, summary)
    return buffer.getvalue()


def decode(summary: bytes) -> np.ndarray:
    """Deserialize an array produced by `encode`."""
    return np.load(io.BytesIO(summary))


def add(summaries: Iterator[np.ndarray]) -> np.ndarray:
    """Sum summaries element-wise using a 64-bit accumulator."""
    first = next(summaries)
    total = first.astype(np.result_type(first, np.int64))
    for summary in summaries:
        total += summary
    return total


def merge(
    partials: DataFrame,
    by: Sequence[str],
    num_shards: int,
    combine: Callable[[Iterator[np.ndarray]], np.ndarray] = add,
    fan_in: int = _FAN_IN,
) -> DataFrame:
    """Tree-reduce each group's summaries to one. `shard` values must be less than `num_shards`.

    Each merge combines at most `fan_in` summaries, regardless of the number of shards.
    """
    group_cols = [*by, "shard"]

    def combine_group(group: pa.Table) -> pa.Table:
        merged = combine(decode(summary.as_py()) for summary in group["summary"])
        return (
            group.select(group_cols)
            .slice(0, 1)
            .append_column("summary", [[encode(merged)]])
        )

    partials = partials.select(*group_cols, "summary")
    fan_in = max(2, get_slice_row_limit(partials, min(fan_in, _FAN_IN)))
    while num_shards > 1:
        num_shards = math.ceil(num_shards / fan_in)
        resharded_df = partials.withColumn("shard", col("shard") % num_shards)
        partials = resharded_df.groupBy(*group_cols).applyInArrow(
            combine_group, partials.schema
        )
    return partials


def sum_over_rows(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    batch_size: int = SUMMARY_BATCH_ROWS,
) -> np.ndarray:
    """Sum the results of `summarize` over batches of `batch_size` rows. `df` must be materialized and non-empty."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(map(summarize, fixed_size_batches(batches, batch_size)))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"summary": [encode(total)]})

    partials_df = map_wide_rows(
        df, estimate_row_bytes(df), summarize_partition, "summary binary"
    )
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions > get_slice_row_limit(df, _FAN_IN):
        partials_df = merge(
            partials_df.withColumn("shard", spark_partition_id()), [], num_partitions
        )
    return add(decode(summary.as_py()) for summary in partials_df.toArrow()["summary"])
