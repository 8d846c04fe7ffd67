"""Skew-safe sorting, ranking and running aggregates that avoid sending a whole group to one task."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tilekin.session import materialize

# `monotonically_increasing_id` stores a row's offset within its partition in the lowest 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def sort_globally(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort across all partitions. Range partitioning splits even a single hot leading key."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def number_rows(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Sort by a unique column and add consecutive row numbers starting at 1."""
    return number_and_count(df, order_by, output_col)[0]


def number_and_count(
    df: DataFrame, order_by: str, output_col: str
) -> tuple[DataFrame, int]:
    """Like `number_rows`, but also return the row count."""
    return number_presorted_rows(sort_globally(df, order_by), output_col)


def number_presorted_rows(df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Like `number_and_count`, for input that is already sorted. Rows are materialized but not shuffled."""
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    indexed_df = materialize(
        df.withColumns({"_piece": spark_partition_id(), "_place": row_offset})
    )
    partition_sizes = dict(indexed_df.groupBy("_piece").count().collect())
    preceding_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    partition_starts = expr(
        f"array({', '.join(f'{n}L' for n in itertools.accumulate(preceding_sizes, initial=1))})"
    )
    row_number = partition_starts[col("_piece")] + col("_place")
    return indexed_df.withColumn(output_col, row_number).drop("_piece", "_place"), sum(
        partition_sizes.values()
    )


def aggregate_preceding_rows(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a running `agg_func` (such as `F.sum` or `F.max`) of `value` over each group's preceding rows.

    Groups are range-partitioned. Each range is seeded with one carry-over row that aggregates all preceding
    ranges, so no window is larger than a partition. The first row of each group gets null.
    """

    def aggregate_preceding(
        partition_cols: list[str], *order_cols: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return agg_func(output_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partitioned_df = df.repartitionByRange(group_by, *order_by)
    values_df = materialize(
        partitioned_df.withColumns({"_piece": spark_partition_id(), output_col: value})
    )
    carry_over_df = (
        values_df.groupBy(group_by, "_piece")
        .agg(agg_func(output_col).alias(output_col))
        .withColumns(
            {
                output_col: aggregate_preceding([group_by], "_piece"),
                "_carried": lit(True),
            }
        )
        .filter(col(output_col).isNotNull())
    )
    return (
        values_df.unionByName(carry_over_df, allowMissingColumns=True)
        .withColumn(
            output_col,
            aggregate_preceding(
                [group_by, "_piece"], asc_nulls_last("_carried"), *order_by
            ),
        )
        .filter(isnull("_carried"))
        .drop("_piece", "_carried")
    )


def rank_within_group(
    df: DataFrame, group_by: str, order_by: Sequence[str], output_col: str = "rank"
) -> DataFrame:
    """Add a 1-based `bigint` row number within each group, for groups of any size."""
    counted_df = aggregate_preceding_rows(
        df, group_by, order_by, F.sum, lit(1).cast("bigint"), output_col
    )
    return counted_df.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def top_n_per_group(
    df: DataFrame, group_by: str, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's first `limit` rows with their `rank`. Tasks apply the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def collect_sorted_pages(
    df: DataFrame, group_by: Sequence[str], item_col: str, page_size: int
) -> DataFrame:
    """Collect each group's sorted `items` into arrays of at most `page_size`, with a 0-based `page` number."""
    ranked_df = rank_within_group(
        df.select(struct(*group_by).alias("group"), item_col), "group", [item_col]
    )
    paged_df = ranked_df.select(
        "group.*", expr(f"(rank - 1) div {page_size} AS page"), item_col
    )
    return paged_df.groupBy(*group_by, "page").agg(
        sort_array(collect_list(item_col)).alias("items")
    )


def hash_sample(
    df: DataFrame, key_col: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Deterministically sample about `sample_size` of `total_rows` rows, selected and ordered by key hash."""
    key_hash = xxhash64(key_col)
    oversampled_df = df.filter(
        key_hash / 2.0**64 + 0.5 <= (2 * sample_size + 64) / max(total_rows, 1)
    )
    return oversampled_df.orderBy(key_hash, key_col).limit(sample_size)
