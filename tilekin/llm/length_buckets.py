"""Build training batches with minimal padding, using optimal length buckets and a per-batch token budget.

Every sequence is padded to the length of its bucket. A single pass computes the length histogram, which
has at most one row per length up to the context length. Dynamic programming over the histogram then finds
the bucket lengths that minimise total padding.
"""

import itertools
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, lit, struct, xxhash64

from tilekin.operators.ordering import number_rows
from tilekin.session import materialize_as_table

CONTEXT_TOKENS = 4096
NUM_BUCKETS = 16
BATCH_TOKENS = 65_536


def pack_batches(
    docs: DataFrame,
    token_count: Column,
    context_length: int = CONTEXT_TOKENS,
    num_buckets: int = NUM_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Assign every token of every row to a batch, given each row's `token_count`.

    Each document gets one end-of-text token and is split into sequences of at most `context_length` tokens.
    Returns one row per sequence with its `doc_id`, 0-based `part`, `token_start` and `n_tokens`; its
    `bucket`, `padded_length` and `padding`; and its `batch_id` and `slot`, both consecutive from 0. A batch
    holds sequences from a single bucket in hash order, and at most `batch_tokens` tokens including padding.
    Only the last batch of a bucket can be partially filled.

    A row with a zero or null token count becomes a single end-of-text token. Rows with null or duplicate ids
    are all packed, and the result is independent of the input partitioning. Other columns are ignored, and
    an empty input produces no rows.
    """
    if not 1 <= context_length <= batch_tokens or num_buckets < 1:
        raise ValueError(
            "a batch must hold a sequence of the context size, and there must be a bucket"
        )
    length = greatest(token_count.cast("bigint"), lit(0)) + 1
    sequences = (
        materialize_as_table(docs.select("doc_id", length.alias("length")))
        .selectExpr(
            "*",
            f"posexplode(sequence(0, length - 1, {context_length})) AS (part, token_start)",
        )
        .selectExpr(
            "doc_id",
            "part",
            "token_start",
            f"least(length - token_start, {context_length}) AS n_tokens",
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bucket_lengths = compute_optimal_buckets(histogram, num_buckets) or [context_length]

    bucket_sizes = [
        sum(count for length, count in histogram.items() if lower < length <= upper)
        for lower, upper in itertools.pairwise([0, *bucket_lengths])
    ]
    batch_sizes = [batch_tokens // bucket_length for bucket_length in bucket_lengths]
    batch_counts = [
        -(-size // batch_size) for size, batch_size in zip(bucket_sizes, batch_sizes)
    ]

    bucket = expr(
        f"size(filter({_bigint_array_sql(bucket_lengths)}, limit -> limit < n_tokens))"
    ).alias("bucket")
    sort_key = struct(
        bucket, xxhash64("doc_id", "part").alias("draw"), *sequences.columns
    )
    numbered = number_rows(
        sequences.select(sort_key.alias("sequence")), "sequence", "number"
    )
    bucketed = numbered.select("sequence.*", "number").selectExpr(
        "*",
        f"{_bigint_array_sql(bucket_lengths)}[bucket] AS padded_length",
        f"{_bigint_array_sql(batch_sizes)}[bucket] AS batch_size",
        f"number - {_bigint_array_sql(itertools.accumulate(bucket_sizes, initial=1))}[bucket] AS place",
    )
    return bucketed.selectExpr(
        *sequences.columns,
        "bucket",
        "padded_length",
        "padded_length - n_tokens AS padding",
        f"{_bigint_array_sql(itertools.accumulate(batch_counts, initial=0))}[bucket] + place div batch_size AS batch_id",
        "place % batch_size AS slot",
    )


def compute_optimal_buckets(
    histogram: Mapping[int, int], num_buckets: int
) -> list[int]:
    """Return at most `num_buckets` bucket lengths, in ascending order, that minimise padding for `histogram`.

    The optimal solution for the first j lengths with k buckets extends an optimal solution with k - 1. The
    best start of the last bucket is non-decreasing in j, so divide and conquer takes O(n log n) for each k.
    Ties are broken by minimising the second-longest bucket length, then the third-longest, and so on.
    """
    lengths = sorted(histogram)
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    min_costs = prefix_counts * np.array([0, *lengths])
    starts_by_count = []
    for _ in range(min(num_buckets, len(lengths)) - 1):
        next_costs, starts = min_costs.copy(), np.zeros(len(min_costs), int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                costs = (
                    min_costs[candidates]
                    + (prefix_counts[end] - prefix_counts[candidates])
                    * lengths[end - 1]
                )
                starts[end], next_costs[end] = min_start + costs.argmin(), costs.min()
                stack += [
                    (low, end - 1, min_start, starts[end]),
                    (end + 1, high, starts[end], max_start),
                ]
        min_costs = next_costs
        starts_by_count.append(starts)

    ends = itertools.accumulate(
        reversed(starts_by_count), lambda end, starts: starts[end], initial=len(lengths)
    )
    return sorted(lengths[end - 1] for end in ends if end)


def _bigint_array_sql(numbers: Iterable[int]) -> str:
    return f"array({', '.join(f'{number}L' for number in numbers)})"
