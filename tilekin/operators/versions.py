"""Deduplicate rows and select the latest version per key without shuffling large payloads."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    nvl,
    struct,
)

from tilekin.operators.skew import fits_broadcast
from tilekin.session import materialize
from tilekin.sources.tables import ROW_ADDRESS

RowWiseTransform = Callable[[DataFrame], DataFrame]

_FILTER_WORDS = 2**22


def get_latest_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the greatest `order` for each key. Tied rows must be exact duplicates.

    Partial aggregation shuffles only one row per key from each task, so hot keys do not cause skew.
    """
    if not order:
        return rows.dropDuplicates(list(key))
    value_columns = [name for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(
        *(max_by(name, struct(*order)).alias(name) for name in value_columns)
    )


def transform_latest_images(
    images: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    then: RowWiseTransform = lambda rows: rows,
) -> DataFrame:
    """Apply `then`, which maps each image row to one smaller row, to the latest row for each key.

    If `ROW_ADDRESS` is present, the latest rows are identified from the narrow columns and the rest are
    filtered out map-side, so `then` only processes the latest rows. Otherwise `then` runs on all rows
    before deduplication, so that only its output is shuffled.
    """
    if ROW_ADDRESS not in images.columns:
        return get_latest_rows(then(images), key, order)
    latest_address = F.max(struct(*order, ROW_ADDRESS))[ROW_ADDRESS].alias("_winner")
    key_stats = images.groupBy(*key).agg(latest_address, count("*").alias("_rows"))
    duplicate_keys = materialize(key_stats.filter("_rows > 1").drop("_rows"))
    if fits_broadcast(duplicate_keys):
        is_latest = isnull("_winner") | (col("_winner") == col(ROW_ADDRESS))
        latest = (
            images.join(broadcast(duplicate_keys), list(key), "left")
            .filter(is_latest)
            .drop("_winner")
        )
    else:
        latest = filter_by_addresses(
            images, materialize(key_stats.select(col("_winner").alias(ROW_ADDRESS)))
        )
    return then(latest.drop(ROW_ADDRESS))


def filter_by_addresses(images: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the rows at the given `addresses` with minimal shuffling, however many addresses there are.

    Rows that do not match a Bloom filter of the excluded addresses are kept without a shuffle. A second
    filter, built from the first one's few false positives, drops most of the remaining rows map-side.
    Only rows that match both filters need an exact join.
    """
    exclusion_filter = _BitFilter.of(
        images.select(ROW_ADDRESS).join(addresses, ROW_ADDRESS, "anti"), seed=0
    )
    false_positives = materialize(_sift(addresses, exclusion_filter, caught=True))
    candidates = _sift(
        _sift(images, exclusion_filter, caught=True),
        _BitFilter.of(false_positives, seed=1),
        caught=True,
    )
    confirmed = _sift(images, exclusion_filter, caught=False)
    if false_positives.isEmpty():
        return confirmed
    return confirmed.unionByName(candidates.join(false_positives, ROW_ADDRESS, "semi"))


def exclude_keys(rows: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `rows` on `key` against a materialized single-column table, leaving their columns unchanged.

    If `excluded_keys` is too large to broadcast, only the rows that match its Bloom filter are shuffled.
    """
    keyed = rows.select(key.alias(ROW_ADDRESS), struct("*").alias("row"))
    excluded_keys = excluded_keys.toDF(ROW_ADDRESS)
    if fits_broadcast(excluded_keys):
        return keyed.join(broadcast(excluded_keys), ROW_ADDRESS, "anti").select("row.*")
    exclusion_filter = _BitFilter.of(excluded_keys, seed=0)
    false_positives = _sift(keyed, exclusion_filter, caught=True).join(
        excluded_keys, ROW_ADDRESS, "anti"
    )
    return (
        _sift(keyed, exclusion_filter, caught=False)
        .unionByName(false_positives)
        .select("row.*")
    )


class _BitFilter(NamedTuple):
    """Single-hash Bloom filter over row addresses, stored as at most `_FILTER_WORDS` non-zero 64-bit words."""

    words: DataFrame
    word: Column
    bit: Column

    @staticmethod
    def of(addresses: DataFrame, seed: int) -> "_BitFilter":
        hash_expr = f"xxhash64({ROW_ADDRESS}, {seed})"
        word_index = expr(f"pmod(shiftright({hash_expr}, 6), {_FILTER_WORDS})")
        bit_mask = expr(f"shiftleft(1L, int({hash_expr} & 63))")
        words = addresses.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        return _BitFilter(materialize(words), word_index, bit_mask)


def _sift(rows: DataFrame, sieve: _BitFilter, caught: bool) -> DataFrame:
    is_set = nvl("_bits", lit(0)).bitwiseAND(sieve.bit) != 0
    joined = rows.join(broadcast(sieve.words), sieve.word == col("_word"), "left")
    return joined.filter(is_set == caught).drop("_word", "_bits")
