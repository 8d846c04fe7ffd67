"""Detect and collapse consecutively repeated passages, such as repetition loops in generated text.

A run with period q matches itself at a lag of q words, over all but q of its words. Every run therefore
contains a *seed*: two occurrences, q apart, of a k-gram as long as that guaranteed overlap. Seeds are looked
up in an index of each document's k-grams and extended along their diagonal. Tracking how far each lag has
been covered avoids extending the other seeds of the same run.

Periods are processed in bands. In each band, k is the minimum overlap guaranteed by the shortest period, and
is also the longest period. A k-gram that contains a full period cannot recur any sooner within the run, so
only consecutive occurrences need pairing, and even a text of one repeated word has a linear number of seeds.

Words and k-grams get exact integer ids rather than hashes. Documents are processed without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, get, when

from tilekin.llm.corpus import batch_slices, text_or_empty

_RUN_FIELDS = ("start", "length", "period")
_RUN_ANALYSIS_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept binary"
_BATCH_BYTES = 2**17
_INITIAL_STRIDE = 64


@dataclass(frozen=True)
class RepetitionRule:
    """Thresholds for a run: it must span at least `min_words` words and at least `min_repeats` periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("a run must hold its period at least three times")

    def least_length(self, period: int) -> int:
        """Return the minimum length, in words, of a run with this period."""
        return max(self.min_words, self.min_repeats * period)

    def least_overlap(self, period: int) -> int:
        """Return the minimum self-overlap, in words, of any run with this period or a longer one."""
        periods = range(period, max(period, self.min_words) + 1)
        return min(self.least_length(p) - p for p in periods)


def find_runs(
    docs: DataFrame,
    rule: RepetitionRule = RepetitionRule(),
    separator: str | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `runs` and `collapsed` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span
    that satisfies `rule` for its smallest `period`. Runs may overlap or nest, and are listed with their
    `length`, ordered by `start` and then period. The collapsed text omits the words after the first period
    of each run. It preserves the original whitespace unless a `separator` is given.

    Texts are not truncated, and null is treated as empty. Rows with a null or duplicate id are processed
    independently, extra columns are ignored, and empty input gives an empty result.
    """
    analysed = docs.select(
        "doc_id", _run_analysis_column(rule, separator).alias("found")
    )
    return analysed.selectExpr(
        "doc_id", "found.n_words", "found.runs", "string(found.kept) AS collapsed"
    )


def collapse_runs(
    docs: DataFrame, rule: RepetitionRule = RepetitionRule()
) -> DataFrame:
    """Replace `text` with its collapsed form, as in `find_runs`. Nulls and all other columns are preserved."""
    collapsed = _run_analysis_column(rule, None)["kept"].cast("string")
    return docs.withColumn("text", when(col("text").isNotNull(), collapsed))


def get_most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


class _GramIndex(NamedTuple):
    """Index of the k-grams that repeat within a document, sorted by id (`names`) and then position (`places`)."""

    size: int
    names: np.ndarray
    places: np.ndarray

    @staticmethod
    def of(size: int, keys: np.ndarray, positions: np.ndarray) -> "_GramIndex":
        order = np.argsort(keys, kind="stable")
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        is_repeated = ~(is_boundary[:-1] & is_boundary[1:])
        return _GramIndex(
            size,
            np.cumsum(is_boundary[:-1])[is_repeated],
            positions[order][is_repeated],
        )

    def lengthened(self, size: int) -> "_GramIndex":
        """Extend the index to `size`-grams by prefix doubling: each id derives from two shorter grams that cover it."""
        index = self
        while index.size < size and len(index.places):
            step = min(index.size, size - index.size)
            id_by_position = np.zeros(index.places.max() + step + 1, np.int64)
            id_by_position[index.places] = index.names
            suffix_ids = id_by_position[index.places + step]
            keys = index.names * (index.names[-1] + 1) + suffix_ids
            index = _GramIndex.of(
                index.size + step, keys[suffix_ids > 0], index.places[suffix_ids > 0]
            )
        return index

    def seeds(self, min_lag: int) -> Iterator[tuple[int, int]]:
        """Yield the position and lag of each k-gram that recurs after `min_lag` to `size` words, in text order."""
        lags = np.diff(self.places)
        seed_indices = np.flatnonzero(
            (np.diff(self.names) == 0) & (lags >= min_lag) & (lags <= self.size)
        )
        seed_indices = seed_indices[np.argsort(self.places[seed_indices])]
        return zip(self.places[seed_indices].tolist(), lags[seed_indices].tolist())


def _runs(word_ids: np.ndarray, rule: RepetitionRule) -> np.ndarray:
    """Return runs as sorted (start, length, period) rows. Documents in `word_ids` must not share any id."""
    index = _GramIndex.of(1, word_ids, np.arange(len(word_ids)))
    runs = []
    period = 1
    while len(index.places):
        index = index.lengthened(rule.least_overlap(period))
        match_end_by_lag = {}
        for start, lag in index.seeds(period):
            # A run's first seed is at its start, so it only needs extending to the right.
            if start >= match_end_by_lag.get(lag, 0):
                match_end_by_lag[lag] = _find_first_mismatch(
                    word_ids, start + index.size, lag
                )
                if (length := match_end_by_lag[lag] + lag - start) >= rule.least_length(
                    lag
                ):
                    runs.append((start, length, lag))
        period = index.size + 1
    return np.array(sorted(runs), np.int64).reshape(-1, len(_RUN_FIELDS))


def _find_first_mismatch(word_ids: np.ndarray, position: int, lag: int) -> int:
    """Return the first index at or after `position` whose word does not recur `lag` words later."""
    stride = _INITIAL_STRIDE
    while len(lookahead := word_ids[position + lag : position + lag + stride]):
        mismatches = word_ids[position : position + len(lookahead)] != lookahead
        if mismatches.any():
            return position + int(mismatches.argmax())
        position = position + len(lookahead)
        stride = 2 * stride
    return position


def _run_analysis_column(rule: RepetitionRule, separator: str | None) -> Column:
    def analyse_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        results = (
            _analyse_texts(texts[rows].to_pylist(), rule, separator)
            for rows in batch_slices(texts, _BATCH_BYTES)
        )
        return pa.concat_arrays(results)

    return arrow_udf(analyse_batch, _RUN_ANALYSIS_SCHEMA)(text_or_empty())


def _analyse_texts(
    texts: list[bytes], rule: RepetitionRule, separator: str | None
) -> pa.StructArray:
    text_bytes = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    in_word = (text_bytes != 0x20) & ((text_bytes < 0x09) | (text_bytes > 0x0D))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )
    words = _to_binary_array(
        text_bytes[in_word],
        np.cumulative_sum(word_ends - word_starts, include_initial=True),
    )
    doc_offsets = np.searchsorted(word_starts, text_starts)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(doc_offsets))

    run_starts, lengths, periods = _runs(
        doc_indices * len(words) + words.dictionary_encode().indices.to_numpy(), rule
    ).T
    if separator is None:
        # Remove each repeat with its leading whitespace, as well as the spaces inserted between the texts.
        removal_starts = np.append(
            word_ends[run_starts + periods - 1], text_starts[1:] - 1
        )
        kept_indices = _indices_outside_spans(
            removal_starts,
            np.append(word_ends[run_starts + lengths - 1], text_starts[1:]),
            len(text_bytes),
        )
        collapsed = _to_binary_array(
            text_bytes[kept_indices], np.searchsorted(kept_indices, text_starts)
        )
    else:
        kept_indices = _indices_outside_spans(
            run_starts + periods, run_starts + lengths, len(words)
        )
        collapsed = pc.binary_join(
            _to_list_array(
                words.take(kept_indices), np.searchsorted(kept_indices, doc_offsets)
            ),
            separator.encode(),
        )

    runs = pa.StructArray.from_arrays(
        [run_starts - doc_offsets[doc_indices[run_starts]], lengths, periods],
        _RUN_FIELDS,
    )
    columns = [
        np.diff(doc_offsets),
        _to_list_array(runs, np.searchsorted(run_starts, doc_offsets)),
        collapsed,
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "kept"])


def _indices_outside_spans(
    starts: np.ndarray, ends: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices below `count` that are not covered by any [start, end) span."""
    keep_mask = np.ones(count, bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        keep_mask[start:end] = False
    return np.flatnonzero(keep_mask)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
