"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Items and documents are converted to templates (see `templates`), whose windows are joined by hash. Windows
that match at the same offset form one alignment of an item with a passage. An alignment counts if its slots
are filled consistently: wherever the item repeats a value the passage repeats one too, and distinct
names stay distinct.

Texts are never shuffled. A size-bounded, single-hash Bloom filter of the items' windows lets each task
drop nearly all corpus windows before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from tilekin.llm.corpus import map_texts, row_key, text_or_empty, anti_join
from tilekin.llm.templates import Canonicaliser, MaskingMode, SlotType, Template
from tilekin.operators.skew import skew_join
from tilekin.session import materialize_as_table

_FILTER_BITS_PER_WINDOW = 1024
_MAX_FILTER_BITS = 2**28


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting a leaked benchmark item.

    An item has leaked if consistent alignments cover `min_tokens` of its tokens, or `min_share` of those
    that its windows cover. `min_consistency` allows for values that were equal by coincidence.

    A `window` is widened until it contains `min_literals` non-slot tokens. Every item is searched for: one
    that is shorter than a window must match in full, and one whose template has too few literals to be
    distinctive must match with its original values. A phrase of fewer than `shortest_quote` tokens can occur
    by chance, so it only matches as a standalone sentence or line.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_share: float = 0.8
    shortest_quote: int = 5
    min_consistency: float = 0.8
    canonicaliser: Canonicaliser = field(default_factory=Canonicaliser)

    def __post_init__(self) -> None:
        if not all(
            1 <= tokens <= self.window
            for tokens in (self.min_literals, self.shortest_quote)
        ):
            raise ValueError(
                "literals and quotes must be at least one token and at most a window"
            )


def find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per `doc_id` and each `item_id` of `benchmark` (`item_id`, `text`) that it contains.

    `matched_tokens` of the item's `item_tokens` were found, and `reparameterised` is true if the best
    match has a different value in any slot. Nulls and duplicate ids are handled as in `flag_contamination`.
    """
    return _find_leaks(docs, benchmark, config).select("key.doc_id", "*").drop("key")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, and the sorted `item_ids` that it matches.

    `matched_tokens` comes from the best-matched item, and `reparameterised` is true if it is for any item.
    Texts are searched in full; null and empty texts, on either side, match nothing. Rows with a null or
    duplicate id are each evaluated on their own text. An item without an id flags a row but is not listed.
    Other columns are ignored, and an empty benchmark flags no rows.
    """
    leaks = (
        _find_leaks(docs, benchmark, config)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    return (
        docs.select(row_key().alias("key"))
        .join(leaks, "key", "left")
        .selectExpr(
            "key.doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "nvl(item_ids, array()) AS item_ids",
            "nvl(matched_tokens, 0) AS matched_tokens",
            "nvl(reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that `flag_contamination` does not flag, with all their columns."""
    return anti_join(
        docs, row_key(), _find_leaks(docs, benchmark, config).select("key").distinct()
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    item_windows = materialize_as_table(_item_windows(benchmark, config))
    candidates = materialize_as_table(_candidate_windows(docs, item_windows, config))
    pair_cols = ["key", "item_id", "item_text", "item_tokens"]
    matches = skew_join(candidates, item_windows, "window").selectExpr(
        *pair_cols,
        "struct(reading, coverable) AS reading",
        "position - item_position AS shift",
        "sequence(first_token, last_token) AS covered",
        "arrays_zip(slots, item_values, values) AS fillings",
    )

    def collect_distinct(name: str) -> str:
        return f"array_distinct(flatten(collect_set({name})))"

    alignments = (
        matches.groupBy(*pair_cols, "reading", "shift")
        .agg(
            *(
                expr(collect_distinct(name)).alias(name)
                for name in ("covered", "fillings")
            )
        )
        .withColumn(
            "names", expr(f"filter(fillings, pair -> pair.slots = {SlotType.NAME})")
        )
    )
    value_conflicts = size("fillings") - size(array_distinct("fillings.item_values"))
    name_collisions = size("names") - size(array_distinct("names.values"))
    consistency = try_divide(
        size("fillings") - value_conflicts - name_collisions, size("fillings")
    )
    return (
        alignments.filter(coalesce(consistency, lit(1.0)) >= config.min_consistency)
        .groupBy(*pair_cols, "reading")
        .agg(
            expr(f"bigint(size({collect_distinct('covered')})) AS matched_tokens"),
            expr(
                "every(forall(fillings, pair -> pair.item_values = pair.values)) AS verbatim"
            ),
        )
        .filter(
            f"matched_tokens >= least({config.min_tokens}, {config.min_share} * reading.coverable)"
        )
        .groupBy(*pair_cols)
        .agg(F.max(struct("matched_tokens", "verbatim")).alias("best"))
        .selectExpr(
            *pair_cols, "best.matched_tokens", "NOT best.verbatim AS reparameterised"
        )
        .drop("item_text")
    )


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the benchmark windows to search for. `width` is the requested width, before any widening."""

    def extract_windows(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        tokens = config.canonicaliser(texts)
        outputs = []
        unassigned = np.ones(len(texts), bool)
        for mode in reversed(MaskingMode):
            template = Template(tokens, mode)
            literal_counts = np.bincount(
                template.owners[template.slots == SlotType.LITERAL],
                minlength=len(texts),
            )
            selected = (
                unassigned
                if mode == MaskingMode.VERBATIM
                else literal_counts >= config.min_literals
            )
            outputs += _generate_item_windows(batch, template, selected, config)
            unassigned = unassigned & ~selected
        return pa.concat_batches(outputs)

    items = benchmark.select(
        "item_id", xxhash64("text").alias("item_text"), text_or_empty().alias("text")
    )
    bigint_cols = (
        "reading",
        "width",
        "item_tokens",
        "coverable",
        "first_token",
        "last_token",
        "window",
    )
    schema = (
        f"{items.drop('text').schema.toDDL()}, {', '.join(f'{name} bigint' for name in bigint_cols)}, "
        "position bigint, values array<bigint>, slots array<tinyint>"
    )
    windows = map_texts(items, extract_windows, schema)
    return windows.withColumnsRenamed(
        {"position": "item_position", "values": "item_values"}
    )


def _generate_item_windows(
    batch: pa.RecordBatch, template: Template, selected: np.ndarray, config: MatchConfig
) -> Iterator[pa.RecordBatch]:
    bounds = np.searchsorted(template.owners, np.arange(len(batch) + 1))
    widths = np.minimum(np.diff(bounds), config.window) * selected
    text_offsets = template.edges[bounds]
    for width in range(1, config.window + 1):
        starts, ends = _window_bounds(template, width, config)
        starts, ends = (
            bound[widths[template.owners[starts]] == width] for bound in (starts, ends)
        )
        row_indices, coverable = template.owners[starts], np.zeros(len(batch), np.int64)
        first_tokens, end_tokens = (
            template.edges[bound] - text_offsets[row_indices]
            for bound in (starts, ends)
        )
        np.maximum.at(coverable, row_indices, end_tokens)
        columns = {
            "reading": np.full(len(starts), int(template.reading)),
            "width": np.full(len(starts), width),
            "item_tokens": np.diff(text_offsets)[row_indices],
            "coverable": coverable[row_indices],
            "first_token": first_tokens,
            "last_token": end_tokens - 1,
        }
        yield _append_columns(
            batch.take(row_indices), columns | _window_columns(template, starts, ends)
        )


def _candidate_windows(
    docs: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the corpus windows that pass the Bloom filter: all true matches and a few false positives."""
    aggregates = count("*").alias("windows"), expr(
        "max(last_token - first_token + 1) AS longest"
    )
    window_stats = item_windows.groupBy("reading", "width").agg(*aggregates).collect()
    required_bits = _FILTER_BITS_PER_WINDOW * max(
        sum(row.windows for row in window_stats), 1
    )
    num_bits = min(2 ** required_bits.bit_length(), _MAX_FILTER_BITS)
    bit_index = col("window").bitwiseAND(num_bits - 1)
    set_bits = item_windows.groupBy(shiftright(bit_index, 6)).agg(
        expr("bit_or(shiftleft(1L, int(window & 63)))")
    )
    word_indices, masks = (column.to_numpy() for column in set_bits.toArrow().columns)
    words = np.zeros(num_bits // 64, "<i8")
    words[word_indices] = masks
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(words.view(np.uint8))

    def filter_windows(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        tokens, outputs = config.canonicaliser(texts), []
        templates = {
            mode: Template(tokens, mode)
            for mode in {row.reading for row in window_stats}
        }
        for mode, width, _, max_length in window_stats:
            template = templates[mode]
            starts, ends = _window_bounds(template, width, config)
            probes = template.hashes(starts, ends) & (num_bits - 1)
            is_set = (
                broadcast_filter.value[probes >> 3] >> (probes & 7).astype(np.uint8) & 1
            )
            hits = np.flatnonzero(is_set & (ends - starts <= max_length))
            columns = _window_columns(template, starts[hits], ends[hits])
            outputs.append(
                _append_columns(
                    batch.take(template.owners[starts[hits]]), columns
                ).drop_columns("slots")
            )
        return pa.concat_batches(outputs)

    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text")).filter(
        lit(bool(window_stats))
    )
    key_ddl = texts.select("key").schema.toDDL()
    return map_texts(
        texts,
        filter_windows,
        f"{key_ddl}, window bigint, position bigint, values array<bigint>",
    )


def _window_bounds(
    template: Template, width: int, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of full-width windows, or of those that could match a whole shorter item."""
    starts, ends = template.windows(
        width, config.min_literals if width == config.window else 0
    )
    if width >= config.shortest_quote:
        return starts, ends
    is_standalone = template.opens[starts] & template.opens[ends]
    return starts[is_standalone], ends[is_standalone]


def _window_columns(template: Template, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Return the hash of each `window`, its `position` in its text, and the `values` that fill its `slots`."""
    slot_indices, offsets = template.slots_in(starts, ends)
    offsets = pa.array(offsets, pa.int32())
    return {
        "window": template.hashes(starts, ends),
        "position": starts - np.searchsorted(template.owners, template.owners[starts]),
        "values": pa.ListArray.from_arrays(
            offsets, template.values.view(np.int64)[slot_indices]
        ),
        "slots": pa.ListArray.from_arrays(offsets, template.slots[slot_indices]),
    }


def _append_columns(batch: pa.RecordBatch, columns: dict) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
