"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Texts are split into fixed-size blocks. Sorting all blocks gives each an integer name, its rank, which is
shared only by identical blocks. Adjacent names are then paired and named in the same way, level by level,
until each document has a single name (Karp, Miller and Rosenberg, STOC 1972). Equality is always decided
on the bytes or names themselves, so hash collisions cannot give different texts the same identity.

The blocks are shuffled once; all later levels shuffle only a few integers per kilobyte of text.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tilekin.llm.corpus import texts_by_id, deduplicate_by_id, anti_join
from tilekin.operators.skew import compute_hot_key_salts, skew_join
from tilekin.session import materialize_as_table

BLOCK_BYTES = 1024

_NO_PARTNER = -1
# `monotonically_increasing_id` stores a row's offset within its partition in the lowest 33 bits.
_PLACE_MASK = 2**33 - 1


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each document's `identity`, and the `keep_id` and `group_size` of its duplicate group.

    The document with the largest id in each group is `kept`. Texts of any length are compared byte by byte;
    null equals the empty string. Rows that share an id count as one document, the one with the greatest text.
    Rows without an id and other columns are ignored, and empty input gives an empty result.
    """
    identities = document_identities(docs, block_bytes)
    groups = identities.groupBy("identity").agg(
        F.max("doc_id").alias("last"), count("*").alias("copies")
    )
    joined = skew_join(
        identities,
        materialize_as_table(groups.filter("copies > 1")),
        "identity",
        "left",
    )
    return joined.selectExpr(
        "doc_id",
        "nvl(last, doc_id) AS keep_id",
        "nvl(copies, 1) AS group_size",
        "doc_id = nvl(last, doc_id) AS kept",
        "identity",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, plus rows without an id, with all columns."""
    duplicate_ids = (
        find_exact_duplicates(docs, block_bytes).filter("NOT kept").select("doc_id")
    )
    return anti_join(deduplicate_by_id(docs), col("doc_id"), duplicate_ids)


def document_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return `doc_id` and `identity`. Identities depend only on the corpus, not on its partitioning."""
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    items = _split_into_blocks(texts_by_id(docs), block_bytes)
    content = ["block"]
    identities = docs.sparkSession.range(0).selectExpr("id AS doc_id", "id AS identity")
    next_name = 0
    may_be_skewed = True
    has_next_level = True
    while has_next_level:
        # A pair is no more frequent than its left half, so once a level has no hot keys, no later one does.
        hot_keys = _find_hot_keys(items, content) if may_be_skewed else None
        may_be_skewed = hot_keys is not None
        named, next_name, has_next_level = _name(items, content, hot_keys, next_name)
        identities = identities.union(
            named.filter("parts = 1").select("doc_id", "name")
        )
        items = _pair_adjacent_names(named.filter("parts > 1"))
        content = ["left", "right"]
    return identities


def _split_into_blocks(texts: DataFrame, size: int) -> DataFrame:
    """Split each text into `parts` blocks, indexed by `position`. An empty text has one empty block."""
    with_counts = texts.selectExpr(
        "doc_id",
        "binary(text) AS bytes",
        f"int(greatest(ceil(octet_length(text) / {size}), 1)) AS parts",
    )
    # Slicing inside `transform` would copy the whole text once per block.
    exploded = with_counts.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS position"
    )
    block_expr = f"substring(bytes, position * {size} + 1, {size}) AS block"
    return exploded.selectExpr("doc_id", "parts", "position", block_expr)


def _pair_adjacent_names(named: DataFrame) -> DataFrame:
    """Build the next level's items by pairing the names at positions 0 and 1, 2 and 3, and so on."""
    pairs = named.groupBy(
        "doc_id",
        expr("int((parts + 1) div 2) AS parts"),
        expr("int(position div 2) AS pair"),
    ).agg(
        expr(f"max(if(position % 2 = 0, name, {_NO_PARTNER})) AS left"),
        expr(f"max(if(position % 2 = 1, name, {_NO_PARTNER})) AS right"),
    )
    return pairs.withColumnRenamed("pair", "position")


def _route(content: Sequence[str]) -> Column:
    """Hash the content into a short, evenly distributed partition and sort key. Unequal items may collide."""
    return xxhash64(*content)


def _find_hot_keys(items: DataFrame, content: Sequence[str]) -> DataFrame | None:
    """Return the number of `salts` for each hot `route` key; there are at most two such keys per partition."""
    return compute_hot_key_salts(
        items.groupBy(_route(content).alias("route")).count(), "route"
    )


def _name(
    items: DataFrame,
    content: Sequence[str],
    hot_keys: DataFrame | None,
    start_name: int,
) -> tuple[DataFrame, int, bool]:
    """Assign each item a `name`: `start_name` plus its zero-based global rank, shared by equal items.

    Also returns the next unused name, and whether any document still has multiple parts.
    """
    keyed = items.withColumn("route", _route(content))
    partition_cols = ["route"]
    if hot_keys is not None:
        salt = pmod(xxhash64("doc_id", "position"), col("salts"))
        keyed = keyed.join(broadcast(hot_keys), "route", "left").withColumn(
            "salt", salt
        )
        partition_cols.append("salt")
    row_offset = monotonically_increasing_id().bitwiseAND(_PLACE_MASK)
    runs = (
        keyed.repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, *content)
        .withColumns({"piece": spark_partition_id(), "place": row_offset})
        .withColumn(
            "run", F.min("place").over(Window.partitionBy(*partition_cols, *content))
        )
    )
    starts_salted_run = expr(
        "salt IS NOT NULL AND place = run" if hot_keys is not None else "false"
    )
    head = when(starts_salted_run, struct(*content)).alias("head")
    materialized = materialize_as_table(
        runs.select("doc_id", "parts", "position", "piece", "run", head)
    )

    stats = (
        materialized.groupBy("piece")
        .agg(count("*").alias("size"), F.max("parts").alias("parts"))
        .collect()
    )
    partition_sizes = {row.piece: row.size for row in stats}
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(itertools.accumulate(ordered_sizes, initial=start_name))
    named = materialized.withColumn(
        "name", expr(f"array({', '.join(f'{n}L' for n in offsets)})[piece] + run")
    )
    if hot_keys is not None:
        named = _merge_salted_runs(named)
    has_next_level = any(row.parts > 1 for row in stats)
    return (
        named.select("doc_id", "parts", "position", "name"),
        offsets[-1],
        has_next_level,
    )


def _merge_salted_runs(named: DataFrame) -> DataFrame:
    """Give all salted runs of a hot item their minimum name. There are only a few such runs per partition."""
    min_name = F.min("name").over(Window.partitionBy("head")).alias("least")
    name_mapping = named.filter("head IS NOT NULL").select("name", min_name)
    return named.join(broadcast(name_mapping), "name", "left").withColumn(
        "name", coalesce("least", "name")
    )
