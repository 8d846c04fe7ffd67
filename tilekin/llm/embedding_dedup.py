"""Near-duplicate embedding detection using an exact epsilon grid order join (see `grid_order`).

1. **Sort.** Identical vectors are deduplicated. The rest are sorted by label and by their grid cells on the
   leading principal axes, then split into blocks. A large label simply spans more blocks.
2. **Pair.** The sorted sequence is self-joined recursively: each level expands a pair of intervals into pairs
   of their children and prunes those whose bounding boxes are too far apart. Only bounding boxes are used.
3. **Compare.** The remaining block pairs are distributed to tasks, where the recursion continues. Blocks
   close enough for all their vector pairs to link are resolved from their sizes, so a dense cluster of
   near-duplicates is neither compared nor shuffled again.

Tasks emit a link count and one edge per vector, never the full list of pairs.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    desc,
    exists,
    expr,
    first,
    forall,
    lit,
    struct,
    when,
)

from tilekin.functions import arrow
from tilekin.functions.distances import euclidean
from tilekin.llm.corpus import deduplicate_by_id, anti_join
from tilekin.llm.grid_order import (
    EpsilonGrid,
    Interval,
    join_intervals,
    rescale_vectors,
    l2_normalize,
)
from tilekin.operators.components import connected_components
from tilekin.operators.ordering import sort_globally, number_presorted_rows
from tilekin.operators.skew import broadcast_if_small, skew_join, get_slice_row_limit
from tilekin.operators.summaries import sum_over_rows
from tilekin.session import materialize_as_table, get_shuffle_partitions

_BLOCK_ROWS = 16_384
_BLOCK_VALUES = 2**21
_PARTS = 32
_TASK_OUTLINES = 1024

_BLOCK_FIELDS = (
    "first_id bigint, weight bigint, low array<double>, high array<double>, centre array<double>, "
    "radius double, members struct<ids: array<bigint>, copies: array<bigint>, vectors: binary>"
)
_PAIR_COLUMNS = ("block", "first_id", "weight")
_FINDING_FIELDS = "vec_id bigint, links bigint, root bigint"


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    by: str | None = "label",
    dimensions: int = 16,
) -> DataFrame:
    """Group near-duplicate embeddings, returning `n_links`, `component_id` and `kept` for each `vec_id`.

    Two rows are linked if they have the same value in `by` (unless `by` is None) and the double-precision
    cosine similarity of their `embedding`s is at least `threshold`. Identical vectors are always linked.
    Each connected component is identified by its smallest id, which is the row marked as kept. The number
    of principal `dimensions` in the grid affects only performance.

    A row has no links if its value in `by` is null, or if its embedding is null, empty, all zeros, or has
    a null or non-finite element. Embeddings of different lengths are never linked. Rows that share an id
    are deduplicated to the greatest vector. Rows with a null id and any other columns are dropped, and
    empty input gives an empty result.
    """
    if not -1 <= threshold <= 1 or dimensions < 1:
        raise ValueError(
            "the threshold must be a cosine, and the grid needs a dimension"
        )
    element_type = (
        "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    )
    embedding = col("embedding").cast(f"array<{element_type}>")
    rows = _deduplicate_by_vec_id(
        vectors.select(col("vec_id").cast("bigint"), _label_column(by), embedding),
        "label",
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_rows = rows.dropna().filter(is_finite & exists("embedding", lambda x: x != 0))
    grouped = valid_rows.groupBy("label", "embedding")
    distinct_vectors = materialize_as_table(
        grouped.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )

    link_records = materialize_as_table(
        _compute_link_records(distinct_vectors, threshold, dimensions)
    )
    dedup_key = struct("label", "embedding")
    copy_counts = distinct_vectors.select(
        "vec_id", "copies", when(col("copies") > 1, dedup_key).alias("kind")
    )
    components = materialize_as_table(_resolve_components(copy_counts, link_records))

    duplicate_groups = components.filter("kind IS NOT NULL").drop("vec_id")
    duplicate_rows = skew_join(
        valid_rows.select("vec_id", dedup_key.alias("kind")), duplicate_groups, "kind"
    )
    results = components.filter("kind IS NULL").unionByName(duplicate_rows).drop("kind")
    return (
        rows.select("vec_id")
        .dropna()
        .join(results, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def drop_similar_embeddings(
    vectors: DataFrame, threshold: float = 0.98, by: str | None = "label"
) -> DataFrame:
    """Return the rows kept by `group_similar_embeddings` and those with a null id, with all their columns."""
    duplicate_ids = (
        group_similar_embeddings(vectors, threshold, by)
        .filter("NOT kept")
        .select("vec_id")
    )
    return anti_join(_deduplicate_by_vec_id(vectors, by), col("vec_id"), duplicate_ids)


def _label_column(by: str | None) -> Column:
    return (col(by) if by else lit(0)).alias("label")


def _deduplicate_by_vec_id(vectors: DataFrame, by: str | None) -> DataFrame:
    return deduplicate_by_id(vectors, "vec_id", struct("embedding", _label_column(by)))


def _compute_link_records(
    distinct_vectors: DataFrame, threshold: float, dimensions: int
) -> DataFrame:
    """Compute link records for distinct vectors weighted by their `copies` count.

    Each record holds a partial `links` count for a `vec_id` and an edge connecting it to a `root`.
    """
    distinct_vectors = distinct_vectors.withColumn("length", array_size("embedding"))
    most_common = (
        distinct_vectors.groupBy("length")
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return distinct_vectors.sparkSession.createDataFrame([], _FINDING_FIELDS)
    pca_input = distinct_vectors.filter(col("length") == most_common["length"]).select(
        "embedding"
    )
    grid = EpsilonGrid(threshold, _principal_axes(pca_input, dimensions))

    blocks, num_blocks = number_presorted_rows(
        _build_blocks(distinct_vectors, grid), "block"
    )
    max_distance = euclidean("a.centre", "b.centre") + col("a.radius") + col("b.radius")
    pairs = materialize_as_table(
        _candidate_block_pairs(blocks.drop("members"), num_blocks, grid).select(
            *(
                col(f"{side}.{name}").alias(f"{side}_{name}")
                for side in "ab"
                for name in _PAIR_COLUMNS
            ),
            (max_distance < grid.safe_reach).alias("all_linked"),
        )
    )
    precision = (
        np.float32
        if dict(distinct_vectors.dtypes)["embedding"] == "array<float>"
        else float
    )
    compared_records = _compare(pairs.filter("NOT all_linked"), blocks, grid, precision)
    return compared_records.union(
        _fully_linked_records(pairs.filter("all_linked"), blocks)
    )


def _units(embeddings: pa.Array) -> np.ndarray:
    return l2_normalize(rescale_vectors(arrow.lists_to_matrix(embeddings)))


def _principal_axes(vectors: DataFrame, count: int) -> np.ndarray:
    """Return the top `count` principal axes of the L2-normalized vectors, as columns."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [_units(batch["embedding"]), np.ones(batch.num_rows)]
        )
        return augmented.T @ augmented

    gram = sum_over_rows(vectors, compute_gram_matrix)
    scatter = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) / gram[-1, -1]
    return np.ascontiguousarray(
        np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :count]
    )


def _build_blocks(distinct_vectors: DataFrame, grid: EpsilonGrid) -> DataFrame:
    """Split the grid-ordered vectors into blocks of one label and length, each with a bounding box and ball."""
    block_rows = get_slice_row_limit(distinct_vectors, _BLOCK_ROWS)

    @arrow.arrow_column_udf("binary")
    def sort_key(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        keys = np.empty((len(embeddings), grid.axes.shape[1]), ">u4")
        for length_mask in (lengths == length for length in np.unique(lengths)):
            keys[length_mask] = grid.sort_keys(_units(embeddings.filter(length_mask)))
        return arrow.matrix_to_bytes(keys)

    def pack_block(block: pa.RecordBatch) -> pa.RecordBatch:
        vectors = arrow.lists_to_matrix(block["embedding"])
        ids = block["vec_id"].to_numpy()
        copies = block["copies"].to_numpy()
        interval = Interval.of(vectors, grid)
        bounds = zip(
            ("low", "high", "centre", "radius"), (*interval.box, *interval.ball)
        )
        return pa.record_batch(
            {
                "group": block["group"][:1],
                "first_id": ids[:1],
                "weight": [copies.sum()],
                **{name: [value] for name, value in bounds},
                "members": pa.StructArray.from_arrays(
                    [[ids], [copies], [vectors.tobytes()]], ["ids", "copies", "vectors"]
                ),
            }
        )

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_by_group(batch, block_rows)
        )
        for group, group_chunks in itertools.groupby(
            chunks, lambda chunk: chunk["group"][0].as_py()
        ):
            yield from map(
                pack_block,
                arrow.coalesce_batches(
                    group_chunks, min(block_rows, _BLOCK_VALUES // group["length"])
                ),
            )

    group = struct("label", "length").alias("group")
    keyed = distinct_vectors.select(
        group, sort_key("embedding").alias("cells"), "vec_id", "copies", "embedding"
    )
    ordered = sort_globally(keyed, "group", "cells", "vec_id").drop("cells")
    return ordered.mapInArrow(
        split_into_blocks, f"{ordered.select('group').schema.toDDL()}, {_BLOCK_FIELDS}"
    )


def _split_by_group(batch: pa.RecordBatch, block_rows: int) -> Iterator[pa.RecordBatch]:
    """Split a sorted batch into single-group chunks that are much smaller than a block."""
    is_start = np.arange(batch.num_rows) % math.ceil(block_rows / 32) == 0
    for column in batch["group"].flatten():
        is_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return (
        batch[start:end]
        for start, end in itertools.pairwise(
            [*np.flatnonzero(is_start), batch.num_rows]
        )
    )


def _candidate_block_pairs(
    block_bounds: DataFrame, count: int, grid: EpsilonGrid
) -> DataFrame:
    """Return the bounds `a` and `b` of each block pair that may contain a link, with a <= b in block order."""
    fanout = max(get_slice_row_limit(block_bounds, _PARTS), 2)
    intervals = block_bounds.withColumns(
        {
            "number": col("block") - 1,
            "first_group": col("group"),
            "last_group": col("group"),
        }
    )
    levels, axes = [], range(grid.axes.shape[1])
    while not levels or count > 1:
        num_partitions = math.ceil(count / _TASK_OUTLINES)
        count = math.ceil(count / fanout)
        parents = (
            intervals.coalesce(num_partitions)
            .groupBy(expr(f"number div {fanout}").alias("whole"))
            .agg(
                F.min("first_group").alias("first_group"),
                F.max("last_group").alias("last_group"),
                array([F.min(col("low")[axis]) for axis in axes]).alias("low"),
                array([F.max(col("high")[axis]) for axis in axes]).alias("high"),
                collect_list(struct(*intervals.columns)).alias("parts"),
            )
        )
        level = materialize_as_table(parents.withColumnRenamed("whole", "number"))
        levels.append((level.select("number", "parts"), count))
        intervals = level.drop("parts")

    gaps = (
        f"greatest(a.low[{n}] - b.high[{n}], b.low[{n}] - a.high[{n}], 0D)"
        for n in axes
    )
    within_epsilon = expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= grid.reach**2
    # Blocks are sorted by group, so two intervals can only share the group that ends one and starts the other.
    shares_group = (
        "a.number = b.number OR (a.number < b.number AND a.last_group = b.first_group)"
    )
    pairs = levels.pop()[0].selectExpr("parts AS a_parts", "parts AS b_parts")
    while True:
        pairs = pairs.selectExpr("explode(a_parts) AS a", "b_parts").selectExpr(
            "a", "explode(b_parts) AS b"
        )
        pairs = pairs.filter(shares_group).filter(within_epsilon)
        if not levels:
            return pairs
        level, count = levels.pop()
        level, num_partitions = broadcast_if_small(level), min(
            count, get_shuffle_partitions(level.sparkSession)
        )
        pairs = pairs.selectExpr("a.number AS a", "b.number AS b").repartition(
            num_partitions
        )
        pairs = pairs.join(level.toDF("a", "a_parts"), "a").join(
            level.toDF("b", "b_parts"), "b"
        )


def _compare(
    pairs: DataFrame, blocks: DataFrame, grid: EpsilonGrid, precision: type
) -> DataFrame:
    """Run the similarity join on the vectors of each block pair and return the link records."""

    def decode_interval(block: pa.StructScalar, first_row: int) -> Interval:
        vectors = np.frombuffer(block["vectors"].as_buffer(), precision)
        return Interval.of(vectors.reshape(len(block["ids"]), -1), grid, first_row)

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, is_self_join in zip(*batch.columns):
                left = decode_interval(a, 0)
                right = (
                    left if is_self_join.as_py() else decode_interval(b, len(left.rows))
                )
                ids, copies = (
                    np.append(a[name].values, b[name].values)
                    for name in ("ids", "copies")
                )
                links, roots = join_intervals(left, right, copies, grid)
                yield pa.record_batch(
                    {"vec_id": ids, "links": links, "root": ids[roots]}
                ).filter(links > 0)

    # Partition each pair by either of its blocks, chosen by hash, to avoid skew towards a label's last block.
    partition_key = "if(hash(a_block, b_block) % 2 = 0, a_block, b_block)"
    joined = pairs.selectExpr(
        f"a_block + b_block - {partition_key} AS a", f"{partition_key} AS b"
    )
    for side in "ab":
        members = blocks.selectExpr(
            f"block AS {side}", f"members AS {side}_members"
        ).hint("merge")
        # Pair rows are small but expensive to process, so partitions must not be coalesced based on size.
        joined = joined.repartition(
            get_shuffle_partitions(pairs.sparkSession), side
        ).join(members, side)
    return joined.selectExpr("a_members", "b_members", "a = b AS alone").mapInArrow(
        compare_blocks, _FINDING_FIELDS
    )


def _fully_linked_records(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the link records for block pairs in which every vector links to every other."""
    forward = pairs.selectExpr(
        "a_block AS block", "b_weight AS weight", "a_block = b_block AS itself"
    )
    backward = pairs.filter("a_block != b_block").selectExpr(
        "b_block", "a_weight", "false"
    )
    aggregates = F.sum("weight").alias("credit"), F.max("itself").alias("itself")
    block_link_counts = materialize_as_table(
        forward.union(backward).groupBy("block").agg(*aggregates)
    )
    return (
        blocks.select("block", "first_id", "members.ids", "members.copies")
        .join(broadcast_if_small(block_link_counts), "block")
        .selectExpr(
            "credit",
            "itself",
            "first_id",
            "inline(arrays_zip(ids, copies)) AS (vec_id, own)",
        )
        .selectExpr(
            "vec_id", "credit - if(itself, own, 0) AS links", "first_id AS root"
        )
        .union(pairs.selectExpr("a_first_id", "0L", "b_first_id"))
    )


def _resolve_components(copy_counts: DataFrame, link_records: DataFrame) -> DataFrame:
    """Replace `copies` with `n_links` and `component_id` for distinct vectors that have a link or a duplicate."""
    labels = connected_components(link_records.selectExpr("root AS a", "vec_id AS b"))
    min_ids = materialize_as_table(
        labels.groupBy("component").agg(F.min("node").alias("least"))
    )
    partial_results = (
        copy_counts.filter("copies > 1").selectExpr(
            "vec_id", "kind", "copies - 1 AS links", "vec_id AS least"
        ),
        skew_join(labels, min_ids, "component").selectExpr(
            "node", "NULL", "0", "least"
        ),
        link_records.selectExpr("vec_id", "NULL", "links", "vec_id"),
    )
    dedup_key = first("kind", ignorenulls=True).alias("kind")
    by_vector = functools.reduce(DataFrame.union, partial_results).groupBy("vec_id")
    return by_vector.agg(
        dedup_key, F.sum("links").alias("n_links"), F.min("least").alias("component_id")
    )
