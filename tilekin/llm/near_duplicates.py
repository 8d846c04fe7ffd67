"""Exact Jaccard self-join on word shingles, using parity sketches and the pigeonhole principle.

If two sets differ in at most d shingles, their sketches differ in at most d blocks, so any d + 1 blocks
of one sketch include at least one block of the other. All three stages use this bound, with no false negatives:

1. **Prefilter.** A document with more than d blocks that are unique to it cannot match any other. This
   needs one aggregation of block keys and no self-join, and eliminates most of a typical corpus.
2. **Join.** The remaining documents get finer sketches and are joined on their d + 1 rarest blocks. Ordering
   by frequency keeps documents that only share boilerplate from becoming candidates.
3. **Verify.** Each candidate pair is compared once by bit sketch, in cells of bounded size. Texts are fetched
   only for the few pairs that the sketches cannot rule out, and their shingle sets are compared exactly.

Identical sets are deduplicated before the join. Cells emit only edges that merge components, and candidates
already in the same component are not compared, so a very large near-duplicate group takes linear work.
"""

import hashlib
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tilekin.llm.corpus import (
    texts_by_id,
    map_texts,
    deduplicate_by_id,
    iter_text_batches,
    anti_join,
)
from tilekin.llm.parity_sketch import (
    BAND_MASK,
    SimilarityConfig,
    compute_bit_sketches,
    compute_block_keys,
    fold_sketch,
    symmetric_difference_size,
)
from tilekin.operators.components import connected_components
from tilekin.operators.skew import (
    broadcast_if_small,
    salted_join_with_counts,
    skew_join,
    get_slice_row_limit,
)
from tilekin.session import materialize_as_table

# Sketch lengths for the prefilter and join stages, as multiples of the minimum d + 1 blocks.
_SCREEN_SLACK = 1.25
_JOIN_SLACK = 2.0

# Target number of documents per slice of a candidate group. Slices of long documents hold fewer.
_SLICE_DOCUMENTS = 512
_SHINGLES_PER_DOCUMENT = 512

# Switch to the exhaustive comparison once it would replicate each document to at most this many cells on
# average, or once the latest pass leaves more than this fraction of its previous cost.
_AFFORDABLE_COPIES = 8
_WORTHWHILE_COST = 0.9

_BANDS_TYPE = pa.list_(pa.struct([("band", pa.int64()), ("allowed", pa.int64())]))
_IDS = pa.list_(pa.int64())
_SIFTED_TYPE = pa.struct(
    {
        "hub": pa.int64(),
        "cell": _IDS,
        "doc_id": pa.int64(),
        "component": pa.int64(),
        "partners": _IDS,
    }
)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `n_shingles` and the `component_id` and `component_size` of its group.

    A group is a connected component of the similarity graph, identified by its smallest id. Null texts and
    texts with no words are singletons. Texts are not truncated. Rows are deduplicated by id, keeping the
    maximum text. Rows with a null id and extra columns are ignored, and empty input gives an empty result.
    """
    summaries, duplicates, texts, candidates = _prepare_candidates(docs, similarity)
    edges = _find_spanning_edges(candidates, texts, similarity)
    labels = connected_components(edges.union(duplicates.select("class_id", "doc_id")))
    groups = labels.groupBy("component").agg(
        F.min("node").alias("least"), count("*").alias("members")
    )
    memberships = skew_join(
        labels, materialize_as_table(groups), "component"
    ).withColumnRenamed("node", "doc_id")
    return summaries.join(memberships, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(least, doc_id) AS component_id",
        "nvl(members, 1) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Rows with a null id are also kept."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return anti_join(deduplicate_by_id(docs), col("doc_id"), duplicate_ids)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents that duplicate a set exactly.

    Pairs have columns `a`, `b` and `jaccard`, where `a` < `b` are the smallest ids in their classes of
    identical sets. Duplicates list the `doc_id` and `class_id` of every other document in a class. A group of
    n near duplicates has up to n(n - 1)/2 pairs; `find_near_duplicate_groups` avoids enumerating them.
    """
    _, duplicates, texts, candidates = _prepare_candidates(docs, similarity)
    edges = _verify(
        _build_candidate_cells(*_plan_hub_slices(candidates), texts, similarity),
        texts,
        similarity,
        spanning=False,
    )
    return (
        edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "jaccard"
        ).distinct(),
        duplicates,
    )


def _prepare_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return shingle set summaries, exact duplicates, the texts that pass the prefilter, and their candidates."""
    texts = texts_by_id(docs)
    summaries = materialize_as_table(_summarise_shingle_sets(texts, similarity))
    non_empty = summaries.where("n_shingles > 0")
    classes = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("members")
    )
    class_members = skew_join(
        non_empty.select("digest", "doc_id"),
        materialize_as_table(classes.where("members > 1")),
        "digest",
    )
    duplicates = materialize_as_table(
        class_members.where("doc_id != class_id").select("doc_id", "class_id")
    )

    filtered_ids = materialize_as_table(
        _prefilter_documents(
            texts, non_empty.join(duplicates, "doc_id", "anti"), similarity
        )
    )
    filtered_texts = materialize_as_table(
        texts.join(broadcast_if_small(filtered_ids), "doc_id", "semi").hint("rebalance")
    )
    return (
        summaries,
        duplicates,
        filtered_texts,
        _generate_candidates(filtered_texts, similarity),
    )


def _summarise_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def summarise_batch(
        batch: pa.RecordBatch, batch_texts: list[str]
    ) -> pa.RecordBatch:
        shingle_sets = similarity.shingle_sets(batch_texts)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "bands": pa.array(
                    [similarity.bands(len(shingles)) for shingles in shingle_sets],
                    _BANDS_TYPE,
                ),
            }
        )

    bands_schema = "bands array<struct<band: bigint, allowed: bigint>>"
    return map_texts(
        texts,
        summarise_batch,
        f"doc_id bigint, n_shingles bigint, digest binary, {bands_schema}",
    )


def _compute_band_sketches(
    texts: DataFrame, similarity: SimilarityConfig, slack: float
) -> DataFrame:
    """Return the block `keys` and the `allowed` symmetric difference for each document and size band."""

    def sketch_batch(batch: pa.RecordBatch, batch_texts: list[str]) -> pa.RecordBatch:
        shingle_sets = similarity.shingle_sets(batch_texts)
        doc_bands = [
            (row, len(s), *band)
            for row, s in enumerate(shingle_sets)
            for band in similarity.bands(len(s))
        ]
        row_indices, sizes, bands, max_differences = (
            np.array(doc_bands, np.int64).reshape(-1, 4).T
        )
        block_counts = [similarity.blocks(band, slack) for band in bands.tolist()]
        keys = compute_block_keys(
            [shingle_sets[row] for row in row_indices], bands, block_counts
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "n_shingles": sizes,
                "band": bands,
                "allowed": max_differences,
                "keys": pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *block_counts]), pa.int32()), keys
                ),
            }
        )

    return map_texts(
        texts,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, band bigint, allowed bigint, keys array<bigint>",
    )


def _prefilter_documents(
    texts: DataFrame, summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids in `summaries` that have few enough unique blocks to possibly match another text."""
    doc_keys = _compute_band_sketches(texts, similarity, _SCREEN_SLACK).select(
        "doc_id", explode("keys").alias("key")
    )
    key_counts = doc_keys.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unique_key_counts = (
        key_counts.where("holders = 1").groupBy("doc_id", _band_from_key()).count()
    )
    doc_bands = summaries.select("doc_id", inline("bands")).join(
        unique_key_counts, ["doc_id", "band"], "left"
    )
    return doc_bands.where("nvl(count, 0) <= allowed").select("doc_id").distinct()


def _generate_candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `key` and `doc_id` rows such that any two similar documents share a key.

    Each document starts in its own `component`. A key's `hub` is its most representative document, the one
    with the fewest unique blocks. Keys with the same hub are verified together, so a document is shuffled
    to a few hubs instead of once per key.
    """
    sketches = materialize_as_table(
        _compute_band_sketches(texts, similarity, _JOIN_SLACK).withColumn(
            "blocks", size("keys")
        )
    )
    doc_keys = sketches.select("doc_id", explode("keys").alias("key"))
    shared_key_counts = materialize_as_table(
        doc_keys.groupBy("key").count().where("count > 1")
    )
    keys_by_frequency = sort_array(collect_list(struct("count", "key")))["key"].alias(
        "shared"
    )
    shared_keys = (
        salted_join_with_counts(doc_keys, shared_key_counts, "key")
        .groupBy("doc_id", _band_from_key())
        .agg(keys_by_frequency)
    )

    # A document's unique blocks are its rarest, so they count towards its prefix of d + 1 blocks.
    doc_bands = shared_keys.join(sketches.drop("keys"), ["doc_id", "band"])
    doc_bands = doc_bands.withColumn("own", expr("blocks - size(shared)"))
    prefix_keys = materialize_as_table(
        doc_bands.selectExpr(
            "doc_id",
            "own",
            f"greatest(n_shingles / {_SHINGLES_PER_DOCUMENT}, 1) AS load",
            "explode(slice(shared, 1, int(greatest(allowed + 1 - own, 0)))) AS key",
        )
    )
    best_doc = F.min(struct("own", "doc_id")).alias("best")
    hubs = (
        prefix_keys.groupBy("key")
        .agg(best_doc, count("*").alias("count"))
        .where("count > 1")
    )
    hubs = materialize_as_table(
        hubs.selectExpr("key", "count", "best.doc_id AS hub", "best.own AS hub_own")
    )
    candidates = materialize_as_table(
        salted_join_with_counts(prefix_keys.drop("own"), hubs, "key").drop("count")
    )
    return candidates.withColumn("component", col("doc_id"))


def _find_spanning_edges(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges `a`-`b` that give the same connected components as the full similarity graph.

    Linear-cost passes repeat while they substantially reduce the cost of the exhaustive comparison, which
    then resolves the remaining candidates.
    """
    edges = texts.limit(0).selectExpr("doc_id AS a", "doc_id AS b")
    cost = math.inf
    for iteration in itertools.count():
        new_edges = _verify(
            _assign_merge_cells(candidates, iteration), texts, similarity, spanning=True
        )
        edges = edges.union(materialize_as_table(new_edges.select("a", "b")))
        candidates = _filter_unresolved_candidates(
            candidates, connected_components(edges)
        )
        members, groups = _plan_hub_slices(candidates)
        previous_cost = cost
        cost = groups.selectExpr("nvl(sum(documents * outer_slices), 0)").first()[0]
        cost_budget = _AFFORDABLE_COPIES * members.select("doc_id").distinct().count()
        if cost <= cost_budget or cost > _WORTHWHILE_COST * previous_cost:
            remaining_edges = _verify(
                _build_candidate_cells(members, groups, texts, similarity),
                texts,
                similarity,
                spanning=True,
            )
            return edges.union(materialize_as_table(remaining_edges.select("a", "b")))


def _assign_merge_cells(candidates: DataFrame, iteration: int) -> DataFrame:
    """Assign each document to at most two cells, chosen so that most near duplicates get connected.

    Each document is grouped under its best hub. A large group is hash-partitioned with two seeds, which
    change every `iteration`, so that its slices overlap. The hub is replicated to every slice.
    """
    best_hub = min_by("hub", struct("hub_own", "hub")).alias("hub")
    members = (
        candidates.groupBy("doc_id", "load", "component")
        .agg(best_hub)
        .where("doc_id != hub")
    )
    members = materialize_as_table(members)
    groups = materialize_as_table(
        members.groupBy("hub").agg(_slices(members, F.sum("load")).alias("slices"))
    )
    slice_ids = array_distinct(
        array(
            *(
                _hash_slice_id(col("slices"), 2 * iteration + offset)
                for offset in (0, 1)
            )
        )
    )
    member_cells = skew_join(members, groups, "hub").withColumn(
        "cell", explode(slice_ids)
    )
    hub_cells = groups.selectExpr(
        "hub", "hub AS doc_id", "explode(sequence(0, slices - 1))", "hub AS component"
    )
    cells = member_cells.select("hub", "doc_id", "cell", "component").union(hub_cells)
    return cells.withColumn("partners", lit(None).cast("array<bigint>"))


def _filter_unresolved_candidates(
    candidates: DataFrame, labels: DataFrame
) -> DataFrame:
    """Update each candidate's `component` and keep only the keys that still span multiple components."""
    labelled = candidates.drop("component").join(
        labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = materialize_as_table(
        labelled.withColumn("component", coalesce("component", "doc_id"))
    )
    is_unresolved = expr("min(component) != max(component) AS mixed")
    unresolved_keys = (
        labelled.groupBy("key")
        .agg(is_unresolved, count("*").alias("count"))
        .where("mixed")
        .drop("mixed")
    )
    return salted_join_with_counts(
        labelled, materialize_as_table(unresolved_keys), "key"
    ).drop("count")


def _plan_hub_slices(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each hub's documents, and its slice counts for the largest component (inner) and the rest (outer)."""
    members = materialize_as_table(
        candidates.select("hub", "doc_id", "load", "component").distinct()
    )
    component_stats = members.groupBy("hub", "component").agg(
        F.sum("load").alias("load"), count("*").alias("size")
    )
    groups = component_stats.groupBy("hub").agg(
        F.sum("size").alias("documents"),
        max_by("component", struct("load", "component")).alias("largest"),
        _slices(members, F.max("load")).alias("inner_slices"),
        _slices(members, F.sum("load") - F.max("load")).alias("outer_slices"),
    )
    return members, materialize_as_table(groups)


def _build_candidate_cells(
    members: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build cells of documents with their `partners`: possible matches in other components, by bit sketch.

    A cell contains one or two slices of a hub's documents, without their texts. Each pair is tested once,
    under the smallest hub it shares and in the cell for its two slices.
    """

    def sketch_batch(batch: pa.RecordBatch, batch_texts: list[str]) -> pa.RecordBatch:
        shingle_sets = similarity.shingle_sets(batch_texts)
        sketches = [
            compute_bit_sketches(
                [s], similarity.allowed_difference(len(s), len(s))
            ).tobytes()
            for s in shingle_sets
        ]
        return batch.append_column(
            "size", pa.array(map(len, shingle_sets))
        ).append_column("sketch", sketches)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = zip(
                batch["hub"].to_pylist(), batch["cell"].to_pylist(), batch["members"]
            )
            matches = [
                (hub, cell, *row)
                for hub, cell, cell_members in cells
                for row in _sift(cell, cell_members, similarity)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(matches, _SIFTED_TYPE))

    doc_hubs = members.groupBy("doc_id", "component").agg(
        collect_list("hub").alias("hubs")
    )
    schema = "doc_id bigint, component bigint, hubs array<bigint>, size bigint, sketch binary"
    doc_sketches = materialize_as_table(
        map_texts(doc_hubs.join(texts, "doc_id"), sketch_batch, schema)
    )

    inner_slices = col("inner_slices")
    outer_slices = col("outer_slices")
    is_inner = expr("component = largest")
    earlier_hubs = expr("filter(hubs, other -> other < hub) AS earlier_hubs")
    member = struct("doc_id", "component", "slice", "size", "sketch", earlier_hubs)
    cells = (
        skew_join(doc_sketches.withColumn("hub", explode("hubs")), groups, "hub")
        .withColumn(
            "slice",
            when(is_inner, outer_slices + _hash_slice_id(inner_slices)).otherwise(
                _hash_slice_id(outer_slices)
            ),
        )
        .withColumn(
            "met",
            explode(
                sequence(
                    lit(0), when(is_inner, 0).otherwise(inner_slices) + outer_slices - 1
                )
            ),
        )
        .groupBy("hub", array_sort(array("slice", "met")).alias("cell"))
        .agg(collect_list(member).alias("members"))
    )
    return materialize_as_table(
        cells.mapInArrow(filter_batches, from_arrow_type(_SIFTED_TYPE))
    )


def _sift(
    cell: list[int], members: pa.ListScalar, similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Yield the id, component and partners of each member with a pair in this cell that passes the sketch filter."""
    *numeric_columns, sketches, earlier_hubs = (
        column.to_pylist() for column in members.values.flatten()
    )
    ids, components, slices, sizes = np.array(numeric_columns)
    should_compare = (components[:, None] != components) & (
        slices[:, None] + slices == sum(cell)
    )
    rows_by_hub = defaultdict(list)
    for row, hubs in enumerate(earlier_hubs):
        for hub in hubs:
            rows_by_hub[hub].append(row)
    for rows in rows_by_hub.values():
        should_compare[np.ix_(rows, rows)] = False

    num_words = min(map(len, sketches)) // 8
    sketches = np.stack(
        [
            fold_sketch(np.frombuffer(sketch, np.uint64), num_words)
            for sketch in sketches
        ]
    )
    is_candidate = np.zeros_like(should_compare)
    for i in np.flatnonzero(np.triu(should_compare).any(axis=1)):
        partner_indices = _filter_by_sketch_distance(
            i, i + np.flatnonzero(should_compare[i, i:]), sketches, sizes, similarity
        )
        is_candidate[i, partner_indices] = is_candidate[partner_indices, i] = True
    return (
        (ids[row], components[row], ids[is_candidate[row]])
        for row in np.flatnonzero(is_candidate.any(axis=1))
    )


def _filter_by_sketch_distance(
    one: int,
    candidate_indices: np.ndarray,
    sketches: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    hamming_distances = np.bitwise_count(
        sketches[candidate_indices] ^ sketches[one]
    ).sum(axis=1)
    return candidate_indices[
        hamming_distances
        <= similarity.allowed_difference(sizes[one], sizes[candidate_indices])
    ]


def _verify(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return verified edges `a`-`b` between each cell's components: all, or a spanning subset if `spanning`.

    Each document is compared with its `partners`, or with the whole cell if `partners` is null.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            set_batches = (
                similarity.shingle_sets(batch_texts)
                for _, batch_texts in iter_text_batches(members.field("text"))
            )
            shingle_sets = itertools.chain.from_iterable(set_batches)
            for cell in batch["members"]:
                cell_sets = list(itertools.islice(shingle_sets, len(cell)))
                if edges := list(
                    _find_cell_edges(cell.values, cell_sets, similarity, spanning)
                ):
                    yield pa.record_batch(
                        list(map(np.array, zip(*edges))), ["a", "b", "jaccard"]
                    )

    member = struct(
        expr("doc_id != hub AS follows"), "doc_id", "component", "partners", "text"
    )
    grouped_by_cell = cells.join(texts, "doc_id").groupBy("hub", "cell")
    cell_members = grouped_by_cell.agg(
        sort_array(collect_list(member)).alias("members")
    ).select("members")
    return cell_members.mapInArrow(verify_batches, "a bigint, b bigint, jaccard double")


def _find_cell_edges(
    cell: pa.StructArray,
    shingle_sets: list[np.ndarray],
    similarity: SimilarityConfig,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    ids, components = (np.array(cell.field(name)) for name in ("doc_id", "component"))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = compute_bit_sketches(
        shingle_sets, similarity.allowed_difference(int(sizes.max()), int(sizes.max()))
    )
    for i, partners in enumerate(cell.field("partners")[:-1].to_pylist()):
        candidate_indices = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        if partners is None:
            candidate_indices = _filter_by_sketch_distance(
                i, candidate_indices, sketches, sizes, similarity
            )
        else:
            candidate_indices = candidate_indices[
                np.isin(ids[candidate_indices], partners)
            ]
        for j in candidate_indices.tolist():
            if components[j] == components[i]:
                continue
            difference = symmetric_difference_size(shingle_sets[i], shingle_sets[j])
            total_size = sizes[i] + sizes[j]
            if difference <= similarity.allowed_difference(sizes[i], sizes[j]):
                yield ids[i], ids[j], (total_size - difference) / (
                    total_size + difference
                )
                if spanning:
                    components[components == components[j]] = components[i]


def _band_from_key() -> Column:
    return col("key").bitwiseAND(BAND_MASK).alias("band")


def _slices(df: DataFrame, load: Column) -> Column:
    return greatest(ceil(load / get_slice_row_limit(df, _SLICE_DOCUMENTS)), lit(1))


def _hash_slice_id(num_slices: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), num_slices)
