"""A persisted approximate nearest neighbour index over all tile features, with no distance limit.

Distinct vectors are stored as 16-byte codes in inverted lists (see `functions.quantisation`) and keyed by
their hash, the `kind` column. A search scans the few lists nearest to each probe, shortlists candidates by
their codes, and re-ranks the shortlist by exact distance.

A projected point records the norm of the vector's residual (the part not captured by the axes), but not its
direction. Every probe therefore issues two queries: one for tiles with a similar residual, such as other
editions of the same tile, and one for tiles with an unrelated residual, where a smaller norm means nearer.

A small search fetches both vectors of each candidate pair. A large search never materializes its pairs.
Instead, probes are routed to shards of whole lists (the `shelf` column): first to the code shards, to find
each shortlist's cutoff, and then to the vector shards, where entries up to that cutoff are scored locally
and only the closest are emitted. A probe's vector is sent only to shards that hold such an entry, and nearby
lists are co-located in the same shard.

The number of lists to scan and the shortlist length depend on the imagery, so both are tuned at build time:
probes sampled from the catalogue are searched with increasing effort until they reach the target recall
against a full scan.

Updates reuse the stored codebook. They append an entry for each vector that gains its first tile and a
tombstone for each that loses its last, so deleted tiles never occupy a shortlist slot.

A filtered search removes excluded tiles from the lists first. Post-filtering would leave a probe with few or
no results whenever its nearest tiles are excluded.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tilekin.functions import arrow, quantisation, shelves, vectors
from tilekin.functions.quantisation import Codebook
from tilekin.operators import summaries, vector_store
from tilekin.operators.ordering import hash_sample, top_n_per_group
from tilekin.operators.ranking import DEFAULT_NEIGHBOURS, find_nearest_by_features
from tilekin.operators.skew import (
    BatchStreamHandler,
    SliceSizes,
    broadcast_if_small,
    compare_blocks,
    paired_blocks,
    skew_join,
    stream_past,
)
from tilekin.session import materialize, run_concurrently
from tilekin.sources.outputs import Draft, Snapshot
from tilekin.sources.shards import sharded

_TABLE = "coded_lists"
RECALL = 0.97

# The codebook is fitted on the driver, so these limits cap the sample sizes.
_AXIS_SAMPLE = 4096
_POINTS_PER_LIST = 32
_MAX_LISTS = 4096

# Refit the codebook and retune once this fraction of the vectors has been added or removed.
_STALE_SHARE = 0.5

_TRIAL_PROBES = 256
_EFFORT_GROWTH = 3
_LIST_SLICES = SliceSizes(left=4096, right=1024)
_VISIT_FIELDS = "probe_kind binary, alike boolean, list bigint, point binary"
_ESTIMATE_FIELDS = (
    "question struct<probe_kind: binary, alike: boolean>, kind binary, gap bigint"
)

# A search counts as small if probes * lists * shortlist does not exceed this threshold.
_SMALL_SEARCH = 2**17
_CODE_SHELF_ROWS = 2**20
_VECTOR_SHELF_ROWS = 48_000
_LEAST_VISITORS = 2048
_MARKS = 32
_ROUTE_FIELDS = "probe_kind binary, point binary, visited binary, shelves array<bigint>, new_lists array<bigint>"
_MARK_FIELDS = "probe_kind binary, alike boolean, gap bigint, kind binary, entries bigint, vector_shelf bigint"


class SearchParams(NamedTuple):
    """The number of `lists` to scan and the `shortlist` length to re-rank, for each of a probe's two queries."""

    lists: int = 4
    shortlist: int = 32


class _ShardLayout(NamedTuple):
    """The shard id of each inverted list (`numbers`) and the approximate maximum `rows` per shard."""

    numbers: np.ndarray
    rows: int


class _Stock(NamedTuple):
    """A search space: the list `sizes`, plus lookups of `entries` by list and `tiles` by vector hash."""

    index: Snapshot
    book: Codebook
    sizes: np.ndarray
    entries: Callable[[DataFrame], DataFrame]
    tiles: Callable[[DataFrame], DataFrame]

    @staticmethod
    def whole(index: Snapshot) -> "_Stock":
        def load_entries(visits: DataFrame) -> DataFrame:
            return _get_active_entries(
                index,
                _filter_visited_lists(
                    vector_store.holding(index, _TABLE, visits), visits
                ),
            )

        return _Stock(
            index,
            *_load_codebook(index),
            load_entries,
            partial(vector_store.tiles_of, index),
        )

    @staticmethod
    def part(index: Snapshot, members: DataFrame) -> "_Stock":
        """Restrict the search space to a materialized table of `tile_id` and `kind`, without re-encoding."""
        entries = materialize(
            _get_active_entries(
                index,
                _filter_by_vector_keys(
                    vector_store.read_all_segments(index, _TABLE), members
                ),
            )
        )
        codebook = _load_codebook(index)[0]
        counts = entries.groupBy("list").count().toArrow()
        sizes = np.bincount(counts["list"], counts["count"], len(codebook.centres))
        return _Stock(
            index,
            codebook,
            sizes,
            partial(_filter_visited_lists, entries),
            partial(_filter_by_vector_keys, members),
        )

    def code_shelves(self) -> _ShardLayout:
        return _ShardLayout(
            shelves.assign_shards(self.sizes, _CODE_SHELF_ROWS), _CODE_SHELF_ROWS
        )

    def vector_shelves(self) -> _ShardLayout:
        shard_ids = shelves.assign_shards_by_proximity(
            self.book.centres, self.sizes, _VECTOR_SHELF_ROWS
        )
        return _ShardLayout(shard_ids, _VECTOR_SHELF_ROWS)


def build_index(
    tiles: DataFrame, folder: str, recall: float = RECALL, k: int = DEFAULT_NEIGHBOURS
) -> Snapshot:
    """Index a materialized table of `tile_id` and packed `vector`, committing atomically to `folder`.

    The commit metadata records the `measured_recall` and the lowest `effort` at which both textured and flat
    tuning probes reached `recall` on their `k` nearest tiles. Unstructured imagery may need all lists scanned.
    """
    _validate_recall(recall)
    return _build_and_commit(Draft(tiles.sparkSession, folder), tiles, recall, k)


def update_index(index: Snapshot, changes: DataFrame) -> Snapshot:
    """Atomically apply `catalog.select_valid_changes` rows, with their `vector`, to an index's latest commit.

    Only changed tiles are encoded and written, and changes may arrive late or be replayed. Measuring recall
    takes a full scan, so it is deferred until the vector `turnover` exceeds half of the `fitted` count. The
    update then finishes by calling `compact_index`.
    """
    pending_changes = vector_store.get_unapplied_changes(index, changes)
    if pending_changes.isEmpty():
        return index
    draft = index.successor()
    vector_store.write_changes(draft, index, pending_changes)
    vector_deltas = vector_store.turnover(draft, index)
    count = vector_deltas.count()
    _write_codes(draft, vector_deltas, count, *_load_codebook(index))
    updated = vector_store.commit_segment(
        draft, index, turnover=index.facts["turnover"] + count
    )
    is_stale = updated.facts["turnover"] > _STALE_SHARE * updated.facts["fitted"]
    return compact_index(updated) if is_stale else updated


def compact_index(index: Snapshot) -> Snapshot:
    """Rewrite the latest commit of an index as one segment, refitted and retuned on its current tiles.

    This does not need the catalogue. Late-arriving changes are still superseded by newer ones.
    """
    return _build_and_commit(
        index.successor(),
        vector_store.contents(index),
        index.facts["recall"],
        index.facts["k"],
    )


def find_nearest_tiles(
    index: Snapshot,
    probes: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    effort: SearchParams | None = None,
) -> DataFrame:
    """Return each probe's approximate `k` nearest tiles.

    The result has `probe_id`, `rank`, `neighbour_id` and the exact `squared_distance`. `probes` is a
    materialized table of `tile_id` and `vector`, whose tiles need not be in the index. Each probe gets `k`
    other tiles, or all if there are fewer, ranked by distance and then id. `effort` overrides the index's
    tuned parameters. Results are deterministic for a given index and set of probes.
    """
    return _search_index(
        _Stock.whole(index), probes, k, effort or SearchParams(**index.facts["effort"])
    )


def find_nearest_tiles_filtered(
    index: Snapshot,
    probes: DataFrame,
    ids: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    recall: float = RECALL,
) -> DataFrame:
    """Like `find_nearest_tiles`, but only among tiles whose `tile_id` is in `ids`, such as a season or region.

    Each probe gets `k` of them, or all if there are fewer, whether or not it is in `ids` itself. Null,
    duplicate, unknown and deleted ids are ignored. Parameters tuned for the whole index do not carry over to
    a subset, so they are retuned until a sample of the given probes reaches `recall`. This reads the index's
    codes and the subset's vectors once, regardless of the number of probes.
    """
    _validate_recall(recall)
    members = vector_store.lookup_tile_vector_hashes(index, ids)
    search_space, tuning_probes = run_concurrently(
        index.spark,
        lambda: _Stock.part(index, members),
        lambda: _sample_tuning_probes(
            probes, vector_store.with_vectors(index, members).drop("kind"), k
        ),
    )
    return _search_index(
        search_space,
        probes,
        k,
        _tune_search_params(search_space, tuning_probes, k, recall)[0],
    )


def _validate_recall(recall: float) -> None:
    if not 0 <= recall <= 1:
        raise ValueError("the recall must be a share from 0 to 1")


def _build_and_commit(
    draft: Draft, tiles: DataFrame, recall: float, k: int
) -> Snapshot:
    active_tiles = tiles.filter("vector IS NOT NULL")
    vector_count, tuning_probes = run_concurrently(
        draft.spark,
        lambda: _write_tables(draft, tiles),
        lambda: _sample_tuning_probes(active_tiles, active_tiles, k),
    )
    effort, measured_recall = _tune_search_params(
        _Stock.whole(draft), tuning_probes, k, recall
    )
    tuning_metadata = {
        "effort": effort._asdict(),
        "recall": recall,
        "measured_recall": measured_recall,
        "k": k,
    }
    return draft.commit(**tuning_metadata, fitted=vector_count, turnover=0)


def _search_index(
    search_space: _Stock, probes: DataFrame, k: int, effort: SearchParams
) -> DataFrame:
    queries = vector_store.Questions.of(probes)
    # Keep k + 1 results throughout, since the probe itself may be among them.
    effort = effort._replace(shortlist=max(effort.shortlist, k + 1))
    # Reserve one more slot for the probe's own vector, whose tiles may all have been deleted.
    limit = k + 2
    if queries.kinds.count() * effort.lists * effort.shortlist <= _SMALL_SEARCH:
        distances = _compute_candidate_distances(search_space, queries, effort)
    else:
        distances = _compute_distances_by_shard(
            search_space, queries.kinds, effort, limit
        )
    nearest_vectors = materialize(
        top_n_per_group(distances, "probe_kind", ["squared_distance", "kind"], limit)
    )
    candidate_tiles = materialize(
        top_n_per_group(search_space.tiles(nearest_vectors), "kind", ["tile_id"], k + 1)
    )

    sorted_neighbours = sort_array(collect_list(struct("squared_distance", "tile_id")))
    tiles_by_probe = skew_join(
        nearest_vectors.drop("rank"), candidate_tiles, "kind"
    ).groupBy("probe_kind")
    neighbour_lists = materialize(
        tiles_by_probe.agg(F.slice(sorted_neighbours, 1, k + 1).alias("nearest"))
    )
    explode_neighbours = (
        f"posexplode(slice(filter(nearest, tile -> tile.tile_id != probe_id), 1, {k}))"
    )
    return (
        skew_join(queries.probes, neighbour_lists, "probe_kind")
        .selectExpr("probe_id", explode_neighbours)
        .selectExpr(
            "probe_id",
            "pos + 1 AS rank",
            "col.tile_id AS neighbour_id",
            "col.squared_distance",
        )
    )


def _write_tables(draft: Draft, tiles: DataFrame) -> int:
    """Write the initial segment and return its number of distinct vectors."""
    distinct_vectors = vector_store.write_vectors(draft, tiles)
    count = distinct_vectors.count()
    codebook = _fit_codebook(distinct_vectors, count)
    _write_codes(
        draft,
        distinct_vectors.withColumn("move", lit(1)),
        count,
        codebook,
        np.zeros(len(codebook.centres)),
    )
    return count


def _write_codes(
    draft: Draft, kinds: DataFrame, count: int, codebook: Codebook, sizes: np.ndarray
) -> None:
    """Write entries for `count` added or removed vectors, and the list `sizes` adjusted by their `move` deltas."""

    @arrow.arrow_column_udf("struct<list: bigint, code: binary>")
    def encode(packed: pa.Array) -> pa.Array:
        list_ids, codes = codebook.encode(_project_vectors(packed, codebook.axes))
        return pa.StructArray.from_arrays(
            [list_ids, arrow.matrix_to_bytes(codes)], ["list", "code"]
        )

    entries = kinds.withColumn("entry", encode("vector")).select(
        "entry.*", "kind", "move"
    )
    total_bytes = count * (quantisation.CODE_BYTES + vector_store.KIND_BYTES)
    draft.write({_TABLE: sharded(entries, "list", total_bytes)})
    size_deltas = (
        draft.table(_TABLE).groupBy("list").agg(F.sum("move").alias("move")).toArrow()
    )
    sizes = sizes + np.bincount(size_deltas["list"], size_deltas["move"], len(sizes))
    arrays = {
        name: [summaries.encode(array)]
        for name, array in {**codebook._asdict(), "sizes": sizes}.items()
    }
    draft.write({"codebook": draft.spark.createDataFrame(pa.table(arrays))})


def _load_codebook(index: Snapshot) -> tuple[Codebook, np.ndarray]:
    """Return the index's codebook and the number of active entries in each list."""
    *arrays, sizes = map(summaries.decode, index.table("codebook").first())
    return Codebook(*arrays), sizes


def _filter_visited_lists(entries: DataFrame, visits: DataFrame) -> DataFrame:
    # Safe to broadcast: there are at most `_MAX_LISTS` + 1 lists.
    return entries.join(broadcast(visits.select("list").distinct()), "list", "semi")


def _filter_by_vector_keys(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_if_small(kinds.select("kind").distinct()), "kind", "semi"
    )


def _get_active_entries(index: Snapshot, deltas: DataFrame) -> DataFrame:
    if "builds_on" in index.facts:
        deltas = materialize(
            deltas.groupBy("list", "code", "kind").agg(F.sum("move").alias("move"))
        )
    return deltas.filter("move > 0").drop("move")


def _project_vectors(packed: pa.Array, axes: np.ndarray) -> np.ndarray:
    return quantisation.project_features(vectors.as_matrix(packed), axes)


def _fit_codebook(kinds: DataFrame, count: int) -> Codebook:
    """Fit a codebook with about sqrt(`count`) inverted lists, capped at `_MAX_LISTS`."""
    if not count:
        features = np.zeros((1, vectors.FEATURE_COUNT), np.int8)
    else:
        features = vectors.as_matrix(
            hash_sample(kinds, "kind", _AXIS_SAMPLE, count).toArrow()["vector"]
        )
    axes = quantisation.fit_axes(features)
    num_lists = min(math.isqrt(count) + 1, _MAX_LISTS)
    if min(num_lists * _POINTS_PER_LIST, count) <= len(features):
        return Codebook.fit(
            axes, quantisation.project_features(features, axes), num_lists
        )

    @arrow.arrow_column_udf("array<float>")
    def project(packed: pa.Array) -> pa.Array:
        return arrow.matrix_to_lists(_project_vectors(packed, axes))

    sample = hash_sample(
        kinds.select("kind", project("vector")),
        "kind",
        num_lists * _POINTS_PER_LIST,
        count,
    )
    return Codebook.fit(axes, arrow.lists_to_matrix(sample.toArrow()[1]), num_lists)


def _compute_candidate_distances(
    search_space: _Stock, queries: vector_store.Questions, effort: SearchParams
) -> DataFrame:
    """Compute the `squared_distance` from each `probe_kind` to itself and to every shortlisted `kind`."""
    candidate_pairs = _shortlists(search_space, queries.kinds, effort)
    self_pairs = queries.kinds.selectExpr("probe_kind", "probe_kind AS kind")
    return vector_store.with_both_vectors(
        search_space.index, candidate_pairs.union(self_pairs), queries
    ).select(
        "probe_kind",
        "kind",
        vectors.squared_distance("probe_vector", "vector").alias("squared_distance"),
    )


def _zero_last_coordinate(points: np.ndarray) -> np.ndarray:
    return np.pad(points[:, :-1], ((0, 0), (0, 1)))


def _select_lists_to_scan(
    points: np.ndarray, codebook: Codebook, sizes: np.ndarray, effort: SearchParams
) -> np.ndarray:
    """Return a boolean mask of shape (points, lists) marking the lists to scan for each point."""
    distances = np.where(
        sizes > 0,
        quantisation.pairwise_squared_distances(points, codebook.centres),
        np.inf,
    )
    order = np.argsort(distances, axis=1, kind="stable")
    # Scan additional lists when the nearest are short, so that the shortlist can always be filled.
    needs_more_entries = (
        np.cumsum(sizes[order], axis=1) - sizes[order] < effort.shortlist
    )
    scan_mask = np.empty(distances.shape, bool)
    np.put_along_axis(
        scan_mask,
        order,
        needs_more_entries | (np.arange(len(sizes)) < effort.lists),
        axis=1,
    )
    return scan_mask & (sizes > 0)


def _shortlists(
    search_space: _Stock, probe_vectors: DataFrame, effort: SearchParams
) -> DataFrame:
    """Pair each `probe_kind` with every `kind` whose code is among the nearest for either of its two queries."""
    codebook = search_space.book
    sizes = search_space.sizes

    def route_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.split_batches(batches):
            projected = _project_vectors(batch["probe_vector"], codebook.axes)
            for similar_residual, points in (
                (True, projected),
                (False, _zero_last_coordinate(projected)),
            ):
                rows, list_ids = np.nonzero(
                    _select_lists_to_scan(points, codebook, sizes, effort)
                )
                yield pa.record_batch(
                    {
                        "probe_kind": batch["probe_kind"].take(rows),
                        "alike": np.full(len(rows), similar_residual),
                        "list": list_ids,
                        "point": arrow.matrix_to_bytes(points[rows]),
                    }
                )

    def estimate_distances(
        entries: pa.RecordBatch, query_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        entries, count = entries.sort_by("kind"), entries.num_rows
        points = codebook.decode(
            entries["list"].to_numpy(), arrow.bytes_to_matrix(entries["code"])
        )
        distances = quantisation.pairwise_squared_distances(
            arrow.bytes_to_matrix(query_batch["point"]).view(float), points
        )
        limit = min(effort.shortlist, count)
        top_keys = np.partition(
            distances.astype(np.int64) * count + np.arange(count), limit - 1, axis=1
        )[:, :limit]
        estimates, positions = np.divmod(top_keys.ravel(), count)
        query_keys = query_batch.select(["probe_kind", "alike"]).take(
            np.arange(len(top_keys)).repeat(limit)
        )
        yield pa.record_batch(
            {
                "question": query_keys.to_struct_array(),
                "kind": entries["kind"].take(positions),
                "gap": estimates,
            }
        )

    routed_queries = materialize(
        probe_vectors.mapInArrow(route_to_lists, _VISIT_FIELDS)
    )
    blocks = paired_blocks(
        search_space.entries(routed_queries), routed_queries, "list", _LIST_SLICES
    )
    estimates = compare_blocks(blocks, estimate_distances, _ESTIMATE_FIELDS)
    top_candidates = top_n_per_group(
        estimates, "question", ["gap", "kind"], effort.shortlist
    )
    return top_candidates.select("question.probe_kind", "kind")


def _compute_distances_by_shard(
    search_space: _Stock, probe_vectors: DataFrame, effort: SearchParams, limit: int
) -> DataFrame:
    """Like `_compute_candidate_distances`, but keep only each probe's `limit` closest vectors per shard."""
    codebook = search_space.book

    def score_shard(
        entries: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard, order = _build_shard(codebook, entries)
        vector_keys = _to_sortable_keys(entries["kind"])[order]
        bit_planes = vectors.as_bit_planes(entries["vector"])
        for probe_batch in _iter_probe_batches(
            batches, min(effort.shortlist, len(vector_keys))
        ):
            cutoffs = probe_batch["ends"].flatten()
            bounds = cutoffs.field("gap").to_numpy().astype(float)
            tie_limits = np.searchsorted(
                vector_keys, _to_sortable_keys(cutoffs.field("kind")), "right"
            )
            pairs = [
                (query_idx // 2 * len(vector_keys) + positions)[
                    (estimates < bounds[query_idx])
                    | (positions < tie_limits[query_idx])
                ]
                for query_idx, positions, estimates in shard.within(
                    *_unpack_queries(probe_batch), bounds
                )
            ]
            pairs = np.sort(np.concatenate([np.zeros(0, np.int64), *pairs]))
            probe_idx, positions = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], len(vector_keys)
            )
            shortlists = np.split(
                order[positions],
                np.searchsorted(probe_idx, np.arange(1, probe_batch.num_rows)),
            )
            closest = []
            for probe, rows in zip(
                vectors.as_bit_planes(probe_batch["probe_vector"]), shortlists
            ):
                closest.append(shelves.closest(bit_planes, rows, probe, limit))
            rows, distances = map(np.concatenate, zip(*closest))
            probe_idx = np.arange(probe_batch.num_rows).repeat(
                [len(matches) for matches, _ in closest]
            )
            columns = [
                probe_batch["probe_kind"].take(probe_idx),
                entries["kind"].take(rows),
                distances,
            ]
            yield pa.record_batch(columns, ["probe_kind", "kind", "squared_distance"])

    routes = materialize(_route_probes(search_space, probe_vectors, effort))
    entries = materialize(
        search_space.entries(routes.select(explode("new_lists").alias("list")))
    )
    cutoffs = materialize(
        _compute_shortlist_cutoffs(search_space, entries, routes, effort.shortlist)
    )
    routed_probes = routes.select("probe_kind", "point", "visited")
    routed_probes = materialize(
        routed_probes.join(cutoffs, "probe_kind").join(probe_vectors, "probe_kind")
    )
    entries_with_vectors = vector_store.with_vectors(search_space.index, entries)
    schema = "probe_kind binary, kind binary, squared_distance int"
    scored_pairs = _map_probes_over_shards(
        search_space.vector_shelves(),
        entries_with_vectors,
        routed_probes,
        score_shard,
        schema,
    )
    self_matches = vector_store.with_vectors(
        search_space.index, probe_vectors.selectExpr("probe_kind AS kind")
    )
    return scored_pairs.filter("kind != probe_kind").union(
        self_matches.selectExpr("kind AS probe_kind", "kind", "0")
    )


def _route_probes(
    search_space: _Stock, probe_vectors: DataFrame, effort: SearchParams
) -> DataFrame:
    """Return each probe's `point`, a bitmap of `visited` lists per query, and their code shards (`shelves`).

    `new_lists` is deduplicated per batch: only the first probe to scan a list includes it.
    """
    codebook = search_space.book
    sizes = search_space.sizes
    shard_ids = search_space.code_shelves().numbers

    def mask_to_list_array(mask: np.ndarray, values: np.ndarray) -> pa.Array:
        offsets = pa.array(np.append(0, np.cumsum(mask.sum(axis=1))), pa.int32())
        return pa.ListArray.from_arrays(offsets, values[np.nonzero(mask)[1]])

    def get_target_shards(scan_mask: np.ndarray) -> pa.Array:
        order = np.argsort(shard_ids)
        unique_shard_ids, starts = np.unique(shard_ids[order], return_index=True)
        return mask_to_list_array(
            np.logical_or.reduceat(scan_mask[:, order], starts, axis=1),
            unique_shard_ids,
        )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.split_batches(batches):
            projected = _project_vectors(batch["probe_vector"], codebook.axes)
            query_masks = np.stack(
                [
                    _select_lists_to_scan(p, codebook, sizes, effort)
                    for p in (projected, _zero_last_coordinate(projected))
                ],
                1,
            )
            scan_mask = query_masks.any(axis=1)
            is_first = np.arange(len(scan_mask))[:, None] == scan_mask.argmax(axis=0)
            yield pa.record_batch(
                {
                    "probe_kind": batch["probe_kind"],
                    "point": arrow.matrix_to_bytes(projected.astype(np.int32)),
                    "visited": arrow.matrix_to_bytes(np.packbits(query_masks, axis=2)),
                    "shelves": get_target_shards(scan_mask),
                    "new_lists": mask_to_list_array(
                        scan_mask & is_first, np.arange(len(sizes))
                    ),
                }
            )

    return probe_vectors.mapInArrow(route_to_shards, _ROUTE_FIELDS)


def _compute_shortlist_cutoffs(
    search_space: _Stock, entries: DataFrame, routes: DataFrame, length: int
) -> DataFrame:
    """Return each `probe_kind`'s cutoffs (`ends`): the `gap` and `kind` of the last entry to score per query.

    Each shard summarizes its top entries with at most `_MARKS` evenly spaced samples, each weighted by the
    number of entries since the previous one. The cutoff is exact if the codes fit in one shard or every entry
    is sampled. Otherwise it may overshoot by less than one stride per shard, so no shortlisted entry is lost.

    Each shard also emits its best entry for every vector shard, which adds no extra weight. These identify the
    vector shards (`shelves`) in which the probe has candidates to score.
    """
    codebook = search_space.book
    vector_shard_ids = search_space.vector_shelves().numbers
    stride = (
        length
        if search_space.sizes.sum() <= _CODE_SHELF_ROWS
        else math.ceil(length / _MARKS)
    )

    def sample_top_entries(
        entries: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard, order = _build_shard(codebook, entries)
        ranks = np.arange(min(length, entries.num_rows)) + 1
        entry_shard_ids = vector_shard_ids[entries["list"].to_numpy()[order]]
        for probe_batch in _iter_probe_batches(batches, len(ranks)):
            match_counts, estimates, positions = shard.best(
                *_unpack_queries(probe_batch), len(ranks)
            )
            last_rank = match_counts[:, None]
            is_sampled = (ranks == last_rank) | (ranks % stride == 0)
            query_idx, rank_idx = np.nonzero(
                (ranks <= last_rank)
                & (is_sampled | shelves.is_first_occurrence(entry_shard_ids[positions]))
            )
            yield pa.record_batch(
                {
                    "probe_kind": probe_batch["probe_kind"].take(query_idx // 2),
                    "alike": query_idx % 2 == 0,
                    "gap": estimates[query_idx, rank_idx],
                    "kind": entries["kind"].take(order[positions[query_idx, rank_idx]]),
                    "entries": (rank_idx % stride + 1)
                    * is_sampled[query_idx, rank_idx],
                    "vector_shelf": entry_shard_ids[positions[query_idx, rank_idx]],
                }
            )

    samples = _map_probes_over_shards(
        search_space.code_shelves(),
        entries,
        routes.drop("new_lists"),
        sample_top_entries,
        _MARK_FIELDS,
    )
    preceding_count = expr(
        "sum(entries) OVER (PARTITION BY probe_kind, alike ORDER BY gap, kind) - entries"
    )
    shortlisted = (
        samples.repartition("probe_kind")
        .withColumn("earlier", preceding_count)
        .filter(col("earlier") < length)
    )
    cutoffs = (
        F.max(when(col("alike") == similar_residual, struct("gap", "kind")))
        for similar_residual in (True, False)
    )
    target_shards = sort_array(collect_set("vector_shelf"))
    return shortlisted.groupBy("probe_kind").agg(
        F.array(*cutoffs).alias("ends"), target_shards.alias("shelves")
    )


def _map_probes_over_shards(
    layout: _ShardLayout,
    entries: DataFrame,
    probes: DataFrame,
    handler: BatchStreamHandler,
    schema: str,
) -> DataFrame:
    """Stream probes through `handler` for each of their shards, replicating shards only to keep all cores busy."""
    shard_ids_sql = ", ".join(f"{shard_id}L" for shard_id in layout.numbers)
    sharded_entries = entries.withColumn(
        "shelf", expr(f"array({shard_ids_sql})[int(list)]")
    )
    sharded_probes = probes.withColumn("shelf", explode("shelves")).drop("shelves")
    probes_per_core = math.ceil(
        sharded_probes.count()
        / sharded_probes.sparkSession.sparkContext.defaultParallelism
    )
    sizes = SliceSizes(
        left=layout.rows * 3 // 2, right=max(probes_per_core, _LEAST_VISITORS)
    )
    return stream_past(sharded_entries, sharded_probes, "shelf", sizes, handler, schema)


def _build_shard(
    codebook: Codebook, entries: pa.RecordBatch
) -> tuple[shelves.IndexShard, np.ndarray]:
    """Return a shard of the entries sorted by `kind`, and the original row index of each shard position."""
    order = np.argsort(_to_sortable_keys(entries["kind"]))
    list_ids = entries["list"].to_numpy()
    codes = arrow.bytes_to_matrix(entries["code"])
    return shelves.IndexShard(codebook, list_ids[order], codes[order]), order


def _to_sortable_keys(kinds: pa.Array) -> np.ndarray:
    digests = arrow.bytes_to_matrix(kinds)
    return digests.view(f"S{digests.shape[1]}").ravel()


def _iter_probe_batches(
    batches: Iterator[pa.RecordBatch], shortlist: int
) -> Iterator[pa.RecordBatch]:
    return arrow.split_batches(
        batches, math.ceil(shelves.query_batch_size(shortlist) / 2)
    )


def _unpack_queries(probe_batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the points and list scan masks of each probe's two queries, in consecutive rows."""
    projected = arrow.bytes_to_matrix(probe_batch["point"]).view(np.int32).astype(float)
    num_queries = 2 * probe_batch.num_rows
    scan_mask = np.unpackbits(
        arrow.bytes_to_matrix(probe_batch["visited"]).reshape(num_queries, -1), axis=1
    )
    return np.hstack([projected, _zero_last_coordinate(projected)]).reshape(
        num_queries, -1
    ), np.asfortranarray(scan_mask.view(bool))


def _sample_tuning_probes(probe_pool: DataFrame, tiles: DataFrame, k: int) -> DataFrame:
    """Sample textured probes and one flat probe, each with its neighbour distance `bound` from a full scan."""
    flagged = probe_pool.select(
        "tile_id", "vector", vectors.is_packed_flat("vector").alias("is_flat")
    )
    textured = flagged.filter("NOT is_flat")
    flat = flagged.filter("is_flat").orderBy("tile_id").limit(1)
    probes = materialize(
        hash_sample(textured, "tile_id", _TRIAL_PROBES, textured.count()).union(flat)
    )
    ground_truth = find_nearest_by_features(tiles, probes, k).groupBy(
        col("probe_id").alias("tile_id")
    )
    bounds = ground_truth.agg(F.max("squared_distance").alias("bound"))
    return materialize(bounds.join(broadcast(probes), "tile_id"))


def _tune_search_params(
    search_space: _Stock, tuning_probes: DataFrame, k: int, recall: float
) -> tuple[SearchParams, float]:
    """Return the first search parameters at which the tuning probes reach `recall`, and the measured recall."""
    effort = SearchParams()
    while (
        measured_recall := _measure_recall(search_space, tuning_probes, k, effort)
    ) < recall:
        effort = SearchParams(*(_EFFORT_GROWTH * value for value in effort))
    return effort, measured_recall


def _measure_recall(
    search_space: _Stock, tuning_probes: DataFrame, k: int, effort: SearchParams
) -> float:
    """Measure recall separately for the textured and flat tuning probes, and return the lower value."""
    results = _search_index(search_space, tuning_probes, k, effort).join(
        broadcast(tuning_probes), expr("probe_id = tile_id")
    )
    recalls = (
        results.groupBy("is_flat")
        .agg(expr("avg(double(squared_distance <= bound))"))
        .collect()
    )
    return min((recall for _, recall in recalls), default=1.0)
