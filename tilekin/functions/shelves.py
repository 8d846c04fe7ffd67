"""In-task search of an index shard, which holds a subset of the index's inverted lists.

A query is a row of `queries` and a row of `probe_mask`, which is true for each list that it probes. Entries
are identified by their position in the shard, and distance ties are broken in favour of the lower position.
"""

import math
from collections.abc import Iterator

import numpy as np

from tilekin.functions.quantisation import Codebook
from tilekin.functions.vectors import sum_squared_differences

_RUN_ROWS = 1024
_MAX_BATCH_CELLS = 2**21
_CACHE_BLOCK_ROWS = 256
_NO_ENTRY = np.iinfo(np.int64).max


def assign_shards(sizes: np.ndarray, shard_rows: int) -> np.ndarray:
    """Assign lists to balanced shards, each exceeding `shard_rows` by at most its last list."""
    total = max(sizes.sum(), 1)
    return ((np.cumsum(sizes) - sizes) * math.ceil(total / shard_rows) // total).astype(
        np.int64
    )


def assign_shards_by_proximity(
    centroids: np.ndarray, sizes: np.ndarray, shard_rows: int
) -> np.ndarray:
    """Like `assign_shards`, but co-locate lists with nearby `centroids` so that a query touches few shards.

    The lists are recursively bisected along their principal axis until each part fills one shard.
    """

    def order_by_bisection(lists: np.ndarray, num_shards: int) -> np.ndarray:
        if num_shards < 2 or len(lists) < 2:
            return lists
        centred = centroids[lists] - centroids[lists].mean(axis=0)
        principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        lists = lists[np.argsort(centred @ principal_axis, kind="stable")]
        half = num_shards // 2
        split = (
            np.searchsorted(
                np.cumsum(sizes[lists]), sizes[lists].sum() * half / num_shards
            )
            + 1
        )
        return np.concatenate(
            [
                order_by_bisection(lists[:split], half),
                order_by_bisection(lists[split:], num_shards - half),
            ]
        )

    order = order_by_bisection(
        np.arange(len(sizes)), math.ceil(sizes.sum() / shard_rows)
    )
    return assign_shards(sizes[order], shard_rows)[np.argsort(order)]


def query_batch_size(k: int) -> int:
    """Return the number of queries per batch when each keeps up to `k` results."""
    return max(1, _MAX_BATCH_CELLS // (2 * k + _RUN_ROWS))


def is_first_occurrence(shard_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each shard id within each row of a matrix."""
    keys = shard_ids * len(shard_ids) + np.arange(len(shard_ids))[:, None]
    is_first = np.zeros(shard_ids.shape, bool)
    is_first.flat[np.unique(keys, return_index=True)[1]] = True
    return is_first


def closest(
    planes: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the `k` of the given `rows` of bit planes nearest to `query`, and their squared distances."""
    distances = np.empty(len(rows), np.int32)
    for start in range(0, len(rows), _CACHE_BLOCK_ROWS):
        block = slice(start, start + _CACHE_BLOCK_ROWS)
        distances[block] = sum_squared_differences(planes[rows[block]], query)
    top_k = np.sort(distances * np.int64(len(rows)) + np.arange(len(rows)))[:k] % len(
        rows
    )
    return rows[top_k], distances[top_k]


class IndexShard:
    """The decoded vectors of a shard's entries, grouped into blocks by inverted list."""

    def __init__(self, codebook: Codebook, lists: np.ndarray, codes: np.ndarray):
        self._size, self._runs = len(lists), []
        order = np.argsort(lists, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(lists[order])) + 1):
            for positions in np.array_split(
                members, math.ceil(len(members) / _RUN_ROWS)
            ):
                points = codebook.decode(lists[positions], codes[positions])
                # Coordinates are integers that float32 represents exactly, unlike their squares.
                squared_norms = np.vecdot(points, points)
                self._runs.append(
                    (
                        lists[positions[0]],
                        positions,
                        points.astype(np.float32),
                        squared_norms,
                    )
                )

    def within(
        self, queries: np.ndarray, probe_mask: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield, per block, the query index, position and squared distance of probed entries within bounds.

        `bounds` holds one maximum squared distance per query and may be lowered between blocks.
        """
        terms = np.column_stack(
            [-2 * queries, np.ones(len(queries)), np.vecdot(queries, queries)]
        )
        for list_id, positions, decoded, squared_norms in self._runs:
            if len(query_ids := np.flatnonzero(probe_mask[:, list_id])):
                distances = (
                    terms[query_ids]
                    @ np.column_stack(
                        [decoded, squared_norms, np.ones(len(positions))]
                    ).T
                )
                hits = np.flatnonzero(distances <= bounds[query_ids, None])
                rows, columns = np.divmod(hits, len(positions))
                yield query_ids[rows], positions[columns], distances.take(hits).astype(
                    np.int64
                )

    def best(
        self, queries: np.ndarray, probe_mask: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return each query's hit count (at most `k`), squared distances and positions, nearest first."""
        keys = np.full((len(queries), 2 * k + _RUN_ROWS), _NO_ENTRY)
        filled = np.zeros(len(queries), np.int64)
        bounds = np.full(len(queries), np.inf)
        for query_ids, positions, distances in self.within(queries, probe_mask, bounds):
            hit_counts = np.bincount(query_ids, minlength=len(queries))
            filled += hit_counts
            slots = (filled - np.cumsum(hit_counts))[query_ids] + np.arange(
                len(query_ids)
            )
            keys[query_ids, slots] = distances * self._size + positions
            if len(full := np.flatnonzero(filled > 2 * k)):
                top_k = np.partition(keys[full, : filled.max()], k - 1, axis=1)[:, :k]
                keys[full, :k], keys[full, k:] = top_k, _NO_ENTRY
                filled[full], bounds[full] = k, top_k[:, -1] // self._size
        ranked = np.sort(keys[:, : 2 * k], axis=1)[:, :k]
        return np.minimum(filled, k), *np.divmod(ranked, self._size)
