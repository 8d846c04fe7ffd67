"""Build a k-nearest-neighbour graph over tile embeddings without an all-pairs comparison.

The space is partitioned into a tree of cells: at each level, every oversized cell is split around pivots
sampled from its own points. A point first searches its own leaf, which gives an upper bound on the distance
to its k-th neighbour. It then descends into every cell whose boundary is close enough for the cell to contain
a nearer one, with no limit on the number of cells. The tree is stored as ordinary DataFrames, and a point is
compared only with the pivots along its search paths.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    flatten,
    get,
    least,
    lit,
    posexplode,
    sort_array,
    xxhash64,
)

from tilekin.functions import arrow
from tilekin.functions.distances import DISTANCE_EPSILON, zero_below
from tilekin.operators.ordering import top_n_per_group
from tilekin.operators.ranking import DEFAULT_NEIGHBOURS
from tilekin.operators.skew import (
    SliceSizes,
    compare_blocks,
    paired_blocks,
    skew_join,
    get_slice_row_limit,
)
from tilekin.session import materialize, materialize_as_table

# Target cell size after a split. A cell is split once it exceeds this by `_OVERSIZED_CELL_FACTOR`.
_POINTS_PER_CELL = 1024
_OVERSIZED_CELL_FACTOR = 3
_FAN_OUT = 256
_BLOCK_SIZES = SliceSizes(left=2048, right=2048)


def neighbour_graph(
    tiles: DataFrame, k: int = DEFAULT_NEIGHBOURS, thoroughness: float = 0.6
) -> DataFrame:
    """Return the `rank`, `neighbour_id` and `distance` of each tile's approximate `k` nearest other tiles.

    A cell is searched if its boundary is within `thoroughness` times the current distance bound. At 1 the
    result is exact; the default misses only neighbours in a thin cap of the bounding sphere.
    """
    # At most k + 1 duplicates of an embedding are ever needed, and only the first is used as a query.
    root_cell = {"cell": lit(0).cast("bigint")}
    capped_tiles = top_n_per_group(tiles, "embedding", ["tile_id"], k + 1).withColumns(
        {**root_cell, "bound": lit(math.inf)}
    )
    candidates, levels = _build_partition_tree(materialize(capped_tiles), k)

    points = candidates.filter("rank = 1").select("embedding", "cell", "bound")
    own_leaf_neighbours = materialize(
        _merge_neighbours(_search_cells(points, candidates, k + 1), k + 1)
    )
    bound = least("bound", get("nearest", k)["distance"]).alias("bound")
    queries = points.join(own_leaf_neighbours, "embedding").select(
        "embedding", col("cell").alias("home"), bound
    )
    queries_by_level = [queries.withColumns(root_cell)]
    for samples in levels:
        queries_by_level.append(
            materialize_as_table(
                _route_to_child_cells(queries_by_level[-1], samples, k, thoroughness)
            )
        )
    other_leaf_neighbours = _search_cells(
        functools.reduce(DataFrame.unionByName, queries_by_level).filter(
            "cell NOT IN (0, home)"
        ),
        candidates,
        k + 1,
    )
    neighbour_lists = materialize(
        _merge_neighbours(own_leaf_neighbours.unionByName(other_leaf_neighbours), k + 1)
    )

    neighbours_without_self = F.filter(
        "nearest", lambda neighbour: neighbour["neighbour_id"] != col("tile_id")
    )
    edges = skew_join(tiles, neighbour_lists, "embedding").select(
        "tile_id",
        posexplode(F.slice(neighbours_without_self, 1, k)).alias("place", "found"),
    )
    return edges.select(
        "tile_id",
        (col("place") + 1).alias("rank"),
        "found.neighbour_id",
        zero_below(col("found.distance"), DISTANCE_EPSILON).alias("distance"),
    )


def _build_partition_tree(df: DataFrame, k: int) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rows with their leaf as `cell`, and for each level the samples of the cells split there.

    The first points of each sample are the pivots, which carry the id of their `child` cell.
    """
    leaves, levels = [], []
    while True:
        num_splits = ceil(
            count_if(col("rank") == 1) / get_slice_row_limit(df, _POINTS_PER_CELL)
        ).alias("shares")
        oversized_cells = materialize(
            df.groupBy("cell")
            .agg(num_splits)
            .filter(col("shares") > _OVERSIZED_CELL_FACTOR)
        )
        if oversized_cells.isEmpty():
            return functools.reduce(DataFrame.unionByName, leaves, df), levels
        flagged_rows = materialize(skew_join(df, oversized_cells, "cell", "left"))
        leaves.append(flagged_rows.filter("shares IS NULL").drop("shares"))
        rows_to_split = flagged_rows.filter("shares IS NOT NULL")

        pivot_candidates = rows_to_split.filter("rank = 1").withColumn(
            "child", xxhash64("cell", "tile_id")
        )
        samples = top_n_per_group(
            pivot_candidates, "cell", ["child"], max(_FAN_OUT, k + 1)
        ).selectExpr(
            "cell",
            "embedding",
            "rank",
            f"if(rank <= least(shares, {_FAN_OUT}), child, NULL) AS child",
        )
        levels.append(
            materialize_as_table(
                samples.filter(f"child IS NOT NULL OR rank <= {k + 1}")
            )
        )
        df = materialize_as_table(
            _route_to_child_cells(
                rows_to_split.drop("shares"), levels[-1], k, thoroughness=0
            )
        )


def _route_to_child_cells(
    df: DataFrame, samples: DataFrame, k: int, thoroughness: float
) -> DataFrame:
    """Assign rows of split cells to their nearest child, and replicate them to others within the search radius."""

    def route_block(
        points: pa.RecordBatch, sample: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        sample = sample.sort_by("rank")
        child_ids = sample["child"].drop_null()
        sample_points = arrow.lists_to_matrix(sample["embedding"])
        sq_distances = _squared_distances(
            arrow.lists_to_matrix(points["embedding"]), sample_points
        ).clip(0)
        bounds = points["bound"].to_numpy()
        if len(sample_points) > k:
            # Sampled points are also valid neighbours, so they provide a bound when a leaf is too small to.
            bounds = np.minimum(
                bounds,
                np.sqrt(np.partition(sq_distances, k, axis=1)[:, k]) * (1 + 1e-6),
            )

        sq_distances = sq_distances[:, : len(child_ids)]
        pivots = sample_points[: len(child_ids)]
        nearest_pivots = sq_distances.argmin(axis=1)
        route_mask = nearest_pivots[:, None] == np.arange(len(pivots))
        if thoroughness:
            pivot_distances = np.sqrt(
                _squared_distances(pivots, pivots).clip(np.finfo(float).tiny)
            )[nearest_pivots]
            boundary_distances = (
                sq_distances - sq_distances.min(axis=1, keepdims=True)
            ) / (2 * pivot_distances)
            route_mask |= boundary_distances < thoroughness * bounds[:, None]
        point_idx, child_idx = np.nonzero(route_mask)
        routed = points.drop_columns(["cell", "bound"]).take(point_idx)
        yield routed.append_column("cell", child_ids.take(child_idx)).append_column(
            "bound", pa.array(bounds[point_idx])
        )

    schema = f"{df.drop('cell', 'bound').schema.toDDL()}, cell bigint, bound double"
    return compare_blocks(
        paired_blocks(df, samples, "cell", _BLOCK_SIZES._replace(right=None)),
        route_block,
        schema,
    )


def _search_cells(points: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """For each point and each block of its `cell`, return the `nearest` candidates within the point's `bound`."""

    def search_block(
        query_batch: pa.RecordBatch, candidate_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        left, right = (
            arrow.lists_to_matrix(side["embedding"])
            for side in (query_batch, candidate_batch)
        )
        approx_sq_distances = _squared_distances(left, right)
        bounds = query_batch["bound"].to_numpy()
        query_idx = np.flatnonzero(approx_sq_distances.min(axis=1) <= bounds**2)
        candidate_idx = np.argpartition(
            approx_sq_distances[query_idx], min(limit, len(right)) - 1, axis=1
        )[:, :limit]
        distances = np.linalg.norm(left[query_idx, None] - right[candidate_idx], axis=2)
        within_bound = distances <= bounds[query_idx, None]
        neighbours = pa.StructArray.from_arrays(
            [
                distances[within_bound],
                candidate_batch["tile_id"].take(candidate_idx[within_bound]),
            ],
            ["distance", "neighbour_id"],
        )
        offsets = pa.array(np.append(0, within_bound.sum(axis=1).cumsum()), pa.int32())
        neighbour_lists = pa.ListArray.from_arrays(offsets, neighbours)
        yield pa.record_batch(
            {
                "embedding": query_batch["embedding"].take(query_idx),
                "nearest": neighbour_lists,
            }
        )

    join_inputs = points.select("cell", "embedding", "bound"), candidates.select(
        "cell", "embedding", "tile_id"
    )
    schema = "embedding array<double>, nearest array<struct<distance: double, neighbour_id: string>>"
    return compare_blocks(
        paired_blocks(*join_inputs, "cell", _BLOCK_SIZES), search_block, schema
    )


def _merge_neighbours(partial_results: DataFrame, limit: int) -> DataFrame:
    nearest = F.slice(sort_array(flatten(collect_list("nearest"))), 1, limit)
    return partial_results.groupBy("embedding").agg(nearest.alias("nearest"))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = left - right[0], right - right[0]
    sq_distances = left @ (-2 * right.T)
    sq_distances += np.vecdot(right, right)
    sq_distances += np.vecdot(left, left)[:, None]
    return sq_distances
