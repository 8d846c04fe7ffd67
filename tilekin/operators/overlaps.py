"""Spatial joins on tile bounding boxes.

Tiles have a `tile_id` and a `box` (see `functions.footprints`); tiles with a null box are ignored.

The join uses a hierarchical grid with a level for every footprint size, so a box intersects at most four
cells at its native level, even if a unit error made it cover a continent. Each box is also replicated to its
cells at every coarser level in use. Two boxes are joined at the level of the larger one, and the pair is
reported only in the cell containing the south-west corner of their intersection, which avoids duplicates
(the reference point method of Dittrich and Seeger, ICDE 2000). Skewed cells are split into slices.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, struct, when

from tilekin.functions import footprints
from tilekin.functions.footprints import OVERLAP_NOISE, SAME_PLACE
from tilekin.operators.components import connected_components, min_reachable_index
from tilekin.operators.skew import SliceSizes, compare_blocks, paired_blocks, skew_join
from tilekin.session import materialize

_GRID_STEP = 4
# Bit flags in `starts`: bit 0 is set if the box starts in this cell's column, bit 1 if it starts in its row.
_STARTS_HERE = 0b11
_PAIR_SLICES = SliceSizes(left=2048, right=2048)
_COUNT_SLICES = SliceSizes(left=65_536, right=65_536)
_PAIR_ROWS = 64
_WAITING_LINKS = 2**20


def find_overlapping_pairs(
    left: DataFrame, right: DataFrame, min_overlap: float = OVERLAP_NOISE
) -> DataFrame:
    """Return `left_id`, `right_id` and `overlap` for tile pairs that overlap by at least `min_overlap`.

    Both inputs must be materialized.
    """
    if min_overlap <= 0:
        raise ValueError("the least overlap must be positive")

    def emit_pairs(
        ones: pa.RecordBatch, others: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        boxes = _extract_bounding_boxes(ones), _extract_bounding_boxes(others)
        for rows, matches in _find_cell_overlaps(ones, others, min_overlap):
            for start in range(0, len(rows), _PAIR_ROWS):
                left_idx, right_idx = (
                    idx.ravel()
                    for idx in np.meshgrid(rows[start : start + _PAIR_ROWS], matches)
                )
                id_columns = ones["tile_id"].take(left_idx), others["tile_id"].take(
                    right_idx
                )
                overlap = footprints.compute_overlap(
                    boxes[0][left_idx], boxes[1][right_idx]
                )
                yield pa.record_batch(
                    [*id_columns, overlap], ["left_id", "right_id", "overlap"]
                )

    blocks = _join_by_grid_cell(
        left.select("tile_id", "box"), right.select("tile_id", "box"), _PAIR_SLICES
    )
    return compare_blocks(
        blocks, emit_pairs, "left_id string, right_id string, overlap double"
    )


def compute_coverage(tiles: DataFrame) -> DataFrame:
    """Return each tile's overlap count and the previous tile at the same location.

    `tiles` must be materialized and also have `scene_id` and `modified_at`; rows where either is null are
    ignored. `overlap_count` is the number of overlapping tiles from other scenes. `previous_id`,
    `previous_at` and `overlap` describe the latest strictly earlier tile at the same location, with ties
    broken by smallest id, and are null if there is none. Overlaps are counted per set, without enumerating
    pairs.
    """
    valid_tiles = tiles.selectExpr(
        "tile_id", "box", "unix_micros(modified_at) AS time", "scene_id"
    ).dropna()
    grid_tiles = valid_tiles.drop("scene_id")
    scene_tiles = valid_tiles.withColumn("starts", lit(_STARTS_HERE))
    schema = (
        "tile_id string, count bigint, age bigint, previous_id string, overlap double"
    )
    all_overlaps = compare_blocks(
        _join_by_grid_cell(grid_tiles, grid_tiles, _COUNT_SLICES),
        _aggregate_overlaps,
        schema,
    )
    # Subtract same-scene overlaps: a tile overlaps itself and, in a rotated scene, its neighbours too.
    same_scene = compare_blocks(
        paired_blocks(scene_tiles, scene_tiles, "scene_id", _COUNT_SLICES),
        _aggregate_overlaps,
        schema,
    )
    partials = all_overlaps.unionByName(
        same_scene.selectExpr("tile_id", "-count AS count"), allowMissingColumns=True
    )
    latest = F.min(
        when(col("age").isNotNull(), struct("age", "previous_id", "overlap"))
    )
    return (
        partials.groupBy("tile_id")
        .agg(F.sum("count").alias("overlap_count"), latest.alias("latest"))
        .selectExpr(
            "tile_id",
            "overlap_count",
            "latest.previous_id",
            "timestamp_micros(-latest.age) AS previous_at",
            "latest.overlap",
        )
    )


def places(tiles: DataFrame) -> DataFrame:
    """Return each `tile_id` of a materialized table with its `place_id` and that place's tile count, `pictures`.

    A place is a connected component of tiles that overlap by more than half, identified by its smallest
    tile id. Tasks emit one edge per tile, regardless of how many times the location was imaged.
    """
    valid_tiles = tiles.select("tile_id", "box").dropna()
    edges = compare_blocks(
        _join_by_grid_cell(valid_tiles, valid_tiles, _COUNT_SLICES),
        _link_colocated_tiles,
        "a string, b string",
    )
    labels = connected_components(edges).toDF("tile_id", "component")
    aggregates = F.min("tile_id").alias("place_id"), count("*").alias("pictures")
    place_stats = materialize(labels.groupBy("component").agg(*aggregates))
    return skew_join(labels, place_stats, "component").drop("component")


def _link_colocated_tiles(
    ones: pa.RecordBatch, others: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield an edge to the component root for each tile co-located with one in the other batch, even itself."""
    ids = pa.concat_arrays([ones["tile_id"], others["tile_id"]])
    roots = np.arange(len(ids))
    has_edge = np.zeros(len(ids), bool)
    for edges in _iter_star_edges(ones, others):
        roots, has_edge[edges[0]] = (
            min_reachable_index(roots[edges], len(ids))[roots],
            True,
        )
    yield pa.record_batch({"a": ids.take(roots), "b": ids}).filter(has_edge)


def _iter_star_edges(
    ones: pa.RecordBatch, others: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield bounded chunks of edges from every row in a co-located set to the set's first row.

    Row indices of `others` are offset by the number of rows in `ones`.
    """
    buffer, edge_count = [], 0
    for rows, matches in _find_cell_overlaps(
        ones, others, math.nextafter(SAME_PLACE, 1)
    ):
        members = np.append(rows, ones.num_rows + matches)
        buffer.append(np.stack([members, np.full_like(members, members[0])]))
        if (edge_count := edge_count + len(members)) >= _WAITING_LINKS:
            yield np.hstack(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield np.hstack(buffer)


def _aggregate_overlaps(
    asked: pa.RecordBatch, stock: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the overlap count and latest predecessor for each tile in `asked` that overlaps a tile in `stock`."""
    stock = stock.sort_by([("time", "ascending"), ("tile_id", "descending")])
    times = stock["time"].to_numpy()
    counts = np.zeros(asked.num_rows, np.int64)
    previous_idx = np.full(asked.num_rows, -1)
    for rows, matches in _find_cell_overlaps(asked, stock, OVERLAP_NOISE):
        counts[rows] += len(matches)

    cutoff_idx = np.searchsorted(times, asked["time"].to_numpy())
    if cutoff_idx.any():
        for rows, matches in _find_cell_overlaps(
            asked, stock, math.nextafter(SAME_PLACE, 1)
        ):
            last_before_cutoff = np.append(-1, matches)[
                np.searchsorted(matches, cutoff_idx[rows])
            ]
            previous_idx[rows] = np.maximum(previous_idx[rows], last_before_cutoff)

    columns = {
        "tile_id": asked["tile_id"],
        "count": counts,
        "age": pa.array(-times[previous_idx], mask=previous_idx < 0),
        "previous_id": stock["tile_id"].take(
            pa.array(previous_idx, mask=previous_idx < 0)
        ),
        "overlap": footprints.compute_overlap(
            _extract_bounding_boxes(asked), _extract_bounding_boxes(stock)[previous_idx]
        ),
    }
    yield pa.record_batch(columns).filter(counts > 0)


def _find_cell_overlaps(
    ones: pa.RecordBatch, others: pa.RecordBatch, min_overlap: float
) -> Iterator[tuple]:
    """Yield `overlapping_sets` for the pairs whose intersection starts in this cell's column and row."""
    boxes = (_extract_bounding_boxes(ones), _extract_bounding_boxes(others))
    starts = (ones["starts"].to_numpy(), others["starts"].to_numpy())
    for right_flags in np.unique(starts[1]):
        rows = np.flatnonzero(starts[0] | right_flags == _STARTS_HERE)
        yield from footprints.overlapping_sets(
            *boxes, rows, np.flatnonzero(starts[1] == right_flags), min_overlap
        )


def _extract_bounding_boxes(tiles: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [tiles["box"].field(edge).to_numpy() for edge in footprints.EDGES]
    )


def _join_by_grid_cell(
    left: DataFrame, right: DataFrame, sizes: SliceSizes
) -> DataFrame:
    """Return `paired_blocks` that pair two boxes in every cell they share at the larger box's grid level."""
    extent = "greatest(box.max_east - box.min_east, box.max_north - box.min_north)"
    own_level = expr(f"ceil(log({_GRID_STEP}, {extent}) + log({_GRID_STEP}, 2))")
    left, right = (
        df.filter("box IS NOT NULL").withColumn("own_level", own_level)
        for df in (left, right)
    )
    # Safe to collect: the range of a double spans only about a thousand levels.
    active_levels = (
        left.select("own_level")
        .union(right.select("own_level"))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )

    def explode_to_cells(tiles: DataFrame, right_at_home_expr: str) -> DataFrame:
        def explode_axis(axis: str) -> str:
            first, last = (
                f"floor(box.{bound}_{axis} / pow({_GRID_STEP}, level))"
                for bound in ("min", "max")
            )
            return f"posexplode(sequence({first}, {last})) AS ({axis}_step, {axis})"

        return (
            tiles.withColumn("level", explode(lit(active_levels)))
            .filter("level >= own_level")
            .selectExpr("*", "level = own_level AS at_home", explode_axis("east"))
            .selectExpr("*", explode_axis("north"))
            .selectExpr("*", f"explode({right_at_home_expr}) AS right_at_home")
            .selectExpr(
                *tiles.drop("own_level").columns,
                "int(east_step = 0) + 2 * int(north_step = 0) AS starts",
                "struct(level, east, north, right_at_home) AS cell",
            )
        )

    # Two boxes replicated from finer levels are already paired at a finer level, so a replicated left box
    # joins only the right boxes native to this level (`at_home`).
    left_cells = explode_to_cells(left, "if(at_home, array(true, false), array(true))")
    return paired_blocks(
        left_cells, explode_to_cells(right, "array(at_home)"), "cell", sizes
    )
