"""Sliding-window search over whole scenes, to find matches that are not aligned with the tile grid.

A window is any tile-sized square of a scene's grid of means. Its squared distance to a probe is the sum
of their squared norms minus twice their dot product, and FFT cross-correlation computes that dot product
for all windows of a scene at once. The sums are small integers, so rounding makes them exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from tilekin.functions import arrow
from tilekin.functions.brightness import GRID_SIDE
from tilekin.functions.vectors import FEATURE_COUNT, as_matrix, pack_matrix
from tilekin.operators.scenes import TILES_PER_SIDE, tile_id_column
from tilekin.operators.skew import broadcast_if_small, scan_for_probes
from tilekin.operators.tiles import filter_tiles

_SCENE_SIDE = TILES_PER_SIDE * GRID_SIDE
_WINDOW_POSITIONS = _SCENE_SIDE - GRID_SIDE + 1
_PROBE_BATCH_SIZE = 64
_RESULT_FIELDS = ("cell_y", "cell_x", "squared_distance", "tile_squared_distance")


def extract_tile_vectors(scenes: DataFrame, tile_ids: DataFrame) -> DataFrame:
    """Return `tile_id` and `vector` for the given tiles, sliced from the `steps` of their scenes."""

    @arrow.arrow_column_udf("binary")
    def slice_tile_vectors(steps: pa.Array, tile_numbers: pa.Array) -> pa.Array:
        features = []
        for planes, tile_no in zip(
            _unpack_feature_planes(steps, _SCENE_SIDE), tile_numbers.to_pylist()
        ):
            top, left = (GRID_SIDE * index for index in divmod(tile_no, TILES_PER_SIDE))
            horizontal, vertical = planes[
                :, top : top + GRID_SIDE, left : left + GRID_SIDE
            ]
            features.append(np.append(horizontal[:, :-1], vertical[:-1]))
        return pack_matrix(np.stack(features))

    tile_no = explode(sequence(lit(0), lit(TILES_PER_SIDE**2 - 1))).alias("tile_no")
    requested_tiles = filter_tiles(
        scenes.select("scene_id", tile_no).select("*", tile_id_column()), tile_ids
    )
    joined = scenes.join(broadcast_if_small(requested_tiles), "scene_id")
    return joined.select(
        "tile_id", slice_tile_vectors("steps", "tile_no").alias("vector")
    )


def find_best_windows(scenes: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the closest window for each probe in each scene from `compute_scene_steps`.

    Ties go to the topmost window, then the leftmost.
    """

    def search_batch(
        scene_batch: pa.RecordBatch, probe_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, probe_batch.num_rows, _PROBE_BATCH_SIZE):
            yield from _search_windows(
                scene_batch, probe_batch.slice(start, _PROBE_BATCH_SIZE)
            )

    scan_inputs = scenes.select("scene_id", "steps"), probes.select("tile_id", "vector")
    fields_ddl = ", ".join(f"{name} int" for name in _RESULT_FIELDS)
    return scan_for_probes(
        *scan_inputs, search_batch, f"probe_id string, scene_id string, {fields_ddl}"
    )


def _search_windows(
    scenes: pa.RecordBatch, probes: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    (ones_spectrum,) = _compute_conjugate_spectra(
        _unpack_feature_planes(pack_matrix(np.ones((1, FEATURE_COUNT))), GRID_SIDE)
    )
    templates = _unpack_feature_planes(probes["vector"], GRID_SIDE)
    probe_terms = list(
        zip(
            _compute_conjugate_spectra(templates),
            np.count_nonzero(templates, axis=(1, 2, 3)),
        )
    )
    for row in range(scenes.num_rows):
        (planes,) = _unpack_feature_planes(scenes["steps"].slice(row, 1), _SCENE_SIDE)
        scene_spectrum, window_sq_norms = np.fft.rfft2(planes), _cross_correlate(
            np.fft.rfft2(planes**2), ones_spectrum
        )
        best_windows = [
            _select_best_window(
                window_sq_norms
                + probe_sq_norm
                - 2 * _cross_correlate(scene_spectrum, probe_spectrum)
            )
            for probe_spectrum, probe_sq_norm in probe_terms
        ]
        id_columns = {
            "probe_id": probes["tile_id"],
            "scene_id": scenes["scene_id"].take([row] * probes.num_rows),
        }
        yield pa.record_batch(
            id_columns | dict(zip(_RESULT_FIELDS, np.array(best_windows, np.int32).T))
        )


def _unpack_feature_planes(vectors: pa.Array, side: int) -> np.ndarray:
    """Unpack features into square planes of shape (vector, horizontal or vertical, y, x), zero-padded at the edges."""
    horizontal, vertical = np.split(as_matrix(vectors), 2, axis=1)
    planes = np.zeros((len(vectors), 2, side, side), np.int8)
    planes[:, 0, :, :-1] = horizontal.reshape(-1, side, side - 1)
    planes[:, 1, :-1] = vertical.reshape(-1, side - 1, side)
    return planes


def _compute_conjugate_spectra(templates: np.ndarray) -> np.ndarray:
    return np.fft.rfft2(templates, (_SCENE_SIDE, _SCENE_SIDE)).conj()


def _cross_correlate(
    scene_spectrum: np.ndarray, template_spectrum: np.ndarray
) -> np.ndarray:
    """Return the dot product of a template with every window. `template_spectrum` must already be conjugated."""
    return np.rint(
        np.fft.irfft2((scene_spectrum * template_spectrum).sum(axis=0))[
            :_WINDOW_POSITIONS, :_WINDOW_POSITIONS
        ]
    )


def _select_best_window(distances: np.ndarray) -> tuple[int, int, float, float]:
    return (
        *divmod(distances.argmin(), _WINDOW_POSITIONS),
        distances.min(),
        distances[::GRID_SIDE, ::GRID_SIDE].min(),
    )
