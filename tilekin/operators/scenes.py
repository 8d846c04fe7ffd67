"""Scene decoding and tiling.

The operators accept rows at any of three stages: archives (`file_bytes` or `file_uri`), extracted images
(`member_bytes`) or decoded scenes (`pixels` with their shape). Each runs in a single pass, one scene
at a time, so pixels are never shuffled. Other columns are passed through.

A full scene is too large for one row of a stored table. Setting `part_bytes` splits it into rows of
at most that size, which differ only in their bytes and their `part_no`. These rows are reassembled,
at the cost of a shuffle, when they are passed to another operator.

`on_error` controls how unusable files are handled: `"skip"` drops the row, `"keep"` emits one row with
null results and adds a `status` column, and `"fail"` fails the job with an error naming the file.
"""

from collections.abc import Callable, Iterator, Sequence
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    nvl,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tilekin.functions import arrow
from tilekin.functions.brightness import (
    CHANNELS,
    GRID_SIDE,
    image_features,
    image_intensity,
    intensity_features,
)
from tilekin.functions.vectors import pack_matrix
from tilekin.sources.folders import read_file
from tilekin.sources.rasters import (
    Decoder,
    UnusableFileError,
    decode_image,
    first_member,
    read_world_file,
)

TILES_PER_SIDE = 5
TILE_SIZE = 500
PART_BYTES = 2**20

_SHAPE = ("height", "width", "channels")
_CONTENTS = ("file_bytes", "member_bytes", "pixels")
_IMAGE_COLUMNS = {*_CONTENTS, "pixels_md5", "channel_sums", *_SHAPE}
_SHAPE_FIELDS = "height int, width int, channels int"
_TILE_FIELDS = f"tile_no int, top_y int, left_x int, {_SHAPE_FIELDS}, pixels binary"
_FEATURE_FIELDS = "vectors array<binary>, corners array<array<int>>"
_PLACEMENT_FIELDS = "height int, width int, world array<double>"

SceneProcessor = Callable[[pa.RecordBatch], Iterator[dict]]


def tile_id_column() -> Column:
    """Build the `tile_id` column from `scene_id` and `tile_no`."""
    return concat_ws("-", "scene_id", "tile_no").alias("tile_id")


def extract_rasters(
    archives: DataFrame,
    suffix: str = ".tif",
    on_error: str = "skip",
    part_bytes: int | None = None,
) -> DataFrame:
    """Extract the image from each archive, returning its name, size, MD5 and `member_bytes`."""

    def extract_member(row: pa.RecordBatch) -> Iterator[dict]:
        name, content = first_member(_read_archive_bytes(row), suffix)
        metadata = {
            "member_name": [name],
            "byte_count": [len(content)],
            "content_md5": [md5(content).hexdigest()],
        }
        for part_no, part in _split_into_parts(
            np.frombuffer(content, np.uint8), part_bytes
        ):
            yield {**metadata, "part_no": [part_no], "member_bytes": [part]}

    fields = "member_name string, byte_count bigint, content_md5 string, part_no int"
    members_df = _map_scenes(
        archives, extract_member, f"{fields}, member_bytes binary", on_error
    )
    return members_df if part_bytes else members_df.drop("part_no")


def load_scenes(
    rasters: DataFrame,
    decoder: Decoder | None = None,
    on_error: str = "skip",
    part_bytes: int | None = None,
) -> DataFrame:
    """Decode each file into its shape, `channel_sums`, `pixels_md5` and row-major `pixels`."""

    def load_scene(row: pa.RecordBatch) -> Iterator[dict]:
        image = _decode_scene(row, decoder)
        metadata = {
            **{name: [size] for name, size in zip(_SHAPE, image.shape)},
            "channel_sums": [image.sum(axis=0, dtype=np.int64).sum(axis=0)],
            "pixels_md5": [md5(image).hexdigest()],
        }
        for part_no, part in _split_into_parts(image.ravel(), part_bytes):
            yield {**metadata, "part_no": [part_no], "pixels": [part]}

    fields = "channel_sums array<bigint>, pixels_md5 string, part_no int, pixels binary"
    decoded_df = _map_scenes(
        rasters, load_scene, f"{_SHAPE_FIELDS}, {fields}", on_error
    )
    return decoded_df if part_bytes else decoded_df.drop("part_no")


def reassemble_parts(parts: DataFrame) -> DataFrame:
    """Concatenate the parts of each file or scene into a single row, in `part_no` order."""
    (content_col,) = {"member_bytes", "pixels"}.intersection(parts.columns)
    sorted_parts = sort_array(collect_list(struct("part_no", content_col)))[content_col]
    concatenated = aggregate(
        sorted_parts, lit(b""), lambda acc, part: concat(acc, part)
    )
    return parts.groupBy(parts.drop("part_no", content_col).columns).agg(
        concatenated.alias(content_col)
    )


def raster_shapes(
    rasters: DataFrame, decoder: Decoder | None = None, on_error: str = "keep"
) -> DataFrame:
    """Return the height, width and channel count of each scene, without its pixels."""

    def get_shape(row: pa.RecordBatch) -> Iterator[dict]:
        yield {
            name: [size]
            for name, size in zip(_SHAPE, _decode_scene(row, decoder).shape)
        }

    return _map_scenes(rasters, get_shape, _SHAPE_FIELDS, on_error)


def check_scenes(archives: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Add the `status` that `scene_features` would assign. Only rejected archives retain their bytes."""

    def validate_scene(row: pa.RecordBatch) -> Iterator[dict]:
        try:
            _split_into_tiles(_decode_scene(row, decoder), side_multiple=GRID_SIDE)
        except UnusableFileError as exc:
            yield {"file_bytes": [_read_archive_bytes(row)], "status": [str(exc)]}
        else:
            yield {"file_bytes": [None]}

    return _map_scenes(archives, validate_scene, "file_bytes binary", "keep")


def tile_grid(
    rasters: DataFrame,
    rows: int = TILES_PER_SIDE,
    cols: int = TILES_PER_SIDE,
    decoder: Decoder | None = None,
    on_error: str = "skip",
) -> DataFrame:
    """Split each scene into `rows` x `cols` equal tiles, numbered from 0 in row-major order."""
    return _extract_tiles(
        rasters,
        lambda row: _split_into_tiles(_decode_scene(row, decoder), (rows, cols)),
        on_error,
    )


def tile_by_size(
    rasters: DataFrame,
    size: int = TILE_SIZE,
    decoder: Decoder | None = None,
    on_error: str = "skip",
) -> DataFrame:
    """Split each scene into tiles of `size` x `size` pixels, so larger scenes produce more tiles."""
    return _extract_tiles(
        rasters,
        lambda row: _split_into_tiles(_decode_scene(row, decoder), size=size),
        on_error,
    )


def scene_features(
    rasters: DataFrame,
    tile_size: int | None = None,
    grid_side: int = GRID_SIDE,
    decoder: Decoder | None = None,
    on_error: str = "keep",
) -> DataFrame:
    """Compute each scene's `vectors` and `corners`: the features and top-left pixel of every tile.

    Uses the standard tile grid unless `tile_size` is given. Tasks output only the features, about a
    thousandth of a full-size scene's bytes. Use `explode_tile_features` to get one row per tile.
    """

    def extract_features(row: pa.RecordBatch) -> Iterator[dict]:
        yield _extract_feature_columns(
            _split_into_tiles(
                _decode_scene(row, decoder), size=tile_size, side_multiple=grid_side
            ),
            grid_side,
        )

    return _map_scenes(rasters, extract_features, _FEATURE_FIELDS, on_error)


def extract_georeferenced_features(
    archives: DataFrame, grid_side: int = GRID_SIDE, decoder: Decoder | None = None
) -> DataFrame:
    """Compute standard-grid `scene_features` and the inputs to `footprint_edges`, decoding each scene once."""

    def extract_features(row: pa.RecordBatch) -> Iterator[dict]:
        tiles, georeference = _decode_georeferenced_scene(row, decoder, grid_side)
        yield _extract_feature_columns(tiles, grid_side) | georeference

    return _map_scenes(
        archives, extract_features, f"{_FEATURE_FIELDS}, {_PLACEMENT_FIELDS}", "keep"
    )


def extract_multi_resolution_features(
    rasters: DataFrame, grid_sides: Sequence[int], decoder: Decoder | None = None
) -> DataFrame:
    """Compute `scene_features` with one row and `status` per `grid_side`, decoding each scene once."""

    def extract_features(row: pa.RecordBatch) -> Iterator[dict]:
        tiles = _split_into_tiles(_decode_scene(row, decoder))
        intensities = [image_intensity(tile) for tile_row in tiles for tile in tile_row]
        corners = tiles[:, :, 0, 0].reshape(len(intensities), -1).tolist()
        for side in grid_sides:
            if any(length % side for length in intensities[0].shape):
                yield {"grid_side": [side], "status": ["bad_size"]}
            else:
                vectors = pack_matrix(
                    np.stack([intensity_features(tile, side) for tile in intensities])
                )
                yield {
                    "grid_side": [side],
                    "vectors": [vectors.to_pylist()],
                    "corners": [corners],
                }

    features_df = _map_scenes(
        rasters, extract_features, f"grid_side int, {_FEATURE_FIELDS}", "keep"
    )
    sides = when(isnull("grid_side"), lit(list(grid_sides))).otherwise(
        array("grid_side")
    )
    return features_df.withColumn("grid_side", explode(sides))


def compute_scene_steps(
    rasters: DataFrame, decoder: Decoder | None = None, on_error: str = "skip"
) -> DataFrame:
    """Compute each scene's `steps`: the packed features of its tiles' means, treated as one scene-wide grid."""

    def compute_steps(row: pa.RecordBatch) -> Iterator[dict]:
        side = TILES_PER_SIDE * GRID_SIDE
        image = _split_into_tiles(
            _decode_scene(row, decoder), (1, 1), side_multiple=side
        )[0, 0]
        yield {"steps": pack_matrix(image_features(image, side)[None])}

    return _map_scenes(rasters, compute_steps, "steps binary", on_error)


def compute_tile_footprints(
    archives: DataFrame, decoder: Decoder | None = None
) -> DataFrame:
    """Compute the bounding box (`footprint_edges`) of each tile in the standard grid."""

    def read_georeference(row: pa.RecordBatch) -> Iterator[dict]:
        yield _decode_georeferenced_scene(row, decoder)[1]

    georeferenced_df = _map_scenes(
        archives, read_georeference, _PLACEMENT_FIELDS, "skip"
    )
    tiles_df = georeferenced_df.withColumn(
        "tile_no", explode(sequence(lit(0), lit(TILES_PER_SIDE**2 - 1)))
    )
    return tiles_df.select(tile_id_column(), "scene_id", *footprint_edges())


def footprint_edges() -> list[Column]:
    """Build the bounding box columns for tile `tile_no` of a georeferenced scene, in its world file's units.

    The box encloses the outer edges of the tile's pixels. It is null without a valid world file.
    """
    xs = [f"((tile_no % {TILES_PER_SIDE} + {edge}) * width - 0.5D)" for edge in (0, 1)]
    ys = [
        f"((tile_no div {TILES_PER_SIDE} + {edge}) * height - 0.5D)" for edge in (0, 1)
    ]
    bounds = []
    for axis_index, axis in enumerate(("east", "north")):
        corners = ", ".join(
            f"world[{axis_index}] * {x} + world[{axis_index + 2}] * {y} + world[{axis_index + 4}]"
            for x in xs
            for y in ys
        )
        bounds += [
            f"least({corners}) AS min_{axis}",
            f"greatest({corners}) AS max_{axis}",
        ]
    return list(map(expr, bounds))


def explode_tile_features(scenes: DataFrame) -> DataFrame:
    """Explode `scene_features` into one row per tile, with `tile_id`, `tile_no`, `vector` and `corner`."""
    tiles_df = scenes.select("*", posexplode("vectors").alias("tile_no", "vector"))
    corner = col("corners")[col("tile_no")].alias("corner")
    return tiles_df.select(tile_id_column(), "*", corner).drop("vectors", "corners")


def _read_archive_bytes(row: pa.RecordBatch) -> bytes | None:
    if "file_bytes" in row.column_names:
        return row["file_bytes"][0].as_py()
    return read_file(row["file_uri"][0].as_py())


def _decode_scene(row: pa.RecordBatch, decoder: Decoder | None) -> np.ndarray:
    if "pixels" in row.column_names:
        shape = [row[name][0].as_py() for name in _SHAPE]
        return np.frombuffer(row["pixels"][0].as_buffer(), np.uint8).reshape(shape)
    if "member_bytes" in row.column_names:
        return decode_image(row["member_bytes"][0].as_py(), decoder)
    return decode_image(first_member(_read_archive_bytes(row))[1], decoder)


def _decode_georeferenced_scene(
    row: pa.RecordBatch, decoder: Decoder | None, side: int = 1
) -> tuple[np.ndarray, dict]:
    """Return an archive's standard tile grid, plus columns for the tile size and world file."""
    archive = _read_archive_bytes(row)
    name, content = first_member(archive)
    tiles = _split_into_tiles(decode_image(content, decoder), side_multiple=side)
    height, width = tiles.shape[2:4]
    return tiles, {
        "height": [height],
        "width": [width],
        "world": [read_world_file(archive, name)],
    }


def _extract_feature_columns(tiles: np.ndarray, grid_side: int) -> dict:
    features = np.stack(
        [image_features(tile, grid_side) for tile_row in tiles for tile in tile_row]
    )
    return {
        "vectors": [pack_matrix(features).to_pylist()],
        "corners": [tiles[:, :, 0, 0].reshape(len(features), -1).tolist()],
    }


def _split_into_parts(
    content: np.ndarray, part_bytes: int | None
) -> Iterator[tuple[int, bytes]]:
    part_size = part_bytes or max(len(content), 1)
    offsets = range(0, max(len(content), 1), part_size)
    return enumerate(
        content[offset : offset + part_size].tobytes() for offset in offsets
    )


def _split_into_tiles(
    image: np.ndarray,
    grid: tuple[int, int] = (TILES_PER_SIDE, TILES_PER_SIDE),
    size: int | None = None,
    side_multiple: int = 1,
) -> np.ndarray:
    """Return a view of the image with shape (tile row, tile column, y, x, channel), without cropping."""
    height, width, channels = image.shape
    if channels != len(CHANNELS):
        raise UnusableFileError("bad_channels")
    rows, cols = (height // size, width // size) if size else grid
    tile_height, tile_width = (size, size) if size else (height // rows, width // cols)
    divides_evenly = image.size and (rows * tile_height, cols * tile_width) == (
        height,
        width,
    )
    if not divides_evenly or tile_height % side_multiple or tile_width % side_multiple:
        raise UnusableFileError("bad_size")
    return image.reshape(rows, tile_height, cols, tile_width, channels).swapaxes(1, 2)


def _extract_tiles(
    rasters: DataFrame, cut: Callable[[pa.RecordBatch], np.ndarray], on_error: str
) -> DataFrame:
    def emit_tiles(row: pa.RecordBatch) -> Iterator[dict]:
        tiles = cut(row)
        _, cols, height, width, channels = tiles.shape
        for row_index, tile_row in enumerate(tiles):
            yield {
                "tile_no": row_index * cols + np.arange(cols),
                "top_y": [row_index * height] * cols,
                "left_x": np.arange(cols) * width,
                **{
                    name: [size] * cols
                    for name, size in zip(_SHAPE, (height, width, channels))
                },
                "pixels": arrow.matrix_to_bytes(tile_row),
            }

    tile_id = when(col("tile_no").isNotNull(), tile_id_column()).alias("tile_id")
    return _map_scenes(rasters, emit_tiles, _TILE_FIELDS, on_error).select(tile_id, "*")


def _map_scenes(
    rasters: DataFrame, processor: SceneProcessor, fields: str, on_error: str
) -> DataFrame:
    """Apply `processor` to each row. It must yield columns declared in `fields` or raise `UnusableFileError`."""
    if on_error not in ("skip", "keep", "fail"):
        raise ValueError(f"on_error must be 'skip', 'keep' or 'fail', not {on_error!r}")
    if "part_no" in rasters.columns:
        rasters = reassemble_parts(rasters)
    added_schema = StructType.fromDDL(f"{fields}, status string")
    passthrough_cols = [
        name
        for name in rasters.columns
        if name not in {*_IMAGE_COLUMNS, *added_schema.names}
    ]
    added_arrow_schema = to_arrow_schema(added_schema)
    label_col = "file_path" if "file_path" in passthrough_cols else "scene_id"

    def build_output_batch(row: pa.RecordBatch, columns: dict) -> pa.RecordBatch:
        num_rows = max(map(len, columns.values()))
        columns = {"status": ["ok"] * num_rows, **columns}
        arrays = [
            pa.array(columns.get(f.name, [None] * num_rows), f.type)
            for f in added_arrow_schema
        ]
        passthrough = row.select(passthrough_cols).take([0] * num_rows)
        return pa.record_batch(
            passthrough.columns + arrays,
            names=passthrough_cols + added_arrow_schema.names,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            try:
                yield from (
                    build_output_batch(row, columns) for columns in processor(row)
                )
            except UnusableFileError as exc:
                if on_error == "fail":
                    raise UnusableFileError(f"{row[label_col][0]}: {exc}") from exc
                if on_error == "keep":
                    yield build_output_batch(row, {"status": [str(exc)]})

    content_sizes = (
        nvl(octet_length(rasters[name]), lit(0))
        for name in _CONTENTS
        if name in rasters.columns
    )
    schema = StructType(
        rasters.select(passthrough_cols).schema.fields + added_schema.fields
    )
    scenes_df = arrow.map_wide_rows(
        rasters, sum(content_sizes, lit(0)), process_partition, schema
    )
    return scenes_df if on_error == "keep" else scenes_df.drop("status")
