"""The catalogue of feature vectors and its feed of changes: validation and derived columns."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, first, lit, when

from tilekin.functions import arrow, hashing, vectors
from tilekin.operators.ordering import number_rows
from tilekin.operators.versions import get_latest_rows

CHANGE_ORDER = ("changed_at", "update_id")

_INVALID_VALUE = 2
# Columns that follow from a tile's features: their types, and how a matrix of features gives them.
_DERIVED_COLUMNS = {
    "vector": ("binary", vectors.pack_matrix),
    "signature": ("string", hashing.sign_matrix),
    "short_first_signature": ("string", partial(hashing.sign_matrix, short_first=True)),
    "digest": ("string", hashing.digest_matrix),
    "is_flat": ("boolean", lambda features: pa.array(~features.any(axis=1))),
}


def select_valid_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """`tile_id` and `columns` of the rows whose `features` are valid. Some repeats may remain.

    A column is either stored or one of `vector` (the packed form), `signature`,
    `short_first_signature`, `digest` and `is_flat`. Validating and deriving take a single pass over
    the features, which then go no further. `rows` may be a stream.
    """
    sized = rows.filter(array_size("features") == vectors.FEATURE_COUNT)
    return _derive_columns(sized, ["tile_id", *columns])


def select_distinct_tiles(rows: DataFrame, *columns: str) -> DataFrame:
    """`valid_rows` with each tile once. Only the columns asked for are shuffled."""
    return select_valid_rows(rows, *columns).distinct()


def select_textured_tiles(rows: DataFrame, *columns: str) -> DataFrame:
    """`catalog_tiles` without the flat ones, which match each other but show no ground."""
    return (
        select_valid_rows(rows, *columns, "is_flat")
        .filter("NOT is_flat")
        .drop("is_flat")
        .distinct()
    )


def audit_vectors(rows: DataFrame) -> DataFrame:
    """Each tile once, with its number of `copies`, its `feature_count` and its `status`."""
    stored = [first(name).alias(name) for name in rows.columns if name != "tile_id"]
    tiles = rows.groupBy("tile_id").agg(*stored, F.count("*").alias("copies"))
    return tiles.withColumns(
        {
            "feature_count": array_size("features"),
            "status": vectors.vector_status("features"),
        }
    )


def select_valid_changes(updates: DataFrame, *columns: str) -> DataFrame:
    """Deletes and well-formed updates, with `columns` as in `valid_rows` but null on deletes.

    `updates` may be a stream.
    """
    sized = updates.filter(
        col("is_delete") | (array_size("features") == vectors.FEATURE_COUNT)
    )
    features = when(~col("is_delete"), col("features"))
    return _derive_columns(
        sized.withColumn("features", features), ["tile_id", *CHANGE_ORDER, *columns]
    )


def select_textured_changes(updates: DataFrame) -> DataFrame:
    """`valid_changes` with their `vector` for `textured_tiles`, which a tile leaves when it turns flat."""
    changes = select_valid_changes(updates, "vector", "is_flat")
    return changes.withColumn("vector", when(~col("is_flat"), col("vector"))).drop(
        "is_flat"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """The change in force for each tile, whatever order the changes arrived in."""
    return get_latest_rows(changes, ["tile_id"], CHANGE_ORDER)


def get_rejected_changes(updates: DataFrame) -> DataFrame:
    """The updates that `valid_changes` leaves out, each once with its `status`."""
    malformed = updates.filter(~col("is_delete") & ~vectors.is_valid("features"))
    status = vectors.vector_status("features")
    return malformed.dropDuplicates(["update_id"]).withColumn("status", status)


def with_null_change_columns(tiles: DataFrame) -> DataFrame:
    """Give catalogued tiles null change columns, which sort before those of any change."""
    blanks = {
        "changed_at": lit(None).cast("timestamp"),
        "update_id": lit(None).cast("bigint"),
    }
    return tiles.withColumns(blanks)


def feature_preview(features: Column | str, count: int = 3) -> tuple[Column, Column]:
    """`first_features` and `last_features`: a vector's two ends, in stored order."""
    return (
        F.slice(features, 1, count).alias("first_features"),
        F.slice(features, -count, count).alias("last_features"),
    )


def sort_tiles(tiles: DataFrame, limit: int | None = None) -> DataFrame:
    """All tiles, or the first `limit`, in the text order of their ids and numbered in `sort_no`."""
    if limit is not None:
        tiles = tiles.orderBy("tile_id").limit(limit)
    return number_rows(tiles, "tile_id", "sort_no")


def _derive_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`columns` of rows with full-length features, without those that hold an invalid value.

    Rows whose features are null stay, with nulls for the derived columns.
    """
    derived = {
        name: _DERIVED_COLUMNS[name] for name in columns if name in _DERIVED_COLUMNS
    }
    stored = [name for name in columns if name not in derived]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.split_batches(batches):
            present = batch["features"].is_valid().to_numpy(zero_copy_only=False)
            values = batch["features"].flatten().fill_null(_INVALID_VALUE).to_numpy()
            features = np.zeros((batch.num_rows, vectors.FEATURE_COUNT), np.int8)
            features[present] = values.reshape(-1, vectors.FEATURE_COUNT)
            present_rows = pa.array(np.arange(batch.num_rows), mask=~present)
            result = batch.select(stored)
            for name, (_, derive) in derived.items():
                result = result.append_column(name, derive(features).take(present_rows))
            yield result.filter(
                (features.min(axis=1) >= -1) & (features.max(axis=1) <= 1)
            )

    fields = [
        rows.select(stored).schema.toDDL(),
        *(f"{n} {kind}" for n, (kind, _) in derived.items()),
    ]
    needed = rows.select(*stored, "features")
    size = lit(vectors.FEATURE_COUNT)
    result = arrow.map_wide_rows(
        needed, size, lambda wide: arrow.without_repeats(run(wide)), ", ".join(fields)
    )
    return result.select(*columns)
