"""Corpus table readers and the row-handling helpers shared by all operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    xxhash64,
)

from tilekin.operators.skew import broadcast_if_small
from tilekin.operators.versions import exclude_keys
from tilekin.session import materialize_as_table

# Tasks process texts in batches of about this size, so memory use grows only with the longest text.
_TEXT_BATCH_BYTES = 2**18


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings` from a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key() -> Column:
    """Return a non-null join key that distinguishes rows with the same `doc_id` but different text."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias("variant")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    while name in (column.lower() for column in df.columns):
        name = f"_{name}"
    return name


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content: Column | None = None
) -> DataFrame:
    """Keep one row per id, with the greatest `content` (text by default). Rows with a null id are all kept.

    Only rows with a duplicate id are aggregated.
    """
    duplicate_ids = (
        df.groupBy(id_col).count().filter("count > 1").select(id_col).dropna()
    )
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = broadcast_if_small(materialize_as_table(duplicate_ids))
    max_row = max_by(
        struct("*"), text_or_empty() if content is None else content
    ).alias("row")
    deduplicated = (
        df.join(duplicate_ids, id_col, "semi")
        .groupBy(id_col)
        .agg(max_row)
        .select("row.*")
    )
    return df.join(
        duplicate_ids, df[id_col] == duplicate_ids[id_col], "anti"
    ).unionByName(deduplicated)


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per id, with non-null `doc_id` and `text`."""
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )
    return texts.filter("doc_id IS NOT NULL")


def anti_join(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose `key` is not in the single-column `excluded_keys`, with columns unchanged."""
    return exclude_keys(docs, key, materialize_as_table(excluded_keys))


def batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices with about `batch_bytes` of text each. Texts must not be null."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    starts = np.unique((np.cumsum(sizes) - sizes) // batch_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def release_memory() -> None:
    """Release unused Arrow memory to the OS. An idle worker would otherwise hold it in all later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield the row slice and decoded strings of each consecutive batch of a text column.

    Null becomes the empty string, and invalid UTF-8 bytes become replacement characters.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    for row_slice in batch_slices(encoded, _TEXT_BATCH_BYTES):
        yield row_slice, [
            text.decode(errors="replace") for text in encoded[row_slice].to_pylist()
        ]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, list[str]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func(other_columns, texts)` to small batches of rows within each partition, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other_columns = batch.drop_columns("text")
            for row_slice, texts in iter_text_batches(batch["text"]):
                yield func(other_columns[row_slice], texts)
            del batch, other_columns
        release_memory()

    return df.mapInArrow(process_partition, schema)


def derive_from_text(func: Callable[[list[str]], pa.Array], return_type: str) -> Column:
    """Derive a column from `text` with `func`, which returns one value for each text in a batch."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for _, batch in iter_text_batches(texts)])

    return arrow_udf(apply_in_batches, return_type)(text_or_empty())
