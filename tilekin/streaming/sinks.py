"""Idempotent streaming sink helpers that tolerate duplicate rows and micro-batch retries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tilekin.functions.arrow import without_repeats
from tilekin.operators.versions import get_latest_rows
from tilekin.sources import outputs


def deduplicate_within_batch(stream: DataFrame) -> DataFrame:
    """Drop duplicates that arrive in the same batch. Follow with `dropDuplicates` to remove the rest."""
    return stream.mapInArrow(without_repeats, stream.schema)


def for_each_batch(
    stream: DataFrame, output: str, store: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Pass each micro-batch's new and updated rows to `store`, checkpointing under `output`."""
    writer = stream.writeStream.outputMode("update").foreachBatch(store)
    return writer.option("checkpointLocation", f"{output}/checkpoint")


def to_batches(stream: DataFrame, output: str, table: str) -> DataStreamWriter:
    """Append each micro-batch's new and updated rows to `table` under `output`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs.publish_batch(batch_df, f"{output}/{table}", batch_id)

    return for_each_batch(stream, output, write_batch)


def read_append_only_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read all batches of an append-only table, in which each row was written once."""
    return outputs.read_batches(spark, table, schema).drop("batch_id")


def read_previous_batches(
    spark: SparkSession, table: str, schema: str, batch_id: int
) -> DataFrame:
    """Read only the rows written before `batch_id`, so a retried micro-batch sees the same input."""
    return (
        outputs.read_batches(spark, table, schema)
        .filter(f"batch_id < {batch_id}")
        .drop("batch_id")
    )


def read_upserted_table(
    spark: SparkSession, table: str, schema: str, key: str
) -> DataFrame:
    """Read a table with upsert semantics, keeping the row from the latest micro-batch for each `key`."""
    return get_latest_rows(
        outputs.read_batches(spark, table, schema), [key], ["batch_id"]
    ).drop("batch_id")
