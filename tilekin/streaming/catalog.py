"""Streaming jobs that incrementally maintain catalogue statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, posexplode, struct, try_divide
from pyspark.sql.streaming import DataStreamWriter

from tilekin.operators import catalog, incremental, pca
from tilekin.operators.basis import Basis
from tilekin.plans import inputs
from tilekin.session import materialize
from tilekin.sources import outputs
from tilekin.streaming import sinks
from tilekin.streaming.replay import StreamReplayer

SIZE_FIELDS = "band int, bucket int, tile_count bigint"
SIGHTING_FIELDS = (
    "digest string, tile_count bigint, first_seen timestamp, last_seen timestamp, "
    "first_tile_id string"
)
DRIFT_FIELDS = "change_day date, update_count bigint, captured_share double"


def maintain_index(updates_df: DataFrame, output: str) -> DataStreamWriter:
    """Apply catalogue changes to the index table at `index`, and keep `bucket_sizes` in sync.

    Sizes are updated from the entries that changed bucket. They are written before the index, and only
    once per micro-batch, because a retried batch may find its changes already applied to the index.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        index = incremental.open_index_table(spark, f"{output}/index")
        changes_df = materialize(
            incremental.with_buckets(catalog.get_latest_changes(batch_df))
        )
        newer_df = materialize(index.newer(changes_df, "buckets"))
        if batch_id not in outputs.batches(spark, f"{output}/bucket_sizes"):
            bucket_changes_df = incremental.compute_bucket_changes(newer_df)
            sizes_df = (
                bucket_sizes(spark, output)
                .union(
                    bucket_changes_df.selectExpr(
                        "band", "stack(2, new_bucket, 1, old_bucket, -1)"
                    )
                )
                .groupBy("band", "bucket")
                .agg(F.sum("tile_count").alias("tile_count"))
                .filter("bucket IS NOT NULL AND tile_count > 0")
            )
            outputs.publish_batch(sizes_df, f"{output}/bucket_sizes", batch_id)
        index.append(newer_df)

    return sinks.for_each_batch(
        catalog.select_valid_changes(updates_df, "signature"), output, process_batch
    )


def bucket_sizes(spark: SparkSession, output: str) -> DataFrame:
    """Return the current `tile_count` of every bucket in the index that `maintain_index` updates."""
    batch_folders = outputs.batches(spark, f"{output}/bucket_sizes")
    if batch_folders:
        return spark.read.schema(SIZE_FIELDS).parquet(batch_folders[max(batch_folders)])
    tiles_df = incremental.open_index_table(spark, f"{output}/index").rows()
    entries_df = tiles_df.select(posexplode("buckets").alias("band", "bucket"))
    return entries_df.groupBy("band", "bucket").agg(count("*").alias("tile_count"))


def maintain_vector_occurrences(vectors: DataFrame, output: str) -> DataStreamWriter:
    """Maintain the `sightings` table: the tile count and first and last seen times of each distinct vector."""
    tiles_df = catalog.select_valid_rows(
        vectors, "digest", "created_at"
    ).dropDuplicates(["tile_id"])
    occurrences_df = tiles_df.groupBy("digest").agg(
        count("*").alias("tile_count"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        min_by("tile_id", struct("created_at", "tile_id")).alias("first_tile_id"),
    )
    return sinks.to_batches(occurrences_df, output, "sightings")


def track_basis_drift(
    updates_df: DataFrame, basis: Basis, output: str
) -> DataStreamWriter:
    """Maintain the `drift` table: the fraction of incoming vectors' energy captured by `basis`, per UTC day."""
    utc_day = expr("date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400)))")
    upserts_df = catalog.select_valid_rows(
        updates_df.filter("NOT is_delete"), "update_id", "changed_at", "vector"
    )
    energy_df = upserts_df.select(
        "update_id",
        utc_day.alias("change_day"),
        basis.captured("vector").alias("captured"),
        basis.energy("vector").alias("energy"),
    )
    daily_drift_df = (
        energy_df.dropDuplicates(["update_id"])
        .groupBy("change_day")
        .agg(
            count("*").alias("update_count"),
            try_divide(F.sum("captured"), F.sum("energy")).alias("captured_share"),
        )
    )
    return sinks.to_batches(daily_drift_df, output, "drift")


def stream_bucket_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the catalogue, replay the change feed into the index and return its bucket sizes.

    Returns `band`, `bucket` and `tile_count` for each non-empty bucket.
    """
    output = outputs.resolve_output_folder(spark, output)
    replayer = StreamReplayer(spark, data_dir)
    tiles_df = incremental.with_buckets(
        inputs.load_catalog_tiles(spark, data_dir, "signature")
    )
    incremental.open_index_table(spark, f"{output}/index").create(
        catalog.with_null_change_columns(tiles_df)
    )
    replayer.run(maintain_index(replayer.stream("vector_updates"), output))
    return bucket_sizes(spark, output)


def stream_repeated_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the catalogue and return occurrence statistics for each distinct vector.

    Returns `digest`, `tile_count`, `first_seen`, `last_seen` and the earliest tile as `first_tile_id`.
    """
    output = outputs.resolve_output_folder(spark, output)
    replayer = StreamReplayer(spark, data_dir)
    replayer.run(maintain_vector_occurrences(replayer.stream("tile_vectors"), output))
    return sinks.read_upserted_table(
        spark, f"{output}/sightings", SIGHTING_FIELDS, "digest"
    )


def stream_basis_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the catalogue's PCA model if needed, replay the change feed and return daily drift metrics.

    Returns `change_day`, `update_count` and `captured_share`. A declining share indicates that the model
    should be refitted.
    """
    output = outputs.resolve_output_folder(spark, output)
    replayer = StreamReplayer(spark, data_dir)
    model_path = f"{output}/model"
    if not outputs.versions(spark, model_path):
        pca.fit_pca(inputs.materialize_catalog(spark, data_dir, "vector")).save(
            spark, model_path
        )
    replayer.run(
        track_basis_drift(
            replayer.stream("vector_updates"), Basis.load(spark, model_path), output
        )
    )
    return sinks.read_upserted_table(
        spark, f"{output}/drift", DRIFT_FIELDS, "change_day"
    )
