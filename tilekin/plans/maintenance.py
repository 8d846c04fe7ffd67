"""Jobs that build a stored table and then update it incrementally."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit, posexplode, when

from tilekin.functions import arrow, hashing, vectors
from tilekin.operators import catalog, incremental, model_refresh, scenes, stats
from tilekin.operators.skew import broadcast_if_small, prefilter_by_keys
from tilekin.plans import inputs
from tilekin.session import materialize
from tilekin.sources.outputs import (
    read_latest_commit,
    resolve_output_folder,
    publish,
    read_output,
    versions,
)
from tilekin.sources.tables import read_table

MID_2025 = datetime(2025, 7, 1, tzinfo=timezone.utc)


def resumed_feature_extraction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract features in two runs, the first stopping halfway, and summarise the table per scene.

    The second run resumes using only the stored `features` table. Returns `scene_id`, `file_path`,
    `tile_count` (0 for an unusable scene), and `nonzero` and `feature_sum` over its features.
    """
    archives = read_table(spark, data_dir, "scene_archives")
    table = incremental.open_scene_feature_table(
        spark, f"{resolve_output_folder(spark, output)}/features"
    )
    incremental.ingest_scenes(archives, table, installments=2, stop_after=1)
    incremental.ingest_scenes(archives, table)

    stored = table.rows()
    steps = stored.select("scene_id", "file_path", explode("vectors").alias("vector"))
    steps = steps.select(
        "scene_id", "file_path", vectors.step_counts("vector").alias("steps")
    )
    return (
        steps.unionByName(
            stored.select("scene_id", "file_path"), allowMissingColumns=True
        )
        .groupBy("scene_id", "file_path")
        .agg(
            count("steps").cast("int").alias("tile_count"),
            expr("nvl(sum(steps.rises + steps.falls), 0)").alias("nonzero"),
            expr("nvl(sum(steps.rises - steps.falls), 0)").alias("feature_sum"),
        )
    )


def scene_index_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = MID_2025,
) -> DataFrame:
    """Index the scenes delivered before `cutoff`, upsert the rest and report each tile's outcome.

    A newer delivery replaces a scene's tiles, or deletes them if it is unusable. Returns `tile_id`,
    `scene_id`, `buckets` and the `outcome`: `kept`, `replaced` or `inserted`. Outcomes are relative to the
    stored `first_scenes`, so a rerun returns the same rows.
    """
    archives = read_table(spark, data_dir, "scene_archives")
    output = resolve_output_folder(spark, output)
    table = incremental.open_scene_index_table(spark, f"{output}/index")
    is_before_cutoff = col("modified_at") < lit(cutoff)
    if not versions(spark, f"{output}/first_scenes"):
        incremental.ingest_scenes(
            archives.filter(is_before_cutoff), table, incremental.scene_buckets
        )
        publish(
            table.rows().selectExpr("scene_id", "status = 'ok' AS was_indexed"),
            f"{output}/first_scenes",
        )
    initial_scenes = read_output(spark, f"{output}/first_scenes")
    incremental.ingest_scenes(archives, table, incremental.scene_buckets)

    outcome = (
        when(is_before_cutoff, "kept")
        .when(col("was_indexed"), "replaced")
        .otherwise("inserted")
    )
    merged = table.rows().join(initial_scenes, "scene_id", "left")
    tiles = merged.select("*", posexplode("tile_buckets").alias("tile_no", "buckets"))
    return tiles.select(
        scenes.tile_id_column(), "scene_id", "buckets", outcome.alias("outcome")
    )


def catalog_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalogue, merge the change feed into it and return each tile's lineage and digest.

    Each tile's latest change wins, and malformed changes go to `quarantine`. Returns `tile_id`, `scene_id`,
    the last applied `update_id` (null for an unchanged tile) and `digest`.
    """
    output = resolve_output_folder(spark, output)
    table = incremental.open_catalog_table(spark, f"{output}/catalog")
    table.create(
        catalog.with_null_change_columns(
            inputs.load_catalog_tiles(spark, data_dir, "scene_id", "vector")
        )
    )

    updates = read_table(spark, data_dir, "vector_updates")
    publish(catalog.get_rejected_changes(updates), f"{output}/quarantine")
    table.merge(catalog.select_valid_changes(updates, "scene_id", "vector"))
    tiles = table.rows().filter("vector IS NOT NULL")
    with_digest = arrow.with_column_from_wide(
        tiles, "vector", "digest", hashing.digest("vector")
    )
    return with_digest.select("tile_id", "scene_id", "update_id", "digest")


def bucket_index_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the index, apply the change feed to it and return the entries whose bucket changed.

    Only changed tiles are hashed. Returns `tile_id`, `band`, `old_bucket` (null for a new tile) and
    `new_bucket` (null for a deleted one). `moves` is written before the index is updated, and a run with
    no new changes returns the moves of the last merge, so none are lost on retry.
    """
    output = resolve_output_folder(spark, output)
    table = incremental.open_index_table(spark, f"{output}/index")
    tiles = inputs.load_catalog_tiles(spark, data_dir, "signature")
    table.create(catalog.with_null_change_columns(incremental.with_buckets(tiles)))

    changes = catalog.select_valid_changes(
        read_table(spark, data_dir, "vector_updates"), "signature"
    )
    latest_changes = materialize(
        catalog.get_latest_changes(incremental.with_buckets(changes))
    )
    new_changes = materialize(table.newer(latest_changes, "buckets"))
    has_new_changes = not new_changes.isEmpty()
    if has_new_changes or not versions(spark, f"{output}/moves"):
        publish(incremental.compute_bucket_changes(new_changes), f"{output}/moves")
    if has_new_changes:
        table.append(new_changes)
    return read_output(spark, f"{output}/moves")


def feature_stats_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature counts, update them from the changed tiles only and compare old and new statistics.

    Returns `pos`, `old_mean`, `old_std`, `new_mean` and `new_std`, which are null for an empty catalogue.
    """
    output = resolve_output_folder(spark, output)
    if not versions(spark, f"{output}/catalog_tallies"):
        publish(
            stats.tally(inputs.load_catalog_tiles(spark, data_dir, "vector")),
            f"{output}/catalog_tallies",
        )
    old_counts = read_output(spark, f"{output}/catalog_tallies")

    changes = catalog.select_valid_changes(
        read_table(spark, data_dir, "vector_updates"), "vector"
    )
    latest_changes = materialize(catalog.get_latest_changes(changes))
    changed_ids = latest_changes.select("tile_id")
    old_tiles = catalog.select_distinct_tiles(
        prefilter_by_keys(read_table(spark, data_dir, "tile_vectors"), changed_ids),
        "vector",
    )
    replaced = old_tiles.join(broadcast_if_small(changed_ids), "tile_id", "semi")
    updated_counts = stats.update_step_counts(
        old_counts, added=latest_changes.filter("vector IS NOT NULL"), removed=replaced
    )
    new_counts = publish(updated_counts, f"{output}/current_tallies")

    comparison = spark.range(vectors.FEATURE_COUNT).select(
        col("id").cast("int").alias("pos")
    )
    for prefix, counts in (("old", old_counts), ("new", new_counts)):
        feature_stats = stats.compute_stats_from_counts(counts).selectExpr(
            "pos", f"mean AS {prefix}_mean", f"std AS {prefix}_std"
        )
        comparison = comparison.join(feature_stats, "pos", "left")
    return comparison


def refreshed_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored model from the change feed, aligning the new embeddings with the old ones.

    A full fit runs only if `output` has no model yet; after that only changed tiles enter the matrix
    products. Distances equal those of a full refit. Returns `tile_id`, the aligned `embedding`, its
    `norm`, and its `movement` from the tile's old embedding (null for a new tile). A run with no new
    changes returns the rows of the last refresh.
    """
    folder = f"{resolve_output_folder(spark, output)}/embedding_model"
    snapshot = read_latest_commit(spark, folder) or model_refresh.initialise_model(
        inputs.materialize_catalog(spark, data_dir, "scene_id", "vector"), folder
    )
    changes = catalog.select_valid_changes(
        read_table(spark, data_dir, "vector_updates"), "scene_id", "vector"
    )
    return model_refresh.refresh_model(snapshot, changes).table("embeddings")
