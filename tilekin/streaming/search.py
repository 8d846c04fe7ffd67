"""Streaming search jobs that generate alerts for registered probes and serve search requests."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import DataStreamWriter

from tilekin.functions.vectors import differing
from tilekin.operators import (
    catalog,
    history,
    lsh,
    matching,
    skew,
    tolerant_index,
    vector_store,
)
from tilekin.plans import inputs
from tilekin.session import materialize
from tilekin.sources import outputs
from tilekin.sources.tables import read_table
from tilekin.streaming import sinks
from tilekin.streaming.replay import StreamReplayer

ALERT_FIELDS = (
    "update_id bigint, probe_id string, tile_id string, shared_bands int, differing int"
)
ANSWER_FIELDS = "request_id bigint, is_known boolean, match_count bigint, best_id string, differing int"
SEARCHED_FIELDS = "tile_id string, match_count bigint, best_id string, differing int"
LIVE_ANSWER_FIELDS = (
    "request_id bigint, is_known boolean, update_id bigint, match_count bigint"
)


def write_probe_alerts(
    updates_df: DataFrame, probes_df: DataFrame, output: str
) -> DataStreamWriter:
    """Append a row to `alerts` for each LSH candidate pair of an incoming vector and a probe."""
    probe_keys_df = materialize(
        lsh.explode_keys(lsh.with_join_keys(probes_df), "probe_")
    )
    vectors_df = catalog.select_valid_rows(
        updates_df.filter("NOT is_delete"), "update_id", "vector", "signature"
    )
    update_keys_df = lsh.explode_keys(lsh.with_join_keys(vectors_df))
    if skew.fits_broadcast(probe_keys_df):
        matches_df = update_keys_df.join(broadcast(probe_keys_df), "key")
    else:
        matches_df = skew.salted_join(update_keys_df, probe_keys_df, "key")
    alerts_df = lsh.deduplicate_pairs(matches_df).select(
        "update_id",
        col("probe_tile_id").alias("probe_id"),
        "tile_id",
        "shared_bands",
        differing("vector", "probe_vector").alias("differing"),
    )
    return sinks.to_batches(
        alerts_df.dropDuplicates(["update_id", "probe_id"]), output, "alerts"
    )


def serve_search_requests(
    requests_df: DataFrame, tiles: DataFrame, output: str
) -> DataStreamWriter:
    """Append each request's match count and best match in the static catalog `tiles` to `answers`.

    A tile's result is computed on its first request and cached in the `searched` table for later requests.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_requests_df = materialize(batch_df)
        requested_ids_df = materialize(batch_requests_df.select("tile_id").distinct())
        cached_df = sinks.read_previous_batches(
            batch_df.sparkSession, f"{output}/searched", SEARCHED_FIELDS, batch_id
        )
        results_df = materialize(
            cached_df.join(skew.broadcast_if_small(requested_ids_df), "tile_id", "semi")
        )
        uncached_ids_df = materialize(
            requested_ids_df.join(results_df, "tile_id", "anti")
        )
        probes_df = materialize(
            tiles.join(skew.broadcast_if_small(uncached_ids_df), "tile_id", "semi")
        )
        if not probes_df.isEmpty():
            new_results_df = outputs.publish_batch(
                matching.find_best_matches_excluding_self(tiles, probes_df),
                f"{output}/searched",
                batch_id,
            )
            results_df = results_df.unionByName(new_results_df.drop("batch_id"))
        answers_df = skew.skew_join(
            batch_requests_df, results_df, "tile_id", "left"
        ).selectExpr(
            "request_id",
            "match_count IS NOT NULL AS is_known",
            "nvl(match_count, 0) AS match_count",
            "best_id",
            "differing",
        )
        outputs.publish_batch(answers_df, f"{output}/answers", batch_id)

    return sinks.for_each_batch(
        sinks.deduplicate_within_batch(requests_df).dropDuplicates(["request_id"]),
        output,
        process_batch,
    )


def serve_live_search_requests(
    requests_df: DataFrame, updates_df: DataFrame, tiles: DataFrame, output: str
) -> DataStreamWriter:
    """Maintain point-in-time search results in `answers` while catalog changes stream in.

    Each micro-batch writes its change events to `changes` and the resulting match count deltas to `moves`.
    It evaluates its own requests and re-evaluates previously answered ones whose tile or bands are affected
    by late-arriving changes. The initial catalog counts are computed once, on the first run.

    Batches are processed in the Spark session of `tiles`. A stateful stream's own session has adaptive query
    execution disabled, so every shuffle there would launch one task per partition, even for a small batch.
    """
    spark = tiles.sparkSession
    initial_events_df = materialize(history.to_initial_events(tiles))
    if not outputs.versions(spark, f"{output}/first_moves"):
        outputs.publish(history.first_moves(initial_events_df), f"{output}/first_moves")
    initial_deltas_df = outputs.read_output(spark, f"{output}/first_moves")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def read_previous(table: str, schema: str) -> DataFrame:
            return sinks.read_previous_batches(
                spark, f"{output}/{table}", schema, batch_id
            )

        def publish(df: DataFrame, table: str) -> DataFrame:
            return outputs.publish_batch(df, f"{output}/{table}", batch_id).drop(
                "batch_id"
            )

        # A union inherits the session of its left side, so this moves the batch into the session of `tiles`.
        events_df = materialize(
            initial_events_df.limit(0)
            .unionByName(materialize(batch_df))
            .hint("rebalance")
        )
        pending_requests_df = events_df.filter("is_request")
        versions_df = read_previous("changes", history.EVENT_SCHEMA).unionByName(
            initial_events_df
        )
        deltas_df = read_previous("moves", history.DELTA_SCHEMA).unionByName(
            initial_deltas_df
        )
        min_change_time = events_df.filter("NOT is_request").agg(F.min("at")).first()[0]
        if min_change_time is not None:
            new_changes_df = publish(events_df.filter("NOT is_request"), "changes")
            new_deltas_df = publish(
                history.compute_ledger_deltas(versions_df, new_changes_df), "moves"
            )
            later_answers_df = read_previous("answers", history.RESULT_SCHEMA).filter(
                col("at") >= min_change_time
            )
            pending_requests_df = materialize(
                pending_requests_df.unionByName(
                    history.find_stale_requests(
                        later_answers_df, new_changes_df, new_deltas_df
                    )
                )
            )
            versions_df = versions_df.unionByName(new_changes_df)
            deltas_df = deltas_df.unionByName(new_deltas_df)
        answers_df = history.evaluate_requests_as_of(
            pending_requests_df, versions_df, deltas_df
        )
        publish(
            answers_df.withColumn("is_known", col("signature").isNotNull()), "answers"
        )

    changes_df = history.to_change_events(
        catalog.select_valid_changes(updates_df, "signature")
    )
    event_stream_df = history.to_request_events(
        sinks.deduplicate_within_batch(requests_df)
    ).unionByName(changes_df)
    return sinks.for_each_batch(
        event_stream_df.dropDuplicates(["is_request", "event_id"]),
        output,
        process_batch,
    )


def apply_index_updates(
    changes_df: DataFrame,
    index_dir: str,
    update_fn: Callable[[outputs.Snapshot, DataFrame], outputs.Snapshot],
) -> DataStreamWriter:
    """Apply streaming changes to the index in `index_dir` using `update_fn`, its module's `update_index`.

    The index remains searchable during updates. Each micro-batch is a single, idempotent commit. If a
    concurrent compaction commits first, the batch is retried against the compacted index.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> outputs.Snapshot:
        new_changes_df = materialize(batch_df)
        while True:
            with suppress(outputs.CommitConflictError):
                return update_fn(
                    outputs.read_latest_commit(batch_df.sparkSession, index_dir),
                    new_changes_df,
                )

    if outputs.read_latest_commit(changes_df.sparkSession, index_dir) is None:
        raise FileNotFoundError(f"there is no index in {index_dir}")
    return sinks.for_each_batch(changes_df, index_dir, commit_batch)


def stream_probe_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the change feed against the registered probes and return the resulting alerts.

    Returns `update_id`, `probe_id`, the update's `tile_id`, and the pair's `shared_bands` and `differing`
    feature counts. Probes keep their original catalog features, and alerts are never retracted.
    """
    output = outputs.resolve_output_folder(spark, output)
    replayer = StreamReplayer(spark, data_dir)
    probes_df = inputs.load_catalog_probes(spark, data_dir, "vector", "signature")
    replayer.run(
        write_probe_alerts(replayer.stream("vector_updates"), probes_df, output)
    )
    return sinks.read_append_only_table(spark, f"{output}/alerts", ALERT_FIELDS)


def stream_search_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the search requests against the static catalog and return the results.

    Returns `request_id`, `is_known`, the `match_count` of other tiles with an identical band, and the
    nearest match as `best_id` with its `differing` feature count.
    """
    output = outputs.resolve_output_folder(spark, output)
    replayer = StreamReplayer(spark, data_dir)
    tiles = inputs.materialize_catalog(spark, data_dir, "vector", "signature")
    replayer.run(
        serve_search_requests(replayer.stream("search_requests"), tiles, output)
    )
    return sinks.read_append_only_table(spark, f"{output}/answers", ANSWER_FIELDS)


def stream_live_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay requests and catalog changes together and return the final result for each request.

    Returns `request_id`, `is_known`, the `update_id` that produced the tile's version, if any, and the
    `match_count` of other tiles with an identical band, all as of the request timestamp.
    """
    output = outputs.resolve_output_folder(spark, output)
    replayer = StreamReplayer(spark, data_dir)
    streams = replayer.stream("search_requests"), replayer.stream("vector_updates")
    replayer.run(
        serve_live_search_requests(
            *streams, inputs.load_catalog_tiles(spark, data_dir, "signature"), output
        )
    )
    return sinks.read_upserted_table(
        spark, f"{output}/answers", LIVE_ANSWER_FIELDS, "request_id"
    )


def stream_tolerant_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally apply the change feed to the persisted `live_index`, then run the search requests.

    Returns the same rows as `updated_tolerant_search`, regardless of batch boundaries or late-arriving data.
    """
    index_dir = f"{outputs.resolve_output_folder(spark, output)}/live_index"
    replayer = StreamReplayer(spark, data_dir)
    if outputs.read_latest_commit(spark, index_dir) is None:
        textured_df = catalog.select_textured_tiles(
            read_table(spark, data_dir, "tile_vectors"), "vector"
        )
        tolerant_index.build_index(materialize(textured_df), index_dir)
    changes_df = catalog.select_textured_changes(replayer.stream("vector_updates"))
    replayer.run(
        apply_index_updates(changes_df, index_dir, tolerant_index.update_index)
    )
    index = outputs.read_latest_commit(spark, index_dir)
    probes_df = vector_store.lookup_tile_vectors(
        index, read_table(spark, data_dir, "search_requests")
    )
    return tolerant_index.look_alikes(index, probes_df)
