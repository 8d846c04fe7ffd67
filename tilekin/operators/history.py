"""Point-in-time evaluation of search requests against the catalog as of each request's timestamp.

Requests are never joined to changes or matches, since a single tile can have many of both. Instead, two
running aggregates are computed over event time: the tile's latest version, and the number of tiles that
share each subset of its bands. The latter comes from a ledger of signed count deltas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    explode,
    inline,
    lit,
    nvl,
    struct,
    when,
)

from tilekin.functions import hashing
from tilekin.operators.lsh import with_join_keys
from tilekin.operators.ordering import aggregate_preceding_rows
from tilekin.operators.skew import prefilter_by_keys
from tilekin.session import materialize

EVENT_SCHEMA = (
    "tile_id string, at bigint, is_request boolean, event_id bigint, signature string"
)
DELTA_SCHEMA = "subset string, at bigint, tiles bigint"
RESULT_SCHEMA = "request_id bigint, tile_id string, at bigint, signature string, update_id bigint, match_count bigint"


def to_change_events(changes: DataFrame) -> DataFrame:
    """Convert catalog changes to events. A null `signature` marks a delete."""
    return changes.selectExpr(
        "tile_id",
        "unix_micros(changed_at) AS at",
        "false AS is_request",
        "update_id AS event_id",
        "signature",
    )


def to_request_events(requests: DataFrame) -> DataFrame:
    """Convert search requests to events."""
    return requests.selectExpr(
        "tile_id",
        "unix_micros(requested_at) AS at",
        "true AS is_request",
        "request_id AS event_id",
        "string(null) AS signature",
    )


def to_initial_events(tiles: DataFrame) -> DataFrame:
    """Convert catalog tiles to events with a null timestamp, which sorts before all others."""
    return tiles.selectExpr(
        "tile_id",
        "bigint(null) AS at",
        "false AS is_request",
        "bigint(null) AS event_id",
        "signature",
    )


def first_moves(versions: DataFrame) -> DataFrame:
    """Compute the ledger's initial counts from the output of `to_initial_events`."""
    return _aggregate_net_deltas(versions.withColumn("tiles", lit(1)))


def compute_ledger_deltas(versions: DataFrame, new_changes: DataFrame) -> DataFrame:
    """Compute the deltas that `new_changes` add to the ledger of the existing `versions`.

    A late-arriving change alters which version its successor replaces, so each changed tile's history is
    replayed twice: the new history with weight +1 and the old with weight -1. Unaffected deltas cancel out.
    """
    existing = prefilter_by_keys(versions, new_changes.select("tile_id").distinct())
    weighted = existing.withColumn("weight", explode(lit([1, -1]))).unionByName(
        new_changes.withColumn("weight", lit(1))
    )
    histories = _with_effective_version(
        materialize(weighted), struct("tile_id", "weight")
    )
    delta_expr = "inline(array((signature, weight AS tiles), (in_force.signature AS signature, -weight AS tiles)))"
    return _aggregate_net_deltas(histories.selectExpr("at", delta_expr))


def find_stale_requests(
    results: DataFrame, new_changes: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Return request events for the `results` whose tile, or any of whose bands, has changed."""
    tile_key = concat(lit("tile "), "tile_id")
    changed_keys = materialize(
        deltas.select("subset").union(new_changes.select(tile_key)).distinct()
    )
    band_keys = when(
        col("signature").isNotNull(), hashing.band_keys("signature", buckets=None)
    )
    dependencies = results.withColumn(
        "subset", explode(array_append(nvl(band_keys, array()), tile_key))
    )
    event_exprs = (
        "tile_id",
        "at",
        "true AS is_request",
        "request_id AS event_id",
        "string(null) AS signature",
    )
    return (
        prefilter_by_keys(dependencies, changed_keys)
        .selectExpr(*event_exprs)
        .distinct()
    )


def evaluate_requests_as_of(
    requests: DataFrame, versions: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Return the `signature`, `update_id` and `match_count` as of each stored request's timestamp.

    Only the versions of the requested tiles and the deltas of their band subsets are shuffled.
    """
    events = materialize(
        prefilter_by_keys(versions, requests.select("tile_id").distinct()).unionByName(
            requests
        )
    )
    resolved = _with_effective_version(events, col("tile_id")).filter("is_request")
    update_id_expr = "nvl2(in_force.signature, in_force.event_id, NULL) AS update_id"
    resolved = resolved.selectExpr(
        "event_id AS request_id", "tile_id", "at", "in_force.signature", update_id_expr
    )
    resolved = materialize(resolved)
    subsets = _explode_band_subsets(resolved.select("request_id", "at", "signature"))
    ledger = subsets.unionByName(
        prefilter_by_keys(deltas, subsets.select("subset").distinct()),
        allowMissingColumns=True,
    )
    running_totals = aggregate_preceding_rows(
        materialize(ledger), "subset", ["at", "request_id"], F.sum, col("tiles"), "held"
    )
    match_count = (F.sum(col("sign") * col("held")) - 1).alias("match_count")
    counts = (
        running_totals.filter("request_id IS NOT NULL")
        .groupBy("request_id")
        .agg(match_count)
    )
    return resolved.join(counts, "request_id", "left").fillna({"match_count": 0})


def _with_effective_version(events: DataFrame, partition_key: Column) -> DataFrame:
    """Add `in_force`, the latest version among the preceding events with the same `partition_key`."""
    version = when(~col("is_request"), struct("at", "event_id", "signature"))
    order_by = ["at", "is_request", "event_id"]
    return aggregate_preceding_rows(
        events.withColumn("history", partition_key),
        "history",
        order_by,
        F.max,
        version,
        "in_force",
    )


def _explode_band_subsets(df: DataFrame) -> DataFrame:
    keyed = with_join_keys(df.filter("signature IS NOT NULL"), buckets=None)
    return keyed.select("*", inline(hashing.band_subsets("keys"))).drop("keys")


def _aggregate_net_deltas(deltas: DataFrame) -> DataFrame:
    return (
        _explode_band_subsets(deltas)
        .groupBy("subset", "at")
        .agg(F.sum("tiles").alias("tiles"))
        .filter("tiles != 0")
    )
