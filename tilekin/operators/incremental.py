"""Keyed tables that are updated incrementally from a change feed, writing only the changed rows."""

import functools
import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    isnull,
    lit,
    nvl,
    percentile_approx,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tilekin.functions import hashing
from tilekin.operators import catalog, deliveries, scenes
from tilekin.operators.deliveries import STATUS_SCHEMA, VERSION_ORDER
from tilekin.operators.skew import broadcast_if_small
from tilekin.operators.versions import RowWiseTransform, get_latest_rows
from tilekin.session import materialize
from tilekin.sources import outputs
from tilekin.sources.tables import ROW_ADDRESS

_SCENES_PER_BATCH = 200_000
_CHANGE_SCHEMA = "tile_id string, changed_at timestamp, update_id bigint"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row per `key`, ranked by the `order` columns.

    It is stored as a base table plus the changes published since, so a merge is atomic and writes
    only the changed rows. Deleted keys keep a tombstone row with null values, which prevents an
    older, late-arriving change from restoring them.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    order: Sequence[str]
    compact_after: int = 64

    def exists(self) -> bool:
        """Return whether a base version has been published."""
        return bool(outputs.versions(self.spark, f"{self.path}/base"))

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows`, which must be unique by key, unless it already exists."""
        if not self.exists():
            self.append(rows)

    def rows(self) -> DataFrame:
        """Return a snapshot of the current rows. Later merges do not affect the returned DataFrame."""
        base_paths = outputs.versions(self.spark, f"{self.path}/base")
        base = self._read(base_paths[-1:])
        change_paths = outputs.versions(self.spark, self._changes(base_paths))
        if not change_paths:
            return base
        changes = self._read(change_paths)
        unchanged = base.join(
            broadcast_if_small(changes.select(self.key)), self.key, "anti"
        )
        latest = (
            changes
            if len(change_paths) == 1
            else get_latest_rows(changes, [self.key], self.order)
        )
        return unchanged.unionByName(latest)

    def newer(self, incoming: DataFrame, *previous_columns: str) -> DataFrame:
        """Return the `incoming` rows that have a new key or are newer than the stored row.

        `incoming` must be unique by key. The `previous` struct holds the `previous_columns` of the
        row that each would replace.
        """
        if not self.exists() and not previous_columns:
            return incoming
        stored = self.rows().select(
            self.key, struct(*self.order, *previous_columns).alias("previous")
        )
        existing = materialize(
            stored.join(broadcast_if_small(incoming.select(self.key)), self.key)
        )
        is_newer = struct(*self.order) > struct(
            *(f"previous.{name}" for name in self.order)
        )
        joined = incoming.join(broadcast_if_small(existing), self.key, "left")
        return joined.filter(isnull("previous") | is_newer)

    def append(self, rows: DataFrame) -> None:
        """Write `rows`, which must be either the initial load or the output of `newer`."""
        for name, df in self.as_addition(rows).items():
            outputs.publish(df, f"{self.path}/{name}")
        self.compact_if_due()

    def as_addition(self, rows: DataFrame) -> dict[str, DataFrame]:
        """Return what `append` would write, by name, for a `Draft` in this folder to commit with other tables."""
        base_paths = outputs.versions(self.spark, f"{self.path}/base")
        name = self._changes(base_paths).rpartition("/")[2] if base_paths else "base"
        return {name: rows.select(self._read([]).columns)}

    def compact_if_due(self) -> None:
        """Compact the table into a new base once `compact_after` change versions have accumulated."""
        base_paths = outputs.versions(self.spark, f"{self.path}/base")
        if (
            len(outputs.versions(self.spark, self._changes(base_paths)))
            >= self.compact_after
        ):
            outputs.publish(self.rows(), f"{self.path}/base")

    def merge(self, changes: DataFrame, *previous_columns: str) -> DataFrame:
        """Upsert and return the changes that are `newer`. Merging them again is a no-op."""
        latest = materialize(get_latest_rows(changes, [self.key], self.order))
        upserts = materialize(self.newer(latest, *previous_columns))
        if not upserts.isEmpty():
            self.append(upserts)
        return upserts

    def _changes(self, base_paths: list[str]) -> str:
        return f"{self.path}/changes-since-{base_paths[-1].rpartition('=')[2] if base_paths else 0}"

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


def open_catalog_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the catalogue table: each tile's scene and packed `vector`, null for deleted tiles."""
    schema = f"{_CHANGE_SCHEMA}, scene_id string, vector binary"
    return KeyedTable(spark, path, schema, "tile_id", catalog.CHANGE_ORDER)


def open_index_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the catalogue's index table: each tile's `buckets` in band order, null for deleted tiles."""
    schema = f"{_CHANGE_SCHEMA}, buckets array<int>"
    return KeyedTable(spark, path, schema, "tile_id", catalog.CHANGE_ORDER)


def open_scene_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the `scene_features` of each scene's latest version. A row also marks that version as processed."""
    schema = f"{STATUS_SCHEMA}, vectors array<binary>, corners array<array<int>>"
    return KeyedTable(spark, path, schema, "scene_id", VERSION_ORDER)


def open_scene_index_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the index of each scene's latest version: `tile_buckets` by tile number and band."""
    schema = f"{STATUS_SCHEMA}, tile_buckets array<array<int>>"
    return KeyedTable(spark, path, schema, "scene_id", VERSION_ORDER)


def ingest_scenes(
    archives: DataFrame,
    table: KeyedTable,
    decode: RowWiseTransform = scenes.scene_features,
    installments: int = 1,
    stop_after: int | None = None,
) -> int:
    """Decode and store the scenes whose latest version is not in `table`; return how many remain pending.

    Pending scenes are identified from paths and timestamps alone. They are committed in at least
    `installments` batches of similar size, oldest deliveries first, so a failed run loses at most one
    batch. Each batch is a time range, which lets the scan skip the other archives. `stop_after` limits
    the number of batches processed.
    """
    listing = deliveries.with_scene_id(archives).select(
        "scene_id", *VERSION_ORDER, ROW_ADDRESS
    )
    latest = get_latest_rows(listing, ["scene_id"], [*VERSION_ORDER, ROW_ADDRESS])
    pending = materialize(table.newer(latest).select(ROW_ADDRESS, "modified_at"))
    pending_count = pending.count()
    if not pending_count:
        return 0

    time_ranges = _split_time_ranges(
        pending, max(installments, math.ceil(pending_count / _SCENES_PER_BATCH))
    )
    for batch_index, time_range in enumerate(time_ranges):
        if batch_index == stop_after:
            return pending.filter(
                functools.reduce(operator.or_, time_ranges[batch_index:])
            ).count()
        batch_keys = broadcast_if_small(pending.filter(time_range).select(ROW_ADDRESS))
        batch = (
            archives.filter(time_range)
            .join(batch_keys, ROW_ADDRESS, "semi")
            .drop(ROW_ADDRESS)
        )
        table.append(decode(deliveries.with_scene_id(batch)))
    return 0


def scene_buckets(archives: DataFrame) -> DataFrame:
    """Decode archives into rows of the scene index table (see `open_scene_index_table`)."""
    decoded = scenes.scene_features(archives)
    with_signatures = decoded.withColumn(
        "signatures", hashing.compute_signatures("vectors")
    )
    return with_signatures.withColumn(
        "tile_buckets", hashing.bucket_lists("signatures")
    )


def with_buckets(tiles: DataFrame) -> DataFrame:
    """Replace `signature` with `buckets` under the default settings. A null signature gives null buckets."""
    buckets = when(col("signature").isNotNull(), hashing.band_buckets("signature"))
    return tiles.withColumn("buckets", buckets).drop("signature")


def compute_bucket_changes(upserts: DataFrame) -> DataFrame:
    """Return `old_bucket` and `new_bucket` for each changed tile and band in `newer(..., "buckets")`."""
    bucket_pairs = arrays_zip(
        nvl("previous.buckets", array()).alias("old_bucket"),
        nvl("buckets", array()).alias("new_bucket"),
    )
    entries = upserts.select("tile_id", posexplode(bucket_pairs).alias("band", "entry"))
    return entries.select("tile_id", "band", "entry.*").filter(
        "NOT old_bucket <=> new_bucket"
    )


def _split_time_ranges(df: DataFrame, max_ranges: int) -> list[Column]:
    """Return predicates on `modified_at` that split `df` into up to `max_ranges` consecutive time ranges."""
    if max_ranges == 1:
        return [lit(True)]
    quantiles = [i / max_ranges for i in range(1, max_ranges)]
    cutoffs = df.agg(percentile_approx(unix_micros("modified_at"), quantiles)).first()[
        0
    ]
    upper_bounds = [
        col("modified_at") <= timestamp_micros(lit(cutoff))
        for cutoff in sorted(set(cutoffs))
    ]
    return [
        ~lower & upper
        for lower, upper in pairwise([lit(False), *upper_bounds, lit(True)])
    ]
