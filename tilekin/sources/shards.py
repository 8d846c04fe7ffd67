"""Tables that are hash-sharded by key, so that a lookup reads only the shards it needs.

The shard count scales with table size. A lookup computes the shard IDs of its keys at run time and reads
only those folders. Unlike Spark's built-in partition pruning, this avoids listing the other folders and
works for any number of keys, whether or not they can be broadcast. Each shard is sorted by key, so a
filter on a few keys also skips most of the pages within it.
"""

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tilekin.sources import filesystem
from tilekin.sources.outputs import SHARD_COLUMN, Snapshot

SHARD_BYTES_SETTING = "spark.tilekin.shardBytes"

_SHARD_BYTES = 128 * 2**20
# At this limit, shards grow beyond the target size. It also bounds the shard IDs collected to the driver.
_MAX_SHARDS = 2**20
_MAX_CONCURRENT_CHECKS = 32


def sharded(rows: DataFrame, key: str, total_bytes: int) -> DataFrame:
    """Partition and sort `rows`, estimated at `total_bytes`, for a `Draft` to write sharded by `key`.

    A shard that is skewed by a hot key is split across several tasks and written as several files.
    """
    shard_bytes = int(
        rows.sparkSession.conf.get(SHARD_BYTES_SETTING, str(_SHARD_BYTES))
    )
    spec = {
        "key": key,
        "shards": min(max(math.ceil(total_bytes / shard_bytes), 1), _MAX_SHARDS),
    }
    sharded_df = rows.select(
        "*", _shard_id(col(key), spec["shards"]).alias(SHARD_COLUMN, metadata=spec)
    )
    return sharded_df.hint("rebalance", SHARD_COLUMN).sortWithinPartitions(
        SHARD_COLUMN, key
    )


def get_shard_key(snapshot: Snapshot, name: str) -> str | None:
    """Return a table's shard key, or None if the table is not sharded."""
    schema = snapshot.schemas[name]
    return (
        schema[SHARD_COLUMN].metadata["key"] if SHARD_COLUMN in schema.names else None
    )


def shards_holding(snapshot: Snapshot, name: str, keys_df: DataFrame) -> DataFrame:
    """Read the shards of a table that may contain the given keys. Non-matching rows are not filtered out.

    `keys_df` must have a column with the same name as the table's shard key.
    """
    schema = snapshot.schemas[name]
    key, num_shards = (
        schema[SHARD_COLUMN].metadata[field] for field in ("key", "shards")
    )
    shard_ids_df = (
        keys_df.select(key)
        .dropna()
        .select(_shard_id(col(key).cast(schema[key].dataType), num_shards))
    )
    shard_ids = shard_ids_df.distinct().toArrow()[0].to_pylist()
    if 2 * len(shard_ids) > num_shards:
        return snapshot.table(name)
    # Empty shards have no folder.
    folders = [
        f"{snapshot.folder(name)}/{SHARD_COLUMN}={shard_id}"
        for shard_id in sorted(shard_ids)
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_CHECKS) as pool:
        folder_exists = pool.map(partial(filesystem.exists, snapshot.spark), folders)
    return snapshot.table(name, list(itertools.compress(folders, folder_exists)))


def _shard_id(key: Column, num_shards: int) -> Column:
    return pmod(xxhash64(key), lit(num_shards)).cast("int")
