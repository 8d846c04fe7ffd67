"""Spark session configuration, and the shared folder that holds checkpoints and default outputs."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tilekin.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PARTITION_BYTES = 256 * 2**20
# Beyond this, the overhead of tracking shuffle partitions outweighs the cost of letting them spill.
_MAX_PARTITIONS = 100_000

# Settings that only take effect at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Disable isolation so that cloned sessions can share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# In local mode, Unix domain sockets save about 40 ms per Python task. On clusters, scratch directory paths
# often exceed the socket path length limit.
LOCAL_STARTUP_SETTINGS = STARTUP_SETTINGS | {
    "spark.python.unix.domain.socket.enabled": "true"
}

# Settings for scanning wide tables, whose rows hold a whole image or thousands of features.
WIDE_SCAN_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "spark.sql.files.openCostInBytes": "16k",
}

# A worker buffers several Arrow batches at once, so their size must not grow with a stream's backlog.
FEED_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "64",
    # Compute cost per input byte is high, so even small inputs are worth partitioning across all cores.
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # File size is a poor estimate of decoded imagery size, so only broadcast based on AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Streams accept arbitrarily late data, so use RocksDB to let their state grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "tilekin", input_folder: str | None = None
) -> SparkSession:
    """Get or create a session configured for these jobs and for the size of `input_folder`."""
    spark = (
        SparkSession.builder.appName(name).config(map=STARTUP_SETTINGS).getOrCreate()
    )
    return configure(
        spark, filesystem.get_total_bytes(spark, input_folder) if input_folder else 0
    )


def configure(spark: SparkSession, input_bytes: int = 0) -> SparkSession:
    """Apply `SETTINGS` to a session without overriding explicitly set values. Jobs never call this themselves.

    Shuffles get one partition per 256 MB of `input_bytes`, which AQE coalesces where possible.
    """
    cores = spark.sparkContext.defaultParallelism
    size_based_partitions = min(input_bytes // _PARTITION_BYTES, _MAX_PARTITIONS)
    partitions = max(
        size_based_partitions, cores if _is_local(spark) else max(3 * cores, 200)
    )
    return _with_defaults(
        spark, {**SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    )


def clone_session(spark: SparkSession, defaults: dict[str, str]) -> SparkSession:
    """Clone a session and apply additional `defaults`, leaving the original's configuration unchanged."""
    return _with_defaults(
        SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession()), defaults
    )


def scan_wide_table(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the DataFrame from `read`, scanned with `WIDE_SCAN_SETTINGS` but otherwise bound to `spark`.

    A scan keeps the settings of the session that created it, while a union uses its left side's session.
    """
    df = read(clone_session(spark, WIDE_SCAN_SETTINGS))
    empty_df = spark.range(0).selectExpr(
        f"inline(CAST(NULL AS array<struct<{df.schema.toDDL()}>>))"
    )
    return empty_df.limit(0).union(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tilekin-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/tilekin/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Use instead of `materialize` between loop iterations.

    A checkpoint keeps its plan's size estimate. Joins multiply estimates, so after a dozen iterations the
    estimate has millions of digits and query planning stalls. Reading from Parquet resets it to the actual size.
    """
    folder = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent callables that trigger Spark jobs concurrently, and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _with_defaults(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
