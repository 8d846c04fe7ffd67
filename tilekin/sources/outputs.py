"""Versioned output tables. Each write publishes a new version and never deletes an existing one.

A table is a folder of Parquet folders named `version=<n>`. A version published on its own becomes visible
once Spark writes its `_SUCCESS` marker. Tables committed together have no markers: they become visible
atomically when a commit record listing them is created in the sibling `_commits` folder. Readers therefore
never see partial output or a mix of two runs, and a failed job leaves the previous versions current.

An output folder should have a single writer at a time. If two overlap, such as a long compaction and an
update, the second to finish fails with `CommitConflictError` and does not overwrite the first. This is an
optimistic concurrency check, not a lock, so it cannot detect simultaneous commits. Expiring old versions is
left to the storage system's retention policy.
"""

import json
import posixpath
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tilekin.session import new_scratch_path, scan_wide_table, run_concurrently
from tilekin.sources import filesystem

# Added by `shards.sharded`. Tables that have this column are partitioned by it on disk.
SHARD_COLUMN = "key_shard"

_COMMITS_DIR = "_commits"
_DRAFTS_DIR = "_drafts"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_IMAGE_COLUMNS = {"file_bytes", "member_bytes", "pixels"}
_WIDE_COLUMNS = {
    *_IMAGE_COLUMNS,
    "features",
    "vectors",
    "cells",
    "z",
    "summary",
    "tile_ids",
}


class CommitConflictError(FileExistsError):
    """Another writer has committed since this writer's base version. Retry from the latest commit."""


@dataclass
class Snapshot:
    """The tables of a single commit, with their `schemas` and the commit metadata in `facts`."""

    spark: SparkSession
    output: str
    version: int
    file_format: str
    schemas: dict[str, StructType]
    facts: dict

    def folder(self, name: str) -> str:
        """Return the path of a table's data files for this version."""
        return f"{self.output}/{name}/version={self.version}"

    def table(self, name: str, subfolders: list[str] | None = None) -> DataFrame:
        """Read a table, or only the given `subfolders`. The result is isolated from later commits."""
        partition_cols = _get_partition_columns(self.schemas[name])
        schema = StructType(
            [field for field in self.schemas[name] if field.name not in partition_cols]
        )
        folders = [self.folder(name)] if subfolders is None else subfolders
        return _load(self.spark, folders, self.file_format, schema).drop(
            *partition_cols
        )

    def successor(self) -> "Draft":
        """Start a draft for tables derived from this commit, which must be the latest."""
        draft = Draft(self.spark, self.output, self.file_format)
        _require_latest_version(self.spark, self.output, self.version)
        return draft


class Draft(Snapshot):
    """A pending commit. Its staged tables are visible only through this object until it is committed."""

    def __init__(
        self, spark: SparkSession, output: str, file_format: str = "parquet"
    ) -> None:
        self._replaces = _get_latest_version(spark, output)
        # Reserve the version number up front so it is never reused, even if its run is in progress or failed.
        tables = filesystem.list_child_names(spark, output)
        used_versions = [
            version
            for name in tables
            for version in _numbers(spark, f"{output}/{name}", "version")
        ]
        super().__init__(
            spark, output, max(used_versions, default=0) + 1, file_format, {}, {}
        )
        filesystem.make_folder(spark, f"{output}/{_DRAFTS_DIR}/version={self.version}")

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage the given tables concurrently and return DataFrames that read the written files."""

        def write_table(name: str, df: DataFrame) -> DataFrame:
            writer = df.write.options(
                **writer_options(df) | {_SUCCESS_MARKER_OPTION: "false"}
            )
            writer.save(
                self.folder(name),
                self.file_format,
                partitionBy=_get_partition_columns(df.schema) or None,
            )
            return self.table(name)

        self.schemas |= {name: df.schema for name, df in tables.items()}
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *(partial(write_table, *t) for t in tables.items())
                ),
            )
        )

    def commit(self, **facts) -> Snapshot:
        """Atomically commit all staged tables, recording `facts` as JSON-serializable metadata."""
        json_schemas = {
            name: schema.jsonValue() for name, schema in self.schemas.items()
        }
        record = json.dumps(
            {"format": self.file_format, "tables": json_schemas, "facts": facts}
        )
        _require_latest_version(self.spark, self.output, self._replaces)
        filesystem.create_file(
            self.spark, f"{self.output}/{_COMMITS_DIR}/version={self.version}", record
        )
        return Snapshot(
            self.spark, self.output, self.version, self.file_format, self.schemas, facts
        )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, or else a new path in the shared scratch folder."""
    return output or new_scratch_path(spark, "output")


def publish(df: DataFrame, table: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` as a new version of the table and return a DataFrame that reads that version."""
    spark = df.sparkSession
    folder = f"{table}/version={max(_numbers(spark, table, 'version'), default=0) + 1}"
    df.write.options(**writer_options(df)).format(file_format).save(folder)
    return _load(spark, [folder], file_format, df.schema)


def write_results(
    tables: Mapping[str, DataFrame], output: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write each result as a table under `output` in one atomic commit, and return the written tables."""
    draft = Draft(next(iter(tables.values())).sparkSession, output, file_format)
    written_tables = draft.write(tables)
    draft.commit()
    return written_tables


def read_latest_commit(spark: SparkSession, output: str) -> Snapshot | None:
    """Return the snapshot of the latest commit under `output`, or None if there are no commits."""
    version = _get_latest_version(spark, output)
    return None if version is None else read_commit(spark, output, version)


def read_commit(spark: SparkSession, output: str, version: int) -> Snapshot:
    """Return the snapshot of a specific commit, even if later commits have superseded it."""
    record = json.loads(
        filesystem.read_text(spark, f"{output}/{_COMMITS_DIR}/version={version}")
    )
    schemas = {
        name: StructType.fromJson(schema) for name, schema in record["tables"].items()
    }
    return Snapshot(spark, output, version, record["format"], schemas, record["facts"])


def versions(spark: SparkSession, table: str) -> list[str]:
    """Return the folders of a table's completed versions, oldest first."""
    return list(_iter_versions_newest_first(spark, table))[::-1]


def read_output(
    spark: SparkSession, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table's latest completed version. Use `read_latest_commit` for several tables from one run."""
    latest_folder = next(_iter_versions_newest_first(spark, table), None)
    if latest_folder is None:
        raise FileNotFoundError(f"{table} has no finished version")
    return _load(
        spark,
        [latest_folder],
        file_format,
        spark.read.load(latest_folder, file_format).schema,
    )


def publish_batch(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Append a micro-batch to a table idempotently: a retried batch supersedes its earlier output."""
    return publish(
        df.withColumn("batch_id", lit(batch_id)), f"{table}/batch={batch_id}"
    )


def batches(spark: SparkSession, table: str) -> dict[int, str]:
    """Map each completed micro-batch ID of a table to its latest version folder, oldest batch first."""
    versions_by_batch = {
        n: versions(spark, f"{table}/batch={n}")
        for n in _numbers(spark, table, "batch")
    }
    return {
        batch_id: folders[-1]
        for batch_id, folders in versions_by_batch.items()
        if folders
    }


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read all completed micro-batches of a table, including the `batch_id` column."""
    return spark.read.schema(f"{schema}, batch_id int").parquet(
        *batches(spark, table).values()
    )


def writer_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that enable the `_SUCCESS` marker and limit Parquet buffering of images."""
    options = {_SUCCESS_MARKER_OPTION: "true"}
    for column in _IMAGE_COLUMNS.intersection(df.columns):
        options |= {
            "parquet.compression": "zstd",
            f"parquet.enable.dictionary#{column}": "false",
            f"parquet.column.statistics.enabled#{column}": "false",
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "1",
            "parquet.block.size": str(32 * 2**20),
        }
    return options


def _get_latest_version(spark: SparkSession, output: str) -> int | None:
    return max(_numbers(spark, f"{output}/{_COMMITS_DIR}", "version"), default=None)


def _require_latest_version(
    spark: SparkSession, output: str, expected_version: int | None
) -> None:
    if (latest := _get_latest_version(spark, output)) != expected_version:
        raise CommitConflictError(
            f"another writer has committed version {latest} of {output} in the meantime"
        )


def _iter_versions_newest_first(spark: SparkSession, table: str) -> Iterator[str]:
    parent, name = posixpath.split(table.rstrip("/"))

    def is_committed(version: int) -> bool:
        has_commit_record = filesystem.exists(
            spark, f"{parent or '.'}/{_COMMITS_DIR}/version={version}"
        )
        return (
            has_commit_record
            and name in read_commit(spark, parent or ".", version).schemas
        )

    for version in reversed(_numbers(spark, table, "version")):
        if filesystem.exists(
            spark, f"{table}/version={version}/_SUCCESS"
        ) or is_committed(version):
            yield f"{table}/version={version}"


def _get_partition_columns(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if field.name == SHARD_COLUMN and "shards" in field.metadata
    ]


def _load(
    spark: SparkSession, folders: list[str], file_format: str, schema: StructType
) -> DataFrame:
    def read(session: SparkSession) -> DataFrame:
        return session.read.load(folders, file_format, schema)

    return (
        scan_wide_table(spark, read)
        if _WIDE_COLUMNS.intersection(schema.names)
        else read(spark)
    )


def _numbers(spark: SparkSession, table: str, partition_key: str) -> list[int]:
    values = (
        name.partition("=")[2]
        for name in filesystem.list_child_names(spark, table, f"{partition_key}=*")
    )
    return sorted(int(value) for value in values if value.isdigit())
