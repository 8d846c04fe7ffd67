"""File system helpers that work on any Hadoop-compatible storage configured for Spark."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names of a folder's direct children that match a glob pattern; empty if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def children(spark: SparkSession, folder: str) -> Iterator[tuple[str, int | None, int]]:
    """Yield the name, size (None for a folder) and modification time in milliseconds of each folder entry."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().getName(), *_get_size_and_mtime(status)


def matches(
    spark: SparkSession, pattern: str
) -> list[tuple[str, str, int | None, int]]:
    """Return the path, full URI, size and modification time of each entry matching a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    entries = (
        (status.getPath(), _get_size_and_mtime(status))
        for status in fs.globStatus(hadoop_path) or []
    )
    return [
        (path.toString(), path.toUri().toASCIIString(), *metadata)
        for path, metadata in entries
    ]


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files matching a path or glob pattern, recursing into folders."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to an anchored regex that matches the same names as Spark's file sources."""
    return rf"(?s)\A{spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()}\z"


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file. The path must not already exist."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, destination = _resolve_hadoop_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"cannot move {source} to {target}")


def resolve_arrow_filesystem(hadoop_uri: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path, for use inside a task."""
    return pafs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", hadoop_uri), safe="%/:@")
    )


def is_open_to_tasks(hadoop_uri: str) -> bool:
    """Return whether a URI listed by Hadoop is also accessible through `resolve_arrow_filesystem`."""
    try:
        arrow_fs, path = resolve_arrow_filesystem(hadoop_uri)
        return arrow_fs.get_file_info(path).type != pafs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _get_size_and_mtime(status) -> tuple[int | None, int]:
    return status.getLen() if status.isFile() else None, status.getModificationTime()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
