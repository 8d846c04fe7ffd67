"""Distributed recursive file listing, so that no single machine has to hold every path in memory.

Each pass distributes the pending folders across tasks. A task traverses breadth-first until it reaches
its entry limit, and defers any unvisited folders to the next pass. A small tree is listed in one pass,
while a large one fans out across the cluster level by level.
"""

import functools
import itertools
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from tilekin.session import materialize, materialize_as_table, get_shuffle_partitions
from tilekin.sources import filesystem

_TASK_ENTRIES = 10_000


class _Entry(NamedTuple):
    """A file or folder in a listing. `file_size` is None for folders."""

    path: str
    file_uri: str
    file_size: int | None
    modified_ms: int
    hidden: bool = False

    def child(self, name: str, size: int | None, modified_ms: int) -> "_Entry":
        # Match the names that Spark's file sources skip.
        is_hidden = (
            name.startswith(".")
            or name.endswith("._COPYING_")
            or (name[0] == "_" and "=" not in name)
        )
        path = f"{self.path.rstrip('/')}/{name}"
        uri = f"{self.file_uri.rstrip('/')}/{quote(name)}"
        return _Entry(path, uri, size, modified_ms, self.hidden or is_hidden)


_ENTRY_TYPE = pa.struct(
    zip(_Entry._fields, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_()))
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `path`, `file_uri`, `file_size` and `modified_at` for every file under `folder` (may be a glob).

    A file is flagged `hidden` if Spark would skip it because of its name or that of a parent folder.
    Executors list through PyArrow. File systems that only Hadoop can access are listed in pages on the driver.
    """
    roots = [_Entry(*match) for match in filesystem.matches(spark, folder)]
    if not roots:
        raise FileNotFoundError(folder)
    walk = (
        _walk_in_tasks
        if filesystem.is_open_to_tasks(roots[0].file_uri)
        else _walk_in_pages
    )
    files_df = functools.reduce(DataFrame.union, walk(spark, roots)).filter(
        "file_size IS NOT NULL"
    )
    modified_at = "timestamp_millis(modified_ms) AS modified_at"
    return files_df.selectExpr("path", "file_uri", "file_size", modified_at, "hidden")


def _walk_in_tasks(spark: SparkSession, roots: list[_Entry]) -> Iterator[DataFrame]:
    entry_limit = _TASK_ENTRIES

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigned = [_Entry(**row) for batch in batches for row in batch.to_pylist()]
        queue, num_listed = deque(assigned), 0
        for num_visited in itertools.count():
            if not queue or (
                num_visited >= len(assigned) and num_listed >= entry_limit
            ):
                break
            entry = queue.popleft()
            for chunk in itertools.batched(
                _list_children(entry) if entry.file_size is None else [entry],
                entry_limit,
            ):
                queue.extend(child for child in chunk if child.file_size is None)
                num_listed += len(chunk)
                yield _to_record_batch(
                    child for child in chunk if child.file_size is not None
                )
        yield _to_record_batch(queue)

    pending_df = spark.createDataFrame(pa.table(_to_record_batch(roots)))
    num_pending = len(roots)
    while num_pending:
        num_tasks = max(
            min(num_pending, get_shuffle_partitions(spark)), num_pending // entry_limit
        )
        partitioned_df = (
            pending_df.repartition(num_tasks, "path")
            if num_tasks > 1
            else pending_df.coalesce(1)
        )
        entries_df = materialize(
            partitioned_df.mapInArrow(walk_partition, pending_df.schema)
        )
        yield entries_df
        pending_df = entries_df.filter("file_size IS NULL")
        num_pending = pending_df.count()


def _list_children(folder: _Entry) -> Iterator[_Entry]:
    fs, path = filesystem.resolve_arrow_filesystem(folder.file_uri)

    def is_checksum_file(name: str) -> bool:
        """Check for a `.crc` sidecar, which Hadoop writes next to local files and omits from listings."""
        return (
            fs.type_name == "local" and name.startswith(".") and name.endswith(".crc")
        )

    return (
        folder.child(
            info.base_name,
            info.size if info.is_file else None,
            (info.mtime_ns or 0) // 10**6,
        )
        for info in fs.get_file_info(pafs.FileSelector(path))
        if (info.is_file or info.type == pafs.FileType.Directory)
        and not is_checksum_file(info.base_name)
    )


def _walk_in_pages(spark: SparkSession, roots: list[_Entry]) -> Iterator[DataFrame]:
    def walk_tree(entry: _Entry) -> Iterator[_Entry]:
        yield entry
        if entry.file_size is None:
            for child_info in filesystem.children(spark, entry.path):
                yield from walk_tree(entry.child(*child_info))

    for page in itertools.batched(
        itertools.chain.from_iterable(map(walk_tree, roots)), _TASK_ENTRIES
    ):
        yield materialize_as_table(
            spark.createDataFrame(pa.table(_to_record_batch(page)))
        )


def _to_record_batch(entries: Iterable[_Entry]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(entries), _ENTRY_TYPE))
