"""Read a folder of delivered archives as a DataFrame, and write a DataFrame out as archive files."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    spark_partition_id,
    substring_index,
    unhex,
    when,
)

from tilekin.session import materialize, scan_wide_table
from tilekin.sources import filesystem
from tilekin.sources.listing import list_files
from tilekin.sources.tables import ROW_ADDRESS

# Spark skips names that start with `.` or `_` or end in `._COPYING_`, Hadoop rejects colons, and support
# for long or non-ASCII names is platform-dependent. Such names are hex-encoded and stored in a subfolder.
_PORTABLE_NAME_PATTERN = r"(?!.*\._COPYING_$)[A-Za-z0-9][A-Za-z0-9 ._()+,=@-]{0,239}"
_ENCODED_FOLDER = "encoded-names"
_ENCODED_SEGMENT_LENGTH = 200
_TASK_BYTES = 256 * 2**20


def scan_archives(
    spark: SparkSession, folder: str, pattern: str = "*", direct: bool = False
) -> DataFrame:
    """Recursively read the files in `folder` whose names match `pattern`, using the `scene_archives` schema.

    Spark skips empty files and files whose names start with `.` or `_`; use `find_skipped_files` to
    list them. If `direct` is set, return the result of `archives_from_listing` instead.
    """
    if direct:
        return archives_from_listing(list_files(spark, folder), pattern)

    def read(session: SparkSession) -> DataFrame:
        reader = session.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=pattern
        )
        renames = {
            "modificationTime": "modified_at",
            "length": "file_size",
            "content": "file_bytes",
        }
        return _to_archive_schema(
            reader.load(folder).withColumnsRenamed(renames), "file_bytes"
        )

    return scan_wide_table(spark, read)


def archives_from_listing(listing_df: DataFrame, pattern: str = "*") -> DataFrame:
    """Build the `scan_archives` result from a file listing, with `file_uri` instead of `file_bytes`.

    Partitions are balanced by file size, and each file is read by the task that decodes it. This avoids
    several copies of each archive in the JVM and a full file listing on the driver, but requires a file
    system that PyArrow can access.
    """
    spark = listing_df.sparkSession
    matches_pattern = substring_index("path", "/", -1).rlike(
        filesystem.glob_to_regex(spark, pattern)
    )
    files_df = listing_df.filter("NOT hidden AND file_size > 0").filter(matches_pattern)
    total_bytes = files_df.agg(F.sum("file_size")).first()[0] or 0
    num_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES)
    task_id = pmod(
        F.hash(spark_partition_id()) + monotonically_increasing_id(), lit(num_tasks)
    ).cast("int")
    assigned_df = files_df.sortWithinPartitions(desc("file_size"), "path").withColumn(
        "task", task_id
    )
    return materialize(
        _to_archive_schema(assigned_df.repartitionById(num_tasks, "task"), "file_uri")
    )


def find_skipped_files(listing_df: DataFrame) -> DataFrame:
    """Return `file_path`, `modified_at` and `status` for the listed files that `scan_archives` skips.

    The status is `empty_file`, or `hidden_file` if Spark skips the file because of its name or its folder's.
    """
    status_expr = "if(file_size = 0, 'empty_file', 'hidden_file') AS status"
    return listing_df.filter("hidden OR file_size = 0").selectExpr(
        "path AS file_path", "modified_at", status_expr
    )


def read_file(uri: str) -> bytes:
    """Read the contents of a `file_uri`. Intended for use on executors."""
    fs, path = filesystem.resolve_arrow_filesystem(uri)
    with fs.open_input_file(path) as stream:
        return stream.read()


def write_archives(archives_df: DataFrame, folder: str) -> DataFrame:
    """Write each archive from the executors to a file named after its `scene_id` in a new folder.

    Each file is written to a temporary path and then renamed, so task retries never expose partial files.
    Archives with null or empty content are not written and are returned instead.
    """
    spark = archives_df.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    uri = filesystem.make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem.resolve_arrow_filesystem(uri)
        for batch in batches:
            sizes = pc.binary_length(batch["file_bytes"]).fill_null(0).to_numpy()
            for row_index in sizes.nonzero()[0]:
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                target_path = (
                    f"{root}/{_encode_file_name(batch['scene_id'][row_index].as_py())}"
                )
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(batch["file_bytes"][row_index].as_buffer())
                fs.create_dir(target_path.rpartition("/")[0])
                fs.move(temp_path, target_path)
            yield batch.drop_columns("file_bytes").filter(sizes == 0)

    return materialize(
        archives_df.mapInArrow(write_partition, archives_df.drop("file_bytes").schema)
    )


def _to_archive_schema(files_df: DataFrame, content_col: str) -> DataFrame:
    file_path = _decode_file_path(col("path")).alias("file_path")
    row_address = col("path").alias(ROW_ADDRESS)
    return files_df.select(
        file_path, "modified_at", "file_size", content_col, row_address
    )


def _encode_file_name(name: str) -> str:
    if re.fullmatch(_PORTABLE_NAME_PATTERN, name) and name != _ENCODED_FOLDER:
        return name
    hex_name = name.encode().hex() + "x"
    return "/".join(
        [_ENCODED_FOLDER, *re.findall(f".{{1,{_ENCODED_SEGMENT_LENGTH}}}", hex_name)]
    )


def _decode_file_path(path: Column) -> Column:
    """Return the path with any encoding applied by `_encode_file_name` reversed."""
    pattern = rf"/{_ENCODED_FOLDER}/([0-9a-f/]*)x$"
    name = unhex(replace(regexp_extract(path, pattern, 1), lit("/"))).cast("string")
    return when(
        path.rlike(pattern), concat(regexp_replace(path, pattern, "/"), name)
    ).otherwise(path)
