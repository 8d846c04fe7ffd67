"""Write web pages to WARC archives with revisit records, and read them back with corruption recovery.

Tasks stream archives to and from a shared directory accessible to PyArrow, so task memory scales with the
largest record rather than the archive size. The scan that resynchronizes after corruption also finds the
first record in any section (byte range) of an archive, so large archives are split across tasks.
"""

import io
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    length,
    sha2,
    struct,
    try_to_timestamp,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tilekin.llm.corpus import text_or_empty
from tilekin.llm.warc_records import (
    MAX_RECORD_BYTES,
    Gap,
    encode_record,
    compute_warc_digest,
    recover_records,
)
from tilekin.operators.skew import skew_join
from tilekin.session import materialize_as_table
from tilekin.sources import filesystem
from tilekin.sources.filesystem import resolve_arrow_filesystem

MIN_REVISIT_BYTES = 1000
SECTION_BYTES = 2**27

# WARC profile for a revisit record whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
    "refers_to_record": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "section": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "reason": pa.string(),
        "unpacked_start": pa.int64(),
        "unpacked_end": pa.int64(),
        **dict.fromkeys(_FIELD_COLUMNS, pa.string()),
        "payload": pa.binary(),
    }
)
_BUFFER_BYTES = 2**22
_ENTRY_BYTES = 1024


class WarcReadResult(NamedTuple):
    """Parsed archive contents: valid `records` and the quarantined byte ranges (`gaps`) between them."""

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
    compress: bool = True,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory and return the archive manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    written as a response and the rest as revisits. Null html becomes an empty payload, a null url or id is
    omitted from the record, and a row without an id is always a response. Duplicate rows produce duplicate
    records, and other columns are ignored. Each non-empty partition is written to a temporary file and
    renamed to its final archive name on completion, so task retries do not duplicate output.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    output_uri = filesystem.make_folder(spark, output_dir)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payloads = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string").cast("binary"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    is_dedup_candidate = col("page_id").isNotNull() & (
        length("payload") >= min_revisit_bytes
    )
    payloads = payloads.withColumn(
        "content", when(is_dedup_candidate, unhex(sha2("payload", 256)))
    )
    payload_groups = payloads.groupBy("content").agg(
        F.max("page_id").alias("response_id"), count("*").alias("pages")
    )
    duplicate_groups = materialize_as_table(
        payload_groups.where("pages > 1").drop("pages")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in pa.table(batch).to_batches(256)
            for row in chunk.to_pylist()
        )
        records = (_encode_page_record(row, timestamp, compress) for row in rows)
        first_record = next(records, None)
        if first_record is None:
            return
        fs, root = resolve_arrow_filesystem(output_uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        file_name = f"pages-{TaskContext.get().partitionId():06}.warc{'.gz' if compress else ''}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for record_count, record in enumerate(
                itertools.chain([first_record], records), 1
            ):
                stream.write(record)
            file_size = stream.tell()
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"archive": [file_name], "records": [record_count], "bytes": [file_size]}
        )

    joined = skew_join(payloads, duplicate_groups, "content", "left").drop("content")
    return materialize_as_table(
        joined.mapInArrow(
            write_partition, "archive string, records bigint, bytes bigint"
        )
    )


def read_warc(
    spark: SparkSession,
    input_dir: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    section_bytes: int = SECTION_BYTES,
) -> DataFrame:
    """Recursively read the archives under `input_dir`, returning one row per valid record or gap.

    Every byte of an archive belongs to a record or a gap. Each task reads about `section_bytes`. To get both
    tables from one scan, persist the rows (optionally with a digest in place of `payload`) and pass them to
    `split_records_and_gaps`.
    """
    if section_bytes < 1:
        raise ValueError("a section needs at least one byte")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            for entry in _read_section_entries(
                archive, range(start, start + section_bytes), max_record_bytes
            ):
                rows.append(entry)
                buffered_bytes += _ENTRY_BYTES + len(entry.get("payload", b""))
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    files = spark.read.load(
        input_dir,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    section_starts_expr = (
        f"explode(sequence(0, greatest(length - 1, 0), {section_bytes}))"
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // section_bytes, spark.sparkContext.defaultParallelism
    )
    sections = files.selectExpr("_metadata.file_path", section_starts_expr).repartition(
        num_partitions
    )
    return sections.mapInArrow(
        read_partition, from_arrow_schema(_ENTRY_SCHEMA)
    ).withColumns(
        {"page_id": col("page_id").try_cast("bigint"), "date": try_to_timestamp("date")}
    )


def split_records_and_gaps(entries: DataFrame) -> WarcReadResult:
    """Split `read_warc` output into records and gaps. Gaps have `archive` and the `warc_records.Gap` fields."""
    entries = _drop_overlapping_entries(entries).drop("section")
    gaps = entries.where("reason IS NOT NULL").select("archive", *Gap._fields)
    return WarcReadResult(entries.where("reason IS NULL").drop(*Gap._fields[1:]), gaps)


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each revisit's `columns` from its original response, and add that page's id as `refers_to`.

    These are null if the response is missing. `records` is scanned several times, so persist it first.
    """
    revisits = records.where("record_type = 'revisit'")
    referenced_ids = revisits.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    responses = records.where("record_type != 'revisit'")
    originals = responses.join(referenced_ids, "record_id", "semi").dropDuplicates(
        ["record_id"]
    )
    originals = originals.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    resolved = skew_join(
        revisits.drop(*columns),
        materialize_as_table(originals),
        "refers_to_record",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _read_section_entries(
    archive: str, section: range, max_record_bytes: int
) -> Iterator[dict]:
    fs, path = resolve_arrow_filesystem(archive)
    with fs.open_input_file(path) as file:
        for entry in recover_records(
            io.BufferedReader(file, _BUFFER_BYTES), max_record_bytes, section
        ):
            location = {
                "archive": archive,
                "section": section.start,
                "start": entry.start,
                "end": entry.end,
            }
            if isinstance(entry, Gap):
                yield location | entry._asdict()
            else:
                fields = {
                    column: entry.fields.get(name)
                    for column, name in _FIELD_COLUMNS.items()
                }
                yield {**location, "payload": entry.payload, **fields}


def _drop_overlapping_entries(entries: DataFrame) -> DataFrame:
    """Drop entries that start inside an earlier section's record, such as those of a nested archive.

    If such an entry extends past the end of that record, its remaining bytes become a gap.
    """
    entries = entries.withColumn("section", struct("archive", "section"))
    extents = entries.groupBy("section").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    archive_window = Window.partitionBy("section.archive").orderBy("section")
    prev_max_end = F.max("end").over(
        archive_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (
        extents.withColumn("covered", prev_max_end)
        .where("start < covered")
        .select("section", "covered")
    )
    joined = skew_join(entries, materialize_as_table(overlaps), "section", "left")
    clipped_cols = {
        "reason": expr(
            "if(start < covered, nvl(reason, 'overlapping record'), reason)"
        ),
        "start": greatest("start", "covered"),
    }
    return (
        joined.where("covered IS NULL OR end > covered")
        .withColumns(clipped_cols)
        .drop("covered")
    )


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    digest = compute_warc_digest(page["payload"])
    is_revisit = page["response_id"] not in (None, page["page_id"])

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": (
            None if page["url"] is None else quote(page["url"], _URI_SAFE_CHARS)
        ),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["response_id"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return encode_record(
        fields, http_header if is_revisit else http_header + payload, compress
    )
