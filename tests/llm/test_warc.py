"""Test WARC round trips and recovery from corruption. All pages and corrupt data are synthetic."""

import gzip
import io
import itertools
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    LONG_TEXT,
    collect_sorted,
    sort_rows,
    make_prose,
    with_clashing_columns,
)
from tilekin.llm import warc
from tilekin.llm.warc_records import Gap, Record, encode_record, recover_records
from tilekin.session import materialize_as_table

BLOCKS = [
    f"{make_prose(30, n)}\r\n\r\nWARC/1.1\r\n".encode() + b"\x1f\x8b\x08"
    for n in range(6)
]
SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    *((n, f"https://example.com/{n}", "é" * 500) for n in range(40)),
    *((n, "https://example.com/small", "x" * 999) for n in (40, 41)),
    (42, None, None),
    (43, "https://example.com/empty", ""),
    (44, "https://example.com/long", LONG_TEXT),
    (44, "https://example.com/long", LONG_TEXT),
    (None, "https://example.com/nameless", "é" * 500),
    (45, "https://example.com/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
]


def records(compress: bool, blocks: list[bytes] = BLOCKS) -> list[bytes]:
    headers = {"WARC-Type": "resource", "WARC-Date": "2025-01-01T00:00:00Z"}
    return [
        encode_record(headers | {"WARC-Record-ID": f"<urn:test:{n}>"}, b, compress)
        for n, b in enumerate(blocks)
    ]


def read(content: bytes, **limits) -> tuple[list[bytes], list[Gap]]:
    entries = list(recover_records(io.BytesIO(content), **limits))
    return [r.block for r in entries if isinstance(r, Record)], [
        gap for gap in entries if isinstance(gap, Gap)
    ]


def test_intact_archives_have_no_gaps():
    uncompressed = b"".join(records(False))
    for content in (uncompressed, b"".join(records(True)), gzip.compress(uncompressed)):
        assert read(content) == (BLOCKS, [])
    assert gzip.decompress(b"".join(records(True))) == uncompressed
    assert read(b"") == ([], [])


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 700), st.binary(max_size=40))
def test_records_outside_corrupt_range_are_recovered(
    compress, offset_fraction, n_removed, inserted_bytes
):
    encoded_records = records(compress)
    content = b"".join(encoded_records)
    offsets = list(itertools.accumulate(map(len, encoded_records), initial=0))
    start = int(offset_fraction * len(content))
    blocks, gaps = read(content[:start] + inserted_bytes + content[start + n_removed :])
    spans = zip(BLOCKS, itertools.pairwise(offsets))
    assert {
        block for block, (a, b) in spans if b <= start or a >= start + n_removed
    } <= set(blocks)
    assert blocks == [block for block in BLOCKS if block in blocks] and len(gaps) <= 1


@pytest.mark.parametrize(
    "compress, spoil, reason",
    [
        (False, lambda record: record.replace(BLOCKS[2][:5], b"XXXXX"), "wrong digest"),
        (
            False,
            lambda record: record.replace(b"Length: ", b"Length: 1"),
            "wrong length",
        ),
        (
            False,
            lambda record: record.replace(b"Length: ", b"Length: 999"),
            "truncated record",
        ),
        (
            False,
            lambda record: record.replace(b"Length: ", b"Length: -"),
            "malformed header",
        ),
        (False, lambda record: record[:25], "malformed header"),
        (False, lambda record: b"\0" * 50_000, "no version line"),
        (True, lambda record: record[:-6] + b"\0" * 6, "corrupt gzip member"),
        (True, lambda record: gzip.compress(b"\0" * 10**6), "no version line"),
        (True, lambda record: records(True, [b"\0" * 10**6])[0], "oversized record"),
    ],
)
def test_gap_reports_exact_byte_range_and_reason(compress, spoil, reason):
    encoded_records = records(compress)
    encoded_records[2] = spoil(encoded_records[2])
    start = len(encoded_records[0] + encoded_records[1])
    actual = read(b"".join(encoded_records), max_bytes=10**5)
    assert actual == (
        BLOCKS[:2] + BLOCKS[3:],
        [Gap(start, start + len(encoded_records[2]), reason)],
    )


@settings(deadline=None, max_examples=300)
@given(st.floats(0, 1), st.integers(0, 700), st.binary(max_size=40))
def test_single_member_gzip_recovery_matches_uncompressed(
    offset_fraction, n_removed, inserted_bytes
):
    content = b"".join(records(False))
    start = int(offset_fraction * len(content))
    corrupted = content[:start] + inserted_bytes + content[start + n_removed :]
    (blocks, gaps), (expected_blocks, expected_gaps) = read(
        gzip.compress(corrupted)
    ), read(corrupted)
    assert blocks == expected_blocks and [gap[3:] for gap in gaps] == [
        gap[:2] for gap in expected_gaps
    ]


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "deflated"])
def test_truncated_gzip_member_preserves_earlier_records_and_later_members(level):
    input_blocks = [make_prose(30, n).encode() for n in range(100)]
    truncated = gzip.compress(b"".join(records(False, input_blocks)), level)[:-40]
    blocks, gaps = read(truncated)
    assert blocks == input_blocks[:99] and [gap[1:3] for gap in gaps] == [
        (len(truncated), "truncated gzip member")
    ]
    assert read(truncated + b"".join(records(True)))[0] == input_blocks[:99] + BLOCKS


def test_size_limit_applies_per_record_and_large_gzip_member_uses_bounded_memory():
    stream = io.BytesIO(gzip.compress(b"".join(records(False, [bytes(50_000)] * 400))))
    tracemalloc.start()
    record_count = sum(
        isinstance(entry, Record) for entry in recover_records(stream, max_bytes=50_000)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert record_count == 400 and peak_bytes < 10**6


@pytest.mark.parametrize(
    "session, compress", [("spark", True), ("cramped_spark", False)]
)
def test_edge_case_pages_round_trip(request, tmp_path, session, compress):
    spark = request.getfixturevalue(session)
    output_dir = str(tmp_path / "crawl 1")
    summary_df = warc.write_warc(
        with_clashing_columns(spark.createDataFrame(PAGES, SCHEMA)),
        output_dir,
        compress=compress,
    )
    records_df, gaps_df = warc.split_records_and_gaps(
        materialize_as_table(warc.read_warc(spark, output_dir))
    )
    assert (
        sum(row.records for row in summary_df.collect()) == len(PAGES)
        and gaps_df.isEmpty()
    )
    assert (
        records_df.filter("record_type = 'revisit' AND length(payload) = 0").count()
        == 39
    )

    resolved_df = warc.resolve_revisits(records_df, ["payload"]).selectExpr(
        "page_id", "url", "string(payload)", "refers_to"
    )
    assert collect_sorted(resolved_df) == sort_rows(
        (i, url, html or "", 39 if i in range(39) else None) for i, url, html in PAGES
    )


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    warc.write_warc(
        spark.createDataFrame([(1, "http://é/\r\nPage-ID: 2", "x")], SCHEMA),
        f"{tmp_path}/crawl",
    )
    result_df = warc.read_warc(spark, f"{tmp_path}/crawl").select("page_id", "url")
    assert collect_sorted(result_df) == [(1, "http://%C3%A9/%0D%0APage-ID:%202")]


def test_recovers_records_from_multiple_corrupt_archives(spark, tmp_path):
    content = b"".join(records(True))
    (tmp_path / "cut.warc.gz").write_bytes(content[:-10])
    (tmp_path / "prefixed.warc").write_bytes(b"junk" + b"".join(records(False)))
    records_df, gaps_df = warc.split_records_and_gaps(
        materialize_as_table(warc.read_warc(spark, str(tmp_path)))
    )
    assert sorted(row.payload for row in records_df.collect()) == sorted(
        BLOCKS + BLOCKS[:-1]
    )
    assert collect_sorted(
        gaps_df.selectExpr(
            "substring_index(archive, '/', -1)", "start", "end", "reason"
        )
    ) == [
        (
            "cut.warc.gz",
            len(content) - len(records(True)[-1]),
            len(content) - 10,
            "truncated gzip member",
        ),
        ("prefixed.warc", 0, 4, "no version line"),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.floats(0, 1),
    st.integers(0, 700),
    st.binary(max_size=40),
    st.integers(20, 1500),
)
def test_reading_by_section_matches_full_read(
    compress, offset_fraction, n_removed, inserted_bytes, section_size
):
    content = b"".join(records(compress))
    start = int(offset_fraction * len(content))
    corrupted = content[:start] + inserted_bytes + content[start + n_removed :]
    sections = (
        range(offset, offset + section_size)
        for offset in range(0, len(corrupted), section_size)
    )
    entries = [
        entry
        for section in sections
        for entry in recover_records(io.BytesIO(corrupted), section=section)
    ]
    assert entries == list(recover_records(io.BytesIO(corrupted)))


def test_sections_starting_inside_nested_archive_add_no_extra_entries(
    cramped_spark, tmp_path
):
    encoded_records = records(False)
    headers = {
        "WARC-Type": "resource",
        "WARC-Date": "2025-01-01T00:00:00Z",
        "WARC-Record-ID": "<urn:outer>",
    }
    outer_record = encode_record(headers, b"".join(encoded_records), compress=False)
    (tmp_path / "nested.warc").write_bytes(
        outer_record + b"junk" * 200 + encoded_records[0]
    )
    entries_df = materialize_as_table(
        warc.read_warc(cramped_spark, str(tmp_path), section_bytes=500)
    )
    records_df, gaps_df = warc.split_records_and_gaps(entries_df)
    gap_end = len(outer_record) + 800
    assert entries_df.select("section").distinct().count() > 3
    assert collect_sorted(records_df.select("start", "payload")) == [
        (0, b"".join(encoded_records)),
        (gap_end, BLOCKS[0]),
    ]
    assert collect_sorted(gaps_df.drop("archive")) == [
        (len(outer_record), gap_end, "no version line", None, None)
    ]


def test_empty_input_and_existing_output_directory(spark, tmp_path):
    assert warc.write_warc(
        spark.createDataFrame([], SCHEMA), f"{tmp_path}/crawl"
    ).isEmpty()
    assert warc.read_warc(spark, f"{tmp_path}/crawl").isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_warc(spark.createDataFrame(PAGES, SCHEMA), f"{tmp_path}/crawl")
