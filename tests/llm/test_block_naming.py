"""Tests for exact deduplication, checked against a plain group-by on the full text."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sort_rows,
    with_clashing_columns,
)
from tilekin.llm import block_naming

# Texts that share blocks, prefixes, lengths or letters, with multi-byte characters spanning block boundaries.
SIMILAR_TEXTS = [
    *("ab" * count for count in range(9)),
    *(
        "abcdefgh",
        "efghabcd",
        "abcdefghi",
        "abcdefgh\0",
        "abcdabcdabcd",
        "abcdabcdabcdabcd",
    ),
    *("é語é語é", "é語é語é", "Case", "case", "case "),
]
TEXTS = dict(enumerate([*SIMILAR_TEXTS, *SIMILAR_TEXTS[::2], *["one hot text"] * 300]))


def expected_duplicates(texts: dict[int, str]) -> list[tuple]:
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(text, []).append(doc_id)
    return sort_rows(
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    )


def test_groups_only_identical_texts_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(block_naming, "_route", lambda content: xxhash64(*content) % 2)
    result = block_naming.find_exact_duplicates(documents(spark, TEXTS), block_bytes=4)
    assert collect_sorted(result.drop("identity")) == expected_duplicates(TEXTS)


def test_identities_do_not_depend_on_partitioning(spark, cramped_spark):
    baseline = block_naming.find_exact_duplicates(
        documents(spark, TEXTS, 1), block_bytes=8
    )
    repartitioned = block_naming.find_exact_duplicates(
        documents(cramped_spark, list(TEXTS.items())[::-1]), block_bytes=8
    )
    assert collect_sorted(baseline) == collect_sorted(repartitioned)
    assert collect_sorted(repartitioned.drop("identity")) == expected_duplicates(TEXTS)


def test_hot_block_is_salted(cramped_spark):
    blocks = block_naming._split_into_blocks(documents(cramped_spark, TEXTS), 1024)
    assert [
        row.salts for row in block_naming._find_hot_keys(blocks, ["block"]).collect()
    ] == [5]


def test_splits_large_text_without_truncation(spark):
    texts = spark.range(1).selectExpr(
        "id AS doc_id", f"concat(repeat('é', {2**23} + int(id)), '.') AS text"
    )
    blocks = (
        block_naming._split_into_blocks(texts, 1024)
        .groupBy("block")
        .agg(F.count("*"), F.max("position"))
    )
    assert collect_sorted(blocks) == sort_rows(
        [("é".encode() * 512, 2**14, 2**14 - 1), (b".", 1, 2**14)]
    )


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated = block_naming.drop_exact_duplicates(docs, block_bytes=2**17)
    expected = [
        (doc_id, EDGE_CASE_DOCUMENTS[doc_id])
        for doc_id, _, _, is_kept in expected_duplicates(EDGE_CASE_DOCUMENTS)
        if is_kept
    ]
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted(deduplicated.select("doc_id", "text")) == sort_rows(
        expected + [r for r in EDGE_CASE_ROWS if r[0] is None]
    )


def test_empty_table(spark):
    assert block_naming.find_exact_duplicates(documents(spark, [])).isEmpty()


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError):
        block_naming.document_identities(documents(spark, TEXTS), block_bytes=0)
