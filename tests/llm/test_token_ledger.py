"""Test token counts against the reference tokenizers, and ledger totals against a full recomputation."""

import base64
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sort_rows,
    with_clashing_columns,
)
from tilekin.llm import jobs, token_ledger
from tilekin.llm.corpus import read_corpus
from tilekin.llm.token_ledger import TokenLedger, count_tokens
from tilekin.llm.tokens import SPLIT_PATTERN, Tokenizer

COUNTS_SCHEMA = "doc_id bigint, tokenizer string, source string, lang string, n_tokens bigint, n_bytes bigint"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\u0085",
    "'s",
    "'",
    "the",
    "Été",
    "語",
    "42",
    "!?",
    "\0",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def tokens_in(tokenizer):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer.content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def counter(tokenizer):
    return tokenizer._counter()


def expected_totals(rows) -> list[tuple]:
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, tokenizer, source, lang, n_tokens, n_bytes in rows:
        totals[source, lang, tokenizer] += (1, n_tokens, n_bytes)
    return sort_rows((*group_key, *sums.tolist()) for group_key, sums in totals.items())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counting_distinct_pieces_matches_full_text_tokenization(
    counter, tokens_in, texts
):
    assert counter(pa.array(["skipped", *texts])[1:]).tolist() == list(
        map(tokens_in, texts)
    )


@pytest.mark.parametrize("space", [" ", "\n", "\N{NO-BREAK SPACE}", " \t\n"])
def test_long_whitespace_runs_are_counted_exactly(counter, tokens_in, space):
    def make_texts(length: int) -> list[str]:
        return [f"Title{space * length}end 's", f"\x1c{space * length}"]

    short_counts, long_counts = (
        np.array(list(map(tokens_in, make_texts(length)))) for length in (8001, 16_001)
    )
    assert counter(pa.array(make_texts(8001))).tolist() == short_counts.tolist()
    # The reference tokenizer fails at this length, so extrapolate: every additional 8,000 repetitions
    # add the same number of tokens.
    assert (
        counter(pa.array(make_texts(2_000_001))).tolist()
        == (short_counts + 249 * (long_counts - short_counts)).tolist()
    )


def test_token_count_supports_all_vocabulary_formats(spark, tokens_in):
    texts = {1: "Hello <|endoftext|> wörld", 2: None}
    columns = (
        Tokenizer.load(name).token_count()
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    text_counts, null_counts = documents(spark, texts, 1).select(*columns).collect()
    assert (
        text_counts[0] == tokens_in(texts[1])
        and text_counts[1] > 3
        and null_counts == (0, 0)
    )


def test_totals_reflect_inserts_updates_and_deletes(
    cramped_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_ledger, "_COMMITS_PER_BALANCE", 2)
    ledger, rng, current_rows = (
        TokenLedger(cramped_spark, str(tmp_path)),
        random.Random(0),
        {},
    )
    for batch_id in range(4):
        deleted_ids = rng.sample(range(40), 10)
        keys = rng.sample(
            [(doc_id, tokenizer) for doc_id in range(30) for tokenizer in ("v1", "v2")],
            25,
        )
        upserts = {
            k: (
                *k,
                rng.choice(["web", "books", None]),
                rng.choice("ab"),
                rng.randrange(9),
                7,
            )
            for k in keys
        }
        current_rows = {
            key: row for key, row in current_rows.items() if key[0] not in deleted_ids
        } | upserts
        batch_dfs = cramped_spark.createDataFrame(
            upserts.values(), COUNTS_SCHEMA
        ), cramped_spark.createDataFrame(zip(deleted_ids), "doc_id long")
        assert ledger.commit(batch_id, *batch_dfs)
        assert not ledger.commit(batch_id, *batch_dfs) and not ledger.commit(
            0, *batch_dfs
        )
        assert collect_sorted(ledger.totals()) == expected_totals(current_rows.values())
    ledger.commit("purge", deleted=cramped_spark.range(40).toDF("doc_id"))
    assert ledger.totals().isEmpty()


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    versions = [[(1, "v1", "web", "en", n_tokens, 9)] for n_tokens in (3, 5, 8)]
    ledger.commit("first", spark.createDataFrame(versions[0], COUNTS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(token_ledger, "writer_options", lambda rows: 1 / 0)
        ledger.commit("second", spark.createDataFrame(versions[1], COUNTS_SCHEMA))
    assert collect_sorted(ledger.totals()) == expected_totals(versions[0])
    for batch_id, rows in zip(("second", "third"), versions[1:]):
        assert ledger.commit(batch_id, spark.createDataFrame(rows, COUNTS_SCHEMA))
        assert collect_sorted(ledger.totals()) == expected_totals(rows)


def test_change_stream_is_committed_across_restarts(
    spark, tmp_path, tokenizer, tokens_in
):
    schema = "change_id long, doc_id long, is_delete boolean, text string, source string, lang string"
    batches = [
        [
            (1, 1, False, "a draft", "web", "en"),
            (2, 1, False, "the final text", "web", "en"),
            (3, 2, False, "x", "web", "de"),
        ],
        [
            (4, 2, True, None, None, None),
            *((n, None, False, "x", "wiki", "en") for n in (5, 6)),
        ],
    ]
    ledger = TokenLedger(spark, f"{tmp_path}/ledger")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        stream_writer = ledger.follow(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/feed"), tokenizer
        )
        stream_writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted(ledger.totals()) == [
        ("web", "en", tokenizer.version, 1, tokens_in("the final text"), 14),
        ("wiki", "en", tokenizer.version, 2, 2, 2),
    ]


def test_token_totals_job_rolls_up_all_documents_idempotently(
    spark, sample_dir, tmp_path, tokens_in
):
    expected = defaultdict(int)
    for row in read_corpus(spark, sample_dir, "documents").collect():
        group_keys = [
            ("source_lang", row.source, row.lang),
            ("source", row.source, None),
            ("lang", None, row.lang),
        ]
        n_tokens = tokens_in(row.text)
        for group_key in [*group_keys, ("all", None, None)]:
            expected[group_key] += n_tokens
    for _ in range(2):
        rows = jobs.token_totals(spark, sample_dir, str(tmp_path)).collect()
        assert {
            (row.level, row.source, row.lang): row.n_tokens for row in rows
        } == expected


def test_edge_case_rows(spark, tmp_path, tokenizer, tokens_in):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"source": lit("web"), "lang": lit(None).cast("string")}
    )
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(0, count_tokens(with_clashing_columns(docs_df), tokenizer))
    deduplicated_texts = [
        text or ""
        for _, text in dict.fromkeys(EDGE_CASE_ROWS)
        if text != "a lesser text"
    ]
    assert collect_sorted(ledger.totals()) == expected_totals(
        (None, tokenizer.version, "web", None, tokens_in(text), len(text.encode()))
        for text in deduplicated_texts
    )


def test_empty_ledger_and_empty_batch(spark, tmp_path):
    ledger = TokenLedger(spark, f"{tmp_path}/ledger")
    assert ledger.totals().isEmpty()
    assert (
        ledger.commit(0, spark.createDataFrame([], COUNTS_SCHEMA))
        and ledger.commit(1)
        and ledger.rollup().isEmpty()
    )
