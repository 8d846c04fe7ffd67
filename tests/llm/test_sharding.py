"""Test vector bin packing: the greedy placement rule and the resulting shard balance."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, regexp_count

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sort_rows,
    with_clashing_columns,
)
from tilekin.llm import jobs
from tilekin.llm.corpus import read_corpus
from tilekin.llm.sharding import balance_shards, pack_greedily


def word_count():
    return regexp_count("text", lit(r"\S+"))


def make_varied_texts(count: int) -> dict[int, str]:
    """Generate texts with long-tailed word counts and a random word length per text."""
    rng = random.Random(0)
    return {
        n: f"{n} " + ("é" * rng.randint(1, 12) + " ") * int(rng.lognormvariate(3, 1))
        for n in range(count)
    }


def relative_shard_loads(rows: list, num_shards: int) -> np.ndarray:
    """Assert that slots are contiguous and return each shard's byte, token and row counts relative to the mean."""
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard
    )
    loads = np.array(
        [
            [sum(r.size for r in shard), sum(r.tokens for r in shard), len(shard)]
            for shard in rows_by_shard
        ]
    )
    assert loads[:, 2].sum() == len(rows)
    return loads / loads.mean(axis=0)


def shards_by_text(rows: list, texts: dict[int, str]) -> dict[str, set[int]]:
    text_to_shards = defaultdict(set)
    for row in rows:
        text_to_shards[texts[row.doc_id]].add(row.shard)
    return text_to_shards


def test_assigns_each_item_to_feasible_bin_with_highest_dot_product():
    rng = np.random.default_rng(0)
    loads = rng.random((200, 3))
    capacity = 15 + 10 * rng.random((5, 3))
    for load, assigned_bin in zip(loads, pack_greedily(loads, capacity)):
        candidate_bins = [n for n in range(5) if capacity[n, 0] >= load[0]] or [
            capacity[:, 0].argmax()
        ]
        assert assigned_bin == max(
            candidate_bins, key=lambda n: sum(capacity[n] * load)
        )
        capacity[assigned_bin] -= load


@pytest.mark.parametrize("session, spread", [("spark", 0.02), ("cramped_spark", 0.05)])
def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(
    request, session, spread
):
    texts = make_varied_texts(3000)
    texts |= {3000 + n: texts[n % 40] for n in range(600)}
    rows = balance_shards(
        documents(request.getfixturevalue(session), texts), 6, word_count()
    ).collect()
    assert np.abs(relative_shard_loads(rows, 6) - 1).max() < spread
    assert all(len(shards) == 1 for shards in shards_by_text(rows, texts).values())


def test_splits_only_groups_that_exceed_shard_capacity(spark):
    texts = make_varied_texts(2000) | dict.fromkeys(range(2000, 3000), "hot text " * 60)
    rows = balance_shards(documents(spark, texts), 12, word_count()).collect()
    assert np.abs(relative_shard_loads(rows, 12)[:, 0] - 1).max() < 0.01
    assert [
        text for text, shards in shards_by_text(rows, texts).items() if len(shards) > 1
    ] == [texts[2000]]


@pytest.mark.parametrize(
    "copies, length", [(2, 30_000), (24, 25_000), (25, 25_000), (1000, 25_000)]
)
def test_balances_bytes_when_a_long_text_is_duplicated(spark, copies, length):
    texts = make_varied_texts(1500) | dict.fromkeys(
        range(2000, 2000 + copies), "x" * length
    )
    rows = balance_shards(documents(spark, texts), 24, word_count()).collect()
    assert np.abs(relative_shard_loads(rows, 24)[:, 0] - 1).max() < 0.02


def test_minimises_splits_when_groups_fit_individually_but_not_together(spark):
    texts = {n: f"{n % 7} " * 50 for n in range(420)}
    rows = balance_shards(documents(spark, texts), 6, word_count()).collect()
    assert relative_shard_loads(rows, 6)[:, 0].max() < 1.02
    assert sum(len(shards) > 1 for shards in shards_by_text(rows, texts).values()) == 1


def test_parallel_packing_matches_serial_balance_regardless_of_partitioning(
    cramped_spark,
):
    texts = make_varied_texts(1500) | {2000 + n: f"{n:04} tie" for n in range(500)}
    docs = documents(cramped_spark, texts)
    rows, repartitioned_rows = (
        balance_shards(df, 5, word_count()).collect()
        for df in (docs, docs.repartition(7))
    )
    assert sorted(rows) == sorted(repartitioned_rows)

    loads = np.array(
        [(len(text.encode()) + 8, len(text.split()), 1) for text in texts.values()]
    )
    capacities = [np.full(3, 1 / 5) for _ in range(5)]
    for load in sorted(loads / loads.sum(axis=0), key=max, reverse=True):
        best_capacity = max(
            capacities, key=lambda capacity: (capacity[0] >= load[0], capacity @ load)
        )
        best_capacity -= load
    assert (
        np.abs(relative_shard_loads(rows, 5) - 1).max()
        < 5 * np.abs(capacities).max() + 0.03
    )


def test_job_reports_document_metadata_and_balances_shards(spark, sample_dir):
    texts = dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = jobs.balanced_shards(spark, sample_dir).collect()
    expected = {
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    }
    assert {row[:4] for row in rows} == expected
    assert np.abs(relative_shard_loads(rows, jobs.SHARDS)[:, 0] - 1).max() < 0.01


def test_edge_case_rows(spark):
    sharded_df = balance_shards(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), 3, word_count()
    )
    assert collect_sorted(sharded_df.select("doc_id", "size")) == sort_rows(
        (i, len((t or "").encode()) + 8) for i, t in EDGE_CASE_ROWS
    )
    assert relative_shard_loads(sharded_df.collect(), 3).all()
    assert sharded_df.filter("size = 8").select("shard").distinct().count() == 1


def test_empty_table(spark):
    assert balance_shards(documents(spark, []), 3, word_count()).isEmpty()
