"""Test detection of repeated word runs against a brute-force search over all periods."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sort_rows,
    with_clashing_columns,
    words,
)
from tilekin.llm import jobs
from tilekin.llm.periodic_runs import (
    RepetitionRule,
    collapse_runs,
    find_runs,
    get_most_repeated_run,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(
    tokens: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    token_ids = np.unique(np.array(tokens, object), return_inverse=True)[1]
    smallest_period = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.r_[True, token_ids[period:] != token_ids[:-period], True]
        )
        lengths = np.diff(boundaries) - 1 + period
        long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            boundaries[:-1][long_enough].tolist(), lengths[long_enough].tolist()
        ):
            smallest_period.setdefault(span, period)
    return sorted(
        ((*span, q) for span, q in smallest_period.items()), key=lambda run: run[::2]
    )


def collapse_repeated_words(tokens: list[str], runs: list[tuple]) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(tokens) if i not in dropped_indices]


def expected_rows(rows: list[tuple], *rule: int) -> list[tuple]:
    doc_runs = (
        (doc_id, split_words(text), brute_force_runs(split_words(text), *rule))
        for doc_id, text in rows
    )
    return sort_rows(
        (n, len(tokens), runs, " ".join(collapse_repeated_words(tokens, runs)))
        for n, tokens, runs in doc_runs
    )


def collect_run_rows(runs_df) -> list[tuple]:
    return sort_rows(
        (*row[:2], list(map(tuple, row.runs)), row.collapsed)
        for row in runs_df.collect()
    )


def make_repetitive_texts(count: int) -> list[tuple]:
    """Generate small-vocabulary texts whose repetitions nest, overlap or fall just below the run threshold."""
    rng = random.Random(5)

    def make_passage(depth: int, alphabet: str) -> list[str]:
        if not depth:
            return rng.choices(alphabet, k=rng.randint(0, 7))
        unit = [
            word
            for _ in range(rng.randint(1, 2))
            for word in make_passage(rng.randrange(depth), alphabet)
        ]
        return (unit * 6)[
            : rng.randint(3, 5) * len(unit) + rng.randint(-1, 2)
        ] + make_passage(0, alphabet)

    return [
        (n, " ".join(make_passage(3, "abcdefg"[: 2 + n % 6]))) for n in range(count)
    ]


@pytest.mark.parametrize("rule", [(6, 4), (1, 3), (40, 5)])
def test_runs_match_brute_force(spark, rule):
    rows = make_repetitive_texts(600)
    assert collect_run_rows(
        find_runs(documents(spark, rows), RepetitionRule(*rule), " ")
    ) == expected_rows(rows, *rule)


def test_detects_each_period_at_minimum_length_but_not_below(spark):
    rows = [
        (
            2 * period + shortfall,
            " ".join(
                [
                    "x",
                    *([f"w{n}" for n in range(period)] * 6)[: min_length - shortfall],
                    "y",
                ]
            ),
        )
        for period, min_length in (
            (period, max(6, 4 * period)) for period in range(1, 200)
        )
        for shortfall in (0, 1)
    ]
    runs_by_id = {
        row[0]: row[2] for row in collect_run_rows(find_runs(documents(spark, rows)))
    }
    assert runs_by_id == {
        n: [] if n % 2 else [(1, max(6, 2 * n), n // 2)] for n, _ in rows
    }


def test_runs_do_not_cross_document_boundaries(spark):
    runs_df = find_runs(
        documents(spark, [(n, "go go go go go") for n in range(20)], partitions=1)
    )
    assert {(row[1], len(row[2])) for row in collect_run_rows(runs_df)} == {(5, 0)}


def test_detects_very_long_runs_without_splitting(spark):
    unit = words(50_000, 3)
    rows = [(1, "ha " * 1_000_000), (2, " ".join(["start", *unit * 5]))]
    assert collect_run_rows(find_runs(documents(spark, rows), separator=" ")) == [
        (1, 1_000_000, [(0, 1_000_000, 1)], "ha"),
        (2, 250_001, [(1, 250_000, 50_000)], " ".join(["start", *unit])),
    ]


def test_collapse_preserves_whitespace_and_other_columns(spark):
    rows = [(1, " Title\n\nno, no,\tno, no,\r\nno, no,\n\nEnd.\n"), (2, None)]
    rows += [(3, "é\N{NO-BREAK SPACE}" * 9), (4, "A a " * 3)]
    docs = with_clashing_columns(documents(spark, rows))
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.columns == docs.columns
    assert collect_sorted(collapsed_df.select("doc_id", "text")) == [
        (1, " Title\n\nno,\n\nEnd.\n"),
        *rows[1:],
    ]
    assert collect_sorted(collapsed_df.drop("text")) == collect_sorted(
        docs.drop("text")
    )


def test_most_repeated_run_is_first_with_highest_repeat_count(spark):
    rows = [*make_repetitive_texts(200), (-1, "a b " * 6 + "c " * 6)]
    for row in (
        find_runs(documents(spark, rows))
        .withColumn("best", get_most_repeated_run())
        .collect()
    ):
        assert row.best == max(
            row.runs, key=lambda run: Fraction(run.length, run.period), default=None
        )


def test_edge_case_rows_and_empty_tables(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_run_rows(find_runs(docs, separator=" ")) == expected_rows(
        EDGE_CASE_ROWS
    )
    assert collect_run_rows(find_runs(documents(spark, [(1, None), (2, " ")]))) == [
        (1, 0, [], ""),
        (2, 0, [], " "),
    ]
    assert find_runs(docs.limit(0)).count() == collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        RepetitionRule(min_repeats=2)


def test_job_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = [(row["doc_id"], row["text"]) for row in table.to_pylist()]
    actual_rows = collect_run_rows(jobs.repeated_passages(spark, sample_dir))
    assert [
        (*row[:3], " ".join(split_words(row[3]))) for row in actual_rows
    ] == expected_rows(rows)
