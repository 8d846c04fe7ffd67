"""Test secret scanning. All credentials in this module are fake."""

import functools
import hashlib
import itertools
import math
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents
from tilekin.llm import jobs
from tilekin.llm.guess_cost import (
    KEYBOARD_ROWS,
    LEET_SUBSTITUTIONS,
    SHIFTED_KEYBOARD_ROWS,
    WEAK_WORDS,
    GuessCostEstimator,
)

WORD_RANKS = {"correct": 1, "horse": 2, "battery": 3, "staple": 4}
ESTIMATOR = GuessCostEstimator(WORD_RANKS)
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    "password",
    "ToKen",
    "api_key",
    "ſecret",
    "toKen",
    "AKIA",
    "=",
    ":",
    " ",
    '"',
    "'",
    "😀",
    "A1B2C3",
    HEX[:16],
]


def expected_shape_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_pattern_costs(segment: str) -> list[float]:
    """Return the cost in bits of each way to match the whole segment as a word, date, keyboard walk or repeat."""
    costs = []
    ranks = {word: rank for rank, word in enumerate(WEAK_WORDS, 1)} | WORD_RANKS
    num_uppercase = sum(map(str.isupper, segment))
    for word in {
        segment.lower(),
        "".join(LEET_SUBSTITUTIONS.get(char, char) for char in segment.lower()),
    } & ranks.keys():
        num_substitutions = sum(a != b for a, b in zip(word, segment.lower()))
        has_simple_casing = segment.isupper() or segment[1:].islower()
        costs.append(
            math.log2(ranks[word])
            + num_substitutions
            + (min(num_uppercase, 1) if has_simple_casing else num_uppercase)
        )

    year = r"(19|20)\d\d"
    month = "(0?[1-9]|1[0-2])"
    day = r"(0?[1-9]|[12]\d|3[01])"
    costs += [math.log2(100)] * bool(re.fullmatch(year, segment))
    date_formats = (
        (year, month, day),
        (day, month, rf"({year}|\d\d)"),
        (month, day, rf"({year}|\d\d)"),
    )
    for fields, separator in itertools.product(
        date_formats, ["", *"-./_"] * segment[0].isdigit()
    ):
        costs += [math.log2(36_500) + 2 * len(separator)] * bool(
            re.fullmatch(re.escape(separator).join(fields), segment)
        )

    layers = enumerate((KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS))
    key_positions = {
        key: (y, x, z)
        for z, rows in layers
        for y, row in enumerate(rows)
        for x, key in enumerate(row)
    }
    moves = [
        np.subtract(key_positions[b], key_positions[a]).tolist()
        for a, b in itertools.pairwise(segment)
    ]
    if len(segment) > 2 and all(
        max(abs(y), abs(x), abs(x + y)) == 1 for y, x, _ in moves
    ):
        turns = len(list(itertools.groupby(move[:2] for move in moves)))
        costs.append(
            math.log2(len(key_positions) * 6**turns * (len(segment) - 2))
            + sum(abs(z) for *_, z in moves)
        )

    if (period := (segment + segment).index(segment, 1)) < len(segment):
        costs.append(least_cost(segment[:period]) + math.log2(len(segment) // period))
    return costs


@functools.cache
def least_cost(value: str) -> float:
    if not value:
        return 0.0
    char_classes = (
        (value[-1] in "-_. ", 4),
        (value[-1].isdigit(), 10),
        (value[-1].islower(), 26),
        (True, 52),
    )
    brute_force_cost = least_cost(value[:-1]) + math.log2(
        next(size for matches, size in char_classes if matches)
    )
    suffix_costs = (
        (start, bits)
        for start in range(len(value))
        for bits in brute_force_pattern_costs(value[start:])
    )
    return min(
        [
            brute_force_cost,
            *(least_cost(value[:start]) + 1 + bits for start, bits in suffix_costs),
        ]
    )


PASSWORD_FRAGMENTS = [
    "horse",
    "qwe",
    "rtyu",
    "WSX",
    "aa",
    "as",
    "1984",
    "1.2.",
    "12",
    "P4ss",
    "#",
    "z",
]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from(PASSWORD_FRAGMENTS), max_size=3),
            st.integers(4, 14),
        ),
        max_size=2,
    )
)
@example([(["1234567890poiuytrewqasdfghjkl"], 4)])
@example([(["pass"], 4), (["x8Kq2mZ7vB1nR5tY9wE3uI6oP0aS4dF2g"], 13)])
@example([(["qwerewq", "asdsa"], 15), (["s"], 160), (["staple"], 4)])
def test_segmentation_has_minimum_cost(repeat_specs):
    units = (
        ("".join(fragments), quarter_repeats)
        for fragments, quarter_repeats in repeat_specs
    )
    value = "".join(
        (unit * quarter_repeats)[: len(unit) * quarter_repeats // 4]
        for unit, quarter_repeats in units
    )
    segments = ESTIMATOR.segmentation(value)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert ESTIMATOR.bits(value) == pytest.approx(least_cost(value))


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("CorrectH0rse", ["word", "word"]),
        ("battery24.12.1999", ["word", "date"]),
        ("k9k9k9k9k9k9", ["repeat"]),
        ("aaxk7qaaxk7q", ["repeat"]),
        ("passworddddddddd", ["word", "repeat"]),
        ("pass" + "s" * 60 + "staple", ["word", "repeat", "word"]),
        ("asdfghjkl", ["walk"]),
        ("staplezxcvbnQ#m", ["word", "walk", "brute"]),
    ],
)
def test_patterns_are_recognised(value, kinds):
    assert [segment.kind for segment in ESTIMATOR.segmentation(value)] == kinds


def test_peak_memory_is_bounded_for_long_values():
    value = random.Random(0).randbytes(10_000).hex()
    tracemalloc.start()
    bits = ESTIMATOR.bits(value)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bits > 3 * len(value) and peak_bytes < 100 * len(value)


def test_repeating_a_long_unit_adds_few_bits():
    unit = random.Random(1).randbytes(2000).hex()
    assert ESTIMATOR.bits(unit * 4) == pytest.approx(ESTIMATOR.bits(unit) + 3)


def test_assignment_span_includes_name_but_cost_uses_only_value(spark, tmp_path):
    text = f'😀 Token = "{HEX}" passwd=short api_key:AKIAABCDEFGH1234'
    documents(spark, {1: text}).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = jobs.document_secrets(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:43,hex:11:43,assign:58:82,access:66:82"
    assert row[1:5] == (2, 1, 1, hashlib.sha256(row.spans.encode()).hexdigest())
    assert [span.value_start for span in row.secrets] == [11, 11, 66, 66]
    assert row.secrets[0].guess_bits == row.secrets[1].guess_bits
