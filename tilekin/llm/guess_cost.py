"""Estimate how hard a value is to guess from its minimum-cost segmentation into common password patterns.

Costs are in bits (log2 of the number of guesses), so the costs of consecutive segments are additive
(Wheeler, USENIX Security 2016). Words, keyboard walks and repeated units may have any length.
"""

import functools
import itertools
import math
import re
from array import array
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Well-known weak passwords and common placeholder words, most likely first.
WEAK_WORDS = """
    password 123456 secret changeme admin test example your my token key api here xxx none null true false
    undefined redacted hidden placeholder dummy sample default insert enter value string user name root
    letmein welcome login pass access auth private new old empty required optional invalid incorrect
    expired missing foo bar abc qwerty iloveyou monkey dragon master sunshine princess football
""".split()

# US keyboard rows, unshifted and shifted, and the mapping from leetspeak characters to letters.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
LEET_SUBSTITUTIONS = {
    "4": "a",
    "@": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "5": "s",
    "$": "s",
    "7": "t",
}

MIN_WORD_LENGTH = 3

_KEY_POSITIONS = {
    key: (row, column)
    for rows in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = ((0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1))
_ADJACENT_KEYS = {
    (key, other_key): step
    for (key, (row, column)), (other_key, other_pos) in itertools.permutations(
        _KEY_POSITIONS.items(), 2
    )
    if (step := (other_pos[0] - row, other_pos[1] - column)) in _ADJACENT_KEY_OFFSETS
}

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = "(?:3[01]|[12][0-9]|0?[1-9])"
_DATE_ORDERS = (
    (_YEAR, _MONTH, _DAY),
    (_DAY, _MONTH, f"(?:{_YEAR}|[0-9]{{2}})"),
    (_MONTH, _DAY, f"(?:{_YEAR}|[0-9]{{2}})"),
)
_DATE = re.compile(
    "|".join(rf"{a}([-./_]?){b}\{n}{c}" for n, (a, b, c) in enumerate(_DATE_ORDERS, 1))
)
# Dates are between four and ten characters long.
_DATE_LIKE = re.compile(r"[0-9][-./_0-9]{3,9}")

_PATTERN_CHOICE_BITS = 1.0
_SHIFTED_KEYS = "".join(SHIFTED_KEYBOARD_ROWS)
_WEAK_RANKS = {word: rank for rank, word in enumerate(WEAK_WORDS, 1)}
_EPSILON_BITS = 1e-9


class Segment(NamedTuple):
    """A span of a value matched as a `word`, `date`, `repeat`, keyboard `walk` or by `brute` force."""

    kind: str
    start: int
    end: int
    bits: float


class _Repetition(NamedTuple):
    """A maximal substring that contains its shortest unit, of `period` characters, at least twice."""

    start: int
    end: int
    period: int


class _CandidateStarts(list):
    """Start offsets and accumulated costs of the walks or repeats that can end at the current position.

    The length cost is concave, so a start that costs more than an earlier one can be pruned permanently.
    """

    def cheapest(self, end: int, step: int) -> tuple[int, float]:
        """Return the best start and its cost, including log2 of the number of steps from it to `end`."""
        bits, best = min(
            (bits + math.log2((end - start) // step), i)
            for i, (start, bits) in enumerate(self)
        )
        del self[best + 1 :]
        return self[best][0], bits + _PATTERN_CHOICE_BITS


def normalized_variants(value: str) -> list[str]:
    """Return the lowercased value, followed by its leetspeak-decoded form if that differs."""
    lowered = "".join(character.lower()[0] for character in value)
    return list(
        dict.fromkeys([lowered, lowered.translate(str.maketrans(LEET_SUBSTITUTIONS))])
    )


class GuessCostEstimator:
    """Estimate guess costs using the weak passwords plus optional `ranks` for words of 3 or more letters."""

    def __init__(self, ranks: Mapping[str, int] | None = None) -> None:
        custom_ranks = {
            word: min(rank, _WEAK_RANKS.get(word, rank))
            for word, rank in (ranks or {}).items()
        }
        self._ranks = _WEAK_RANKS | custom_ranks
        self._lengths = {}
        for word in self._ranks:
            self._lengths.setdefault(word[:MIN_WORD_LENGTH], set()).add(len(word))

    def bits(self, value: str) -> float:
        """Return the cost of the minimum-cost segmentation, or 0 for an empty value."""
        return sum(segment.bits for segment in self.segmentation(value))

    def segmentation(self, value: str) -> list[Segment]:
        """Return the segments that cover `value` at the minimum total cost.

        A repeat's cost depends on its unit and count, and a long unit has too many rotations to score them
        all. Units therefore start with a lower bound and are scored lazily, once a best segmentation uses them.
        """
        repetitions = _find_repetitions(value)
        unit_bits = {}
        cached_bits = functools.cache(self.bits)
        while True:
            segments, underestimated = (
                self._cheapest(value, repetitions, unit_bits),
                False,
            )
            for segment, period in (entry for entry in segments if entry[1]):
                unit_bits[segment.start, period] = bits = cached_bits(
                    value[segment.start : segment.start + period]
                )
                bits += (
                    math.log2((segment.end - segment.start) // period)
                    + _PATTERN_CHOICE_BITS
                )
                underestimated |= bits > segment.bits + _EPSILON_BITS * len(value)
            if not underestimated:
                return [segment for segment, _ in segments]
            del segments

    def _cheapest(
        self, value: str, repetitions: list, unit_bits: dict
    ) -> list[tuple[Segment, int]]:
        """Return the minimum-cost segments, each with its period (0 unless a repeat), using linear memory."""
        num_positions = len(value) + 1
        min_cost = array("d", [math.inf]) * num_positions
        kinds = [""] * num_positions
        starts = array("q", [0]) * num_positions
        periods = array("q", [0]) * num_positions
        min_cost[0], variants, pending, active = (
            0.0,
            normalized_variants(value),
            sorted(repetitions, reverse=True),
            {},
        )

        def update_best(
            kind: str, start: int, end: int, total: float, period: int = 0
        ) -> None:
            if total < min_cost[end]:
                min_cost[end], starts[end], kinds[end], periods[end] = (
                    total,
                    start,
                    kind,
                    period,
                )

        for pos, walk in enumerate(_find_keyboard_walks(value, min_cost)):
            for segment in (
                *self._words(value, variants, pos),
                *_find_dates(value, pos),
            ):
                update_best(*segment[:3], min_cost[pos] + segment.bits)
            end = pos + 1
            update_best("brute", pos, end, min_cost[pos] + _character_bits(value[pos]))
            if walk:
                update_best("walk", walk[0], end, walk[1])

            while pending and pending[-1].start == pos:
                active[pending.pop()] = {}
            for (repeat_start, repeat_end, period), candidates_by_phase in list(
                active.items()
            ):
                if (start := end - 2 * period) >= repeat_start:
                    # The minimum cost up to the end of the first unit is a lower bound until the unit is scored.
                    unit_cost = unit_bits.get((start, period))
                    bits = (
                        min_cost[start + period]
                        if unit_cost is None
                        else min_cost[start] + unit_cost
                    )
                    candidates = candidates_by_phase.setdefault(
                        start % period, _CandidateStarts()
                    )
                    candidates.append((start, bits))
                    start, total = candidates.cheapest(end, period)
                    update_best("repeat", start, end, total, period)
                if end == repeat_end:
                    del active[repeat_start, repeat_end, period]

        segments, end = [], len(value)
        while end:
            start = starts[end]
            while kinds[start] == kinds[end] == "brute":
                start = starts[start]
            segments.append(
                (
                    Segment(kinds[end], start, end, min_cost[end] - min_cost[start]),
                    periods[end],
                )
            )
            end = start
        return segments[::-1]

    def _words(self, value: str, variants: list[str], start: int) -> Iterator[Segment]:
        for variant in variants:
            for length in self._lengths.get(
                variant[start : start + MIN_WORD_LENGTH], ()
            ):
                end = start + length
                if end <= len(value) and (word := variant[start:end]) in self._ranks:
                    substitutions = sum(
                        a != b for a, b in zip(word, variants[0][start:end])
                    )
                    bits = (
                        math.log2(self._ranks[word])
                        + substitutions
                        + _capitalization_bits(value[start:end])
                    )
                    yield _pattern_segment("word", start, end, bits)


def _pattern_segment(kind: str, start: int, end: int, bits: float) -> Segment:
    return Segment(kind, start, end, bits + _PATTERN_CHOICE_BITS)


def _character_bits(character: str) -> float:
    """Return the brute-force cost of the character's class: separator, digit, lowercase letter or other."""
    if character in "-_. ":
        return math.log2(4)
    return math.log2(10 if character.isdigit() else 26 if character.islower() else 52)


def _capitalization_bits(word: str) -> int:
    num_uppercase = sum(map(str.isupper, word))
    return (
        min(num_uppercase, 1) if word.isupper() or word[1:].islower() else num_uppercase
    )


def _find_dates(value: str, start: int) -> Iterator[Segment]:
    if candidate := _DATE_LIKE.match(value, start):
        if re.match(_YEAR, candidate[0]):
            yield _pattern_segment("date", start, start + 4, math.log2(100))
        for end in range(start + 4, candidate.end() + 1):
            if date := _DATE.fullmatch(value, start, end):
                yield _pattern_segment(
                    "date",
                    start,
                    end,
                    math.log2(365 * 100) + (0 if date[0].isdigit() else 2),
                )


def _find_keyboard_walks(
    value: str, min_cost: array
) -> Iterator[tuple[int, float] | None]:
    """For each character, yield the start and total cost of the best keyboard walk ending there, or None.

    A walk is three or more adjacent keys. Its cost covers the first key, the length and each change of
    direction or shift state. `min_cost` must be final up to a character before the generator reaches it.
    """
    candidates = _CandidateStarts()
    cumulative_bits = [0.0, 0.0]
    steps = [None, None]
    for pos in range(len(value)):
        steps = [
            steps[1],
            _ADJACENT_KEYS.get((value[pos - 1], value[pos])) if pos else None,
        ]
        shift_changed = (value[pos - 1] in _SHIFTED_KEYS) != (
            value[pos] in _SHIFTED_KEYS
        )
        if None in steps:
            candidates.clear()
            cumulative_bits = [0.0, shift_changed]
            yield None
            continue
        # `cumulative_bits` totals the turn and shift costs so far, excluding and including the last step's shift.
        first_step_bits = math.log2(len(_KEY_POSITIONS) * len(_ADJACENT_KEY_OFFSETS))
        candidates.append(
            (pos - 2, min_cost[pos - 2] + first_step_bits - cumulative_bits[0])
        )
        bits_after_turn = cumulative_bits[1] + math.log2(len(_ADJACENT_KEY_OFFSETS)) * (
            steps[0] != steps[1]
        )
        cumulative_bits = [bits_after_turn, bits_after_turn + shift_changed]
        start, bits = candidates.cheapest(pos - 1, 1)
        yield start, bits + cumulative_bits[1]


def _find_repetitions(value: str) -> list[_Repetition]:
    """Find all maximal repetitions.

    Each one repeats a character whose index is a multiple of its period, so only those indices are checked.
    """
    repetitions, long_repetitions = [], []
    for period in range(1, len(value) // 2 + 1):
        long_repetitions = [
            rep for rep in long_repetitions if rep.end - rep.start >= 2 * period
        ]
        divisor_repetitions = (
            rep for rep in long_repetitions if period % rep.period == 0
        )
        covered = {
            pos
            for a, b, _ in divisor_repetitions
            for pos in range(a + -a % period, b - period, period)
        }
        end = 0
        for pos in range(0, len(value) - period, period):
            if (
                value[pos] == value[pos + period]
                and pos + period >= end
                and pos not in covered
            ):
                start = pos - _periodic_match_length(value, pos, period, -1)
                end = pos + period + _periodic_match_length(value, pos, period, 1)
                if end - start >= 2 * period:
                    repetitions.append(_Repetition(start, end, period))
                    long_repetitions.append(repetitions[-1])
    return repetitions


def _periodic_match_length(value: str, pos: int, period: int, direction: int) -> int:
    """Count the consecutive characters from `pos`, forwards or backwards, that recur `period` positions later."""
    max_length = pos if direction < 0 else len(value) - period - pos
    length = 0
    stride = 1
    while stride := min(stride, max_length - length):
        start = pos + length if direction > 0 else pos - length - stride
        if (
            value[start : start + stride]
            == value[start + period : start + period + stride]
        ):
            length, stride = length + stride, 2 * stride
        else:
            stride //= 2
    return length
