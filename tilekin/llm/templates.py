"""Convert texts to templates: token sequences in which numbers, units and names are typed slots."""

import enum
import unicodedata
from functools import cached_property
from typing import NamedTuple

import numpy as np
import regex

from tilekin.llm.words import HASH_MULTIPLIER, Characters, Words, mix64, split_words

# English and Chinese number words, and common units of measurement, time and money.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen half twice thrice 零 一 二 两 三 四 五 六 七 八 九 十 百 千 万
""".split()
UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso acre hectare degree watt volt joule
""".split()
UNIT_SPELLINGS = """
    mm cm m km inch inches foot feet ft yd mg g kg oz lb lbs ml l sec min hr hrs mph kph percent yen usd eur
""".split()

# Characters that act as operators between numbers, join the parts of a number or name, or end a sentence.
OPERATORS = "+-−*×/÷^=<>"
NUMBER_JOINERS = ".,"
NAME_JOINERS = " -'’"
SENTENCE_TERMINATORS = ".?!:\n。？！："

_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_SEPARATOR, _LETTER, _DIGIT, _SOLITARY = range(4)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class SlotType(enum.IntEnum):
    """The type of a token in a template."""

    LITERAL = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


class MaskingMode(enum.IntEnum):
    """Which tokens are masked as slots: none, numbers and units, or those plus runs of capitalised words.

    `QUANTITIES` is invariant to case changes, and `NAMES` is invariant to name substitutions.
    """

    VERBATIM = 0
    QUANTITIES = 1
    NAMES = 2


class Tokens(NamedTuple):
    """The tokens of a batch of texts: case-folded hashes (`values`), types (`slots`) and text indices (`owners`).

    A token is a word, a number such as "1,250.5" or "twenty-five", an operator between two numbers, or one
    character of a script written without spaces. Digits and letters are split even with no space between
    them. All other punctuation is ignored, except to record whether a token starts a sentence (`opens`) or
    is `joined` to the previous token.
    """

    values: np.ndarray
    slots: np.ndarray
    owners: np.ndarray
    opens: np.ndarray
    joined: np.ndarray


class Template:
    """Tokens under one masking mode. Template token i spans input tokens `edges[i]` up to `edges[i + 1]`."""

    def __init__(self, tokens: Tokens, reading: MaskingMode) -> None:
        max_slot_type = {
            MaskingMode.VERBATIM: SlotType.LITERAL,
            MaskingMode.QUANTITIES: SlotType.UNIT,
        }.get(reading, SlotType.NAME)
        slots = tokens.slots * (tokens.slots <= max_slot_type)
        starts = np.flatnonzero(
            ~(_and_with_previous(slots == SlotType.NAME) & tokens.joined)
        )
        self.reading = reading
        self.edges = np.append(starts, len(slots))
        self.values = np.add.reduceat(tokens.values, starts)
        self.slots = slots[starts]
        self.owners = tokens.owners[starts]
        self.opens = np.append(tokens.opens[starts], True)
        self.literals_before = np.cumulative_sum(
            self.slots == SlotType.LITERAL, include_initial=True
        )

    def windows(
        self, width: int, min_literals: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each window of `width` tokens, extended to hold `min_literals` literals."""
        starts = np.arange(len(self.slots))
        ends = starts + width
        if min_literals:
            literal_indices = np.append(
                np.flatnonzero(self.slots == SlotType.LITERAL),
                [len(starts)] * min_literals,
            )
            ends = np.maximum(
                ends, literal_indices[self.literals_before[:-1] + min_literals - 1] + 1
            )
        in_bounds = (ends <= len(starts)) & (
            self.owners.take(ends - 1, mode="clip") == self.owners
        )
        return starts[in_bounds], ends[in_bounds]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each window, representing slots by their type. Hashes differ between masking modes."""
        prefix_sums, inverse_powers = self._running_hash
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
            + np.uint64(self.reading)
        ).view(np.int64)

    def slots_in(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened indices of each window's slot tokens, and each window's offset into them."""
        slot_starts, slot_ends = (
            boundary - self.literals_before[boundary] for boundary in (starts, ends)
        )
        offsets = np.cumulative_sum(slot_ends - slot_starts, include_initial=True)
        slot_indices = np.arange(offsets[-1]) + np.repeat(
            slot_starts - offsets[:-1], slot_ends - slot_starts
        )
        return np.flatnonzero(self.slots)[slot_indices], offsets

    @cached_property
    def _running_hash(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.slots), base))
            for base in (HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
        )
        placeholders = mix64(np.arange(len(SlotType), dtype=np.uint64))[self.slots]
        terms = (
            np.where(self.slots == SlotType.LITERAL, self.values, placeholders) * powers
        )
        return np.cumulative_sum(terms, include_initial=True), inverse_powers


class Canonicaliser:
    """Tokenizes texts using configurable vocabularies of number words and units."""

    def __init__(
        self, number_words: list[str] | None = None, units: list[str] | None = None
    ) -> None:
        if units is None:
            units = [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS), *UNIT_SPELLINGS]
        self._numbers = _hash_words(
            NUMBER_WORDS if number_words is None else number_words
        )
        self._units = _hash_words(units)

    def __call__(self, texts: list[str]) -> Tokens:
        characters = Characters.of(texts)
        words = _words(characters)
        first_chars = characters._replace(codes=characters.codes[words.starts])
        is_digits = first_chars.each(str.isdigit)
        text_indices = words.owners()
        slots = np.where(
            first_chars.each(str.isupper), SlotType.NAME, SlotType.LITERAL
        ).astype(np.int8)
        slots[_fast_isin(words.hashes, self._units)] = SlotType.UNIT
        slots[_fast_isin(words.hashes, self._numbers) | is_digits] = SlotType.NUMBER

        separators = _TokenSeparators(
            characters, words, np.diff(text_indices, prepend=-1) == 0
        )
        starts_sentence = ~separators.within_text | (
            separators.first_of(SENTENCE_TERMINATORS) > 0
        )
        tokens = Tokens(
            words.hashes,
            slots,
            text_indices,
            starts_sentence,
            separators.are_one_of(NAME_JOINERS),
        )
        after_number = (
            _and_with_previous(slots == SlotType.NUMBER) & separators.within_text
        )
        return (
            _merge_numbers_and_operators(tokens, separators, after_number, is_digits)
            if after_number.any()
            else tokens
        )


class _TokenSeparators:
    """The separator characters between each word and the previous one."""

    def __init__(
        self, characters: Characters, words: Words, within_text: np.ndarray
    ) -> None:
        self._characters = characters
        self.within_text = within_text
        self._starts = np.append(0, words.ends)[:-1]
        self._ends = words.starts

    def are_one_of(self, chars: str) -> np.ndarray:
        is_match = np.isin(self._characters.codes[self._starts], list(map(ord, chars)))
        return is_match & (self._ends - self._starts == 1) & self.within_text

    def first_of(self, chars: str) -> np.ndarray:
        """Return the code point of the first of `chars` found in each separator, or 0 if there is none."""
        codes = self._characters.codes
        match_indices = np.append(
            np.flatnonzero(self._characters.each(chars.__contains__)), len(codes) - 1
        )
        first_matches = match_indices[np.searchsorted(match_indices, self._starts)]
        return codes[first_matches] * (first_matches < self._ends)


def _merge_numbers_and_operators(
    tokens: Tokens,
    separators: _TokenSeparators,
    after_number: np.ndarray,
    is_digits: np.ndarray,
) -> Tokens:
    """Merge the parts of each number into one token, and insert tokens for operators between numbers."""
    operators = separators.first_of(OPERATORS) * (
        after_number & (is_digits | ~separators.are_one_of("-"))
    )
    is_continuation = np.where(
        is_digits,
        _and_with_previous(is_digits) & separators.are_one_of(NUMBER_JOINERS),
        operators == 0,
    )
    starts = np.flatnonzero(~(after_number & is_continuation))
    # Weight parts by position so that 1.2 and 2.1 hash differently.
    positions = np.arange(len(operators)) - np.repeat(
        starts, np.diff(starts, append=len(operators))
    )
    values = np.add.reduceat(
        tokens.values * (2 * positions + 1).astype(np.uint64), starts
    )
    merged = Tokens(values, *(column[starts] for column in tokens[1:]))

    insert_indices = np.flatnonzero(operators[starts])
    operator_hashes = mix64(operators[starts[insert_indices]].astype(np.uint64))
    operator_tokens = Tokens(
        operator_hashes,
        SlotType.LITERAL,
        merged.owners[insert_indices],
        opens=False,
        joined=False,
    )
    return Tokens(
        *(
            np.insert(column, insert_indices, new_values)
            for column, new_values in zip(merged, operator_tokens)
        )
    )


def _and_with_previous(flags: np.ndarray) -> np.ndarray:
    """Return a mask that is true where both a token and the previous token are flagged."""
    return flags & np.append(False, flags)[:-1]


def _words(characters: Characters) -> Words:
    char_classes = characters.each(_classify_character, np.int8)
    is_boundary = (np.diff(char_classes, prepend=np.int8(_SEPARATOR)) != 0) | (
        char_classes == _SOLITARY
    )
    return split_words(
        characters, char_classes != _SEPARATOR, str.casefold, is_boundary
    )


def _classify_character(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if not character.isalnum() and not unicodedata.category(character).startswith("M"):
        return _SEPARATOR
    return (
        _SOLITARY
        if not character.isascii() and regex.match(_UNSPACED_SCRIPT_PATTERN, character)
        else _LETTER
    )


def _hash_words(words: list[str]) -> np.ndarray:
    return _words(Characters.of([" ".join(words)])).hashes


def _fast_isin(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Compute `np.isin` for a small set of `known_hashes`, prefiltering on the low 16 bits for speed."""
    low_bits_lookup = np.zeros(2**16, bool)
    low_bits_lookup[known_hashes.astype(np.uint16)] = True
    is_match = low_bits_lookup[hashes.astype(np.uint16)]
    is_match[is_match] = np.isin(hashes[is_match], known_hashes)
    return is_match
