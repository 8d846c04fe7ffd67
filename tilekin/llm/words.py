"""Vectorized word tokenization and hashing of words and n-grams for batches of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Characters(NamedTuple):
    """A batch of texts as a flat array of code points, with a newline after each text."""

    codes: np.ndarray
    bounds: np.ndarray
    alphabet: np.ndarray

    @staticmethod
    def of(texts: list[str]) -> "Characters":
        codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return Characters(codes, bounds, np.flatnonzero(np.bincount(codes)))

    def each(self, func: Callable[[str], int], dtype: type = bool) -> np.ndarray:
        """Map `func` over all characters, calling it only once per distinct character."""
        return self.spread(
            np.array([func(chr(code)) for code in self.alphabet.tolist()], dtype)
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Look up each character's value in `values`, which is aligned with `alphabet`."""
        lookup_table = np.zeros(self.alphabet[-1] + 1, values.dtype)
        lookup_table[self.alphabet] = values
        return lookup_table[self.codes]


class Words(NamedTuple):
    """The words in a batch of texts. The words of text i are at indices `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(
    characters: Characters,
    word_mask: np.ndarray,
    normalize: Callable[[str], str],
    split_mask: np.ndarray | bool = False,
) -> Words:
    """Split texts into contiguous runs of `word_mask` characters, with a 64-bit hash of each normalized word.

    Words are also split before every character flagged in `split_mask`.
    """
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False) | split_mask)
    start_indices = np.flatnonzero(word_mask[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    lengths = ends - starts
    word_offsets = np.cumsum(lengths) - lengths

    normalized = np.array(
        [ord(normalize(chr(code))[0]) for code in characters.alphabet.tolist()],
        np.uint64,
    )
    char_hashes = characters.spread(mix64(normalized))[word_mask]
    positions = np.arange(len(char_hashes)) - np.repeat(word_offsets, lengths)
    char_hashes *= (
        mix64(~np.arange(lengths.max(initial=0), dtype=np.uint64)) | np.uint64(1)
    )[positions]
    hashes = mix64(np.add.reduceat(char_hashes, word_offsets))
    return Words(hashes, starts, ends, np.searchsorted(starts, characters.bounds))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of `window_size` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined ^= combined >> np.uint64(32)
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + HASH_MULTIPLIER
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))
