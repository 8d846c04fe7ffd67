"""Shingle sets and their parity sketches.

Shingles are 64-bit hashes, and a sketch is an array of blocks into which they are XORed. Shingles shared
by two sets cancel out, so each block or bit that differs between two sketches implies at least one shingle
in the symmetric difference: the Hamming distance is a lower bound on its size. There are two sketch types:

- `compute_block_keys` XORs full hashes into 64-bit blocks, which rarely collide and serve as join keys;
- `compute_bit_sketches` flips one bit per shingle, which gives a tight bound in little space.

Only sketches of equal length are comparable, so each power-of-two size band has its own sketch length.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tilekin.llm.words import (
    HASH_MULTIPLIER,
    Characters,
    mix64,
    split_words,
    hash_windows,
)

# The low bits of a block key store its size band.
BAND_MASK = 63

_SEPARATORS = " \t\n\v\f\r"
_BITS_PER_DIFFERENCE = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if the Jaccard similarity of their `words`-word shingles is at least `threshold`.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `words` words
    forms a single shingle; a text with no words has no shingles and never matches.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        ratio = Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        object.__setattr__(self, "_ratio", ratio)

    def allowed_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        numerator, denominator = self._ratio
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def bands(self, size: int) -> list[tuple[int, int]]:
        """Return the size bands in which a set must be compared, each with its maximum allowed difference.

        A pair is compared in the band of its larger set.
        """
        numerator, denominator = self._ratio
        max_size = size * denominator // numerator
        band_range = range(size.bit_length(), max_size.bit_length() + 1) if size else ()
        return [
            (band, self.allowed_difference(size, min(max_size, 2**band - 1)))
            for band in band_range
        ]

    def blocks(self, band: int, slack: float) -> int:
        """Return a band's sketch length in blocks: `slack` times the minimum the pigeonhole principle requires."""
        return math.ceil(
            slack * (self.allowed_difference(2**band - 1, 2**band - 1) + 1)
        )

    def shingle_sets(self, texts: list[str]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        characters = Characters.of(texts)
        in_word = characters.each(lambda char: char not in _SEPARATORS)
        words = split_words(
            characters, in_word, lambda char: char.lower() if char.isascii() else char
        )
        window_hashes = hash_windows(words.hashes, self.words)
        offsets = words.bounds.tolist()
        sets = []
        for start, end in zip(offsets, offsets[1:]):
            if end - start < self.words:
                sets.append(hash_windows(words.hashes[start:end], max(end - start, 1)))
                continue
            shingles = np.sort(window_hashes[start : end - self.words + 1])
            is_duplicate = shingles[1:] == shingles[:-1]
            sets.append(
                np.delete(shingles, is_duplicate.nonzero()[0])
                if is_duplicate.any()
                else shingles
            )
        return sets


def compute_block_keys(
    shingle_sets: list[np.ndarray], bands: np.ndarray, block_counts: list[int]
) -> np.ndarray:
    """Return the concatenated sketch blocks of all sets, as join keys that also encode band and block position."""
    if not shingle_sets:
        return np.empty(0, np.int64)
    sizes = [len(shingles) for shingles in shingle_sets]
    offsets = np.cumsum(block_counts) - block_counts
    shingles = np.concatenate(shingle_sets)
    high_bits = (shingles >> np.uint64(34)).astype(np.int64)
    block_indices = (high_bits * np.repeat(block_counts, sizes) >> 30) + np.repeat(
        offsets, sizes
    )

    keys = mix64(
        (np.arange(sum(block_counts)) - np.repeat(offsets, block_counts)).astype(
            np.uint64
        )
    )
    block_starts = np.flatnonzero(np.diff(block_indices, prepend=-1))
    keys[block_indices[block_starts]] ^= np.bitwise_xor.reduceat(
        shingles * HASH_MULTIPLIER, block_starts
    )
    return keys.view(np.int64) & ~BAND_MASK | np.repeat(bands, block_counts)


def compute_bit_sketches(
    shingle_sets: list[np.ndarray], max_difference: int
) -> np.ndarray:
    """Return one row of 64-bit words per set, long enough to measure differences up to `max_difference`.

    The length is a power of two, so any two sketches can be compared after shortening one with `fold_sketch`.
    """
    num_bits = max(2 ** (_BITS_PER_DIFFERENCE * max_difference).bit_length(), 64)
    flip_counts = (
        np.bincount(
            (shingles % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
        )
        for shingles in shingle_sets
    )
    return np.stack([np.packbits(counts & 1) for counts in flip_counts]).view(np.uint64)


def fold_sketch(sketch: np.ndarray, num_words: int) -> np.ndarray:
    """XOR-fold a bit sketch down to `num_words` 64-bit words, giving the same set's sketch at that length."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, num_words))


def symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles that are in exactly one of two sorted sets. `right` must not be empty."""
    intersection_size = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return len(left) + len(right) - 2 * intersection_size
