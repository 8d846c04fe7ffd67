"""Token counting for full documents using published tokenizer vocabularies."""

import base64
import functools
import hashlib
import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tilekin.llm.corpus import (
    release_memory,
    batch_slices,
    iter_text_batches,
    text_or_empty,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Match the pieces SPLIT_PATTERN produces for long whitespace runs, which overflow tiktoken's regex stack.
_LONG_WHITESPACE_LENGTH = 4096
_LONG_WHITESPACE_PATTERN = rf"(?<!\p{{White_Space}})(\p{{White_Space}}{{{_LONG_WHITESPACE_LENGTH},}})(?!\P{{White_Space}})"

_BATCH_BYTES = 2**20
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_BYTES = 24

TokenCountFn = Callable[[pa.Array], np.ndarray]


class Tokenizer(NamedTuple):
    """A vocabulary file: tiktoken ranks (`.tiktoken`), a tokenizers model (`.json`) or SentencePiece.

    The content is serialized with each task, so executors do not need access to the file.
    """

    file_name: str
    content: bytes

    @staticmethod
    def load(
        file_name: str = DEFAULT_VOCABULARY, directory: str | None = None
    ) -> "Tokenizer":
        """Load a vocabulary from `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "."), file_name)
        if path.suffix not in (".tiktoken", ".json", ".model"):
            raise ValueError(f"{path.name} is not a known kind of vocabulary")
        return Tokenizer(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The vocabulary name and content hash, used to keep counts from different versions separate."""
        return f"{Path(self.file_name).stem}@{hashlib.sha256(self.content).hexdigest()[:8]}"

    def token_count(self) -> Column:
        """Return the token count of each row's `text`, or 0 if null. Special tokens count as plain text.

        The count is exact regardless of the length of the text or of its words and whitespace runs.
        """

        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = self._counter()
            for texts in batches:
                yield pa.array(counter(texts), pa.int64())
            del counter
            release_memory()

        return arrow_udf(count_tokens, "bigint")(text_or_empty())

    def _counter(self) -> TokenCountFn:
        if self.file_name.endswith(".tiktoken"):
            lines = map(bytes.split, self.content.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            return _CachingPieceCounter(
                _make_per_text_counter(_make_bpe_encoder(ranks))
            )
        if self.file_name.endswith(".json"):
            model = tokenizers.Tokenizer.from_buffer(self.content)
            model.encode_special_tokens = True
            model.no_truncation()
            model.no_padding()
            return _make_per_text_counter(
                lambda text: model.encode(text, add_special_tokens=False)
            )
        return _make_per_text_counter(
            sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        )


def _make_bpe_encoder(ranks: dict[bytes, int]) -> Callable[[str], list]:
    @functools.cache
    def get_encoder(pattern: str) -> Callable[[str], list]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    def encode(text: str) -> list:
        if len(text) < _LONG_WHITESPACE_LENGTH:
            return get_encoder(SPLIT_PATTERN)(text)
        segments = zip(
            regex.split(_LONG_WHITESPACE_PATTERN, text),
            itertools.cycle([SPLIT_PATTERN, r"\s+"]),
        )
        return [
            token
            for segment, pattern in segments
            for token in get_encoder(pattern)(segment)
        ]

    return encode


def _make_per_text_counter(encode: Callable[[str], list]) -> TokenCountFn:
    def count_tokens(texts: pa.Array) -> np.ndarray:
        return np.array(
            [
                len(encode(text))
                for _, batch in iter_text_batches(texts)
                for text in batch
            ],
            np.int64,
        )

    return count_tokens


class _CachingPieceCounter:
    """Counts tokens per pre-tokenized piece, with a bounded cache of the counts for short pieces."""

    def __init__(self, count_pieces: TokenCountFn) -> None:
        self._count_pieces = count_pieces
        self._known = pa.array([], pa.large_binary())
        self._known_counts = np.empty(0, np.int64)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        texts = texts.cast(pa.large_binary())
        return np.concatenate(
            [self._count_run(texts[rows]) for rows in batch_slices(texts, _BATCH_BYTES)]
        )

    def _count_run(self, texts: pa.Array) -> np.ndarray:
        pieces, text_offsets = _pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        counts = self._look_up(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()]
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[text_offsets])

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        counts = np.full(len(pieces), -1)
        counts[piece_indices[piece_indices >= 0]] = self._known_counts[
            piece_indices >= 0
        ]
        cache_misses = counts < 0
        counts[cache_misses] = self._count_pieces(pieces.filter(cache_misses))
        if len(self._known) < _MAX_CACHED_PIECES:
            cache_misses &= (
                pc.binary_length(pieces).to_numpy() <= _MAX_CACHED_PIECE_BYTES
            )
            self._known = pa.concat_arrays([self._known, pieces.filter(cache_misses)])
            self._known_counts = np.concatenate(
                [self._known_counts, counts[cache_misses]]
            )
        return counts


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts only at `SPLIT_PATTERN` boundaries. Return the pieces and each text's offset into them."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    text_bytes = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_visible_ascii = (text_bytes > 0x20) & (text_bytes < 0x7F)
    is_space = text_bytes == 0x20
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = is_visible_ascii[:-1] & (
        is_space[1:] | (text_bytes[1:] == 0x0A)
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible_ascii[1:]
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(splits), pa.py_buffer(text_bytes)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, buffers
    ), np.searchsorted(splits, offsets)
