"""Locality-sensitive hashing (LSH) of feature vectors into signatures, bands and buckets.

A signature is a string of `0` and `1`, so a band is a substring that can be used as a grouping or join key.
All numbers are encoded as little-endian signed 64-bit integers before MD5 hashing.
"""

from collections.abc import Callable, Sequence
from functools import partial
from hashlib import md5, shake_256
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    conv,
    expr,
    lit,
    regexp_extract_all,
    split,
    transform,
)

from tilekin.functions import arrow
from tilekin.functions.vectors import as_matrix

# Default index parameters: bits per signature, bands per signature and buckets per band.
SIGNATURE_BITS = 128
BANDS = 4
BUCKETS = 135

# MD5-based signatures: chunks in default order, short chunks first, or the hex `digest` of the whole vector.
MD5_KINDS = ("chunks", "short_first", "digest")
# "projection" uses the signs of random projections, which are robust to small changes in the vector.
SIGNATURE_KINDS = (*MD5_KINDS, "projection")

_HASHED_AS = np.dtype("<i8")
_ALTERNATE_BYTES = 0x00FF00FF00FF00FF
_MAX_SUBSET_BANDS = 10
# There are 59,049 possible chunks of this size, so precomputing them takes fewer hashes than 500 signatures.
_MAX_LISTED_CHUNK = 10


def chunk_boundaries(length: int, chunks: int, short_first: bool = False) -> np.ndarray:
    """Return the offsets that split `length` features into chunks whose sizes differ by at most one."""
    if not 0 < chunks <= length:
        raise ValueError(f"cannot cut {length} features into {chunks} chunks")
    offsets = np.arange(chunks + 1) * length // chunks
    if short_first:
        offsets[1:] = np.sort(np.diff(offsets)).cumsum()
    return offsets


def sign_matrix(
    features: np.ndarray, chunks: int = SIGNATURE_BITS, short_first: bool = False
) -> pa.Array:
    """Compute the `chunk_signature` of each row of a matrix."""
    byte_offsets = (
        chunk_boundaries(features.shape[1], chunks, short_first) * _HASHED_AS.itemsize
    ).tolist()
    spans = list(map(slice, byte_offsets, byte_offsets[1:]))
    encoded = (row.astype(_HASHED_AS).tobytes() for row in features)
    first_bytes = bytes(
        [md5(data[span]).digest()[0] for data in encoded for span in spans]
    )
    digits = np.frombuffer(first_bytes, np.uint8) % 2 + ord("0")
    return arrow.matrix_to_bytes(digits.reshape(-1, chunks)).cast(pa.string())


def make_lookup_signer(lengths: Sequence[int]) -> Callable[[np.ndarray], pa.Array]:
    """Build a `sign_matrix` equivalent for ternary features (-1, 0, 1) that uses precomputed lookup tables.

    Every possible chunk for the short vector `lengths` is hashed once, and its bit is looked up by reading
    the chunk as a base-3 index. Vectors of other lengths fall back to `sign_matrix`.
    """
    short_lengths = (
        length for length in lengths if length <= _MAX_LISTED_CHUNK * SIGNATURE_BITS
    )
    offsets_by_length = {
        length: chunk_boundaries(length, SIGNATURE_BITS) for length in short_lengths
    }
    lookup_tables = {}
    for size in {
        size for offsets in offsets_by_length.values() for size in np.diff(offsets)
    }:
        all_chunks = np.fromiter(product((-1, 0, 1), repeat=size), (np.int8, (size,)))
        lookup_tables[size] = arrow.bytes_to_matrix(
            sign_matrix(all_chunks, chunks=1)
        ).ravel()

    def sign_with_lookup(features: np.ndarray) -> pa.Array:
        offsets = offsets_by_length.get(features.shape[1])
        if offsets is None:
            return sign_matrix(features)
        sizes = np.diff(offsets)
        digits = np.empty((len(features), SIGNATURE_BITS), np.uint8)
        for size in np.unique(sizes):
            chunks = features[:, offsets[:-1][sizes == size, None] + np.arange(size)]
            digits[:, sizes == size] = lookup_tables[size][
                (chunks + 1) @ 3 ** np.arange(size)[::-1]
            ]
        return arrow.matrix_to_bytes(digits).cast(pa.string())

    return sign_with_lookup


def digest_matrix(features: np.ndarray) -> pa.Array:
    """Compute the `digest` of each row of a matrix."""
    return pa.array([md5(row.astype(_HASHED_AS)).hexdigest() for row in features])


def projection_matrix(features: np.ndarray) -> pa.Array:
    """Compute the random-projection (SimHash) signature of each row, using 128 fixed hyperplanes.

    Two vectors differ in a given bit with probability angle / pi (Charikar, STOC 2002): about 1/8 if 5% of
    their features differ. The hyperplane normals are hash bits mapped to -1 and 1, so they are identical
    in every environment and all sums are exact.
    """
    random_bytes = shake_256(b"hyperplanes").digest(
        features.shape[1] * SIGNATURE_BITS // 8
    )
    normals = (
        np.unpackbits(np.frombuffer(random_bytes, np.uint8)).reshape(-1, SIGNATURE_BITS)
        * np.float32(2)
        - 1
    )
    digits = (features.astype(np.float32) @ normals > 0) + np.uint8(ord("0"))
    return arrow.matrix_to_bytes(digits).cast(pa.string())


def band_codes(signatures: np.ndarray, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary code and the hash of each band in a matrix of signature characters."""
    width = signatures.shape[1] // bands
    bits = np.ascontiguousarray(signatures[:, : bands * width]).reshape(-1, width)
    patterns = arrow.matrix_to_bytes(bits).dictionary_encode()
    distinct_bands = (arrow.bytes_to_matrix(patterns.dictionary) - ord("0")).astype(
        _HASHED_AS
    )
    codes = patterns.indices.to_numpy().reshape(-1, bands)
    return (
        codes,
        np.array([sum(md5(row).digest()) for row in distinct_bands], np.int16)[codes],
    )


def chunk_signature(
    vector: Column | str, chunks: int = SIGNATURE_BITS, short_first: bool = False
) -> Column:
    """Compute a signature with one bit per chunk of the vector: the low bit of the chunk's first MD5 byte.

    Short and long chunks are interleaved unless `short_first` is set. Widening every feature to
    eight bytes dominates the cost, and an Arrow UDF does that faster than string expressions.
    """

    @arrow.arrow_column_udf("string")
    def signature(vectors: pa.Array) -> pa.Array:
        return sign_matrix(as_matrix(vectors), chunks, short_first)

    return signature(vector)


def compute_signature(vector: Column | str, kind: str = "chunks") -> Column:
    """Compute a vector's signature, where `kind` is one of `SIGNATURE_KINDS`."""
    signer = _get_signer(kind)

    @arrow.arrow_column_udf("string", skip_nulls=True)
    def signature(vectors: pa.Array) -> pa.Array:
        return signer(as_matrix(vectors))

    return signature(vector)


def compute_signatures(
    vectors: Column | str, kind: str = "chunks", lengths: Sequence[int] = ()
) -> Column:
    """Apply `compute_signature` to each vector in an array. Passing `lengths` speeds up short vectors."""
    signer = (
        make_lookup_signer(lengths)
        if kind == "chunks" and lengths
        else _get_signer(kind)
    )

    @arrow.arrow_column_udf("array<string>")
    def signatures(vector_lists: pa.Array) -> pa.Array:
        results = [
            signer(as_matrix(row.values)).to_pylist() if row.is_valid else None
            for row in vector_lists
        ]
        return pa.array(results, pa.list_(pa.string()))

    return signatures(vectors)


@arrow.arrow_column_udf("string", skip_nulls=True)
def digest(vectors: pa.Array) -> pa.Array:
    """Compute the hex MD5 of a whole vector, which matches only for exact duplicates."""
    return digest_matrix(as_matrix(vectors))


def digest_bytes(hex_digest: Column | str) -> Column:
    """Convert a hex digest to an array of byte values from 0 to 255."""
    hex_pairs = regexp_extract_all(hex_digest, lit(".."), 0)
    return transform(hex_pairs, lambda pair: conv(pair, 16, 10).cast("smallint"))


def bit_array(bits: Column | str) -> Column:
    """Convert a signature or band to an array of 0s and 1s."""
    return split(bits, "").cast("array<smallint>")


def band_bits(signature: str, bands: str | int = BANDS) -> Column:
    """Split a signature into consecutive bands of equal length, dropping any trailing bits."""
    return expr(_transform_bands_sql(signature, bands, "bits"))


def band_hashes(signature: str, bands: str | int = BANDS) -> Column:
    """Hash each band by summing the 16 unsigned bytes of its MD5."""
    return expr(_transform_bands_sql(signature, bands, _band_hash_sql("bits")))


def band_bucket(bits: str, buckets: int = BUCKETS) -> Column:
    """Return the bucket of a single band."""
    return expr(_bucket_sql(bits, buckets))


def band_buckets(signature: str, bands: int = BANDS, buckets: int = BUCKETS) -> Column:
    """Return the bucket of each band of a signature, in band order."""
    return expr(_transform_bands_sql(signature, bands, _bucket_sql("bits", buckets)))


def bucket_lists(signatures: str) -> Column:
    """Apply `band_buckets` with the default parameters to each signature in an array."""
    return expr(
        f"transform({signatures}, one -> {_transform_bands_sql('one', BANDS, _bucket_sql('bits', BUCKETS))})"
    )


def band_keys(
    signature: str,
    bands: int = BANDS,
    buckets: int | None = BUCKETS,
    kind: str = "chunks",
    multi_probe: bool = False,
) -> Column:
    """Build one join key per band from its index and its bucket or, with `buckets=None`, its encoded bits.

    With `multi_probe`, also include the keys for every single-bit flip of each band.
    """
    if buckets is not None:
        value_sql = _bucket_sql("bits", buckets, kind)
    else:
        value_sql = "conv(bits, 2, 36)" if kind != "digest" and bands > 1 else "bits"
    key_sql = f"concat_ws(':', band, {value_sql})"
    if not multi_probe:
        return expr(_transform_bands_sql(signature, bands, key_sql))
    flip_sql = "overlay(bits, translate(substr(bits, place, 1), '01', '10'), place)"
    probes_sql = (
        f"array(bits) || transform(sequence(1, length(bits)), place -> {flip_sql})"
    )
    keys = _transform_bands_sql(
        signature, bands, f"transform({probes_sql}, bits -> {key_sql})"
    )
    return expr(f"array_distinct(flatten({keys}))")


def band_subsets(keys: str, bands: int = BANDS) -> Column:
    """Return every non-empty subset of a tile's band keys, with its inclusion-exclusion sign.

    The number of tiles that match in *any* band is the signed sum, over these subsets, of the number
    that match in *all* bands of the subset. This counts matches without materialising tile pairs.
    """
    if bands > _MAX_SUBSET_BANDS:
        raise ValueError(f"counting by subsets takes at most {_MAX_SUBSET_BANDS} bands")
    subsets = []
    for mask in range(1, 2**bands):
        subset_keys = ", ".join(
            f"{keys}[{band}]" for band in range(bands) if mask >> band & 1
        )
        sign = 1 if mask.bit_count() % 2 else -1
        subsets.append(
            expr(f"struct(concat_ws(' ', {subset_keys}) AS subset, {sign} AS sign)")
        )
    return array(subsets)


def _get_signer(kind: str) -> Callable[[np.ndarray], pa.Array]:
    signers = {"digest": digest_matrix, "projection": projection_matrix}
    return signers.get(kind) or partial(sign_matrix, short_first=kind == "short_first")


def _transform_bands_sql(signature: str, bands: str | int, value_sql: str) -> str:
    """Build SQL that evaluates `value_sql` for each band. The expression can reference `band` and `bits`."""
    if isinstance(bands, int) and not 1 <= bands <= SIGNATURE_BITS:
        raise ValueError(
            f"the band count must be from 1 to {SIGNATURE_BITS}, not {bands}"
        )
    width = f"int(octet_length({signature}) div {bands})"
    bands_sql = f"transform(sequence(0, {bands} - 1), band -> substr({signature}, band * {width} + 1, {width}))"
    return f"transform({bands_sql}, (bits, band) -> {value_sql})"


def _bucket_sql(bits: str, buckets: int, kind: str = "chunks") -> str:
    if buckets < 1:
        raise ValueError(f"the bucket count must be positive, not {buckets}")
    return f"{_band_hash_sql(bits, kind)} % {buckets}"


def _band_hash_sql(bits: str, kind: str = "chunks") -> str:
    """Build SQL for the byte sum of a band's MD5. In a digest, each value is two hex digits."""
    if kind == "digest":
        encoded = f"unhex(regexp_replace({bits}, '(..)', '$1{'00' * 7}'))"
    else:
        zero, one = (f"string(X'{bit:02}{'00' * 7}')" for bit in (0, 1))
        encoded = f"binary(replace(replace({bits}, '0', {zero}), '1', {one}))"
    halves = ", ".join(
        f"bigint(conv(substr(hashed, {start}, 16), 16, -10))" for start in (1, 17)
    )
    words = f"flatten(transform(array(md5({encoded})), hashed -> array({halves})))"
    # Sum the bytes in four 16-bit lanes at once, then take the result modulo 65535 to add up the lanes.
    lane_sums = f"lanes + (word & {_ALTERNATE_BYTES}) + (shiftrightunsigned(word, 8) & {_ALTERNATE_BYTES})"
    return f"int(aggregate({words}, 0L, (lanes, word) -> {lane_sums}) % 65535)"
