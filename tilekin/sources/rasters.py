"""Extract the image from a delivered zip archive and decode its pixel data."""

import io
import lzma
import math
import re
import struct
import zipfile
import zlib
from collections.abc import Callable

import numpy as np

Decoder = Callable[[bytes], np.ndarray]

_READ_CHUNK_BYTES = 2**18
_DECIMAL_PATTERN = re.compile(rb"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")

# Exceptions that the zip and TIFF readers raise on corrupt input. MemoryError is deliberately excluded.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Tag numbers and integer field types from the TIFF 6.0 specification.
_TIFF_TAGS = {
    256: "width",
    257: "height",
    258: "bits",
    259: "compression",
    273: "strip_offsets",
    277: "channels",
    278: "strip_height",
    279: "strip_sizes",
    284: "planar",
}
_INTEGER_TYPES = {1: "B", 3: "H", 4: "I"}


class UnusableFileError(ValueError):
    """Raised when a file cannot be decoded into a scene. The message is the status shown in reports."""


def first_member(archive: bytes | None, suffix: str = ".tif") -> tuple[str, bytearray]:
    """Return the name and CRC-checked content of the first member, in archive order, ending in `suffix`."""
    if archive is None:
        raise UnusableFileError("no_bytes")
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive))
    except _CORRUPT_FILE_ERRORS as error:
        raise UnusableFileError("bad_zip") from error
    member = next((m for m in zip_file.infolist() if m.filename.endswith(suffix)), None)
    if member is None:
        raise UnusableFileError("no_tif")
    return member.filename, _extract_member(zip_file, member)


def read_world_file(archive: bytes, image_name: str) -> list[float] | None:
    """Return the six affine parameters in an image's `.tfw` file, or None if it is missing, corrupt or malformed.

    They are the easting and northing steps per column, the same per row, and the first pixel's centre.
    """
    zip_file = zipfile.ZipFile(io.BytesIO(archive))
    name = f"{image_name.removesuffix('.tif')}.tfw"
    try:
        tokens = _extract_member(
            zip_file, next(m for m in zip_file.infolist() if m.filename == name)
        ).split(None, 6)
    except (StopIteration, UnusableFileError):
        return None
    params = [
        float(token) if _DECIMAL_PATTERN.fullmatch(token) else math.nan
        for token in tokens
    ]
    return params if len(params) == 6 and all(map(math.isfinite, params)) else None


def decode_image(content: bytes, decoder: Decoder | None = None) -> np.ndarray:
    """Decode an image file into a uint8 array of shape (height, width, channels).

    Uncompressed, pixel-interleaved TIFFs are read directly. Any other format requires a `decoder` from
    an imaging library.
    """
    try:
        image = np.atleast_3d((decoder or _read_plain_tiff)(content))
    except UnusableFileError:
        raise
    except _CORRUPT_FILE_ERRORS as error:
        raise UnusableFileError("bad_tif") from error
    if image.dtype != np.uint8:
        raise UnusableFileError("bad_channels")
    return np.ascontiguousarray(image)


def _extract_member(zip_file: zipfile.ZipFile, member: zipfile.ZipInfo) -> bytearray:
    content = bytearray()
    try:
        with zip_file.open(member) as stream:
            while chunk := stream.read(_READ_CHUNK_BYTES):
                content += chunk
    except _CORRUPT_FILE_ERRORS as error:
        raise UnusableFileError("bad_member") from error
    return content


def _read_plain_tiff(content: bytes) -> np.ndarray:
    tags = {"bits": (1,), "compression": (1,), "channels": (1,), "planar": (1,)}
    tags.update(_read_tiff_tags(content))
    (height,), (width,), (channels,) = tags["height"], tags["width"], tags["channels"]
    if tags["compression"] != (1,) or (tags["planar"] != (1,) and channels > 1):
        raise ValueError("compressed and planar TIFFs need a decoder")

    bits_per_sample = (
        tags["bits"] * channels if len(tags["bits"]) == 1 else tags["bits"]
    )
    bytes_per_row = (width * sum(bits_per_sample) + 7) // 8
    (strip_height,) = tags.get("strip_height", (height,))
    strip_count = math.ceil(height / strip_height) if height else 1
    starts = np.array(tags["strip_offsets"][:strip_count], np.int64).reshape(
        strip_count
    )
    if bytes_per_row * height > len(content):
        raise ValueError("the file is too short for its image")
    expected_sizes = (
        np.minimum(strip_height, height - strip_height * np.arange(strip_count))
        * bytes_per_row
    )
    declared_sizes = np.array(
        tags.get("strip_sizes", expected_sizes)[:strip_count]
    ).reshape(strip_count)
    ends = starts + expected_sizes
    if np.any(declared_sizes < expected_sizes) or np.any(ends > len(content)):
        raise ValueError("a strip is cut short")
    if set(bits_per_sample) != {8}:
        raise UnusableFileError("bad_channels")

    samples = np.frombuffer(content, np.uint8)
    if np.array_equal(starts[1:], ends[:-1]):
        pixels = samples[starts[0] : ends[-1]]
    else:
        pixels = np.concatenate(
            [samples[start:end] for start, end in zip(starts, ends)]
        )
    return pixels.reshape(height, width, channels)


def _read_tiff_tags(content: bytes) -> dict[str, tuple[int, ...]]:
    byte_order = {b"II*\0": "<", b"MM\0*": ">"}[bytes(content[:4])]
    (ifd_offset,) = struct.unpack_from(f"{byte_order}I", content, 4)
    (entry_count,) = struct.unpack_from(f"{byte_order}H", content, ifd_offset)
    entries, _next_ifd_offset = struct.unpack_from(
        f"{12 * entry_count}s4s", content, ifd_offset + 2
    )
    tags = {}
    for tag, field_type, count, value_or_offset in struct.iter_unpack(
        f"{byte_order}HHI4s", entries
    ):
        if tag in _TIFF_TAGS:
            value_format = f"{byte_order}{count}{_INTEGER_TYPES[field_type]}"
            if struct.calcsize(value_format) <= len(value_or_offset):
                tags[_TIFF_TAGS[tag]] = struct.unpack_from(
                    value_format, value_or_offset
                )
            else:
                (offset,) = struct.unpack(f"{byte_order}I", value_or_offset)
                tags[_TIFF_TAGS[tag]] = struct.unpack_from(
                    value_format, content, offset
                )
    return tags
