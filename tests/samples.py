"""Small sample images and tables for the tests. All data, including the corrupt files, is synthetic."""

import io
import struct
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", "UTC")
FEATURES_TYPE = pa.list_(pa.int8())
TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TABLE_SCHEMAS = {
    "scene_archives": dict(
        file_path=TEXT, modified_at=TIMESTAMP, file_size=LONG, file_bytes=pa.binary()
    ),
    "raster_tiles": dict(
        tile_id=TEXT,
        scene_id=TEXT,
        tile_no=INT,
        height=INT,
        width=INT,
        channels=INT,
        pixels=pa.binary(),
    ),
    "tile_pixels": dict(tile_id=TEXT, y=INT, x=INT, r=INT, g=INT, b=INT, ir=INT),
    "tile_vectors": dict(
        tile_id=TEXT, scene_id=TEXT, features=FEATURES_TYPE, created_at=TIMESTAMP
    ),
    "vector_updates": dict(
        update_id=LONG,
        tile_id=TEXT,
        scene_id=TEXT,
        is_delete=pa.bool_(),
        features=FEATURES_TYPE,
        changed_at=TIMESTAMP,
    ),
    "search_requests": dict(request_id=LONG, tile_id=TEXT, requested_at=TIMESTAMP),
    "tile_pairs": dict(probe_id=TEXT, candidate_id=TEXT),
    "probe_tiles": dict(tile_id=TEXT, remark=TEXT),
    "lsh_configs": dict(config_id=LONG, band_count=INT, bucket_count=INT),
    "embeddings": dict(vec_id=LONG, embedding=pa.list_(pa.float32()), label=INT),
}
TABLE_SCHEMAS |= {
    "survey_archives": TABLE_SCHEMAS["scene_archives"],
    "survey_probes": TABLE_SCHEMAS["probe_tiles"],
}
EDGE_CASE_FILE_NAMES = [
    "_hidden.zip",
    ".dot.zip",
    "a:b %41+[x]*.zip",
    "北区" * 60 + ".zip",
    "a b+c.ZIP",
    "",
]


def day(offset: float) -> datetime:
    """Return the UTC timestamp `offset` days after the start of 2025."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def make_image(seed: int, height: int, width: int, channels: int = 4) -> np.ndarray:
    """Generate an image of random 5 x 5 pixel patches with a small amount of per-pixel noise."""
    rng = np.random.default_rng(seed)
    patches = rng.integers(
        0, 253, (height // 5 + 1, width // 5 + 1, channels), np.uint8
    )
    upsampled = patches.repeat(5, axis=0).repeat(5, axis=1)[:height, :width]
    return upsampled + rng.integers(0, 4, upsampled.shape, np.uint8)


def tiff(
    pixels: np.ndarray, order: str = "<", strip_height: int = 0, compression: int = 1
) -> bytes:
    """Encode pixels as an uncompressed TIFF with the image file directory (IFD) after the strips."""
    height, width, channels = pixels.shape
    strip_height = strip_height or height
    strips = [
        pixels[top : top + strip_height].tobytes()
        for top in range(0, height, strip_height)
    ]
    strip_sizes = [len(strip) for strip in strips]
    fields = {
        256: ("I", [width]),
        257: ("I", [height]),
        258: ("H", [8 * pixels.itemsize] * channels),
        259: ("H", [compression]),
        262: ("H", [2]),
        273: ("I", np.cumsum([8, *strip_sizes[:-1]]).tolist()),
        277: ("H", [channels]),
        278: ("I", [strip_height]),
        279: ("I", strip_sizes),
    }
    body, ifd_entries = b"".join(strips), b""
    for tag, (type_code, values) in fields.items():
        value = struct.pack(f"{order}{len(values)}{type_code}", *values)
        if len(value) > 4:
            body, value = body + value, struct.pack(f"{order}I", 8 + len(body))
        ifd_entries += struct.pack(
            f"{order}HHI4s", tag, 3 if type_code == "H" else 4, len(values), value
        )
    header = (b"II" if order == "<" else b"MM") + struct.pack(
        f"{order}HI", 42, 8 + len(body)
    )
    return (
        header + body + struct.pack(f"{order}H", len(fields)) + ifd_entries + bytes(4)
    )


def make_zip(members: dict[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a zip file containing the members in the given order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method, compresslevel=1) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def archive(pixels: np.ndarray, **tiff_options) -> bytes:
    """Build a scene archive containing a sidecar file followed by a TIFF image."""
    return make_zip(
        {"notes.txt": b"side file", "images/scene.tif": tiff(pixels, **tiff_options)}
    )


def make_corrupt_archives() -> dict[str, tuple[bytes | None, str]]:
    """Return invalid archives as a mapping of file name to (content, expected status)."""
    pixels = make_image(1, 250, 250)
    bad_checksum_zip = bytearray(
        make_zip({"scene.tif": tiff(pixels)}, zipfile.ZIP_STORED)
    )
    bad_checksum_zip[500] ^= 1
    return {
        "null.zip": (None, "no_bytes"),
        "empty.zip": (b"", "bad_zip"),
        "text.txt": (b"not an archive", "bad_zip"),
        "cut.zip": (archive(pixels)[:-30], "bad_zip"),
        "upper.zip": (
            make_zip({"a.TIF": tiff(pixels), "b.tiff": tiff(pixels)}),
            "no_tif",
        ),
        "checksum.zip": (bytes(bad_checksum_zip), "bad_member"),
        "cut-image.zip": (
            make_zip({"a.tif": tiff(pixels)[:-20], "b.tif": tiff(pixels)}),
            "bad_tif",
        ),
        "no-image.zip": (make_zip({"a.tif": b"plain words"}), "bad_tif"),
        "three.zip": (archive(pixels[..., :3]), "bad_channels"),
        "deep.zip": (archive(pixels.astype("<u2")), "bad_channels"),
        "odd.zip": (archive(make_image(2, 101, 100)), "bad_size"),
        "coarse.zip": (archive(make_image(2, 255, 260)), "bad_size"),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        pq.write_table(
            table, data_dir / f"{name}.parquet", row_group_size=len(rows) // 4 + 1
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables, with every kind of edge-case row and one hot key per table."""
    rng = np.random.default_rng(seed)
    catalog = _make_catalog_rows(rng)
    catalog_ids = [row[0] for row in catalog]
    query_ids = [
        *catalog_ids,
        None,
        "",
        "unknown",
        catalog_ids[0].upper(),
        f"{catalog_ids[0]} ",
        "new-0",
        "new-1",
    ]

    def sample_tile_id() -> str | None:
        return (
            query_ids[rng.integers(len(query_ids))] if rng.random() < 0.7 else "chain-0"
        )

    requests = [
        (request_id, sample_tile_id(), day(280 + int(rng.integers(40))))
        for request_id in range(150)
    ]
    probe_ids = [
        *(
            f"{scene}-{tile_no}"
            for scene in ("a.zip", "big.zip", "flat.zip")
            for tile_no in (0, 1, 18)
        ),
        *(f"{name}-3" for name in EDGE_CASE_FILE_NAMES),
        *("t-0", "t-2", "t-flat", "t-one", "t-cut", "p-0", "p-strip", "p-gap"),
        *("chain-0", "chain-7", "field0-1", "water-0", "copy0-0", "near-1", "bad-0"),
        *("chain-0", None, "", "CHAIN-0"),
    ]
    survey_probe_ids = [
        "first.zip-6",
        "first.zip-6",
        "tilted.zip-12",
        "unplaced.zip-6",
        "flat.zip-0",
        "",
        None,
    ]
    embeddings = (rng.normal(size=(60, 64)) * np.arange(64) + 1000).tolist()
    embeddings += [
        None,
        [],
        [1.0] * 63,
        *([bad] + [1.0] * 63 for bad in (None, np.nan, np.inf)),
    ]
    lsh_configs = [
        (4, 135),
        (4, 135),
        (3, 7),
        (1, None),
        (16, None),
        (128, 1),
        (12, 5000),
        (5, None),
    ]
    lsh_configs += [(0, 135), (None, 50), (4, 0), (129, 135), (4, -1)]
    return {
        "scene_archives": _deliveries(),
        "survey_archives": _make_survey_rows(),
        "survey_probes": [(tile_id, None) for tile_id in survey_probe_ids],
        "raster_tiles": _make_packed_tile_rows(),
        "tile_pixels": _make_pixel_rows(rng),
        "tile_vectors": catalog + catalog[::9] + catalog[:1] * 20,
        "vector_updates": _make_update_rows(rng, catalog),
        "search_requests": requests + requests[::7],
        "tile_pairs": [(sample_tile_id(), sample_tile_id()) for _ in range(400)],
        "probe_tiles": [(tile_id, None) for tile_id in probe_ids],
        "lsh_configs": [
            (config_id, *config) for config_id, config in enumerate(lsh_configs)
        ],
        "embeddings": [(vec_id, values, 0) for vec_id, values in enumerate(embeddings)],
    }


def make_tiny_tables() -> dict[str, list[tuple]]:
    """Generate tables with fewer distinct rows than the number of components, clusters or neighbours."""
    first, second = np.random.default_rng(3).integers(-1, 2, (2, 4900)).tolist()
    flat_archive = archive(np.full((500, 500, 4), 9, np.uint8))
    return {
        "scene_archives": [("/in/flat.zip", day(200), len(flat_archive), flat_archive)],
        "survey_archives": [
            ("/in/flat.zip", day(200), len(flat_archive), flat_archive)
        ],
        "survey_probes": [("flat.zip-0", None)],
        "raster_tiles": [("t-0", "t", 0, 50, 50, 4, make_image(0, 50, 50).tobytes())],
        "tile_pixels": image_to_pixel_rows("p-0", make_image(0, 50, 50)),
        "tile_vectors": [
            (f"v-{n}", "v", v, day(1)) for n, v in enumerate([first, first, second])
        ],
        "vector_updates": [(n, f"v-{n}", "v", True, None, day(300)) for n in range(3)],
        "search_requests": [(0, "v-0", day(299)), (1, "v-0", day(300))],
        "tile_pairs": [("v-0", "v-2")],
        "probe_tiles": [
            (tile_id, None) for tile_id in ("flat.zip-0", "t-0", "p-0", "v-0")
        ],
        "lsh_configs": [(1, 4, 135)],
        "embeddings": [(0, [0.1] * 64, 0)],
    }


def image_to_pixel_rows(tile_id: str, pixels: np.ndarray) -> list[tuple]:
    """Convert an image to `tile_pixels` rows, one per pixel."""
    return [
        (tile_id, y, x, *pixels[y, x].tolist()) for y, x in np.ndindex(pixels.shape[:2])
    ]


def _deliveries() -> list[tuple]:
    scene = make_image(10, 250, 250)
    edited = make_image(10, 250, 250)
    edited[::50, ::50] ^= 0x80
    files = [
        ("/in/1/a.zip", 10, archive(make_image(11, 500, 500))),
        ("/in/1/a.zip", 100, b"broken in between"),
        ("/in/2/a.zip", 200, archive(scene, order=">", strip_height=7)),
        ("/in/1/a.zip", 200, archive(edited)),
        (
            "/in/1/a-copy.zip",
            20,
            make_zip({"first.tif": tiff(scene), "also.tif": tiff(edited)}),
        ),
        ("/in/1/edited.zip", 181, archive(edited)),
        ("/in/1/big.zip", 30, archive(make_image(12, 1000, 1500), strip_height=64)),
        ("/in/1/flat.zip", 40, archive(np.full((500, 1000, 4), 77, np.uint8))),
        ("/in/1/spoiled.zip", 250, b"newest and broken"),
        ("/in/1/spoiled.zip", 50, archive(make_image(13, 250, 250))),
        ("/in/1/mended.zip", 60, None),
        ("/in/1/mended.zip", 260, archive(make_image(14, 250, 500))),
        *(
            ("/in/sheet.zip", 300 - 20 * n, archive(make_image(20 + n // 2, 250, 250)))
            for n in range(12)
        ),
        *(
            (f"/in/3/{name}", 70, archive(make_image(len(name), 250, 250)))
            for name in EDGE_CASE_FILE_NAMES
        ),
        *(
            (f"/in/4/{name}", 190, content)
            for name, (content, _) in make_corrupt_archives().items()
        ),
    ]
    rows = [
        (path, day(day_offset), len(content or b""), content)
        for path, day_offset, content in files
    ]
    return rows + rows[:10]


def _make_survey_rows() -> list[tuple]:
    """Generate `survey_archives` rows covering a 750 x 750 metre map sheet and its neighbours."""
    baseline = make_image(60, 250, 250)
    changed = make_image(60, 250, 250)
    changed[60:80] = make_image(61, 20, 250)

    def make_survey_zip(
        pixels: np.ndarray,
        east: float = 0,
        north: float = 0,
        affine: tuple = (3, 0, 0, -3),
    ) -> bytes:
        world_file = "\n".join(map(str, (*affine, 1000.1 + east, -300.7 + north)))
        return make_zip({"scene.tif": tiff(pixels), "scene.tfw": world_file.encode()})

    files = [
        ("first.zip", 10, make_survey_zip(baseline)),
        ("twin.zip", 10, make_survey_zip(changed)),
        ("again.zip", 5, make_survey_zip(baseline, 9000)),
        ("again.zip", 20, make_survey_zip(changed)),
        ("beside.zip", 20, make_survey_zip(make_image(62, 250, 250), 750)),
        ("shifted.zip", 30, make_survey_zip(np.roll(baseline, 50, axis=1), -150)),
        ("halfway.zip", 40, make_survey_zip(changed, 75, 75)),
        ("tilted.zip", 50, make_survey_zip(baseline, affine=(2.99, 0.2, 0.2, -2.99))),
        ("south-up.zip", 60, make_survey_zip(baseline[::-1], 0, -747, (3, 0, 0, 3))),
        (
            "fine.zip",
            70,
            make_survey_zip(make_image(63, 500, 500), affine=(0.3, 0, 0, -0.3)),
        ),
        (
            "overview.zip",
            1,
            make_survey_zip(make_image(64, 250, 250), -3000, 3000, (30, 0, 0, -30)),
        ),
        ("millimetres.zip", 2, make_survey_zip(baseline, affine=(3000, 0, 0, -3000))),
        ("degrees.zip", 3, make_survey_zip(baseline, affine=(2.7e-5, 0, 0, -2.7e-5))),
        ("elsewhere.zip", 80, make_survey_zip(baseline, 4e6, -4e6)),
        ("flat.zip", 90, make_survey_zip(np.full((250, 250, 4), 9, np.uint8), 4, -3)),
        *(
            (
                f"off-{n}.zip",
                100 + n // 2,
                make_survey_zip(changed, 3 * n - 5, 4 - 2 * n),
            )
            for n in range(4)
        ),
        ("unplaced.zip", 110, archive(baseline)),
        ("pointlike.zip", 110, make_survey_zip(baseline, affine=(0, 0, 0, -3))),
        ("malformed.zip", 110, make_survey_zip(baseline, affine=(3, 0, 0))),
        ("cut.zip", 110, make_survey_zip(baseline)[:-40]),
        ("odd.zip", 110, make_survey_zip(make_image(65, 255, 255))),
    ]
    rows = [
        (f"/survey/{name}", day(day_offset), len(content), content)
        for name, day_offset, content in files
    ]
    return rows + rows[:3]


def _make_packed_tile_rows() -> list[tuple]:
    near_duplicate = make_image(30, 50, 50)
    near_duplicate[0, 0] ^= 0x80
    images = {
        "0": make_image(30, 50, 50),
        "1": make_image(30, 50, 50),
        "2": near_duplicate,
        "oblong": make_image(31, 100, 150),
        "flat": np.full((50, 50, 4), 255, np.uint8),
        "one": np.array([[[100, 100, 100, 29]]], np.uint8),
        "odd": make_image(32, 51, 50),
        **{f"more{n}": make_image(40 + n, 50, 100) for n in range(12)},
    }
    rows = [
        (f"t-{name}", "t", 0, *pixels.shape, pixels.tobytes())
        for name, pixels in images.items()
    ]
    malformed_tiles = {
        "null": (50, 50, 4, None),
        "cut": (50, 50, 4, bytes(9999)),
        "empty": (0, 0, 4, b""),
        "negative": (-50, -50, 4, bytes(10000)),
        "huge": (2**31 - 48, 2**31 - 48, 4, b""),
        "no-height": (None, 50, 4, bytes(10000)),
        "no-channels": (50, 50, None, bytes(10000)),
        "three": (50, 50, 3, bytes(7500)),
    }
    rows += [(f"t-{name}", "t", 0, *fields) for name, fields in malformed_tiles.items()]
    return rows + rows[::3] + rows[:1] * 8


def _make_pixel_rows(rng: np.random.Generator) -> list[tuple]:
    complete_rows = [
        *image_to_pixel_rows("p-0", make_image(50, 50, 50)),
        *image_to_pixel_rows("p-1", make_image(50, 50, 50)),
        *image_to_pixel_rows("p-2", make_image(51, 100, 50)),
        *image_to_pixel_rows("p-strip", make_image(52, 50, 350)),
        *image_to_pixel_rows("p-odd", make_image(53, 20, 33)),
    ]
    gap_rows = image_to_pixel_rows("p-gap", make_image(54, 50, 50))
    shifted_rows = [
        (t, y - 10, x, *rest)
        for t, y, x, *rest in image_to_pixel_rows("p-shifted", make_image(55, 60, 50))
    ]
    rows = [
        *complete_rows,
        *complete_rows[100:400],
        *gap_rows[:777],
        *gap_rows[778:],
        gap_rows[776],
        *shifted_rows[:1000],
        *shifted_rows[1500:],
        *image_to_pixel_rows("p-null", make_image(56, 50, 50))[3:],
        ("p-null", 0, 0, None, 1, 1, 1),
        ("p-null", 0, 1, 2**31 - 1, 2**31 - 1, 1, 1),
        ("p-null", 0, 2, 1, 1, 1, -1),
        ("p-negative", -3, -11, 100, 100, 100, 29),
        ("p-far", 2**31 - 1, 2**31 - 1, 255, 255, 255, 255),
        ("p-far", -(2**31), -(2**31), 256, 0, 0, 0),
    ]
    is_late = rng.random(len(rows)) < 0.01
    return [rows[index] for index in np.argsort(is_late, kind="stable")]


def _perturb_features(
    rng: np.random.Generator, vector: np.ndarray, start: int, count: int
) -> np.ndarray:
    """Return a copy of `vector` with `count` features changed in the half that begins at `start`."""
    perturbed = vector.copy()
    indices = start + rng.choice(2450, count, replace=False)
    perturbed[indices] = (perturbed[indices] + 2) % 3 - 1
    return perturbed


def _make_catalog_rows(rng: np.random.Generator) -> list[tuple]:
    image = make_image(30, 50, 50).astype(int)
    intensities = (image[..., :3].sum(axis=2) / 3 * (image[..., 3] / 100)).astype(int)
    gradients = np.append(np.diff(intensities), np.diff(intensities, axis=0))
    latent_factors = rng.normal(size=(12, 4900)) * np.linspace(2, 0.7, 12)[:, None]
    base_vectors = (
        rng.normal(size=(70, 12)) @ latent_factors + rng.normal(size=(70, 4900)) * 3
    )
    base_vectors = np.sign(base_vectors).astype(int) * (np.abs(base_vectors) > 2)
    chain = [base_vectors[0]]
    for step in range(11):
        chain.append(_perturb_features(rng, chain[-1], step % 2 * 2450, 60))

    vectors = {
        **{f"chain-{n}": vector for n, vector in enumerate(chain)},
        **{
            f"field{n % 3}-{n // 3}": vector
            for n, vector in enumerate(base_vectors[3:20])
        },
        **{f"mosaic-{n}": vector for n, vector in enumerate(base_vectors[20:])},
        **{f"copy{n % 4}-{n // 4}": base_vectors[1] for n in range(26)},
        **{
            f"near-{n}": _perturb_features(rng, base_vectors[1], 0, 1 + n % 3)
            for n in range(10)
        },
        **{f"water-{n}": np.zeros(4900, int) for n in range(12)},
        "Île-0": np.sign(gradients) * (np.abs(gradients) > 1),
        "￮-0": base_vectors[2],
        "\U0001f30d-0": base_vectors[2],
    }
    features_by_tile = {tile_id: vector.tolist() for tile_id, vector in vectors.items()}
    malformed = [
        None,
        [],
        [0] * 2450,
        [1] * 9800,
        [None, 2] + [0] * 4898,
        [2] + [0] * 4899,
    ]
    malformed += [[None] * 4900, [None] + [1] * 4899, [-128] * 4900]
    features_by_tile |= {f"bad-{n}": features for n, features in enumerate(malformed)}
    return [
        (tile_id, tile_id.rpartition("-")[0], features, day(int(rng.integers(30))))
        for tile_id, features in features_by_tile.items()
    ]


def _make_update_rows(rng: np.random.Generator, catalog: list[tuple]) -> list[tuple]:
    target_ids = (
        [row[0] for row in catalog[::6]]
        + ["new-0", "new-1", "bad-1"]
        + ["chain-0"] * 10
    )
    rows = []
    for update_id in range(90):
        is_delete = bool(rng.random() < 0.3)
        features = (
            None
            if is_delete and update_id % 2
            else catalog[rng.integers(len(catalog))][2]
        )
        changed_at = day(
            280 + int(rng.integers(40)) - (1e-9 if update_id % 5 == 0 else 0)
        )
        rows.append(
            (
                update_id,
                target_ids[rng.integers(len(target_ids))],
                "feed",
                is_delete,
                features,
                changed_at,
            )
        )
    return rows + rows[::8]
