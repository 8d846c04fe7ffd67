"""Brute-force, single-machine reference implementations of every job, independent of the library."""

import hashlib
import io
import itertools
import struct
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timezone
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

WIDTH = 4900


def md5_hex(content) -> str:
    return hashlib.md5(bytes(content)).hexdigest()


def digest(values) -> bytes:
    return hashlib.md5(np.array(values, "<i8").tobytes()).digest()


def signature(features, boundaries=None) -> tuple:
    boundaries = boundaries or [len(features) * i // 128 for i in range(129)]
    return tuple(
        digest(features[a:b])[0] & 1 for a, b in itertools.pairwise(boundaries)
    )


def compute_projection_signs(vectors) -> np.ndarray:
    random_bits = int.from_bytes(hashlib.shake_256(b"hyperplanes").digest(WIDTH * 16))
    normals = np.array(
        [1.0 if bit == "1" else -1.0 for bit in f"{random_bits:0{WIDTH * 128}b}"]
    )
    return np.reshape(vectors, (-1, WIDTH)) @ normals.reshape(WIDTH, 128) > 0


@cache
def keys(bits: tuple, bands: int = 4, buckets: int | None = 135) -> tuple:
    width = len(bits) // bands
    parts = tuple(bits[band * width : (band + 1) * width] for band in range(bands))
    return (
        parts
        if buckets is None
        else tuple(sum(digest(part)) % buckets for part in parts)
    )


def shared(a: tuple, b: tuple, bands: int = 4, buckets: int | None = 135) -> int:
    return sum(x == y for x, y in zip(keys(a, bands, buckets), keys(b, bands, buckets)))


def matches(signatures: dict, bands: int = 4, buckets: int | None = None):
    """Return a lookup function mapping a signature to the set of tiles that match in at least one band."""
    index = defaultdict(set)
    for tile, bits in signatures.items():
        for key in enumerate(keys(bits, bands, buckets)):
            index[key].add(tile)
    return cache(
        lambda bits: set().union(
            *(index[k] for k in enumerate(keys(bits, bands, buckets)))
        )
    )


def differing(a, b) -> int:
    return int((a != b).sum())


def find_connected_groups(vectors: dict, tolerance: int) -> list[tuple]:
    """Return each tile with its connected component's minimum id and size, using all-pairs comparison."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.int8)
    unvisited, rows = set(ids), []
    while unvisited:
        members = [unvisited.pop()]
        for tile in members:
            distances = np.count_nonzero(
                matrix != vectors[tile].astype(np.int8), axis=1
            )
            neighbors = unvisited.intersection(
                ids[i] for i in np.flatnonzero(distances <= tolerance)
            )
            unvisited -= neighbors
            members += neighbors
        rows += [(tile, min(members), len(members)) for tile in members]
    return rows


def compute_intensities(pixels):
    r, g, b, ir = np.moveaxis(pixels.astype(float), -1, 0)
    return np.trunc(((r + g + b) / 3) * (ir / 100)).astype(int)


def compute_grid_means(image, side: int = 50):
    height, width = image.shape
    return image.reshape(side, height // side, side, width // side).sum((1, 3)) / (
        image.size // side**2
    )


def step(diff):
    return np.where(diff > 1, 1, np.where(diff < -1, -1, 0))


def extract_features(image, side: int = 50):
    means = compute_grid_means(image, side)
    return step(np.append(np.diff(means, axis=1), np.diff(means, axis=0)))


def is_valid(features) -> bool:
    return (
        features is not None and len(features) == WIDTH and set(features) <= {-1, 0, 1}
    )


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def area(box) -> float:
    west, east, south, north = box
    return max(east - west, 0) * max(north - south, 0)


def overlap(a, b) -> float:
    intersection = area(
        (max(a[0], b[0]), min(a[1], b[1]), max(a[2], b[2]), min(a[3], b[3]))
    )
    iou = intersection / (area(a) + area(b) - intersection)
    return iou if iou >= 1e-9 else 0.0


def places(boxes: dict) -> dict:
    """Map each tile to the minimum id in its connected component (IoU > 0.5), using all-pairs comparison."""
    unvisited, place_ids = dict(boxes), {}
    while unvisited:
        members = [unvisited.popitem()]
        for _, box in members:
            members += [
                (t, unvisited.pop(t))
                for t in list(unvisited)
                if overlap(box, unvisited[t]) > 0.5
            ]
        place_ids |= dict.fromkeys(dict(members), min(dict(members)))
    return place_ids


def features_by_orientation(features) -> dict:
    """Return a tile's features in each orientation by mirroring and transposing its two gradient grids."""

    def mirror(dx, down):
        return -dx[:, ::-1], down[:, ::-1]

    def transpose(dx, down):
        return down.T, dx.T

    names = "mirrored turned_left transverse half_turn flipped turned_right transposed upright".split()
    grids = (features[:2450].reshape(50, 49), features[2450:].reshape(49, 50))
    variants = {}
    for name, transform in zip(names, itertools.cycle([mirror, transpose])):
        grids = transform(*grids)
        variants[name] = np.append(*grids)
    return variants


def read_tiff(data: bytes):
    byte_order = {b"II": "<", b"MM": ">"}[data[:2]]

    def unpack(fmt, offset):
        return struct.unpack_from(byte_order + fmt, data, offset)

    ifd_offset, tags = unpack("I", 4)[0], {}
    for offset in range(
        ifd_offset + 2, ifd_offset + 2 + 12 * unpack("H", ifd_offset)[0], 12
    ):
        tag, field_type, count, value_offset = unpack("HHII", offset)
        fmt = ("H" if field_type == 3 else "I") * count
        tags[tag] = unpack(
            fmt, offset + 8 if struct.calcsize(fmt) <= 4 else value_offset
        )
    pixel_bytes = b"".join(
        data[offset : offset + size] for offset, size in zip(tags[273], tags[279])
    )
    samples = np.frombuffer(pixel_bytes, f"u{tags[258][0] // 8}")
    return samples.reshape(tags[257][0], tags[256][0], tags[277][0])


class ArchiveVersion:
    """One version of a scene archive, decoded on a best-effort basis."""

    def __init__(self, row: dict):
        self.path = row["file_path"]
        self.time = row["modified_at"]
        self.content = row["file_bytes"]
        self.name = self.path.split("/")[-1]
        self.member = self.pixels = None
        self.status = self._open()

    def _open(self) -> str:
        status = "no_bytes" if self.content is None else "bad_zip"
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.content))
            status = "no_tif"
            name = [name for name in archive.namelist() if name.endswith(".tif")][0]
            status = "bad_member"
            self.member = name, archive.read(name)
            status = "bad_tif"
            pixels = read_tiff(self.member[1])
        except (zipfile.BadZipFile, zlib.error, struct.error, LookupError, ValueError):
            return status
        self.pixels = pixels if pixels.itemsize == 1 else None
        if self.pixels is None or pixels.shape[2] != 4:
            return "bad_channels"
        return "ok" if self.divides(250) else "bad_size"

    def divides(self, size: int) -> bool:
        shape = () if self.pixels is None else self.pixels.shape
        return shape[2:] == (4,) and shape[0] % size == 0 and shape[1] % size == 0

    def tiles(self, size: int | None = None) -> list:
        height, width, _ = self.pixels.shape
        tile_height = size or height // 5
        tile_width = size or width // 5
        origins = itertools.product(
            range(0, height, tile_height), range(0, width, tile_width)
        )
        return [
            (y, x, self.pixels[y : y + tile_height, x : x + tile_width])
            for y, x in origins
        ]

    @cached_property
    def world(self) -> list | None:
        try:
            content = zipfile.ZipFile(io.BytesIO(self.content)).read(
                self.member[0][:-4] + ".tfw"
            )
            coeffs = [float(token) for token in content.split()]
        except (zipfile.BadZipFile, zlib.error, KeyError, ValueError):
            return None
        return (
            coeffs
            if len(coeffs) == 6 and np.isfinite(coeffs).all() and b"_" not in content
            else None
        )

    @cached_property
    def footprints(self) -> list[tuple]:
        """Return each tile's bounding box as (west, east, south, north)."""
        bounds = []
        for top, left, tile in self.tiles():
            ys, xs = (
                (start - 0.5, start + size - 0.5)
                for start, size in zip((top, left), tile.shape)
            )
            a, d, b, e, c, f = self.world or [0] * 6
            east, north = zip(
                *((a * x + b * y + c, d * x + e * y + f) for x in xs for y in ys)
            )
            bounds.append(
                (min(east), max(east), min(north), max(north))
                if self.world
                else (None,) * 4
            )
        return bounds

    @cached_property
    def features(self) -> list:
        valid_tiles = self.tiles() if self.status == "ok" else []
        return [
            extract_features(compute_intensities(tile)) for _, _, tile in valid_tiles
        ]


class SvdSpace:
    """Embedding space computed from an exact SVD of z-scored vectors."""

    def __init__(self, vectors: dict):
        self.ids = list(vectors)
        matrix = np.array(list(vectors.values()) or [np.zeros(WIDTH)], float)
        self.means = matrix.mean(0)
        self.stds = matrix.std(0) * (np.ptp(matrix, axis=0) > 0)
        self.z = self.score(matrix)
        u, sigma, vt = np.linalg.svd(self.z, full_matrices=False)
        self.rank = min(10, int((sigma > 1e-6 * sigma[0]).sum()))
        self.values, self.right = sigma[: self.rank], vt[: self.rank]
        self.matrix = np.pad(u[:, : self.rank], ((0, 0), (0, 10 - self.rank)))
        self.embedding = dict(zip(self.ids, self.matrix))

    def score(self, vectors):
        return (vectors - self.means) / np.where(self.stds > 0, self.stds, np.inf)

    def distance(self, a: str, b: str) -> float:
        return float(np.linalg.norm(self.embedding[a] - self.embedding[b]))

    def distances_from(self, tile: str):
        """Return the distances to all other tiles in ascending order."""
        return np.sort(np.linalg.norm(self.matrix - self.embedding[tile], axis=1))[1:]


class TileCollection:
    """Tile feature vectors and the subset of tiles used as probes."""

    def __init__(self, vectors: dict, listed: set):
        self.vectors = vectors
        self.probes = sorted(listed.intersection(vectors))
        self.signatures = {
            tile: signature(features) for tile, features in vectors.items()
        }

    @cached_property
    def space(self) -> SvdSpace:
        return SvdSpace(self.vectors)

    @cached_property
    def batches(self) -> dict:
        return {tile: i % 46 for i, tile in enumerate(sorted(self.vectors))}

    def spaces(self, group_by_tile: dict) -> dict:
        groups = group_by_key(
            (group_by_tile[tile], (tile, v)) for tile, v in self.vectors.items()
        )
        return {group: SvdSpace(dict(members)) for group, members in groups.items()}

    def candidates(self, bands: int = 4, buckets: int | None = 135) -> dict:
        lookup = matches(self.signatures, bands, buckets)
        return {probe: sorted(lookup(self.signatures[probe])) for probe in self.probes}

    def pairs(self, *lsh_params) -> list:
        return [
            (probe, tile)
            for probe, tiles in self.candidates(*lsh_params).items()
            for tile in tiles
        ]

    def distances(self, *lsh_params) -> list:
        return [(*pair, self.space.distance(*pair)) for pair in self.pairs(*lsh_params)]


class CleanedTables:
    """Validated and deduplicated views of the tables in a data directory."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def once(self, name: str, *key_cols: str) -> list[dict]:
        return list(
            {tuple(row[k] for k in key_cols): row for row in self.rows(name)}.values()
        )

    def holding(self, vectors: dict) -> TileCollection:
        return TileCollection(vectors, self.listed)

    @cached_property
    def listed(self) -> set:
        return {row["tile_id"] for row in self.rows("probe_tiles")}

    @cached_property
    def versions(self) -> list[ArchiveVersion]:
        rows = self.once("scene_archives", "file_path", "modified_at")
        return sorted(
            map(ArchiveVersion, rows), key=lambda version: (version.time, version.path)
        )

    @cached_property
    def current(self) -> list[ArchiveVersion]:
        return list({version.name: version for version in self.versions}.values())

    @cached_property
    def scene_tiles(self) -> list[tuple]:
        return [
            (f"{s.name}-{n}", s, f)
            for s in self.current
            for n, f in enumerate(s.features)
        ]

    @cached_property
    def archives(self) -> TileCollection:
        return self.holding({tile: features for tile, _, features in self.scene_tiles})

    def cut(self, multiple: int, size: int | None) -> list[tuple]:
        scenes = (scene for scene in self.current if scene.divides(multiple))
        return [
            (f"{s.name}-{n}", s.name, n, *t)
            for s in scenes
            for n, t in enumerate(s.tiles(size))
        ]

    def images(self, multiple: int = 1) -> dict:
        return {
            row["tile_id"]: np.frombuffer(row["pixels"], np.uint8).reshape(
                row["height"], -1, 4
            )
            for row in self.rows("raster_tiles")
            if row["channels"] == 4
            and all(
                (row[dim] or 0) > 0 and row[dim] % multiple == 0
                for dim in ("height", "width")
            )
            and len(row["pixels"] or b"") == row["height"] * row["width"] * 4
        }

    @cached_property
    def delivered(self) -> TileCollection:
        return self.holding(
            {
                t: extract_features(compute_intensities(p))
                for t, p in self.images(50).items()
            }
        )

    @cached_property
    def pixels(self) -> dict:
        intensities = defaultdict(dict)
        for tile, y, x, r, g, b, ir in map(dict.values, self.rows("tile_pixels")):
            valid = all(
                sample is not None and 0 <= sample <= 255 for sample in (r, g, b, ir)
            )
            intensities[tile][y, x] = (
                int(((r + g + b) / 3) * (ir / 100)) if valid else None
            )
        return intensities

    @cached_property
    def blocks(self) -> dict:
        intensities = group_by_key(
            ((tile, y // 10, x // 10), intensity)
            for tile, pixels in self.pixels.items()
            for (y, x), intensity in pixels.items()
            if intensity is not None
        )
        return {
            block: (len(values), sum(values) / len(values))
            for block, values in intensities.items()
        }

    @cached_property
    def entries(self) -> dict:
        return {
            row["tile_id"]: row
            for row in self.rows("tile_vectors")
            if is_valid(row["features"])
        }

    @cached_property
    def scene_of(self) -> dict:
        return {tile: row["scene_id"] for tile, row in self.entries.items()}

    @cached_property
    def catalog(self) -> TileCollection:
        return self.holding(
            {tile: np.array(row["features"]) for tile, row in self.entries.items()}
        )

    @cached_property
    def links(self) -> dict:
        """Map each tile with a nonzero feature vector to its LSH matches, including itself."""
        signatures = {
            t: s
            for t, s in self.catalog.signatures.items()
            if self.catalog.vectors[t].any()
        }
        lookup = matches(signatures)
        return {tile: lookup(bits) for tile, bits in signatures.items()}

    def hops_from(self, start: str) -> dict:
        hops, frontier = {}, {start}
        for distance in itertools.takewhile(lambda _: frontier, itertools.count()):
            hops |= dict.fromkeys(frontier, distance)
            frontier = (
                set().union(*(self.links[tile] for tile in frontier)) - hops.keys()
            )
        return hops

    @cached_property
    def changes(self) -> list[dict]:
        rows = self.once("vector_updates", "update_id")
        valid_rows = (
            row for row in rows if row["is_delete"] or is_valid(row["features"])
        )
        return sorted(valid_rows, key=lambda row: (row["changed_at"], row["update_id"]))

    @cached_property
    def arrivals(self) -> list[dict]:
        return [change for change in self.changes if not change["is_delete"]]

    @cached_property
    def merged(self) -> dict:
        rows = self.entries | {change["tile_id"]: change for change in self.changes}
        return {tile: row for tile, row in rows.items() if not row.get("is_delete")}

    @cached_property
    def merged_index(self) -> dict:
        signatures = {
            tile: signature(row["features"]) for tile, row in self.merged.items()
        }
        return {
            (t, band): key
            for t, bits in signatures.items()
            for band, key in enumerate(keys(bits))
        }

    @cached_property
    def settings(self) -> dict:
        rows = map(dict.values, self.rows("lsh_configs"))
        return {
            c: (b, n)
            for c, b, n in rows
            if 1 <= (b or 0) <= 128 and (n is None or n > 0)
        }

    @cached_property
    def requested(self) -> list[str]:
        return sorted(
            {row["tile_id"] for row in self.rows("search_requests")}.intersection(
                self.entries
            )
        )

    @cached_property
    def known_pairs(self) -> set:
        pairs = (tuple(row.values()) for row in self.rows("tile_pairs"))
        return {pair for pair in pairs if all(tile in self.entries for tile in pair)}

    def best_match(self, features, candidates: set) -> tuple:
        scored = (
            (differing(features, self.catalog.vectors[tile]), tile)
            for tile in candidates
        )
        return len(candidates), *min(scored, default=(None, None))[::-1]


class SurveyTables(CleanedTables):
    """Cleaned tables that read the aerial surveys of one area instead of the default archives and probes."""

    def rows(self, name: str) -> list[dict]:
        return super().rows(
            {"scene_archives": "survey_archives", "probe_tiles": "survey_probes"}[name]
        )

    @cached_property
    def located(self) -> dict:
        """Map each georeferenced tile with a nonzero area to its scene and footprint."""
        scenes = (
            scene for scene in self.current if scene.status == "ok" and scene.world
        )
        return {
            f"{s.name}-{n}": (s, box)
            for s in scenes
            for n, box in enumerate(s.footprints)
            if area(box)
        }

    @cached_property
    def place_of(self) -> dict:
        return places({tile: box for tile, (_, box) in self.located.items()})

    def overlapping(self, tile: str) -> list[tuple]:
        scene, box = self.located[tile]
        ious = (
            (t, s.time, overlap(box, other))
            for t, (s, other) in self.located.items()
            if s is not scene
        )
        return [match for match in ious if match[2] > 0]


class ExpectedResults(CleanedTables):
    """Expected output rows, with one method per deterministic job."""

    @cached_property
    def survey(self) -> SurveyTables:
        return SurveyTables(self.data_dir)

    def archive_folder_scan(self):
        return [
            (s.name, len(s.content), md5_hex(s.content))
            for s in self.current
            if s.content
        ]

    def archive_audit(self):
        return [
            (v.path, v.time, v.name, v in self.current, v.status) for v in self.versions
        ]

    def extracted_tiffs(self):
        members = (
            (scene.name, *scene.member) for scene in self.current if scene.member
        )
        return [
            (scene, name, len(content), md5_hex(content))
            for scene, name, content in members
        ]

    def decoded_scenes(self):
        images = ((s.name, s.pixels) for s in self.current if s.pixels is not None)
        return [(name, *p.shape, p.sum((0, 1)), md5_hex(p)) for name, p in images]

    def scene_shapes(self):
        shapes = group_by_key(
            (s.pixels.shape, s.name) for s in self.current if s.pixels is not None
        )
        return [(*shape, len(names), min(names)) for shape, names in shapes.items()]

    def archive_tiles(self):
        return [
            (*ids, *p.shape[:2], p[0, 0], md5_hex(p))
            for *ids, _, _, p in self.cut(5, None)
        ]

    def fixed_size_tiles(self):
        return [
            (*metadata, md5_hex(pixels)) for *metadata, pixels in self.cut(500, 500)
        ]

    def archive_features(self):
        return [
            (tile, scene.name, features) for tile, scene, features in self.scene_tiles
        ]

    def archive_candidates(self):
        signatures = self.archives.signatures
        return [
            (a, b, shared(signatures[a], signatures[b]))
            for a, b in self.archives.pairs()
        ]

    def scene_changes(self):
        valid_versions = group_by_key(
            (v.name, v) for v in self.versions if v.status == "ok"
        )
        return [
            (
                name,
                version_number,
                tile,
                new.time,
                differing(old.features[tile], new.features[tile]),
            )
            for name, versions in valid_versions.items()
            for version_number, (old, new) in enumerate(itertools.pairwise(versions), 2)
            for tile in range(25)
        ]

    def resumed_feature_extraction(self):
        return [
            (
                s.name,
                s.path,
                len(s.features),
                np.count_nonzero(s.features),
                int(np.sum(s.features)),
            )
            for s in self.current
        ]

    def scene_index_upsert(self):
        cutoff = datetime(2025, 7, 1, tzinfo=timezone.utc)
        initial_status = {v.name: v.status for v in self.versions if v.time < cutoff}

        def get_upsert_action(scene):
            if scene.time < cutoff:
                return "kept"
            return "replaced" if initial_status.get(scene.name) == "ok" else "inserted"

        return [
            (tile, s.name, keys(signature(f)), get_upsert_action(s))
            for tile, s, f in self.scene_tiles
        ]

    def stream_archive_features(self):
        return [
            (tile, s.name, s.time, digest(f).hex()) for tile, s, f in self.scene_tiles
        ]

    def probe_corner_pixels(self):
        return [
            (tile, *p[0, 0].tolist())
            for tile, p in self.images().items()
            if tile in self.listed
        ]

    def tile_scan_lines(self):
        return [
            (t, y, bytes(line))
            for t, p in self.images().items()
            for y, line in enumerate(p)
        ]

    def tile_pixel_export(self):
        def checksum(pixels):
            y, x = np.indices(pixels.shape[:2])
            return int(((7 * y + x + 1) * (pixels @ np.array([1, 2, 3, 5]))).sum())

        return [
            (tile, pixels.size // 4, checksum(pixels))
            for tile, pixels in self.images().items()
        ]

    def tile_intensity_grids(self):
        return [
            (t, *p.shape[:2], compute_intensities(p).ravel())
            for t, p in self.images().items()
        ]

    def tile_block_means(self):
        return [
            (
                tile,
                p.shape[0] // 50,
                p.shape[1] // 50,
                compute_grid_means(compute_intensities(p)).ravel(),
            )
            for tile, p in self.images(50).items()
        ]

    def tile_feature_vectors(self):
        scenes = {row["tile_id"]: row["scene_id"] for row in self.rows("raster_tiles")}
        return [
            (tile, scenes[tile], features)
            for tile, features in self.delivered.vectors.items()
        ]

    def pixel_coverage_audit(self):
        counts = Counter(row["tile_id"] for row in self.rows("tile_pixels"))
        rows = []
        for tile, pixels in self.pixels.items():
            height, width = (max(coords) + 1 for coords in zip(*pixels))
            in_bounds = sum(min(pos) >= 0 for pos in pixels)
            invalid = list(pixels.values()).count(None)
            missing = max(height, 0) * max(width, 0) - in_bounds
            ready = not (
                invalid
                or missing
                or in_bounds < len(pixels)
                or height % 50
                or width % 50
            )
            rows.append(
                (
                    tile,
                    height,
                    width,
                    counts[tile] - len(pixels),
                    invalid,
                    missing,
                    ready,
                )
            )
        return rows

    def pixel_intensities(self):
        return [
            (t, *pos, value)
            for t, pixels in self.pixels.items()
            for pos, value in pixels.items()
        ]

    def pixel_block_means(self):
        return [(*block, *stats) for block, stats in self.blocks.items()]

    def pixel_row_differences(self, down=0, right=1):
        return [
            (tile, y, x, int(step(self.blocks[tile, y + down, x + right][1] - mean)))
            for (tile, y, x), (_, mean) in self.blocks.items()
            if (tile, y + down, x + right) in self.blocks
        ]

    def pixel_col_differences(self):
        return self.pixel_row_differences(down=1, right=0)

    def pixel_feature_vectors(self):
        shapes = {row[0]: row[1:3] for row in self.pixel_coverage_audit() if row[-1]}
        return [
            (
                tile,
                extract_features(
                    np.reshape(
                        [self.pixels[tile][pos] for pos in np.ndindex(shape)], shape
                    )
                ),
            )
            for tile, shape in shapes.items()
        ]

    def pixel_subtile_features(self):
        rows = []
        for tile, pixels in self.pixels.items():
            subtiles = {(y // 50, x // 50) for y, x in pixels if min(y, x) >= 0}
            for row, col in subtiles:
                intensities = [
                    pixels.get((50 * row + y, 50 * col + x))
                    for y, x in np.ndindex(50, 50)
                ]
                if None not in intensities:
                    index = row * (1 + max(c for _, c in subtiles)) + col
                    rows.append(
                        (
                            f"{tile}-{index}",
                            extract_features(np.reshape(intensities, (50, 50))),
                        )
                    )
        return rows

    def tile_footprints(self):
        scenes = (scene for scene in self.current if scene.divides(5))
        return [
            (f"{s.name}-{n}", s.name, *bounds)
            for s in scenes
            for n, bounds in enumerate(s.footprints)
        ]

    def ground_changes(self):
        rows, vectors = [], self.survey.archives.vectors
        for tile, (scene, _) in self.survey.located.items():
            overlaps = self.survey.overlapping(tile)
            earlier = [
                (scene.time - ts, t, ts, iou)
                for t, ts, iou in overlaps
                if ts < scene.time
            ]
            best = min((match for match in earlier if match[3] > 0.5), default=None)
            previous = (
                (*best[1:], differing(vectors[tile], vectors[best[1]]))
                if best
                else [None] * 4
            )
            rows.append((tile, len(overlaps), *previous))
        return rows

    def ground_places(self):
        located = self.survey.located
        series = group_by_key(
            (place, (located[t][0].time, t))
            for t, place in self.survey.place_of.items()
        )
        return [
            (tile, place, len(captures), rank)
            for place, captures in series.items()
            for rank, (_, tile) in enumerate(sorted(captures), 1)
        ]

    def probe_coverage(self):
        collection = self.survey.archives
        return [
            (
                probe,
                tile,
                ts,
                iou,
                differing(collection.vectors[probe], collection.vectors[tile]),
            )
            for probe in self.survey.located.keys() & collection.probes
            for tile, ts, iou in self.survey.overlapping(probe)
        ]

    def best_matching_windows(self):
        def squared_distances(grid, probes):
            """Compute the squared distance from each probe to each sliding window, summed row by row."""
            segments = np.lib.stride_tricks.sliding_window_view(
                grid.astype(np.float32), probes.shape[2], 1
            )
            dots = np.tensordot(probes, segments, (2, 2))
            sq_norms = (segments**2).sum(2)
            row_terms = (
                sq_norms[y : y + 201] - 2 * dots[:, y, y : y + 201]
                for y in range(probes.shape[1])
            )
            return sum(row_terms) + (probes**2).sum((1, 2))[:, None, None]

        rows, probes = [], self.archives.probes
        grads = np.array(
            [self.archives.vectors[probe] for probe in probes], np.float32
        ).reshape(-1, 2, 2450)
        for scene in (
            scene for scene in self.current if scene.status == "ok" and probes
        ):
            means = compute_grid_means(compute_intensities(scene.pixels), 250)
            horizontal = squared_distances(
                step(np.diff(means, axis=1)), grads[:, 0].reshape(-1, 50, 49)
            )
            vertical = squared_distances(
                step(np.diff(means, axis=0)), grads[:, 1].reshape(-1, 49, 50)
            )
            for probe, distances in zip(probes, (horizontal + vertical).astype(int)):
                best_pos = np.argwhere(distances == distances.min())[0]
                rows.append(
                    (
                        probe,
                        scene.name,
                        *best_pos,
                        distances.min(),
                        distances[::50, ::50].min(),
                    )
                )
        return rows

    def reduction_fidelity(self):
        space = self.catalog.space
        pairs = [
            (space.ids.index(a), space.ids.index(b))
            for a, b in self.known_pairs
            if a != b
        ]
        if not pairs:
            return []
        (a, b), (u, sigma, _) = np.transpose(pairs), np.linalg.svd(
            space.z, full_matrices=False
        )
        full = np.linalg.norm(space.z[a] - space.z[b], axis=1)
        diffs = u[a, :20] - u[b, :20]
        rows = []
        diffs = diffs * (sigma[:20] > 1e-6 * sigma[0])
        for k in range(1, 21):
            reduced = np.linalg.norm(diffs[:, :k], axis=1)
            retained = ((diffs[:, :k] * sigma[:k]) ** 2).sum()
            correlation = (
                np.corrcoef(full, reduced)[0, 1]
                if min(np.ptp(full), np.ptp(reduced)) > 1e-9
                else None
            )
            rows.append(
                (
                    k,
                    len(pairs),
                    correlation,
                    retained / (full**2).sum() if full.any() else None,
                )
            )
        return rows

    def stream_pixel_blocks(self):
        return [
            (*block, mean)
            for block, (count, mean) in self.blocks.items()
            if count == 100
        ]

    def vector_audit(self):
        def get_status(features):
            if features is None or len(features) != WIDTH:
                return "missing" if features is None else "bad_length"
            if not is_valid(features):
                return "null_value" if None in features else "bad_value"
            return "ok" if any(features) else "flat"

        tiles = group_by_key(
            (row["tile_id"], row["features"]) for row in self.rows("tile_vectors")
        )
        return [
            (
                tile,
                len(vectors),
                None if vectors[0] is None else len(vectors[0]),
                get_status(vectors[0]),
            )
            for tile, vectors in tiles.items()
        ]

    def sorted_tile_catalog(self):
        vectors = self.catalog.vectors
        return [
            (t, n, vectors[t][:3], vectors[t][-3:])
            for n, t in enumerate(sorted(vectors), 1)
        ]

    def feature_stats(self):
        space = self.catalog.space
        stats = enumerate(zip(space.means, space.stds)) if space.ids else []
        return [(pos, len(space.ids), mean, std) for pos, (mean, std) in stats]

    def scene_feature_stats(self):
        spaces = self.catalog.spaces(self.scene_of)
        return [(scene, len(s.ids), s.means, s.stds) for scene, s in spaces.items()]

    def standardized_vectors(self):
        return list(zip(self.catalog.space.ids, self.catalog.space.z))

    def scene_standardized_vectors(self):
        spaces = self.catalog.spaces(self.scene_of)
        return [
            (tile, scene, z)
            for scene, s in spaces.items()
            for tile, z in zip(s.ids, s.z)
        ]

    def chunk_signatures(self):
        return list(self.catalog.signatures.items())

    def short_first_signatures(self):
        boundaries = [*range(0, 3496, 38), *range(3496, WIDTH + 1, 39)]
        return [
            (tile, signature(v, boundaries)) for tile, v in self.catalog.vectors.items()
        ]

    def digest_signatures(self):
        return [(tile, list(digest(v))) for tile, v in self.catalog.vectors.items()]

    def signature_bands(self):
        return [
            (tile, num_bands, band, values)
            for tile, bits in self.catalog.signatures.items()
            for num_bands in (3, 4)
            for band, values in enumerate(keys(bits, num_bands, None))
        ]

    def band_groups(self):
        entries = (row for row in self.signature_bands() if row[1] == 4)
        groups = group_by_key(
            ((band, "".join(map(str, bits))), t) for t, _, band, bits in entries
        )
        return [
            (*band_key, len(tiles), min(tiles)) for band_key, tiles in groups.items()
        ]

    def bucket_index(self):
        return [
            (t, *key)
            for t, s in self.catalog.signatures.items()
            for key in enumerate(keys(s))
        ]

    def stored_index_lookup(self):
        queries = self.delivered.signatures
        index = self.catalog.signatures
        pairs = (
            (p, tile, shared(queries[p], index[tile]))
            for p in self.delivered.probes
            for tile in index
        )
        return [pair for pair in pairs if pair[-1]]

    def bucket_members(self):
        members = group_by_key((entry[1:], entry[0]) for entry in self.bucket_index())
        return [
            (*bucket, len(tiles), sorted(tiles)) for bucket, tiles in members.items()
        ]

    def bucket_member_pages(self):
        return [
            (band, bucket, page, tiles)
            for band, bucket, _, members in self.bucket_members()
            for page, tiles in enumerate(itertools.batched(members, 100))
        ]

    def bucket_member_ranges(self):
        bucket_rows = self.bucket_members()
        return [
            (band, bucket, 0, count, members)
            for band, bucket, count, members in bucket_rows
        ]

    def probe_candidate_ranges(self):
        return [
            (probe, 0, count, members)
            for probe, count, members in self.probe_candidate_sets()
        ]

    def stored_tile_fetch(self):
        scene_by_tile = {
            row["tile_id"]: row["scene_id"] for row in self.rows("raster_tiles")
        }
        images = (
            (tile, pixels)
            for tile, pixels in self.images().items()
            if tile in self.listed
        )
        return [
            (tile, scene_by_tile[tile], *pixels.shape[:2], md5_hex(pixels))
            for tile, pixels in images
        ]

    def probe_buckets(self):
        signatures = self.catalog.signatures

        def count_matches(probe, band, buckets):
            probe_key = keys(signatures[probe], 4, buckets)[band]
            return sum(
                keys(bits, 4, buckets)[band] == probe_key
                for bits in signatures.values()
            )

        return [
            (
                probe,
                band,
                bucket,
                count_matches(probe, band, 135),
                count_matches(probe, band, None),
            )
            for probe in self.catalog.probes
            for band, bucket in enumerate(keys(signatures[probe]))
        ]

    def probe_candidate_sets(self):
        return [
            (probe, len(tiles), tiles)
            for probe, tiles in self.catalog.candidates().items()
        ]

    def candidate_counts(self):
        lookup = matches(self.catalog.signatures, 4, 135)
        counts = {
            tile: len(lookup(bits)) for tile, bits in self.catalog.signatures.items()
        }
        return [(tile, count, 10 <= count <= 30) for tile, count in counts.items()]

    def lsh_tuning(self):
        counts = {
            config: {
                probe: len(tiles)
                for probe, tiles in self.catalog.candidates(*lsh_params).items()
            }
            for config, lsh_params in self.settings.items()
        }

        def compute_cost(config):
            sizes = counts[config].values()
            return (
                -sum(10 <= n <= 30 for n in sizes),
                sum(abs(n - 20) for n in sizes),
                config,
            )

        best = min(counts, key=compute_cost, default=None)
        return [
            (c, p, n, 10 <= n <= 30, c == best)
            for c in counts
            for p, n in counts[c].items()
        ]

    def bucket_load(self):
        rows = []
        for config, lsh_params in self.settings.items():
            bands = zip(
                *(keys(bits, *lsh_params) for bits in self.catalog.signatures.values())
            )
            for band, sizes in enumerate(Counter(values).values() for values in bands):
                rows.append(
                    (
                        config,
                        band,
                        len(sizes),
                        max(sizes),
                        sum(n * (n - 1) // 2 for n in sizes),
                    )
                )
        return rows

    def exact_nearest_tiles(self):
        vectors, rows = self.catalog.vectors, []
        for probe in self.catalog.probes:
            sq_dists = [
                (int(((v - vectors[probe]) ** 2).sum()), t)
                for t, v in vectors.items()
                if t != probe
            ]
            rows += [
                (probe, n, tile, sq_dist)
                for n, (sq_dist, tile) in enumerate(sorted(sq_dists)[:20], 1)
            ]
        return rows

    def lsh_recall(self):
        ground_truth = group_by_key(
            (row[0], row[2]) for row in self.exact_nearest_tiles()
        )
        rows = []
        for config, lsh_params in self.settings.items():
            candidates = self.catalog.candidates(*lsh_params)
            for probe, relevant in ground_truth.items():
                retrieved = len(candidates[probe]) - 1
                hits = len(set(relevant) & set(candidates[probe]))
                precision = hits / retrieved if retrieved else None
                rows.append(
                    (config, probe, retrieved, hits, hits / len(relevant), precision)
                )
        return rows

    def collision_curve(self):
        vectors = self.catalog.vectors
        signatures = self.catalog.signatures
        bins = defaultdict(list)
        for a, b in (pair for pair in self.known_pairs if pair[0] != pair[1]):
            distance = differing(vectors[a], vectors[b])
            configs = (128, None), (4, None), (4, 135)
            bins[distance and 2 ** (distance.bit_length() - 1)].append(
                [
                    shared(signatures[a], signatures[b], *lsh_params)
                    for lsh_params in configs
                ]
            )
        return [
            (
                bin_start,
                len(rows),
                np.mean(rows, 0)[0],
                *np.count_nonzero(rows, axis=0)[1:].tolist(),
            )
            for bin_start, rows in bins.items()
        ]

    def adaptive_band_search(self):
        signatures = np.array(list(self.catalog.signatures.values()))
        rows = []
        for probe in self.catalog.probes:
            bit_matches = signatures == self.catalog.signatures[probe]
            for bands in range(1, 65):
                banded = bit_matches[:, : 128 // bands * bands].reshape(
                    len(bit_matches), bands, -1
                )
                if (count := int(banded.all(2).any(1).sum())) >= 10:
                    break
            rows.append((probe, bands, count, 10 <= count <= 30))
        return rows

    def unusual_tiles(self):
        space, rows = self.catalog.space, []
        for tile, z in zip(space.ids, space.z):
            residual = ((z - z @ space.right.T @ space.right) ** 2).sum()
            rows.append((tile, residual, residual / (z @ z) if z.any() else 0.0))
        return rows

    def identical_tile_groups(self):
        groups = group_by_key(
            (digest(v).hex(), tile) for tile, v in self.catalog.vectors.items()
        )
        zero_digest = digest([0] * WIDTH).hex()
        return [
            (
                key,
                len(tiles),
                len({self.scene_of[t] for t in tiles}),
                min(tiles),
                key == zero_digest,
            )
            for key, tiles in groups.items()
            if len(tiles) > 1
        ]

    def near_identical_pairs(self):
        vectors = self.catalog.vectors
        signatures = self.catalog.signatures
        return [
            (
                a,
                b,
                shared(signatures[a], signatures[b], 4, None),
                differing(vectors[a], vectors[b]),
            )
            for a, neighbors in self.links.items()
            for b in neighbors
            if a < b
        ]

    def overlapping_scenes(self):
        scene = self.scene_of
        sizes = Counter(scene[tile] for tile in self.links)
        counts = Counter(
            (scene[tile], other)
            for tile, hits in self.links.items()
            for other in set(map(scene.get, hits))
        )
        return [
            (a, b, count, counts[b, a], (count + counts[b, a]) / (sizes[a] + sizes[b]))
            for (a, b), count in counts.items()
            if a < b
        ]

    def similar_tile_groups(self):
        groups = {}
        for tile in self.links:
            if tile not in groups:
                members = self.hops_from(tile)
                groups |= dict.fromkeys(members, (min(members), len(members)))
        return [(tile, *group) for tile, group in groups.items()]

    def tolerant_tile_groups(self):
        return find_connected_groups(
            {tile: v for tile, v in self.catalog.vectors.items() if v.any()}, 245
        )

    def probe_reach(self):
        vectors = self.catalog.vectors
        return [
            (probe, tile, hops, differing(vectors[probe], vectors[tile]))
            for probe in self.listed.intersection(self.links)
            for tile, hops in self.hops_from(probe).items()
        ]

    def new_tile_matches(self):
        lookup = matches(self.catalog.signatures)
        new = self.delivered
        return [
            (t, *self.best_match(v, lookup(new.signatures[t])))
            for t, v in new.vectors.items()
        ]

    def catalog_merge(self):
        return [
            (tile, row["scene_id"], row.get("update_id"), digest(row["features"]).hex())
            for tile, row in self.merged.items()
        ]

    def bucket_index_changes(self):
        old = {entry[:2]: entry[2] for entry in self.bucket_index()}
        new = self.merged_index
        return [
            (*key, old.get(key), new.get(key))
            for key in old | new
            if old.get(key) != new.get(key)
        ]

    def feature_stats_refresh(self):
        stats = []
        for tiles in (self.entries, self.merged):
            matrix = np.array([row["features"] for row in tiles.values()])
            stats += [matrix.mean(0), matrix.std(0)] if tiles else [[None] * WIDTH] * 2
        return list(zip(range(WIDTH), *stats))

    def stream_bucket_sizes(self):
        sizes = Counter(
            (band, bucket) for (_, band), bucket in self.merged_index.items()
        )
        return [(*bucket, size) for bucket, size in sizes.items()]

    def stream_repeated_tiles(self):
        groups = group_by_key(
            (digest(row["features"]).hex(), (row["created_at"], tile))
            for tile, row in self.entries.items()
        )
        return [
            (key, len(seen), min(seen)[0], max(seen)[0], min(seen)[1])
            for key, seen in groups.items()
        ]

    def stream_basis_drift(self):
        space, rows = self.catalog.space, []
        for date, vectors in group_by_key(
            (u["changed_at"].date(), u["features"]) for u in self.arrivals
        ).items():
            z = space.score(np.array(vectors))
            rows.append(
                (
                    date,
                    len(z),
                    (
                        ((z @ space.right.T) ** 2).sum() / (z**2).sum()
                        if z.any()
                        else None
                    ),
                )
            )
        return rows

    def stream_probe_alerts(self):
        rows = []
        for update in self.arrivals:
            bits = signature(update["features"])
            for probe in self.catalog.probes:
                if shared_bands := shared(bits, self.catalog.signatures[probe]):
                    distance = differing(
                        self.catalog.vectors[probe], update["features"]
                    )
                    rows.append(
                        (
                            update["update_id"],
                            probe,
                            update["tile_id"],
                            shared_bands,
                            distance,
                        )
                    )
        return rows

    def stream_search_answers(self):
        vectors = self.catalog.vectors
        bits = self.catalog.signatures
        lookup = matches(self.catalog.signatures)

        @cache
        def search(tile):
            if tile not in vectors:
                return False, 0, None, None
            return True, *self.best_match(vectors[tile], lookup(bits[tile]) - {tile})

        return [
            (r["request_id"], *search(r["tile_id"]))
            for r in self.once("search_requests", "request_id")
        ]

    def stream_live_search(self):
        def hash_bands(bits):
            return {hash(key) for key in enumerate(keys(bits, 4, None))}

        state = {
            tile: (None, hash_bands(bits))
            for tile, bits in self.catalog.signatures.items()
        }
        pending, rows = list(self.changes), []
        for request in sorted(
            self.once("search_requests", "request_id"), key=lambda r: r["requested_at"]
        ):
            while pending and pending[0]["changed_at"] <= request["requested_at"]:
                change = pending.pop(0)
                state.pop(change["tile_id"], None)
                if not change["is_delete"]:
                    state[change["tile_id"]] = change["update_id"], hash_bands(
                        signature(change["features"])
                    )
            update_id, query_hashes = state.get(request["tile_id"], (None, set()))
            count = sum(
                not query_hashes.isdisjoint(tile_hashes)
                for _, tile_hashes in state.values()
            )
            rows.append(
                (
                    request["request_id"],
                    bool(query_hashes),
                    update_id,
                    max(count - 1, 0),
                )
            )
        return rows
