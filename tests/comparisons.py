"""Assertions that check job output against `brute_force`, exactly or by invariants if results can vary."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import (
    WIDTH,
    ExpectedResults,
    SvdSpace,
    differing,
    digest,
    extract_features,
    group_by_key,
    compute_intensities,
    matches,
    overlap,
    compute_projection_signs,
    shared,
    signature,
    features_by_orientation,
)


def as_rows(table: pa.Table) -> list[tuple]:
    """Convert a table to tuples, with timestamps in UTC regardless of the session time zone."""
    utc = pa.timestamp("us", "UTC")
    columns = (
        c.cast(utc) if pa.types.is_timestamp(c.type) else c for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def verify_job_result(job: str, rows: list[tuple], expected: ExpectedResults) -> None:
    """Assert that `rows` are a valid result for `job`."""
    if hasattr(expected, job):
        assert_same_rows(rows, getattr(expected, job)())
    else:
        getattr(PropertyChecks(expected), job)(rows)


def assert_same_rows(rows: list[tuple], expected_rows: list[tuple]) -> None:
    """Assert that rows match in any order, within float tolerance. Rows must start with their key."""

    def sort_key(row):
        return [
            str(value)
            for value in row
            if not isinstance(value, float | list | tuple | np.ndarray)
        ]

    assert len(rows) == len(expected_rows)
    for row, expected in zip(
        sorted(rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert len(row) == len(expected) and all(map(same_value, row, expected)), (
            row,
            expected,
        )


def same_value(value, other) -> bool:
    sample = value[0] if isinstance(value, list) and value else value
    if isinstance(sample, float) and other is not None:
        return np.shape(value) == np.shape(other) and np.allclose(
            value, other, 1e-8, 1e-9
        )
    return value == (list(other) if isinstance(other, tuple | np.ndarray) else other)


def assert_ranked(rows: list[tuple]) -> None:
    """Assert that (probe, candidate, ..., distance, rank) rows are ranked by distance, then candidate."""
    for probe_rows in group_by_key((row[0], row) for row in rows).values():
        ordered = sorted(probe_rows, key=lambda row: (row[-2], row[1]))
        assert [row[-1] for row in ordered] == list(range(1, len(probe_rows) + 1))
    assert all(row[-2] == 0 or row[-2] >= 1e-9 for row in rows)


def assert_ranking(rows: list[tuple], distances: list[tuple]) -> None:
    assert_ranked(rows)
    assert_same_rows([row[:3] for row in rows], distances)


def assert_valid_embeddings(rows: list[tuple], space: SvdSpace) -> None:
    """Assert that (id, ..., embedding, norm) rows hold the leading unit left singular vectors."""
    assert sorted(row[0] for row in rows) == sorted(space.ids)
    if rows:
        by_id = {row[0]: row[-2] for row in rows}
        matrix = np.array([by_id[tile] for tile in space.ids])
        assert matrix.shape[1] == 10 and not matrix[:, space.rank :].any()
        assert_eigenvectors(matrix[:, : space.rank].T, space.z, space.values)
        assert same_value(
            [row[-1] for row in rows], [np.linalg.norm(row[-2]) for row in rows]
        )


def assert_eigenvectors(
    vectors: np.ndarray, matrix: np.ndarray, singular_values
) -> None:
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-8)
    assert np.allclose(
        vectors @ matrix @ matrix.T / singular_values[:, None] ** 2, vectors, atol=1e-8
    )


def assert_equal_for_equal_vectors(values: dict, vectors: dict) -> None:
    for group in group_by_key(
        (vectors[tile].tobytes(), value) for tile, value in values.items()
    ).values():
        assert all(value == group[0] for value in group)


def assert_similar_pairs(
    rows: list[tuple], vectors: dict, probes, diff_ranges: list[range]
) -> None:
    """Assert no false positives, full recall of identical vectors and 90% recall per difference range."""
    pair_diffs = (
        (a, b, differing(vectors[a], vectors[b]))
        for a in probes
        for b in vectors
        if a != b
    )
    expected = {pair for pair in pair_diffs if pair[2] <= diff_ranges[-1][-1]}
    assert len(rows) == len(set(rows)) and set(rows) <= expected
    missed = [pair[2] for pair in expected.difference(rows)]
    assert 0 not in missed
    for span in diff_ranges:
        assert sum(diff in span for diff in missed) <= math.ceil(
            sum(pair[2] in span for pair in expected) / 10
        )


def assert_oriented_similar_pairs(rows: list[tuple], vectors: dict, probes) -> None:
    """Assert that rows are true pairs in a best orientation, missing no exact match and at most 1% of others."""
    oriented = {probe: features_by_orientation(vectors[probe]) for probe in probes}
    min_diffs = {}
    for a, b in ((a, b) for a in probes for b in vectors if a != b):
        if (
            diff := min(
                differing(features, vectors[b]) for features in oriented[a].values()
            )
        ) <= 245:
            min_diffs[a, b] = diff
    assert all(
        diff == min_diffs.pop((a, b)) == differing(oriented[a][orientation], vectors[b])
        for a, b, diff, orientation in rows
    )
    assert 0 not in min_diffs.values() and len(min_diffs) <= len(rows) // 100


def assert_approximate_neighbours(
    rows: list[tuple], vectors: dict, probes, candidates=None
) -> None:
    """Assert that each probe has up to 20 ranked neighbours with exact distances, at 90% overall recall."""
    neighbours, candidates = group_by_key((row[0], row[1:]) for row in rows), (
        vectors if candidates is None else candidates
    )
    matrix = np.array([vectors[tile] for tile in candidates], np.int8)
    hits = {True: [], False: []}
    sizes = {
        probe: size
        for probe in probes
        if (size := min(20, len(candidates) - (probe in candidates)))
    }
    assert {probe: len(probe_rows) for probe, probe_rows in neighbours.items()} == sizes
    for probe, size in sizes.items():
        distances = dict(
            zip(
                candidates,
                np.square(matrix - vectors[probe].astype(np.int8)).sum(axis=1).tolist(),
            )
        )
        distances.pop(probe, None)
        returned = sorted({(distances[tile], tile) for _, tile, _ in neighbours[probe]})
        assert sorted(neighbours[probe]) == [
            (rank, tile, dist) for rank, (dist, tile) in enumerate(returned, 1)
        ]
        kth_distance = sorted(distances.values())[size - 1]
        hits[bool(vectors[probe].any())] += [
            dist <= kth_distance for dist, _ in returned
        ]
    assert all(np.mean(group_hits or [True]) >= 0.9 for group_hits in hits.values())


def assert_refreshed_embeddings(
    rows: list[tuple], old: dict, vectors: dict, unchanged_ids: list[str]
) -> None:
    """Assert that rows hold the embeddings of `vectors`, Procrustes-aligned to `old` on `unchanged_ids`."""
    new_space = SvdSpace(vectors)
    aligned = {row[0]: row[1] for row in rows}
    assert sorted(row[0] for row in rows) == sorted(vectors)
    assert_equal_for_equal_vectors(aligned, vectors)
    if rows:
        matrix = np.array([aligned[tile] for tile in new_space.ids])
        assert np.allclose(
            matrix @ matrix.T, new_space.matrix @ new_space.matrix.T, atol=1e-9
        )
    for tile, embedding, norm, drift in rows:
        expected_drift = (
            np.linalg.norm(np.subtract(embedding, old[tile])) if tile in old else None
        )
        assert same_value(norm, np.linalg.norm(embedding)) and same_value(
            drift, expected_drift
        )
    if unchanged_ids:
        current, unaligned, previous = (
            np.array([e[t] for t in unchanged_ids])
            for e in (aligned, new_space.embedding, old)
        )
        assert (current * previous).sum() == pytest.approx(
            np.linalg.norm(unaligned.T @ previous, "nuc"), abs=1e-9
        )


class PropertyChecks:
    """Invariant checks, one per job whose output can vary in sign, tie-breaking or approximation error."""

    def __init__(self, expected: ExpectedResults):
        self.data = expected

    @property
    def space(self) -> SvdSpace:
        return self.data.catalog.space

    def similar_tiles_search(self, rows):
        assert_ranking(rows, self.data.archives.distances())

    def loose_tiles_search(self, rows):
        dataset = self.data.archives
        bands = dict(
            zip(
                dataset.vectors,
                compute_projection_signs([*dataset.vectors.values()]).reshape(
                    -1, 8, 16
                ),
            )
        )
        pairs = (
            (a, b)
            for a in dataset.probes
            for b in bands
            if (bands[a] != bands[b]).sum(1).min() <= 1
        )
        assert_ranking(rows, [(*pair, dataset.space.distance(*pair)) for pair in pairs])

    def located_look_alikes(self, rows):
        assert_ranking([row[:4] for row in rows], self.data.survey.archives.distances())
        boxes = {tile: box for tile, (_, box) in self.data.survey.located.items()}
        centres = {
            tile: ((box[0] + box[1]) / 2, (box[2] + box[3]) / 2)
            for tile, box in boxes.items()
        }
        for a, b, _, _, *location in rows:
            expected = [*centres.get(b, (None, None)), None, None, None]
            if a in boxes and b in boxes:
                overlap_ratio = overlap(boxes[a], boxes[b])
                expected[2:] = (
                    math.dist(centres[a], centres[b]),
                    overlap_ratio,
                    overlap_ratio > 0.5,
                )
            assert all(map(same_value, location, expected)), (a, b)

    def look_alike_places(self, rows):
        survey = self.data.survey
        place = {tile: tile for tile in survey.archives.vectors} | survey.place_of
        pairs = [
            (a, b, distance)
            for a, b, distance in survey.archives.distances()
            if place[a] != place[b]
        ]
        grouped = group_by_key(((a, place[b]), distance) for a, b, distance in pairs)
        expected = [
            (*key, len(distances), min(distances)) for key, distances in grouped.items()
        ]
        assert_same_rows([(row[0], *row[2:5]) for row in rows], expected)
        distances = {(a, b, place[b]): distance for a, b, distance in pairs}
        assert all(same_value(row[4], distances[row[:3]]) for row in rows)
        assert_ranked(rows)

    def turned_look_alikes(self, rows):
        dataset = self.data.survey.archives
        textured = {
            tile: vector for tile, vector in dataset.vectors.items() if vector.any()
        }
        assert_oriented_similar_pairs(rows, textured, textured.keys() & dataset.probes)

    def tolerant_tile_search(self, rows):
        self._tolerant_search(rows, self.data.entries)

    def updated_tolerant_search(self, rows):
        self._tolerant_search(rows, self.data.merged)

    stream_tolerant_search = updated_tolerant_search

    def _tolerant_search(self, rows, tiles):
        textured = {
            tile: np.array(row["features"])
            for tile, row in tiles.items()
            if any(row["features"])
        }
        probes = textured.keys() & {
            row["tile_id"] for row in self.data.rows("search_requests")
        }
        assert_similar_pairs(
            rows, textured, probes, [range(1, 61), range(61, 181), range(181, 246)]
        )

    def indexed_nearest_tiles(self, rows):
        assert_approximate_neighbours(
            rows, self.data.catalog.vectors, self.data.requested
        )

    def recent_nearest_tiles(self, rows):
        timestamps = {
            tile: row["created_at"]
            for tile, row in self.data.entries.items()
            if any(row["features"])
        }
        latest = max(timestamps.values(), default=None)
        recent = {
            tile
            for tile, created_at in timestamps.items()
            if latest - created_at <= timedelta(days=90)
        }
        assert_approximate_neighbours(
            rows, self.data.catalog.vectors, self.data.requested, recent
        )

    def updated_nearest_tiles(self, rows):
        vectors = {
            tile: np.array(row["features"]) for tile, row in self.data.merged.items()
        }
        requested_ids = {row["tile_id"] for row in self.data.rows("search_requests")}
        assert_approximate_neighbours(rows, vectors, vectors.keys() & requested_ids)

    def refreshed_embeddings(self, rows):
        vectors = {
            tile: np.array(row["features"]) for tile, row in self.data.merged.items()
        }
        unchanged_ids = [
            tile for tile, row in self.data.merged.items() if "update_id" not in row
        ]
        # The old components' signs are arbitrary, but can be recovered: an aligned component
        # never has a negative dot product with its old counterpart.
        dot_products = sum(
            row[1] * self.space.embedding[row[0]]
            for row in rows
            if row[0] in unchanged_ids
        )
        old = {
            tile: np.where(dot_products < 0, -point, point)
            for tile, point in self.space.embedding.items()
        }
        assert_refreshed_embeddings(rows, old, vectors, unchanged_ids)

    def ranked_neighbours(self, rows):
        assert_ranking(rows, self.data.catalog.distances())

    def fixed_size_search(self, rows):
        vectors = {
            row[0]: extract_features(compute_intensities(row[-1]))
            for row in self.data.cut(500, 500)
        }
        assert_ranking(rows, self.data.holding(vectors).distances())

    def multi_resolution_search(self, rows):
        pair_counts = Counter(row[1:3] for row in rows)
        assert all(
            row[0] in (10, 25, 50) and row[5] == pair_counts[row[1:3]] for row in rows
        )
        for side in (10, 25, 50):
            vectors = {
                row[0]: extract_features(compute_intensities(row[-1]), side)
                for row in self.data.cut(5 * side, None)
            }
            assert_ranking(
                [row[1:5] for row in rows if row[0] == side],
                self.data.holding(vectors).distances(),
            )

    def search_scheme_comparison(self, rows):
        dataset = self.data.archives
        short_first_bounds = [*range(0, 3496, 38), *range(3496, WIDTH + 1, 39)]
        scene = {tile: delivery.name for tile, delivery, _ in self.data.scene_tiles}
        signatures = {
            t: (signature(v), signature(v, short_first_bounds), tuple(digest(v)))
            for t, v in dataset.vectors.items()
        }
        match_flags = {
            (a, b): list(map(bool, map(shared, signatures[a], signatures[b])))
            for a in dataset.probes
            for b in signatures
        }
        expected = [
            (a, b, *flags, scene[a] == scene[b], dataset.space.distance(a, b))
            for (a, b), flags in match_flags.items()
        ]
        assert_same_rows(
            [row[:7] for row in rows], [row for row in expected if any(row[2:5])]
        )
        spaces = dataset.spaces(scene)
        for a, b, *_, distance in rows:
            norm_a, norm_b = (
                np.linalg.norm(spaces[scene[tile]].embedding[tile]) for tile in (a, b)
            )
            assert abs(norm_a - norm_b) - 1e-8 <= distance <= norm_a + norm_b + 1e-8
            assert scene[a] != scene[b] or same_value(
                distance, spaces[scene[a]].distance(a, b)
            )

    def pixel_similar_tiles(self, rows):
        assert_ranking(
            rows, self.data.holding(dict(self.data.pixel_feature_vectors())).distances()
        )

    def pair_distances(self, rows):
        assert_ranking(
            rows,
            [(*pair, self.space.distance(*pair)) for pair in self.data.known_pairs],
        )

    def similar_tiles_by_batch(self, rows):
        dataset = self.data.archives
        batch = dataset.batches
        spaces = dataset.spaces(dataset.batches)
        assert_ranked(rows)
        assert_same_rows(
            [r[:4] for r in rows],
            [(a, b, batch[a], batch[b]) for a, b in dataset.pairs()],
        )
        for a, b, _, _, distance, _ in rows:
            norm_a, norm_b = (
                np.linalg.norm(spaces[batch[tile]].embedding[tile]) for tile in (a, b)
            )
            assert abs(norm_a - norm_b) - 1e-8 <= distance <= norm_a + norm_b + 1e-8
            assert batch[a] != batch[b] or same_value(
                distance, spaces[batch[a]].distance(a, b)
            )

    def tile_search_report(self, rows):
        dataset = self.data.delivered
        images = self.data.images()
        previews = {
            probe: dataset.vectors[probe][[0, 1, 2, -3, -2, -1]]
            for probe in dataset.probes
        }
        assert_same_rows(
            [row for row in rows if row[0] != "ranked"],
            [
                ("corner", probe, probe, images[probe][0, 0], None, None)
                for probe in previews
            ]
            + [
                ("preview", probe, probe, previews[probe], None, None)
                for probe in previews
            ]
            + [
                ("candidates", *pair, None, None, None) for pair in dataset.pairs(8, 50)
            ],
        )
        ranked = [
            row[1:3] + row[4:] for row in rows if row[0] == "ranked" and row[3] is None
        ]
        assert_ranking(ranked, dataset.distances(8, 50))

    def pca_embeddings(self, rows):
        assert_valid_embeddings(rows, self.space)
        assert_equal_for_equal_vectors(
            {row[0]: row[1] for row in rows}, self.data.catalog.vectors
        )

    def dense_vector_embeddings(self, rows):
        vectors = {
            row["vec_id"]: row["embedding"] or []
            for row in self.data.rows("embeddings")
        }
        valid = {
            k: v
            for k, v in vectors.items()
            if len(v) == 64 and np.isfinite(np.array(v, float)).all()
        }
        assert_valid_embeddings(rows, SvdSpace(valid))

    def svd_by_batch(self, rows):
        self._svd_by_group(rows, self.data.catalog.batches)

    def svd_by_scene(self, rows):
        self._svd_by_group(rows, self.data.scene_of)

    def _svd_by_group(self, rows, group_by_tile):
        spaces = self.data.catalog.spaces(group_by_tile)
        groups = group_by_key((row[1], row) for row in rows)
        assert groups.keys() == spaces.keys()
        for group, members in groups.items():
            assert {row[2] for row in members} == {spaces[group].rank}
            assert_valid_embeddings(members, spaces[group])

    def pca_spectrum(self, rows):
        space = self.space
        components, values, variance_ratios, loadings = map(list, zip(*sorted(rows)))
        expected = np.pad(space.values, (0, 10 - space.rank))
        assert components == list(range(1, 11)) and same_value(values, expected)
        assert same_value(variance_ratios, expected**2 / max((space.z**2).sum(), 1))
        assert np.shape(loadings) == (10, WIDTH) and not np.any(loadings[space.rank :])
        assert_eigenvectors(np.array(loadings)[: space.rank], space.z.T, space.values)

    def project_new_vectors(self, rows):
        space, expected = self.space, []
        for update in self.data.arrivals:
            embedding = (
                space.score(np.array(update["features"])) @ space.right.T / space.values
            )
            padded = np.pad(np.abs(embedding), (0, 10 - space.rank))
            expected.append(
                (
                    update["update_id"],
                    update["tile_id"],
                    padded,
                    np.linalg.norm(embedding),
                )
            )
        assert_same_rows(
            [(*row[:2], np.abs(row[2]).tolist(), row[3]) for row in rows], expected
        )

    def approx_pca_basis(self, rows):
        assert sorted(row[0] for row in rows) == (
            list(range(1, 11)) if self.space.ids else []
        )
        if rows:
            _, variances, loadings = map(np.array, zip(*sorted(rows)))
            assert np.allclose(loadings @ loadings.T, np.eye(10), atol=1e-9)
            assert np.allclose(
                variances, ((self.space.z @ loadings.T) ** 2).mean(0), 1e-9, 1e-9
            )
            assert (np.diff(variances) <= 0).all()
            assert variances.sum() >= 0.99 * (self.space.values**2).sum() / len(
                self.space.ids
            )

    def merged_batch_embeddings(self, rows):
        space, by_id = self.space, dict(rows)
        assert sorted(row[0] for row in rows) == sorted(space.ids)
        assert_equal_for_equal_vectors(by_id, self.data.catalog.vectors)
        if rows:
            scores = np.array([by_id[tile] for tile in space.ids])
            max_energy = (space.values**2).sum()
            assert scores.shape[1] == 10 and 0.95 * max_energy <= (
                scores**2
            ).sum() <= max_energy * (1 + 1e-9)
            projected_dists, full_dists = (
                np.linalg.norm(np.diff(m, axis=0), axis=1) for m in (scores, space.z)
            )
            assert (projected_dists <= full_dists + 1e-8).all()

    def embedding_nearest_tiles(self, rows):
        assert self._share_of_true_neighbours(rows, self.data.catalog.probes) == 1

    def approx_neighbour_graph(self, rows):
        assert self._share_of_true_neighbours(rows, self.space.ids) >= 0.95

    def _share_of_true_neighbours(self, rows, tiles) -> float:
        neighbours = group_by_key((row[0], row[1:]) for row in rows)
        k = min(20, len(self.space.ids) - 1)
        hits = []
        assert len(rows) == k * len(tiles)
        for tile in tiles if k else []:
            ranks, neighbour_ids, distances = map(list, zip(*sorted(neighbours[tile])))
            assert (
                ranks == list(range(1, k + 1)) and len({tile, *neighbour_ids}) == k + 1
            )
            assert distances == sorted(distances)
            assert same_value(
                distances, [self.space.distance(tile, other) for other in neighbour_ids]
            )
            hits.extend(distances <= self.space.distances_from(tile)[k - 1] + 1e-9)
        return np.mean(hits or [True])

    def approx_distance_quantiles(self, rows):
        probes = self.data.catalog.probes if len(self.space.ids) > 1 else []
        assert sorted(row[:2] for row in rows) == [
            (p, n) for p in probes for n in (1, 5, 25, 50, 90)
        ]
        for probe, percentile, count, distance in rows:
            distances = self.space.distances_from(probe)
            in_tolerance = (
                abs(np.arange(1, count + 1) - count * percentile / 100)
                <= 0.002 * count + 1
            )
            assert (
                count == len(distances)
                and np.isclose(distances[in_tolerance], distance).any()
            )

    def approx_candidate_volume(self, rows):
        signatures = self.data.catalog.signatures
        assert sorted(row[0] for row in rows) == sorted(self.data.settings)
        for config, all_pairs, estimate in rows:
            find_matches = matches(signatures, *self.data.settings[config])
            exact_count = (
                sum(len(find_matches(bits)) - 1 for bits in signatures.values()) // 2
            )
            assert (
                all_pairs == math.comb(len(signatures), 2)
                and 0 <= estimate <= all_pairs
            )
            assert abs(estimate - exact_count) <= max(
                0.1 * exact_count, 0.001 * all_pairs
            )

    def tile_clusters(self, rows):
        space = self.space
        cluster_by_tile = {row[0]: row[1] for row in rows}
        assert sorted(row[0] for row in rows) == sorted(space.ids)
        assert_equal_for_equal_vectors(cluster_by_tile, self.data.catalog.vectors)
        members = group_by_key(
            (cluster, space.embedding[tile])
            for tile, cluster in cluster_by_tile.items()
        )
        distinct = {vector.tobytes() for vector in self.data.catalog.vectors.values()}
        assert sorted(members) == list(range(min(12, len(distinct))))
        centroids = np.array([np.mean(members[c], 0) for c in sorted(members)])
        is_nearest = []
        for tile, cluster, distance in rows:
            centroid_dists = np.linalg.norm(centroids - space.embedding[tile], axis=1)
            assert distance == pytest.approx(centroid_dists[cluster], abs=1e-9)
            is_nearest.append(centroid_dists[cluster] <= centroid_dists.min())
        assert np.mean(is_nearest or [True]) >= 0.99
