"""A persisted LSH index for finding tiles that differ in a few percent of their features.

Chunk signatures hash their features, so any change invalidates a bit. This index instead keys each tile on
its signs at 32 random positions, which preserves similarity. Tiles that agree in 95% of their features share
a given key with a probability of about 1 in 5, wherever the differences are, while unrelated tiles collide
less than once in a billion (Indyk and Motwani, STOC 1998). With enough samples, a true pair is almost certain
to share at least one key.

Multi-probe search also looks up the keys that differ in one sign. This roughly doubles the tolerance that the
same index supports, at the cost of 65 times as many lookups (Lv et al., VLDB 2007).
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, struct

from tilekin.functions import arrow
from tilekin.functions.orientations import ORIENTATIONS, all_orientations
from tilekin.functions.vectors import FEATURE_COUNT, as_matrix, differing
from tilekin.operators import vector_store
from tilekin.operators.skew import skew_join
from tilekin.session import materialize
from tilekin.sources.outputs import Draft, Snapshot
from tilekin.sources.shards import sharded

_TABLE = "sign_keys"
TOLERANCE = FEATURE_COUNT // 20
RECALL = 0.999

_KEY_BYTES = 8


@dataclass(frozen=True)
class SignSampling:
    """LSH parameters: each tile gets `samples` keys, each from `width` of its `features` chosen at random."""

    samples: int
    width: int = 32
    features: int = FEATURE_COUNT

    def __post_init__(self) -> None:
        if (
            not 0 < self.width <= self.features
            or not 0 < self.samples * 3**self.width < 2**63
        ):
            raise ValueError(
                f"{self.samples} samples of {self.width} signs do not make 64-bit keys"
            )

    @classmethod
    def reaching(
        cls, tolerance: int = TOLERANCE, recall: float = RECALL, **kwargs: int
    ) -> "SignSampling":
        """Return the sampling with the fewest samples that achieves `recall` at `tolerance` differing features."""
        miss_rate = 1 - cls(1, **kwargs).recall(tolerance)
        return cls(
            math.ceil(math.log(1 - recall, miss_rate)) if miss_rate else 1, **kwargs
        )

    def recall(self, distance: int, probe_neighbours: bool = False) -> float:
        """Return the probability that two tiles differing in `distance` features become candidates."""
        matching_samples = sum(
            math.comb(distance, mismatches)
            * math.comb(self.features - distance, self.width - mismatches)
            for mismatches in range(1 + probe_neighbours)
        )
        return (
            1
            - (1 - matching_samples / math.comb(self.features, self.width))
            ** self.samples
        )

    def draw_positions(self) -> list[list[int]]:
        """Draw the feature positions for each sample.

        The index persists them because random generators can change between releases.
        """
        rng = np.random.default_rng(0)
        return [
            rng.choice(self.features, self.width, replace=False).tolist()
            for _ in range(self.samples)
        ]


def build_index(
    tiles: DataFrame, output_dir: str, sampling: SignSampling = SignSampling.reaching()
) -> Snapshot:
    """Index a materialized table of `tile_id` and packed `vector`, committing to `output_dir` atomically."""
    draft = Draft(tiles.sparkSession, output_dir)
    positions = sampling.draw_positions()
    _write_keys(draft, vector_store.write_vectors(draft, tiles), positions)
    return draft.commit(sampling=asdict(sampling), positions=positions)


def update_index(index: Snapshot, changes: DataFrame) -> Snapshot:
    """Atomically apply `catalog.select_valid_changes` rows, with their `vector`, to an index's latest commit.

    Only changed tiles are written, and keys are generated only for vectors that are new to the index. Late
    and duplicate changes are safe. Orphaned vectors take up space until `compact_index` runs.
    """
    unapplied_changes = vector_store.get_unapplied_changes(index, changes)
    if unapplied_changes.isEmpty():
        return index
    draft = index.successor()
    _write_keys(
        draft,
        vector_store.write_changes(draft, index, unapplied_changes),
        index.facts["positions"],
    )
    return vector_store.commit_segment(draft, index)


def compact_index(index: Snapshot) -> Snapshot:
    """Rewrite the latest commit of an index as a single segment, dropping orphaned vectors.

    Search results are unchanged, and late-arriving changes still cannot overwrite newer ones.
    """
    draft = index.successor()
    positions = index.facts["positions"]
    _write_keys(
        draft,
        vector_store.write_vectors(draft, vector_store.contents(index)),
        positions,
    )
    return draft.commit(sampling=index.facts["sampling"], positions=positions)


def look_alikes(
    index: Snapshot,
    probes: DataFrame,
    tolerance: int = TOLERANCE,
    recall: float = RECALL,
) -> DataFrame:
    """Return `probe_id`, `candidate_id` and `differing` for indexed tiles within `tolerance` of each probe.

    `probes` must be a materialized table of `tile_id` and `vector`, and need not be in the index. Self-matches
    are excluded. Every pair is verified exactly, identical vectors are always found, and any other true pair
    is found with probability at least `recall`. Raises `ValueError` if the index cannot achieve that recall at
    this tolerance. Only the shards for the probes' keys and candidates are read, and skewed keys are split.
    """
    return _find_within_tolerance(index, probes, tolerance, recall).filter(
        "probe_id != candidate_id"
    )


def look_alikes_turned(
    index: Snapshot,
    probes: DataFrame,
    tolerance: int = TOLERANCE,
    recall: float = RECALL,
) -> DataFrame:
    """Extend `look_alikes` to rotated or mirrored tiles, adding the probe `orientation` that matches.

    Each probe is queried once in each of the `ORIENTATIONS`, so this works on any index without extra storage.
    Each candidate is returned once per probe, in the orientation with the fewest `differing` features. Ties
    go to the first orientation.
    """
    oriented = probes.select(
        "tile_id", posexplode(all_orientations("vector")).alias("way", "vector")
    )
    variants = materialize(
        oriented.select(struct("tile_id", "way").alias("tile_id"), "vector")
    )
    pairs = _find_within_tolerance(index, variants, tolerance, recall).filter(
        "probe_id.tile_id != candidate_id"
    )
    closest = F.min(struct("differing", "probe_id.way")).alias("closest")
    best_matches = pairs.groupBy(
        col("probe_id.tile_id").alias("probe_id"), "candidate_id"
    ).agg(closest)
    orientation = lit(list(ORIENTATIONS))[col("closest.way")].alias("orientation")
    return best_matches.select(
        "probe_id", "candidate_id", "closest.differing", orientation
    )


def sign_keys(
    vector: str, positions: list[list[int]], with_neighbours: bool = False
) -> Column:
    """Return an array of LSH keys, each encoding a sample's index and signs as one base-3 integer.

    If `with_neighbours` is set, also include every key that differs in one sign.
    """
    positions = np.array(positions)
    num_samples, width = positions.shape
    powers = 3 ** np.arange(width)

    @arrow.arrow_column_udf("array<bigint>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        digits = as_matrix(vectors)[:, positions] + 1
        keys = (digits @ powers + np.arange(num_samples) * 3**width)[..., None]
        deltas = [
            ((digits + step) % 3 - digits) * powers
            for step in (1, 2)
            if with_neighbours
        ]
        variants = np.concatenate([keys, *(keys + delta for delta in deltas)], axis=2)
        return arrow.matrix_to_lists(variants.reshape(len(vectors), -1))

    return compute_keys(vector)


def _find_within_tolerance(
    index: Snapshot, probes: DataFrame, tolerance: int, recall: float
) -> DataFrame:
    sampling = SignSampling(**index.facts["sampling"])
    probe_neighbours = sampling.recall(tolerance) < recall
    if (expected_recall := sampling.recall(tolerance, probe_neighbours)) < recall:
        raise ValueError(
            f"this index finds only {expected_recall:.1%} of the pairs with {tolerance} differences"
        )

    queries = vector_store.Questions.of(probes)
    keys = sign_keys("probe_vector", index.facts["positions"], probe_neighbours)
    probe_keys = materialize(
        queries.kinds.select("probe_kind", explode(keys).alias("key"))
    )
    candidates = skew_join(
        vector_store.holding(index, _TABLE, probe_keys), probe_keys, "key"
    )
    distances = vector_store.with_both_vectors(index, candidates, queries).select(
        "probe_kind", "kind", differing("probe_vector", "vector").alias("differing")
    )
    matches = materialize(distances).filter(col("differing") <= tolerance)
    matched_tiles = skew_join(vector_store.tiles_of(index, matches), matches, "kind")
    pairs = skew_join(matched_tiles, queries.probes, "probe_kind")
    return pairs.selectExpr("probe_id", "tile_id AS candidate_id", "differing")


def _write_keys(draft: Draft, vectors: DataFrame, positions: list[list[int]]) -> None:
    entries = vectors.select(
        explode(sign_keys("vector", positions)).alias("key"), "kind"
    )
    total_bytes = (
        vectors.count() * len(positions) * (_KEY_BYTES + vector_store.KIND_BYTES)
    )
    draft.write({_TABLE: sharded(entries, "key", total_bytes)})
