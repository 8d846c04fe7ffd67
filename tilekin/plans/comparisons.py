"""Jobs that run the search under several configurations, to compare the effect of each setting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, struct

from tilekin.functions import hashing
from tilekin.functions.distances import euclidean
from tilekin.operators import deliveries, fidelity, group_pca, lsh, pca, scenes
from tilekin.operators.ordering import rank_within_group
from tilekin.plans import inputs
from tilekin.plans.search import (
    SearchSettings,
    search_scenes,
    materialize_with_signatures,
    union_results,
)
from tilekin.session import materialize
from tilekin.sources.outputs import resolve_output_folder, write_results
from tilekin.sources.tables import read_table

BASES = ("shared", "scene")


def multi_resolution_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid_sides: Sequence[int] = (10, 25, 50),
) -> DataFrame:
    """Search the archives at several resolutions, decoding them once, to see which matches are stable.

    Writes and returns `ranked`: `grid_side`, `probe_id`, `candidate_id`, `distance`, `rank`, and
    `grid_count`, the number of resolutions at which the pair is found. Random hash collisions rarely recur.
    `skipped` lists each file once for every resolution at which it cannot be used.
    """
    settings = {side: SearchSettings(grid_side=side) for side in grid_sides}
    archives = inputs.load_current_archives(spark, data_dir)
    probes = read_table(spark, data_dir, "probe_tiles")
    vector_lengths = [2 * side * (side - 1) for side in settings]
    scene_features = materialize_with_signatures(
        scenes.extract_multi_resolution_features(archives, list(settings)),
        lengths=vector_lengths,
    )

    def search_at_resolution(side: int) -> DataFrame:
        results = search_scenes(
            scene_features.filter(col("grid_side") == side), probes, settings[side]
        )
        return results["ranked"].select(lit(side).alias("grid_side"), "*")

    grid_count = (
        count("*").over(Window.partitionBy("probe_id", "candidate_id")).cast("int")
    )
    tables = {
        "ranked": union_results(*map(search_at_resolution, settings)).withColumn(
            "grid_count", grid_count
        ),
        "skipped": deliveries.get_skipped_files(scene_features, "grid_side"),
    }
    return write_results(tables, resolve_output_folder(spark, output))["ranked"]


def search_scheme_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    signatures: Sequence[str] = hashing.MD5_KINDS,
    bases: Sequence[str] = BASES,
) -> DataFrame:
    """Search the archives with each signature type, and compute distances in a shared and a per-scene basis.

    Returns every `probe_id` and `candidate_id` pair matched by any signature, a `by_<signature>` flag per
    signature, `same_scene`, and a `<basis>_distance` per basis. The per-scene distance is only approximate
    across different scenes. Writes `embeddings`, `skipped`, and `ranked` for every `signature` and `basis`.
    """
    for selected, supported in ((signatures, hashing.MD5_KINDS), (bases, BASES)):
        if not selected or len(set(selected) & set(supported)) < len(selected):
            raise ValueError(f"choose one or more of {supported}, each once")
    scene_features = materialize(inputs.load_current_scene_features(spark, data_dir))
    tiles = scenes.explode_tile_features(scene_features).select(
        "tile_id", "scene_id", "vector"
    )
    if "shared" in bases:
        tiles = tiles.withColumn("shared_embedding", pca.fit_pca(tiles).embed())
    tiles = tiles.withColumns(
        {kind: hashing.compute_signature("vector", kind) for kind in signatures}
    )
    if "scene" in bases:
        tiles = group_pca.svd_by_group(tiles, "scene_id").withColumnRenamed(
            "embedding", "scene_embedding"
        )
    tile_columns = ["tile_id", "scene_id", *(f"{basis}_embedding" for basis in bases)]
    tiles = materialize(tiles.select(*tile_columns, *signatures))
    probes = inputs.filter_to_probes(tiles, data_dir)

    def find_candidates(kind: str) -> DataFrame:
        join_inputs = (
            df.select(*tile_columns, col(kind).alias("signature"))
            for df in (tiles, probes)
        )
        return lsh.find_lsh_candidates(*join_inputs, kind=kind).select(
            lit(kind).alias("signature"),
            "probe_id",
            "candidate_id",
            expr("scene_id = probe_scene_id AS same_scene"),
            *(
                euclidean(f"probe_{b}_embedding", f"{b}_embedding").alias(
                    f"{b}_distance"
                )
                for b in bases
            ),
        )

    pairs = materialize(union_results(*map(find_candidates, signatures)))
    basis_structs = ", ".join(
        f"('{basis}' AS basis, {basis}_distance AS distance)" for basis in bases
    )
    distances = pairs.selectExpr(
        "signature", "probe_id", "candidate_id", f"inline(array({basis_structs}))"
    )
    keyed_distances = distances.select(
        struct("signature", "basis", "probe_id").alias("list"),
        "candidate_id",
        "distance",
    )
    ranked = (
        rank_within_group(keyed_distances, "list", ["distance", "candidate_id"])
        .select("list.*", "*")
        .drop("list")
    )
    tables = {
        "embeddings": tiles.select(tile_columns),
        "ranked": ranked,
        "skipped": deliveries.get_skipped_files(scene_features),
    }
    write_results(tables, resolve_output_folder(spark, output))

    return pairs.groupBy("probe_id", "candidate_id").agg(
        *(bool_or(col("signature") == kind).alias(f"by_{kind}") for kind in signatures),
        *(
            F.max(name).alias(name)
            for name in ("same_scene", *(f"{basis}_distance" for basis in bases))
        ),
    )


def reduction_fidelity(
    spark: SparkSession, data_dir: str, most_dimensions: int = 20
) -> DataFrame:
    """Measure how well 1 to 20 dimensions preserve `tile_pairs` distances, to choose an embedding size for ranking.

    Returns `dimensions`, `pair_count`, the `correlation` of full and reduced distances, and `kept_share`,
    the fraction of squared distance retained. The result is empty if there is no pair of known, different tiles.
    """
    tiles = inputs.materialize_catalog(spark, data_dir, "vector")
    basis = pca.fit_pca(tiles, k=most_dimensions)
    return fidelity.compute_distance_fidelity(
        tiles, read_table(spark, data_dir, "tile_pairs"), basis
    )
