"""End-to-end similarity search: from any supported imagery input to each probe's ranked neighbours."""

import functools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tilekin.functions import hashing, vectors
from tilekin.functions.brightness import GRID_SIDE
from tilekin.operators import (
    catalog,
    deliveries,
    group_pca,
    lsh,
    pca,
    pixel_rows,
    ranking,
    scenes,
    tiles,
    windows,
)
from tilekin.operators.basis import DEFAULT_COMPONENTS
from tilekin.operators.incremental import ingest_scenes, open_scene_feature_table
from tilekin.plans import inputs
from tilekin.session import materialize, new_scratch_path, run_concurrently
from tilekin.sources import folders
from tilekin.sources.listing import list_files
from tilekin.sources.outputs import resolve_output_folder, publish, write_results
from tilekin.sources.rasters import Decoder
from tilekin.sources.tables import read_table

RESULTS = ("corners", "previews", "candidates", "ranked")


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for candidate generation and ranking.

    `grid_side` is the resolution: each tile is downsampled to that many block means per side. `signature` is
    one of `hashing.SIGNATURE_KINDS`. `buckets=None` requires an exact band match, and `multi_probe` also
    matches bands that differ in one bit. `batches` fits that many separate PCA bases instead of one, and
    `per_scene` fits one per scene; both are cheaper, but distances across bases are only approximate.
    `top_k` limits the number of ranked results per probe.
    """

    bands: int = hashing.BANDS
    buckets: int | None = hashing.BUCKETS
    components: int = DEFAULT_COMPONENTS
    batches: int | None = None
    top_k: int | None = None
    grid_side: int = GRID_SIDE
    signature: str = "chunks"
    per_scene: bool = False
    multi_probe: bool = False

    def __post_init__(self):
        # Validate up front so that invalid settings fail fast rather than after hours of decoding.
        for name, value in vars(self).items():
            if type(value) is int and value < 1:
                raise ValueError(f"{name} must be positive, not {value}")
        if self.bands > hashing.SIGNATURE_BITS:
            raise ValueError(
                f"a signature cannot have more than {hashing.SIGNATURE_BITS} bands"
            )
        if self.signature not in hashing.SIGNATURE_KINDS:
            raise ValueError(f"the signature must be one of {hashing.SIGNATURE_KINDS}")
        if self.signature == "digest" and (16 % self.bands or self.multi_probe):
            raise ValueError(
                "the bands of a digest must divide its 16 numbers, and have no bits to flip"
            )
        if 2 * self.grid_side * (self.grid_side - 1) < hashing.SIGNATURE_BITS:
            raise ValueError(
                f"a grid side of {self.grid_side} gives too few features for a signature"
            )
        if self.per_scene and self.batches:
            raise ValueError("bases are fitted either per scene or per batch")


STANDARD = SearchSettings()
SMALL_CORPUS = SearchSettings(bands=8, buckets=50)
# About 98% recall for tiles that differ from a probe in 5% of their features, at a 0.2% false positive rate.
LOOSE = SearchSettings(signature="projection", bands=8, buckets=None, multi_probe=True)


def find_similar_tiles(
    features: DataFrame,
    probes: DataFrame | Iterable[str],
    settings: SearchSettings = STANDARD,
) -> dict[str, DataFrame]:
    """Search a table of `tile_id` and packed `vector`, and return the result DataFrames keyed by name.

    `candidates` and `ranked` have one row per probe-candidate pair, so no list has to fit in one task.
    `previews` and, if the tiles have a `corner` column, `corners` are spot checks of the probes.
    `embeddings` holds the embedding of every tile. `per_scene` requires a `scene_id` column.
    """
    return _search_by_signature(
        materialize(lsh.chunk_signatures(features, settings.signature)),
        probes,
        settings,
    )


def _search_by_signature(
    features: DataFrame, probes: DataFrame | Iterable[str], settings: SearchSettings
) -> dict[str, DataFrame]:
    """Run the `find_similar_tiles` search on tiles already materialized with a `signature` column."""
    tile_columns = ["tile_id", "signature", "vector"]
    lsh_options = {
        "bands": settings.bands,
        "buckets": settings.buckets,
        "kind": settings.signature,
    }
    lsh_options["multi_probe"] = settings.multi_probe

    def materialize_probes() -> DataFrame:
        return materialize(tiles.filter_tiles(features, probes))

    def prefilter_candidates() -> tuple[DataFrame, DataFrame]:
        matched_probes = materialize_probes()
        return matched_probes, lsh.prefilter_by_probe_keys(
            features, matched_probes, **lsh_options
        )

    def fit_global_pca() -> Column:
        return pca.fit_pca(
            features.select("tile_id", "vector"), k=settings.components
        ).embed()

    def fit_grouped_pca() -> DataFrame:
        if settings.per_scene:
            fitted = group_pca.svd_by_group(
                features.select("scene_id", *tile_columns),
                "scene_id",
                settings.components,
            )
        else:
            fitted = group_pca.svd_by_batch(
                features.select(tile_columns), settings.batches, settings.components
            )
        return materialize(fitted.drop("components"))

    if settings.per_scene or settings.batches:
        probe_tiles, embeddings = run_concurrently(
            features.sparkSession, materialize_probes, fit_grouped_pca
        )
        corpus_df = embeddings
        query_df = tiles.filter_tiles(embeddings, probe_tiles)
    else:
        (probe_tiles, prefiltered), embedding_col = run_concurrently(
            features.sparkSession, prefilter_candidates, fit_global_pca
        )
        embeddings, corpus_df, query_df = (
            df.select("tile_id", "signature", embedding_col)
            for df in (features, prefiltered, probe_tiles)
        )
    pairs = materialize(
        ranking.with_distance(
            lsh.find_lsh_candidates(corpus_df, query_df, **lsh_options)
        )
    )

    batch_columns = ["probe_batch_id AS probe_batch", "batch_id AS candidate_batch"]
    scored = pairs.selectExpr(
        "probe_id",
        "candidate_id",
        *(batch_columns if settings.batches else []),
        "distance",
    )
    results = {
        "previews": probe_tiles.select(
            "tile_id", *catalog.feature_preview(vectors.unpack("vector"))
        ),
        "candidates": pairs.select("probe_id", "candidate_id", "shared_bands"),
        "ranked": ranking.rank_candidates(scored, settings.top_k, "bigint"),
        "embeddings": embeddings.drop("signature"),
    }
    if "corner" in features.columns:
        results["corners"] = probe_tiles.select("tile_id", "corner")
    return results


def search_folder(
    spark: SparkSession,
    input_folder: str,
    output: str,
    probes: DataFrame | Iterable[str],
    settings: SearchSettings = STANDARD,
    *,
    direct: bool = False,
    **options,
) -> dict[str, DataFrame]:
    """Search a folder of zipped scenes, write the results under `output` and return them keyed by name.

    See `folders.archives_from_listing` for `direct`, and `search_archives` for the other options. Empty files
    and files that Spark treats as hidden are not searched, and are listed in `skipped` with that reason.
    """
    listing = list_files(spark, input_folder)
    archives = (
        folders.archives_from_listing(listing)
        if direct
        else folders.scan_archives(spark, input_folder)
    )
    skipped_files = folders.find_skipped_files(listing)
    return search_archives(
        archives, output, probes, settings, overlooked=skipped_files, **options
    )


def search_archives(
    archives: DataFrame,
    output: str,
    probes: DataFrame | Iterable[str],
    settings: SearchSettings = STANDARD,
    *,
    tile_size: int | None = None,
    decoder: Decoder | None = None,
    feature_store: str | None = None,
    strict: bool = False,
    overlooked: DataFrame | None = None,
    results: Sequence[str] = RESULTS,
    beside: Mapping[str, DataFrame] | None = None,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Search each scene's latest archive, then write and return the `results` tables of `find_similar_tiles`.

    These and any extra tables in `beside` atomically replace the output of an earlier run. Invalid files, and
    those a folder scan ignored (`overlooked`), are listed in `skipped`, or fail the job if `strict` is set.
    With a `feature_store` folder, features are persisted incrementally: a later or restarted search decodes
    only new archives, and covers every scene ingested so far.
    """
    spark = archives.sparkSession
    decode = functools.partial(
        scenes.scene_features,
        tile_size=tile_size,
        grid_side=settings.grid_side,
        decoder=decoder,
    )
    if feature_store is None:
        decoded = materialize_with_signatures(
            deliveries.get_latest_versions(archives, decode), settings.signature
        )
    else:
        resolution_suffix = (
            "" if settings.grid_side == GRID_SIDE else f"-side-{settings.grid_side}"
        )
        table = open_scene_feature_table(
            spark, f"{feature_store}/tiles-{tile_size or 'grid'}{resolution_suffix}"
        )
        ingest_scenes(archives, table, decode)
        decoded = materialize_with_signatures(table.rows(), settings.signature)

    all_files = (
        decoded
        if overlooked is None
        else union_results(decoded, deliveries.with_scene_id(overlooked))
    )
    if strict:
        deliveries.require_usable(all_files)
    search_results = search_scenes(decoded, probes, settings)
    tables = {name: search_results[name] for name in results} | {
        "skipped": deliveries.get_skipped_files(all_files)
    }
    return write_results(tables | dict(beside or {}), output, file_format)


def materialize_with_signatures(
    decoded: DataFrame, kind: str = "chunks", lengths: Sequence[int] = ()
) -> DataFrame:
    """Materialize `scene_features` output with its tiles' `signatures`. A search persists no other vectors."""
    return materialize(
        decoded.withColumn(
            "signatures", hashing.compute_signatures("vectors", kind, lengths)
        )
    )


def search_scenes(
    signed: DataFrame,
    probes: DataFrame | Iterable[str],
    settings: SearchSettings = STANDARD,
) -> dict[str, DataFrame]:
    """Run the `find_similar_tiles` search on the scenes returned by `materialize_with_signatures`."""
    columns = (
        "tile_id",
        "scene_id",
        "vector",
        "corner",
        "signatures[tile_no] AS signature",
    )
    return _search_by_signature(
        scenes.explode_tile_features(signed).selectExpr(*columns), probes, settings
    )


def union_results(*results: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), results
    )


def similar_tiles_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current archives to a landing folder, search that folder and return the ranking.

    This runs the pipeline end to end. Returns `probe_id`, `candidate_id`, `distance` and `rank`; each probe
    matches itself at distance 0. Writes the `search_folder` tables, plus `skipped_as_empty` for empty
    deliveries.
    """
    landing_dir = new_scratch_path(spark, "archives")
    output = resolve_output_folder(spark, output)
    empty_files = folders.write_archives(
        inputs.load_current_archives(spark, data_dir), landing_dir
    )
    probes = read_table(spark, data_dir, "probe_tiles")
    extra_tables = {"skipped_as_empty": empty_files}
    outputs = search_folder(
        spark, landing_dir, output, probes, direct=True, beside=extra_tables
    )
    return _format_ranking(outputs)


def similar_tiles_by_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bands: int = hashing.BANDS,
    buckets: int = hashing.BUCKETS,
    batches: int = group_pca.BATCHES,
) -> DataFrame:
    """Search the archives at lower cost by ranking with embeddings fitted per batch.

    Returns `probe_id`, `candidate_id`, `distance` and `rank`, plus `probe_batch` and `candidate_batch`: a
    distance is only reliable when those two are equal. Writes `embeddings`, `ranked` and `skipped`.
    """
    outputs = search_archives(
        read_table(spark, data_dir, "scene_archives"),
        resolve_output_folder(spark, output),
        read_table(spark, data_dir, "probe_tiles"),
        SearchSettings(bands, buckets, batches=batches),
        results=("embeddings", "ranked"),
    )
    return _format_ranking(outputs)


def fixed_size_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search the archives using fixed 500 x 500 pixel tiles, so larger scenes yield more tiles.

    All tiles then have the same spatial scale. Scenes that do not divide evenly are skipped. Returns
    `probe_id`, `candidate_id`, `distance` and `rank`, and writes `ranked` and `skipped`.
    """
    outputs = search_archives(
        read_table(spark, data_dir, "scene_archives"),
        resolve_output_folder(spark, output),
        read_table(spark, data_dir, "probe_tiles"),
        tile_size=scenes.TILE_SIZE,
        results=("ranked",),
    )
    return _format_ranking(outputs)


def loose_tiles_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search the archives with similarity-preserving signatures, so that retouched imagery still matches.

    Candidates have a band of projection sign bits within Hamming distance 1 of the probe's. Returns
    `probe_id`, `candidate_id`, `distance` and `rank`, and writes `ranked` and `skipped`.
    """
    archives, probes = (
        read_table(spark, data_dir, name) for name in ("scene_archives", "probe_tiles")
    )
    outputs = search_archives(
        archives,
        resolve_output_folder(spark, output),
        probes,
        LOOSE,
        results=("ranked",),
    )
    return outputs["ranked"]


def archive_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each probe's LSH candidates among the archives' tiles, without ranking them.

    Returns and writes `candidates`: `probe_id`, `candidate_id` and `shared_bands`, the number of bands in
    which they share a bucket. Four suggests a duplicate, and one is usually a chance collision.
    """
    decoded = inputs.load_current_scene_features(spark, data_dir)
    signatures = materialize(
        lsh.chunk_signatures(scenes.explode_tile_features(decoded)).select(
            "tile_id", "signature"
        )
    )
    pairs = lsh.find_lsh_candidates(
        signatures, inputs.filter_to_probes(signatures, data_dir)
    )
    pairs = pairs.select("probe_id", "candidate_id", "shared_bands")
    return publish(pairs, f"{resolve_output_folder(spark, output)}/candidates")


def best_matching_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the window in every scene that best matches each probe, including windows across tile borders.

    Returns `probe_id`, `scene_id`, the best window's origin (`cell_y`, `cell_x`) in the scene's 250 x 250 block
    means, its `squared_distance`, and for comparison the `tile_squared_distance` of the scene's best tile.
    """
    scene_steps = materialize(
        scenes.compute_scene_steps(
            inputs.load_current_archives(spark, data_dir)
        ).select("scene_id", "steps")
    )
    probes = materialize(
        windows.extract_tile_vectors(
            scene_steps, read_table(spark, data_dir, "probe_tiles")
        )
    )
    return windows.find_best_windows(scene_steps, probes)


def tile_search_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search pre-cut tiles with the `SMALL_CORPUS` settings and combine the four output tables into a report.

    Rows have a `section`, a `probe_id` and a `tile_id`. The `corner` and `preview` sections hold a probe's
    first pixel and its first and last features in `numbers`, `candidates` lists the pairs, and `ranked`
    adds their `distance` and `rank`. Rerunning with the same `output` overwrites the tables.
    """
    features = inputs.load_delivered_tile_features(spark, data_dir)
    results = find_similar_tiles(
        features, read_table(spark, data_dir, "probe_tiles"), SMALL_CORPUS
    )
    outputs = write_results(
        {name: results[name] for name in RESULTS}, resolve_output_folder(spark, output)
    )

    probe_columns = ("tile_id AS probe_id", "tile_id")
    pair_columns = ("probe_id", "candidate_id AS tile_id")
    preview_expr = (
        "cast(concat(first_features, last_features) AS array<int>) AS numbers"
    )
    return union_results(
        outputs["corners"].selectExpr(
            "'corner' AS section", *probe_columns, "corner AS numbers"
        ),
        outputs["previews"].selectExpr(
            "'preview' AS section", *probe_columns, preview_expr
        ),
        outputs["candidates"].selectExpr("'candidates' AS section", *pair_columns),
        _format_ranking(outputs).selectExpr(
            "'ranked' AS section", *pair_columns, "distance", "rank"
        ),
    )


def ranked_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each probe's candidates in the catalogue and rank them by distance in a 10-dimensional embedding.

    Use this for tiles with precomputed features. Returns `probe_id`, `candidate_id`, `distance` and `rank`,
    and writes `candidates` and `ranked`.
    """
    features = inputs.load_catalog_tiles(spark, data_dir, "vector", "signature")
    results = find_similar_tiles(features, read_table(spark, data_dir, "probe_tiles"))
    tables = {name: results[name] for name in ("candidates", "ranked")}
    return _format_ranking(write_results(tables, resolve_output_folder(spark, output)))


def pixel_similar_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end search on imagery stored as one row per pixel.

    Incomplete tiles are excluded. Returns and writes `ranked`: `probe_id`, `candidate_id`, `distance` and
    `rank`.
    """
    grids = pixel_rows.compute_grid_means(read_table(spark, data_dir, "tile_pixels"))
    features = materialize(pixel_rows.build_feature_vectors(grids))
    packed = features.select("tile_id", vectors.pack("features").alias("vector"))
    results = find_similar_tiles(packed, read_table(spark, data_dir, "probe_tiles"))
    return _format_ranking(
        write_results(
            {"ranked": results["ranked"]}, resolve_output_folder(spark, output)
        )
    )


def _format_ranking(outputs: dict[str, DataFrame]) -> DataFrame:
    """Return the `ranked` table with `rank` cast from the stored `bigint` to the `int` that jobs return."""
    return outputs["ranked"].withColumn("rank", outputs["ranked"]["rank"].cast("int"))
