"""Jobs that reduce vectors to ten-dimensional embeddings and use them to analyze the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from tilekin.functions.distances import norm
from tilekin.functions.vectors import is_finite
from tilekin.operators import approximate_pca, catalog, clusters, group_pca, pca
from tilekin.operators.basis import Basis
from tilekin.plans import inputs
from tilekin.sources.outputs import resolve_output_folder, publish
from tilekin.sources.tables import read_table


def pca_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project every tile into a shared ten-dimensional space and write the result.

    Coordinates are principal components of the z-scores, each scaled to unit length over the catalog.
    Writes and returns `embeddings`: `tile_id`, `embedding` and its `norm`.
    """
    embeddings = pca.pca_embed(inputs.materialize_catalog(spark, data_dir, "vector"))
    return publish(
        _with_norm(embeddings), f"{resolve_output_folder(spark, output)}/embeddings"
    )


def pca_spectrum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the PCA model, and report the explained variance of each component.

    Returns `component`, `singular_value`, `variance_share` and `loadings`, all zero beyond the matrix rank.
    Use `Basis.load` to read the saved `model`.
    """
    basis = pca.fit_pca(inputs.materialize_catalog(spark, data_dir, "vector"))
    basis.save(spark, f"{resolve_output_folder(spark, output)}/model")
    return basis.spectrum(spark)


def project_new_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the catalog's PCA model, reload it and use it to embed the vectors in the change feed.

    New tiles become comparable without refitting. Returns `update_id`, `tile_id`, `embedding` and `norm`
    for every valid update that is not a delete.
    """
    model_path = f"{resolve_output_folder(spark, output)}/model"
    pca.fit_pca(inputs.materialize_catalog(spark, data_dir, "vector")).save(
        spark, model_path
    )
    upserts = read_table(spark, data_dir, "vector_updates").filter("NOT is_delete")
    valid_upserts = catalog.select_valid_rows(upserts, "update_id", "vector").distinct()
    return _with_norm(
        valid_upserts.select(
            "update_id", "tile_id", Basis.load(spark, model_path).embed()
        )
    )


def svd_by_batch(
    spark: SparkSession, data_dir: str, batches: int = group_pca.BATCHES
) -> DataFrame:
    """Split the tiles into batches and embed each batch in its own SVD basis.

    Returns `tile_id`, `batch_id`, the batch's number of `components`, the zero-padded `embedding` and its
    `norm`. Embeddings are comparable within a batch only.
    """
    return _with_norm(
        group_pca.svd_by_batch(
            inputs.load_catalog_tiles(spark, data_dir, "vector"), batches
        )
    )


def svd_by_scene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each scene's tiles in a per-scene SVD basis.

    Returns `tile_id`, `scene_id`, the scene's number of `components`, the zero-padded `embedding` and its
    `norm`. Embeddings are comparable within a scene only.
    """
    tiles = inputs.materialize_catalog(spark, data_dir, "scene_id", "vector")
    return _with_norm(group_pca.svd_by_group(tiles, "scene_id"))


def dense_vector_embeddings(
    spark: SparkSession, data_dir: str, length: int = 64
) -> DataFrame:
    """Apply the same PCA reduction to a generic table of real-valued vectors.

    Only rows of `embeddings` with `length` finite values are included. Returns `vec_id`, `reduced` and
    its `norm`.
    """
    valid_rows = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding", length)
    )
    vectors = valid_rows.select(
        "vec_id", col("embedding").cast("array<double>").alias("vector")
    )
    return _with_norm(pca.pca_embed(vectors)).withColumnRenamed("embedding", "reduced")


def approx_pca_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a near-optimal basis with randomized PCA in a few cheap passes; report each component and its variance.

    Returns `component`, `variance` and the orthonormal `loadings`, or no rows for an empty catalog.
    """
    basis = approximate_pca.fit_randomized(
        inputs.materialize_catalog(spark, data_dir, "vector")
    )
    variance = try_divide(col("singular_value") ** 2, lit(basis.row_count)).alias(
        "variance"
    )
    return basis.spectrum(spark).select("component", variance, "loadings").dropna()


def merged_batch_embeddings(
    spark: SparkSession, data_dir: str, batches: int = group_pca.BATCHES
) -> DataFrame:
    """Summarize each batch separately, merge the summaries into one basis and project all tiles onto it.

    Unlike `svd_by_batch`, results are comparable across batches. Returns `tile_id` and `scores`, which keep
    the scale of the z-scores.
    """
    tiles = inputs.materialize_catalog(spark, data_dir, "vector")
    basis = approximate_pca.fit_merged_batches(tiles, batches)
    return tiles.select("tile_id", basis.embed(scale="scores").alias("scores"))


def unusual_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tile by its ten-component PCA reconstruction error, to find outlier regions.

    Returns `tile_id`, the squared reconstruction error as `residual`, and `lost_share`, that error as a
    fraction of the tile's sum of squared z-scores.
    """
    tiles = inputs.materialize_catalog(spark, data_dir, "vector")
    return pca.compute_residuals(tiles, pca.fit_pca(tiles))


def tile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalog into twelve clusters of visually similar tiles.

    Returns `tile_id`, `cluster_id` and the `distance` to the cluster centroid. The result is deterministic
    for a given catalog.
    """
    return clusters.cluster_tiles(
        inputs.materialize_catalog_embeddings(spark, data_dir)
    )


def _with_norm(embeddings: DataFrame) -> DataFrame:
    return embeddings.withColumn("norm", norm("embedding"))
