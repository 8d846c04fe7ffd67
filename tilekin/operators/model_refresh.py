"""Incrementally update a stored PCA model from catalogue changes, without a full refit.

The model is derived from integer sums of products. A refresh adds the sums of the incoming vectors and
subtracts those of the vectors they replace, which gives exactly the same sums as a full refit. Products are
computed only for changed tiles; the others are just re-projected, without a shuffle.

The new components may be reordered, have flipped signs, or be mixed where their variances are close. The
new space is therefore aligned as closely as possible with the old one, using the unchanged tiles as anchors
(orthogonal Procrustes; Schoenemann, 1966). The alignment preserves distances.

The folder holds the catalogue as a `KeyedTable`, alongside `products`, `model` and `embeddings`. A refresh
commits all four atomically, so a failed run can be retried without counting any change twice.
"""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tilekin.functions import arrow
from tilekin.functions.distances import DISTANCE_EPSILON, euclidean, norm, zero_below
from tilekin.operators import catalog, pca, summaries
from tilekin.operators.basis import BASIS_SCHEMA, DEFAULT_COMPONENTS, Basis
from tilekin.operators.incremental import open_catalog_table
from tilekin.operators.skew import broadcast_if_small
from tilekin.session import materialize
from tilekin.sources.outputs import Draft, Snapshot

_PRODUCTS_TABLE = "products"


class AlignedBasis(NamedTuple):
    """A PCA basis and the orthogonal `alignment` matrix applied to its embeddings."""

    basis: Basis
    alignment: np.ndarray

    @staticmethod
    def load(snapshot: Snapshot) -> "AlignedBasis":
        """Load the model from a snapshot committed by `initialise_model` or `refresh_model`."""
        row = snapshot.table("model").toArrow()
        return AlignedBasis(
            Basis.from_row(row), arrow.lists_to_matrix(row["alignment"][0].values)
        )

    def embed(self, vector: Column | str = "vector") -> Column:
        """Project a packed vector to its aligned `embedding`. Equal vectors get equal embeddings."""
        return self.as_one_map().embed(vector, "scores")

    def as_one_map(self) -> Basis:
        """Return a single basis whose scores are the aligned embeddings."""
        scales = np.where(self.basis.singular_values > 0, self.basis.singular_values, 1)
        return replace(
            self.basis,
            loadings=self.alignment.T @ (self.basis.loadings / scales[:, None]),
        )


def initialise_model(
    tiles: DataFrame, folder: str, k: int = DEFAULT_COMPONENTS
) -> Snapshot:
    """Fit a model to a stored table of `tile_id`, `scene_id` and packed `vector`, and save its refresh state."""
    draft = Draft(tiles.sparkSession, folder)
    products = draft.write({_PRODUCTS_TABLE: pca.product_sums(tiles)})[_PRODUCTS_TABLE]
    model = AlignedBasis(pca.fit_from_product_sums(products, k), np.eye(k))
    embeddings = tiles.select("tile_id", model.embed(), lit(0.0).alias("movement"))
    return _commit_model(
        draft, catalog.with_null_change_columns(tiles), model, embeddings
    )


def refresh_model(snapshot: Snapshot, changes: DataFrame) -> Snapshot:
    """Apply changes from `catalog.select_valid_changes`, with `scene_id` and `vector`, to the latest snapshot.

    Changes that are not newer than the stored rows are ignored, so replaying a feed is idempotent. The
    `embeddings` table has each tile's `norm` and its `movement` since the previous commit (null if new).
    """
    table = open_catalog_table(snapshot.spark, snapshot.output)
    old_model = AlignedBasis.load(snapshot)
    upserts = materialize(
        table.newer(materialize(catalog.get_latest_changes(changes)), "vector")
    )
    if upserts.isEmpty():
        return snapshot
    updated = upserts.selectExpr("tile_id", "vector", "previous.vector AS before")
    remaining = table.rows().join(
        broadcast_if_small(updated.select("tile_id")), "tile_id", "anti"
    )
    unchanged = remaining.selectExpr("tile_id", "vector", "vector AS before").dropna()

    draft = snapshot.successor()
    products = draft.write(
        {
            _PRODUCTS_TABLE: _update_product_sums(
                snapshot.table(_PRODUCTS_TABLE), updated
            )
        }
    )[_PRODUCTS_TABLE]
    basis = pca.fit_from_product_sums(products, len(old_model.alignment))
    new_model = AlignedBasis(basis, _solve_procrustes(basis, old_model, unchanged))

    tiles = unchanged.union(updated.filter("vector IS NOT NULL"))
    embeddings = tiles.select(
        "*",
        new_model.embed(),
        old_model.embed(coalesce("before", "vector")).alias("earlier"),
    )
    movement = when(col("before").isNotNull(), euclidean("embedding", "earlier"))
    return _commit_model(
        draft, upserts, new_model, embeddings.withColumn("movement", movement)
    )


def _update_product_sums(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Update the sums of products by adding each `vector` and subtracting its `before` value. Either may be null."""

    @arrow.arrow_column_udf("binary")
    def negate_panels(panels: pa.Array) -> pa.Array:
        return pa.array(
            [summaries.encode(-summaries.decode(panel.as_py())) for panel in panels]
        )

    changed = updates.filter("NOT vector <=> before")
    added, removed = (
        pca.product_sums(changed.selectExpr("tile_id", f"{column} AS vector").dropna())
        for column in ("vector", "before")
    )
    terms = products, added, removed.withColumn("summary", negate_panels("summary"))
    base_shard, added_shard, removed_shard = (
        term.withColumn("shard", lit(i)) for i, term in enumerate(terms)
    )
    return summaries.merge(
        base_shard.union(added_shard).union(removed_shard), ["panel"], len(terms)
    ).drop("shard")


def _solve_procrustes(
    basis: Basis, old_model: AlignedBasis, anchors: DataFrame
) -> np.ndarray:
    """Return the orthogonal matrix that best aligns the anchors' new embeddings with their old ones."""
    if anchors.isEmpty():
        return np.eye(len(old_model.alignment))
    projections = basis.projection(), old_model.as_one_map().projection("scores")

    def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
        new_embeddings, old_embeddings = (
            arrow.lists_to_matrix(project(batch["vector"])) for project in projections
        )
        return new_embeddings.T @ old_embeddings

    u, _, vt = np.linalg.svd(
        summaries.sum_over_rows(anchors.select("vector"), compute_cross_products)
    )
    return u @ vt


def _commit_model(
    draft: Draft, changes: DataFrame, model: AlignedBasis, embeddings: DataFrame
) -> Snapshot:
    table = open_catalog_table(draft.spark, draft.output)
    model_row = model.basis.to_row().append_column(
        "alignment", [[model.alignment.tolist()]]
    )
    embedding_norm = zero_below(norm("embedding"), DISTANCE_EPSILON).alias("norm")
    draft.write(
        {
            **table.as_addition(changes),
            "model": draft.spark.createDataFrame(
                model_row, f"{BASIS_SCHEMA}, alignment array<array<double>>"
            ),
            "embeddings": embeddings.select(
                "tile_id", "embedding", embedding_norm, "movement"
            ),
        }
    )
    snapshot = draft.commit()
    table.compact_if_due()
    return snapshot
