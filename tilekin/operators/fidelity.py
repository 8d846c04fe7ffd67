"""Metrics for how well the top principal components preserve pairwise distances between tiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tilekin.functions import arrow
from tilekin.functions.distances import DISTANCE_EPSILON
from tilekin.functions.vectors import as_matrix
from tilekin.operators.basis import Basis
from tilekin.operators.ranking import join_pair_tiles


def compute_distance_fidelity(
    tiles: DataFrame, pairs: DataFrame, basis: Basis
) -> DataFrame:
    """Compare the reduced and full distances of `pairs` for each number of leading `dimensions`.

    `correlation` is the Pearson correlation between z-score distances and embedding distances, or null if
    either is constant. `kept_share` is the fraction of the total squared distance those dimensions retain.
    """
    project = basis.projection()

    @arrow.arrow_column_udf(
        "struct<full: double, reduced: array<double>, kept: array<double>>"
    )
    def compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
        full = np.sqrt(np.square(as_matrix(left) - as_matrix(right)) @ basis.weights**2)
        sq_diffs = np.square(
            arrow.lists_to_matrix(project(left)) - arrow.lists_to_matrix(project(right))
        )
        reduced = np.sqrt(sq_diffs.cumsum(axis=1))
        retained = (sq_diffs * basis.singular_values**2).cumsum(axis=1)
        reduced[reduced < DISTANCE_EPSILON] = 0
        columns = [full, *map(arrow.matrix_to_lists, (reduced, retained))]
        return pa.StructArray.from_arrays(columns, ["full", "reduced", "kept"])

    vector_pairs = join_pair_tiles(
        pairs.filter("probe_id != candidate_id"), tiles.select("tile_id", "vector")
    )
    distances = vector_pairs.select(
        compute_distances("probe_vector", "vector").alias("pair")
    ).select("pair.*")
    exploded = distances.selectExpr(
        "full", "posexplode(arrays_zip(reduced, kept)) AS (place, cut)"
    )
    has_variance = " AND ".join(
        f"max({d}) - min({d}) > {DISTANCE_EPSILON} * max({d})"
        for d in ("full", "cut.reduced")
    )
    pearson = (
        "covar_pop(full, cut.reduced) / stddev_pop(full) / stddev_pop(cut.reduced)"
    )
    metrics = exploded.groupBy((col("place") + 1).alias("dimensions")).agg(
        count("*").alias("pair_count"),
        expr(
            f"if({has_variance}, least(greatest({pearson}, -1), 1), NULL) AS correlation"
        ),
        expr("try_divide(sum(cut.kept), sum(full * full)) AS kept_share"),
    )
    # Beyond the rank, `kept_share` varies only by rounding error. A running max keeps it non-decreasing.
    return metrics.withColumn(
        "kept_share",
        F.max("kept_share").over(
            Window.partitionBy("pair_count").orderBy("dimensions")
        ),
    )
