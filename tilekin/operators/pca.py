"""Exact, single-pass PCA of z-scored vectors over any number of rows.

Each task aggregates its rows into sums of feature products (a Gram matrix), whose size depends only
on the vector length. For packed vectors these sums are integers, so the model does not depend on
the partitioning. The partial sums are merged by tree aggregation, a single task computes the leading
eigenvectors, and only the fitted model is collected to the driver.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    xxhash64,
    zip_with,
)

from tilekin.functions import arrow, products
from tilekin.functions.distances import zero_below
from tilekin.functions.eigen import leading_eigenpairs
from tilekin.functions.vectors import as_matrix, is_packed
from tilekin.operators import summaries
from tilekin.operators.basis import BASIS_SCHEMA, DEFAULT_COMPONENTS, Basis
from tilekin.operators.skew import estimate_row_bytes, get_slice_row_limit
from tilekin.operators.stats import ScalerModel

_RESIDUAL_NOISE = 1e-6
_BLOCK_ROWS = 1024
# A shard's Gram matrix takes tens of megabytes, so it needs thousands of rows to amortize the cost.
_MIN_SHARD_ROWS = 8192
_MAX_SHARD_ROWS = 100_000
_MAX_TASKS_PER_SHARD = 8


class GroupSizes(NamedTuple):
    """Number of groups, total row count, and row count of the largest group."""

    groups: int
    total: int
    largest: int


def fit_pca(
    vectors: DataFrame, column: str = "vector", k: int = DEFAULT_COMPONENTS
) -> Basis:
    """Fit a PCA basis on a materialized table of packed vectors or equal-length arrays of doubles."""
    packed = is_packed(vectors, column)
    count, origin = vectors.agg(
        F.count("*"), lit(None) if packed else F.min(column)
    ).first()
    if not count:
        return Basis.empty(k)

    # Shift floating-point vectors by one of the rows to avoid catastrophic cancellation with large means.
    values = (
        col(column)
        if packed
        else zip_with(column, lit(np.array(origin)), lambda a, b: a - b)
    )
    basis = fit_from_product_sums(
        _compute_global_product_sums(vectors, values, count), k
    )
    return basis if packed else replace(basis, means=basis.means + origin)


def product_sums(vectors: DataFrame) -> DataFrame:
    """Return the exact Gram matrix of a materialized table of packed vectors, as one `summary` per `panel`."""
    if count := vectors.count():
        return _compute_global_product_sums(vectors, col("vector"), count)
    return vectors.limit(0).selectExpr("0 AS panel", "vector AS summary")


def fit_from_product_sums(sums: DataFrame, k: int = DEFAULT_COMPONENTS) -> Basis:
    """Fit a PCA basis from the output of `product_sums`."""
    fitted = _solve_groups(sums.withColumn("whole", lit(0)), "whole", k).toArrow()
    return Basis.from_row(fitted) if fitted.num_rows else Basis.empty(k)


def pca_embed(
    vectors: DataFrame,
    column: str = "vector",
    k: int = DEFAULT_COMPONENTS,
    scale: str = "unit",
) -> DataFrame:
    """Replace `column` with `embedding`, its projection onto a single basis fitted on all rows."""
    embedding = fit_pca(vectors, column, k).embed(column, scale)
    return vectors.select(*vectors.drop(column).columns, embedding)


def compute_residuals(vectors: DataFrame, basis: Basis) -> DataFrame:
    """Return each tile's reconstruction error as `residual`, and as a fraction of its energy, `lost_share`."""
    energies = vectors.select(
        "tile_id",
        basis.energy("vector").alias("energy"),
        basis.captured().alias("captured"),
    )
    residual = zero_below(col("energy") - col("captured"), _RESIDUAL_NOISE)
    lost_share = coalesce(try_divide(residual, col("energy")), lit(0.0))
    return energies.select(
        "tile_id", residual.alias("residual"), lost_share.alias("lost_share")
    )


def fit_groups(df: DataFrame, by: str, k: int, sizes: GroupSizes) -> DataFrame:
    """Fit one `Basis` row per group. `df` must have `group_rows`, a `draw` hash for sharding, and `vector`."""
    return _solve_groups(_group_products(df, by, sizes), by, k)


def _compute_global_product_sums(
    vectors: DataFrame, values: Column, count: int
) -> DataFrame:
    """Compute the Gram matrix of all rows.

    Rows are repartitioned into shards only if the existing partitions are too few, or too small to
    amortize their partial sums.
    """
    sizes = GroupSizes(1, count, count)
    shard_rows, tasks_per_shard = _plan_shards(vectors, sizes)
    if tasks_per_shard == 1:
        partitions = vectors.rdd.getNumPartitions()
        if (
            vectors.sparkSession.sparkContext.defaultParallelism
            <= partitions
            <= 2 * count / shard_rows
        ):
            return _sum_products_by_partition(
                vectors.select(values.alias("vector")), partitions
            )
    single_group = vectors.select(
        lit(0).alias("whole"),
        lit(count).alias("group_rows"),
        xxhash64(*vectors.columns).alias("draw"),
        values.alias("vector"),
    )
    return _group_products(single_group, "whole", sizes).select("panel", "summary")


def _sum_products_by_partition(vectors: DataFrame, partitions: int) -> DataFrame:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = arrow.fixed_size_batches(batches, _BLOCK_ROWS)
        panels = products.compute_gram_panels(
            (as_matrix(b["vector"]) for b in blocks), range(products.NUM_PANELS)
        )
        for panel, sums in panels.items():
            yield pa.record_batch(
                {"panel": np.int32([panel]), "summary": [summaries.encode(sums)]}
            )

    partials = arrow.map_wide_rows(
        vectors,
        estimate_row_bytes(vectors),
        compute_partial_sums,
        "panel int, summary binary",
    )
    totals = summaries.merge(
        partials.withColumn("shard", spark_partition_id()), ["panel"], partitions
    )
    return totals.select("panel", "summary")


def _group_products(df: DataFrame, by: str, sizes: GroupSizes) -> DataFrame:
    shard_rows, tasks_per_shard = _plan_shards(df, sizes)
    num_shards = math.ceil(sizes.total / shard_rows) + sizes.groups - 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = arrow.fixed_size_batches(batches, _BLOCK_ROWS)
        first_block = next(blocks)
        shard_key = first_block.select([by, "shard"]).take([0])
        assigned_panels = products.panels_for_partition(
            first_block["share"][0].as_py(), tasks_per_shard
        )
        matrices = (
            as_matrix(block["vector"])
            for block in itertools.chain([first_block], blocks)
        )
        for panel, sums in products.compute_gram_panels(
            matrices, assigned_panels
        ).items():
            panel_key = shard_key.append_column("panel", pa.array([panel], pa.int32()))
            yield panel_key.append_column("summary", pa.array([summaries.encode(sums)]))

    # Shards are few and expensive, so assign them round-robin; hash collisions would put several in one task.
    shard_index = pmod(F.hash(by).cast("bigint") + col("shard"), lit(num_shards))
    sharded = (
        df.withColumn(
            "shard", pmod("draw", ceil(col("group_rows") / shard_rows)).cast("int")
        )
        .withColumn("share", explode(sequence(lit(0), lit(tasks_per_shard - 1))))
        .select(
            (shard_index * tasks_per_shard + col("share")).cast("int").alias("task"),
            by,
            "shard",
            "share",
            "vector",
        )
        .repartitionById(num_shards * tasks_per_shard, "task")
    )
    key_ddl = df.select(by).schema.toDDL()
    partials = sharded.groupBy("task", by, "shard").applyInArrow(
        compute_partial_sums, f"{key_ddl}, shard int, panel int, summary binary"
    )
    return summaries.merge(
        partials, [by, "panel"], math.ceil(sizes.largest / shard_rows)
    )


def _solve_groups(totals: DataFrame, by: str, k: int) -> DataFrame:
    def fit_basis(group: pa.Table) -> pa.Table:
        order = np.argsort(group["panel"].to_numpy())
        panels = [summaries.decode(group["summary"][i].as_py()) for i in order]
        # The last entry is the row count, which is 0 if every row has since been subtracted from the sums.
        basis = (
            _leading_components(products.Covariance(panels), k)
            if panels[-1][-1, -1]
            else Basis.empty(k)
        )
        return basis.to_row().add_column(0, by, group[by][:1])

    return totals.groupBy(by).applyInArrow(
        fit_basis, f"{totals.select(by).schema.toDDL()}, {BASIS_SCHEMA}"
    )


def _plan_shards(df: DataFrame, sizes: GroupSizes) -> tuple[int, int]:
    """Return rows per shard and tasks per shard. With fewer shards than cores, panels are split across tasks."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_shards = max(
        sizes.total / get_slice_row_limit(df, _MIN_SHARD_ROWS), sizes.groups
    )
    cores_per_shard = min(math.ceil(cores / max_shards), _MAX_TASKS_PER_SHARD)
    tasks_per_shard = 2 ** int(math.log2(cores_per_shard))
    return (
        min(
            math.ceil(sizes.total / (cores // tasks_per_shard)),
            get_slice_row_limit(df, _MAX_SHARD_ROWS),
        ),
        tasks_per_shard,
    )


def _leading_components(covariance: products.Covariance, k: int) -> Basis:
    scaler = ScalerModel(covariance.row_count, covariance.means, covariance.stds)
    weights = scaler.weights * math.sqrt(scaler.row_count)
    eigenpairs = leading_eigenpairs(
        lambda rows: covariance.times(rows * weights) * weights, len(weights), k
    )
    return Basis.from_eigenpairs(scaler, *eigenpairs, k)
