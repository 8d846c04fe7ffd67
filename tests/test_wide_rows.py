"""Tests that wide rows reach Python workers in batches of a few megabytes, even with default Spark settings."""

from hashlib import md5

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, when

from tests import samples
from tests.test_task_memory import measure_peak_bytes
from tilekin.functions import arrow, hashing
from tilekin.functions.blocks import closest
from tilekin.functions.vectors import FEATURE_COUNT, pack_matrix
from tilekin.jobs import JOBS
from tilekin.operators import (
    approximate_pca,
    catalog,
    lsh,
    pca,
    ranking,
    scenes,
    skew,
    stats,
    summaries,
)
from tilekin.operators.basis import Basis
from tilekin.operators.tiles import (
    block_means,
    explode_lines,
    explode_pixels,
    tile_features,
    tile_intensity,
)
from tilekin.sources.tables import read_table_stream, read_table
from tilekin.streaming import sinks
from tilekin.streaming.replay import catch_up

MAX_BYTES = 4 * 2**20
FEATURES = np.random.default_rng(0).integers(-1, 2, (1024, FEATURE_COUNT), np.int8)


@pytest.fixture
def plain(spark, monkeypatch):
    """An untuned session in which `mapInArrow` tasks fail on batches larger than `MAX_BYTES`."""
    dataframe_cls = type(spark.range(0))
    original = dataframe_cls.mapInArrow

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > MAX_BYTES:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return original(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    session = spark.newSession()
    # Read a small table in a single task to simulate one partition of a large table.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture
def strict(plain, monkeypatch):
    """The `plain` session, with the batch size limit also enforced for Arrow UDFs."""
    original = arrow_udf

    def checked_arrow_udf(func, return_type):
        def call_with_size_check(*arrays: pa.Array) -> pa.Array:
            if (batch_bytes := sum(array.nbytes for array in arrays)) > MAX_BYTES:
                raise MemoryError(f"a batch of {batch_bytes} bytes")
            return func(*arrays)

        return original(call_with_size_check, return_type)

    monkeypatch.setattr(F, "arrow_udf", checked_arrow_udf)
    return plain


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tiles = [
        (f"s-{n}", "s", features, samples.day(0))
        for n, features in enumerate(FEATURES.tolist())
    ]
    tables = samples.make_tiny_tables() | {"tile_vectors": tiles}
    tables["vector_updates"] = [(1, "s-0", "s", True, None, samples.day(1))]
    tables["search_requests"] = [(1, "s-1", samples.day(2))]
    return samples.write_tables(tmp_path_factory.mktemp("wide"), tables)


def copies(session, count: int):
    """Create a single-partition DataFrame of `count` tiles that all have the vector `FEATURES[0]`."""
    vector_col = lit(pack_matrix(FEATURES[:1])[0].as_py()).alias("vector")
    return session.range(0, count, 1, 1).select(
        col("id").cast("string").alias("tile_id"), vector_col
    )


def test_map_wide_rows_preserves_rows_of_any_size(plain):
    items_expr = "CASE id % 4 WHEN 1 THEN array() WHEN 2 THEN array(struct(id), NULL) END AS items"
    df = plain.range(0, 60, 1, 2).selectExpr("nullif(id % 3, 0) AS key", items_expr)
    row_size = expr(
        "array(NULL, 0, 500000, 9000000000)[int(nvl(key, 0)) + nvl2(items, 1, 0)]"
    )
    assert (
        arrow.map_wide_rows(df, row_size, lambda batches: batches, df.schema).collect()
        == df.collect()
    )
    ids_df = plain.range(50)
    assert (
        arrow.map_wide_rows(
            ids_df, lit(10**5), lambda batches: batches, ids_df.schema
        ).collect()
        == ids_df.collect()
    )


def test_feature_validation_uses_small_batches(plain, data_dir):
    valid_df = catalog.select_valid_rows(
        read_table(plain, data_dir, "tile_vectors"), "vector"
    )
    assert dict(valid_df.collect()) == {
        f"s-{n}": v for n, v in enumerate(pack_matrix(FEATURES).to_pylist())
    }


def test_nearest_neighbour_search_uses_small_batches(plain):
    nearest_df = ranking.find_nearest_by_features(
        copies(plain, 5000), copies(plain, 1), k=2
    )
    assert sorted(nearest_df.collect()) == [("0", 1, "1", 0), ("0", 2, "10", 0)]


def test_catalog_merge_uses_small_batches(plain, data_dir):
    merged = JOBS["catalog_merge"](plain, data_dir).collect()
    assert sorted(row.tile_id for row in merged) == sorted(
        f"s-{n}" for n in range(1, len(FEATURES))
    )


def test_projection_and_z_scores_do_not_materialize_shard_as_float64():
    means = FEATURES.mean(axis=0)
    stds = FEATURES.std(axis=0)
    basis = Basis(len(FEATURES), means, stds, np.ones(10), np.eye(10, FEATURE_COUNT))
    shard = pack_matrix(FEATURES)
    project = basis.projection("scores")
    assert measure_peak_bytes(lambda: project(shard)) < 2 * FEATURES.size
    assert (
        measure_peak_bytes(lambda: approximate_pca._float32_z_scores(shard, basis))
        < 6 * FEATURES.size
    )
    assert np.allclose(
        arrow.lists_to_matrix(project(shard)), basis.z_matrix(shard)[:, :10]
    )
    assert np.array_equal(
        approximate_pca._float32_z_scores(shard, basis),
        np.float32(basis.z_matrix(shard)),
    )


def test_tally_uses_small_batches(plain):
    counts = stats.tally(copies(plain, 5000)).orderBy("pos").toArrow()
    assert np.array_equal(counts["rises"], 5000 * (FEATURES[0] > 0))


def test_approximate_pca_basis_uses_small_batches(plain, data_dir):
    loadings = arrow.lists_to_matrix(
        JOBS["approx_pca_basis"](plain, data_dir).toArrow()["loadings"]
    )
    assert np.allclose(loadings @ loadings.T, np.eye(10))


def test_exact_distances_unpack_vectors_in_chunks():
    packed, results = pack_matrix(FEATURES), []
    peak_bytes = measure_peak_bytes(
        lambda: results.extend(ranking._squared_feature_distances(packed[:1], packed))
    )
    assert peak_bytes < 2 * FEATURES.size
    assert np.array_equal(results[0], np.square(FEATURES - FEATURES[0]).sum(axis=1))


def test_catalog_signatures_use_small_batches(plain, data_dir):
    assert JOBS["chunk_signatures"](plain, data_dir).count() == len(FEATURES)


def test_live_search_reads_catalog_in_small_batches(plain, data_dir):
    assert JOBS["stream_live_search"](plain, data_dir).collect() == [(1, True, None, 0)]


def test_partition_product_sums_use_small_batches(plain):
    last_panel = (
        pca._sum_products_by_partition(copies(plain, 4000).select("vector"), 1)
        .filter("panel = 31")
        .collect()
    )
    assert summaries.decode(last_panel[0].summary)[-1, -1] == 4000


def test_fixed_size_batches_rebatches_uneven_input_in_order():
    chunks = np.split(np.arange(23), [0, 3, 3, 14, 15, 19])
    rebatched = arrow.fixed_size_batches(
        (pa.record_batch({"n": chunk}) for chunk in chunks), 5
    )
    assert [b["n"].to_pylist() for b in rebatched] == [
        list(range(23))[start : start + 5] for start in range(0, 23, 5)
    ]


def test_archive_decoding_uses_small_batches(plain):
    # Generate synthetic corrupt archives.
    content_expr = "binary(repeat('x', nullif(int(id), 0) * 2000)) AS file_bytes"
    decoded_df = scenes.extract_georeferenced_features(
        plain.range(0, 100, 1, 1).selectExpr("string(id) AS scene_id", content_expr)
    )
    assert [row.status for row in decoded_df.collect()] == ["no_bytes"] + [
        "bad_zip"
    ] * 99


def test_block_comparison_uses_small_batches(plain):
    def count_pairs(left, right):
        yield pa.record_batch({"pairs": [left.num_rows * right.num_rows]})

    plain.conf.set("spark.sql.shuffle.partitions", "1")
    tiles_df = copies(plain, 4000).withColumn("key", expr("int(tile_id) % 100"))
    blocks_df = skew.paired_blocks(
        tiles_df, tiles_df, "key", skew.SliceSizes(1024, 1024)
    )
    assert (
        skew.compare_blocks(blocks_df, count_pairs, "pairs bigint").collect()
        == [(1600,)] * 100
    )


def test_new_tile_matching_uses_small_batches(plain, data_dir):
    matches = JOBS["new_tile_matches"](plain, data_dir).collect()
    assert {(row.match_count, row.best_id) for row in matches} == {(0, None)}


def test_change_backlog_unioned_with_requests_uses_small_batches(plain, tmp_path):
    updates = [
        (n, f"s-{n}", "s", False, row, samples.day(1))
        for n, row in enumerate(FEATURES.tolist())
    ]
    tables = {
        "search_requests": [(1, "asked", samples.day(2))],
        "vector_updates": updates,
    }
    input_dir = samples.write_tables(tmp_path, tables)
    output_dir = str(tmp_path / "output")
    for name in tables:
        read_table(plain, input_dir, name).coalesce(1).write.parquet(
            f"{input_dir}/feeds/{name}"
        )
    requests_df, changes_df = (
        read_table_stream(plain, f"{input_dir}/feeds/{name}", name) for name in tables
    )
    events_df = requests_df.select("tile_id").union(
        catalog.select_valid_changes(changes_df, "signature").select("tile_id")
    )
    catch_up(sinks.to_batches(events_df, output_dir, "seen"))
    assert (
        sinks.read_append_only_table(
            plain, f"{output_dir}/seen", "tile_id string"
        ).count()
        == len(FEATURES) + 1
    )


def test_merged_tiles_are_hashed_in_small_batches(strict, tmp_path):
    tiles = [(f"s-{n}", "s", FEATURES[0], samples.day(0)) for n in range(4000)]
    input_dir = samples.write_tables(tmp_path, {"tile_vectors": tiles})
    digest_counts_df = (
        JOBS["catalog_merge"](strict, input_dir).groupBy("digest").count()
    )
    assert digest_counts_df.collect() == [
        (md5(FEATURES[0].astype("<i8")).hexdigest(), 4000)
    ]


def test_with_column_from_wide_preserves_nulls_duplicates_and_order(strict):
    packed = pack_matrix(FEATURES[:2]).to_pylist()
    input_rows = [
        (packed[0], 1),
        (None, 2),
        (packed[1], None),
        (packed[0], 1),
        (None, None),
    ]
    df = strict.createDataFrame(input_rows, "vector binary, number int").coalesce(1)
    derived_df = arrow.with_column_from_wide(
        df, "vector", "digest", hashing.digest("vector")
    )
    digests = {
        vector: md5(row.astype("<i8")).hexdigest()
        for vector, row in zip(packed, FEATURES)
    }
    assert derived_df.collect() == [
        (vector, number, digests.get(vector)) for vector, number in input_rows
    ]
    assert derived_df.filter("number = 2").collect() == [(None, 2, None)]


def test_every_randomized_pca_pass_uses_small_batches(plain):
    negated_col = lit(pack_matrix(-FEATURES[:1])[0].as_py())
    vector_col = when(expr("int(tile_id) % 2 = 0"), negated_col).otherwise(
        col("vector")
    )
    basis = approximate_pca.fit_randomized(
        copies(plain, 5000).withColumn("vector", vector_col)
    )
    assert basis.singular_values[0] ** 2 / 5000 == pytest.approx(
        np.count_nonzero(FEATURES[0])
    )


def test_scatter_holds_one_chunk_of_unpacked_vectors():
    scaler = stats.ScalerModel(
        len(FEATURES), FEATURES.mean(axis=0), FEATURES.std(axis=0)
    )
    packed = pack_matrix(FEATURES)
    directions = np.eye(3, FEATURE_COUNT)
    results = []
    assert (
        measure_peak_bytes(lambda: results.append(scaler.scatter(directions, packed)))
        < 1.8 * FEATURES.size
    )
    z_scores = scaler.z_matrix(packed)
    assert np.allclose(results[0], z_scores[:, :3].T @ z_scores)
    assert np.array_equal(results[0], scaler.scatter(directions, FEATURES))


def test_skewed_band_is_compared_without_materializing_all_pairs():
    count, results = len(FEATURES), []
    tile_ids = [f"t{n:04}" for n in range(count)]
    vectors = np.eye(count, FEATURE_COUNT, dtype=np.int8)
    constant_columns = {
        "signature": ["0" * 128] * count,
        "band": [0] * count,
        "tiles": [2] * count,
    }
    block = pa.record_batch(
        {"tile_id": tile_ids, "kind": tile_ids, "vector": pack_matrix(vectors)}
        | constant_columns
    )
    assert (
        measure_peak_bytes(lambda: results.extend(closest(block, block, 4)))
        < 8 * count**2
    )
    rows = [tuple(row.values()) for row in pa.Table.from_batches(results).to_pylist()]
    assert rows == [
        (tile_id, 2 * (count - 1), 2, tile_ids[tile_id == tile_ids[0]])
        for tile_id in tile_ids
    ]


@pytest.mark.parametrize(
    "operator, figure, per_tile",
    [
        (tile_features, "octet_length(vector)", 1240),
        (block_means, "size(cells)", 2500),
        (tile_intensity, "size(cells)", 2500),
        (explode_lines, "octet_length(line)", 10_000),
        (explode_pixels, "r", 2500 * ord("x")),
    ],
)
def test_pixel_operators_use_small_batches(strict, operator, figure, per_tile):
    shape_exprs = "50 AS height", "50 AS width", "4 AS channels"
    pixels_expr = "binary(repeat('x', CASE id WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE 10000 END)) AS pixels"
    tiles_df = strict.range(0, 602, 1, 1).selectExpr(
        "string(id) AS tile_id", *shape_exprs, pixels_expr
    )
    assert operator(tiles_df).agg(expr(f"sum({figure})")).first()[0] == 600 * per_tile


def test_packed_vector_signatures_use_small_batches(strict):
    signature_counts_df = (
        lsh.chunk_signatures(copies(strict, 4000)).groupBy("signature").count()
    )
    assert signature_counts_df.collect() == [
        (hashing.sign_matrix(FEATURES[:1])[0].as_py(), 4000)
    ]
