"""Tests that skew-safe operators split hot keys and match their plain Spark equivalents."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, repeat, row_number, when

from tilekin.operators import components, ordering, skew


def make_skewed_df(spark, num_rows: int, id_col: str):
    """Build a DataFrame where half the rows have key 0, some have a null key and the rest are spread out."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 9 > 0 THEN id div 6 END AS key"
    return spark.range(num_rows).selectExpr(key_expr, f"id AS {id_col}")


def contents(df) -> list:
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def test_fits_broadcast_respects_size_limit(spark):
    session = spark.newSession()
    session.conf.set(skew.BROADCAST_LIMIT_SETTING, "10000")
    assert skew.fits_broadcast(session.range(10)) and skew.fits_broadcast(
        session.range(0)
    )
    assert not skew.fits_broadcast(session.range(1000))
    assert not skew.fits_broadcast(session.range(1).select(repeat(lit("x"), 10_000)))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [skew.skew_join, skew.salted_join])
def test_skew_joins_without_broadcast_match_plain_join(cramped_spark, join, how):
    left = make_skewed_df(cramped_spark, 200, "a")
    right = make_skewed_df(cramped_spark, 60, "b")
    assert contents(join(left, right, "key", how)) == contents(
        left.join(right, "key", how)
    )


def test_blocks_are_bounded_and_pair_rows_exactly_once(cramped_spark):
    left = make_skewed_df(cramped_spark, 300, "a")
    right = make_skewed_df(cramped_spark, 100, "b")
    blocks = skew.paired_blocks(
        left.dropna(), right.dropna(), "key", skew.SliceSizes(1000, 1000)
    ).collect()
    pairs = [(x.a, y.b) for block in blocks for x in block.left for y in block.right]
    assert sorted(pairs) == sorted(left.join(right, "key").select("a", "b").collect())
    assert max(len(side) for block in blocks for side in block) <= 20


def test_large_groups_are_sharded(cramped_spark):
    sharded_df, max_shards = skew.shard_groups(
        make_skewed_df(cramped_spark, 400, "a").dropna(), "key", 1000
    )
    shard_sizes = sharded_df.groupBy("key", "shard").count().collect()
    hot_rows = sum(row["count"] for row in shard_sizes if row.key == 0)
    assert (
        max_shards == math.ceil(hot_rows / 8)
        and max(row["count"] for row in shard_sizes) <= 20
    )
    assert {row.shard for row in shard_sizes if row.key} == {0}


@pytest.mark.parametrize("probe_count", [0, 5, 30])
def test_scan_pairs_every_tile_with_every_probe_once(cramped_spark, probe_count):
    def cross_join(tiles, probes):
        pairs = [
            (a, b) for a in tiles["id"].to_pylist() for b in probes["id"].to_pylist()
        ]
        yield pa.record_batch(list(map(list, zip(*pairs))), names=["tile", "probe"])

    input_dfs = cramped_spark.range(40), cramped_spark.range(probe_count)
    pairs_df = skew.scan_for_probes(*input_dfs, cross_join, "tile bigint, probe bigint")
    assert sorted(pairs_df.collect()) == [
        (a, b) for a in range(40) for b in range(probe_count)
    ]


@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_running_aggregates_continue_across_partitions(cramped_spark, combine):
    df = make_skewed_df(cramped_spark, 300, "a")
    value = when(col("a") % 7 == 0, F.hash("a").cast("bigint"))
    window = (
        Window.partitionBy("key")
        .orderBy("a")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = ordering.aggregate_preceding_rows(
        df, "key", ["a"], combine, value, "so_far"
    )
    assert contents(actual_df) == contents(
        df.withColumn("so_far", combine(value).over(window))
    )


def test_ranks_continue_across_partitions(cramped_spark):
    df = make_skewed_df(cramped_spark, 300, "a").withColumn("tie", col("a") % 5)
    expected_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("tie", "a"))
    )
    assert contents(ordering.rank_within_group(df, "key", ["tie", "a"])) == contents(
        expected_df
    )


def test_rows_are_numbered_in_code_point_order(cramped_spark):
    ids = ["B", "a-1", "a-10", "a-2", "é", "￮", "\U0001f30d"]
    df = cramped_spark.createDataFrame([(name,) for name in reversed(ids)], "id string")
    assert ordering.number_rows(df, "id", "n").collect() == [
        (name, n) for n, name in enumerate(ids, 1)
    ]


def test_hash_sample_is_independent_of_partitioning(spark):
    first, second = (
        ordering.hash_sample(spark.range(0, 5000, 1, n), "id", 20, 5000) for n in (1, 7)
    )
    assert first.count() == 20 and first.collect() == second.collect()


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_connected_components_handle_long_chains_and_large_stars(request, session):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(600)]
    edges += [("star", f"star{n}") for n in range(100)] + [
        ("pair0", "pair1"),
        ("pair1", "pair0"),
    ]
    edges_df = request.getfixturevalue(session).createDataFrame(
        edges, "a string, b string"
    )
    groups = (
        components.connected_components(edges_df)
        .groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    assert sorted(
        (len(nodes), len({node[:4] for node in nodes})) for _, nodes in groups
    ) == [
        (2, 1),
        (101, 1),
        (601, 1),
    ]


@pytest.mark.parametrize("hot_rows", [0, 900])
def test_join_with_counts_salts_hot_keys_and_matches_plain_join(spark, hot_rows):
    df = spark.range(1000).selectExpr(f"if(id < {hot_rows}, -1, id % 50) AS key", "id")
    counts = df.groupBy("key").count()
    salts = skew.compute_hot_key_salts(counts, "key")
    assert (salts and salts.collect()) == ([(-1, 15)] if hot_rows else None)
    assert contents(skew.salted_join_with_counts(df, counts, "key")) == contents(
        df.join(counts, "key")
    )
