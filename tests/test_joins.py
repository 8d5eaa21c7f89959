"""Tests for join and graph operators: correctness against brute-force references, and handling of key skew."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from forecourt.operators.graph import connected_components, resolve_roots
from forecourt.operators.joins import (
    band_self_join,
    lookup,
    salted_lookup,
    self_join_size,
)
from forecourt.operators.matching import duplicate_links, duplicate_pairs
from forecourt.sources.literals import create_local_df
from tests.brute_force import component_roots
from tests.compare import as_tuples, assert_same_rows
from tests.plans import executed_plan, max_partition_rows


def test_lookup_matches_null_keys(spark):
    df = create_local_df(
        spark, [("a", None), ("a", 1), (None, None), ("b", 2)], "x string, y int"
    )
    lookup_df = create_local_df(
        spark,
        [("a", None, 10), (None, None, 20), ("a", 2, 30)],
        "x string, y int, found int",
    )
    expected = [("a", None, 10), ("a", 1, None), (None, None, 20), ("b", 2, None)]
    assert_same_rows(lookup(df, lookup_df, ["x", "y"]), expected)


def test_non_broadcast_lookup_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 10 < 8, 0, id % 997) AS key"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in executed_plan(joined_df)


@pytest.mark.parametrize("key", ["if(id % 10 < 8, NULL, id % 97)", "id % 97"])
def test_salted_lookup_matches_unsalted_and_balances_partitions(spark, configure, key):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(0, 8000, 1, 40).selectExpr(f"{key} AS key")
    lookup_df = df.groupBy("key").count().withColumn("found", col("count") + 1)
    salted_df = salted_lookup(df, lookup_df, ["key"], weight="count")
    assert_same_rows(salted_df, lookup(df, lookup_df.drop("count"), ["key"]))
    assert max_partition_rows(salted_df) < 8000 / 3


def test_self_join_size_is_exact_beyond_64_bits(spark):
    df = create_local_df(
        spark, [("a", 10**12 + 1), ("b", 3), (None, 7)], "key string, copies bigint"
    )
    total_pairs = (10**12 + 1) ** 2 + 9
    sizes_df = self_join_size(df, "key", "copies").select(
        "key", "pair_count", "total_pairs"
    )
    assert sorted(as_tuples(sizes_df)) == [
        ("a", total_pairs - 9, total_pairs),
        ("b", 9, total_pairs),
    ]


@pytest.mark.parametrize("rows_per_tile", [7, 1000])
def test_band_join_emits_each_pair_once_for_any_tile_size(spark, rows_per_tile):
    rng = Random(4)
    rows = [
        (i, rng.choice(["hot"] * 5 + ["b", f"own {i}"]), rng.randrange(5))
        for i in range(90)
    ]
    banded_df = create_local_df(spark, rows, "id int, key string, band int")
    pairs_df = band_self_join(banded_df, ["key"], "band", "id", rows_per_tile)
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and abs(a[2] - b[2]) <= 1
    ]
    assert_same_rows(
        pairs_df.selectExpr("least(a.id, b.id)", "greatest(a.id, b.id)"), expected
    )


def test_band_join_distributes_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(600).withColumns({"key": lit("hot"), "band": lit(0)})
    assert (
        max_partition_rows(
            band_self_join(skewed_df, ["key"], "band", "id", rows_per_tile=30)
        )
        < 600 * 599 / 2 / 4
    )


def test_sparse_duplicate_links_yield_same_components_as_all_pairs(spark):
    rng = Random(5)
    prices = [
        9025,
        9499,
        9500,
        10000,
        *(int(rng.lognormvariate(9, 1)) + 500 for _ in range(60)),
    ]
    cars = [
        (i, 1, float(rng.choice(prices)), 2018, 1.0, rng.choice("AaB?"), "m", "red")
        for i in range(250)
    ]
    schema = (
        "listing_id bigint, seller_id bigint, price_usd float, year int, mileage_km float, car_make string, "
        "model_name string, color string"
    )
    adverts_df = create_local_df(spark, cars, schema)
    edges = as_tuples(duplicate_links(adverts_df))
    assert max(Counter(src for src, _ in edges).values()) == 1
    assert component_roots(edges) == component_roots(
        [pair[:2] for pair in as_tuples(duplicate_pairs(adverts_df))]
    )


def test_resolve_roots_handles_deep_chains_and_detects_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 1100)]
    # In a 4-cycle, pointer jumping by four hops leaves every node pointing to itself.
    cycles = [(-1, -2), (-2, -3), (-3, -4), (-4, -1), (-5, -6), (-6, -7), (-7, -5)]
    tail = [(node - 1, node) for node in range(-30, -6)]
    roots_df = resolve_roots(
        create_local_df(spark, chain + cycles + tail, "node bigint, parent bigint")
    )
    assert_same_rows(
        roots_df,
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles + tail],
    )


def test_connected_components_match_brute_force(spark):
    rng = Random(6)
    path = rng.sample(range(1000, 1060), 60)
    random_edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    star_edges = [(5000, leaf) for leaf in range(2000, 2100)]
    edges = [
        *random_edges,
        *random_edges[:9],
        *zip(path, path[1:], strict=False),
        *star_edges,
        (9000, 9000),
    ]
    expected = [
        (node, root) for node, root in component_roots(edges).items() if node != root
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint")),
        expected,
    )
