"""Tests for sliced windows and exact quantiles: correctness against reference results, and handling of key skew."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lag,
    lead,
    spark_partition_id,
)

from forecourt.operators.ordered import (
    SlicedOrder,
    first_rows,
    magnitude_slice,
    time_slice,
    with_count_ranks,
)
from forecourt.operators.quantiles import exact_quantiles
from forecourt.sources.literals import create_local_df
from tests.compare import as_tuples, assert_same_rows


def reference_window():
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(2)
    values = [
        (key, position, rng.choice([1, 1, 1, 2, 3]), rng.choice([None, None, -4, 5, 9]))
        for key, size in (("hot", 300), ("few", 4), ("one", 1), (None, 30))
        for position in rng.sample(range(-500, 500), size)
    ]
    return create_local_df(
        spark, values, "key string, place int, value int, sparse int"
    )


@pytest.fixture(params=[1, 7, 60, 10_000])
def sliced(request):
    return SlicedOrder(["key"], ["place"], floor(col("place") / request.param))


def test_with_previous_matches_lag(rows, sliced):
    expected_df = rows.withColumn("before", lag("value").over(reference_window()))
    assert_same_rows(sliced.with_previous(rows, "value", "before"), expected_df)


def test_runs_collapse_consecutive_equal_values(rows, sliced):
    run_starts_df = rows.withColumn(
        "before", lag("value").over(reference_window())
    ).where("NOT (value <=> before)")
    expected_df = run_starts_df.withColumn(
        "until", lead("place").over(reference_window())
    )
    assert_same_rows(sliced.runs(rows, "value", "before", "until"), expected_df)


def test_with_nearby_matches_sliding_window(rows, sliced):
    expected_df = rows.withColumn(
        "near", collect_list("place").over(reference_window().rowsBetween(-3, 3))
    )
    assert_same_rows(sliced.with_nearby(rows, "place", 3, "near"), expected_df)


@pytest.mark.parametrize(
    ("running", "aggregate"),
    [(SlicedOrder.with_running_sums, F.sum), (SlicedOrder.with_running_maxima, F.max)],
)
def test_running_aggregates_match_reference_window(rows, sliced, running, aggregate):
    frames = (
        reference_window().rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    expected_df = rows.select(
        "*", *(aggregate("sparse").over(frame) for frame in frames)
    )
    assert_same_rows(running(sliced, rows, amount="sparse"), expected_df)


@pytest.mark.parametrize(
    ("slices", "place"),
    [
        (time_slice, "timestamp_seconds(id * 100)"),
        (time_slice, "timestamp_seconds(id * 10)"),
        (magnitude_slice, "id"),
    ],
)
def test_hot_key_is_distributed_across_partitions(spark, configure, slices, place):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(50_000).selectExpr("'hot' AS key", f"{place} AS place")
    lagged_df = SlicedOrder(
        ["key"], ["place"], slices(skewed_df, "place")
    ).with_previous(skewed_df, "place", "before")
    partition_sizes = [
        size
        for _, size in lagged_df.groupBy(spark_partition_id())
        .agg(count("before"))
        .collect()
    ]
    assert sum(partition_sizes) == 49_999
    assert max(partition_sizes) < 50_000 / 4


def test_magnitude_slices_are_non_decreasing(spark):
    numbers = [-3e38, -1e6, -1.0, -1e-9, 0.0, 1e-9, 0.5, 1.0, 12000.0, 12000.5, 3e38]
    sorted_df = create_local_df(spark, zip(numbers), "number double")
    slices = as_tuples(sorted_df.select(magnitude_slice(sorted_df, "number")))
    assert slices == sorted(slices)


def test_exact_quantiles_match_numpy(spark):
    rng, groups = Random(3), defaultdict(list)
    for key, size in (("hot", 999), ("even", 4), ("one", 1), (None, 50)):
        groups[key] = [
            rng.choice([0.0, 500.0, -rng.random(), rng.lognormvariate(9, 2)])
            for _ in range(size)
        ]
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("void", None)]

    quantiles_df = exact_quantiles(
        create_local_df(spark, records, "key string, value double"),
        ["key"],
        "value",
        low=0.0,
        q1=0.25,
        mid=0.5,
        high=1.0,
    )
    expected = [
        (key, len(v), np.mean(v), *np.quantile(v, [0, 0.25, 0.5, 1]))
        for key, v in groups.items()
    ]
    assert_same_rows(quantiles_df, expected)


def test_tied_counts_share_a_rank(spark):
    counts_df = create_local_df(
        spark, [("a", 5), ("b", 3), (None, 3), ("d", 0)], "key string, size bigint"
    )
    expected = [
        (5, "a", 1, 5, 11, 4),
        (3, "b", 2, 11, 11, 4),
        (3, None, 2, 11, 11, 4),
        (0, "d", 4, 11, 11, 4),
    ]
    assert_same_rows(with_count_ranks(counts_df, "size"), expected)


@pytest.mark.parametrize("limit", [0, 3, 6, 100])
def test_first_rows_handles_gaps_and_duplicate_ids(spark, limit):
    ids = [-9, -9, -9, -9, 2, 40, 5000, 5001]
    assert as_tuples(
        first_rows(create_local_df(spark, zip(reversed(ids)), "id bigint"), "id", limit)
    ) == [*zip(ids[:limit])]
