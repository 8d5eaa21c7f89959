"""Tests for nearest comparables on synthetic adverts, with and without skewed make/model/year groups."""

from itertools import product
from random import Random

import pytest

from forecourt.operators import joins
from forecourt.operators.matching import nearest_comparables
from forecourt.sources.literals import create_local_df, create_empty_df
from tests.compare import assert_same_rows
from tests.plans import executed_plan, max_partition_rows

ADVERT_SCHEMA = "listing_id bigint, mileage_km float, price_usd float, car_make string, model_name string, year int"


@pytest.fixture(params=["ordinary", "crowded"])
def either_way(request, monkeypatch):
    """Run a test twice: with the default skew threshold, and with one low enough for small groups to be hot keys."""
    if request.param == "crowded":
        monkeypatch.setattr(joins, "ROWS_PER_TILE", 0)


def make_single_model_adverts(spark, year_expr):
    """Build 8,000 adverts for one model, each with a distinct mileage."""
    numeric_exprs = [
        "id AS listing_id",
        "float(id) AS mileage_km",
        "float(900) AS price_usd",
        f"int({year_expr}) AS year",
    ]
    return spark.range(0, 8000, 1, 4).selectExpr(
        *numeric_exprs, "'Arvo' AS car_make", "'Lumen' AS model_name"
    )


def test_unskewed_groups_are_shuffled_and_sorted_once(spark):
    plan = executed_plan(
        nearest_comparables(make_single_model_adverts(spark, "id % 500"))
    )
    assert plan.count("Exchange") == plan.count("Sort ") == 1


def test_skewed_group_is_split_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    comparables_df = nearest_comparables(
        make_single_model_adverts(spark, "if(id % 10 < 8, NULL, id % 500)"), count=1
    )
    assert max_partition_rows(comparables_df) < 8000 / 4


@pytest.mark.parametrize("count", [1, 3, 5])
def test_comparables_match_brute_force(spark, either_way, count):
    rng = Random(count)
    group_keys = [
        *product(["Arvo", "", None], ["X-1", None], [None, *range(9)]),
        *[("Arvo", "Lumen", 2018)] * 30,
    ]
    rows = [
        (n, 100.0 * rng.randrange(1 + n % 9), 500.0 + n, *rng.choice(group_keys))
        for n in range(900)
    ]
    rows.append((900, 0.0, 500.0, "Brio", "Lumen", 2018))
    rng.shuffle(rows)

    expected = []
    for target in rows:
        candidates = sorted(
            (abs(row[1] - target[1]), row[0], row[2])
            for row in rows
            if row != target and row[3:] == target[3:]
        )
        expected += [
            (target[0], rank, comparable_id, gap, price)
            for rank, (gap, comparable_id, price) in enumerate(candidates[:count], 1)
        ]
    assert_same_rows(
        nearest_comparables(create_local_df(spark, rows, ADVERT_SCHEMA), count),
        expected,
    )


def test_handles_duplicate_ids_and_null_values(spark, either_way):
    duplicate_id_rows = [(1, 100.0, 700.0), (1, 100.0, 700.0), (2, 150.0, None)]
    null_mileage_rows = [(3, None, 800.0), (4, None, 850.0), (5, 200.0, 900.0)]
    rows = [
        (*row, "Arvo", "Lumen", year)
        for year, group in enumerate([duplicate_id_rows, null_mileage_rows])
        for row in group
    ]
    assert_same_rows(
        nearest_comparables(create_local_df(spark, rows, ADVERT_SCHEMA)),
        [
            (1, 1, 2, 50.0, None),
            (1, 1, 2, 50.0, None),
            (2, 1, 1, 50.0, 700.0),
            (2, 2, 1, 50.0, 700.0),
            (3, 1, 4, None, 850.0),
            (3, 2, 5, None, 900.0),
            (4, 1, 3, None, 800.0),
            (4, 2, 5, None, 900.0),
            (5, 1, 3, None, 800.0),
            (5, 2, 4, None, 850.0),
        ],
    )


def test_empty_input_returns_no_comparables(spark):
    assert nearest_comparables(create_empty_df(spark, ADVERT_SCHEMA)).isEmpty()
