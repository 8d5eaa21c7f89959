"""Tests that estimates and random load-test data match brute-force results within their stated error bounds."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from forecourt.columns import CRITICAL_FIELDS
from forecourt.operators import estimates, load_testing
from forecourt.operators.cleaning import clean
from forecourt.operators.makes import combine_make_stats, make_stats, partial_make_stats
from forecourt.plans.statistics import StressReport, run_stress_test
from forecourt.queries import jobs, makes, quality
from forecourt.queries.period import HOT_MAKE, cleaned_rows
from forecourt.sources.literals import create_local_df
from tests.builders import RULES, advert, data_files, make_raw_df
from tests.compare import as_dicts, as_tuples, assert_same_rows, run_sql


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request):
    """Return each dataset directory. The larger tables are needed because sketches are exact on small input."""
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    keys_by_day = defaultdict(list)
    for landed_at, *key in as_tuples(
        cleaned_rows(spark, data_dir).select(
            "landed_at", "car_make", "model_name", "year"
        )
    ):
        keys_by_day[landed_at.date()].append(tuple(key))
    result = sorted(as_tuples(quality.approx_duplicate_count(spark, data_dir)))
    assert [row[0] for row in result] == sorted(keys_by_day)

    cumulative_keys = []
    for (
        day,
        row_count,
        cumulative_rows,
        distinct_keys,
        cumulative_distinct,
        duplicate_rows,
    ) in result:
        cumulative_keys += keys_by_day[day]
        assert (row_count, cumulative_rows, duplicate_rows) == (
            len(keys_by_day[day]),
            len(cumulative_keys),
            row_count - distinct_keys,
        )
        assert (
            row_count
            >= distinct_keys
            == pytest.approx(len(set(keys_by_day[day])), rel=0.05)
        )
        assert (
            cumulative_rows
            >= cumulative_distinct
            == pytest.approx(len(set(cumulative_keys)), rel=0.05)
        )


def test_price_quantiles_are_within_one_percent_by_rank(spark, data_dir):
    prices_by_make = defaultdict(list)
    priced_df = cleaned_rows(spark, data_dir).where("price_usd IS NOT NULL")
    for make, price in as_tuples(priced_df.select("car_make", "price_usd")):
        prices_by_make[make].append(price)
    result = as_tuples(makes.approx_price_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [(make, len(prices)) for make, prices in prices_by_make.items()],
    )

    for make, count, *quantiles in result:
        prices = np.array(prices_by_make[make])
        for probability, price in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert price in prices
            assert (prices <= price).sum() >= (probability - 0.01) * count
            assert (prices < price).sum() <= (probability + 0.01) * count


def test_approx_frequent_models_finds_all_frequent_and_no_rare_models(spark, data_dir):
    counts = Counter(
        as_tuples(
            cleaned_rows(spark, data_dir).select("car_make", "model_name").dropna()
        )
    )
    result = as_tuples(makes.approx_hot_models(spark, data_dir))
    assert {row[:2] for row in result} >= {
        pair for pair, count in counts.items() if count >= 0.005 * counts.total()
    }
    for make, model, estimate, total in result:
        assert total == counts.total()
        assert (
            counts[make, model] >= 0.0025 * total >= abs(estimate - counts[make, model])
        )


def test_frequent_models_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "CASE id % 200 WHEN 0 THEN '1:a' WHEN 1 THEN '1' ELSE string(id) END AS car_make",
        "if(id % 200 = 1, ':ab', 'b') AS model_name",
    )
    estimated_counts = {
        (make, model): estimate
        for make, model, estimate, _ in as_tuples(estimates.approx_frequent_models(df))
    }
    assert estimated_counts == pytest.approx(
        {("1:a", "b"): 1000, ("1", ":ab"): 1000}, abs=500
    )


def test_sampled_metrics_are_within_margin_of_error(spark, data_dir):
    total, *exact_rates = run_sql(quality.RAW_GATE_REPORT_SQL, data_dir)[
        "value"
    ].to_pylist()
    metrics = as_dicts(quality.sampled_gate_estimate(spark, data_dir))
    assert [metric["metric"] for metric in metrics] == [
        *(field.raw for field in CRITICAL_FIELDS),
        "year_valid",
    ]
    for metric, exact_rate in zip(metrics, exact_rates, strict=True):
        assert abs(metric["sample_rows"] - total / 10) <= 2 * math.sqrt(total)
        if total:
            assert (
                abs(metric["estimate"] - exact_rate)
                <= metric["margin"]
                == 3 / math.sqrt(metric["sample_rows"])
            )
        else:
            assert (metric["estimate"], metric["margin"], metric["verdict"]) == (
                None,
                None,
                "unsure",
            )


def test_sampled_metric_near_threshold_is_inconclusive():
    raw_df = make_raw_df(
        advert(n, make_raw="N/A", model_raw=["-", "Lumen"][n % 2], year_raw="18")
        for n in range(3000)
    )
    verdicts = [
        row.verdict for row in estimates.sampled_gate_estimate(raw_df, RULES).collect()
    ]
    assert verdicts == ["fail", "unsure", "pass", "pass", "pass", "fail"]


def test_stress_stats_approximate_expected_weighted_stats(spark, data_dir):
    weighted_rows = defaultdict(list)
    for make, *measures in as_tuples(
        cleaned_rows(spark, data_dir).select("car_make", "price_usd", "mileage_km")
    ):
        weighted_rows[make].append((400, *measures))
        weighted_rows[HOT_MAKE].append((1600, *measures))
    result = as_dicts(jobs.stress_make_stats(spark, data_dir))
    assert {row["car_make"] for row in result} == set(weighted_rows)
    assert sum(row["total_listings"] for row in result) == sum(
        row[0] for rows in weighted_rows.values() for row in rows
    )

    for row in result:
        weights, prices, mileages = np.array(
            weighted_rows[row["car_make"]], dtype=float
        ).T
        assert abs(row["total_listings"] - weights.sum()) <= 6 * math.sqrt(
            weights.sum()
        )
        if (has_price := ~np.isnan(prices)).any():
            mean = np.average(prices[has_price], weights=weights[has_price])
            stddev = math.sqrt(
                np.average((prices[has_price] - mean) ** 2, weights=weights[has_price])
            )
            assert (row["avg_price"], row["price_stddev"]) == pytest.approx(
                (mean, stddev), rel=0.35, abs=1
            )
            assert row["min_price"] == np.nanmin(prices)
        else:
            assert row["avg_price"] is row["price_stddev"] is row["min_price"] is None
        if np.isnan(mileages).all():
            assert row["total_mileage"] is row["max_mileage"] is None
        else:
            assert row["total_mileage"] == pytest.approx(
                np.nansum(mileages * weights), rel=0.35
            )
            assert row["max_mileage"] == np.nanmax(mileages)


def test_weighted_stats_match_replicated_rows_and_are_numerically_stable(spark):
    rng = Random(9)
    prices = {
        "alike": [16_000_001.0, 16_000_002.0],
        "equal": [3e30],
        "wide": [5.0, 900.0, None],
        None: [None],
    }
    rows = [
        (
            make,
            rng.choice(choices),
            rng.choice([None, 7.5]),
            rng.randrange(3),
            rng.randrange(1, 60),
        )
        for make, choices in prices.items()
        for _ in range(40)
    ]
    cars_df = create_local_df(
        spark,
        rows,
        "car_make string, price_usd float, mileage_km float, part int, copies int",
    )
    replicated_df = cars_df.selectExpr("*", "explode(sequence(1, copies))")
    assert_same_rows(
        combine_make_stats(partial_make_stats(cars_df, "part", weight="copies")),
        make_stats(replicated_df),
        1e-7,
    )


def test_stress_job_reports_row_counts_and_is_deterministic(spark, tmp_path):
    cars_df = clean(
        make_raw_df(
            [
                advert(1),
                advert(2),
                advert(3, make_raw="Brio", year_raw="2001"),
                advert(4, make_raw=""),
            ]
        )
    )
    report = run_stress_test(cars_df, str(tmp_path / "first"))
    assert run_stress_test(cars_df, str(tmp_path / "second"), hot_make="Arvo") == report
    assert len(data_files(tmp_path / "first")) == 1

    counts = dict(
        as_tuples(
            spark.read.parquet(str(tmp_path / "first")).select(
                "car_make", "total_listings"
            )
        )
    )
    assert report == StressReport(
        makes=3, self_join_rows=counts["Arvo"] ** 2 + counts["Brio"] ** 2, make_years=4
    )


def test_skewed_copies_differ_from_source_rows_only_in_make(spark, small_dir):
    rows = as_tuples(
        cleaned_rows(spark, small_dir).select(
            "record_id", "car_make", "year", "price_usd", "mileage_km"
        )
    )
    original_makes = {row[0]: row[1] for row in rows}
    copies = as_tuples(makes.skewed_listings(spark, small_dir))
    expected = Counter(
        (record_id, copy_no, *rest)
        for record_id, _, *rest in rows
        for copy_no in range(10)
    )
    assert (
        Counter((record_id, copy_no, *rest) for record_id, copy_no, _, *rest in copies)
        == expected
    )

    assert all(
        make in (original_makes[record_id], HOT_MAKE)
        for record_id, _, make, *_ in copies
    )
    is_reassigned = [
        make == HOT_MAKE
        for record_id, _, make, *_ in copies
        if original_makes[record_id] != HOT_MAKE
    ]
    assert np.mean(is_reassigned) == pytest.approx(0.8, abs=0.02)


def test_skewed_copies_are_independent_of_partitioning():
    replicated_df = load_testing.replicate(
        clean(make_raw_df(map(advert, range(20)))), factor=5
    )
    assert_same_rows(
        *(
            load_testing.force_skew(replicated_df.repartition(num_partitions), "Brio")
            for num_partitions in (1, 7)
        )
    )


def test_feed_record_copy_counts_are_independent_of_row_order(spark):
    records_df = spark.range(40).selectExpr(
        "id % 2 AS file_id", "id AS record_no", "'Arvo' AS car_make"
    )
    assert_same_rows(
        *(
            load_testing.skewed_copy_counts(
                records_df.repartition(num_partitions), "Brio"
            )
            for num_partitions in (1, 7)
        )
    )


def test_invalid_load_test_parameters_raise():
    cars_df = clean(make_raw_df([advert(1)]))
    with pytest.raises(ValueError, match="factor"):
        load_testing.replicate(cars_df, 0)
    with pytest.raises(ValueError, match="between 0 and 1"):
        load_testing.skewed_copy_counts(cars_df, "Brio", share=80)
