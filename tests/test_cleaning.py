"""Tests for cleaning, curation, watermark filtering, predicate pushdown and column pruning."""

from datetime import date, datetime, timedelta, timezone

import pytest

from forecourt.columns import CURATED_COLUMNS
from forecourt.operators.cleaning import (
    apply_watermark,
    curate,
    parse_watermark,
    rejected_rows,
)
from forecourt.operators.versions import landed_between
from forecourt.queries import cleaning, makes, quality
from forecourt.queries.period import SAMPLE, raw_rows
from forecourt.rules import Rules
from tests.builders import RULES, advert, make_raw_df
from tests.compare import as_tuples
from tests.plans import executed_plan


def test_curate_adds_derived_columns():
    raw_df = make_raw_df(
        [
            advert(1, color_raw=" CRÈME", fuel_raw=""),
            advert(2, make_raw="N/A", year_raw="2024"),
        ]
    )
    run_time = datetime(2024, 12, 1, 6)
    assert as_tuples(curate(raw_df, RULES).select(*CURATED_COLUMNS)) == [
        (
            "Arvo",
            "Lumen",
            2018,
            12000.0,
            60000.0,
            " crème",
            None,
            2,
            10000.0,
            run_time,
            date(2018, 1, 1),
        ),
        (
            "N/A",
            "Lumen",
            2024,
            12000.0,
            60000.0,
            "red",
            "Petrol",
            2,
            None,
            run_time,
            date(2024, 1, 1),
        ),
    ]


def test_bounds_are_inclusive_and_rejected_rows_list_all_reasons():
    raw_df = make_raw_df(
        [
            advert(1, year_raw="1990", price_raw="500"),
            advert(2, year_raw="2024", price_raw="200000"),
            advert(3, year_raw="1989", price_raw="499.99"),
            advert(4, year_raw="2025", price_raw="200000.5", make_raw=""),
            advert(
                5, model_raw=None, year_raw="'18", price_raw="ask", mileage_raw="low"
            ),
        ]
    )
    assert as_tuples(curate(raw_df, RULES).select("record_id")) == [(1,), (2,)]
    assert as_tuples(rejected_rows(raw_df, RULES).select("record_id", "reasons")) == [
        (3, "year_range,price_range"),
        (4, "null_make,year_range,price_range"),
        (5, "null_model,null_year,null_price,null_mileage"),
    ]


def test_current_year_uses_utc_run_time():
    rules = Rules(run_time=datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=2))))
    assert rules.current_year == 2024
    assert curate(make_raw_df([advert(1, year_raw="2025")]), rules).isEmpty()


@pytest.mark.parametrize(
    ("watermark", "on", "kept"),
    [
        (None, "listing_date", 2),
        ("2020-01-01", "listing_date", 1),
        ("2020-01-02", "listing_date", 0),
        ("2024-12-01", "audit_timestamp", 2),
        ("2024-12-02", "audit_timestamp", 0),
    ],
)
def test_watermark_keeps_rows_on_or_after_its_date(watermark, on, kept):
    curated_df = curate(
        make_raw_df([advert(1, year_raw="2019"), advert(2, year_raw="2020")]), RULES
    )
    assert apply_watermark(curated_df, watermark, on).count() == kept


@pytest.mark.parametrize(
    "watermark", ["20200101", "2020-1-1", "2020-02-30", "2020-01-01 ", "yesterday"]
)
def test_malformed_watermark_raises(watermark):
    with pytest.raises(ValueError, match="watermark"):
        parse_watermark(watermark)


def test_curate_parses_each_number_once_without_shuffle(spark, small_dir):
    plan = executed_plan(cleaning.curate_listings(spark, small_dir))
    assert (
        plan.count("regexp_replace("),
        plan.count("regexp_extract("),
        plan.count("Exchange"),
    ) == (2, 2, 0)


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    october_df = landed_between(
        curate(raw_rows(spark, small_dir), RULES), None, SAMPLE.middle
    )
    (pushed_filters,) = (
        line
        for line in executed_plan(october_df, "formatted").splitlines()
        if line.startswith("PushedFilters")
    )
    assert "IsNotNull(price_raw)" in pushed_filters
    assert "LessThan(landed_at" in pushed_filters


def test_unused_columns_are_pruned(spark, small_dir):
    plan = executed_plan(makes.derived_columns(spark, small_dir), "formatted")
    assert (
        "ReadSchema: struct<record_id:bigint,price_raw:string,mileage_raw:string>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [quality.clean_gate_report, quality.raw_gate_report, quality.row_loss_funnel],
)
def test_report_uses_single_scan(spark, small_dir, query):
    assert executed_plan(query(spark, small_dir)).count("FileScan") == 1
