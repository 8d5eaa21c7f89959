"""Test reports on small synthetic inputs against hand-calculated results, independently of the reference SQL."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, monotonically_increasing_id

from forecourt.queries import cleaning, feeds, makes, market, matching, quality
from forecourt.queries.period import cleaned_rows
from forecourt.sources.tables import SCHEMAS
from tests.builders import (
    HEADER,
    advert,
    at,
    append_to_table,
    make_removal,
    make_upload,
)
from tests.compare import assert_same_rows

utc = datetime.fromisoformat
day = date.fromisoformat

ALIASES = [
    dict(
        zip(("alias_id", "field_name", "alias_text", "standard_text"), row, strict=True)
    )
    for row in [
        (1, "make", "arvo", "Wrong"),
        (2, "make", "A.R.V.O", "Arvo"),
        (3, "make", "brio", "Brio"),
        (4, "make", "brio", None),
        (5, "fuel", "gas", "Petrol"),
        (6, "fuel", "petrol", "Gasoline"),
        (7, "color", "crème", "Cream"),
    ]
]


def make_model_row(model_id, name, first_year=2000, last_year=None, price=None):
    fields = {"first_year": first_year, "last_year": last_year, "list_price_usd": price}
    return {
        "model_id": model_id,
        "make_name": "Arvo",
        "model_name": name,
        "body_style": f"style {model_id}",
    } | fields


def version(record_id, listing_id, posted_at, price=12000, **overrides):
    return advert(
        record_id,
        listing_id=listing_id,
        posted_at=posted_at and at(posted_at),
        price_raw=str(price),
        **overrides,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, leaving all other tables empty."""

    def run_query(query, raw_listings=(), **tables):
        for name in SCHEMAS:
            append_to_table(
                tmp_path, name, {"raw_listings": raw_listings, **tables}.get(name, ())
            )
        return query(spark, str(tmp_path))

    return run_query


def test_make_self_join_matches_naive_self_join(spark, odd_dir):
    df = cleaned_rows(spark, odd_dir).withColumn("row", monotonically_increasing_id())
    columns = ["record_id", "car_make", "price_usd", "mileage_km", "year"]
    pairs = df.join(
        df.selectExpr("car_make", "price_usd AS other"), "car_make"
    ).groupBy("row", *columns)
    expected = pairs.agg(
        F.count("*"), avg("other"), count_if(col("other") < col("price_usd"))
    ).drop("row")
    assert_same_rows(makes.make_self_join(spark, odd_dir), expected)


def test_daily_stock_uses_inclusive_bounds_and_tracks_versions(run):
    versions = [
        version(1, 1, "2024-10-03T06:00", 1000),
        version(2, 1, "2024-10-04T06:00:01", 9000, seller_id=9),
        version(3, 1, "2024-10-04T06:00:01", 2000, seller_id=9),
        version(4, 1, "2024-11-30T07:00", 3000),
        version(5, 2, "2024-01-01", 500),
        version(6, 3, None),
        version(7, 4, "2024-10-10"),
    ]
    end_times = [(1, "2024-10-06T06:00"), (2, "2024-10-03T06:00:01"), (4, "2024-10-10")]
    removals = [
        *(make_removal(listing_id, listing_id, at(ts)) for listing_id, ts in end_times),
        make_removal(9, 1, None),
    ]
    stock_df = run(
        market.daily_stock,
        versions,
        listing_removals=removals,
        sellers=[{"seller_id": 1, "market_area": "N"}],
    )
    expected = [
        ("10-02", "N", 1, 500),
        ("10-03", "N", 2, 1500),
        ("10-04", "N", 1, 1000),
        ("10-05", None, 1, 2000),
    ]
    expected.append(("12-01", "N", 1, 3000))
    assert_same_rows(
        stock_df,
        [
            (day(f"2024-{month_day}"), area, count, float(value))
            for month_day, area, count, value in expected
        ],
    )


def test_snapshot_diff_reports_only_changes_from_later_arrivals(run):
    late = {"landed_at": at("2024-11-01")}
    versions = [
        *(version(listing_id, listing_id, "2024-10-05") for listing_id in range(1, 6)),
        version(11, 1, "2024-10-06", 9000, make_raw="arvo", **late),
        version(12, 2, "2024-10-06", color_raw="Blue", **late),
        version(13, 3, "2024-10-01", 700, **late),
        version(15, 5, "2024-10-21", 800, **late),
    ]
    removals = [
        make_removal(1, 4, at("2024-10-05"), **late),
        make_removal(2, 5, at("2024-10-06")),
    ]
    assert_same_rows(
        run(market.snapshot_diff, versions, listing_removals=removals),
        [
            (1, "changed", "car_make,price_usd", 12000.0, 9000.0),
            (4, "removed", None, 12000.0, None),
            (5, "added", None, None, 800.0),
        ],
    )


def test_late_arrivals_floors_delay_and_requires_strictly_earlier_arrival(run):
    noon = at("2024-10-05T12:00")
    rows = [
        advert(
            record_id,
            listing_id=1,
            landed_at=noon,
            posted_at=noon - timedelta(seconds=delay),
        )
        for record_id, delay in enumerate([-0.5, 86400.9, 86401])
    ]
    rows += [
        version(3, 1, f"2024-10-05T12:00:{second}", landed_at=at("2024-10-06"))
        for second in ("00", "00.5")
    ]
    rows.append(version(5, 1, None, landed_at=at("2024-10-07")))
    assert_same_rows(
        run(quality.late_arrivals, rows),
        [
            (day("2024-10-05"), 3, 0, 1, 1, 0, 86401),
            (day("2024-10-06"), 2, 0, 0, 0, 1, 43200),
            (day("2024-10-07"), 1, 1, 0, 0, 0, None),
        ],
    )


def test_feed_headers_returns_column_names_verbatim(run):
    files = [
        make_upload(1, '\r\n\ufeffa, a,"b,""c""",,a\n1,2'),
        make_upload(2, None),
        make_upload(3, "\n"),
    ]
    names = ["\ufeffa", " a", 'b,"c"', "", "a"]
    assert_same_rows(
        run(feeds.feed_headers, feed_files=files),
        [(1, *entry) for entry in enumerate(names, 1)],
    )


def test_column_renaming_ignores_case_but_not_whitespace(run):
    renamed_header = "car_make,model_name,year,price_usd,mileage_km,year"
    headers = [HEADER.upper(), renamed_header, HEADER.replace("YEAR ", "YEAR"), None]
    assert_same_rows(
        run(
            feeds.feed_renamed_columns_gate,
            feed_files=[make_upload(*entry) for entry in enumerate(headers)],
        ),
        [
            (0, "", True),
            (1, "", True),
            (2, "year", False),
            (3, "car_make,model_name,year,price_usd,mileage_km", False),
        ],
    )


def test_malformed_records_report_first_error(run):
    assert_same_rows(
        run(
            feeds.feed_malformed_records,
            feed_files=[make_upload(1, 'a,b\n"1,2",3\n"1,2\n\na,b\n1\r1\r\n1,2,')],
        ),
        [
            (1, 2, "unclosed_quote", 1, '"1,2'),
            (1, 3, "repeated_header", 2, "a,b"),
            (1, 4, "short", 1, "1"),
            (1, 5, "short", 1, "1"),
            (1, 6, "long", 3, "1,2,"),
        ],
    )


def test_schema_drift_compares_against_sellers_previous_header(run):
    files = [
        make_upload(*entry)
        for entry in enumerate(["a,b", "", "b,a", '"b",a', "b,c,C,c"])
    ]
    files += [
        make_upload(8, "x", seller_id=None),
        make_upload(9, "a,b,b", landed_at=at("2024-10-01")),
    ]
    assert_same_rows(
        run(feeds.feed_schema_drift, feed_files=files),
        [
            (0, 1, 9, 0, 0, "layout"),
            (2, 1, 0, 0, 0, "layout"),
            (4, 1, 3, 2, 1, "names"),
        ],
    )


def test_resent_file_references_earliest_file_with_identical_content(run):
    files = [
        make_upload(*entry) for entry in enumerate(["a\n", "a\n", "a\r\n", "", ""], 1)
    ]
    files.append(
        make_upload(0, "a\n", seller_id=None, landed_at=at("2024-10-05T00:00:59.9"))
    )
    assert_same_rows(
        run(feeds.feed_resent_files, feed_files=files),
        [(2, 1, 0, True), (0, 1, 59, False)],
    )


def test_missed_days_reports_gaps_between_sellers_first_file_and_last_run(run):
    arrivals = [
        (1, "11-24T06:00"),
        (1, "11-27T06:00:01"),
        (1, "11-28T01:00"),
        (2, "11-30T07:00"),
        (None, "11-01"),
    ]
    arrivals += [(3, "11-29T12:00"), (3, "12-05")]
    files = [
        make_upload(n, None, seller_id=seller_id, landed_at=at(f"2024-{ts}"))
        for n, (seller_id, ts) in enumerate(arrivals)
    ]
    gaps = [
        (1, "11-25", "11-27", 3),
        (1, "11-29", "12-01", 3),
        (3, "12-01", "12-01", 1),
    ]
    expected = [
        (seller_id, day(f"2024-{start}"), day(f"2024-{end}"), days)
        for seller_id, start, end, days in gaps
    ]
    assert_same_rows(run(feeds.feed_missed_days, feed_files=files), expected)


def test_column_profile_distinguishes_nulls_placeholders_and_unparseable_values(run):
    values = [None, "", " N/A", "ask", "Ask", "900\u00a0", "900\u00a0", "😀😀😀😀9"]
    profile_df = run(
        quality.column_profile,
        [advert(n, price_raw=value, owners_raw=None) for n, value in enumerate(values)],
    )
    assert profile_df.count() == 8
    assert_same_rows(
        profile_df.where("column_name IN ('price_raw', 'owners_raw')"),
        [("price_raw", 8, 1, 3, 2, 3, 6, 5), ("owners_raw", 8, 8, 8, 0, 0, 0, None)],
    )


def test_value_shapes_masks_only_digit_and_letter_sequences(run):
    values = ["2014 Modèle", "14 model", "", None, "２０"]
    shapes_df = run(
        quality.value_shapes,
        [advert(n, year_raw=value) for n, value in enumerate(values)],
    )
    assert_same_rows(
        shapes_df.where("column_name IN ('year_raw', 'price_raw')").drop("column_name"),
        [
            ("9 a", 2, 1, "14 model"),
            ("", 1, 0, ""),
            ("２０", 1, 0, "２０"),
            ("$9,9", 5, 5, "$12,000"),
        ],
    )


def test_duplicate_keys_treats_nulls_as_equal(run):
    rows = [
        advert(1, year_raw=None),
        advert(1, year_raw=None),
        advert(2, year_raw="old"),
        advert(3, make_raw="arvo"),
    ]
    expected = [("Arvo", "Lumen", None, 3, 2, 2), ("arvo", "Lumen", 2018, 1, 0, 1)]
    assert_same_rows(run(quality.duplicate_keys, rows), expected)


def test_daily_gate_history_reports_first_failed_check(run):
    daily_cases = [
        (100, {}),
        (51, {"make_raw": "N/A"}),
        (51, {"year_raw": "14"}),
        (51, {"year_raw": "２０１４"}),
    ]
    daily_cases += [(11, {"year_raw": "1950"}), (10, {"year_raw": "1950"})]
    rows = [
        advert(
            n,
            landed_at=at(f"2024-10-0{day_of_month}T06:00"),
            **(overrides if n < override_count else {}),
        )
        for day_of_month, (override_count, overrides) in enumerate(daily_cases, 1)
        for n in range(100)
    ]
    history_df = run(
        quality.daily_gate_history,
        [*rows, advert(0, landed_at=at("2024-10-06T06:00:00.000001"))],
    )
    assert_same_rows(
        history_df.withColumn("run_date", F.day("run_date")),
        [
            (1, 100, 0.0, 1.0, 0.0, 0.0, None),
            (2, 100, 0.51, 1.0, 0.0, 0.0, "raw_null_rate"),
            (3, 100, 0.0, 0.49, 0.51, 0.0, "year_valid"),
            (4, 100, 0.0, 1.0, 0.51, 0.0, "clean_null_rate"),
            (5, 100, 0.0, 1.0, 0.0, 0.11, "year_range"),
            (6, 100, 0.0, 1.0, 0.0, 0.1, None),
            (7, 1, 0.0, 1.0, 0.0, 0.0, "min_rows"),
        ],
    )


def test_sellers_with_equal_rejected_counts_share_a_rank(run):
    prices = [
        (1, "-"),
        (1, "499"),
        (1, "500"),
        (1, "600"),
        (None, None),
        (None, "ask"),
        (2, "900"),
    ]
    rows = [
        advert(n, seller_id=seller_id, price_raw=price)
        for n, (seller_id, price) in enumerate(prices)
    ]
    assert_same_rows(
        run(
            quality.seller_scorecard,
            rows,
            sellers=[{"seller_id": 1, "seller_name": "One"}],
        ),
        [
            (1, "One", 4, 2, 0.5, 0.05, 1),
            (None, None, 2, 2, 0.0, 0.1, 1),
            (2, None, 1, 0, 1.0, 0.0, 3),
        ],
    )


def test_price_drift_smooths_empty_bins(run):
    rows = [
        advert(n, price_raw="4999", landed_at=at("2024-10-06T23:59")) for n in range(9)
    ]
    rows += [
        advert(n, price_raw="5000", landed_at=at("2024-11-01")) for n in range(9, 18)
    ]
    assert_same_rows(
        run(quality.price_drift, rows),
        [
            (day("2024-09-30"), 9, 0.0, False),
            (day("2024-10-28"), 9, 2 * (10 / 20 - 1 / 20) * math.log(10), True),
        ],
    )


def test_dangling_references_reports_only_unmatched_foreign_keys(run):
    rows = [
        advert(1, seller_id=7, relist_of=2),
        advert(2, seller_id=None, relist_of=8, price_raw=None),
    ]
    removals = [
        make_removal(1, 2, None),
        make_removal(2, 9, None),
        make_removal(3, 9, None, landed_at=at("2024-10-02")),
    ]
    tables = {
        "feed_files": [make_upload(1, ""), make_upload(2, "", seller_id=7)],
        "sellers": [{"seller_id": 1}],
    }
    assert_same_rows(
        run(quality.dangling_references, rows, listing_removals=removals, **tables),
        [
            ("raw_listings.seller_id", 7, 1, utc("2024-10-05T12:30")),
            ("raw_listings.relist_of", 8, 1, utc("2024-10-05T12:30")),
            ("feed_files.seller_id", 7, 1, utc("2024-10-05")),
            ("listing_removals.listing_id", 9, 2, utc("2024-10-02")),
        ],
    )


def test_out_of_range_listings_reports_only_years_outside_bounds(run):
    rows = [
        advert(year, year_raw=str(year)) for year in (14, 1989, 1990, 2024, 2025)
    ] + [advert(0, price_raw="-500")]
    assert_same_rows(
        run(cleaning.out_of_range_listings, rows).select("record_id"),
        [(1989,), (2025,)],
    )


def test_annual_distance_excludes_current_year_cars(run):
    cars = [
        ("Lumen", 2023, 10000),
        ("Lumen", 2020, 80000),
        ("Lumen", 2024, 500),
        ("X", 2024, 1),
    ]
    rows = [
        advert(0, model_raw=model, year_raw=str(year), mileage_raw=str(km))
        for model, year, km in cars
    ]
    assert_same_rows(
        run(market.annual_distance_by_model, rows),
        [("Arvo", "Lumen", 3, 2, 15000.0, 18000.0), ("Arvo", "X", 1, 0, None, None)],
    )


def test_price_rollup_distinguishes_null_fuel_from_subtotal(run):
    rows = [
        version(1, 1, None, 1000),
        version(2, 2, None, 2000),
        version(3, 3, None, 9000, fuel_raw=""),
    ]
    assert_same_rows(
        run(market.price_rollup, rows),
        [
            (3, "Arvo", "Petrol", 2018, 2, 1500.0, 1500.0),
            (3, "Arvo", None, 2018, 1, 9000.0, 9000.0),
            (2, "Arvo", "Petrol", None, 2, 1500.0, 1500.0),
            (2, "Arvo", None, None, 1, 9000.0, 9000.0),
            (1, "Arvo", None, None, 3, 4000.0, 2000.0),
            (0, None, None, None, 3, 4000.0, 2000.0),
        ],
    )


def test_price_at_iqr_threshold_is_not_an_outlier(run):
    prices_by_year = {
        2018: [3500, 5000, 5500, 6000, 7501],
        2019: [999, 4000, 4400, 4400, 4800, 5000],
        2020: [600] * 3 + [90000],
    }
    cars = [
        (str(year), price)
        for year, prices in prices_by_year.items()
        for price in prices
    ]
    assert_same_rows(
        run(
            market.price_outliers,
            [
                version(n, n, None, price, year_raw=year)
                for n, (year, price) in enumerate(cars)
            ],
        ),
        [
            (4, "Arvo", 2018, 7501.0, 5000.0, 6000.0, "high"),
            (5, "Arvo", 2019, 999.0, 4100.0, 4700.0, "low"),
        ],
    )


def test_fuel_mix_groups_unmapped_fuels_under_null(run):
    rows = [
        version(n, n, None, 1000 * n, fuel_raw=fuel)
        for n, fuel in enumerate([" G.A.S", "steam", None, ""], 1)
    ]
    assert_same_rows(
        run(market.fuel_mix_by_year, rows, value_aliases=ALIASES),
        [(2018, "Petrol", 1, 0.25, 1000.0), (2018, None, 3, 0.75, 3000.0)],
    )


def test_top_models_breaks_ties_by_name_and_computes_share_of_make_total(run):
    cars = [("z", 1), ("Z", 1), ("a", None), ("B", 2), ("c", 2), ("unknown model", 2)]
    rows = [
        advert(n, model_raw=model, seller_id=seller_id)
        for n, (model, seller_id) in enumerate(cars)
    ]
    catalog = [make_model_row(*entry) for entry in enumerate("ZaBc")]
    assert_same_rows(
        run(
            market.top_models_per_make,
            rows,
            value_aliases=ALIASES,
            model_catalog=catalog,
        ),
        [
            ("Arvo", 1, "Z", 2, 0.4, 1),
            ("Arvo", 2, "B", 1, 0.2, 1),
            ("Arvo", 3, "a", 1, 0.2, 0),
        ],
    )


def test_depreciation_fit_requires_thirty_listings_and_two_distinct_years(run):
    ages_by_make = {"Arvo": [1, 2] * 15, "Few": [1, 2] * 14 + [1], "Same": [1] * 30}
    cars = [
        (make, str(2024 - age), 16000 >> age)
        for make, ages in ages_by_make.items()
        for age in ages
    ]
    rows = [
        version(n, n, None, price, make_raw=make, year_raw=year)
        for n, (make, year, price) in enumerate(cars)
    ]
    assert_same_rows(run(market.depreciation_fit, rows), [("Arvo", 30, 16000.0, 0.5)])


def test_price_history_starts_new_period_when_price_reverts(run):
    prices = [
        ("2024-10-04", 900),
        ("2024-10-01", 900),
        ("2024-10-02", 700),
        ("2024-10-02", 900),
        ("2024-10-03", 800),
    ]
    assert_same_rows(
        run(
            market.price_history,
            [version(n, 1, *entry) for n, entry in enumerate([*prices, (None, 600)])],
        ),
        [
            (1, utc("2024-10-01"), utc("2024-10-03"), 900.0, None),
            (1, utc("2024-10-03"), utc("2024-10-04"), 800.0, 900.0),
            (1, utc("2024-10-04"), None, 900.0, 800.0),
        ],
    )


def test_days_on_market_uses_first_sale_at_or_after_listing_start(run):
    rows = [version(n, n, "2024-10-02") for n in (1, 2, 3)] + [
        version(4, 1, "2024-10-01", make_raw="Old")
    ]
    rows += [version(5, 5, "2024-10-02", make_raw="Brio"), version(6, 6, None)]
    events = [
        (1, "10-02T12:00", " SOLD"),
        (1, "10-09", "sold"),
        (2, "10-01", "sold"),
        (2, "10-02", "sold"),
    ]
    events.append((3, "10-05", "expired"))
    removals = [
        make_removal(n, listing_id, at(f"2024-{ts}"), reason=reason)
        for n, (listing_id, ts, reason) in enumerate(events)
    ]
    assert_same_rows(
        run(market.days_on_market, rows, listing_removals=removals),
        [("Arvo", 3, 2, 0.75, 0.75), ("Brio", 1, 0, None, None)],
    )


def test_catalog_match_selects_latest_entry_covering_model_year(run):
    catalog = [
        make_model_row(1, "X-1", 2000, 2018, 0),
        make_model_row(2, "X 1", 2018, None, 48000),
        make_model_row(3, "x1", 2018, 2018, 1),
    ]
    cars = [("x1", 2018), ("X-1", 2000), ("X-1", 1999), ("Lumen", 2018)]
    rows = [
        advert(n, model_raw=model, year_raw=str(year))
        for n, (model, year) in enumerate(cars)
    ]
    assert_same_rows(
        run(matching.catalog_match, rows, model_catalog=catalog),
        [
            (0, "matched", 2, "style 2", 0.25),
            (1, "matched", 1, "style 1", None),
            (2, "year_outside", None, None, None),
            (3, "unknown_model", None, None, None),
        ],
    )


def test_canonical_names_uses_latest_alias_without_chaining(run):
    rows = [
        advert(1, make_raw=" ARVO", model_raw="x.1", color_raw="CRÈME", fuel_raw="Gas")
    ] * 2
    rows.append(
        advert(2, make_raw="Brio", model_raw="X-1", color_raw="creme", fuel_raw="-")
    )
    catalog = [make_model_row(2, "X 1"), make_model_row(1, "X-1")]
    assert_same_rows(
        run(
            cleaning.canonical_names, rows, value_aliases=ALIASES, model_catalog=catalog
        ),
        [(1, "Arvo", "X-1", "Cream", "Petrol")] * 2 + [(2, None, None, None, None)],
    )
