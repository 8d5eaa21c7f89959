"""Tests for statistical fits against brute force, and for model accuracy on holdout data. Misspellings are synthetic."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from forecourt.columns import HEADERS
from forecourt.models import anomalies
from forecourt.models.price import PriceModel
from forecourt.models.segments import Segments
from forecourt.models.spellings import cluster_model_spellings
from forecourt.operators.cleaning import curate
from forecourt.queries import cleaning, models
from forecourt.queries.period import SAMPLE, latest_rows, raw_rows
from forecourt.sources.tables import read_table
from tests.brute_force import edit_distance, normalize_text, component_roots
from tests.builders import (
    HEADER,
    RECORD,
    RULES,
    advert,
    at,
    csv_text,
    append_to_table,
    make_raw_df,
    make_upload,
)
from tests.compare import as_dicts, as_tuples, assert_same_rows
from tests.odd_tables import make_edge_case_tables


def reference_clip_stats(year, prices):
    retained, iterations = list(map(Fraction, prices)), 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [price for price in retained if (price - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    return (
        year,
        len(prices),
        len(retained),
        iterations,
        *map(float, (min(retained), max(retained), statistics.mean(retained))),
    )


def test_make_suggestions_match_brute_force_edit_distance(spark, data_dir):
    aliases = as_tuples(
        read_table(spark, data_dir, "value_aliases")
        .where("field_name = 'make'")
        .select("alias_text")
    )
    makes = {
        make
        for (make,) in as_tuples(
            read_table(spark, data_dir, "model_catalog").select("make_name")
        )
    }
    raw_makes = [
        text
        for (text,) in as_tuples(raw_rows(spark, data_dir).select("make_raw").dropna())
    ]
    spelling_counts = Counter(
        normalize_text(text)
        for text in raw_makes
        if text.strip().lower() not in ("null", "none", "unknown")
    )

    expected = []
    for spelling in spelling_counts.keys() - {
        normalize_text(text) for (text,) in aliases
    }:
        distance, make = min(
            (edit_distance(spelling, normalize_text(make)), make)
            for make in makes
            if normalize_text(make)
        )
        if len(spelling) >= 4 and distance <= 2:
            expected.append((spelling, make, distance, spelling_counts[spelling]))
    assert_same_rows(cleaning.make_spelling_suggestions(spark, data_dir), expected)


def test_price_bounds_match_reference_sigma_clipping(spark, data_dir):
    prices_by_year = defaultdict(list)
    for _, year, price in as_tuples(
        latest_rows(spark, data_dir, SAMPLE, "year", "price_usd")
    ):
        prices_by_year[year].append(price)
    assert_same_rows(
        models.clipped_price_bounds(spark, data_dir),
        [reference_clip_stats(*entry) for entry in prices_by_year.items()],
    )


def test_sigma_clipping_keeps_boundary_prices_and_runs_to_convergence(spark, tmp_path):
    prices_by_year = {
        2001: [900, 1100, *[1000] * 17],
        2002: [*(1000 + 3**power for power in range(11)), *[1000] * 15],
        2003: [777],
    }
    cars = [
        (year, price) for year, prices in prices_by_year.items() for price in prices
    ]
    rows = [
        advert(i, year_raw=str(year), price_raw=str(price))
        for i, (year, price) in enumerate(cars)
    ]
    expected = [reference_clip_stats(*entry) for entry in prices_by_year.items()]
    assert [row[3] for row in expected] == [0, 11, 0]
    assert_same_rows(
        models.clipped_price_bounds(
            spark, append_to_table(tmp_path, "raw_listings", rows)
        ),
        expected,
    )


def test_price_index_matches_full_least_squares_fit(spark, data_dir):
    columns = ("posted_at", "price_usd", "car_make", "model_name", "year")
    rows = as_tuples(
        latest_rows(spark, data_dir, SAMPLE, *columns).dropna().select(*columns)
    )
    row_weeks = [
        posted_at.date() - timedelta(posted_at.weekday()) for posted_at, *_ in rows
    ]
    weeks = sorted(set(row_weeks))
    car_groups = sorted({row[2:] for row in rows})

    design_matrix = np.zeros((len(rows), len(weeks) + len(car_groups)))
    for i, (row, week) in enumerate(zip(rows, row_weeks, strict=True)):
        design_matrix[
            i, [weeks.index(week), len(weeks) + car_groups.index(row[2:])]
        ] = 1
    effects = np.linalg.lstsq(design_matrix, np.log([row[1] for row in rows]))[0]

    roots = component_roots([tuple(np.flatnonzero(row)) for row in design_matrix])
    price_index = [
        100 * math.exp(effects[i] - effects[0]) if roots[i] == 0 else None
        for i in range(len(weeks))
    ]
    expected = zip(weeks, map(row_weeks.count, weeks), price_index, strict=True)
    assert_same_rows(models.weekly_price_index(spark, data_dir), expected)


def test_price_index_is_null_for_weeks_disconnected_from_base_week(spark, tmp_path):
    listings = [
        (1, "A", 1000),
        (15, "A", 1100),
        (15, "B", 2000),
        (29, "B", 3000),
        (8, "C", 900),
        (22, "C", 950),
    ]
    rows = [
        advert(
            i, posted_at=at(f"2024-10-{day:02}"), model_raw=model, price_raw=str(price)
        )
        for i, (day, model, price) in enumerate(listings)
    ]
    price_index = sorted(
        as_tuples(
            models.weekly_price_index(
                spark, append_to_table(tmp_path, "raw_listings", rows)
            )
        )
    )
    assert price_index[0][0] == date(2024, 9, 30)
    assert [row[2] for row in price_index] == pytest.approx([100, None, 110, None, 165])


def test_price_model_at_least_halves_median_baseline_error(spark, medium_dir):
    rows = as_dicts(models.price_model(spark, medium_dir))
    baseline = statistics.median(
        row["price_usd"] for row in rows if not row["held_out"]
    )
    actual, predicted = np.array(
        [(row["price_usd"], row["predicted_price"]) for row in rows if row["held_out"]]
    ).T
    assert (
        np.median(abs(predicted - actual) / actual)
        <= np.median(abs(baseline - actual) / actual) / 2
    )


def test_fuel_model_accuracy_beats_majority_baseline_by_15_points(spark, medium_dir):
    rows = as_dicts(models.fuel_type_fill(spark, medium_dir))
    baseline = statistics.mode(row["known_fuel"] for row in rows if not row["held_out"])
    holdout_rows = [row for row in rows if row["held_out"] and row["known_fuel"]]
    gains = [
        (row["predicted_fuel"] == row["known_fuel"]) - (baseline == row["known_fuel"])
        for row in holdout_rows
    ]
    assert np.mean(gains) >= 0.15


@pytest.mark.parametrize(
    ("query", "label", "others"),
    [
        (models.price_model, "price_raw", {"10000": "150000", "500": "90000"}),
        (
            models.fuel_type_fill,
            "fuel_raw",
            {"Petrol": "Diesel", "Gas": "Diesel", "steam": "Diesel"},
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, odd_dir, query, label, others
):
    tables = make_edge_case_tables()
    for row in tables["raw_listings"]:
        if row["posted_at"] is None or row["posted_at"] >= SAMPLE.training_end:
            row[label] = others.get(row[label], row[label])
    for table, rows in tables.items():
        append_to_table(tmp_path, table, rows)

    before, after = (
        sorted(as_tuples(query(spark, input_dir)))
        for input_dir in (odd_dir, str(tmp_path))
    )
    assert len(before) == latest_rows(spark, odd_dir, SAMPLE, "year").count()
    assert [row[2] for row in before] != [row[2] for row in after]
    assert all(row[3] for row in before)
    assert_same_rows(
        [(row[0], row[3]) for row in after], [(row[0], row[3]) for row in before]
    )


@pytest.mark.parametrize(
    "query",
    [models.price_model, models.fuel_type_fill, models.header_mapping_inference],
)
def test_predictions_are_null_without_training_data(spark, tmp_path, query):
    append_to_table(
        tmp_path,
        "raw_listings",
        [advert(1, posted_at=SAMPLE.training_end), advert(2, posted_at=None)],
    )
    text = csv_text(*["a,b"] * 100, header="Car Make,x")
    append_to_table(
        tmp_path, "feed_files", [make_upload(1, text, landed_at=SAMPLE.training_end)]
    )
    rows = as_dicts(
        query(
            spark,
            append_to_table(
                tmp_path, "value_aliases", make_edge_case_tables()["value_aliases"]
            ),
        )
    )
    assert [(row["held_out"], list(row.values())[-1]) for row in rows] == [
        (True, None)
    ] * 2


def test_saved_price_model_scores_unseen_cars(spark, tmp_path):
    train_rows = [
        advert(i, year_raw=str(2010 + i), price_raw=str(2000 + 900 * i))
        for i in range(12)
    ]
    PriceModel.train(curate(make_raw_df(train_rows), RULES), str(tmp_path), RULES)
    unseen_rows = [
        advert(1, make_raw="?", model_raw="New", owners_raw=None),
        advert(2, year_raw="1990", mileage_raw="9" * 30),
    ]
    scored_df = PriceModel.load(spark, str(tmp_path)).score(
        curate(make_raw_df(unseen_rows), RULES)
    )
    assert [0 < row.predicted_price < math.inf for row in scored_df.collect()] == [
        True,
        True,
    ]


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_segments_converge_with_low_within_cluster_variance(spark, request, tables):
    rows = np.array(
        as_tuples(
            models.market_segments(spark, request.getfixturevalue(f"{tables}_dir"))
        )
    )
    points, segments = np.column_stack(
        [rows[:, 1], np.log(rows[:, 2]), rows[:, 3]]
    ), rows[:, 4].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(8))

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.99
    assert (
        squared_distances[range(len(points)), segments].sum() <= (points**2).sum() / 4
    )


@pytest.mark.parametrize(
    "mileages", [[], [5, 5], [1, 2, 2, 3], [1, 2, 3, 4, 5, 6, 7, 7, 10**6]]
)
def test_small_input_gets_one_segment_per_distinct_point(spark, tmp_path, mileages):
    adverts_df = curate(
        make_raw_df(
            advert(i, mileage_raw=str(mileage)) for i, mileage in enumerate(mileages)
        ),
        RULES,
    )
    Segments.fit(adverts_df).save(spark, str(tmp_path))
    assignments = set(
        as_tuples(
            Segments.load(spark, str(tmp_path))
            .assign(adverts_df)
            .select("mileage_km", "segment")
        )
    )
    assert sorted(segment for _, segment in assignments) == list(
        range(len(set(mileages)))
    )


def test_header_inference_meets_holdout_accuracy_threshold(spark, medium_dir):
    rows = as_dicts(models.header_mapping_inference(spark, medium_dir))
    assert {row["predicted_name"] for row in rows} == set(HEADERS)
    holdout_rows = [
        row for row in rows if row["held_out"] and row["header_name"] in HEADERS
    ]
    assert (
        np.mean([row["predicted_name"] == row["header_name"] for row in holdout_rows])
        >= 0.85
    )


def test_header_inference_uses_values_not_column_name_or_position(spark, tmp_path):
    reversed_record = '3,Petrol,Red,71000 km,"$15,500",2011,Lumen,Arvo'
    uploads = [
        make_upload(1, csv_text(*[RECORD] * 100)),
        make_upload(
            2,
            csv_text(*[reversed_record] * 100, header=HEADER + ",void"),
            landed_at=SAMPLE.training_end,
        ),
        make_upload(3, csv_text(*[RECORD] * 99)),
        make_upload(4, None),
    ]
    rows = sorted(
        as_tuples(
            models.header_mapping_inference(
                spark, append_to_table(tmp_path, "feed_files", uploads)
            )
        )
    )
    assert [row[0] for row in rows] == [1] * 8 + [2] * 9
    assert [row[-1] for row in rows[:16]] == [*HEADERS, *reversed(HEADERS)]
    assert rows[-1][-1] in HEADERS


def test_spelling_clusters_merge_variants_and_separate_distinct_models():
    long_description = "Lumenta, " + "so nice " * 900
    variants = {
        "Lumenta": [
            "LUMENTA ",
            "Lumeta",
            "Lumennta",
            "Lumneta",
            "Lumanta",
            "Lumenta GT",
            long_description,
        ],
        "QX-300": ["qx 300", "QX300", 'QX-300 "Sport"'],
    }
    spellings = [
        *list(variants) * 40,
        *(text for group in variants.values() for text in group),
        "QX-310",
        "N/A",
        None,
    ]
    clusters_df = cluster_model_spellings(
        make_raw_df(advert(i, model_raw=text) for i, text in enumerate(spellings))
    )
    expected = [
        (text, model, 40 + len(group))
        for model, group in variants.items()
        for text in (model, *group)
    ]
    expected.append(("QX-310", "QX-310", 1))
    assert_same_rows(
        clusters_df.select("model_raw", "standard_model", "cluster_rows"), expected
    )


@pytest.mark.parametrize("length", [20, 48, 600])
def test_spelling_clusters_merge_typos_at_any_position_and_name_length(length):
    model = "".join(chr(ord("a") + i * 7 % 26) for i in range(length))
    middle = length // 2
    transposed = (
        model[: middle - 1] + model[middle] + model[middle - 1] + model[middle + 1 :]
    )
    variants = [
        transposed,
        model[1:],
        model[:middle] + model[middle + 1 :],
        model + "x",
        " ".join(model) + " sport",
    ]
    raw_df = make_raw_df(
        advert(i, model_raw=text) for i, text in enumerate([model] * 8 + variants)
    )
    assert_same_rows(
        cluster_model_spellings(raw_df).select("standard_model"), [(model,)] * 6
    )


def test_spelling_clusters_flag_make_in_model_field():
    raw_df = make_raw_df(
        [advert(1), advert(2), advert(3, make_raw="Lumen", model_raw="ARVO")]
    )
    assert_same_rows(
        cluster_model_spellings(raw_df).select("model_raw", "is_make"),
        [("Lumen", False), ("ARVO", True)],
    )


def test_spelling_clusters_match_unseen_catalog(spark, medium_dir):
    catalog = {
        normalize_text(name)
        for (name,) in as_tuples(
            read_table(spark, medium_dir, "model_catalog").select("model_name")
        )
    }
    clustered = as_dicts(models.model_spelling_clusters(spark, medium_dir))
    assert not catalog & {row["cluster_key"] for row in clustered if row["is_make"]}

    rows = [row for row in clustered if not row["is_make"]]
    counts = np.array([row["row_count"] for row in rows])
    raw_in_catalog = np.array(
        [normalize_text(row["model_raw"]) in catalog for row in rows]
    )
    is_remapped = np.array(
        [normalize_text(row["model_raw"]) != row["cluster_key"] for row in rows]
    )
    cluster_in_catalog = np.array([row["cluster_key"] in catalog for row in rows])
    assert (
        counts[raw_in_catalog & is_remapped].sum()
        <= 0.01 * counts[raw_in_catalog].sum()
    )
    assert (
        counts[~raw_in_catalog & cluster_in_catalog].sum()
        >= 0.85 * counts[~raw_in_catalog].sum()
    )


def test_injected_anomalies_are_flagged_with_reason():
    rng = Random(8)
    normal_rows = [
        advert(
            i,
            price_raw=str(rng.randrange(9000, 13000)),
            mileage_raw=str(rng.randrange(61000, 95000)),
        )
        for i in range(396)
    ]
    defaults = {"price_raw": "11000", "mileage_raw": "70000"}
    overrides = [
        {"price_raw": "110000"},
        {"mileage_raw": "7"},
        {"owners_raw": "40"},
        {"year_raw": "anno 2018!"},
    ]
    anomalous_rows = [
        advert(1000 + i, **defaults | override) for i, override in enumerate(overrides)
    ]
    flagged_df = anomalies.score_anomalies(
        make_raw_df(normal_rows + anomalous_rows), RULES
    ).where("flagged")
    reasons = [
        "price_for_model",
        "mileage_for_age",
        "owners_for_age",
        "rare_year_format",
    ]
    assert_same_rows(
        flagged_df.select("listing_id", "main_reason"), enumerate(reasons, 1000)
    )


def test_every_advert_gets_an_anomaly_score(spark, data_dir):
    rows = as_dicts(models.suspicious_listing_scores(spark, data_dir))
    assert_same_rows(
        [(row["listing_id"], row["year"]) for row in rows],
        latest_rows(spark, data_dir, SAMPLE, "year"),
    )
    assert all(0 <= row["score"] < math.inf for row in rows)
    assert sum(row["flagged"] for row in rows) <= 0.011 * len(rows)


@pytest.mark.parametrize(
    "query",
    [
        models.price_model,
        models.fuel_type_fill,
        models.market_segments,
        models.header_mapping_inference,
        models.model_spelling_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
