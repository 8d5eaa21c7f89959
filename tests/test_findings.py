"""Tests for data repairs and anomaly detection on small synthetic inputs that are easy to verify by hand."""

from datetime import date

from forecourt.columns import CLEAN_COLUMNS
from forecourt.operators.cleaning import clean, curate
from forecourt.operators.feed_audits import detect_schema_drift
from forecourt.operators.matching import mileage_rollbacks, nearest_comparables
from forecourt.operators.monitoring import seller_loss_spikes
from forecourt.operators.repairs import curate_repaired, fill_missing_mileage
from forecourt.sources.feeds import upload_headers
from tests.builders import RULES, advert, at, make_df, make_raw_df, make_upload
from tests.compare import as_tuples, assert_same_rows
from tests.odd_tables import make_edge_case_tables


def test_repairs_recover_misparsed_rows_and_drop_falsely_valid_rows():
    aliases_df, catalog_df = (
        make_df(table, make_edge_case_tables()[table])
        for table in ("value_aliases", "model_catalog")
    )
    raw_df = make_raw_df(
        [
            advert(
                1,
                make_raw="x 1",
                model_raw="ARVO",
                year_raw="'99",
                price_raw="12k",
                owners_raw="Two",
            ),
            advert(
                2,
                make_raw="Brio",
                mileage_raw="1000 miles",
                color_raw="N/A",
                fuel_raw="gas",
            ),
            advert(3, make_raw="N/A"),
            advert(4, price_raw="-8000"),
            advert(5, mileage_raw="$9,500"),
        ]
    )
    assert_same_rows(
        curate_repaired(raw_df, aliases_df, catalog_df, RULES).select(*CLEAN_COLUMNS),
        [
            ("Arvo", "X-1", 1999, 12000.0, 60000.0, "red", "Petrol", 2),
            ("Brio", "Lumen", 2018, 12000.0, 1609.0, None, "Petrol", 2),
        ],
    )


def test_missing_mileage_is_imputed_from_narrowest_group_with_enough_donors():
    donors = [
        advert(record_id, mileage_raw=str(1000 * record_id))
        for record_id in range(1, 6)
    ]
    missing_mileage_cases = [{}, {"model_raw": "X-1"}, {"year_raw": "2001"}]
    raw_df = make_raw_df(
        [
            *donors,
            advert(6, model_raw="X-1", mileage_raw="90000"),
            *(
                advert(record_id, mileage_raw="low", **overrides)
                for record_id, overrides in enumerate(missing_mileage_cases, 7)
            ),
        ]
    )
    imputed_df = fill_missing_mileage(raw_df, RULES).select(
        "record_id", "mileage_km", "basis", "donor_count"
    )
    assert_same_rows(
        imputed_df,
        [(7, 3000.0, "model_year", 5), (8, 3500.0, "year", 6), (9, None, "none", 0)],
    )


def test_flags_loss_spike_but_not_consistently_high_loss_rate():
    rejected_counts = {
        (1, 1): 2,
        (1, 2): 18,
        (2, 1): 18,
        (2, 2): 18,
        (3, 1): 0,
        (3, 20): 20,
    }
    rows = [
        advert(
            index,
            seller_id=seller_id,
            landed_at=at(f"2024-10-{day:02}"),
            year_raw="18" if index < rejected_count else "2018",
        )
        for (seller_id, day), rejected_count in rejected_counts.items()
        for index in range(20)
    ]
    spikes_df = seller_loss_spikes(clean(make_raw_df(rows)), RULES)
    assert_same_rows(spikes_df, [(1, date(2024, 10, 2), 20, 18, 0.1, 0.8 / 0.025**0.5)])


def test_unit_change_is_not_flagged_as_mileage_rollback():
    mileages = ["100,000 km", "62150 miles", "100k", "95001", "95000", "low"]
    raw_df = make_raw_df(
        advert(record_id, relist_of=0, mileage_raw=text)
        for record_id, text in enumerate(mileages)
    )
    assert as_tuples(mileage_rollbacks(raw_df, RULES)) == [(4, 1, 0, 100000.0, 95000.0)]


def test_comparables_break_ties_by_lowest_id():
    mileages = {1: 900, 2: 100, 3: 900, 4: 100, 5: 100, 6: 100, 7: 100, 8: 100, 9: 500}
    adverts_df = curate(
        make_raw_df(
            advert(record_id, mileage_raw=str(km)) for record_id, km in mileages.items()
        ),
        RULES,
    )
    comparables = sorted(as_tuples(nearest_comparables(adverts_df)))
    comparable_ids = {
        target_id: [
            comparable_id
            for listing_id, _, comparable_id, *_ in comparables
            if listing_id == target_id
        ]
        for target_id in (1, 2, 8, 9)
    }
    assert comparable_ids == {1: [3, 9, 2], 2: [4, 5, 6], 8: [2, 4, 5], 9: [1, 2, 3]}


def test_schema_drift_is_detected_across_bulk_upload_slices():
    uploads_df = make_df(
        "feed_files",
        [make_upload(file_id, "ab"[file_id // 7 % 2]) for file_id in range(-20, 200)],
    )
    drift_df = detect_schema_drift(upload_headers(uploads_df), slice_files=10).select(
        "file_id", "previous_file_id"
    )
    assert_same_rows(
        drift_df, [(file_id, file_id - 1) for file_id in range(-14, 200, 7)]
    )
