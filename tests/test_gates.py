"""Tests for quality gate thresholds, evaluation order and enforcement, using synthetic invalid input."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from forecourt.operators.cleaning import clean
from forecourt.operators.feed_audits import find_header_errors
from forecourt.operators.feed_gates import (
    enforce_file_gates,
    evaluate_file_gates,
    validate_files,
)
from forecourt.operators.gates import GateError, enforce_clean_gates
from forecourt.sources.feeds import feed_from_uploads, upload_headers
from tests.builders import (
    HEADER,
    RECORD,
    RULES,
    advert,
    csv_text,
    make_df,
    make_raw_df,
    make_upload,
)
from tests.compare import as_tuples, assert_same_rows


def make_cleaned_adverts(total=100, faulty=0, **overrides):
    return clean(
        make_raw_df(
            advert(index, **(overrides if index < faulty else {}))
            for index in range(total)
        )
    )


def make_csv_with_bad_records(bad_count, bad_record):
    return csv_text(*[bad_record] * bad_count, *[RECORD] * (100 - bad_count))


def read_upload_lines(*texts):
    return feed_from_uploads(
        make_df("feed_files", [make_upload(*entry) for entry in enumerate(texts)])
    ).lines()


def test_validate_files_reports_first_failed_check_per_file():
    expected_by_csv = {
        make_csv_with_bad_records(50, "N/A,-,,null, "): (100, True, None, None),
        None: (0, False, "min_rows", None),
        csv_text(*[RECORD] * 99, header="wrong"): (99, False, "min_rows", None),
        csv_text(*[RECORD] * 100, header="a,a"): (100, False, "expected_columns", None),
        csv_text(*["x"] * 100, header=HEADER + ",a,a"): (
            100,
            False,
            "duplicate_headers",
            None,
        ),
        csv_text(*[RECORD] * 100, header=HEADER + ",a,A"): (100, True, None, None),
        make_csv_with_bad_records(51, "Arvo,Lumen"): (100, False, "null_rate", "YEAR "),
        make_csv_with_bad_records(51, RECORD.replace("2018", "18")): (
            100,
            False,
            "year_valid",
            None,
        ),
    }
    expected = [
        (file_id, *result) for file_id, result in enumerate(expected_by_csv.values())
    ]
    assert_same_rows(
        validate_files(read_upload_lines(*expected_by_csv), RULES), expected
    )


def test_file_without_line_endings_is_validated_as_single_header():
    extra_columns = [*map(str, range(100_000)), "7", "7", "", ""]
    headers_df = upload_headers(
        make_df("feed_files", [make_upload(1, ",".join([HEADER, *extra_columns]))])
    )
    assert as_tuples(headers_df.select("absent_names", "repeated_names")) == [(0, 2)]
    blocking_errors_df = (
        find_header_errors(headers_df)
        .where("blocking")
        .select("header_name", "fault", "occurrences")
    )
    assert_same_rows(blocking_errors_df, [("7", "repeated", 3), ("", "repeated", 2)])


def test_file_can_pass_raw_gates_and_fail_clean_gates():
    old_record = RECORD.replace("2018", "1950")
    unpriced_record = "Arvo,Lumen,2018,ask,1"
    results_df = evaluate_file_gates(
        read_upload_lines(
            make_csv_with_bad_records(10, old_record),
            make_csv_with_bad_records(11, old_record),
            make_csv_with_bad_records(51, unpriced_record),
            HEADER,
        ),
        RULES,
    )
    assert sorted(as_tuples(results_df)) == [
        (0, 100, None, None),
        (1, 100, "clean", "year_range"),
        (2, 100, "clean", "null_rate"),
        (3, 0, "raw", "min_rows"),
    ]


def test_gate_error_reports_file_check_value_and_threshold():
    with pytest.raises(
        GateError,
        match=r"File 1 failed null_rate of 'model_NAME': measured 0\.51 .* of 0\.5$",
    ):
        enforce_file_gates(
            read_upload_lines(
                make_csv_with_bad_records(0, ""),
                make_csv_with_bad_records(51, "Arvo"),
                HEADER,
            ),
            RULES,
        )
    valid_df = read_upload_lines(make_csv_with_bad_records(50, "Arvo"))
    assert enforce_file_gates(valid_df, RULES) is valid_df


@pytest.mark.parametrize(
    "changes", [{"faulty": 50, "price_raw": "ask"}, {"faulty": 10, "year_raw": "1950"}]
)
def test_clean_gates_pass_at_threshold_and_only_warn_on_duplicates(caplog, changes):
    cleaned_df = make_cleaned_adverts(**changes)
    assert enforce_clean_gates(cleaned_df, RULES) is cleaned_df
    assert "rows repeat the car_make, model_name, year" in caplog.text


@pytest.mark.parametrize(
    ("changes", "failure"),
    [
        ({"total": 0}, "min_rows: measured 0"),
        ({"total": 99, "faulty": 99, "make_raw": None}, "min_rows: measured 99"),
        (
            {"faulty": 51, "price_raw": "ask", "year_raw": "1950"},
            "null_rate of 'price_usd'",
        ),
        ({"faulty": 11, "year_raw": "2025"}, "year_range: measured 0.11"),
    ],
)
def test_clean_gates_raise_on_first_failure(changes, failure):
    with pytest.raises(GateError, match=failure):
        enforce_clean_gates(make_cleaned_adverts(**changes), RULES)


def test_clean_gates_reject_missing_columns_and_negative_prices():
    with pytest.raises(GateError, match="expected_columns: measured 2"):
        enforce_clean_gates(make_cleaned_adverts().drop("year", "price_usd"), RULES)
    with pytest.raises(GateError, match="negative_price: measured 1"):
        enforce_clean_gates(
            make_cleaned_adverts().withColumn("price_usd", col("record_id") - 1), RULES
        )


def test_thresholds_are_configurable_via_rules():
    enforce_clean_gates(make_cleaned_adverts(total=3), replace(RULES, min_rows=3))
    with pytest.raises(GateError, match="null_rate"):
        enforce_clean_gates(
            make_cleaned_adverts(faulty=2, make_raw=""),
            replace(RULES, max_null_rate=0.01),
        )
