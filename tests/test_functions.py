"""Tests for column expressions. Input strings are synthetic, and most are deliberately malformed."""

import math
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from forecourt.functions import dates, text
from forecourt.functions.hashing import hash_key
from forecourt.functions.numbers import parse_amount, parse_count, parse_year
from forecourt.functions.sampling import binomial_quantile
from forecourt.sources.literals import create_local_df
from tests.builders import at
from tests.compare import as_tuples

# Each case is (input text, expected year, expected amount, expected count).
NUMBER_PARSING_CASES = [
    ("$12,345", None, 12345.0, 12),
    ("12k", None, 12.0, 12),
    ("45.00", None, 45.0, 45),
    ("1234 USD", 1234, 1234.0, 1234),
    ("-500", None, 500.0, 500),
    ("1.2.3", None, None, 1),
    ("750.", None, 750.0, 750),
    (".5", None, 0.5, 5),
    ("2005 model", 2005, 2005.0, 2005),
    ("03/2014", 2014, 32014.0, 3),
    ("'05", None, 5.0, 5),
    ("20051", 2005, 20051.0, 20051),
    ("3 owners", None, 3.0, 3),
    ("  2001  ", 2001, 2001.0, 2001),
    ("217526.4 miles", 2175, 217526.40625, 217526),
    ("1e5", None, 15.0, 1),
    ("2147483648", 2147, 2147483648.0, None),
    ("9" * 40, 9999, None, None),
    *(
        (unparseable, None, None, None)
        for unparseable in (
            None,
            "",
            ".",
            "N/A",
            "twenty ten",
            "２０１４",
            "NaN",
            "Infinity",
        )
    ),
]


def apply(column_fn, values, data_type="string"):
    df = create_local_df(SparkSession.active(), zip(values), f"value {data_type}")
    return [result for (result,) in as_tuples(df.select(column_fn(col("value"))))]


@pytest.mark.parametrize(
    ("parse", "place"), [(parse_year, 1), (parse_amount, 2), (parse_count, 3)]
)
def test_parses_numbers_from_malformed_text(parse, place):
    assert apply(parse, [case[0] for case in NUMBER_PARSING_CASES]) == [
        case[place] for case in NUMBER_PARSING_CASES
    ]


def test_is_missing_matches_placeholders_ignoring_case_and_padding():
    missing = [
        None,
        "",
        " \t",
        "N/A",
        "\u00a0na\u3000",
        "NULL\n",
        "None",
        "#N/A",
        " - ",
        "UnKnown",
    ]
    present = ["?", "--", "n/a n/a", "n / a", "nan", "0", "\u200b"]
    assert apply(text.is_missing, missing + present) == [True] * len(missing) + [
        False
    ] * len(present)


def test_strip_lower_preserves_inner_whitespace_and_handles_long_runs():
    spaces = " " * 200_000
    assert apply(
        text.strip_lower, ["\u00a0 A  b\t", f"{spaces}A{spaces}B{spaces}", spaces]
    ) == ["a  b", f"a{spaces}b", ""]


def test_fold_keeps_only_letters_and_digits():
    assert apply(text.fold, [" B.M-w 3", "CRÈME", "?!", None]) == [
        "bmw3",
        "crème",
        None,
        None,
    ]


def test_shape_masks_digits_and_words():
    assert apply(text.shape, ["$12,450 USD", " é1", ""]) == ["$9,9 a", " a9", ""]


def test_has_four_digits_accepts_unicode_digits():
    assert apply(text.has_four_digits, ["２０１４", "٢٠١٤", "x2014y", "20 14"]) == [
        True,
        True,
        True,
        False,
    ]


def test_run_date_uses_first_run_at_or_after_timestamp():
    timestamps = map(
        at,
        [
            "2024-10-05T05:59:59.999999",
            "2024-10-05T06:00",
            "2024-10-05T06:00:00.000001",
        ],
    )
    assert apply(dates.run_date, timestamps, "timestamp") == [
        date(2024, 10, 5),
        date(2024, 10, 5),
        date(2024, 10, 6),
    ]


def test_day_and_week_boundaries_use_utc():
    timestamps = [
        at("2024-10-06T23:59:59.999999"),
        at("2024-10-07"),
        at("1969-12-31T23:59:59.5"),
    ]
    assert apply(dates.utc_date, timestamps, "timestamp") == [
        date(2024, 10, 6),
        date(2024, 10, 7),
        date(1969, 12, 31),
    ]
    assert apply(dates.week_start, timestamps, "timestamp") == [
        date(2024, 9, 30),
        date(2024, 10, 7),
        date(1969, 12, 29),
    ]


def test_seconds_between_floors_fractional_seconds():
    timestamps = [at("2024-10-05T00:00:01.9"), at("2024-10-04T23:59:59.9")]
    assert apply(
        lambda end: dates.seconds_between(lit(at("2024-10-05")), end),
        timestamps,
        "timestamp",
    ) == [1, -1]


def test_hash_key_distinguishes_null_positions(spark):
    df = create_local_df(
        spark, [("x", None), (None, "x"), (None, None), ("x", "")], "a string, b string"
    )
    assert len(set(as_tuples(df.select(hash_key("a", "b"))))) == 4


@pytest.mark.parametrize(
    ("trials", "chance"), [(1, 0.3), (8, 0.5), (50, 0.8), (5, 0.0), (5, 1.0)]
)
def test_binomial_quantile_matches_inverse_cdf(trials, chance):
    pmf = (
        math.comb(trials, k) * chance**k * (1 - chance) ** (trials - k)
        for k in range(trials)
    )
    cdf = list(accumulate(pmf))
    draws = [(index + 0.37) / 200 for index in range(200)]
    expected = [
        sum(cumulative_prob <= draw for cumulative_prob in cdf) for draw in draws
    ]
    assert (
        apply(lambda draw: binomial_quantile(draw, trials, chance), draws, "double")
        == expected
    )
