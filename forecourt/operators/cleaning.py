"""Parse raw string listings into typed rows (*cleaned*), then into complete, validated warehouse rows (*curated*).

All transformations are stateless and shuffle-free, so they work on both batch and streaming DataFrames. Extra columns
are passed through unchanged.
"""

import re
from datetime import UTC, date, datetime, time
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, lower, make_date, try_divide

from forecourt.columns import (
    CRITICAL_FIELDS,
    FIELDS,
    MILEAGE,
    OWNERS,
    PRICE,
    RAW_COLUMNS,
    YEAR,
    Field,
)
from forecourt.functions.expressions import (
    ColumnOrName,
    concat_matching_keys,
    any_of,
    as_double,
    evaluate_once,
)
from forecourt.functions.numbers import parse_amount, parse_count, parse_year
from forecourt.functions.text import empty_to_null
from forecourt.rules import Rules

_PARSERS = {
    YEAR: parse_year,
    PRICE: parse_amount,
    MILEAGE: parse_amount,
    OWNERS: parse_count,
}
_NUMERIC_FILTER_COLUMNS = ("year", "price_usd", "mileage_km")


def clean_value(field: Field, raw_value: ColumnOrName) -> Column:
    """Parse a raw value of the given field. Text fields keep their original case and whitespace."""
    return _PARSERS.get(field, empty_to_null)(raw_value)


def with_cleaned_columns(raw: DataFrame) -> DataFrame:
    """Add the eight cleaned columns alongside the raw ones."""
    return raw.withColumns(_cleaned_columns())


def clean(raw: DataFrame) -> DataFrame:
    """Replace the eight raw columns with the cleaned ones. No row is dropped."""
    return with_cleaned_columns(raw).drop(*RAW_COLUMNS)


def vehicle_age(rules: Rules) -> Column:
    """Return the vehicle's age in years as of the run time; 0 for the current model year."""
    return rules.current_year - col("year")


def has_unrealistic_year(rules: Rules) -> Column:
    """Check whether the year is outside the configured range. Null if the year is null."""
    return ~col("year").between(rules.min_year, rules.current_year)


def drop_reasons(rules: Rules) -> dict[str, Column]:
    """Map each reason for dropping a cleaned row to its predicate, in filter order."""
    return {
        **{f"null_{field.label}": isnull(field.clean) for field in CRITICAL_FIELDS},
        "year_range": has_unrealistic_year(rules),
        "price_range": ~col("price_usd").between(rules.min_price, rules.max_price),
    }


def is_usable(rules: Rules, excused: str | None = None) -> Column:
    """Check that no drop reason applies to a cleaned row, ignoring the reason named by ``excused``."""
    return ~any_of(
        predicate
        for reason, predicate in drop_reasons(rules).items()
        if reason != excused
    )


def filter_usable(
    cleaned: DataFrame, rules: Rules, excused: str | None = None
) -> DataFrame:
    """Drop rows with a null critical field or an out-of-range year or price."""
    return evaluate_once(cleaned, *_NUMERIC_FILTER_COLUMNS).where(
        is_usable(rules, excused)
    )


def with_warehouse_columns(valid_df: DataFrame, rules: Rules) -> DataFrame:
    """Lowercase ``color`` and add the annual mileage, audit timestamp and listing date.

    Despite its name, ``total_miles_per_year`` uses the unit of ``mileage_km``. It is null for the current model year.
    """
    return valid_df.withColumns(
        {
            "color": lower("color"),
            "total_miles_per_year": try_divide(
                as_double("mileage_km"), vehicle_age(rules)
            ),
            "audit_timestamp": lit(rules.audit_time),
            "listing_date": make_date("year", lit(1), lit(1)),
        }
    )


def curate_cleaned(cleaned: DataFrame, rules: Rules) -> DataFrame:
    """Build warehouse rows from cleaned rows."""
    return with_warehouse_columns(filter_usable(cleaned, rules), rules)


def curate(raw: DataFrame, rules: Rules) -> DataFrame:
    """Build warehouse rows from raw rows. Rows with a null critical field are dropped at the scan, before parsing."""
    has_critical_null = any_of(isnull(field.raw) for field in CRITICAL_FIELDS)
    return curate_cleaned(clean(raw.where(~has_critical_null)), rules)


def rejected_rows(raw: DataFrame, rules: Rules) -> DataFrame:
    """Return the raw rows that :func:`curate` drops, unchanged, plus a comma-separated ``reasons`` column."""
    cleaned = evaluate_once(with_cleaned_columns(raw), *_NUMERIC_FILTER_COLUMNS)
    rejected = cleaned.where(~is_usable(rules)).withColumn(
        "reasons", concat_matching_keys(drop_reasons(rules))
    )
    return rejected.drop(*_cleaned_columns())


def select_out_of_range(cleaned: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate the range gates: an out-of-range year or a negative price."""
    return evaluate_once(cleaned, "year", "price_usd").where(
        has_unrealistic_year(rules) | (col("price_usd") < 0)
    )


def parse_watermark(watermark: date | str | None) -> date | None:
    """Parse a ``YYYY-MM-DD`` watermark, or return None if it is empty. Other strings raise :class:`ValueError`."""
    if not watermark or isinstance(watermark, date):
        return watermark or None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", watermark):
        raise ValueError(
            f"A watermark is a date written as YYYY-MM-DD, got {watermark!r}"
        )
    try:
        return date.fromisoformat(watermark)
    except ValueError as error:
        raise ValueError(
            f"The watermark {watermark!r} is not a valid date: {error}"
        ) from None


def apply_watermark(
    curated: DataFrame, watermark: date | str | None, on: str = "audit_timestamp"
) -> DataFrame:
    """Keep rows whose date or timestamp column ``on`` is at or after the watermark date, or all rows if none is set.

    On ``audit_timestamp`` this excludes a run that predates the watermark. On ``listing_date`` it drops older cars.
    """
    watermark_date = parse_watermark(watermark)
    if watermark_date is None:
        return curated
    cutoff = (
        watermark_date
        if dict(curated.dtypes)[on] == "date"
        else datetime.combine(watermark_date, time(), UTC)
    )
    return curated.where(col(on) >= lit(cutoff))


@cache
def _cleaned_columns() -> dict[str, Column]:
    return {field.clean: clean_value(field, field.raw) for field in FIELDS}
