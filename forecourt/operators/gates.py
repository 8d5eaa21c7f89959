"""Data quality gates that compare batch metrics with thresholds.

Each check's value is an aggregate, so a whole suite runs in one pass, over the full input or per file, day or window.
The same checks can produce a full report, return the first failure, or raise an exception.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    inline_outer,
    isnull,
    lit,
    struct,
    try_divide,
)

from forecourt.columns import CRITICAL_COLUMNS, CRITICAL_FIELDS, VEHICLE_KEY_COLUMNS
from forecourt.functions.expressions import is_true
from forecourt.functions.text import has_four_digits, is_missing
from forecourt.operators.cleaning import has_unrealistic_year
from forecourt.rules import Rules

log = logging.getLogger(__name__)

_CHECK_RESULTS_TYPE = (
    "array<struct<check_no int, check_name string, column_name string, value double, threshold double, level string, "
    "passed boolean>>"
)


class GateError(ValueError):
    """Raised when a batch fails a quality gate."""


@dataclass(frozen=True)
class Check:
    """A quality check that compares the aggregate ``value`` with an inclusive threshold. A null value fails."""

    name: str
    value: Column
    threshold: float
    at_least: bool = False
    column: str = ""
    level: str = "error"

    @property
    def passed(self) -> Column:
        """Boolean column indicating whether the check passed."""
        return is_true(
            self.value >= self.threshold
            if self.at_least
            else self.value <= self.threshold
        )


class QualityGates:
    """Factory for quality checks configured by ``rules``. Rows where ``counted`` is false are excluded."""

    def __init__(self, rules: Rules, counted: Column | None = None) -> None:
        self._rules = rules
        self._counted = counted
        self.row_count = count("*") if counted is None else count_if(counted)

    def min_rows(self) -> Check:
        """Check the minimum row count to detect an empty or truncated batch."""
        return Check("min_rows", self.row_count, self._rules.min_rows, at_least=True)

    def missing_rates(self, name: str = "null_rate") -> list[Check]:
        """Check each critical raw field's rate of missing or placeholder values to detect a broken export."""
        limit = self._rules.max_null_rate
        return [
            Check(name, self._share(is_missing(raw)), limit, column=header)
            for header, raw, _ in CRITICAL_FIELDS
        ]

    def year_valid(self) -> Check:
        """Check the rate of four-digit years to detect a file from the wrong source."""
        return Check(
            "year_valid",
            self._share(has_four_digits("year_raw")),
            self._rules.min_year_valid,
            at_least=True,
        )

    def null_rates(self, name: str = "null_rate") -> list[Check]:
        """Check each critical column's null rate after cleaning to detect a format that cannot be parsed."""
        limit = self._rules.max_null_rate
        return [
            Check(name, self._share(isnull(column)), limit, column=column)
            for column in CRITICAL_COLUMNS
        ]

    def year_range(self, flag_col: str | None = None) -> Check:
        """Check the rate of unrealistic years to detect shifted columns. ``flag_col`` names a precomputed flag."""
        is_unrealistic = (
            col(flag_col) if flag_col else has_unrealistic_year(self._rules)
        )
        return Check(
            "year_range", self._share(is_unrealistic), self._rules.max_bad_year_share
        )

    def negative_price(self) -> Check:
        """Check for negative prices. Cleaning strips minus signs, so only already typed input can fail."""
        return Check("negative_price", self._count(col("price_usd") < 0), 0)

    def on_raw_values(self) -> list[Check]:
        """Return the checks for raw values, in order."""
        return [*self.missing_rates(), self.year_valid()]

    def on_cleaned_values(self) -> list[Check]:
        """Return the checks for cleaned values, in order."""
        return [*self.null_rates(), self.year_range(), self.negative_price()]

    def _count(self, condition: Column) -> Column:
        return count_if(
            condition if self._counted is None else self._counted & condition
        )

    def _share(self, condition: Column) -> Column:
        return try_divide(self._count(condition), self.row_count)


def verdicts(checks: Sequence[Check]) -> Column:
    """Return an aggregate expression listing each check with its measured value and whether it passed."""

    def to_struct(check_no: int, check: Check) -> Column:
        fields = (
            check_no,
            check.name,
            check.column,
            check.value,
            check.threshold,
            check.level,
            check.passed,
        )
        return struct(*map(lit, fields))

    return array(
        *(to_struct(check_no, check) for check_no, check in enumerate(checks, 1))
    ).cast(_CHECK_RESULTS_TYPE)


def first_failure(checks: Sequence[Check]) -> Column:
    """Return an aggregate expression for the first failed result in :func:`verdicts`, or null if all pass."""
    return get(F.filter(verdicts(checks), lambda result: ~result.passed), 0)


def max_check_value(checks: Sequence[Check]) -> Column:
    """Return an aggregate expression for the maximum value across several checks."""
    return greatest(*(check.value for check in checks))


def build_gate_report(
    df: DataFrame, checks: Sequence[Check], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check, for the whole input or for each group of ``keys``."""
    return (
        df.groupBy(*keys)
        .agg(verdicts(checks).alias("verdicts"))
        .select(*keys, inline_outer("verdicts"))
    )


def format_check_result(result: Row) -> str:
    """Format a row from :func:`build_gate_report` as a readable message."""
    label = (
        f"{result.check_name} of {result.column_name!r}"
        if result.column_name
        else result.check_name
    )
    measured = "nothing" if result.value is None else f"{result.value:.12g}"
    return (
        f"{label}: measured {measured} against a threshold of {result.threshold:.12g}"
    )


def raw_gate_report(raw: DataFrame, rules: Rules) -> DataFrame:
    """Evaluate the raw gates on a table of raw rows. Header checks do not apply, as the table has no header."""
    gates = QualityGates(rules)
    return build_gate_report(raw, [gates.min_rows(), *gates.on_raw_values()])


def clean_gate_report(cleaned: DataFrame, rules: Rules) -> DataFrame:
    """Evaluate the clean gates on typed rows in one scan.

    A missing critical column fails the ``expected_columns`` check and is treated as all null.
    """
    gates = QualityGates(rules)
    missing_columns = {
        name: lit(None) for name in CRITICAL_COLUMNS if name not in cleaned.columns
    }
    # Wrap the key in a struct, since a multi-column distinct count skips rows that contain a null.
    distinct_count = count_distinct(struct(*VEHICLE_KEY_COLUMNS))
    checks = [
        gates.min_rows(),
        Check("expected_columns", lit(len(missing_columns)), 0),
        *gates.on_cleaned_values(),
        Check("duplicates", gates.row_count - distinct_count, 0, level="warn"),
    ]
    return build_gate_report(cleaned.withColumns(missing_columns), checks)


def enforce_clean_gates(cleaned: DataFrame, rules: Rules) -> DataFrame:
    """Raise :class:`GateError` at the first failed gate, otherwise return the input. Duplicates only log a warning."""
    for result in clean_gate_report(cleaned, rules).collect():
        if result.passed:
            log.info("Cleaned rows passed %s", format_check_result(result))
        elif result.level == "error":
            raise GateError(f"Cleaned rows failed {format_check_result(result)}")
        else:
            log.warning(
                "%d rows repeat the %s of another row",
                result.value,
                ", ".join(VEHICLE_KEY_COLUMNS),
            )
    return cleaned
