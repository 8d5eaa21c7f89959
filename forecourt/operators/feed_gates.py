"""Per-file quality gates for CSV feeds. All functions take feed lines and scan them once."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from forecourt.operators.cleaning import with_cleaned_columns
from forecourt.operators.gates import (
    Check,
    GateError,
    QualityGates,
    format_check_result,
    first_failure,
    build_gate_report,
)
from forecourt.rules import Rules
from forecourt.sources.feeds import with_raw_columns

log = logging.getLogger(__name__)


def validate_files(lines: DataFrame, rules: Rules) -> DataFrame:
    """Accept or reject each file, reporting its first failed check and, for a null rate check, the column."""
    gates = _record_gates(rules)
    files = with_raw_columns(lines).groupBy("file_id")
    return files.agg(
        gates.row_count.alias("row_count"),
        first_failure(_raw_checks(gates)).alias("failure"),
    ).selectExpr(
        "file_id",
        "row_count",
        "failure IS NULL AS passed",
        "failure.check_name AS failed_check",
        "nullif(failure.column_name, '') AS failed_column",
    )


def file_gate_report(lines: DataFrame, rules: Rules) -> DataFrame:
    """Return the value and result of every check for every file, without stopping at a failure."""
    return build_gate_report(
        with_raw_columns(lines), _raw_checks(_record_gates(rules)), ["file_id"]
    )


def enforce_file_gates(lines: DataFrame, rules: Rules) -> DataFrame:
    """Raise :class:`GateError` for the first failed check of the first failed file, otherwise return the lines.

    If all files pass, log each check's minimum and maximum value across files.
    """
    results = file_gate_report(lines, rules)
    check_stats = results.groupBy("check_no", "check_name", "column_name").agg(
        F.min(when(~col("passed"), struct(*results.columns))).alias("failure"),
        count("*").alias("files"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    summary = sorted(check_stats.collect())
    if failure := min(
        (check.failure for check in summary if check.failure), default=None
    ):
        raise GateError(f"File {failure.file_id} failed {format_check_result(failure)}")
    for check in summary:
        label = (
            f"{check.check_name} of {check.column_name!r}"
            if check.column_name
            else check.check_name
        )
        log.info(
            "%d files passed %s: measured %.12g to %.12g",
            check.files,
            label,
            check.lowest,
            check.highest,
        )
    return lines


def evaluate_file_gates(lines: DataFrame, rules: Rules) -> DataFrame:
    """Evaluate the raw gates on each file's raw values and the clean gates on its cleaned values.

    ``rejected_as`` is ``raw`` or ``clean`` and ``failed_check`` names the gate. Both are null for an accepted file.
    """
    gates = _record_gates(rules)
    files = with_cleaned_columns(with_raw_columns(lines)).groupBy("file_id")
    results = files.agg(
        gates.row_count.alias("row_count"),
        first_failure(_raw_checks(gates)).check_name.alias("raw"),
        first_failure(gates.on_cleaned_values()).check_name.alias("clean"),
    )
    return results.selectExpr(
        "file_id",
        "row_count",
        "CASE WHEN raw IS NOT NULL THEN 'raw' WHEN clean IS NOT NULL THEN 'clean' END AS rejected_as",
        "coalesce(raw, clean) AS failed_check",
    )


def _record_gates(rules: Rules) -> QualityGates:
    """Build gates that ignore the header row. It stays in the input so files without records appear in the result."""
    return QualityGates(rules, counted=col("record_no") > 0)


def _raw_checks(gates: QualityGates) -> list[Check]:
    """Return the checks a file must pass before any processing, in order."""
    return [
        gates.min_rows(),
        Check("expected_columns", F.max("absent_names"), 0),
        Check("duplicate_headers", F.max("repeated_names"), 0),
        *gates.on_raw_values(),
    ]
