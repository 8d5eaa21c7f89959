"""The main ETL job over a file feed, with an audit of file and record outcomes."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    isnull,
    lit,
    when,
)

from forecourt.columns import CLEAN_COLUMNS, CRITICAL_COLUMNS, HEADERS
from forecourt.functions.expressions import any_of, first_matching_key
from forecourt.operators.cleaning import (
    is_usable,
    parse_watermark,
    with_cleaned_columns,
)
from forecourt.operators.gates import GateError
from forecourt.plans.etl import load_cleaned
from forecourt.rules import Rules
from forecourt.scratch import cached, stored
from forecourt.sinks.folders import overwrite_folder
from forecourt.sinks.warehouse import WarehouseTable
from forecourt.sources.feeds import with_raw_columns

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "outcome string, rows_read bigint, skipped_rows bigint, incomplete_rows bigint, out_of_range_rows bigint, "
    "loaded_rows bigint"
)
_ROW_OUTCOME_COLUMNS = ("incomplete_rows", "out_of_range_rows", "loaded_rows")


def run_audited_etl(
    lines: DataFrame,
    output: str,
    account: str,
    table: WarehouseTable,
    rules: Rules,
    watermark: str | None = None,
    strict: bool = False,
) -> int:
    """Run the main ETL job on feed lines, parsing them once, and return the number of rows loaded.

    Writes one :data:`AUDIT_SCHEMA` row per ``file_id`` to the ``account`` directory, even if a quality gate fails. A
    file's outcome is a header error, ``run_failed`` or ``used``. Each record is counted exactly once: as skipped (with
    its file or by the watermark), incomplete (missing a critical field), out of range, or loaded.

    With ``strict``, raises :class:`GateError` before loading anything if a file is missing a column.
    """
    watermark_date = parse_watermark(watermark)
    passes_watermark = watermark_date is None or watermark_date <= rules.run_time.date()
    missing_columns = when(
        col("record_no") == 0, array_except(lit(list(HEADERS)), "header")
    ).alias("absent")
    audit_columns = [
        "file_id",
        expr("record_no > 0 AS is_record"),
        header_error().alias("fault"),
        missing_columns,
    ]
    with cached(
        with_cleaned_columns(with_raw_columns(lines)).select(
            *audit_columns, *CLEAN_COLUMNS
        )
    ) as parsed:
        with stored(_count_rows_by_file(parsed, rules, passes_watermark)) as file_stats:
            _log_skipped_counts(file_stats)
            try:
                if strict:
                    _require_columns(file_stats)
                records = parsed.where("is_record AND fault IS NULL").select(
                    *CLEAN_COLUMNS
                )
                loaded_count = load_cleaned(records, output, table, rules, watermark)
            except GateError:
                overwrite_folder(_build_audit_rows(file_stats, "run_failed"), account)
                raise
            overwrite_folder(_build_audit_rows(file_stats, "used"), account)
            audit_count = (
                _build_audit_rows(file_stats, "used")
                .agg(F.sum("loaded_rows"))
                .first()[0]
                or 0
            )
    if audit_count != (table_count := table.read(lines.sparkSession).count()):
        raise RuntimeError(
            f"The account shows {audit_count} loaded rows, but {table.name} holds {table_count}"
        )
    return loaded_count


def log_skipped_files(lines: DataFrame) -> None:
    """Log the number of files and records skipped due to header errors. Only those files are split into lines."""
    invalid_lines = lines.withColumn("fault", header_error()).where("fault IS NOT NULL")
    _log_skipped_counts(
        invalid_lines.groupBy("file_id", "fault").agg(
            count_if(col("record_no") > 0).alias("rows_read")
        )
    )


def header_error() -> Column:
    """Return the header error for a feed line's file, or null if the header is valid."""
    return first_matching_key(
        {
            "no_header": isnull("header_line"),
            "absent_columns": col("absent_names") > 0,
            "repeated_columns": col("repeated_names") > 0,
        }
    )


def _count_rows_by_file(
    parsed: DataFrame, rules: Rules, passes_watermark: bool
) -> DataFrame:
    is_record = col("is_record")
    is_incomplete = any_of(map(isnull, CRITICAL_COLUMNS))
    conditions = (
        is_incomplete,
        ~is_incomplete & ~is_usable(rules),
        is_usable(rules) & lit(passes_watermark),
    )
    return parsed.groupBy("file_id", "fault").agg(
        flatten(collect_list("absent")).alias("absent"),
        count_if(is_record).alias("rows_read"),
        *(
            count_if(is_record & cond).alias(name)
            for name, cond in zip(_ROW_OUTCOME_COLUMNS, conditions, strict=True)
        ),
    )


def _build_audit_rows(file_stats: DataFrame, default_outcome: str) -> DataFrame:
    outcomes = file_stats.withColumn("outcome", coalesce("fault", lit(default_outcome)))
    counts = outcomes.withColumns(
        {
            name: expr(f"if(outcome = 'used', {name}, 0)")
            for name in _ROW_OUTCOME_COLUMNS
        }
    )
    skipped_expr = f"rows_read - {' - '.join(_ROW_OUTCOME_COLUMNS)} AS skipped_rows"
    return counts.selectExpr(
        "file_id", "outcome", "rows_read", skipped_expr, *_ROW_OUTCOME_COLUMNS
    )


def _log_skipped_counts(file_stats: DataFrame) -> None:
    skipped = (
        file_stats.where("fault IS NOT NULL")
        .groupBy("fault")
        .agg(count("*"), F.sum("rows_read"))
    )
    for error, file_count, record_count in sorted(skipped.collect()):
        log.warning(
            "Skipped %d files with %d records: %s", file_count, record_count, error
        )


def _require_columns(file_stats: DataFrame) -> None:
    if invalid_file := file_stats.where("size(absent) > 0").orderBy("file_id").first():
        raise GateError(
            f"File {invalid_file.file_id} lacks the columns {invalid_file.absent}"
        )
