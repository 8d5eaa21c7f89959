"""The daily pipeline: validate landed files, load the valid ones, then publish their statistics."""

import logging
from dataclasses import dataclass

from forecourt.columns import RAW_COLUMNS
from forecourt.operators.cleaning import clean, parse_watermark
from forecourt.operators.feed_gates import validate_files
from forecourt.operators.gates import GateError
from forecourt.plans.etl import load_cleaned
from forecourt.plans.statistics import run_make_stats
from forecourt.rules import Rules
from forecourt.scratch import cached
from forecourt.sinks.folders import overwrite_folder, read_folder
from forecourt.sinks.warehouse import WarehouseTable
from forecourt.sources.feeds import Feed, read_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyReport:
    """Summary of a daily run. ``rejected_files`` maps each failed check to its file count."""

    accepted_files: int
    rejected_files: dict[str, int]
    loaded_rows: int
    makes: int


def run_daily(
    feed: Feed,
    output_path: str,
    table: WarehouseTable,
    rules: Rules,
    watermark: str | None = None,
) -> DailyReport:
    """Run all stages on the feed, writing ``verdicts``, ``listings`` and ``make_stats`` under ``output_path``.

    A failed stage raises, so downstream stages do not run. Every stage overwrites its output, so an interrupted run
    is safe to restart.
    """
    parse_watermark(watermark)
    file_results = validate_files(feed.lines(), rules)
    if not overwrite_folder(file_results, f"{output_path}/verdicts"):
        raise GateError("No input has landed")
    file_results = read_folder(
        file_results.sparkSession, f"{output_path}/verdicts", file_results.schema
    )

    rejected_counts = dict(file_results.groupBy("failed_check").count().collect())
    accepted_count = rejected_counts.pop(None, 0)
    if rejected_counts:
        log.warning(
            "Rejected files by failed check: %s. They are listed in %s/verdicts",
            rejected_counts,
            output_path,
        )
    if not accepted_count:
        raise GateError(
            f"No file passed the raw gates; files by failed check: {rejected_counts}"
        )

    # Filter by excluding rejected files: they are usually the smaller set, so more likely to be broadcast.
    records = read_records(feed.without(file_results.where("NOT passed")).lines())
    with cached(clean(records.select(*RAW_COLUMNS))) as cleaned:
        loaded_count = load_cleaned(
            cleaned, f"{output_path}/listings", table, rules, watermark
        )
        make_count = run_make_stats(cleaned, f"{output_path}/make_stats")
    return DailyReport(accepted_count, rejected_counts, loaded_count, make_count)
