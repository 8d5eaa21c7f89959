"""Incremental loading of rows that have landed since the last run."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.columns import CURATED_COLUMNS, CURATED_SCHEMA
from forecourt.operators.cleaning import curate
from forecourt.operators.versions import landed_between
from forecourt.rules import Rules
from forecourt.sinks.batches import BatchedYears
from forecourt.sinks.journal import Journal


class IncrementalLoad:
    """Appends one batch per run to a year-partitioned table and tracks progress with a watermark.

    The watermark uses landing time, so late-arriving rows are not dropped. Each run journals its time interval before
    writing and advances the watermark only afterwards. If interrupted, the next run retries the same interval first.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = BatchedYears(spark, f"{folder}/listings")
        self._journal = Journal(spark, f"{folder}/journal")

    def run(self, raw: DataFrame, rules: Rules) -> int:
        """Append rows that landed in ``[watermark, run_time)`` and return the number of rows written."""
        last_entry = self._journal.last()
        recovered_count = (
            self._load(raw, rules, last_entry)
            if last_entry and not self.table.is_committed(last_entry["batch"])
            else 0
        )
        if last_entry and rules.run_time <= _parse_timestamp(last_entry["end"]):
            return recovered_count
        batch_id, start = (
            (last_entry["batch"] + 1, last_entry["end"]) if last_entry else (1, None)
        )
        entry = {"batch": batch_id, "start": start, "end": rules.run_time.isoformat()}
        self._journal.append(**entry)
        return recovered_count + self._load(raw, rules, entry)

    def watermark(self) -> datetime | None:
        """Return the landing time before which all rows have been loaded, or None before the first run."""
        entry = self._journal.last()
        return (
            _parse_timestamp(
                entry["end" if self.table.is_committed(entry["batch"]) else "start"]
            )
            if entry
            else None
        )

    def listings(self) -> DataFrame:
        """Return the rows from committed batches."""
        return self.table.read(f"record_id bigint, {CURATED_SCHEMA}")

    def _load(self, raw: DataFrame, rules: Rules, entry: dict) -> int:
        start = _parse_timestamp(entry["start"])
        end = _parse_timestamp(entry["end"])
        curated = curate(landed_between(raw, start, end), replace(rules, run_time=end))
        written_count = self.table.write(
            curated.select("record_id", *CURATED_COLUMNS), entry["batch"]
        )
        self.table.commit(entry["batch"])
        return written_count


def _parse_timestamp(value: str | None) -> datetime | None:
    return datetime.fromisoformat(value) if value else None
