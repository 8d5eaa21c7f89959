"""Quarantine and replay of rejected rows, and rollback of batches that fail their quality gates."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from forecourt.columns import CURATED_COLUMNS, CURATED_SCHEMA
from forecourt.functions.dates import run_date
from forecourt.operators.cleaning import curate, rejected_rows
from forecourt.operators.monitoring import daily_gate_history
from forecourt.rules import Rules
from forecourt.sinks.batches import BatchedYears
from forecourt.sinks.folders import (
    overwrite_batches,
    overwrite_folder,
    read_folder,
    replace_batches,
)
from forecourt.sources.literals import create_local_df

log = logging.getLogger(__name__)

_DAILY_SCHEMA = f"record_id bigint, {CURATED_SCHEMA}, batch bigint"


@dataclass(frozen=True)
class SplitCounts:
    """The number of rows a run loaded into the year-partitioned table and the number it left in quarantine."""

    accepted: int
    rejected: int


def load_with_quarantine(
    raw: DataFrame, accepted: str, quarantine: str, rules: Rules
) -> SplitCounts:
    """Overwrite ``accepted`` with the curated rows and ``quarantine`` with the rejected rows.

    The accepted output is a :class:`BatchedYears` table, committed only after row counts reconcile with the input.
    """
    counts = SplitCounts(
        accepted=overwrite_batches(
            curate(raw, rules).withColumn("batch", lit(0)), accepted
        ),
        rejected=overwrite_folder(rejected_rows(raw, rules), quarantine),
    )
    _check_total(counts, raw)
    BatchedYears(raw.sparkSession, accepted).commit(0)
    return counts


def replay_quarantine(
    spark: SparkSession, accepted: str, quarantine: str, rules: Rules
) -> SplitCounts:
    """Load quarantined rows that pass ``rules`` as a new batch, and update the rejection reasons of the rest.

    Rows that are still rejected are staged and committed with the batch before they overwrite the quarantine. If a
    replay is interrupted between the commit and the overwrite, the next replay completes it.
    """
    table = BatchedYears(spark, accepted)
    staging_path = f"{accepted}/_replay/held"

    def replace_quarantine() -> None:
        overwrite_folder(spark.read.parquet(staging_path), quarantine)
        table.commit()

    if table.last_batch() is None:
        raise FileNotFoundError(f"No complete split has been written to {accepted}")
    if table.notes().get("held_aside"):
        replace_quarantine()
    quarantined = spark.read.parquet(quarantine).drop("reasons")
    batch_id = table.unused_batch()
    counts = SplitCounts(
        table.write(curate(quarantined, rules), batch_id),
        overwrite_folder(rejected_rows(quarantined, rules), staging_path),
    )
    _check_total(counts, quarantined)
    table.commit(batch_id, held_aside=True)
    replace_quarantine()
    log.info("Released %d rows and held %d", counts.accepted, counts.rejected)
    return counts


class DailyBatches:
    """A year-partitioned table with one batch per daily run, plus a ``holding`` directory to quarantine failed batches.

    The batch ID is the run date in days since the Unix epoch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._table = BatchedYears(spark, f"{folder}/listings")
        self._holding = f"{folder}/holding"

    def load(self, raw: DataFrame, rules: Rules) -> int:
        """Append curated rows for days after the last loaded day, skipping quality gates. Pass complete days only."""
        batch_col = unix_date(run_date("landed_at")).alias("batch")
        return self._table.add_batches(
            curate(raw, rules).select("record_id", *CURATED_COLUMNS, batch_col)
        )

    def withdraw_failed(self, raw: DataFrame, rules: Rules) -> int:
        """Quarantine loaded batches whose raw rows fail a quality gate, and return the number of rows moved.

        Rows are copied first, then withdrawn atomically with one journal entry. Files of other batches are not read.
        """
        failed_days = daily_gate_history(raw, rules).where("failed_check IS NOT NULL")
        # Collects only one row per failed day.
        failures = failed_days.select(unix_date("run_date"), "failed_check").collect()
        withdrawn_ids = self._table.withdrawn()
        to_withdraw = {
            batch_id: check
            for batch_id, check in failures
            if batch_id not in withdrawn_ids and self._table.is_committed(batch_id)
        }
        if not to_withdraw:
            return 0
        batch_rows = self._table.read(_DAILY_SCHEMA, to_withdraw)
        failed_checks = create_local_df(
            self._spark, to_withdraw.items(), "batch bigint, failed_check string"
        )
        moved_count = replace_batches(
            batch_rows.join(failed_checks, "batch"), self._holding
        )
        self._table.withdraw(to_withdraw)
        log.warning(
            "Withdrew %d rows of %d daily batches", moved_count, len(to_withdraw)
        )
        return moved_count

    def listings(self) -> DataFrame:
        """Return committed rows with their ``run_date``, excluding withdrawn batches."""
        return _with_run_date(self._table.read(_DAILY_SCHEMA))

    def withdrawn(self) -> DataFrame:
        """Return the rows from withdrawn batches, with their ``run_date`` and ``failed_check``."""
        quarantined = read_folder(
            self._spark, self._holding, f"{_DAILY_SCHEMA}, failed_check string"
        )
        return _with_run_date(
            quarantined.where(col("batch").isin(self._table.withdrawn()))
        )


def _check_total(counts: SplitCounts, rows: DataFrame) -> None:
    total = rows.count()
    if counts.accepted + counts.rejected != total:
        raise RuntimeError(
            f"{counts.accepted} accepted and {counts.rejected} rejected rows do not add up to {total}"
        )


def _with_run_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "run_date", date_from_unix_date(col("batch").cast("int"))
    ).drop("batch")
