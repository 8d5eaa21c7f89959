"""Reporting period and shared helpers for the built-in queries."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.columns import CURATED_COLUMNS, CURATED_SCHEMA
from forecourt.operators.cleaning import clean, curate
from forecourt.operators.gates import GateError
from forecourt.operators.versions import latest_versions
from forecourt.plans.etl import run_etl
from forecourt.rules import RUN_HOUR, Rules
from forecourt.scratch import scratch_folder
from forecourt.sinks.warehouse import WarehouseTable
from forecourt.sources.feeds import feed_from_uploads, upload_headers
from forecourt.sources.literals import create_empty_df
from forecourt.sources.tables import read_table

log = logging.getLogger(__name__)

# Hot key for load tests, which assign replicated rows to this make to create skew.
HOT_MAKE = "Zorvane"


@dataclass(frozen=True)
class Period:
    """A report's rules and its cutoff dates within the two months before the run time."""

    rules: Rules
    watermark: str | None = None

    @property
    def first_day(self) -> date:
        """The start date of daily time series."""
        return self._midnight(days_back=60).date()

    @property
    def early_cut(self) -> datetime:
        """The cutoff for the first of three batches."""
        return self._midnight(days_back=47)

    @property
    def middle(self) -> datetime:
        """The boundary between the baseline month and the month that is merged into or compared with it."""
        return self._midnight(days_back=30)

    @property
    def training_end(self) -> datetime:
        """The training cutoff. Data from this time onward is held out."""
        return self._midnight(days_back=16)

    def run_on(self, day: datetime) -> Rules:
        """Return a copy of the rules for the daily run on ``day``."""
        return replace(
            self.rules, run_time=datetime.combine(day.date(), time(RUN_HOUR), UTC)
        )

    def _midnight(self, days_back: int) -> datetime:
        return datetime.combine(
            self.rules.run_time.date() - timedelta(days_back), time(), UTC
        )


# October and November 2024, the period covered by the sample tables and assumed by the SQL statements.
SAMPLE = Period(
    Rules(run_time=datetime(2024, 12, 1, RUN_HOUR, tzinfo=UTC)), watermark="2020-01-01"
)


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ingested listing versions with their fields as unparsed strings."""
    return read_table(spark, data_dir, "raw_listings")


def cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested listing versions parsed into typed columns."""
    return clean(raw_rows(spark, data_dir))


def curated_rows(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Return the listing versions that pass the completeness and range checks."""
    return curate(raw_rows(spark, data_dir), period.rules)


def latest_rows(
    spark: SparkSession, data_dir: str, period: Period, *columns: str
) -> DataFrame:
    """Return ``listing_id`` and the given columns from each listing's latest curated version."""
    return latest_versions(curated_rows(spark, data_dir, period), columns)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all uploaded feed files."""
    return feed_from_uploads(read_table(spark, data_dir, "feed_files")).lines()


def feed_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded feed files with their headers."""
    return upload_headers(read_table(spark, data_dir, "feed_files"))


@contextmanager
def scratch_table(spark: SparkSession, folder: str) -> Iterator[WarehouseTable]:
    """Yield a uniquely named table and drop it from the catalog on exit.

    DataFrames read from the table inside the block remain valid afterwards.
    """
    table = WarehouseTable(f"car_listings_{uuid.uuid4().hex}", f"{folder}/warehouse")
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table.name}")


def load_scratch_table(records: DataFrame, period: Period) -> DataFrame:
    """Run the ETL job into a scratch table and return its rows, or an empty DataFrame if a quality gate fails."""
    spark = records.sparkSession
    folder = scratch_folder(spark, "etl")
    with scratch_table(spark, folder) as table, logging_gate_errors():
        run_etl(records, f"{folder}/listings", table, period.rules, period.watermark)
        return table.read(spark).select(*CURATED_COLUMNS)
    return create_empty_df(spark, CURATED_SCHEMA)


@contextmanager
def logging_gate_errors() -> Iterator[None]:
    """Log and suppress ``GateError`` so that a report can still show the state left by the failed job."""
    try:
        yield
    except GateError as error:
        log.error("Nothing was loaded. %s", error)
