"""The main ETL job and its variants, from raw string records to year partitions and the warehouse table."""

from pyspark.sql import DataFrame

from forecourt.columns import RAW_COLUMNS
from forecourt.operators.cleaning import (
    apply_watermark,
    clean,
    curate,
    curate_cleaned,
    parse_watermark,
)
from forecourt.operators.gates import enforce_clean_gates
from forecourt.rules import Rules
from forecourt.scratch import cached
from forecourt.sinks.folders import (
    overwrite_partitioned_by_year,
    replace_year_partitions,
)
from forecourt.sinks.warehouse import WarehouseTable


def run_etl(
    records: DataFrame,
    output_path: str,
    table: WarehouseTable,
    rules: Rules,
    watermark: str | None = None,
) -> int:
    """Clean, validate, curate and publish raw records, and return the number of rows written.

    Nothing is written if a quality gate fails. Records are parsed once and cached for both validation and the write.
    """
    parse_watermark(watermark)
    with cached(clean(records.select(*RAW_COLUMNS))) as cleaned:
        return load_cleaned(cleaned, output_path, table, rules, watermark)


def load_cleaned(
    cleaned: DataFrame,
    output_path: str,
    table: WarehouseTable,
    rules: Rules,
    watermark: str | None,
) -> int:
    """Validate, curate and publish already cleaned rows, as in :func:`run_etl`."""
    curated = curate_cleaned(enforce_clean_gates(cleaned, rules), rules)
    return publish(apply_watermark(curated, watermark), output_path, table)


def publish(curated: DataFrame, output_path: str, table: WarehouseTable) -> int:
    """Overwrite the year-partitioned output, then reload the warehouse table from it."""
    written_count = overwrite_partitioned_by_year(curated, output_path)
    table.load(curated.sparkSession, output_path, curated.schema)
    return written_count


def refresh_recent_years(
    raw: DataFrame, output_path: str, rules: Rules, watermark: str
) -> int:
    """Overwrite the model year partitions from the watermark onward, leaving other partitions untouched."""
    return replace_year_partitions(
        apply_watermark(curate(raw, rules), watermark, on="listing_date"), output_path
    )
