"""The per-make statistics job and its stress test on scaled-up, skewed data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from forecourt.operators.joins import self_join_size
from forecourt.operators.load_testing import (
    HOT_SHARE,
    SEED,
    STRESS_FACTOR,
    skewed_copy_counts,
)
from forecourt.operators.makes import (
    STATS_SCHEMA,
    combine_make_stats,
    make_stats,
    partial_make_stats,
)
from forecourt.scratch import materialize_and_count
from forecourt.sinks.folders import overwrite_single_file, read_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StressReport:
    """Counts for the scaled-up data: distinct makes, rows in a self-join on make, and make-year combinations."""

    makes: int
    self_join_rows: int
    make_years: int


def run_make_stats(cleaned: DataFrame, output_path: str) -> int:
    """Write per-make statistics to a single Parquet file, and return the number of makes."""
    make_count = overwrite_single_file(make_stats(cleaned), output_path)
    log.info("Statistics cover %d makes", make_count)
    return make_count


def run_stress_test(
    cleaned: DataFrame,
    output_path: str,
    hot_make: str | None = None,
    scale_factor: int = STRESS_FACTOR,
    hot_share: float = HOT_SHARE,
    seed: int = SEED,
) -> StressReport:
    """Write statistics for ``scale_factor`` copies of each row, with ``hot_share`` of them reassigned to ``hot_make``.

    ``hot_make`` defaults to the most common make in the input.
    """
    copy_counts = skewed_copy_counts(
        cleaned, hot_make or _most_common_make(cleaned), scale_factor, hot_share, seed
    )
    partials, make_year_count = materialize_and_count(
        partial_make_stats(copy_counts, "year", weight="copies")
    )
    make_count = overwrite_single_file(combine_make_stats(partials), output_path)

    stats = read_folder(cleaned.sparkSession, output_path, STATS_SCHEMA)
    (pair_count,) = (
        self_join_size(stats, "car_make", weight="total_listings")
        .agg(F.sum("pair_count"))
        .first()
    )
    report = StressReport(make_count, int(pair_count or 0), make_year_count)
    log.info("Stress test: %s", report)
    return report


def _most_common_make(listings: DataFrame) -> str:
    top_row = (
        listings.where("car_make IS NOT NULL")
        .groupBy("car_make")
        .count()
        .orderBy(desc("count"), "car_make")
        .first()
    )
    if top_row is None:
        raise ValueError("No row has a make that copies could be moved to")
    return top_row.car_make
