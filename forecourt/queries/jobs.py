"""Queries that run a batch job in a scratch directory and return its output."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from forecourt.columns import CURATED_COLUMNS, CURATED_SCHEMA, RAW_COLUMNS
from forecourt.operators.cleaning import curate
from forecourt.operators.makes import STATS_SCHEMA
from forecourt.operators.versions import landed_between
from forecourt.plans import etl, statistics
from forecourt.plans.accounting import AUDIT_SCHEMA, run_audited_etl
from forecourt.plans.daily import run_daily
from forecourt.plans.incremental import IncrementalLoad
from forecourt.plans.live import LiveAdverts, RunningMakeStats
from forecourt.queries import definitions as sql
from forecourt.queries.period import (
    HOT_MAKE,
    SAMPLE,
    Period,
    cleaned_rows,
    curated_rows,
    feed_lines,
    load_scratch_table,
    logging_gate_errors,
    raw_rows,
    scratch_table,
)
from forecourt.scratch import scratch_folder
from forecourt.sinks.folders import overwrite_partitioned_by_year, read_folder
from forecourt.sources.feeds import read_records, feed_from_uploads
from forecourt.sources.literals import create_empty_df
from forecourt.sources.tables import read_table


def listings_etl(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Run the main ETL job on all readable files and return the warehouse table, empty if a quality gate fails."""
    return load_scratch_table(read_records(feed_lines(spark, data_dir)), period)


LISTINGS_ETL_SQL = f"""
WITH {sql.FEEDS}, {sql.cleaned_and_curated("readable")}
SELECT {sql.CURATED} FROM curated
WHERE (SELECT {sql.PASSES_CLEAN_GATES} FROM cleaned) AND audit_timestamp >= '2020-01-01'
"""


def load_accounting(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Return the main ETL job's audit record for each file: its skip reason, or its dropped and loaded row counts."""
    scratch_dir = scratch_folder(spark, "accounting")
    lines_df = feed_lines(spark, data_dir)
    with scratch_table(spark, scratch_dir) as table, logging_gate_errors():
        run_audited_etl(
            lines_df,
            f"{scratch_dir}/listings",
            f"{scratch_dir}/account",
            table,
            period.rules,
            period.watermark,
        )
    return read_folder(
        spark, f"{scratch_dir}/account", f"file_id bigint, {AUDIT_SCHEMA}"
    )


LOAD_ACCOUNTING_SQL = f"""
WITH {sql.FEEDS}, {sql.cleaned_and_curated("readable")},
run AS (SELECT {sql.PASSES_CLEAN_GATES} AS passed FROM cleaned),
used AS (
    SELECT file_id, count(*) AS records, count(*) FILTER ({sql.IS_CURATED}) AS loaded,
        count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in sql.CRITICAL_CLEANED)}) AS incomplete
    FROM cleaned WHERE (FROM run) GROUP BY file_id)
SELECT file_id,
    CASE WHEN header_line IS NULL THEN 'no_header' WHEN absent > 0 THEN 'absent_columns'
        WHEN repeated > 0 THEN 'repeated_columns' WHEN (FROM run) THEN 'used' ELSE 'run_failed' END AS outcome,
    row_count AS rows_read, row_count - coalesce(records, 0) AS skipped_rows,
    coalesce(incomplete, 0) AS incomplete_rows,
    coalesce(records - incomplete - loaded, 0) AS out_of_range_rows, coalesce(loaded, 0) AS loaded_rows
FROM file_measures JOIN headers USING (file_id) LEFT JOIN used USING (file_id)
"""


def daily_run(spark: SparkSession, data_dir: str, period: Period = SAMPLE) -> DataFrame:
    """Run the daily job and return its statistics and loaded row counts per make, empty if a quality gate fails."""
    scratch_dir = scratch_folder(spark, "daily")
    feed = feed_from_uploads(read_table(spark, data_dir, "feed_files"))
    listings_df = create_empty_df(spark, CURATED_SCHEMA)
    with scratch_table(spark, scratch_dir) as table, logging_gate_errors():
        run_daily(feed, scratch_dir, table, period.rules, period.watermark)
        listings_df = table.read(spark)
    stats_df = read_folder(spark, f"{scratch_dir}/make_stats", STATS_SCHEMA)
    joined_df = stats_df.join(
        listings_df.groupBy("car_make").count(), "car_make", "left"
    )
    return joined_df.selectExpr(
        "car_make", "total_listings", "avg_price", "coalesce(count, 0) AS loaded_rows"
    )


DAILY_RUN_SQL = f"""
WITH {sql.VALID_FEEDS}
SELECT car_make, count(*) AS total_listings, avg(price_usd) AS avg_price,
    count(*) FILTER ({sql.IS_CURATED}) AS loaded_rows
FROM cleaned WHERE (SELECT {sql.PASSES_CLEAN_GATES} FROM cleaned) GROUP BY car_make
"""


def warehouse_load(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Publish the curated listings to the warehouse via year-partitioned files and return its control totals."""
    scratch_dir = scratch_folder(spark, "warehouse")
    curated_df = curated_rows(spark, data_dir, period).select(
        "record_id", *CURATED_COLUMNS
    )
    with scratch_table(spark, scratch_dir) as table:
        etl.publish(curated_df, f"{scratch_dir}/listings", table)
        grouped = table.read(spark).groupBy("listing_year", "car_make", "fuel_type")
    return grouped.agg(
        count("*").alias("row_count"), F.sum("price_usd").alias("price_total")
    )


WAREHOUSE_LOAD_SQL = f"""
WITH {sql.LISTINGS}
SELECT year(listing_date)::INT AS listing_year, car_make, fuel_type, count(*) AS row_count,
    sum(price_usd) AS price_total
FROM curated GROUP BY ALL
"""


def make_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-make statistics to a single file and read them back."""
    output_path = f"{scratch_folder(spark, 'stats')}/make_stats"
    statistics.run_make_stats(cleaned_rows(spark, data_dir), output_path)
    return read_folder(spark, output_path, STATS_SCHEMA)


MAKE_STATS_JOB_SQL = (
    f"WITH {sql.LISTINGS} SELECT {sql.MAKE_AGGREGATES} FROM cleaned GROUP BY car_make"
)


def stress_make_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-make statistics over 2,000 copies of every row, with 80% reassigned to one make."""
    output_path = f"{scratch_folder(spark, 'stress')}/make_stats"
    statistics.run_stress_test(cleaned_rows(spark, data_dir), output_path, HOT_MAKE)
    return read_folder(spark, output_path, STATS_SCHEMA)


def watermark_incremental_load(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Run three incremental loads, repeating the second, and return the resulting table."""
    loader = IncrementalLoad(spark, scratch_folder(spark, "incremental"))
    raw_df = raw_rows(spark, data_dir)
    for rules in (
        *map(period.run_on, (period.early_cut, period.middle, period.middle)),
        period.rules,
    ):
        loader.run(raw_df, rules)
    return loader.listings()


WATERMARK_INCREMENTAL_LOAD_SQL = f"""
WITH {sql.LISTINGS},
runs (run_time) AS (
    VALUES (TIMESTAMP '2024-10-15 06:00'), (TIMESTAMP '2024-11-01 06:00'), (TIMESTAMP '2024-12-01 06:00'))
SELECT record_id, {sql.CURATED}
FROM (SELECT * REPLACE ((SELECT min(run_time) FROM runs WHERE run_time > landed_at) AS audit_timestamp) FROM curated)
WHERE audit_timestamp IS NOT NULL
"""


def listings_upsert(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Merge the second month's upserts and deletes into the first month's table and return the active listings."""
    raw_df = raw_rows(spark, data_dir)
    removals_df = read_table(spark, data_dir, "listing_removals")
    live_table = LiveAdverts(spark, scratch_folder(spark, "live"))
    for start, end in pairwise([None, period.middle, None]):
        live_table.merge(
            landed_between(raw_df, start, end),
            landed_between(removals_df, start, end),
            period.rules,
        )
    return live_table.read()


LISTINGS_UPSERT_SQL = f"WITH {sql.LISTINGS} {sql.live_listings('true')}"


def incremental_make_stats(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Return the stored per-make statistics of the latest listing versions after three incremental batches."""
    running_stats = RunningMakeStats(spark, scratch_folder(spark, "running-stats"))
    raw_df = raw_rows(spark, data_dir)
    for start, end in pairwise([None, period.early_cut, period.middle, None]):
        running_stats.update(landed_between(raw_df, start, end), period.rules)
    return running_stats.read()


INCREMENTAL_MAKE_STATS_SQL = (
    f"WITH {sql.LISTINGS} SELECT {sql.MAKE_AGGREGATES} FROM latest GROUP BY car_make"
)


def year_partition_refresh(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Refresh the recent year partitions of the previous month's load and return control totals for all years."""
    raw_df = raw_rows(spark, data_dir).select("record_id", "landed_at", *RAW_COLUMNS)
    output_path = f"{scratch_folder(spark, 'refresh')}/listings"
    initial_rules = period.run_on(period.middle)
    overwrite_partitioned_by_year(
        curate(landed_between(raw_df, None, initial_rules.run_time), initial_rules),
        output_path,
    )
    etl.refresh_recent_years(raw_df, output_path, period.rules, period.watermark)
    grouped = read_folder(spark, output_path, CURATED_SCHEMA).groupBy(
        "year", "audit_timestamp"
    )
    totals_df = grouped.agg(
        count("*").alias("row_count"), F.sum("price_usd").alias("price_total")
    )
    return totals_df.select("year", "row_count", "price_total", "audit_timestamp")


YEAR_PARTITION_REFRESH_SQL = f"""
WITH {sql.LISTINGS}
SELECT year, count(*) AS row_count, sum(price_usd) AS price_total,
    if(year >= 2020, TIMESTAMP '2024-12-01 06:00', TIMESTAMP '2024-11-01 06:00') AS audit_timestamp
FROM curated WHERE year >= 2020 OR landed_at < '2024-11-01 06:00' GROUP BY year
"""
