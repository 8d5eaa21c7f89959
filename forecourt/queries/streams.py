"""Queries that run a streaming job until all available input is processed, then return its output."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.backlog import FeedIntake
from forecourt.plans.live import LiveAdverts
from forecourt.queries import definitions as sql
from forecourt.queries.period import SAMPLE, Period
from forecourt.scratch import scratch_folder
from forecourt.sources.tables import stream_table
from forecourt.streaming import dashboards, ingest, live, price_cuts, sale_matches


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Ingest feed files as they land and return the curated records of those that pass the quality gates."""
    folder = scratch_folder(spark, "feed-ingest")
    ingest.start_feed_ingest(
        stream_table(spark, data_dir, "feed_files"), folder, period.rules
    ).awaitTermination()
    return FeedIntake(spark, folder, period.rules).listings()


STREAM_FEED_INGEST_SQL = f"""
WITH {sql.VALID_FEEDS} SELECT file_id, record_no, {sql.CURATED} FROM curated JOIN sound_files USING (file_id)
"""


def stream_curate_listings(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Curate the raw listings stream, dropping duplicate deliveries."""
    folder = scratch_folder(spark, "curating")
    ingest.start_curating(
        stream_table(spark, data_dir, "raw_listings"), folder, period.rules
    ).awaitTermination()
    return ingest.read_curated(spark, folder)


STREAM_CURATE_LISTINGS_SQL = (
    f"WITH {sql.LISTINGS} SELECT DISTINCT record_id, {sql.CURATED} FROM curated"
)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent listing versions, keeping an arbitrary one of each version's record IDs."""
    folder = scratch_folder(spark, "resends")
    ingest.start_dropping_resends(
        stream_table(spark, data_dir, "raw_listings"), folder
    ).awaitTermination()
    return ingest.read_versions(spark, folder)


def stream_make_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-make statistics published after the last micro-batch."""
    folder = scratch_folder(spark, "stream-stats")
    dashboards.start_make_stats(
        stream_table(spark, data_dir, "raw_listings"), folder
    ).awaitTermination()
    return dashboards.read_report(spark, folder)


STREAM_MAKE_STATS_SQL = (
    f"WITH {sql.LISTINGS} SELECT {sql.MAKE_AGGREGATES} FROM cleaned GROUP BY car_make"
)


def stream_gate_windows(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Evaluate the quality gates on cleaned listings over one-day windows that slide every six hours."""
    raw = stream_table(spark, data_dir, "raw_listings")
    folder = scratch_folder(spark, "gate-windows")
    dashboards.start_gate_windows(raw, folder, period.rules).awaitTermination()
    return dashboards.read_report(spark, folder)


STREAM_GATE_WINDOWS_SQL = f"""
WITH {sql.LISTINGS},
windows AS (
    SELECT time_bucket(INTERVAL 6 HOUR, posted_at) - to_hours(back) AS window_start, count(*) AS row_count,
        {sql.MAX_NULL_RATE} AS worst_null_rate, {sql.BAD_YEAR_SHARE} AS bad_year_share
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM cleaned WHERE posted_at IS NOT NULL) GROUP BY ALL)
SELECT *, CASE WHEN row_count < 100 THEN 'min_rows' WHEN worst_null_rate > 0.5 THEN 'null_rate'
    WHEN bad_year_share > 0.1 THEN 'year_range' END AS failed_check
FROM windows
"""


def stream_listings_upsert(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Upsert the streams of listing versions and removals, and return the active listings."""
    raw = stream_table(spark, data_dir, "raw_listings")
    removals = stream_table(spark, data_dir, "listing_removals")
    folder = scratch_folder(spark, "stream-live")
    live.start_upserting(raw, removals, folder, period.rules).awaitTermination()
    return LiveAdverts(spark, folder).read()


STREAM_LISTINGS_UPSERT_SQL = f"WITH {sql.LISTINGS} {sql.live_listings('true')}"


def stream_price_cuts(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Find listings whose price has dropped by at least 10% since they were first posted."""
    folder = scratch_folder(spark, "price-cuts")
    price_cuts.start_price_cuts(
        stream_table(spark, data_dir, "raw_listings"), folder, period.rules
    ).awaitTermination()
    return price_cuts.read_price_cuts(spark, folder)


STREAM_PRICE_CUTS_SQL = f"""
WITH {sql.LISTINGS},
ends AS (
    SELECT listing_id, first(price_usd ORDER BY posted_at, record_id) AS first_price,
        last(price_usd ORDER BY posted_at, record_id) AS last_price, max(posted_at) AS last_posted_at
    FROM curated WHERE posted_at IS NOT NULL GROUP BY listing_id)
SELECT *, 1 - last_price::DOUBLE / first_price::DOUBLE AS cut_share
FROM ends WHERE 10 * last_price::DOUBLE <= 9 * first_price::DOUBLE
"""


def stream_sale_matches(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Join each sale to the versions of its listing posted in the preceding 30 days."""
    raw = stream_table(spark, data_dir, "raw_listings")
    removals = stream_table(spark, data_dir, "listing_removals")
    folder = scratch_folder(spark, "sale-matches")
    sale_matches.start_sale_matches(
        raw, removals, folder, period.rules
    ).awaitTermination()
    return sale_matches.read_sale_matches(spark, folder)


STREAM_SALE_MATCHES_SQL = f"""
WITH {sql.LISTINGS}
SELECT DISTINCT removal_id, record_id, listing_id, price_usd,
    (epoch_us(removed_at) - epoch_us(posted_at)) // 1000000 AS seconds_to_sale
FROM removals JOIN curated USING (listing_id)
WHERE {sql.stripped("reason")} = 'sold' AND posted_at BETWEEN removed_at - INTERVAL 30 DAY AND removed_at
"""
