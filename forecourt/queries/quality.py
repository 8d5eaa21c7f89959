"""Queries that measure the data quality of ingested listings."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import estimates, gates, monitoring, profiling
from forecourt.queries import definitions as sql
from forecourt.queries.period import (
    SAMPLE,
    Period,
    cleaned_rows,
    curated_rows,
    raw_rows,
)
from forecourt.sources.tables import read_table

# Unpivot to one row per raw value, with a flag for whether it parsed successfully.
_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{raw}' AS column_name, {raw} AS text, {cleaned} IS NOT NULL AS parsed FROM cleaned"
    for raw, cleaned in zip(sql.RAW.split(", "), sql.CLEANED.split(", "), strict=True)
)


def raw_gate_report(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Report the metric and pass/fail result of each quality gate on all raw listings."""
    return gates.raw_gate_report(raw_rows(spark, data_dir), period.rules)


RAW_GATE_REPORT_SQL = f"""
WITH readings AS (
    SELECT unnest(range(1, 8))::INT AS check_no,
        unnest(['min_rows', 'null_rate', 'null_rate', 'null_rate', 'null_rate', 'null_rate', 'year_valid'])
            AS check_name,
        unnest([''] || {sql.EXPECTED_NAMES}[:5] || ['']) AS column_name,
        unnest([count(*), {", ".join(sql.share(sql.is_missing(name)) for name in sql.CRITICAL_RAW)},
            {sql.share(sql.HAS_FOUR_DIGITS)}]) AS value
    FROM raw_listings)
SELECT *, if(check_name = 'min_rows', 100, 0.5)::DOUBLE AS threshold, 'error' AS level,
    coalesce(if(check_name = 'null_rate', value <= threshold, value >= threshold), false) AS passed
FROM readings
"""


def clean_gate_report(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Report the metric and pass/fail result of each quality gate on the cleaned listings."""
    return gates.clean_gate_report(cleaned_rows(spark, data_dir), period.rules)


CLEAN_GATE_REPORT_SQL = f"""
WITH {sql.LISTINGS},
readings (check_no, check_name, column_name, value, threshold) AS (
    SELECT 1, 'min_rows', '', count(*)::DOUBLE, 100::DOUBLE FROM cleaned
    UNION ALL SELECT 2, 'expected_columns', '', 0, 0
    UNION ALL SELECT unnest([3, 4, 5, 6, 7]), 'null_rate', unnest({sql.CRITICAL_CLEANED}),
        unnest([{", ".join(sql.share(f"{name} IS NULL") for name in sql.CRITICAL_CLEANED)}]), 0.5 FROM cleaned
    UNION ALL SELECT 8, 'year_range', '', {sql.BAD_YEAR_SHARE}, 0.1 FROM cleaned
    UNION ALL SELECT 9, 'negative_price', '', count(*) FILTER (price_usd < 0), 0 FROM cleaned
    UNION ALL SELECT 10, 'duplicates', '', count(*) - count(DISTINCT (car_make, model_name, year)), 0 FROM cleaned)
SELECT *, if(check_name = 'duplicates', 'warn', 'error') AS level,
    coalesce(if(check_name = 'min_rows', value >= threshold, value <= threshold), false) AS passed
FROM readings
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, placeholders, parse failures, whitespace padding and cardinality."""
    return profiling.column_profile(raw_rows(spark, data_dir))


COLUMN_PROFILE_SQL = f"""
WITH {sql.LISTINGS}
SELECT column_name, count(parsed) AS row_count, count(parsed) - count(text) AS null_count,
    count(parsed) FILTER ({sql.is_missing("text")}) AS missing_count,
    count(*) FILTER (NOT {sql.is_missing("text")} AND NOT parsed) AS unparsed_count,
    count(*) FILTER (regexp_matches(text, '^{sql.SPACE}|{sql.SPACE}$')) AS padded_count,
    count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length
FROM (SELECT unnest({sql.RAW.split(", ")}) AS column_name) LEFT JOIN ({_CELLS_SQL}) USING (column_name)
GROUP BY column_name
"""


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns in the raw numeric columns and how often each parses successfully."""
    return profiling.value_shapes(raw_rows(spark, data_dir))


VALUE_SHAPES_SQL = rf"""
WITH {sql.LISTINGS}
SELECT column_name, regexp_replace(regexp_replace(text, '\p{{L}}+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS row_count, count(*) FILTER (parsed) AS parsed_count, min(text) AS example
FROM ({_CELLS_SQL})
WHERE text IS NOT NULL AND column_name IN ('year_raw', 'price_raw', 'mileage_raw', 'owners_raw') GROUP BY ALL
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per make, model and year, the key used by the duplicate warning."""
    return profiling.duplicate_keys(cleaned_rows(spark, data_dir))


DUPLICATE_KEYS_SQL = f"""
WITH {sql.LISTINGS}
SELECT car_make, model_name, year, count(*) AS row_count, count(*) - 1 AS surplus_rows,
    count(DISTINCT listing_id) AS listing_count
FROM cleaned GROUP BY ALL
"""


def daily_gate_history(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Report which daily runs would have failed the quality gates, and on which check."""
    return monitoring.daily_gate_history(raw_rows(spark, data_dir), period.rules)


DAILY_GATE_HISTORY_SQL = f"""
WITH {sql.LISTINGS},
days AS (
    SELECT {sql.run_date("landed_at")} AS run_date, count(*) AS row_count,
        greatest({", ".join(sql.share(sql.is_missing(name)) for name in sql.CRITICAL_RAW)}) AS worst_missing_rate,
        {sql.share(sql.HAS_FOUR_DIGITS)} AS year_valid_ratio, {sql.MAX_NULL_RATE} AS worst_null_rate,
        {sql.BAD_YEAR_SHARE} AS bad_year_share
    FROM cleaned GROUP BY ALL)
SELECT *, CASE WHEN row_count < 100 THEN 'min_rows' WHEN worst_missing_rate > 0.5 THEN 'raw_null_rate'
    WHEN year_valid_ratio < 0.5 THEN 'year_valid' WHEN worst_null_rate > 0.5 THEN 'clean_null_rate'
    WHEN bad_year_share > 0.1 THEN 'year_range' END AS failed_check
FROM days
"""


def seller_scorecard(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Rank sellers by the number of rows rejected as invalid."""
    return profiling.seller_scorecard(
        raw_rows(spark, data_dir), read_table(spark, data_dir, "sellers"), period.rules
    )


SELLER_SCORECARD_SQL = f"""
WITH {sql.LISTINGS}
SELECT seller_id, seller_name, count(*) AS row_count, count(*) FILTER (NOT {sql.IS_CURATED}) AS lost_rows,
    {sql.share(sql.IS_CURATED)} AS kept_share,
    ({" + ".join(sql.share(sql.is_missing(name)) for name in sql.CRITICAL_RAW)}) / 5 AS missing_share,
    rank() OVER (ORDER BY lost_rows DESC) AS loss_rank
FROM cleaned LEFT JOIN sellers USING (seller_id) GROUP BY seller_id, seller_name
"""


def seller_loss_spikes(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Find days on which a seller's rejection rate spiked above its trailing two-week baseline."""
    return monitoring.seller_loss_spikes(cleaned_rows(spark, data_dir), period.rules)


SELLER_LOSS_SPIKES_SQL = f"""
WITH {sql.LISTINGS},
days AS (
    SELECT seller_id, {sql.run_date("landed_at")} AS run_date, count(*) AS row_count,
        count(*) FILTER (NOT {sql.IS_CURATED}) AS lost_rows
    FROM cleaned GROUP BY ALL),
compared AS (
    SELECT days.*, sum(earlier.row_count) AS usual_rows, sum(earlier.lost_rows) AS usual_lost
    FROM days JOIN days earlier USING (seller_id) WHERE days.run_date - earlier.run_date BETWEEN 1 AND 14 GROUP BY ALL)
SELECT seller_id, run_date, row_count, lost_rows, usual_lost / usual_rows AS usual_share,
    (lost_rows / row_count - usual_share) / sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / usual_rows)) AS score
FROM (SELECT *, (lost_rows + usual_lost) / (row_count + usual_rows) AS pooled FROM compared)
WHERE row_count >= 5 AND usual_rows >= 5 AND pooled NOT IN (0, 1) AND score > 3
"""


def row_loss_funnel(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Count the rows dropped at each successive filter stage."""
    return profiling.row_loss_funnel(
        cleaned_rows(spark, data_dir), period.rules, period.watermark
    )


ROW_LOSS_FUNNEL_SQL = f"""
WITH {sql.LISTINGS},
tested AS (
    SELECT coalesce(list_position([car_make IS NOT NULL, model_name IS NOT NULL, year IS NOT NULL,
        price_usd IS NOT NULL, mileage_km IS NOT NULL, year BETWEEN 1990 AND 2024, price_usd BETWEEN 500 AND 200000,
        year >= 2020], false), 9) AS dropped_at
    FROM cleaned),
stages AS (
    SELECT unnest(range(1, 9))::INT AS stage_no,
        unnest(['make', 'model', 'year', 'price', 'mileage', 'year_range', 'price_range', 'watermark']) AS stage)
SELECT *, (SELECT count(*) FROM tested WHERE dropped_at >= stage_no) AS rows_in,
    (SELECT count(*) FROM tested WHERE dropped_at = stage_no) AS rows_dropped,
    (SELECT count(*) FROM tested WHERE dropped_at > stage_no) AS rows_out
FROM stages
"""


def price_drift(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Measure weekly price drift against the baseline before ``period.middle`` (October in the sample)."""
    return monitoring.price_drift(curated_rows(spark, data_dir, period), period.middle)


PRICE_DRIFT_SQL = f"""
WITH {sql.LISTINGS},
banded AS (
    SELECT landed_at, date_trunc('week', landed_at)::DATE AS week, least(floor(price_usd::DOUBLE / 5000), 10) AS band
    FROM curated),
grid AS (SELECT week AS week_start, count(*) AS row_count, unnest(range(11)) AS band_no FROM banded GROUP BY week),
shares AS (
    SELECT *, (SELECT count(*) + 1 FROM banded WHERE week = week_start AND band = band_no) / (row_count + 11) AS p,
        (SELECT count(*) + 1 FROM banded WHERE landed_at < '2024-11-01' AND band = band_no)
            / (SELECT count(*) + 11 FROM banded WHERE landed_at < '2024-11-01') AS q
    FROM grid)
SELECT week_start, row_count, sum((p - q) * ln(p / q)) AS stability_index, stability_index > 0.1 AS drifted
FROM shares GROUP BY week_start, row_count
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving and out-of-order records by landing date."""
    return monitoring.late_arrivals(raw_rows(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH {sql.LISTINGS},
timed AS (
    SELECT landed_at::DATE AS landed_date, floor((epoch_us(landed_at) - epoch_us(posted_at)) / 1e6)::BIGINT AS delay,
        EXISTS (FROM landed other WHERE other.listing_id = own.listing_id AND other.landed_at < own.landed_at
            AND other.posted_at > own.posted_at) AS overtaken
    FROM landed own)
SELECT landed_date, count(*) AS row_count, count(*) - count(delay) AS untimed_rows,
    count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay > 86400) AS late_rows,
    count(*) FILTER (overtaken) AS out_of_order_rows,
    list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_delay
FROM timed GROUP BY landed_date
"""


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference a seller or listing that was never ingested."""
    raw, uploads, removals, sellers = (
        read_table(spark, data_dir, name)
        for name in ("raw_listings", "feed_files", "listing_removals", "sellers")
    )
    seller_refs = {"raw_listings.seller_id": raw, "feed_files.seller_id": uploads}
    listing_refs = {
        "raw_listings.relist_of": raw,
        "listing_removals.listing_id": removals,
    }
    unknown_sellers = profiling.find_orphan_ids(
        seller_refs, sellers.select("seller_id")
    )
    return unknown_sellers.union(
        profiling.find_orphan_ids(listing_refs, raw.select("listing_id"))
    )


DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS source_column, {column} AS unknown_id, count(*) AS row_count,
        min({sql.to_utc("landed_at")}) AS first_landed_at
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_keys}) GROUP BY ALL"""
    for table, column, parent_keys in (
        ("raw_listings", "seller_id", "seller_id FROM sellers"),
        ("feed_files", "seller_id", "seller_id FROM sellers"),
        ("raw_listings", "relist_of", "listing_id FROM raw_listings"),
        ("listing_removals", "listing_id", "listing_id FROM raw_listings"),
    )
)


def approx_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative duplicate counts by landing date."""
    return estimates.approx_duplicate_count(cleaned_rows(spark, data_dir))


def sampled_gate_estimate(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Estimate the raw quality gate metrics from a 10% random sample."""
    return estimates.sampled_gate_estimate(raw_rows(spark, data_dir), period.rules)
