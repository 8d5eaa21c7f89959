"""Queries that parse, validate and audit the uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import feed_audits, feed_gates
from forecourt.queries import definitions as sql
from forecourt.queries.period import SAMPLE, Period, feed_file_headers, feed_lines
from forecourt.scratch import scratch_folder
from forecourt.sinks.folders import overwrite_folder, read_folder
from forecourt.sources.feeds import read_records
from forecourt.sources.tables import read_table


def read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of every file with a valid header, mapping fields to columns by header name."""
    return read_records(feed_lines(spark, data_dir))


READ_FEED_RECORDS_SQL = f"WITH {sql.FEEDS} SELECT * FROM readable"


def validate_feed_files(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Validate each file against the raw quality gates and report its first failed check, if any."""
    return feed_gates.validate_files(feed_lines(spark, data_dir), period.rules)


VALIDATE_FEED_FILES_SQL = f"""
WITH {sql.FEEDS}
SELECT file_id, row_count, failed_check IS NULL AS passed, failed_check,
    CASE WHEN failed_check = 'null_rate' THEN
        {sql.EXPECTED_NAMES}[list_position(list_transform(missing_rates, lambda rate: rate > 0.5), true)]
    END AS failed_column
FROM verdicts
"""


def feed_gate_report(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Return the metric value and pass/fail result of every raw quality gate for every file."""
    return feed_gates.file_gate_report(feed_lines(spark, data_dir), period.rules).drop(
        "check_no", "level"
    )


FEED_GATE_REPORT_SQL = f"""
WITH {sql.FEEDS},
readings (file_id, check_name, column_name, value, threshold) AS (
    SELECT file_id, 'min_rows', '', row_count::DOUBLE, 100::DOUBLE FROM file_measures
    UNION ALL SELECT file_id, 'expected_columns', '', absent, 0 FROM file_measures
    UNION ALL SELECT file_id, 'duplicate_headers', '', repeated, 0 FROM file_measures
    UNION ALL SELECT file_id, 'null_rate', unnest({sql.EXPECTED_NAMES}[:5]), unnest(missing_rates), 0.5
        FROM file_measures
    UNION ALL SELECT file_id, 'year_valid', '', year_valid, 0.5 FROM file_measures)
SELECT *,
    coalesce(if(check_name IN ('min_rows', 'year_valid'), value >= threshold, value <= threshold), false) AS passed
FROM readings
"""


def feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file's header names verbatim."""
    return feed_audits.explode_header_names(feed_file_headers(spark, data_dir))


FEED_HEADERS_SQL = f"""
WITH {sql.FEEDS}
SELECT file_id, generate_subscripts(header, 1)::INT AS pos, unnest(header) AS header_name FROM headers
"""


def feed_header_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, duplicate and unexpected column names in each header."""
    return feed_audits.find_header_errors(feed_file_headers(spark, data_dir))


FEED_HEADER_FAULTS_SQL = f"""
WITH {sql.FEEDS},
written AS (
    SELECT file_id, header_name, count(*)::INT AS occurrences
    FROM (SELECT file_id, unnest(header) AS header_name FROM headers) GROUP BY ALL),
expected AS (SELECT file_id, unnest({sql.EXPECTED_NAMES}) AS header_name FROM headers)
SELECT file_id, header_name, 'absent' AS fault, 0 AS occurrences, true AS blocking
FROM expected ANTI JOIN written USING (file_id, header_name)
UNION ALL SELECT file_id, header_name, 'repeated', occurrences, true FROM written WHERE occurrences > 1
UNION ALL SELECT file_id, header_name, 'extra', occurrences, false
FROM written ANTI JOIN expected USING (file_id, header_name)
"""


def feed_renamed_columns_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file has the five critical columns after its headers are renamed."""
    return feed_audits.renamed_columns_gate(feed_file_headers(spark, data_dir))


FEED_RENAMED_COLUMNS_GATE_SQL = f"""
WITH {sql.FEEDS},
renamed AS (
    SELECT file_id, list_transform(header, lambda name: CASE lower(name)
        WHEN 'car make' THEN 'car_make' WHEN 'model_name' THEN 'model_name' WHEN 'year ' THEN 'year'
        WHEN 'price($)' THEN 'price_usd' WHEN 'mileage(km) ' THEN 'mileage_km' ELSE name END) AS names
    FROM headers)
SELECT *, absent_columns = '' AS passed FROM (
    SELECT file_id, coalesce(array_to_string(
        list_filter({sql.CRITICAL_CLEANED}, lambda name: NOT list_contains(names, name)), ','), '') AS absent_columns
    FROM renamed)
"""


def feed_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed lines that a permissive read would pad, truncate or treat as data."""
    malformed_df = feed_audits.find_malformed_records(feed_lines(spark, data_dir))
    quarantine_path = f"{scratch_folder(spark, 'malformed')}/quarantine"
    overwrite_folder(malformed_df, quarantine_path)
    return read_folder(spark, quarantine_path, malformed_df.schema)


FEED_MALFORMED_RECORDS_SQL = f"""
WITH {sql.FEEDS}
SELECT file_id, record_no, CASE
        WHEN regexp_full_match(line_text, '((("([^"]|"")*")?([^",][^,]*)?),)*"([^"]|"")*') THEN 'unclosed_quote'
        WHEN line_text = header_line THEN 'repeated_header'
        WHEN len(fields) < len(header) THEN 'short'
        WHEN len(fields) > len(header) THEN 'long' END AS fault,
    len(fields)::INT AS field_count, line_text
FROM records WHERE fault IS NOT NULL
"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files whose columns differ from those of the same seller's previous file."""
    return feed_audits.detect_schema_drift(feed_file_headers(spark, data_dir))


FEED_SCHEMA_DRIFT_SQL = f"""
WITH {sql.FEEDS},
paired AS (
    SELECT *, lag(file_id) OVER by_seller AS previous_file_id, lag(header) OVER by_seller AS previous
    FROM headers WHERE seller_id IS NOT NULL AND header_line IS NOT NULL
    WINDOW by_seller AS (PARTITION BY seller_id ORDER BY landed_at, file_id))
SELECT file_id, seller_id, previous_file_id,
    (list_unique(header) - len(list_intersect(header, previous)))::INT AS added_names,
    (list_unique(previous) - len(list_intersect(header, previous)))::INT AS dropped_names,
    if(added_names > 0 OR dropped_names > 0, 'names', 'layout') AS change_kind
FROM paired WHERE header <> previous
"""


def feed_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that are exact duplicates of an earlier file."""
    return feed_audits.find_duplicate_uploads(read_table(spark, data_dir, "feed_files"))


FEED_RESENT_FILES_SQL = """
SELECT file_id, first(file_id) OVER alike AS first_file_id,
    (epoch_us(landed_at) - first(epoch_us(landed_at)) OVER alike) // 1000000 AS seconds_later,
    coalesce(seller_id = first(seller_id) OVER alike, false) AS same_seller
FROM feed_files WHERE csv_text <> ''
WINDOW alike AS (PARTITION BY csv_text ORDER BY landed_at, file_id)
QUALIFY file_id <> first_file_id
"""


def feed_missed_days(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Return each seller's upload gaps: ranges of consecutive daily runs for which no file arrived."""
    return feed_audits.find_upload_gaps(
        read_table(spark, data_dir, "feed_files"), period.rules
    )


FEED_MISSED_DAYS_SQL = f"""
WITH sent AS (
    SELECT seller_id, {sql.run_date(sql.to_utc("landed_at"))} AS day FROM feed_files WHERE seller_id IS NOT NULL),
due AS (
    SELECT seller_id, unnest(generate_series(min(day), DATE '2024-12-01', INTERVAL 1 DAY))::DATE AS day
    FROM sent GROUP BY seller_id),
missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY seller_id ORDER BY day))::INT AS stretch
    FROM due ANTI JOIN sent USING (seller_id, day))
SELECT seller_id, min(day) AS first_missed, max(day) AS last_missed, count(*)::INT AS missed_days
FROM missed GROUP BY seller_id, stretch
"""
