"""SQL fragments shared by the reference queries.

This module deliberately imports nothing from the rest of the library, so the reference SQL stays an independent check.
"""

SPACE = r"[\t-\r\x{85}\p{Z}]"
EXPECTED_NAMES = "['Car Make', 'model_NAME', 'YEAR ', 'price($)', 'Mileage(km) ', 'colour/Color', ' fuel_Type', 'No. of Owners']"
RAW = "make_raw, model_raw, year_raw, price_raw, mileage_raw, color_raw, fuel_raw, owners_raw"
CLEANED = (
    "car_make, model_name, year, price_usd, mileage_km, color, fuel_type, num_owners"
)
CURATED = f"{CLEANED}, total_miles_per_year, audit_timestamp, listing_date"
CRITICAL_RAW = RAW.split(", ")[:5]
CRITICAL_CLEANED = CLEANED.split(", ")[:5]

IS_CURATED = """coalesce(car_make IS NOT NULL AND model_name IS NOT NULL AND mileage_km IS NOT NULL
    AND year BETWEEN 1990 AND 2024 AND price_usd BETWEEN 500 AND 200000, false)"""

MAKE_AGGREGATES = """car_make, count(*) AS total_listings, avg(price_usd) AS avg_price, sum(mileage_km) AS total_mileage,
    stddev_samp(price_usd) AS price_stddev, max(mileage_km) AS max_mileage, min(price_usd) AS min_price"""


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def run_date(timestamp: str) -> str:
    """Build SQL for the date of the first 06:00 run at or after a timezone-naive UTC timestamp."""
    return f"({timestamp}::DATE + ({timestamp}::TIME > TIME '06:00:00')::INT)"


def stripped(column: str) -> str:
    """Build SQL that trims whitespace from a string and lowercases it."""
    return f"lower(regexp_replace({column}, '^{SPACE}+|{SPACE}+$', '', 'g'))"


def is_missing(column: str) -> str:
    """Build a SQL predicate that matches nulls and missing-value placeholders."""
    return f"({column} IS NULL OR {stripped(column)} IN ('', 'n/a', 'na', 'null', 'none', '#n/a', '-', 'unknown'))"


def normalize_text(column: str) -> str:
    """Build SQL that lowercases a string and keeps only letters and digits, giving null if none remain."""
    return (
        rf"nullif(regexp_replace(lower({column}), '[^\p{{L}}\p{{Nd}}]', '', 'g'), '')"
    )


def share(condition: str) -> str:
    """Build SQL for the fraction of a group's rows that meet a condition."""
    return f"(count(*) FILTER ({condition}) / nullif(count(*), 0))"


def parse_amount(column: str) -> str:
    """Build SQL that parses a string's digits and decimal points as a 32-bit float."""
    return f"nullif(TRY_CAST(regexp_replace({column}, '[^0-9.]', '', 'g') AS FLOAT), 'inf'::FLOAT)"


def cleaned_and_curated(source: str) -> str:
    """Build the ``cleaned`` and ``curated`` CTEs over a table of raw string columns."""
    return f"""
cleaned AS (
    SELECT *, nullif(make_raw, '') AS car_make, nullif(model_raw, '') AS model_name,
        TRY_CAST(regexp_extract(year_raw, '[0-9]{{4}}') AS INT) AS year,
        {parse_amount("price_raw")} AS price_usd, {parse_amount("mileage_raw")} AS mileage_km,
        nullif(color_raw, '') AS color, nullif(fuel_raw, '') AS fuel_type,
        TRY_CAST(regexp_extract(owners_raw, '[0-9]+') AS INT) AS num_owners
    FROM {source}),
curated AS (
    SELECT * REPLACE (lower(color) AS color), mileage_km::DOUBLE / nullif(2024 - year, 0) AS total_miles_per_year,
        TIMESTAMP '2024-12-01 06:00:00' AS audit_timestamp, make_date(year, 1, 1) AS listing_date
    FROM cleaned WHERE {IS_CURATED})"""


def reject_reasons(current_year: int) -> str:
    """Build SQL that lists a cleaned row's rejection reasons in the given year, or an empty string if it is valid."""
    return f"""concat_ws(',',
    if(car_make IS NULL, 'null_make', NULL), if(model_name IS NULL, 'null_model', NULL),
    if(year IS NULL, 'null_year', NULL), if(price_usd IS NULL, 'null_price', NULL),
    if(mileage_km IS NULL, 'null_mileage', NULL), if(year < 1990 OR year > {current_year}, 'year_range', NULL),
    if(price_usd < 500 OR price_usd > 200000, 'price_range', NULL))"""


def latest_per_listing(source: str) -> str:
    """Build a query for the latest version of each listing."""
    order_by = "posted_at DESC NULLS LAST, record_id DESC"
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY {order_by}) = 1"


def live_listings(landed_filter: str) -> str:
    """Build a query for the active listings, using only the versions and removals that match ``landed_filter``."""
    return f"""
    SELECT listing_id, record_id, seller_id, posted_at, car_make, model_name, year, price_usd, mileage_km
    FROM ({latest_per_listing(f"curated WHERE {landed_filter}")}) version
    WHERE NOT EXISTS (
        FROM (FROM removals WHERE {landed_filter}) removal WHERE removal.listing_id = version.listing_id
            AND removed_at >= coalesce(posted_at, '-infinity'))"""


HAS_FOUR_DIGITS = r"regexp_matches(year_raw, '\p{Nd}{4}')"
MAX_NULL_RATE = (
    f"greatest({', '.join(share(f'{name} IS NULL') for name in CRITICAL_CLEANED)})"
)
BAD_YEAR_SHARE = share("year NOT BETWEEN 1990 AND 2024")
PASSES_CLEAN_GATES = (
    f"count(*) >= 100 AND {MAX_NULL_RATE} <= 0.5 AND {BAD_YEAR_SHARE} <= 0.1"
)

# Defines the CTEs cleaned, curated, latest, removals and aliases.
LISTINGS = f"""
landed AS (SELECT * REPLACE ({to_utc("posted_at")} AS posted_at, {to_utc("landed_at")} AS landed_at) FROM raw_listings),
{cleaned_and_curated("landed")},
latest AS ({latest_per_listing("curated")}),
removals AS (
    SELECT * REPLACE ({to_utc("removed_at")} AS removed_at, {to_utc("landed_at")} AS landed_at) FROM listing_removals),
aliases AS (
    SELECT field_name, {normalize_text("alias_text")} AS spelling, standard_text FROM value_aliases
    QUALIFY row_number() OVER (PARTITION BY field_name, spelling ORDER BY alias_id DESC) = 1)"""


def standard_name(field: str, column: str) -> str:
    """Build a subquery that looks up a value's canonical name in the ``aliases`` CTE."""
    return f"(SELECT standard_text FROM aliases WHERE field_name = '{field}' AND spelling = {normalize_text(column)})"


def catalog_model(make_column: str, model_column: str) -> str:
    """Build a subquery that looks up the catalog model name for a canonical make and a raw model string."""
    return f"""(SELECT arg_min(edition.model_name, model_id) FROM model_catalog edition
        WHERE make_name = {make_column} AND {normalize_text("edition.model_name")} = {normalize_text(model_column)})"""


_QUOTED = """'^"((?:[^"]|"")*)"?(.*)$'"""
_BOUND_FIELDS = ", ".join(
    f"nullif(fields[len(header) + 1 - list_position(list_reverse(header), {EXPECTED_NAMES}[{position}])], '') AS {name}"
    for position, name in enumerate(RAW.split(", "), 1)
)

# Defines the CTEs headers (one row per file), records (from all files), readable (records from files with a valid
# header), file_measures and verdicts.
FEEDS = rf"""
texts AS (SELECT file_id, regexp_extract_all(csv_text, '[^\r\n]+') AS lines FROM feed_files),
lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda field: if(field LIKE '"%',
            replace(regexp_extract(field, {_QUOTED}, 1), '""', '"') || regexp_extract(field, {_QUOTED}, 2), field)
    ) AS fields
    FROM (SELECT file_id, unnest(range(len(lines))) AS record_no, unnest(lines) AS line_text FROM texts)),
headers AS (
    SELECT file_id, seller_id, {to_utc("landed_at")} AS landed_at, line_text AS header_line, coalesce(fields, []) AS header
    FROM feed_files LEFT JOIN (FROM lines WHERE record_no = 0) USING (file_id)),
records AS (SELECT *, {_BOUND_FIELDS} FROM lines JOIN headers USING (file_id) WHERE record_no > 0),
readable AS (
    SELECT file_id, record_no, {RAW} FROM records
    WHERE list_has_all(header, {EXPECTED_NAMES}) AND list_unique(header) = len(header)),
file_measures AS (
    SELECT file_id, coalesce(row_count, 0) AS row_count, missing_rates, year_valid,
        8 - len(list_intersect(header, {EXPECTED_NAMES})) AS absent,
        list_unique(list_filter(header, lambda name, place: list_position(header, name) < place)) AS repeated
    FROM headers LEFT JOIN (
        SELECT file_id, count(*) AS row_count, {share(HAS_FOUR_DIGITS)} AS year_valid,
            [{", ".join(share(is_missing(name)) for name in CRITICAL_RAW)}] AS missing_rates
        FROM records GROUP BY file_id) USING (file_id)),
verdicts AS (
    SELECT *, CASE WHEN row_count < 100 THEN 'min_rows' WHEN absent > 0 THEN 'expected_columns'
        WHEN repeated > 0 THEN 'duplicate_headers' WHEN list_max(missing_rates) > 0.5 THEN 'null_rate'
        WHEN year_valid < 0.5 THEN 'year_valid' END AS failed_check
    FROM file_measures)"""

# Adds cleaned and curated for files that pass the raw quality gates, and sound_files, which also pass the clean gates.
VALID_FEEDS = f"""{FEEDS},
{cleaned_and_curated("readable WHERE file_id IN (SELECT file_id FROM verdicts WHERE failed_check IS NULL)")},
sound_files AS (SELECT file_id FROM cleaned GROUP BY file_id HAVING {PASSES_CLEAN_GATES})"""
