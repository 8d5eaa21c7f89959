"""Queries that clean, filter and repair the raw listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.columns import (
    CLEAN_COLUMNS,
    CRITICAL_FIELDS,
    CURATED_COLUMNS,
    CURATED_SCHEMA,
    RAW_COLUMNS,
)
from forecourt.operators import names, repairs
from forecourt.operators.cleaning import apply_watermark, clean, select_out_of_range
from forecourt.operators.ordered import first_rows
from forecourt.operators.versions import VERSION_COLUMNS
from forecourt.plans.quarantine import replay_quarantine, load_with_quarantine
from forecourt.queries import definitions as sql
from forecourt.queries.period import (
    SAMPLE,
    Period,
    cleaned_rows,
    curated_rows,
    latest_rows,
    raw_rows,
)
from forecourt.scratch import scratch_folder
from forecourt.sinks.batches import BatchedYears
from forecourt.sinks.folders import read_folder
from forecourt.sources.tables import SCHEMAS, read_table


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with columns renamed and numeric fields parsed."""
    return cleaned_rows(spark, data_dir).select("record_id", *CLEAN_COLUMNS)


CLEAN_LISTINGS_SQL = f"WITH {sql.LISTINGS} SELECT record_id, {sql.CLEANED} FROM cleaned"


def curate_listings(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Return the rows that pass the completeness and range checks, in the warehouse schema."""
    return curated_rows(spark, data_dir, period).select("record_id", *CURATED_COLUMNS)


CURATE_LISTINGS_SQL = (
    f"WITH {sql.LISTINGS} SELECT record_id, {sql.CURATED} FROM curated"
)


def latest_listings(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Return the latest valid version of each listing."""
    return latest_rows(spark, data_dir, period, *VERSION_COLUMNS)


LATEST_LISTINGS_SQL = f"""
WITH {sql.LISTINGS} SELECT listing_id, record_id, seller_id, posted_at, {sql.CLEANED} FROM latest
"""


def watermark_listing_date(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Return the curated rows whose ``listing_date`` (derived from the car's year) is on or after the watermark."""
    return apply_watermark(
        curate_listings(spark, data_dir, period), period.watermark, on="listing_date"
    )


WATERMARK_LISTING_DATE_SQL = (
    f"{CURATE_LISTINGS_SQL} WHERE listing_date >= DATE '2020-01-01'"
)


def out_of_range_listings(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Return the cleaned rows that count against the year and price quality gates, with their seller IDs."""
    return select_out_of_range(cleaned_rows(spark, data_dir), period.rules).select(
        "record_id", "seller_id", *CLEAN_COLUMNS
    )


OUT_OF_RANGE_LISTINGS_SQL = f"""
WITH {sql.LISTINGS}
SELECT record_id, seller_id, {sql.CLEANED} FROM cleaned WHERE year < 1990 OR year > 2024 OR price_usd < 0
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample: the 50,000 cleaned rows with the lowest record IDs."""
    return clean(
        first_rows(
            raw_rows(spark, data_dir).select("record_id", *RAW_COLUMNS),
            "record_id",
            50_000,
        )
    )


PREVIEW_ROWS_SQL = f"{CLEAN_LISTINGS_SQL} ORDER BY record_id LIMIT 50000"


def quarantine_rejects(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Quarantine the rejected rows and read them back with their raw values and all rejection reasons."""
    scratch_dir = scratch_folder(spark, "quarantine")
    load_with_quarantine(
        raw_rows(spark, data_dir),
        f"{scratch_dir}/accepted",
        f"{scratch_dir}/rejected",
        period.rules,
    )
    rejected_df = read_folder(
        spark, f"{scratch_dir}/rejected", f"{SCHEMAS['raw_listings']}, reasons string"
    )
    return rejected_df.select(
        "record_id", "seller_id", *(field.raw for field in CRITICAL_FIELDS), "reasons"
    )


QUARANTINE_REJECTS_SQL = f"""
WITH {sql.LISTINGS}
SELECT record_id, seller_id, make_raw, model_raw, year_raw, price_raw, mileage_raw, {sql.reject_reasons(2024)} AS reasons
FROM cleaned WHERE NOT {sql.IS_CURATED}
"""


def quarantine_replay(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Replay the quarantine as of next January 1 and return every row's status: accepted, released or held."""
    scratch_dir = scratch_folder(spark, "replay")
    accepted_path = f"{scratch_dir}/accepted"
    quarantine_path = f"{scratch_dir}/rejected"
    load_with_quarantine(
        raw_rows(spark, data_dir), accepted_path, quarantine_path, period.rules
    )
    replay_quarantine(
        spark,
        accepted_path,
        quarantine_path,
        period.run_on(datetime(period.rules.current_year + 1, 1, 1)),
    )

    stored_df = BatchedYears(spark, accepted_path).read(
        f"record_id bigint, batch bigint, {CURATED_SCHEMA}"
    )
    value_columns = ("year", "price_usd", "mileage_km", "audit_timestamp")
    status_expr = "if(batch = 0, 'accepted', 'released') AS status"
    loaded_df = stored_df.selectExpr(
        "record_id", status_expr, "string(NULL) AS reasons", *value_columns
    )
    quarantined_df = read_folder(
        spark, quarantine_path, "record_id bigint, reasons string"
    ).selectExpr("*", "'held' AS status")
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


QUARANTINE_REPLAY_SQL = f"""
WITH {sql.LISTINGS},
judged AS (SELECT *, {sql.IS_CURATED} AS at_once, nullif({sql.reject_reasons(2025)}, '') AS reasons FROM cleaned)
SELECT record_id, if(at_once, 'accepted', 'released') AS status, reasons, year, price_usd, mileage_km,
    if(at_once, TIMESTAMP '2024-12-01 06:00', TIMESTAMP '2025-01-01 06:00') AS audit_timestamp
FROM judged WHERE reasons IS NULL
UNION ALL BY NAME SELECT record_id, 'held' AS status, reasons FROM judged WHERE reasons IS NOT NULL
"""


def missing_tokens_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value placeholders such as N/A with null in the raw columns."""
    return repairs.null_missing_tokens(
        raw_rows(spark, data_dir).select("record_id", *RAW_COLUMNS)
    )


MISSING_TOKENS_TO_NULL_SQL = f"""
SELECT *, (8 - list_count([{sql.RAW}]))::INT AS missing_count FROM (
    SELECT record_id, {", ".join(f"if({sql.is_missing(name)}, NULL, {name}) AS {name}" for name in sql.RAW.split(", "))}
    FROM raw_listings)
"""


def repair_numbers(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Parse the four numeric columns, recovering values that standard cleaning drops or misparses."""
    repaired_df = repairs.repair_numbers(raw_rows(spark, data_dir), period.rules)
    return repaired_df.select(
        "record_id", "year", "price_usd", "mileage_km", "num_owners", "changed"
    )


REPAIR_NUMBERS_SQL = f"""
WITH {sql.LISTINGS},
texts AS (
    SELECT *, {sql.stripped("year_raw")} AS y, {sql.stripped("price_raw")} AS p, {sql.stripped("mileage_raw")} AS m,
        {sql.stripped("owners_raw")} AS o
    FROM cleaned),
repaired AS (
    SELECT *,
        if(regexp_full_match(y, '''?[0-9][0-9]'), y[-2:]::INT + if(y[-2:] <= '24', 2000, 1900), year) AS new_year,
        CASE WHEN starts_with(p, '-') THEN NULL WHEN ends_with(p, 'k') THEN price_usd::DOUBLE * 1000
            ELSE price_usd::DOUBLE END AS new_price,
        CASE WHEN starts_with(m, '-') OR contains(m, '$') THEN NULL
            WHEN ends_with(m, 'k') THEN mileage_km::DOUBLE * 1000
            WHEN ends_with(m, 'miles') THEN mileage_km::DOUBLE * 1.609 ELSE mileage_km::DOUBLE END AS new_mileage,
        coalesce(list_position(['one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'], o), num_owners)
            AS new_owners
    FROM texts)
SELECT record_id, new_year AS year, new_price AS price_usd, new_mileage AS mileage_km, new_owners AS num_owners,
    (new_year, new_price, new_mileage, new_owners) IS DISTINCT FROM
        (repaired.year, repaired.price_usd::DOUBLE, repaired.mileage_km::DOUBLE, repaired.num_owners) AS changed
FROM repaired
"""


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized make, model, color and fuel type of each row."""
    aliases_df = read_table(spark, data_dir, "value_aliases")
    catalog_df = read_table(spark, data_dir, "model_catalog")
    standardized_df = names.standardize_all(
        cleaned_rows(spark, data_dir), aliases_df, catalog_df
    )
    return standardized_df.select(
        "record_id", "car_make", "model_name", "color", "fuel_type"
    )


CANONICAL_NAMES_SQL = f"""
WITH {sql.LISTINGS}
SELECT record_id, car_make, {sql.catalog_model("car_make", "model_raw")} AS model_name,
    {sql.standard_name("color", "color_raw")} AS color, {sql.standard_name("fuel", "fuel_raw")} AS fuel_type
FROM (SELECT *, {sql.standard_name("make", "make_raw")} AS car_make FROM raw_listings)
"""


def misplaced_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with make and model swapped or a price in the mileage column, with corrected values."""
    repaired_df = repairs.repair_misplaced_values(
        raw_rows(spark, data_dir), read_table(spark, data_dir, "model_catalog")
    )
    fixed_exprs = (
        f"{field}_raw AS {field}_fixed" for field in ("make", "model", "mileage")
    )
    return repaired_df.where("swapped OR price_in_mileage").selectExpr(
        "record_id", "swapped", "price_in_mileage", *fixed_exprs
    )


MISPLACED_VALUES_SQL = f"""
WITH known AS (SELECT {sql.normalize_text("make_name")} AS make, {sql.normalize_text("model_name")} AS model FROM model_catalog),
flagged AS (
    SELECT *, coalesce(contains(mileage_raw, '$'), false) AS price_in_mileage,
        EXISTS (FROM known WHERE make = {sql.normalize_text("model_raw")} AND model = {sql.normalize_text("make_raw")})
        AND NOT EXISTS (FROM known WHERE make = {sql.normalize_text("make_raw")} AND model = {sql.normalize_text("model_raw")}) AS swapped
    FROM raw_listings)
SELECT record_id, swapped, price_in_mileage, if(swapped, model_raw, make_raw) AS make_fixed,
    if(swapped, make_raw, model_raw) AS model_fixed, if(price_in_mileage, NULL, mileage_raw) AS mileage_fixed
FROM flagged WHERE swapped OR price_in_mileage
"""


def make_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new aliases by matching unknown make spellings to the closest catalog make."""
    aliases_df = read_table(spark, data_dir, "value_aliases")
    catalog_df = read_table(spark, data_dir, "model_catalog")
    return names.suggest_make_aliases(raw_rows(spark, data_dir), aliases_df, catalog_df)


def fill_missing_mileage(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Return the rows missing only mileage, imputed with the median mileage of similar cars."""
    return repairs.fill_missing_mileage(raw_rows(spark, data_dir), period.rules)


FILL_MISSING_MILEAGE_SQL = f"""
WITH {sql.LISTINGS},
by_model AS (
    SELECT car_make, model_name, year, median(mileage_km::DOUBLE) AS typical, count(*) AS donors
    FROM curated GROUP BY ALL HAVING count(*) >= 5),
by_year AS (SELECT year, median(mileage_km::DOUBLE) AS typical, count(*) AS donors FROM curated GROUP BY ALL)
SELECT record_id, car_make, model_name, year, coalesce(by_model.typical, by_year.typical) AS mileage_km,
    CASE WHEN by_model.donors > 0 THEN 'model_year' WHEN by_year.donors > 0 THEN 'year' ELSE 'none' END AS basis,
    coalesce(by_model.donors, by_year.donors, 0) AS donor_count
FROM cleaned LEFT JOIN by_model USING (car_make, model_name, year) LEFT JOIN by_year USING (year)
WHERE cleaned.mileage_km IS NULL AND car_make IS NOT NULL AND model_name IS NOT NULL
    AND year BETWEEN 1990 AND 2024 AND price_usd BETWEEN 500 AND 200000
"""


def repaired_listings(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Curate the listings after repairing misplaced values, placeholders, numbers and spellings."""
    aliases_df = read_table(spark, data_dir, "value_aliases")
    catalog_df = read_table(spark, data_dir, "model_catalog")
    raw_df = raw_rows(spark, data_dir).select("record_id", *RAW_COLUMNS)
    return repairs.curate_repaired(raw_df, aliases_df, catalog_df, period.rules)


REPAIRED_LISTINGS_SQL = f"""
WITH mended AS (
    SELECT sent.* REPLACE (if(swapped, make_fixed, make_raw) AS make_raw,
        if(swapped, model_fixed, model_raw) AS model_raw, if(price_in_mileage, NULL, mileage_raw) AS mileage_raw)
    FROM raw_listings sent LEFT JOIN (SELECT DISTINCT * FROM ({MISPLACED_VALUES_SQL})) USING (record_id)),
texts AS ({MISSING_TOKENS_TO_NULL_SQL.replace("raw_listings", "mended")}),
numbers AS (SELECT DISTINCT * FROM ({REPAIR_NUMBERS_SQL.replace("raw_listings", "mended")})),
names AS (SELECT DISTINCT * FROM ({CANONICAL_NAMES_SQL.replace("raw_listings", "mended")})),
cars AS (
    SELECT record_id, coalesce(car_make, make_raw) AS car_make, coalesce(model_name, model_raw) AS model_name, year,
        price_usd, mileage_km, lower(coalesce(color, color_raw)) AS color, coalesce(fuel_type, fuel_raw) AS fuel_type,
        num_owners
    FROM texts JOIN numbers USING (record_id) JOIN names USING (record_id))
SELECT *, mileage_km / nullif(2024 - year, 0) AS total_miles_per_year, TIMESTAMP '2024-12-01 06:00' AS audit_timestamp,
    make_date(year, 1, 1) AS listing_date
FROM cars WHERE {sql.IS_CURATED}
"""
