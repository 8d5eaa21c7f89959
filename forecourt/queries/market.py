"""Queries for prices, inventory and sales."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import market, versions
from forecourt.queries import definitions as sql
from forecourt.queries.period import SAMPLE, Period, curated_rows, latest_rows
from forecourt.scratch import scratch_folder
from forecourt.sinks.folders import overwrite_folder, read_folder
from forecourt.sources.tables import read_table


def annual_distance_by_model(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Compute the distance driven per year for each make and model."""
    return market.annual_distance_by_model(
        curated_rows(spark, data_dir, period), period.rules
    )


ANNUAL_DISTANCE_BY_MODEL_SQL = f"""
WITH {sql.LISTINGS}
SELECT car_make, model_name, count(*) AS row_count, count(*) FILTER (year < 2024) AS rated_rows,
    avg(total_miles_per_year) AS avg_miles_per_year,
    sum(mileage_km) FILTER (year < 2024) / sum(2024 - year) FILTER (year < 2024) AS pooled_miles_per_year
FROM curated GROUP BY ALL
"""


def price_rollup(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Roll up listing counts and mean and median prices by make, fuel and year, with subtotals and a grand total."""
    return market.price_rollup(
        latest_rows(
            spark, data_dir, period, "car_make", "fuel_type", "year", "price_usd"
        )
    )


PRICE_ROLLUP_SQL = f"""
WITH {sql.LISTINGS}
SELECT (3 - bit_count(grouping(car_make, fuel_type, year)))::INT AS level, car_make, fuel_type, year,
    count(*) AS listings, avg(price_usd) AS avg_price, median(price_usd::DOUBLE) AS median_price
FROM latest GROUP BY ROLLUP (car_make, fuel_type, year) HAVING count(*) > 0
"""


def price_outliers(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Find listings whose price is an outlier for their make and year."""
    return market.price_outliers(
        latest_rows(spark, data_dir, period, "car_make", "year", "price_usd")
    )


PRICE_OUTLIERS_SQL = f"""
WITH {sql.LISTINGS},
quartiles AS (
    SELECT car_make, year, quantile_cont(price_usd::DOUBLE, 0.25) AS q1, quantile_cont(price_usd::DOUBLE, 0.75) AS q3
    FROM latest GROUP BY ALL HAVING count(*) >= 5)
SELECT listing_id, car_make, year, price_usd, q1, q3, if(price_usd < q1, 'low', 'high') AS side
FROM latest JOIN quartiles USING (car_make, year)
WHERE price_usd < q1 - 1.5 * (q3 - q1) OR price_usd > q3 + 1.5 * (q3 - q1)
"""


def fuel_mix_by_year(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Compute the distribution of fuel types for each model year."""
    listings = latest_rows(spark, data_dir, period, "year", "fuel_type", "price_usd")
    return market.fuel_mix_by_year(
        listings, read_table(spark, data_dir, "value_aliases")
    )


FUEL_MIX_BY_YEAR_SQL = f"""
WITH {sql.LISTINGS}
SELECT year, fuel_type, count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY year) AS year_share,
    avg(price_usd) AS avg_price
FROM (SELECT year, price_usd, {sql.standard_name("fuel", "fuel_raw")} AS fuel_type FROM latest) GROUP BY year, fuel_type
"""


def top_models_per_make(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Return the top three models of each make by listing count."""
    aliases = read_table(spark, data_dir, "value_aliases")
    catalog = read_table(spark, data_dir, "model_catalog")
    listings = latest_rows(
        spark, data_dir, period, "seller_id", "car_make", "model_name"
    )
    return market.top_models_per_make(listings, aliases, catalog)


TOP_MODELS_PER_MAKE_SQL = f"""
WITH {sql.LISTINGS},
cars AS (
    SELECT *, {sql.catalog_model("car_make", "model_raw")} AS model_name
    FROM (SELECT seller_id, model_raw, {sql.standard_name("make", "make_raw")} AS car_make FROM latest))
SELECT car_make, (row_number() OVER (PARTITION BY car_make ORDER BY count(*) DESC, model_name))::INT AS model_rank,
    model_name, count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY car_make) AS make_share,
    count(DISTINCT seller_id) AS seller_count
FROM cars WHERE model_name IS NOT NULL GROUP BY car_make, model_name QUALIFY model_rank <= 3
"""


def depreciation_fit(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Fit a depreciation curve of asking price against vehicle age for each make."""
    return market.depreciation(
        latest_rows(spark, data_dir, period, "car_make", "year", "price_usd"),
        period.rules,
    )


DEPRECIATION_FIT_SQL = f"""
WITH {sql.LISTINGS}
SELECT car_make, count(*) AS listings, exp(regr_intercept(ln(price_usd::DOUBLE), 2024 - year)) AS new_price,
    exp(regr_slope(ln(price_usd::DOUBLE), 2024 - year)) AS yearly_retention
FROM latest GROUP BY car_make HAVING count(*) >= 30 AND count(DISTINCT year) >= 2
"""


def price_history(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Write each listing's price history (SCD Type 2) to a scratch table and read it back."""
    history = versions.price_history(curated_rows(spark, data_dir, period))
    table_path = f"{scratch_folder(spark, 'history')}/price_history"
    overwrite_folder(history, table_path)
    return read_folder(spark, table_path, history.schema)


PRICE_HISTORY_SQL = f"""
WITH {sql.LISTINGS},
prices AS (
    SELECT listing_id, posted_at AS valid_from, arg_max(price_usd, record_id) AS price_usd
    FROM curated WHERE posted_at IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT *, lag(price_usd) OVER (PARTITION BY listing_id ORDER BY valid_from) AS previous_price
    FROM prices QUALIFY price_usd IS DISTINCT FROM previous_price)
SELECT listing_id, valid_from, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS valid_to,
    price_usd, previous_price
FROM changes
"""


def snapshot_diff(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Return the active listings added, removed or changed since ``period.middle`` (November in the sample)."""
    removals = read_table(spark, data_dir, "listing_removals")
    events = versions.advert_events(curated_rows(spark, data_dir, period), removals)
    return versions.snapshot_diff(events, period.middle)


SNAPSHOT_DIFF_SQL = f"""
WITH {sql.LISTINGS}, earlier AS ({sql.live_listings("landed_at < '2024-11-01'")}), later AS ({sql.live_listings("true")})
SELECT listing_id,
    CASE WHEN earlier.year IS NULL THEN 'added' WHEN later.year IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    nullif(concat_ws(',', {", ".join(f"if(earlier.{c} <> later.{c}, '{c}', NULL)" for c in sql.CRITICAL_CLEANED)}), '')
        AS changed_columns,
    earlier.price_usd AS old_price, later.price_usd AS new_price
FROM earlier FULL JOIN later USING (listing_id) WHERE change_kind <> 'changed' OR changed_columns IS NOT NULL
"""


def days_on_market(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Compute the number of sold listings and the time to sale for each make."""
    return market.days_on_market(
        curated_rows(spark, data_dir, period),
        read_table(spark, data_dir, "listing_removals"),
    )


DAYS_ON_MARKET_SQL = f"""
WITH {sql.LISTINGS},
starts AS (SELECT listing_id, min(posted_at) AS started_at FROM curated WHERE posted_at IS NOT NULL GROUP BY ALL),
waits AS (
    SELECT listing_id, min(epoch_us(removed_at) - epoch_us(started_at)) / 86400e6 AS wait
    FROM starts JOIN removals USING (listing_id)
    WHERE removed_at >= started_at AND {sql.stripped("reason")} = 'sold' GROUP BY ALL)
SELECT car_make, count(*) AS listings, count(wait) AS sold_listings, avg(wait) AS avg_days, median(wait) AS median_days
FROM latest JOIN starts USING (listing_id) LEFT JOIN waits USING (listing_id) GROUP BY car_make
"""


def daily_stock(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Compute the daily count and total asking price of active listings in each market area."""
    removals = read_table(spark, data_dir, "listing_removals")
    sellers = read_table(spark, data_dir, "sellers")
    date_range = period.first_day, period.rules.run_time.date()
    return market.daily_stock(
        curated_rows(spark, data_dir, period), removals, sellers, *date_range
    )


DAILY_STOCK_SQL = f"""
WITH {sql.LISTINGS},
moments AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-10-02 06:00', TIMESTAMP '2024-12-01 06:00', INTERVAL 1 DAY))
        AS moment),
shown AS (
    SELECT moment, listing_id, seller_id, posted_at, price_usd FROM moments JOIN curated ON posted_at <= moment
    QUALIFY row_number() OVER (PARTITION BY moment, listing_id ORDER BY posted_at DESC, record_id DESC) = 1)
SELECT moment::DATE AS stock_date, market_area, count(*) AS live_listings, sum(price_usd) AS stock_value
FROM shown LEFT JOIN sellers USING (seller_id)
WHERE NOT EXISTS (
    FROM removals WHERE removals.listing_id = shown.listing_id AND removed_at BETWEEN posted_at AND moment)
GROUP BY ALL
"""
