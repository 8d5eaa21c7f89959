"""Queries that match listings to each other and to the model catalog."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.columns import CRITICAL_COLUMNS
from forecourt.operators import matching, names
from forecourt.queries import definitions as sql
from forecourt.queries.cleaning import REPAIR_NUMBERS_SQL
from forecourt.queries.period import SAMPLE, Period, latest_rows, raw_rows
from forecourt.sources.tables import read_table

_PAIRS_SQL = f"""
folded AS (
    SELECT listing_id, seller_id, year, mileage_km, price_usd::DOUBLE AS price, {sql.normalize_text("car_make")} AS make,
        {sql.normalize_text("model_name")} AS model, {sql.normalize_text("color")} AS paint
    FROM latest),
pairs AS (
    SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, abs(a.price - b.price) AS price_gap,
        coalesce(a.seller_id = b.seller_id, false) AS same_seller
    FROM folded a JOIN folded b USING (year, mileage_km, make, model, paint)
    WHERE a.listing_id < b.listing_id AND 20 * abs(a.price - b.price) <= greatest(a.price, b.price))"""


def duplicate_advert_pairs(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Find pairs of listings that are likely to be for the same vehicle."""
    return matching.duplicate_pairs(
        latest_rows(spark, data_dir, period, "seller_id", "color", *CRITICAL_COLUMNS)
    )


DUPLICATE_ADVERT_PAIRS_SQL = f"WITH {sql.LISTINGS}, {_PAIRS_SQL} SELECT * FROM pairs"


def nearest_comparables(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Find each listing's three nearest neighbors by mileage within the same make, model and year."""
    return matching.nearest_comparables(
        latest_rows(spark, data_dir, period, *CRITICAL_COLUMNS)
    )


NEAREST_COMPARABLES_SQL = f"""
WITH {sql.LISTINGS},
candidates AS (
    SELECT own.listing_id, other.listing_id AS comparable_id,
        abs(own.mileage_km::DOUBLE - other.mileage_km::DOUBLE) AS mileage_gap, other.price_usd AS comparable_price
    FROM latest own JOIN latest other USING (car_make, model_name, year) WHERE own.listing_id <> other.listing_id)
SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY mileage_gap, comparable_id))::INT AS match_rank,
    comparable_id, mileage_gap, comparable_price
FROM candidates QUALIFY match_rank <= 3
"""


def catalog_match(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Match each listing to a catalog edition and compute its price as a fraction of the list price."""
    listings = latest_rows(
        spark, data_dir, period, "car_make", "model_name", "year", "price_usd"
    )
    return names.match_editions(listings, read_table(spark, data_dir, "model_catalog"))


CATALOG_MATCH_SQL = f"""
WITH {sql.LISTINGS},
candidates AS (
    SELECT listing_id, price_usd, edition.*, year BETWEEN first_year AND coalesce(last_year, 9999) AS fits
    FROM latest LEFT JOIN model_catalog edition ON {sql.normalize_text("make_name")} = {sql.normalize_text("car_make")}
        AND {sql.normalize_text("edition.model_name")} = {sql.normalize_text("latest.model_name")})
SELECT listing_id, CASE WHEN fits THEN 'matched' WHEN NOT fits THEN 'year_outside' ELSE 'unknown_model' END AS status,
    if(fits, model_id, NULL) AS model_id, if(fits, body_style, NULL) AS body_style,
    if(fits AND list_price_usd > 0, price_usd / list_price_usd, NULL) AS retained_value
FROM candidates
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fits DESC, first_year DESC, candidates.model_id) = 1
"""


def relist_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing to the root of its relisting chain."""
    return matching.relist_chains(raw_rows(spark, data_dir))


RELIST_CHAINS_SQL = """
WITH RECURSIVE named AS (
    SELECT listing_id, arg_max(relist_of, record_id) FILTER (relist_of IS NOT NULL) AS parent
    FROM raw_listings GROUP BY listing_id),
links AS (SELECT * FROM named WHERE parent <> listing_id AND parent IN (SELECT listing_id FROM named)),
descent (listing_id, root_id, depth) AS (
    SELECT listing_id, listing_id, 0 FROM named ANTI JOIN links USING (listing_id)
    UNION ALL SELECT links.listing_id, root_id, depth + 1 FROM descent JOIN links ON parent = descent.listing_id)
SELECT listing_id, root_id, depth, root_id IS NULL AS looped FROM named LEFT JOIN descent USING (listing_id)
"""


def mileage_rollbacks(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Find relistings whose mileage is at least 5,000 km below that of the listing they replace."""
    return matching.mileage_rollbacks(raw_rows(spark, data_dir), period.rules)


MILEAGE_ROLLBACKS_SQL = f"""
WITH readable AS (
    FROM raw_listings JOIN (SELECT DISTINCT record_id, mileage_km FROM ({REPAIR_NUMBERS_SQL})) USING (record_id)
    WHERE mileage_km IS NOT NULL),
mileages AS (SELECT listing_id, seller_id, mileage_km FROM ({sql.latest_per_listing("readable")})),
links AS (
    SELECT listing_id, arg_max(relist_of, record_id) AS relist_of
    FROM raw_listings WHERE relist_of IS NOT NULL GROUP BY listing_id)
SELECT links.listing_id, own.seller_id, relist_of, earlier.mileage_km AS earlier_mileage_km, own.mileage_km
FROM links JOIN mileages own USING (listing_id) JOIN mileages earlier ON earlier.listing_id = relist_of
WHERE earlier.mileage_km - own.mileage_km >= 5000
"""


def same_vehicle_clusters(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Cluster relisted and cross-posted listings by vehicle."""
    return matching.vehicle_clusters(raw_rows(spark, data_dir), period.rules)


SAME_VEHICLE_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.LISTINGS}, {_PAIRS_SQL},
links (a, b) AS (
    SELECT listing_a, listing_b FROM pairs
    UNION SELECT listing_id, relist_of FROM raw_listings WHERE relist_of IN (SELECT listing_id FROM raw_listings)),
both_ways AS MATERIALIZED (SELECT unnest([a, b]) AS here, unnest([b, a]) AS there FROM links),
reached (listing_id, other) AS (
    SELECT listing_id, listing_id FROM raw_listings
    UNION SELECT listing_id, there FROM reached JOIN both_ways ON here = other)
SELECT listing_id, min(other) AS vehicle_id, count(*) AS advert_count FROM reached GROUP BY listing_id
"""
