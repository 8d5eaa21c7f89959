"""Queries for per-make aggregates, data skew analysis and load-test data generation."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import estimates, load_testing, makes
from forecourt.operators.joins import self_join_size
from forecourt.queries import definitions as sql
from forecourt.queries.period import (
    HOT_MAKE,
    SAMPLE,
    Period,
    cleaned_rows,
    curated_rows,
)


def make_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and average price per make and year, largest groups first."""
    return makes.make_year_counts(cleaned_rows(spark, data_dir))


MAKE_YEAR_COUNTS_SQL = f"""
WITH {sql.LISTINGS}
SELECT car_make, year, count(*) AS cnt, avg(price_usd) AS avg_price, rank() OVER (ORDER BY cnt DESC) AS cnt_rank
FROM cleaned GROUP BY car_make, year ORDER BY cnt DESC
"""


def hot_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew across makes."""
    return makes.key_skew(cleaned_rows(spark, data_dir), "car_make")


HOT_MAKES_SQL = f"""
WITH {sql.LISTINGS}
SELECT *, row_count / sum(row_count) OVER () AS row_share, row_count / avg(row_count) OVER () AS times_mean,
    sum(row_count) OVER (ORDER BY row_count DESC) / sum(row_count) OVER () AS cumulative_share
FROM (SELECT car_make, count(*) AS row_count FROM cleaned GROUP BY car_make) ORDER BY row_count DESC
"""


def make_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality of the self-join on make, and each make's share of it."""
    return self_join_size(cleaned_rows(spark, data_dir), "car_make")


MAKE_JOIN_SIZE_SQL = f"""
WITH {sql.LISTINGS}
SELECT *, sum(pair_count) OVER () AS total_pairs, pair_count::DOUBLE / (sum(pair_count) OVER ())::DOUBLE AS pair_share
FROM (
    SELECT car_make, count(*) AS row_count, (count(*)::HUGEINT * count(*))::DECIMAL(38, 0) AS pair_count
    FROM cleaned WHERE car_make IS NOT NULL GROUP BY car_make)
"""


def make_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with those of all listings of the same make."""
    listings_df = cleaned_rows(spark, data_dir).select(
        "record_id", "car_make", "price_usd", "mileage_km", "year"
    )
    return makes.compare_within_make(listings_df)


MAKE_SELF_JOIN_SQL = f"""
WITH {sql.LISTINGS},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM cleaned)
SELECT own.record_id, car_make, own.price_usd, own.mileage_km, own.year, count(*) AS pair_count,
    avg(partner.price_usd) AS avg_price_r, count(*) FILTER (partner.price_usd < own.price_usd) AS cheaper_count
FROM numbered own JOIN numbered partner USING (car_make)
GROUP BY own.row_no, own.record_id, car_make, own.price_usd, own.mileage_km, own.year
"""


def replicate_listings(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Replicate the curated rows 100 times to load-test downstream consumers."""
    replicated_df = load_testing.replicate(
        curated_rows(spark, data_dir, period), factor=100
    )
    return replicated_df.select("record_id", "car_make", "year", "price_usd")


REPLICATE_LISTINGS_SQL = f"""
WITH {sql.LISTINGS}
SELECT record_id, car_make, year, price_usd FROM (SELECT *, unnest(range(100)) FROM curated)
"""


def skewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 10 numbered copies of every cleaned row, with 80% reassigned to one make, to load-test joins."""
    skewed_df = load_testing.force_skew(
        load_testing.replicate(cleaned_rows(spark, data_dir), factor=10), HOT_MAKE
    )
    return skewed_df.select(
        "record_id", "copy_no", "car_make", "year", "price_usd", "mileage_km"
    )


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five scores that combine price and mileage, with increasing weight on price."""
    listings_df = cleaned_rows(spark, data_dir).select(
        "record_id", "price_usd", "mileage_km"
    )
    return load_testing.with_price_scores(listings_df).drop("price_usd", "mileage_km")


DERIVED_COLUMNS_SQL = f"""
WITH {sql.LISTINGS}
SELECT record_id, {", ".join(f"price_usd::DOUBLE * {i} + mileage_km::DOUBLE AS derived_{i}" for i in range(5))}
FROM cleaned
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate lower, median and upper price quantiles per make."""
    return estimates.approx_price_quantiles(cleaned_rows(spark, data_dir))


def approx_hot_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which make and model spellings account for at least 0.5% of the rows."""
    return estimates.approx_frequent_models(cleaned_rows(spark, data_dir))
