"""Queries that fit a model to the listings and return its output."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from forecourt.columns import CRITICAL_COLUMNS, FUEL, HEADERS
from forecourt.models import (
    anomalies,
    fuel,
    headers,
    price,
    price_bounds,
    price_index,
    spellings,
)
from forecourt.models.segments import Segments
from forecourt.operators.feed_audits import explode_header_names
from forecourt.operators.names import standardize
from forecourt.queries.period import (
    SAMPLE,
    Period,
    feed_file_headers,
    feed_lines,
    latest_rows,
    raw_rows,
)
from forecourt.scratch import materialize, scratch_folder
from forecourt.sources.tables import read_table

log = logging.getLogger(__name__)


def clipped_price_bounds(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Estimate a plausible price range for each model year."""
    return price_bounds.clipped_price_bounds(
        latest_rows(spark, data_dir, period, "year", "price_usd")
    )


def weekly_price_index(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Compute a weekly like-for-like price index."""
    listings = latest_rows(
        spark,
        data_dir,
        period,
        "posted_at",
        "car_make",
        "model_name",
        "year",
        "price_usd",
    )
    return price_index.weekly_price_index(listings)


def price_model(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Predict each listing's price with a model trained on listings posted before the training cutoff."""
    latest = latest_rows(
        spark, data_dir, period, "posted_at", "num_owners", *CRITICAL_COLUMNS
    )
    listings = materialize(
        _with_holdout_flag(latest, "posted_at", period).drop("posted_at")
    )
    model = price.PriceModel.train(
        listings.where("NOT held_out"),
        scratch_folder(spark, "price-model"),
        period.rules,
    )
    scored = model.score(listings).select(
        "listing_id", "held_out", "price_usd", "predicted_price"
    )
    log.info("Price model: %s", price.holdout_error(scored).asDict())
    return scored


def fuel_type_fill(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Predict each listing's fuel type with a model trained on labeled listings posted before the training cutoff."""
    latest = latest_rows(
        spark,
        data_dir,
        period,
        "posted_at",
        "car_make",
        "model_name",
        "year",
        "fuel_type",
    )
    standardized = standardize(
        latest, read_table(spark, data_dir, "value_aliases"), FUEL
    )
    labeled = standardized.withColumnRenamed("fuel_type", "known_fuel")
    listings = materialize(
        _with_holdout_flag(labeled, "posted_at", period, isnotnull("known_fuel")).drop(
            "posted_at"
        )
    )
    model = fuel.FuelModel.train(
        listings.where("NOT held_out"), scratch_folder(spark, "fuel-model")
    )
    scored = model.score(listings).select(
        "listing_id", "held_out", "known_fuel", "predicted_fuel"
    )
    log.info("Fuel model: %s", fuel.holdout_accuracy(scored).asDict())
    return scored


def market_segments(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Cluster listings into eight segments by age, price and mileage."""
    listings = materialize(
        latest_rows(spark, data_dir, period, "year", "price_usd", "mileage_km")
    )
    segments = Segments.fit(listings)
    segments.save(spark, scratch_folder(spark, "segments"))
    return segments.assign(listings)


def header_mapping_inference(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Infer each file's column-to-field mapping.

    The model is trained on columns with standard headers that landed before the training cutoff.
    """
    columns = explode_header_names(feed_file_headers(spark, data_dir), "landed_at")
    flagged = _with_holdout_flag(
        columns, "landed_at", period, col("header_name").isin(*HEADERS)
    ).drop("landed_at")
    return headers.infer_mappings(
        flagged, feed_lines(spark, data_dir), period.rules.min_rows
    )


def model_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw model name to the canonical spelling of its cluster."""
    return spellings.cluster_model_spellings(raw_rows(spark, data_dir))


def suspicious_listing_scores(
    spark: SparkSession, data_dir: str, period: Period = SAMPLE
) -> DataFrame:
    """Compute an anomaly score for each listing and flag the top 1% for manual review."""
    return anomalies.score_anomalies(raw_rows(spark, data_dir), period.rules)


def _with_holdout_flag(
    rows: DataFrame, time_col: str, period: Period, is_labeled: Column | bool = True
) -> DataFrame:
    """Add ``held_out``, which is false only for labeled rows from before the training cutoff."""
    is_training = (col(time_col) < lit(period.training_end)) & is_labeled
    return rows.withColumn("held_out", ~is_training.eqNullSafe(True))
