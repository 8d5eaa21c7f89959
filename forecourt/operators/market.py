"""Market reports over curated rows. Functions that take ``adverts`` expect the latest version of each advert."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    exp,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from forecourt.columns import FUEL
from forecourt.functions.dates import DAY_MICROS, run_date
from forecourt.functions.expressions import as_double, first_matching_key
from forecourt.operators.cleaning import vehicle_age
from forecourt.operators.joins import lookup
from forecourt.operators.names import standardize, standardize_make_and_model
from forecourt.operators.quantiles import exact_quantiles, quantile, ranked_values
from forecourt.operators.versions import latest_value, sales
from forecourt.rules import Rules


def annual_distance_by_model(curated: DataFrame, rules: Rules) -> DataFrame:
    """Compute annual distance per make and model, both as a mean across vehicles and pooled over vehicle-years."""
    age = vehicle_age(rules)
    return curated.groupBy("car_make", "model_name").agg(
        count("*").alias("row_count"),
        count("total_miles_per_year").alias("rated_rows"),
        avg("total_miles_per_year").alias("avg_miles_per_year"),
        try_divide(F.sum(when(age > 0, col("mileage_km"))), F.sum(age)).alias(
            "pooled_miles_per_year"
        ),
    )


def price_rollup(adverts: DataFrame) -> DataFrame:
    """Roll up count, mean and exact median price from make, fuel and year (``level`` 3) to the grand total (0)."""
    dimensions = ["car_make", "fuel_type", "year"]
    rolled_up = {
        name: when(col("level") > depth, col(name))
        for depth, name in enumerate(dimensions)
    }
    levels = adverts.withColumn(
        "level", explode(sequence(lit(0), lit(len(dimensions))))
    ).withColumns(rolled_up)
    summary = exact_quantiles(
        levels, ["level", *dimensions], "price_usd", median_price=0.5
    )
    return summary.withColumnsRenamed(
        {"value_count": "listings", "value_mean": "avg_price"}
    )


def price_outliers(
    adverts: DataFrame, min_adverts: int = 5, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Find adverts priced more than ``iqr_multiplier`` times the IQR outside the quartiles for their make and year."""
    keys = ["car_make", "year"]
    quartiles = exact_quantiles(adverts, keys, "price_usd", q1=0.25, q3=0.75).where(
        col("value_count") >= min_adverts
    )
    price = col("price_usd")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = first_matching_key({"low": price < q1 - margin, "high": price > q3 + margin})
    flagged = lookup(adverts, quartiles, keys, "inner").select(
        "listing_id", *keys, price, q1, q3, side.alias("side")
    )
    return flagged.where("side IS NOT NULL")


def fuel_mix_by_year(adverts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute advert count, share and mean price per model year and standardized fuel. Unknown fuels group as null."""
    grouped = standardize(adverts, aliases, FUEL).groupBy("year", "fuel_type")
    fuel_mix = grouped.agg(
        count("*").alias("listings"), avg("price_usd").alias("avg_price")
    )
    year_share = col("listings") / F.sum("listings").over(Window.partitionBy("year"))
    return fuel_mix.select(
        "year", "fuel_type", "listings", year_share.alias("year_share"), "avg_price"
    )


def top_models_per_make(
    adverts: DataFrame, aliases: DataFrame, catalog: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each make's ``top_n`` catalog models by advert count, with their share of the make and seller count."""
    models = (
        standardize_make_and_model(adverts, aliases, catalog)
        .where("model_name IS NOT NULL")
        .groupBy("car_make", "model_name")
        .agg(
            count("*").alias("listings"),
            count_distinct("seller_id").alias("seller_count"),
        )
    )
    by_make = Window.partitionBy("car_make")
    ranked = models.select(
        "car_make",
        row_number()
        .over(by_make.orderBy(desc("listings"), "model_name"))
        .alias("model_rank"),
        "model_name",
        "listings",
        (col("listings") / F.sum("listings").over(by_make)).alias("make_share"),
        "seller_count",
    )
    return ranked.where(col("model_rank") <= top_n)


def depreciation(adverts: DataFrame, rules: Rules, min_adverts: int = 30) -> DataFrame:
    """Estimate each make's new price and annual value retention by least-squares regression of log price on age."""
    regression_args = (ln("price_usd"), vehicle_age(rules))
    fits = adverts.groupBy("car_make").agg(
        count("*").alias("listings"),
        exp(regr_intercept(*regression_args)).alias("new_price"),
        exp(regr_slope(*regression_args)).alias("yearly_retention"),
        (F.min("year") < F.max("year")).alias("years_differ"),
    )
    return fits.where((col("listings") >= min_adverts) & col("years_differ")).drop(
        "years_differ"
    )


def days_on_market(curated: DataFrame, removals: DataFrame) -> DataFrame:
    """Compute each make's sold advert count and the mean and exact median days from first posting to first sale."""
    adverts = (
        curated.groupBy("listing_id")
        .agg(
            F.min("posted_at").alias("started_at"),
            latest_value("car_make").alias("car_make"),
        )
        .where("started_at IS NOT NULL")
    )
    time_to_sale = (
        lookup(
            sales(removals).select("listing_id", "removed_at").distinct(),
            adverts,
            ["listing_id"],
            "inner",
        )
        .where("removed_at >= started_at")
        .groupBy("listing_id", "car_make")
        .agg(F.min(unix_micros("removed_at") - unix_micros("started_at")).alias("wait"))
    )
    # Union in every advert with a null duration, so the pass that ranks the durations also counts the adverts.
    ranked = ranked_values(
        time_to_sale.unionByName(adverts, allowMissingColumns=True),
        ["car_make"],
        "wait",
    )
    sold_count = F.max("rank_count")
    return ranked.groupBy("car_make").agg(
        F.sum(when(isnull("wait"), col("count"))).alias("listings"),
        zeroifnull(sold_count).alias("sold_listings"),
        (F.sum(as_double("wait") * col("count")) / sold_count / DAY_MICROS).alias(
            "avg_days"
        ),
        (quantile("wait", 0.5) / DAY_MICROS).alias("median_days"),
    )


def daily_stock(
    curated: DataFrame,
    removals: DataFrame,
    sellers: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute the active advert count and total asking price per market area as of each daily run.

    An advert is active if its latest event at that time is a version rather than a removal; removals take precedence
    on timestamp ties. Events are deduplicated to the latest per advert and day, which bounds the window size by the
    number of days. Active intervals are aggregated before being exploded into daily rows.
    """
    version_events = curated.selectExpr(
        "listing_id",
        "posted_at AS moment",
        "false AS removed",
        "record_id",
        "seller_id",
        "price_usd",
    )
    removal_events = removals.selectExpr(
        "listing_id", "removed_at AS moment", "true AS removed"
    )
    next_day = lead("day").over(Window.partitionBy("listing_id").orderBy("day"))
    active_intervals = (
        version_events.unionByName(removal_events, allowMissingColumns=True)
        .where(run_date("moment") <= lit(end_date))
        .groupBy(
            "listing_id", greatest(run_date("moment"), lit(start_date)).alias("day")
        )
        .agg(
            F.max(
                struct("moment", "removed", "record_id", "seller_id", "price_usd")
            ).alias("last_event")
        )
        .select(
            "last_event.*",
            "day",
            coalesce(date_sub(next_day, 1), lit(end_date)).alias("until"),
        )
        .where("NOT removed")
    )
    return (
        active_intervals.join(sellers, "seller_id", "left")
        .groupBy("market_area", "day", "until")
        .agg(count("*").alias("adverts"), F.sum("price_usd").alias("amount"))
        .withColumn("stock_date", explode(sequence("day", "until")))
        .groupBy("stock_date", "market_area")
        .agg(
            F.sum("adverts").alias("live_listings"),
            F.sum("amount").alias("stock_value"),
        )
    )
