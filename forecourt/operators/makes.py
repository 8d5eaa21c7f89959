"""Aggregations by make, the most skewed key in the data. Makes are not normalized, and null is its own group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    desc,
    isnotnull,
    lit,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from forecourt.functions.expressions import ColumnOrName, as_double, sum_if
from forecourt.operators.joins import salted_lookup
from forecourt.operators.ordered import SlicedOrder, magnitude_slice, with_count_ranks

STATS_SCHEMA = (
    "car_make string, total_listings bigint, avg_price double, total_mileage double, price_stddev double, "
    "max_mileage float, min_price float"
)

# A partial aggregate over a subset of a make's rows. price_squares is the sum of squared deviations from price_mean.
PARTIAL_SCHEMA = (
    "car_make string, listings bigint, priced bigint, price_mean double, price_squares double, "
    "total_mileage double, max_mileage float, min_price float, max_price float"
)


def make_stats(cleaned: DataFrame) -> DataFrame:
    """Compute count, price and mileage statistics per make. All aggregate map-side, so hot makes need no salting."""
    return cleaned.groupBy("car_make").agg(
        F.count("*").alias("total_listings"),
        avg("price_usd").alias("avg_price"),
        F.sum("mileage_km").alias("total_mileage"),
        stddev_samp("price_usd").alias("price_stddev"),
        F.max("mileage_km").alias("max_mileage"),
        F.min("price_usd").alias("min_price"),
    )


def partial_make_stats(
    cleaned: DataFrame, *group_cols: ColumnOrName, weight: str | None = None
) -> DataFrame:
    """Compute partial aggregates per make and ``group_cols``.

    :func:`combine_make_stats` merges them into the same result as :func:`make_stats`. ``weight`` names an optional
    frequency weight column.
    """
    row_weight = col(weight) if weight else lit(1)
    price = as_double("price_usd")
    price_count = sum_if(price.isNotNull(), row_weight)
    mean = try_divide(F.sum(row_weight * price), price_count)
    # Spark has no weighted variance, but deriving it from two covariances is just as precise.
    sum_squares = F.count(price) * (
        covar_pop(row_weight * price, price) - mean * covar_pop(row_weight, price)
    )
    return cleaned.groupBy("car_make", *group_cols).agg(
        F.sum(row_weight).alias("listings"),
        price_count.alias("priced"),
        mean.alias("price_mean"),
        sum_squares.alias("price_squares"),
        F.sum(row_weight * as_double("mileage_km")).alias("total_mileage"),
        F.max("mileage_km").alias("max_mileage"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
    )


def negate_partials(partials: DataFrame) -> DataFrame:
    """Negate partial aggregates so that merging them retracts their rows.

    Only valid if no retracted row holds a minimum or maximum for its make. That condition also prevents catastrophic
    cancellation: the remainder is never tiny relative to the amount subtracted.
    """
    additive_cols = ("listings", "priced", "price_squares", "total_mileage")
    return partials.withColumns({name: -col(name) for name in additive_cols})


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge a bounded number of partial aggregates into one per make.

    The total sum of squared deviations is the within-group plus the between-group sum. Unlike a raw sum of squares,
    this is numerically stable when prices are large and close together.
    """
    by_make = Window.partitionBy("car_make")
    price_count = col("priced")
    partial_mean = col("price_mean")
    make_mean = try_divide(
        F.sum(partial_mean * price_count).over(by_make),
        F.sum(price_count).over(by_make),
    )
    grouped = partials.withColumn("make_mean", make_mean).groupBy("car_make")
    return grouped.agg(
        F.sum("listings").alias("listings"),
        F.sum(price_count).alias("priced"),
        F.max("make_mean").alias("price_mean"),
        F.sum(
            col("price_squares") + price_count * (partial_mean - col("make_mean")) ** 2
        ).alias("price_squares"),
        F.sum("total_mileage").alias("total_mileage"),
        F.max("max_mileage").alias("max_mileage"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def combine_make_stats(partials: DataFrame) -> DataFrame:
    """Compute :func:`make_stats` from a bounded number of partial aggregates per make."""
    return merge_partials(partials).selectExpr(
        "car_make",
        "listings AS total_listings",
        "price_mean AS avg_price",
        "total_mileage",
        "sqrt(try_divide(price_squares, priced - 1)) AS price_stddev",
        "max_mileage",
        "min_price",
    )


def make_year_counts(cleaned: DataFrame) -> DataFrame:
    """Return the advert count and mean price per make and year, ranked and sorted by descending count."""
    groups = cleaned.groupBy("car_make", "year").agg(
        F.count("*").alias("cnt"), avg("price_usd").alias("avg_price")
    )
    ranked = with_count_ranks(groups, "cnt").select(
        *groups.columns, col("count_rank").alias("cnt_rank")
    )
    return ranked.orderBy(desc("cnt"))


def key_skew(df: DataFrame, key: str) -> DataFrame:
    """Report the row distribution over ``key``, largest first, to find hot keys before a join or partitioned write."""
    row_count = col("row_count")
    total_rows = col("all_rows")
    distribution = with_count_ranks(
        df.groupBy(key).agg(F.count("*").alias("row_count")), "row_count"
    ).select(
        key,
        row_count,
        (row_count / total_rows).alias("row_share"),
        (row_count / (total_rows / col("all_groups"))).alias("times_mean"),
        (col("rows_at_or_above") / total_rows).alias("cumulative_share"),
    )
    return distribution.orderBy(row_count.desc())


def compare_within_make(cleaned: DataFrame) -> DataFrame:
    """Compare each row that has a make with all rows of the same make, without running a self-join.

    Adds ``pair_count`` (matching rows, including itself), ``avg_price_r`` (their mean price) and ``cheaper_count``.
    All three derive from running sums over the make's distinct prices, so the cost is linear instead of quadratic.
    """
    df = cleaned.where("car_make IS NOT NULL")
    keys = ["car_make", "price_usd"]
    count = col("count")
    running_sums = SlicedOrder(
        ["car_make"], ["price_usd"], magnitude_slice(df, "price_usd")
    ).with_running_sums(
        df.groupBy(*keys).count(),
        partners=count,
        priced=when(isnotnull("price_usd"), count),
        amount=as_double("price_usd") * count,
    )
    price_stats = running_sums.select(
        *keys,
        count,
        col("partners_overall").alias("pair_count"),
        try_divide("amount_overall", "priced_overall").alias("avg_price_r"),
        zeroifnull("priced_before").alias("cheaper_count"),
    )
    return salted_lookup(df, price_stats, keys, weight="count")
