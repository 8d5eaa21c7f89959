"""Estimate a realistic price range per model year by iterative sigma clipping."""

import json
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, rint

from forecourt.functions.expressions import as_double
from forecourt.scratch import materialize
from forecourt.sources.literals import create_local_df

# Fixed-point scale: any 32-bit float of 256 or more is an integer number of ticks. Tick sums are exact, so whether a
# price on the boundary is clipped does not depend on task completion order.
_TICKS_PER_DOLLAR = 1 << 15

_SCHEMA = "year int, listings bigint, kept_listings bigint, rounds int, low_price float, high_price float, avg_price double"


def clipped_price_bounds(listings: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Summarize each year's prices after iteratively dropping those over ``num_stddevs`` sample stddevs from the mean.

    Listings are scanned once into counts per year and price. A year's retained prices always form an interval, so
    each iteration is one aggregation over those counts, returning one row per year that has not yet converged.
    """
    ticks = rint(as_double("price_usd") * _TICKS_PER_DOLLAR).cast("bigint")
    price_counts = materialize(listings.groupBy("year", ticks.alias("ticks")).count())

    initial_stats = _summarize_by_year(price_counts)
    clipped_stats, iterations, active_stats = (
        dict(initial_stats),
        dict.fromkeys(initial_stats, 0),
        initial_stats,
    )
    while ranges := _next_clip_ranges(active_stats, num_stddevs):
        bounds = from_json(lit(json.dumps(ranges)), "map<string, array<bigint>>")[
            col("year").cast("string")
        ]
        active_stats = _summarize_by_year(
            price_counts.where(col("ticks").between(bounds[0], bounds[1]))
        )
        clipped_stats |= active_stats
        iterations |= {year: iterations[year] + 1 for year in active_stats}

    def build_row(year: int, stats: Row) -> tuple:
        tick_values = (stats.low, stats.high, int(stats.total) / stats.size)
        return (
            year,
            initial_stats[year].size,
            stats.size,
            iterations[year],
            *(x / _TICKS_PER_DOLLAR for x in tick_values),
        )

    return create_local_df(
        listings.sparkSession,
        (build_row(*entry) for entry in clipped_stats.items()),
        _SCHEMA,
    )


def _summarize_by_year(price_counts: DataFrame) -> dict[int, Row]:
    weighted_ticks = col("ticks").cast("decimal(19, 0)") * col("count")
    summaries = price_counts.groupBy("year").agg(
        F.sum("count").alias("size"),
        F.sum(weighted_ticks).alias("total"),
        F.sum(weighted_ticks * col("ticks")).alias("squares"),
        F.min("ticks").alias("low"),
        F.max("ticks").alias("high"),
    )
    return {summary.year: summary for summary in summaries.collect()}


def _next_clip_ranges(
    summaries: dict[int, Row], num_stddevs: int
) -> dict[int, tuple[int, int]]:
    """Return the next iteration's inclusive bounds, in ticks, for each year that still has outliers."""
    ranges = {}
    for year, summary in summaries.items():
        count = summary.size
        total = int(summary.total)
        sum_squares = int(summary.squares)
        # The maximum distance from the mean, multiplied by the count to stay in integer arithmetic.
        scaled_margin = math.isqrt(
            num_stddevs**2
            * count
            * (count * sum_squares - total**2)
            // max(count - 1, 1)
        )
        low = -((scaled_margin - total) // count)
        high = (total + scaled_margin) // count
        if low > summary.low or high < summary.high:
            ranges[year] = max(low, summary.low), min(high, summary.high)
    return ranges
