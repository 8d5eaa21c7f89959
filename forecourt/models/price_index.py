"""A weekly price level for like-for-like cars.

Log price is fitted as a week effect plus an effect for each kind of car. Kinds are too many to solve for, but their
effects can be eliminated exactly: that leaves one equation per week, to which each kind adds its part on the cluster.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, inline, ln, struct

from forecourt.columns import VEHICLE_KEY_COLUMNS
from forecourt.functions.dates import week_start
from forecourt.functions.expressions import sum_if
from forecourt.scratch import stored
from forecourt.sources.literals import create_local_df

_SCHEMA = "week_start date, listings bigint, price_index double"


def weekly_price_index(adverts: DataFrame, max_weeks: int = 3000) -> DataFrame:
    """The index per posting week, with the earliest week at 100.

    It is null for a week that no chain of shared kinds connects to the earliest, as there is nothing to compare.

    The equations are solved in one process, in memory that grows with the square of their number. So adverts from over
    ``max_weeks`` different weeks, by default some sixty years' worth, are refused with a :class:`ValueError`.
    """
    with stored(_build_normal_equations(adverts)) as per_week:
        if (weeks := per_week.count()) > max_weeks:
            raise ValueError(
                f"The adverts were posted in {weeks} different weeks; max_weeks is {max_weeks}"
            )
        equations = sorted(per_week.collect())
    places = {equation.week_start: place for place, equation in enumerate(equations)}
    overlap = np.zeros((len(places), len(places)))
    for place, equation in enumerate(equations):
        for week, shared in equation.overlaps:
            overlap[place, places[week]] = shared

    effects = (
        _solve_week_effects(
            overlap, np.array([equation.excess for equation in equations])
        )
        if equations
        else {}
    )
    rows = (
        (
            equation.week_start,
            equation.listings,
            100 * np.exp(effects[place]) if place in effects else None,
        )
        for place, equation in enumerate(equations)
    )
    return create_local_df(adverts.sparkSession, rows, _SCHEMA)


def _build_normal_equations(adverts: DataFrame) -> DataFrame:
    """Per week: its log prices' ``excess`` over their kinds' means, and how much it overlaps each week in kinds.

    Adverts are first reduced to one cell per kind and week, so every list here has at most one entry per week.
    """
    kinds = (
        adverts.where("posted_at IS NOT NULL")
        .groupBy(*VEHICLE_KEY_COLUMNS, week_start("posted_at").alias("week_start"))
        .agg(count("*").alias("rows"), F.sum(ln("price_usd")).alias("logs"))
        .groupBy(*VEHICLE_KEY_COLUMNS)
        .agg(
            F.sum("rows").alias("kind_rows"),
            (F.sum("logs") / F.sum("rows")).alias("kind_mean"),
            collect_list(struct("week_start", "rows", "logs")).alias("cells"),
        )
    )
    rows, other = col("rows"), col("other")
    is_own_cell = col("week_start") == other.week_start
    terms = (
        kinds.select("*", inline("cells"))
        .withColumn("other", explode("cells"))
        .groupBy("week_start", other.week_start.alias("other_week"))
        .agg(
            F.sum(rows / col("kind_rows") * other.rows).alias("shared"),
            sum_if(is_own_cell, rows).alias("listings"),
            sum_if(is_own_cell, col("logs") - rows * col("kind_mean")).alias("excess"),
        )
    )
    return terms.groupBy("week_start").agg(
        F.sum("listings").alias("listings"),
        F.sum("excess").alias("excess"),
        collect_list(struct("other_week", "shared")).alias("overlaps"),
    )


def _solve_week_effects(overlap: np.ndarray, excess: np.ndarray) -> dict[int, float]:
    """The effects, relative to the first week, of the weeks that are connected to it."""
    reached = frontier = np.arange(len(overlap)) == 0
    while frontier.any():
        frontier = overlap[frontier].any(axis=0) & ~reached
        reached = reached | frontier
    free = np.flatnonzero(reached)[1:]
    system = np.diag(overlap.sum(axis=1)) - overlap
    return {
        0: 0.0,
        **dict(
            zip(
                free,
                np.linalg.solve(system[np.ix_(free, free)], excess[free]),
                strict=True,
            )
        ),
    }
