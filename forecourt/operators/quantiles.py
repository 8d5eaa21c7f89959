"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold every distinct value of a group in one task's memory. These functions
count each value first and then compute its rank with a sliced running sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, when, zeroifnull

from forecourt.functions.expressions import as_double
from forecourt.operators.ordered import SlicedOrder, magnitude_slice


def ranked_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct values with ``count``, zero-based ``first_rank`` and the group's ``rank_count``.

    Nulls are counted but do not occupy ranks.
    """
    counts = df.groupBy(*keys, column).count()
    weight = when(isnotnull(column), col("count"))
    running = SlicedOrder(
        keys, [column], magnitude_slice(counts, column)
    ).with_running_sums(counts, ranks=weight)
    ranked = running.withColumns(
        {"first_rank": zeroifnull("ranks_before"), "rank_count": col("ranks_overall")}
    )
    return ranked.drop("ranks_before", "ranks_overall")


def quantile(column: str, probability: float) -> Column:
    """Aggregate :func:`ranked_values` output to a quantile, interpolating linearly between the two nearest ranks."""
    position = (col("rank_count") - 1) * probability
    low, high = (
        as_double(_value_at_rank(column, rank))
        for rank in (floor(position), ceil(position))
    )
    return low + (high - low) * (F.max(position) % 1)


def discrete_percentile(column: str, percent: int) -> Column:
    """Aggregate :func:`ranked_values` output to the smallest value whose cumulative percentage reaches ``percent``."""
    return F.max(
        when(col("first_rank") * 100 < col("rank_count") * percent, col(column))
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, **probabilities: float
) -> DataFrame:
    """Return one row per group with the named quantiles of its non-null values.

    ``value_count`` and ``value_mean`` are computed in the same pass. Groups with no non-null values are omitted.
    """
    groups = ranked_values(df.where(isnotnull(column)), keys, column).groupBy(*keys)
    return groups.agg(
        F.sum("count").alias("value_count"),
        (F.sum(as_double(column) * col("count")) / F.sum("count")).alias("value_mean"),
        *(
            quantile(column, probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def _value_at_rank(column: str, rank: Column) -> Column:
    return F.max(when(col("first_rank") <= rank, col(column)))
