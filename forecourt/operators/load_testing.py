"""Generate scaled-up, skewed datasets from real adverts to load test downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, rand, sequence, stack, when

from forecourt.functions.expressions import as_double
from forecourt.functions.sampling import binomial_quantile, keyed_uniform

# Load test defaults: the replication factor and the fraction of copies reassigned to the hot make.
STRESS_FACTOR = 2000
HOT_SHARE = 0.8
SEED = 42


def replicate(df: DataFrame, factor: int) -> DataFrame:
    """Replicate each row ``factor`` times with a 0-based ``copy_no``, without a join or shuffle."""
    _require_positive(factor)
    return df.withColumn("copy_no", explode(sequence(lit(0), lit(factor - 1))))


def force_skew(
    copies: DataFrame, hot_make: str, share: float = HOT_SHARE, seed: int = SEED
) -> DataFrame:
    """Reassign each copy from :func:`replicate` to ``hot_make`` with probability ``share``.

    Sampling is keyed on ``record_id`` and ``copy_no``, so it is deterministic regardless of partitioning or retries.
    """
    is_reassigned = keyed_uniform(seed, "record_id", "copy_no") < share
    return copies.withColumn(
        "car_make", when(is_reassigned, hot_make).otherwise(col("car_make"))
    )


def skewed_copy_counts(
    df: DataFrame,
    hot_make: str,
    factor: int = STRESS_FACTOR,
    share: float = HOT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Simulate :func:`replicate` and :func:`force_skew`, keeping identical copies as one row with a ``copies`` count.

    The number of a row's copies reassigned to the hot make is binomially distributed, so one random draw per row
    replaces one per copy. The result has exactly the same distribution, and its cost does not grow with the factor.

    Draws are stable across task retries. Rows read directly from a scan are sampled in storage order. Feed records
    may come out of a shuffle in any order, so their draws are keyed on ``file_id`` and ``record_no``.
    """
    _require_positive(factor)
    is_feed = {"file_id", "record_no"} <= set(df.columns)
    with_draw = df.withColumn(
        "_draw", keyed_uniform(seed, "file_id", "record_no") if is_feed else rand(seed)
    )
    with_hot_count = with_draw.withColumn(
        "_moved", binomial_quantile(col("_draw"), factor, share)
    )
    counts = stack(lit(2), "_own_make", factor - col("_moved"), lit(hot_make), "_moved")
    stacked = with_hot_count.withColumnRenamed("car_make", "_own_make").select(
        "*", counts.alias("car_make", "copies")
    )
    return stacked.where("copies > 0").drop("_own_make", "_draw", "_moved")


def with_price_scores(cleaned: DataFrame, num_scores: int = 5) -> DataFrame:
    """Add ``derived_0``, ``derived_1`` and so on, where ``derived_i`` is ``price * i + mileage`` as a double."""
    price = as_double("price_usd")
    mileage = as_double("mileage_km")
    return cleaned.withColumns(
        {f"derived_{weight}": price * weight + mileage for weight in range(num_scores)}
    )


def _require_positive(factor: int) -> None:
    if factor < 1:
        raise ValueError(f"The factor must be at least 1, got {factor}")
