"""Low-cost approximate metrics computed from fixed-size sketches or a random sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    element_at,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    least,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    sqrt,
    try_divide,
    when,
)

from forecourt.columns import CRITICAL_FIELDS, VEHICLE_KEY_COLUMNS
from forecourt.functions.dates import utc_date
from forecourt.functions.hashing import hash_key
from forecourt.operators.gates import QualityGates, verdicts
from forecourt.rules import Rules

# Sketches are pre-merged in this many buckets before the final merge, so no single task receives every task's sketch.
_MERGE_BUCKETS = 256


def approx_duplicate_count(cleaned: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the counts behind the duplicate warning, per landing date and cumulatively, to within about 1%.

    Each day is aggregated into one HyperLogLog sketch, and a running window merges the daily sketches.
    """
    hashed = cleaned.select(
        utc_date("landed_at").alias("landed_date"),
        hash_key(*VEHICLE_KEY_COLUMNS).alias("key"),
    )
    daily_sketches = hashed.groupBy("landed_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("key", precision_bits).alias("keys"),
    )
    window = Window.orderBy("landed_date")
    cumulative = daily_sketches.withColumns(
        {
            "rows_so_far": F.sum("row_count").over(window),
            "keys_so_far": hll_union_agg("keys").over(window),
        }
    )
    estimates = cumulative.select(
        "landed_date",
        "row_count",
        "rows_so_far",
        least(hll_sketch_estimate("keys"), "row_count").alias("distinct_keys"),
        least(hll_sketch_estimate("keys_so_far"), "rows_so_far").alias(
            "distinct_so_far"
        ),
    )
    return estimates.withColumn(
        "duplicate_rows", col("row_count") - col("distinct_keys")
    )


def approx_price_quantiles(cleaned: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p05, p50 and p95 prices per make, with a relative rank error of at most ``1 / accuracy``."""
    make_stats = cleaned.groupBy("car_make").agg(
        count("price_usd").alias("priced_rows"),
        percentile_approx("price_usd", [0.05, 0.5, 0.95], accuracy).alias("prices"),
    )
    quantiles = ("prices[0] AS p05", "prices[1] AS p50", "prices[2] AS p95")
    return make_stats.where("priced_rows > 0").selectExpr(
        "car_make", "priced_rows", *quantiles
    )


def approx_frequent_models(cleaned: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find make and model spellings in at least a ``min_support`` fraction of rows, using a frequent-items sketch.

    The sketch is sized for an error of at most a quarter of ``min_support``, and the reporting threshold is three
    quarters of it. Every pair above ``min_support`` is therefore returned, and none below half of it.
    """
    max_items_tracked = lit(int(16 / min_support))
    # The sketch takes one string per row. Either name may contain any character, so length-prefix the make.
    pairs = cleaned.where("car_make IS NOT NULL AND model_name IS NOT NULL").select(
        (spark_partition_id() % _MERGE_BUCKETS).alias("lane"),
        concat(length("car_make"), lit(":"), "car_make", "model_name").alias("pair"),
    )
    partial_sketches = pairs.groupBy("lane").agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", "pair", max_items_tracked).alias(
            "sketch"
        ),
    )
    # Group by a constant so that empty input yields no rows: a sketch combined from no inputs cannot be read.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
    )
    return (
        merged.select(
            "total_rows",
            inline(call_function("approx_top_k_estimate", "sketch", max_items_tracked)),
        )
        .where(col("count") >= 0.75 * min_support * col("total_rows"))
        .withColumn("parts", split("item", ":", 2))
        .selectExpr(
            "left(parts[1], int(parts[0])) AS car_make",
            "substr(parts[1], int(parts[0]) + 1) AS model_name",
            "count AS estimated_rows",
            "total_rows",
        )
    )


def sampled_gate_estimate(
    raw: DataFrame, rules: Rules, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate the raw-data quality gate results from a random sample.

    The ``margin`` is at least six standard errors. An estimate within that margin of its threshold is ``unsure``.
    """
    gates = QualityGates(rules)
    sample = raw.sample(fraction=fraction, seed=seed)
    gate_results = sample.agg(
        gates.row_count.alias("sample_rows"),
        verdicts(gates.on_raw_values()).alias("verdicts"),
    )
    metric_names = lit([*(field.raw for field in CRITICAL_FIELDS), "year_valid"])
    margin = try_divide(lit(3), sqrt("sample_rows"))
    is_conclusive = F.abs(col("value") - col("threshold")) > margin
    return gate_results.select("sample_rows", inline_outer("verdicts")).select(
        element_at(metric_names, col("check_no")).alias("metric"),
        "sample_rows",
        col("value").alias("estimate"),
        margin.alias("margin"),
        when(is_conclusive & col("passed"), "pass")
        .when(is_conclusive, "fail")
        .otherwise("unsure")
        .alias("verdict"),
    )
