"""Feed monitoring: daily quality gate results, per-seller drop rate spikes, price drift and late arrivals."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    ln,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    window,
    zeroifnull,
)

from forecourt.functions.dates import (
    DAY_SECONDS,
    run_date,
    seconds_between,
    utc_date,
    week_start,
)
from forecourt.functions.expressions import sum_if
from forecourt.operators.cleaning import (
    has_unrealistic_year,
    is_usable,
    with_cleaned_columns,
)
from forecourt.operators.gates import QualityGates, first_failure, max_check_value
from forecourt.operators.ordered import SlicedOrder, time_slice
from forecourt.operators.quantiles import discrete_percentile, ranked_values
from forecourt.operators.versions import is_before
from forecourt.rules import Rules


def daily_gate_history(raw: DataFrame, rules: Rules) -> DataFrame:
    """Replay the raw and clean quality gates for each daily batch to show which runs would have failed and why."""
    gates = QualityGates(rules)
    missing_rates = gates.missing_rates("raw_null_rate")
    null_rates = gates.null_rates("clean_null_rate")
    year_valid = gates.year_valid()
    year_range = gates.year_range()
    failure = first_failure(
        [gates.min_rows(), *missing_rates, year_valid, *null_rates, year_range]
    )
    batches = with_cleaned_columns(raw).groupBy(run_date("landed_at").alias("run_date"))
    return batches.agg(
        gates.row_count.alias("row_count"),
        max_check_value(missing_rates).alias("worst_missing_rate"),
        year_valid.value.alias("year_valid_ratio"),
        max_check_value(null_rates).alias("worst_null_rate"),
        year_range.value.alias("bad_year_share"),
        failure.check_name.alias("failed_check"),
    )


def seller_loss_spikes(
    cleaned: DataFrame,
    rules: Rules,
    lookback_days: int = 14,
    min_rows: int = 5,
    min_score: float = 3.0,
) -> DataFrame:
    """Find daily batches in which the filters drop a much larger share of a seller's rows than in the preceding days.

    A single seller's broken export barely affects the batch-level gates. ``score`` is the increase in the drop rate
    in standard errors, from a two-proportion z-test that requires ``min_rows`` in both samples. The window processes
    one row per seller and day.
    """
    batches = cleaned.where("seller_id IS NOT NULL").groupBy(
        "seller_id", run_date("landed_at").alias("run_date")
    )
    daily_counts = batches.agg(
        count("*").alias("row_count"), count_if(~is_usable(rules)).alias("lost_rows")
    )

    lookback = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("run_date"))
        .rangeBetween(-lookback_days, -1)
    )
    total = col("row_count")
    dropped = col("lost_rows")
    prior_total = F.sum(total).over(lookback)
    prior_dropped = F.sum(dropped).over(lookback)
    prior_rate = prior_dropped / prior_total
    pooled_rate = (dropped + prior_dropped) / (total + prior_total)
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / total + 1 / prior_total))
    z_score = when(
        (total >= min_rows) & (prior_total >= min_rows),
        try_divide(dropped / total - prior_rate, std_error),
    )
    return daily_counts.withColumns(
        {"usual_share": prior_rate, "score": z_score}
    ).where(col("score") > min_score)


def gate_windows(
    cleaned: DataFrame, rules: Rules, duration: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Evaluate the clean quality gates over a sliding window on ``posted_at``. Supports batch and streaming input."""
    gates = QualityGates(rules)
    null_rates = gates.null_rates()
    year_range = gates.year_range("unrealistic")
    # Streaming queries cannot evaluate the current time inside an aggregate.
    flagged = cleaned.withColumn("unrealistic", has_unrealistic_year(rules))
    windows = flagged.groupBy(
        window("posted_at", duration, slide).start.alias("window_start")
    )
    return windows.agg(
        gates.row_count.alias("row_count"),
        max_check_value(null_rates).alias("worst_null_rate"),
        year_range.value.alias("bad_year_share"),
        first_failure([gates.min_rows(), *null_rates, year_range]).check_name.alias(
            "failed_check"
        ),
    )


def price_drift(
    curated: DataFrame,
    baseline_end: datetime,
    band_width: float = 5000,
    num_bands: int = 11,
    threshold: float = 0.1,
) -> DataFrame:
    """Compute each landing week's population stability index (PSI) against prices landed before ``baseline_end``.

    Add-one smoothing prevents an empty band from making the index infinite. The windows process one row per week
    and band.
    """
    band = least(floor(col("price_usd") / float(band_width)), lit(num_bands - 1))
    counts = struct(
        count("*").alias("week"),
        count_if(is_before("landed_at", baseline_end)).alias("baseline"),
    )
    histograms = (
        curated.groupBy(week_start("landed_at").alias("week_start"), band.alias("band"))
        .agg(counts.alias("counts"))
        .groupBy("week_start")
        .agg(map_from_entries(collect_list(struct("band", "counts"))).alias("counts"))
        .withColumn("band", explode(sequence(lit(0), lit(num_bands - 1))))
        .withColumn("counts", try_element_at("counts", col("band").cast("bigint")))
    )
    week_count = zeroifnull("counts.week")
    baseline_count = zeroifnull("counts.baseline")
    week_share = (week_count + 1) / (
        F.sum(week_count).over(Window.partitionBy("week_start")) + num_bands
    )
    baseline_total = F.sum(baseline_count).over(Window.partitionBy())
    baseline_share = (F.sum(baseline_count).over(Window.partitionBy("band")) + 1) / (
        baseline_total + num_bands
    )
    return (
        histograms.withColumn(
            "shift", (week_share - baseline_share) * ln(week_share / baseline_share)
        )
        .groupBy("week_start")
        .agg(
            F.sum(week_count).alias("row_count"),
            F.sum("shift").alias("stability_index"),
        )
        .withColumn("drifted", col("stability_index") > threshold)
    )


def late_arrivals(raw: DataFrame, late_after_seconds: int = DAY_SECONDS) -> DataFrame:
    """Summarize late and out-of-order arrivals per landing day, to help choose a safe watermark.

    A row is out of order if a later version of its listing has already landed. Rows with the same ``landed_at`` are
    sorted by ``posted_at``, so they never count as out of order relative to each other.
    """
    landed_date = utc_date("landed_at").alias("landed_date")
    delay = col("delay")
    delays = raw.select(
        landed_date, seconds_between("posted_at", "landed_at").alias("delay")
    )
    by_day = ranked_values(delays, ["landed_date"], "delay").groupBy("landed_date")
    delay_stats = by_day.agg(
        F.sum("count").alias("row_count"),
        sum_if(delay.isNull(), "count").alias("untimed_rows"),
        sum_if(delay < 0, "count").alias("early_rows"),
        sum_if(delay > late_after_seconds, "count").alias("late_rows"),
        discrete_percentile("delay", 95).alias("p95_delay"),
    )

    arrivals = raw.groupBy("listing_id", "landed_at", "posted_at").count()
    by_landing = SlicedOrder(
        ["listing_id"], ["landed_at", "posted_at"], time_slice(arrivals, "landed_at")
    )
    out_of_order_counts = (
        by_landing.with_running_maxima(arrivals, newest="posted_at")
        .groupBy(landed_date)
        .agg(
            sum_if(col("newest_before") > col("posted_at"), "count").alias(
                "out_of_order_rows"
            )
        )
    )
    return delay_stats.join(out_of_order_counts, "landed_date").select(
        "landed_date",
        "row_count",
        "untimed_rows",
        "early_rows",
        "late_rows",
        "out_of_order_rows",
        "p95_delay",
    )
