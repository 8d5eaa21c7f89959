"""Data quality profiling of raw listings by column, format, seller, filter and orphan id."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    make_date,
    posexplode,
    when,
)

from forecourt.columns import (
    CRITICAL_FIELDS,
    FIELDS,
    VEHICLE_KEY_COLUMNS,
    NUMERIC_FIELDS,
    RAW_COLUMNS,
    Field,
)
from forecourt.functions.expressions import sum_columns, first_matching_key, sum_if
from forecourt.functions.text import is_missing, is_padded, shape
from forecourt.operators.cleaning import (
    clean_value,
    drop_reasons,
    is_usable,
    parse_watermark,
    with_cleaned_columns,
)
from forecourt.operators.ordered import with_count_ranks
from forecourt.rules import Rules
from forecourt.sources.literals import create_local_df


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each raw column: null, missing, unparseable, padded and distinct value counts, and maximum length."""
    # A zero-count row per column ensures all eight appear in the profile, even for an empty table.
    zero_counts = create_local_df(
        raw.sparkSession,
        [(name, 0) for name in RAW_COLUMNS],
        "column_name string, count bigint",
    )
    value_counts = _distinct_texts(raw, FIELDS).unionByName(
        zero_counts, allowMissingColumns=True
    )
    missing = col("missing")
    by_column = value_counts.withColumn("missing", is_missing("text")).groupBy(
        "column_name"
    )
    return by_column.agg(
        F.sum("count").alias("row_count"),
        sum_if(isnull("text"), "count").alias("null_count"),
        sum_if(missing, "count").alias("missing_count"),
        sum_if(~missing & ~col("parsed"), "count").alias("unparsed_count"),
        sum_if(is_padded("text"), "count").alias("padded_count"),
        count("text").alias("distinct_count"),
        F.max(length("text")).alias("max_length"),
    )


def value_shapes(raw: DataFrame) -> DataFrame:
    """Count the total and successfully parsed values for each text format in the numeric fields."""
    value_counts = _distinct_texts(raw, NUMERIC_FIELDS).where("text IS NOT NULL")
    return value_counts.groupBy("column_name", shape("text").alias("shape")).agg(
        F.sum("count").alias("row_count"),
        sum_if(col("parsed"), "count").alias("parsed_count"),
        F.min("text").alias("example"),
    )


def duplicate_keys(cleaned: DataFrame) -> DataFrame:
    """Break down the duplicate warning by vehicle key, counting rows beyond the first as ``surplus_rows``."""
    return cleaned.groupBy(*VEHICLE_KEY_COLUMNS).agg(
        count("*").alias("row_count"),
        (count("*") - 1).alias("surplus_rows"),
        count_distinct("listing_id").alias("listing_count"),
    )


def seller_scorecard(raw: DataFrame, sellers: DataFrame, rules: Rules) -> DataFrame:
    """Rank sellers by the number of rows dropped by the filters, to prioritize whom to contact."""
    row_count = count("*")
    valid_count = count_if(is_usable(rules))
    missing_count = sum_columns(
        count_if(is_missing(field.raw)) for field in CRITICAL_FIELDS
    )
    by_seller = with_cleaned_columns(raw).groupBy("seller_id")
    seller_stats = by_seller.agg(
        row_count.alias("row_count"),
        (row_count - valid_count).alias("lost_rows"),
        (valid_count / row_count).alias("kept_share"),
        (missing_count / (row_count * len(CRITICAL_FIELDS))).alias("missing_share"),
    )
    ranked = with_count_ranks(seller_stats, "lost_rows").withColumnRenamed(
        "count_rank", "loss_rank"
    )
    return ranked.join(sellers, "seller_id", "left").select(
        "seller_id",
        "seller_name",
        "row_count",
        "lost_rows",
        "kept_share",
        "missing_share",
        "loss_rank",
    )


def row_loss_funnel(
    cleaned: DataFrame, rules: Rules, watermark: str | None = None
) -> DataFrame:
    """Count the rows dropped by each successive filter, ending with the listing date watermark, in a single scan."""
    stages = {
        reason.removeprefix("null_"): condition
        for reason, condition in drop_reasons(rules).items()
    }
    stages["watermark"] = make_date("year", lit(1), lit(1)) < lit(
        parse_watermark(watermark)
    )
    drop_stage = first_matching_key(dict(enumerate(stages.values(), 1))).otherwise(
        len(stages) + 1
    )

    remaining_counts = array(
        *(count_if(col("exit_no") > stage_no) for stage_no in range(len(stages) + 1))
    )
    totals = cleaned.select(drop_stage.alias("exit_no")).agg(
        remaining_counts.alias("survivors")
    )
    return totals.select(
        "survivors", posexplode(lit(list(stages))).alias("place", "stage")
    ).selectExpr(
        "place + 1 AS stage_no",
        "stage",
        "survivors[place] AS rows_in",
        "survivors[place] - survivors[place + 1] AS rows_dropped",
        "survivors[place + 1] AS rows_out",
    )


def find_orphan_ids(
    sources: Mapping[str, DataFrame], known_ids: DataFrame
) -> DataFrame:
    """Return ids missing from the single-column ``known_ids``, with their row count and earliest landing time.

    ``sources`` maps names of the form ``table.column`` to the DataFrame that contains the column.
    """
    references = (
        table.select(lit(name), name.rpartition(".")[2], "landed_at").toDF(
            "source_column", "unknown_id", "landed_at"
        )
        for name, table in sources.items()
    )
    id_counts = (
        reduce(DataFrame.union, references)
        .where("unknown_id IS NOT NULL")
        .groupBy("source_column", "unknown_id")
        .agg(count("*").alias("row_count"), F.min("landed_at").alias("first_landed_at"))
    )
    # An anti join would be pushed below the aggregation, so a hot key would be joined once per row instead of once.
    joined = id_counts.join(
        known_ids.toDF("known_id").distinct(),
        col("unknown_id") == col("known_id"),
        "left",
    )
    return joined.where("known_id IS NULL").drop("known_id")


def _distinct_texts(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each field's distinct ``text`` values with their ``count``, so each value is evaluated only once."""
    unpivoted = raw.unpivot([], [field.raw for field in fields], "column_name", "text")
    parsed = (
        when(col("column_name") == field.raw, clean_value(field, "text").isNotNull())
        for field in fields
    )
    return (
        unpivoted.groupBy("column_name", "text")
        .count()
        .withColumn("parsed", coalesce(*parsed))
    )
