"""Incremental join of sale notices to the advert versions posted shortly before the sale.

Either side can arrive first and be arbitrarily late, so a stream-stream join could never evict state, and would
process each advert in a single task. Instead, both sides are stored as narrow Parquet rows, partitioned into *periods*
the length of the match window and sorted by advert. A micro-batch reads only its own and adjacent periods, and within
those only the key ranges that contain its adverts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, floor, lit
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.dates import DAY_MICROS, SECOND_MICROS
from forecourt.operators.cleaning import curate
from forecourt.operators.joins import ROWS_PER_TILE, lookup, tiled_join
from forecourt.operators.versions import sales
from forecourt.rules import Rules
from forecourt.scratch import stored
from forecourt.sinks.deltas import DeltaTable
from forecourt.sinks.folders import add_batch, read_folder
from forecourt.streaming.runner import start_stream

_EVENT_SCHEMA = "is_sale boolean, event_id bigint, listing_id bigint, micros bigint, price_usd float, period bigint"
_MATCH_SCHEMA = "removal_id bigint, record_id bigint, listing_id bigint, price_usd float, seconds_to_sale bigint"


def start_sale_matches(
    raw: DataFrame,
    removals: DataFrame,
    folder: str,
    rules: Rules,
    every: str | None = None,
    days: int = 30,
) -> StreamingQuery:
    """Append each match once, in the batch where its second side arrives. ``days`` must not change across restarts."""
    window_micros = days * DAY_MICROS

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = event_table(batch_df.sparkSession, folder)
        if batch_id <= events.notes().get("batch", -1):
            return
        with stored(batch_df.distinct()) as incoming_df, stored(
            events_in_match_window(events, incoming_df)
        ) as old_df:
            new_df = incoming_df.join(old_df, ["is_sale", "event_id"], "anti")
            add_batch(
                new_matches(old_df, new_df, window_micros),
                f"{folder}/matches",
                batch_id,
            )
            events.append(new_df, batch=batch_id)

    return start_stream(
        sale_events(curate(raw, rules), removals, window_micros),
        folder,
        write_batch,
        every=every,
    )


def read_sale_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all matches written so far."""
    return read_folder(spark, f"{folder}/matches", _MATCH_SCHEMA)


def sale_events(
    curated_df: DataFrame, removals: DataFrame, window_micros: int
) -> DataFrame:
    """Union timestamped advert versions and sales into a common event schema."""
    versions_df = curated_df.where("posted_at IS NOT NULL").selectExpr(
        "false AS is_sale",
        "record_id AS event_id",
        "listing_id",
        "unix_micros(posted_at) AS micros",
        "price_usd",
    )
    sales_df = sales(removals).selectExpr(
        "true", "removal_id", "listing_id", "unix_micros(removed_at)", "float(NULL)"
    )
    return versions_df.union(sales_df).withColumn(
        "period", expr(f"(micros - pmod(micros, {window_micros})) DIV {window_micros}")
    )


def event_table(spark: SparkSession, folder: str) -> DeltaTable:
    """Return the table of deduplicated events from all committed batches."""
    return DeltaTable(spark, f"{folder}/events", _EVENT_SCHEMA, partitions=("period",))


def events_in_match_window(events: DeltaTable, incoming_df: DataFrame) -> DataFrame:
    """Return the stored events that the materialized batch ``incoming_df`` could match or duplicate."""
    periods = explode(expr("array(period, period + if(is_sale, -1, 1))")).alias(
        "period"
    )
    join_keys_df = incoming_df.select("listing_id", periods).distinct()
    periods_to_scan = [
        period for (period,) in incoming_df.select(periods).distinct().collect()
    ]
    return lookup(
        events.near(incoming_df).where(col("period").isin(periods_to_scan)),
        join_keys_df,
        ["listing_id", "period"],
        "semi",
    )


def new_matches(
    old_df: DataFrame,
    new_df: DataFrame,
    window_micros: int,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return matches involving a new event, by joining new sales to all versions and old sales to new versions.

    A sale is joined only to versions in the same or the previous period, however long the advert's history is.
    """
    events_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    sales_df = events_df.where("is_sale").selectExpr(
        "listing_id",
        "explode(array(period - 1, period)) AS period",
        "is_new AS sale_is_new",
        "event_id AS removal_id",
        "micros AS sold_micros",
    )
    versions_df = events_df.where("NOT is_sale").selectExpr(
        "listing_id",
        "period",
        "explode(if(is_new, array(true, false), array(true))) AS sale_is_new",
        "event_id AS record_id",
        "micros",
        "price_usd",
    )
    micros_to_sale = col("sold_micros") - col("micros")
    seconds_to_sale = floor(micros_to_sale / SECOND_MICROS).alias("seconds_to_sale")
    pairs_df = tiled_join(
        sales_df, versions_df, ["listing_id", "period", "sale_is_new"], rows_per_tile
    )
    return pairs_df.where(micros_to_sale.between(0, window_micros)).select(
        "removal_id", "record_id", "listing_id", "price_usd", seconds_to_sale
    )
