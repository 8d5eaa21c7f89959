"""A continuously updated list of adverts whose asking price has dropped since they were first posted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.expressions import as_double, first_matching_key
from forecourt.operators.cleaning import curate
from forecourt.rules import Rules
from forecourt.scratch import stored
from forecourt.sinks.deltas import DeltaTable
from forecourt.sinks.folders import add_batch, read_folder
from forecourt.streaming.runner import start_stream

_PRICE_STATE_COLUMNS = ("first_price", "last_price", "last_posted_at")
_CHANGE_SCHEMA = "listing_id bigint, first_price float, last_price float, last_posted_at timestamp, change string, batch bigint"


def start_price_cuts(
    raw: DataFrame,
    folder: str,
    rules: Rules,
    every: str | None = None,
    min_cut_percent: int = 10,
) -> StreamingQuery:
    """Publish a changelog of the price cut list, marking each advert as ``added``, ``updated`` or ``withdrawn``.

    The state holds each advert's earliest and latest version, and a late-arriving row can replace either.
    """

    def is_price_cut(from_column: str, to_column: str) -> Column:
        return 100 * as_double(to_column) <= (100 - min_cut_percent) * as_double(
            from_column
        )

    def publish_changes(batch_df: DataFrame, batch_id: int) -> None:
        entries = _entries(batch_df.sparkSession, folder)
        # Materialize replayed batches too, because evaluating a batch is what updates the state store.
        with stored(batch_df) as updates_df:
            if batch_id > entries.notes().get("batch", -1):
                add_batch(
                    _detect_changes(entries.matching(updates_df), updates_df),
                    f"{folder}/changes",
                    batch_id,
                )
                entries.append(
                    read_changes(batch_df.sparkSession, folder, batch_id),
                    batch=batch_id,
                )

    version = struct("posted_at", "record_id", "price_usd")
    by_listing = curate(raw.where("posted_at IS NOT NULL"), rules).groupBy("listing_id")
    prices_df = by_listing.agg(
        F.min(version).price_usd.alias("first_price"),
        F.max(version).price_usd.alias("last_price"),
        F.max(version).posted_at.alias("last_posted_at"),
        F.max("price_usd").alias("highest_price"),
        F.min("price_usd").alias("lowest_price"),
    )
    # Filter early: most adverts have too narrow a price range to be on the list now or to have been on it before.
    candidates_df = prices_df.where(is_price_cut("highest_price", "lowest_price"))
    flagged_df = candidates_df.select(
        "listing_id",
        *_PRICE_STATE_COLUMNS,
        is_price_cut("first_price", "last_price").alias("is_cut"),
    )
    return start_stream(flagged_df, folder, publish_changes, "update", every)


def read_changes(
    spark: SparkSession, folder: str, batch_id: int | None = None
) -> DataFrame:
    """Read the changelog, optionally for a single batch. The ``batch`` column records where each change originated."""
    return read_folder(spark, f"{folder}/changes", _CHANGE_SCHEMA, batch_id)


def read_price_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current price cut list."""
    active_df = (
        _entries(spark, folder)
        .read()
        .where("change <> 'withdrawn'")
        .select("listing_id", *_PRICE_STATE_COLUMNS)
    )
    return active_df.withColumn(
        "cut_share", 1 - as_double("last_price") / as_double("first_price")
    )


def _entries(spark: SparkSession, folder: str) -> DeltaTable:
    """Return the table holding the latest change for every advert that has ever been on the list."""

    def get_latest_changes(changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.groupBy("listing_id")
            .agg(max_by(struct("*"), "batch").alias("last"))
            .select("last.*")
        )

    return DeltaTable(spark, f"{folder}/list", _CHANGE_SCHEMA, get_latest_changes)


def _detect_changes(entries_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the adverts in ``updates_df`` whose list entry changes, along with the change type."""
    active_df = entries_df.where("change <> 'withdrawn'").select(
        "listing_id", struct(*_PRICE_STATE_COLUMNS).alias("listed")
    )
    is_cut = col("is_cut")
    was_listed = isnotnull("listed")
    change_type = first_matching_key(
        {
            "added": is_cut & ~was_listed,
            "withdrawn": ~is_cut & was_listed,
            "updated": is_cut & (struct(*_PRICE_STATE_COLUMNS) != col("listed")),
        }
    )
    classified_df = updates_df.join(active_df, "listing_id", "left").select(
        "listing_id", *_PRICE_STATE_COLUMNS, change_type.alias("change")
    )
    return classified_df.where("change IS NOT NULL")
