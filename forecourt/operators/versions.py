"""Listing version history: latest version, active status and price changes.

Versions are ordered by ``posted_at`` (nulls first), then ``record_id``. The latest is selected with an aggregate
instead of a window, so each task reduces a listing to one row before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from forecourt.columns import CLEAN_COLUMNS, CRITICAL_COLUMNS
from forecourt.functions.expressions import ColumnOrName, concat_matching_keys
from forecourt.functions.text import empty_to_null, strip_lower
from forecourt.operators.ordered import SlicedOrder, time_slice
from forecourt.rules import as_utc

VERSION_COLUMNS = ("record_id", "seller_id", "posted_at", *CLEAN_COLUMNS)
LIVE_COLUMNS = ("record_id", "seller_id", "posted_at", *CRITICAL_COLUMNS)

# Per-listing state: the latest version and the latest removal time. Either may be null.
STATE_SCHEMA = (
    "listing_id bigint, record_id bigint, seller_id bigint, posted_at timestamp, car_make string, model_name string, "
    "year int, price_usd float, mileage_km float, removed_at timestamp"
)


def is_before(timestamp_col: str, cutoff: datetime) -> Column:
    """Return whether a timestamp column is strictly before ``cutoff``."""
    return col(timestamp_col) < lit(as_utc(cutoff))


def landed_between(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows with ``landed_at`` in ``[start, end)``. None leaves that side unbounded."""
    if start:
        df = df.where(~is_before("landed_at", start))
    if end:
        df = df.where(is_before("landed_at", end))
    return df


def latest_value(column: ColumnOrName) -> Column:
    """Return an aggregate expression for the column's value in the latest version."""
    return max_by(column, struct("posted_at", "record_id"))


def latest_versions(
    curated: DataFrame, columns: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Return ``listing_id`` and the given columns from the latest version of each listing."""
    latest = curated.groupBy("listing_id").agg(
        latest_value(struct(*columns)).alias("newest")
    )
    return latest.select("listing_id", "newest.*")


def sales(removals: DataFrame) -> DataFrame:
    """Filter to removals with reason ``sold`` and a non-null ``removed_at``."""
    return removals.where(isnotnull("removed_at") & (strip_lower("reason") == "sold"))


def advert_events(curated: DataFrame, removals: DataFrame | None = None) -> DataFrame:
    """Union versions and timestamped removals into events with :data:`STATE_SCHEMA` plus ``landed_at``."""
    version_events = curated.selectExpr(
        "listing_id", *LIVE_COLUMNS, "timestamp(NULL) AS removed_at", "landed_at"
    )
    if removals is None:
        return version_events
    removal_events = removals.where("removed_at IS NOT NULL").select(
        "listing_id", "removed_at", "landed_at"
    )
    return version_events.unionByName(removal_events, allowMissingColumns=True)


def advert_states(events: DataFrame) -> DataFrame:
    """Aggregate events, or a mix of states and events, into one state row per listing.

    The latest version and removal time are both maxima, so the result is unaffected by event order, batch boundaries
    or duplicates. This makes it safe to merge late or replayed batches.
    """
    states = events.groupBy("listing_id").agg(
        latest_value(struct(*LIVE_COLUMNS)).alias("version"),
        F.max("removed_at").alias("removed_at"),
    )
    return states.select("listing_id", "version.*", "removed_at")


def live_adverts(states: DataFrame) -> DataFrame:
    """Return the latest version of each listing that has not been removed since that version was posted."""
    return states.where(_is_live(struct(*LIVE_COLUMNS), col("removed_at"))).select(
        "listing_id", *LIVE_COLUMNS
    )


def snapshot_diff(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the active listings ``added``, ``removed`` or ``changed`` by events that landed at or after ``cutoff``.

    Both snapshots are computed in a single aggregation to avoid a join.
    """

    def build_snapshot(in_snapshot: Column) -> Column:
        # Structs compare field by field, so the maximum is the latest version.
        version = F.max(
            when(
                in_snapshot,
                struct(
                    "posted_at", "record_id", struct(*CRITICAL_COLUMNS).alias("car")
                ),
            )
        )
        return when(
            _is_live(version, F.max(when(in_snapshot, col("removed_at")))), version.car
        )

    old, new = col("old"), col("new")
    return (
        events.groupBy("listing_id")
        .agg(
            build_snapshot(is_before("landed_at", cutoff)).alias("old"),
            build_snapshot(lit(True)).alias("new"),
        )
        .where(~old.eqNullSafe(new))
        .select(
            "listing_id",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            empty_to_null(
                concat_matching_keys({c: old[c] != new[c] for c in CRITICAL_COLUMNS})
            ).alias("changed_columns"),
            old.price_usd.alias("old_price"),
            new.price_usd.alias("new_price"),
        )
    )


def price_history(curated: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 price history, from ``valid_from`` to ``valid_to`` (null for the current price)."""
    timestamped = curated.where("posted_at IS NOT NULL").withColumnRenamed(
        "posted_at", "valid_from"
    )
    prices = timestamped.groupBy("listing_id", "valid_from").agg(
        max_by("price_usd", "record_id").alias("price_usd")
    )
    time_order = SlicedOrder(
        ["listing_id"], ["valid_from"], time_slice(prices, "valid_from")
    )
    periods = time_order.runs(
        prices, "price_usd", previous="previous_price", end="valid_to"
    )
    return periods.select(
        "listing_id", "valid_from", "valid_to", "price_usd", "previous_price"
    )


def _is_live(version: Column, removed_at: Column) -> Column:
    return version.record_id.isNotNull() & (
        removed_at.isNull() | (version.posted_at > removed_at)
    )
