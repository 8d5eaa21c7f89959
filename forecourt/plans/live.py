"""Incrementally maintained tables that merge each batch into stored state without rereading earlier input."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.cleaning import curate
from forecourt.operators.makes import (
    PARTIAL_SCHEMA,
    combine_make_stats,
    merge_partials,
    partial_make_stats,
    negate_partials,
)
from forecourt.operators.versions import (
    STATE_SCHEMA,
    advert_events,
    advert_states,
    live_adverts,
)
from forecourt.rules import Rules
from forecourt.scratch import stored
from forecourt.sinks.deltas import DeltaTable
from forecourt.sinks.folders import overwrite_folder, read_folder
from forecourt.sources.literals import create_empty_df


class LiveAdverts:
    """Tracks the latest version and latest removal time of each listing.

    Both are maxima, so a merge only appends its own batch without reading existing state. Removed listings are kept as
    tombstones so a late-arriving older version cannot reactivate them. Merges are idempotent and order-independent,
    and an interrupted merge leaves the previous state intact.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.states = DeltaTable(spark, folder, STATE_SCHEMA, advert_states)

    def merge(self, raw: DataFrame, removals: DataFrame | None, rules: Rules) -> None:
        """Apply a batch's inserts, updates and deletes."""
        self.merge_events(advert_events(curate(raw, rules), removals))

    def merge_events(self, events: DataFrame) -> None:
        """Like :meth:`merge`, but takes precomputed events."""
        self.states.append(advert_states(events))

    def read(self) -> DataFrame:
        """Return the currently active listings."""
        return live_adverts(self.states.read())


class RunningMakeStats:
    """Incrementally maintains per-make statistics over the latest listing versions.

    Each batch adds its new versions to the stored summary and retracts the superseded ones. A minimum or maximum
    cannot be retracted, so a make that loses one is recomputed from its stored listings. Listings and summary are
    committed atomically. After an interruption, retry the same batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._states = LiveAdverts(spark, f"{folder}/adverts").states

    def update(self, raw: DataFrame, rules: Rules) -> None:
        """Merge a batch of raw rows and write the updated summary."""
        batch_states = advert_states(advert_events(curate(raw, rules)))
        with stored(batch_states) as incoming, stored(
            _changed_states(incoming, self._states.matching(incoming))
        ) as changes:
            upserts = changes.select("new.*")
            superseded = changes.where("old IS NOT NULL").select("old.*")
            previous_summary = self._summary()
            retractions = partial_make_stats(superseded)
            summary_id = uuid.uuid4().hex
            with stored(
                _makes_to_recompute(previous_summary, retractions)
            ) as stale_makes:
                partials = previous_summary.unionByName(
                    partial_make_stats(upserts)
                ).unionByName(negate_partials(retractions))
                summary = merge_partials(partials.join(stale_makes, "car_make", "anti"))
                if not stale_makes.isEmpty():
                    summary = summary.unionByName(
                        partial_make_stats(self._adverts_of(stale_makes, upserts))
                    )
                overwrite_folder(summary, f"{self._folder}/summaries/{summary_id}")
            self._states.append(upserts, summary=summary_id)

    def read(self) -> DataFrame:
        """Return the current per-make statistics."""
        return combine_make_stats(self._summary())

    def _summary(self) -> DataFrame:
        if summary_id := self._states.notes().get("summary"):
            return read_folder(
                self._spark, f"{self._folder}/summaries/{summary_id}", PARTIAL_SCHEMA
            )
        return create_empty_df(self._spark, PARTIAL_SCHEMA)

    def _adverts_of(self, makes: DataFrame, upserts: DataFrame) -> DataFrame:
        """Return the updated listing states for these makes, skipping stored listings that never had one of them."""
        versions = self._states.unreduced()
        candidates = versions.join(
            versions.join(makes, "car_make", "semi"), "listing_id", "semi"
        )
        return advert_states(candidates.unionByName(upserts)).join(
            makes, "car_make", "semi"
        )


def _changed_states(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return inserted or updated states as ``new``, each with the ``old`` state it supersedes, if any."""
    new = incoming.selectExpr("listing_id", "struct(*) AS new")
    old = existing.selectExpr("listing_id", "struct(*) AS old")
    is_newer = (
        "old IS NULL OR (new.posted_at, new.record_id) > (old.posted_at, old.record_id)"
    )
    return new.join(old, "listing_id", "left").where(is_newer)


def _makes_to_recompute(summary: DataFrame, retractions: DataFrame) -> DataFrame:
    joined = summary.alias("had").join(retractions.alias("lost"), "car_make")
    retracts_min_or_max = " OR ".join(
        f"lost.{name} = had.{name}"
        for name in ("max_mileage", "min_price", "max_price")
    )
    return joined.where(retracts_min_or_max).select("car_make")
