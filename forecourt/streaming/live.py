"""Streaming upserts of advert versions and removals into the live adverts table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.cleaning import curate
from forecourt.operators.versions import advert_events
from forecourt.plans.live import LiveAdverts
from forecourt.rules import Rules
from forecourt.streaming.runner import start_stream


def start_upserting(
    raw: DataFrame,
    removals: DataFrame,
    folder: str,
    rules: Rules,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the :class:`LiveAdverts` table at ``folder``. Replays are idempotent."""

    def merge_batch(events_df: DataFrame, _: int) -> None:
        LiveAdverts(events_df.sparkSession, folder).merge_events(events_df)

    return start_stream(
        advert_events(curate(raw, rules), removals).drop("landed_at"),
        folder,
        merge_batch,
        every=every,
    )
