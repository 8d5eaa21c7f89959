"""Shared setup for streaming queries that write through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.session import changed_settings, lent_settings

# These streams accept arbitrarily late rows, so state is never evicted. Use RocksDB to keep it on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming query, resuming from the checkpoint under ``folder``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes all available data and
    stops. A restart may replay the last batch with the same batch ID, so ``write_batch`` must be idempotent.
    """

    def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but the writes need it to handle skewed keys.
        with changed_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # The query copies the session config at startup, so the defaults only need to be set temporarily.
    with lent_settings(stream_df.sparkSession, _STATE_DEFAULTS, unless_set=True):
        return writer.foreachBatch(write_with_aqe).start()
