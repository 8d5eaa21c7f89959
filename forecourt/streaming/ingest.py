"""Append-only ingestion streams for uploaded files, curated adverts and deduplicated advert versions."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, struct, to_json, unix_micros
from pyspark.sql.streaming import StreamingQuery

from forecourt.columns import CURATED_COLUMNS, CURATED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from forecourt.functions.hashing import sha256_digest
from forecourt.operators.cleaning import curate, rejected_rows
from forecourt.plans.backlog import FeedIntake
from forecourt.rules import Rules
from forecourt.scratch import stored
from forecourt.sinks.batches import BatchedYears
from forecourt.sinks.deltas import DeltaTable
from forecourt.sinks.folders import add_batch, read_folder
from forecourt.sources.feeds import feed_from_uploads
from forecourt.streaming.clock import batch_rules, run_time_column
from forecourt.streaming.runner import start_stream

BatchWriter = Callable[[DataFrame, int], None]
BatchReader = Callable[[SparkSession, int], DataFrame]


def deduplicating_writer(
    write_batch: BatchWriter,
    folder: str,
    keys: Sequence[str],
    version: Column | None = None,
    read_batch: BatchReader | None = None,
) -> BatchWriter:
    """Wrap ``write_batch`` to deduplicate rows on the non-null ``keys``, both within and across micro-batches.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to a single task. Within a batch it runs as an
    aggregate, so duplicates are first reduced map-side. For earlier batches, only the keys are stored, in ``folder``.
    They are sorted by the first key, which must be an integer, so a batch scans only the key ranges near its own rows.

    ``version`` is a digest of the keys. It is stored instead of all keys but the first, so those may be long or null.
    Digests do not compress, so the column is added after the shuffle.

    ``read_batch`` returns the rows that ``write_batch`` saved for a batch. While the state is empty, as in an initial
    backfill, those rows are used instead of materializing the batch. Use it with writers that scan their input once.
    """
    state_keys = keys if version is None else [keys[0], "version"]

    def with_version(df: DataFrame) -> DataFrame:
        return df if version is None else df.withColumn("version", version)

    def write_deduplicated(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deduped_df = with_version(batch.dropDuplicates(keys))
        seen_keys = DeltaTable(
            spark, folder, deduped_df.select(*state_keys).schema.toDDL(), key=keys[0]
        )
        if batch_id <= seen_keys.notes().get("batch", -1):
            return
        needs_copy = read_batch is None or bool(seen_keys.current_folders())
        with (
            stored(deduped_df) if needs_copy else nullcontext(deduped_df)
        ) as incoming_df:
            with stored(
                seen_keys.near(incoming_df).join(incoming_df, state_keys, "semi")
            ) as duplicates_df:
                new_df = incoming_df.join(duplicates_df, state_keys, "anti")
                write_batch(new_df, batch_id)
                seen_keys.append(
                    new_df if needs_copy else with_version(read_batch(spark, batch_id)),
                    batch=batch_id,
                )

    return write_deduplicated


def start_feed_ingest(
    uploads: DataFrame, folder: str, rules: Rules, every: str | None = None
) -> StreamingQuery:
    """Validate uploads and append the curated records of those that pass. Read the output with :class:`FeedIntake`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        intake = FeedIntake(batch.sparkSession, folder, batch_rules(batch, rules))
        feed = feed_from_uploads(batch)
        intake.judge(feed, batch_id)
        intake.load(feed, batch_id)
        intake.finish(batch_id)

    return start_stream(
        uploads.select("file_id", "csv_text", run_time_column(rules)),
        folder,
        write_batch,
        every=every,
    )


def start_curating(
    raw: DataFrame, folder: str, rules: Rules, every: str | None = None
) -> StreamingQuery:
    """Append each record once: curated rows to ``listings``, rejected rows with their reasons to ``quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = BatchedYears(batch.sparkSession, f"{folder}/listings")
        pinned_rules = batch_rules(batch, rules)
        table.write(
            curate(batch, pinned_rules).select("record_id", *CURATED_COLUMNS), batch_id
        )
        add_batch(
            rejected_rows(batch.select(*input_columns), pinned_rules),
            f"{folder}/quarantine",
            batch_id,
        )
        table.commit(batch_id)

    input_columns = ["record_id", "seller_id", *RAW_COLUMNS]
    write_deduplicated = deduplicating_writer(
        write_batch, f"{folder}/seen", ["record_id"]
    )
    return start_stream(
        raw.select(*input_columns, run_time_column(rules)),
        folder,
        write_deduplicated,
        every=every,
    )


def read_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Read the curated rows written by :func:`start_curating`."""
    return BatchedYears(spark, f"{folder}/listings").read(
        f"record_id bigint, {CURATED_SCHEMA}"
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows quarantined by :func:`start_curating`."""
    schema = f"record_id bigint, seller_id bigint, {RAW_SCHEMA}, reasons string"
    return read_folder(spark, f"{folder}/quarantine", schema)


def start_dropping_resends(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each advert version once, even if it is resent under a new ``record_id``.

    The deduplication state holds only ``listing_id`` and a digest: 40 bytes per version, regardless of text length.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch.drop("version"), f"{folder}/versions", batch_id)

    def read_batch(spark: SparkSession, batch_id: int) -> DataFrame:
        return read_versions(spark, folder, batch_id)

    keys = ["listing_id", "posted_at", *RAW_COLUMNS]
    content = to_json(
        struct("listing_id", unix_micros("posted_at"), array(*RAW_COLUMNS))
    )
    write_deduplicated = deduplicating_writer(
        write_batch, f"{folder}/seen", keys, sha256_digest(content), read_batch
    )
    return start_stream(
        raw.select(*keys, "record_id"), folder, write_deduplicated, every=every
    )


def read_versions(
    spark: SparkSession, folder: str, batch: int | None = None
) -> DataFrame:
    """Read the versions written by :func:`start_dropping_resends`, optionally for a single ``batch``."""
    schema = f"listing_id bigint, posted_at timestamp, {RAW_SCHEMA}, record_id bigint"
    return read_folder(spark, f"{folder}/versions", schema, batch)
