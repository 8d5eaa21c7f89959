"""Batch ingestion with per-file validation and a ledger of processed files for resuming interrupted runs."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, pmod, when, xxhash64

from forecourt.columns import CURATED_SCHEMA
from forecourt.operators.cleaning import curate
from forecourt.operators.feed_gates import evaluate_file_gates
from forecourt.rules import Rules
from forecourt.sinks.batches import BatchedYears
from forecourt.sinks.folders import add_batch, read_folder
from forecourt.sinks.journal import Journal
from forecourt.sources.feeds import Feed, read_records

# About 100 GB at typical file sizes, which limits how much is reprocessed after an interruption.
FILES_PER_BATCH = 10_000_000

_VALIDATION_RESULT_SCHEMA = "row_count bigint, rejected_as string, failed_check string"
_LEDGER_SCHEMA = "outcome string, rows_read bigint, rows_loaded bigint, batch bigint"


class FeedIntake:
    """Stores file validation results (``verdicts``) and the ``listings`` from accepted files in numbered batches.

    ``id_type`` is the data type of ``file_id``: ``bigint`` for uploads, ``string`` for files in a directory.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules, id_type: str = "bigint"
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._id_type = id_type
        self.table = BatchedYears(spark, f"{folder}/listings")

    def judge(self, feed: Feed, batch_id: int) -> int:
        """Validate the feed's files, write the results as the given batch, and return the file count."""
        return add_batch(
            evaluate_file_gates(feed.lines(), self._rules),
            f"{self._folder}/verdicts",
            batch_id,
        )

    def load(self, feed: Feed, batch_id: int) -> int:
        """Write the curated records from the batch's accepted files, overwriting any previous attempt."""
        records = read_records(feed.only(self._accepted(batch_id)).lines())
        return self.table.write(curate(records, self._rules), batch_id)

    def finish(self, batch_id: int) -> None:
        """Commit the batch, making its rows visible to readers."""
        self.table.commit(batch_id)

    def verdicts(self, batch_id: int | None = None) -> DataFrame:
        """Return validation results for one batch or all batches, including the failed check for each rejected file."""
        return self._read("verdicts", _VALIDATION_RESULT_SCHEMA, batch_id)

    def listings(self) -> DataFrame:
        """Return the rows from committed batches, with their source file ID and record number."""
        return self.table.read(
            f"file_id {self._id_type}, record_no bigint, {CURATED_SCHEMA}"
        )

    def _accepted(self, batch_id: int) -> DataFrame:
        return self.verdicts(batch_id).where("rejected_as IS NULL")

    def _read(self, name: str, schema: str, batch_id: int | None = None) -> DataFrame:
        return read_folder(
            self._spark,
            f"{self._folder}/{name}",
            f"file_id {self._id_type}, {schema}",
            batch_id,
        )


class Backlog(FeedIntake):
    """A resumable :class:`FeedIntake` that tracks processed files in a ledger.

    Each batch has three steps: :meth:`claim` assigns its files, :meth:`load` writes their rows, and :meth:`finish`
    records them in the ledger. A claimed but uncommitted batch is retried first, overwriting its partial output.
    """

    def run(self, feed: Feed, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Load files not yet in the ledger. When resuming, the feed must include the interrupted run's files."""
        last_claimed, last_committed = self._progress()
        if last_claimed > last_committed:
            self._resume(feed, last_claimed)
        for id_range in _id_ranges(feed.without(self.ledger()), files_per_batch):
            batch_feed = feed.where(id_range)
            batch_id = self.claim(batch_feed)
            self.load(batch_feed, batch_id)
            self.finish(batch_id)

    def claim(self, feed: Feed) -> int:
        """Validate files not yet in the ledger as a new batch, and return the batch ID."""
        last_claimed, last_committed = self._progress()
        if last_claimed > last_committed:
            raise RuntimeError(f"Batch {last_claimed} must be finished first")
        batch_id = last_committed + 1
        self.judge(feed.without(self.ledger()), batch_id)
        self._journal().append(claimed=batch_id)
        return batch_id

    def finish(self, batch_id: int) -> None:
        """Record the batch's files in the ledger, with row counts read back from the table, then commit the batch."""
        loaded_counts = (
            self._read("listings", "record_no bigint", batch_id)
            .groupBy("file_id")
            .count()
        )
        file_stats = self.verdicts(batch_id).join(loaded_counts, "file_id", "left")
        entries = file_stats.selectExpr(
            "file_id",
            "coalesce(rejected_as || '_rejected', 'loaded') AS outcome",
            "row_count AS rows_read",
            "coalesce(count, 0) AS rows_loaded",
        )
        add_batch(entries, f"{self._folder}/ledger", batch_id)
        super().finish(batch_id)

    def ledger(self) -> DataFrame:
        """Return the processed files and their outcomes: ``loaded``, ``raw_rejected`` or ``clean_rejected``."""
        _, last_committed = self._progress()
        return (
            self._read("ledger", _LEDGER_SCHEMA)
            .where(col("batch") <= last_committed)
            .drop("batch")
        )

    def _resume(self, feed: Feed, batch_id: int) -> None:
        missing_file = (
            self._accepted(batch_id).join(feed.file_ids(), "file_id", "anti").first()
        )
        if missing_file:
            raise FileNotFoundError(
                f"File {missing_file.file_id} of the unfinished batch {batch_id} is not in the input"
            )
        self.load(feed, batch_id)
        self.finish(batch_id)

    def _journal(self) -> Journal:
        return Journal(self._spark, f"{self._folder}/journal")

    def _progress(self) -> tuple[int, int]:
        """Return the IDs of the last claimed and last committed batches."""
        entry = self._journal().last()
        return entry["claimed"] if entry else 0, self.table.last_batch() or 0


def _id_ranges(feed: Feed, avg_files_per_range: int) -> list[Column]:
    """Build predicates that split the files into ID ranges, so each scan can skip input outside its range.

    On average one file in ``avg_files_per_range`` is sampled by hash as an upper bound. This avoids a sort and works
    for any ID type.
    """
    file_id = col("file_id")
    sampled_ids = collect_list(
        when(pmod(xxhash64(file_id), avg_files_per_range) == 0, file_id)
    )
    split_points, max_id = feed.file_ids().agg(sampled_ids, F.max(file_id)).first()
    if max_id is None:
        return []
    bounds = sorted({*split_points, max_id})
    return [
        file_id <= bounds[0],
        *((file_id > lower) & (file_id <= upper) for lower, upper in pairwise(bounds)),
    ]
