"""Year-partitioned tables loaded in numbered batches, which can later be compacted or withdrawn."""

from collections.abc import Collection, Iterable
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from forecourt.files import get_last_glob_match, escape_glob, glob_paths
from forecourt.functions.hashing import row_position_hash
from forecourt.sinks.compaction import (
    TARGET_FILE_BYTES,
    repartition_by_file_size,
    folder_sizes,
)
from forecourt.sinks.folders import replace_batches
from forecourt.sinks.journal import Journal
from forecourt.sources.literals import create_empty_df

_EMPTY_STATE = {
    "last_batch": None,
    "batches": [],
    "merged": [],
    "withdrawn": [],
    "notes": {},
}


class BatchedYears:
    """A table partitioned as ``year=<year>/batch=<batch>``, with a journal that tracks the active partitions.

    Batches are committed in ascending order. Every change commits atomically with one journal entry, so an interrupted
    run never loses or duplicates rows. Files are never deleted: those made obsolete by compaction or withdrawal are
    left to the storage retention policy, and :meth:`current_folders` lists what must be retained. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        # Readers that bypass the journal skip underscore-prefixed paths, so they see no duplicate rows.
        self._merged = f"{folder}/_merged"
        self._journal = Journal(spark, f"{folder}/_journal")

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or None if there is none."""
        return self._state()["last_batch"]

    def is_committed(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is at or below the last committed batch ID."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def withdrawn(self) -> list[int]:
        """Return the IDs of the withdrawn (soft-deleted) batches."""
        return self._state()["withdrawn"]

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored by the last :meth:`commit`."""
        return self._state()["notes"]

    def current_folders(self) -> list[str]:
        """Return the paths of the active partitions."""
        state = self._state()
        patterns = [
            *self._batch_patterns(state["batches"]),
            *self._merged_patterns(state["merged"]),
        ]
        return [
            path for pattern in patterns for path in glob_paths(self._spark, pattern)
        ]

    def read(self, schema: str, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read committed rows, optionally filtered by batch. The schema may include each row's original ``batch``."""
        read_schema = StructType.fromDDL(schema)
        state = self._state()
        if batch_ids is None:
            return self._rows(state, read_schema).select(*read_schema.names)
        selected_state = state | {
            "batches": [
                batch_id for batch_id in state["batches"] if batch_id in batch_ids
            ]
        }
        return (
            self._rows(selected_state, read_schema)
            .where(col("batch").isin(*batch_ids))
            .select(*read_schema.names)
        )

    def unused_batch(self) -> int:
        """Return the next batch ID that has no files, not even from an interrupted write."""
        candidate_ids = count((self.last_batch() or 0) + 1)
        return next(
            batch_id for batch_id in candidate_ids if not self._has_files(batch_id)
        )

    def write(self, df: DataFrame, batch_id: int) -> int:
        """Write a batch, overwriting any earlier attempt, and return the row count. Committed batches are skipped."""
        return (
            0
            if self.is_committed(batch_id)
            else replace_batches(df.withColumn("batch", lit(batch_id)), self._folder)
        )

    def commit(self, *batch_ids: int, **notes: Any) -> None:
        """Commit written batches, storing ``notes`` as commit metadata."""
        state = self._state()
        new_ids = sorted(
            batch_id
            for batch_id in batch_ids
            if state["last_batch"] is None or batch_id > state["last_batch"]
        )
        nonempty_ids = [batch_id for batch_id in new_ids if self._has_files(batch_id)]
        last_batch_id = max(new_ids, default=state["last_batch"])
        self._journal.append(
            **state
            | {
                "last_batch": last_batch_id,
                "batches": state["batches"] + nonempty_ids,
                "notes": notes,
            }
        )

    def add_batches(self, df: DataFrame) -> int:
        """Write and commit the rows whose ``batch`` is after the last committed batch, and return the row count."""
        last_batch_id = self.last_batch()
        observation = Observation()
        new_df = df if last_batch_id is None else df.where(col("batch") > last_batch_id)
        row_count = replace_batches(
            new_df.observe(observation, collect_set("batch").alias("batches")),
            self._folder,
        )
        if row_count:
            self.commit(*observation.get["batches"])
        return row_count

    def withdraw(self, batch_ids: Iterable[int]) -> None:
        """Soft-delete committed batches, even if they have been compacted. Data files are not modified."""
        state = self._state()
        withdrawn_ids = {*state["withdrawn"], *batch_ids}
        active_ids = [
            batch_id for batch_id in state["batches"] if batch_id not in withdrawn_ids
        ]
        self._journal.append(
            **state | {"batches": active_ids, "withdrawn": sorted(withdrawn_ids)}
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge the batches since the last compaction into files of about ``file_bytes``, in the same layout.

        Each year gets one partition under the last batch ID, which also absorbs that year's previously compacted
        partitions smaller than half of ``file_bytes``. Larger ones are not rewritten, so the cost does not grow with
        the table.
        """
        state = self._state()
        if not state["batches"]:
            return
        last_batch_id = state["last_batch"]
        merged_sizes = self._sizes(state | {"batches": []}).collect()
        small_partitions = [
            [row.year, row.batch] for row in merged_sizes if 2 * row.bytes < file_bytes
        ]
        selected_state = state | {"merged": small_partitions}
        latest_df = self._spark.read.option("basePath", self._folder).parquet(
            *self._batch_patterns(state["batches"][-1:])
        )
        df = self._rows(selected_state, latest_df.schema).withColumnRenamed(
            "batch", "own_batch"
        )
        repartitioned_df = repartition_by_file_size(
            df, self._sizes(selected_state), ["year"], file_bytes
        )
        writer = repartitioned_df.withColumn(
            "batch", lit(last_batch_id)
        ).write.partitionBy("year", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._merged
        )

        paths = glob_paths(self._spark, *self._merged_patterns([["*", last_batch_id]]))
        new_partitions = [
            [int(path.split("/")[-2].removeprefix("year=")), last_batch_id]
            for path in paths
        ]
        retained_partitions = [
            partition
            for partition in state["merged"]
            if partition not in small_partitions
        ]
        self._journal.append(
            **state | {"batches": [], "merged": retained_partitions + new_partitions}
        )

    def file_counts(self) -> DataFrame:
        """Return the number of active data ``files`` per ``year``."""
        return (
            self._sizes(self._state())
            .groupBy("year")
            .agg(F.sum("files").alias("files"))
        )

    def _state(self) -> dict[str, Any]:
        return self._journal.last() or _EMPTY_STATE

    def _has_files(self, batch_id: int) -> bool:
        return (
            get_last_glob_match(self._spark, *self._batch_patterns([batch_id]))
            is not None
        )

    def _batch_patterns(self, batch_ids: Collection[int]) -> list[str]:
        return [
            f"{escape_glob(self._folder)}/year=*/batch={batch_id}"
            for batch_id in batch_ids
        ]

    def _merged_patterns(self, partitions: Collection[list]) -> list[str]:
        return [
            f"{escape_glob(self._merged)}/year={year}/batch={batch_id}"
            for year, batch_id in partitions
        ]

    def _sources(self, state: dict[str, Any]) -> list[tuple[str, list[str]]]:
        unmerged = self._batch_patterns(state["batches"])
        merged = self._merged_patterns(state["merged"])
        return [
            (base, patterns)
            for base, patterns in ((self._folder, unmerged), (self._merged, merged))
            if patterns
        ]

    def _rows(self, state: dict[str, Any], schema: StructType) -> DataFrame:
        """Read rows with their position hash ``_place`` and original ``batch`` (``own_batch`` in compacted files)."""
        storage_schema = StructType(
            [field for field in schema if field.name != "batch"]
        )
        storage_schema.add("batch", "long").add("own_batch", "long")
        df = create_empty_df(self._spark, storage_schema).withColumn("_place", lit(0))
        for base, patterns in self._sources(state):
            source_df = (
                self._spark.read.schema(storage_schema)
                .option("basePath", base)
                .parquet(*patterns)
            )
            df = df.unionByName(
                source_df.select(
                    *storage_schema.names, row_position_hash().alias("_place")
                )
            )
        with_batch_df = df.withColumn("batch", coalesce("own_batch", "batch")).drop(
            "own_batch"
        )
        return with_batch_df.where(~col("batch").isin(state["withdrawn"]))

    def _sizes(self, state: dict[str, Any]) -> DataFrame:
        sizes = create_empty_df(
            self._spark, "year int, batch bigint, files bigint, bytes bigint"
        )
        for base, patterns in self._sources(state):
            sizes = sizes.unionByName(folder_sizes(self._spark, base, patterns))
        return sizes
