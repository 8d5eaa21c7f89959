"""State tables that store each batch as a small delta and remain readable during updates."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from forecourt.files import escape_glob
from forecourt.sinks.folders import overwrite_folder
from forecourt.sinks.journal import Journal
from forecourt.sources.literals import create_empty_df

# Threshold for size-tiered compaction. Each row is rewritten about log(batches) / log(8) times.
_MIN_DELTAS_TO_MERGE = 8
_KEY_BUCKETS = 4096
_KEY_RANGES = 64


@dataclass(frozen=True)
class DeltaTable:
    """A table of Parquet deltas, with a journal that tracks the active ones.

    ``reduce`` merges the rows of any number of deltas into the current state, and must be associative and commutative.
    An update writes only its own rows and commits one journal entry, so an interrupted update leaves the previous state
    intact. Deltas are sorted by the integer ``key`` and partitioned by ``partitions``, so lookups can skip most data.

    Compacted deltas are left to the storage retention policy; :meth:`current_folders` lists what must be retained.
    """

    spark: SparkSession
    folder: str
    schema: str
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows
    key: str = "listing_id"
    partitions: tuple[str, ...] = ()

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored by the last :meth:`append`."""
        return self._state()["notes"]

    def current_folders(self) -> list[str]:
        """Return the paths of the active deltas."""
        return [self._place(delta) for delta in self._state()["deltas"]]

    def read(self) -> DataFrame:
        """Read the committed rows, reduced across deltas."""
        deltas = self._state()["deltas"]
        return (
            self.reduce(self._scan(deltas)) if len(deltas) > 1 else self._scan(deltas)
        )

    def unreduced(self) -> DataFrame:
        """Read all active deltas without reducing them, so that callers can filter first."""
        return self._scan(self._state()["deltas"])

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return the :meth:`unreduced` rows in the batch's key ranges. This scans the batch, so materialize it first."""
        deltas = self._state()["deltas"]
        return self._scan(deltas).where(
            _covering_ranges(batch_df, self.key) if deltas else lit(False)
        )

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the committed rows whose keys appear in a materialized batch."""
        return self.reduce(self.near(batch_df).join(batch_df, self.key, "semi"))

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Commit already reduced rows, storing ``notes`` as commit metadata."""
        deltas = self._state()["deltas"] + self._write(rows)
        if merge_count := _count_deltas_to_merge([delta["rows"] for delta in deltas]):
            deltas = deltas[:-merge_count] + self._write(
                self.reduce(self._scan(deltas[-merge_count:])).hint("rebalance")
            )
        self._journal().append(deltas=deltas, notes=notes)

    def _write(self, rows: DataFrame) -> list[dict]:
        delta = {"name": uuid.uuid4().hex}
        sorted_df = rows.select(*self._columns()).sortWithinPartitions(
            *self.partitions, self.key
        )
        row_count = overwrite_folder(sorted_df, self._place(delta), self.partitions)
        return [delta | {"rows": row_count}] if row_count else []

    def _scan(self, deltas: Sequence[dict]) -> DataFrame:
        if not deltas:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, delta string").option(
            "basePath", f"{self.folder}/deltas"
        )
        return reader.parquet(
            *(escape_glob(self._place(delta)) for delta in deltas)
        ).select(*self._columns())

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _place(self, delta: dict) -> str:
        return f"{self.folder}/deltas/delta={delta['name']}"

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/journal")

    def _state(self) -> dict[str, Any]:
        return self._journal().last() or {"deltas": [], "notes": {}}


def _count_deltas_to_merge(sizes: Sequence[int]) -> int:
    """Count the longest run of latest deltas in which none holds over a quarter of the rows, or 0 if it is too short."""
    counts = range(len(sizes), _MIN_DELTAS_TO_MERGE - 1, -1)
    return next(
        (count for count in counts if 4 * max(sizes[-count:]) <= sum(sizes[-count:])), 0
    )


def _covering_ranges(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges that cover all of the batch's keys and exclude the widest gaps."""
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = expr(f"{key} DIV {(max_key - min_key) // _KEY_BUCKETS + 1}")
    lows, highs = zip(
        *sorted(
            row[1:]
            for row in batch_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        )
    )
    indices_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    splits = sorted(indices_by_gap[: _KEY_RANGES - 1])
    ranges = (
        f"{key} >= {lows[a]} AND {key} <= {highs[b - 1]}"
        for a, b in zip([0, *splits], [*splits, len(lows)])
    )
    return expr(" OR ".join(ranges))
