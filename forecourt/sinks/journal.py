"""A commit log that persists job state between runs."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from forecourt.files import get_last_glob_match, escape_glob, publish_json, read_json


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered JSON files, in which the latest entry holds the current state.

    Entries are immutable and written atomically, so writing one is the commit point of a step.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def last(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        filename = self._last_name()
        return read_json(self.spark, f"{self.folder}/{filename}") if filename else None

    def append(self, **entry: Any) -> None:
        """Commit a new entry."""
        filename = self._last_name()
        sequence_number = int(filename.removesuffix(".json")) + 1 if filename else 1
        publish_json(self.spark, f"{self.folder}/{sequence_number:012d}.json", entry)

    def _last_name(self) -> str | None:
        return get_last_glob_match(self.spark, f"{escape_glob(self.folder)}/*.json")
