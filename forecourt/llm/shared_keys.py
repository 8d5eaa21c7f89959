"""Common first stage of duplicate detection: extract keys from all texts and keep those that occur more than once."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count

from forecourt.llm.arrays import iter_chunks, find_run_starts, expand_runs

_CACHE_SLOTS = 1 << 20
_SALT_BUCKETS = 1 << 20

KeysAndColumns = tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]


def find_shared_keys(
    texts: DataFrame, key_fn: Callable[[pa.RecordBatch], KeysAndColumns], schema: str
) -> DataFrame:
    """Apply ``key_fn`` to keyed texts and return the output rows whose 64-bit ``key`` occurs more than once.

    Most keys are unique, so all rows are shuffled just once and counted with a window function. Hot keys are salted to
    avoid skew: a task emits a key unsalted only until its cache shows two earlier occurrences. Later rows are known
    duplicates, so they get a nonzero salt (``lane``) that spreads them across shuffle partitions.
    """

    def extract_salted_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache, offset = _KeyCountCache(), 0
        for chunk in iter_chunks(batches):
            keys, columns = key_fn(chunk)
            salts = (np.arange(offset, offset + len(keys)) % _SALT_BUCKETS + 1).astype(
                np.int32
            ) * (cache.count_in(keys) >= 2)
            offset += len(keys)
            yield pa.record_batch(
                {"key": keys.view(np.int64), **columns, "lane": salts}
            )

    # Salts depend on row order within a partition. Sort to keep them deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(*texts.drop("text").columns)
    salted = sorted_texts.mapInArrow(
        extract_salted_keys, f"key bigint, {schema}, lane int"
    )
    with_counts = salted.withColumn(
        "company", count("*").over(Window.partitionBy("key", "lane"))
    )
    return with_counts.where("lane > 0 OR company > 1").drop("lane", "company")


class _KeyCountCache:
    """A fixed-size, direct-mapped cache of per-task key counts. A slot collision evicts the existing key."""

    def __init__(self) -> None:
        self._slots = np.zeros(_CACHE_SLOTS, [("key", np.uint64), ("count", np.int64)])

    def count_in(self, keys: np.ndarray) -> np.ndarray:
        """Record ``keys`` and return the number of prior occurrences of each. Evictions can cause undercounting."""
        order = np.argsort(keys, kind="stable")
        run_starts = find_run_starts(keys[order])
        unique_keys = keys[order[run_starts]]
        counts = np.diff(run_starts, append=len(keys))
        entries = self._slots[unique_keys % _CACHE_SLOTS]
        cached_counts = entries["count"] * (entries["key"] == unique_keys)
        entries["key"], entries["count"] = unique_keys, cached_counts + counts
        self._slots[unique_keys % _CACHE_SLOTS] = entries
        run_idx, pos = expand_runs(counts)
        prior_counts = np.empty(len(keys), np.int64)
        prior_counts[order] = cached_counts[run_idx] + pos
        return prior_counts
