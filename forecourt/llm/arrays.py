"""NumPy and Arrow helpers shared by tasks. A batch of texts is represented as one byte buffer plus start offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are roughly a dozen times the size of the text, so tasks process chunks that fit the CPU cache.
CHUNK_BYTES = 1 << 18
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose ``text`` column exceeds ``chunk_bytes`` by at most one value.

    Python workers are reused across tasks, so unused memory in Arrow's pool is released after the last batch.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in pairwise(
            [
                *find_run_starts(counts_to_offsets(lengths)[:-1] // chunk_bytes),
                len(batch),
            ]
        ):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def winnow(
    ngram_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor position of every window that lies within a single text.

    A window's anchor is its leftmost n-gram with the minimum hash, so identical windows have identical anchors at
    the same relative offset. Adjacent windows usually share an anchor.
    """
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    rolling_min = ngram_hashes & ~_LOW_32_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    for step in doubling_steps(window_size - ngram_size + 1):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    return starts, (rolling_min[starts] & _LOW_32_MASK).view(np.int64)


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts at which to combine an array with itself to reduce over a sliding window of ``width``."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group. The result is sorted by group id and start."""
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    group_base = group_ids.astype(np.int64) << 32
    running_max_end = np.maximum.accumulate(group_base + ends[order])
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (group_base + starts)[1:] > running_max_end[:-1]
    return (
        group_ids[is_new_span],
        starts[is_new_span],
        (running_max_end - group_base)[np.roll(is_new_span, -1)],
    )


def flatten_spans(span_lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a column of span lists into arrays of row indices, starts and ends."""
    spans = span_lists.flatten()
    columns = (
        pc.list_parent_indices(span_lists),
        spans.field("start"),
        spans.field("end"),
    )
    return tuple(column.to_numpy().astype(np.int64) for column in columns)


def build_span_lists(
    num_rows: int, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a column of span lists from spans sorted by row index. Inverse of :func:`flatten_spans`."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row_indices, minlength=num_rows)).astype(
            np.int32
        ),
        spans,
    )


def remove_byte_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte spans from the texts in a buffer. Spans must be sorted, disjoint and each within a single text."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return to_binary_array(
        data[keep_mask],
        offsets - counts_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )
