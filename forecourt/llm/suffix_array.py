"""Suffix array construction for a single text shard, using two-stage sorting (Itoh and Tanaka, 1999).

Suffixes are compared on their first ``depth`` bytes, which is enough to find repeats of that length. The text is
treated as if padded with trailing zero bytes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.arrays import counts_to_offsets, find_run_starts

# Bytes compared per pass. Only suffixes that are still tied advance to the next block.
_BLOCK_BYTES = 56


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of a non-empty text, in lexicographic order.

    Only S-type suffixes (smaller than their successor) are sorted directly, and they go at the end of their first
    byte's bucket. The remaining L-type suffixes are placed by induced sorting: each is one byte followed by a smaller
    suffix, so a left-to-right scan visits the smaller suffix first and inserts the L-type one at its bucket's head.
    """
    is_s_type = _s_type_mask(data)
    bucket_offsets = counts_to_offsets(np.bincount(data, minlength=256))
    suffix_array = np.empty(len(data), np.int64)

    def fill_buckets(suffixes: np.ndarray, write_offsets: np.ndarray) -> np.ndarray:
        """Write suffixes, already sorted by first byte, at their bucket's write offset. Return the advanced offsets."""
        counts = np.bincount(data[suffixes], minlength=256)
        suffix_array[
            np.arange(len(suffixes))
            + np.repeat(write_offsets - counts_to_offsets(counts)[:-1], counts)
        ] = suffixes
        return write_offsets + counts

    def induce(suffixes: np.ndarray, heads: np.ndarray) -> np.ndarray:
        predecessors = suffixes[suffixes > 0] - 1
        l_suffixes = predecessors[~is_s_type[predecessors]]
        return fill_buckets(
            l_suffixes[np.argsort(data[l_suffixes], kind="stable")], heads
        )

    s_suffixes = _sort_suffixes_by_block(data, np.flatnonzero(is_s_type), depth)
    fill_buckets(
        s_suffixes, bucket_offsets[1:] - np.bincount(data[s_suffixes], minlength=256)
    )
    heads = induce(np.array([len(data)]), bucket_offsets[:-1])
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_pos = bucket_offsets[byte]
        # Runs of the same byte induce suffixes into the bucket currently being scanned.
        while scan_pos < heads[byte]:
            scan_pos, heads = heads[byte], induce(
                suffix_array[scan_pos : heads[byte]], heads
            )
        heads = induce(suffix_array[scan_pos : bucket_offsets[byte + 1]], heads)
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous entry in ``suffix_array``.

    Lengths are capped at ``depth`` bytes. The first entry is 0.
    """
    blocks = _sliding_block_view(data, depth)
    lcp = np.zeros(len(suffix_array), np.int64)
    tied = np.arange(1, len(suffix_array))
    for offset in range(0, depth, _BLOCK_BYTES):
        mismatches = (
            blocks[suffix_array[tied] + offset]
            != blocks[suffix_array[tied - 1] + offset]
        )
        first_mismatch = mismatches.argmax(axis=1)
        is_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lcp[tied] = offset + np.where(is_equal, _BLOCK_BYTES, first_mismatch)
        tied = tied[is_equal]
    return np.minimum(lcp, depth)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those whose leading run of equal bytes is followed by a greater byte."""
    run_starts = find_run_starts(data)
    is_s_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.repeat(is_s_run, np.diff(run_starts, append=len(data)))


def _sort_suffixes_by_block(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes one block at a time, using the tie group id followed by the next block as the sort key."""
    blocks = _sliding_block_view(data, depth)
    # Presorting on the first eight bytes as a uint64 is fast and reduces the work for the merge sort below.
    suffixes = suffixes[
        np.argsort(blocks[suffixes, :8].view(">u8").ravel().astype(np.uint64))
    ]
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.int64)
    for offset in range(0, depth, _BLOCK_BYTES):
        keys = np.hstack(
            [
                group_ids.astype(">u8").view(np.uint8).reshape(-1, 8),
                blocks[suffixes[tied] + offset],
            ]
        )
        keys = keys.view(f"V{8 + _BLOCK_BYTES}").ravel()
        sort_order = np.argsort(keys, kind="stable")
        suffixes[tied] = suffixes[tied[sort_order]]
        group_starts = find_run_starts(keys[sort_order].view(f"S{8 + _BLOCK_BYTES}"))
        group_sizes = np.diff(group_starts, append=len(tied))
        still_tied = np.repeat(group_sizes > 1, group_sizes)
        tied = tied[still_tied]
        group_ids = np.repeat(group_starts, group_sizes)[still_tied]
    return suffixes


def _sliding_block_view(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view of the zero-padded data in which row ``i`` is the block starting at byte offset ``i``."""
    return sliding_window_view(
        np.concatenate([data, np.zeros(depth + _BLOCK_BYTES, np.uint8)]), _BLOCK_BYTES
    )
