"""Task-local bin packing using best-fit decreasing, with lower bounds for evaluating packing quality."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# Any parameter of a dual-feasible function gives a valid bound. Evaluating more of them can only tighten it.
_MAX_THRESHOLDS = 256
_MAX_ROUNDINGS = 32


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in descending order of length, to the fullest bin that can hold it.

    Returns each item's bin ID (the index of the first item placed in that bin) and its offset within the bin.
    """
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit r is set if some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        free_space, bin_id = capacity, item
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bins, offsets


def bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items."""
    return bin_lower_bound_from_counts(
        *np.unique(lengths, return_counts=True), capacity
    )


def bin_lower_bound_from_counts(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> int:
    """Compute :func:`bin_lower_bound` from item counts per size. ``sizes`` must be in ascending order.

    A dual-feasible function maps lengths so that any items that fit in a bin still fit. The sum of the mapped lengths
    divided by the mapped capacity is therefore also a lower bound, often tighter than the one from the raw lengths.
    """
    return max(
        -(-int(mapped_sizes @ counts) // mapped_capacity)
        for mapped_sizes, mapped_capacity in apply_dual_feasible_functions(
            sizes, capacity
        )
    )


def apply_dual_feasible_functions(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the sizes and capacity mapped by the identity and by three families of dual-feasible functions."""
    yield sizes, capacity
    # Fekete and Schepers (2001): round down to multiples of 1 / k.
    for k in range(1, _MAX_ROUNDINGS + 1):
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        yield np.where(remainder == 0, sizes * k, quotient * capacity), capacity * k
    small_sizes = sizes[2 * sizes <= capacity]
    for k in small_sizes[:: len(small_sizes) // _MAX_THRESHOLDS + 1].tolist():
        # Martello and Toth (1990): ignore items smaller than k, and count items larger than capacity - k as a full bin.
        yield np.select(
            [sizes < k, sizes > capacity - k], [0, capacity], sizes
        ), capacity
        # Carlier, Clautiaux and Moukrim (2007): count slots of size k, and weight large items by the slots they block.
        slots = capacity // k
        large_item_weights = 2 * (slots - (capacity - sizes) // k)
        yield np.select(
            [2 * sizes > capacity, 2 * sizes == capacity],
            [large_item_weights, slots],
            2 * (sizes // k),
        ), 2 * slots
