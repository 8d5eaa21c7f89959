"""Word shingle sets, and signatures for generating candidate pairs of similar sets."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    expand_runs,
)
from forecourt.llm.words import WordIndex, hash_word_ngrams, position_multipliers

# Inclusive upper bound on set size for each size class.
_SIZE_CLASS_BOUNDS = np.unique([math.ceil(1.5**power) for power in range(54)])


class ShingleSets:
    """The distinct ``size``-word shingles of each text, ASCII-lowercased and stored as 64-bit hashes.

    A shorter text has a single shingle of all its words, and a text with no words has none. ``hashes`` holds the
    concatenated sets, ``rows`` the row index of each hash, and ``sizes`` and ``offsets`` each set's length and start.
    """

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = WordIndex(texts, lower_ascii=True)
        word_hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
        offsets = counts_to_offsets(shingle_counts)
        ngram_hashes = hash_word_ngrams(
            np.append(word_hashes, np.zeros(size, np.uint64)), size
        )
        hashes = ngram_hashes[concat_ranges(words.offsets[:-1], shingle_counts)]
        short_rows = np.flatnonzero((word_counts > 0) & (word_counts < size))
        row_idx, pos = expand_runs(word_counts[short_rows])
        terms = (
            word_hashes[words.offsets[short_rows][row_idx] + pos]
            * position_multipliers(size)[pos]
        )
        hashes[offsets[short_rows]] = mix64(_sums(row_idx, terms, len(short_rows)))
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        rows = np.repeat(np.arange(len(texts)), shingle_counts)
        unique_idx = find_run_starts(rows, hashes)
        self.hashes = hashes[unique_idx]
        self.rows = rows[unique_idx]
        self.sizes = np.bincount(self.rows, minlength=len(texts))
        self.offsets = counts_to_offsets(self.sizes)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes of each set."""
        low, high = (
            _sums(self.rows, terms, len(self.sizes))
            for terms in (self.hashes, mix64(self.hashes))
        )
        return low.view(np.int64), high.view(np.int64)

    def count_vectors(self, n_buckets: int) -> np.ndarray:
        """Count each set's shingles in each of ``n_buckets`` hash buckets."""
        flat_idx = self.rows * n_buckets + (self.hashes % np.uint64(n_buckets)).view(
            np.int64
        )
        return (
            np.bincount(flat_idx, minlength=len(self.sizes) * n_buckets)
            .astype(np.int32)
            .reshape(-1, n_buckets)
        )


@dataclass(frozen=True)
class Signatures:
    """Partition-based signatures: any two sets with Jaccard similarity of at least ``threshold`` have some in common.

    Such sets differ in at most ``d`` shingles, where ``d`` follows from the size of either set. When hashed into more
    than ``d`` buckets, they differ in at most ``d`` of those buckets. A signature is the hash of one bucket's contents.
    If each set emits signatures for its ``d + quorum`` largest buckets, at least ``quorum`` of them match.

    The smaller set's size class determines the bucket count and the quorum. Each set therefore emits signatures for
    every size class that could contain a similar set of equal or smaller size.
    """

    threshold: Fraction

    def quorums(self) -> np.ndarray:
        """Return the minimum number of matching signatures for each size class."""
        return self._differences(_SIZE_CLASS_BOUNDS) // 8 + 1

    def of(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signatures of all sets, with the row index and size class of each signature."""
        min_match_size = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_class, max_class = np.searchsorted(
            _SIZE_CLASS_BOUNDS, [min_match_size, sets.sizes]
        )
        row_idx, class_offset = expand_runs(
            (max_class - min_class + 1) * (sets.sizes > 0)
        )
        size_class = min_class[row_idx] + class_offset
        size = sets.sizes[row_idx]
        max_size = _SIZE_CLASS_BOUNDS[size_class]
        quorum = self.quorums()[size_class]
        # Extra buckets let a set skip its smallest ones, whose signatures would also match unrelated sets.
        n_buckets = self._differences(max_size) + 2 * quorum - 1
        n_signatures = self._differences(np.minimum(size, max_size)) + quorum

        hashes = sets.hashes[concat_ranges(sets.offsets[row_idx], size)]
        slot_offsets = counts_to_offsets(n_buckets)
        slots = np.repeat(slot_offsets[:-1], size) + (
            (hashes >> 33).view(np.int64) * np.repeat(n_buckets, size) >> 31
        )
        set_class_idx, bucket = expand_runs(n_buckets)
        signatures = mix64(
            _sums(slots, hashes, len(set_class_idx))
            + mix64(size_class[set_class_idx] << 32 | bucket)
        )
        largest_first = np.argsort(
            (set_class_idx << 32) - np.bincount(slots, minlength=len(set_class_idx)),
            kind="stable",
        )
        selected = largest_first[bucket < n_signatures[set_class_idx]]
        return (
            signatures[selected],
            row_idx[set_class_idx[selected]],
            size_class[set_class_idx[selected]],
        )

    def _differences(self, sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )


def _sums(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    sums = np.zeros(n_groups, np.uint64)
    np.add.at(sums, group_ids, values)
    return sums
