"""An R-tree over count vectors, used for exact set similarity joins within a task.

A set's count vector holds the number of its tokens in each hash bucket. Two sets cannot share more tokens in a bucket
than either contains, so the sum of the element-wise minima is an upper bound on their overlap. Computed against the
upper corner of a bounding box, the same sum bounds the overlap with every set in the box. Based on Zhang, Li, Wang,
Zhang, Xing and Yuan (2017).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from forecourt.llm.arrays import counts_to_offsets, concat_ranges
from forecourt.llm.shingles import ShingleSets

FANOUT = 16


class CountTree:
    """A packed R-tree. Each level stores the upper corner and the minimum and maximum set size of each node."""

    def __init__(self, points: np.ndarray) -> None:
        sizes = points.sum(axis=1)
        self._rows = _packing_order(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._levels = [(points[self._rows], sizes[self._rows], sizes[self._rows])]
        while len(self._levels[0][0]) > FANOUT:
            corners, min_sizes, max_sizes = self._levels[0]
            starts = np.arange(0, len(corners), FANOUT)
            group_max = np.maximum.reduceat
            group_min = np.minimum.reduceat
            self._levels.insert(
                0,
                (
                    group_max(corners, starts),
                    group_min(min_sizes, starts),
                    group_max(max_sizes, starts),
                ),
            )

    def search(self, point: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the row indices of candidate sets whose similarity to the query set may reach ``threshold``."""
        size, nodes = point.sum(), np.zeros(1, np.int64)
        for corners, min_sizes, max_sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            max_overlap = np.minimum(
                np.minimum(corners[nodes], point).sum(axis=1), max_sizes[nodes]
            )
            nodes = nodes[
                _is_similar(
                    max_overlap,
                    size,
                    np.maximum(min_sizes[nodes], max_overlap),
                    threshold,
                )
            ]
        return self._rows[nodes]


class SimilarityGraph:
    """A graph of similar sets. ``labels`` maps each row to its component's lowest row, as updated by :meth:`link`."""

    def __init__(self, sets: ShingleSets, threshold: Fraction) -> None:
        self._sets, self._threshold = sets, threshold
        # About two tokens per bucket keeps the bound tight and the vectors smaller than the sets.
        self._points = sets.count_vectors(len(sets.hashes) // (2 * len(sets.sizes)) + 1)
        unique_hashes, self._tokens = np.unique(sets.hashes, return_inverse=True)
        self._marks = np.zeros(len(unique_hashes), bool)
        self.labels = np.arange(len(sets.sizes))

    def link(self, probes: np.ndarray, indexed_rows: np.ndarray) -> None:
        """Connect each row in ``probes`` to every similar row in ``indexed_rows``.

        Pairs already in the same component are skipped, so a near-duplicate cluster costs about one check per member.
        """
        for probe, candidates in self._candidates(probes, indexed_rows):
            matches, _ = self._verify(
                probe, candidates[self.labels[candidates] != self.labels[probe]]
            )
            if len(matches):
                merge_mask = np.zeros(len(self.labels), bool)
                merge_mask[self.labels[np.append(matches, probe)]] = True
                self.labels[merge_mask[self.labels]] = merge_mask.argmax()

    def pairs(
        self, probes: np.ndarray, indexed_rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe row, its matches in ``indexed_rows`` and their similarities, without duplicate pairs."""
        for probe, candidates in self._candidates(probes, indexed_rows):
            yield probe, *self._verify(probe, candidates)

    def _candidates(
        self, probes: np.ndarray, indexed_rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        tree = CountTree(self._points[indexed_rows])
        is_indexed, is_probed = np.zeros((2, len(self.labels)), bool)
        is_indexed[indexed_rows] = True
        for probe in probes:
            is_probed[probe] = True
            candidates = indexed_rows[tree.search(self._points[probe], self._threshold)]
            yield probe, candidates[~(is_probed[candidates] & is_indexed[probe])]

    def _verify(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if not len(candidates):
            return candidates, np.empty(0)
        offsets = self._sets.offsets
        sizes = self._sets.sizes
        probe_tokens = self._tokens[offsets[probe] : offsets[probe + 1]]
        self._marks[probe_tokens] = True
        is_shared = self._marks[
            self._tokens[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        self._marks[probe_tokens] = False
        overlap = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_match = _is_similar(
            overlap, sizes[probe], sizes[candidates], self._threshold
        )
        return (
            candidates[is_match],
            (overlap / (sizes[probe] + sizes[candidates] - overlap))[is_match],
        )


def _is_similar(
    overlap: np.ndarray, size: int, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator
        >= (size + other_sizes - overlap) * threshold.numerator
    )


def _packing_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows for bulk loading by recursively splitting along the widest dimension at node boundaries."""
    if len(rows) <= FANOUT:
        return rows
    rows = rows[
        np.argsort(points[rows, np.ptp(points[rows], axis=0).argmax()], kind="stable")
    ]
    split = 1 << (len(rows) - 1).bit_length() - 1
    return np.concatenate(
        [_packing_order(points, rows[:split]), _packing_order(points, rows[split:])]
    )
