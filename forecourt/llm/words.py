"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import to_byte_buffer, mix64, counts_to_offsets, expand_runs


class WordIndex:
    """An index of the words in a batch of texts, split on ASCII whitespace and numbered across the batch.

    ``starts`` and ``ends`` are the byte offsets of each word in ``data``, and ``byte_offsets`` marks where each text
    begins. ``offsets`` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False) -> None:
        data, self.byte_offsets = to_byte_buffer(texts)
        self.data = (
            np.frombuffer(data.tobytes().lower(), np.uint8) if lower_ascii else data
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) // 8
        word_idx, block_idx = expand_runs(block_counts)
        remaining = (lengths[word_idx] - 8 * block_idx).view(np.uint64)
        blocks = uint64_view[self.starts[word_idx] + 8 * block_idx] << 8 * (
            8 - np.minimum(remaining, 8)
        )
        return np.add.reduceat(
            mix64(mix64(blocks) + remaining), counts_to_offsets(block_counts)[:-1]
        )


def position_multipliers(size: int) -> np.ndarray:
    """Return an odd hash multiplier for each position in a sequence of words."""
    return mix64(np.arange(size)) | 1


def hash_word_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words at each position, ignoring text boundaries."""
    num_ngrams = max(len(word_hashes) - size + 1, 0)
    sums = np.zeros(num_ngrams, np.uint64)
    for pos, multiplier in enumerate(position_multipliers(size)):
        sums += word_hashes[pos : pos + num_ngrams] * multiplier
    return mix64(sums)
