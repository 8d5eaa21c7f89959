"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from forecourt.llm import arrays
from forecourt.llm.documents import or_empty

ID_TYPE = np.dtype("<u4")
_CHUNK_BYTES = 1 << 22
_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 100


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of ``max_length`` tokens. The last may be shorter.

    Returns ``doc_id``, the ``piece`` index, its token offset in the document (``start``), its ``length``, and its
    ``ids`` as little-endian unsigned 32-bit integers. Every row is treated as a separate document, even if it is a
    duplicate or has no id. Null or empty text produces only ``eos_id``.

    ``tokenizer_path`` is the path to a ``tokenizers`` file on the driver. The tokenizer is broadcast to the executors.
    """
    if max_length < 1:
        raise ValueError(f"A sequence holds at least one token, got {max_length}")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": Tokenizer.from_file(tokenizer_path)}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, _CHUNK_BYTES):
            encoder = broadcast_state.value.setdefault(
                "encoder", Encoder(broadcast_state.value["tokenizer"])
            )
            ids, offsets = encoder.encode(chunk["text"])
            token_counts = np.diff(offsets) + 1
            row, piece = arrays.expand_runs(-(-token_counts // max_length))
            lengths = np.minimum(token_counts[row] - piece * max_length, max_length)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * max_length,
                    "length": lengths,
                    "ids": arrays.to_binary_array(
                        ids_with_eos,
                        arrays.counts_to_offsets(lengths) * ID_TYPE.itemsize,
                    ),
                }
            )

    texts = docs.select(docs["doc_id"].cast("bigint"), or_empty("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """A tokenizer for batches of texts, without added special tokens, truncation or padding.

    A tokenizer that discards whitespace gives a word the same ids regardless of context. In that case each distinct
    word is encoded once and cached, which is several times faster. Otherwise each text is encoded in full.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        probe = " It's  a\ttest,\r\nof\x0bnew\x0cyork 2024 .\n"
        self._by_word = self._ids(probe) == b"".join(map(self._ids, probe.split()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text within them."""
        if self._by_word:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.flatten().dictionary_encode()
            data, offsets = arrays.to_byte_buffer(
                self._recall(words.dictionary.cast(pa.string())).take(words.indices)
            )
            offsets = offsets[word_lists.offsets.to_numpy()]
        else:
            data, offsets = arrays.to_byte_buffer(
                pa.array(map(self._ids, texts.to_pylist()), pa.large_binary())
            )
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _ids(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding any cache misses.

        The cache never evicts: it fills with the first words seen, which should include all the common ones.
        """
        cached = self._known.filter(pc.is_in(self._known["word"], words))
        new_entries = self._learn(
            words.filter(pc.invert(pc.is_in(words, cached["word"])))
        )
        if self._known.nbytes < _CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        entries = pa.concat_tables([cached, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def _learn(self, words: pa.Array) -> pa.Table:
        ids = array("I")
        token_counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.extend(encoding.ids)
            token_counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        encoded = arrays.to_binary_array(
            np.array(ids, ID_TYPE),
            arrays.counts_to_offsets(token_counts) * ID_TYPE.itemsize,
        )
        return pa.table({"word": words, "ids": encoded})
