"""Line deduplication: a line that occurs in several documents is kept only in the one with the smallest id.

Lines are shuffled as 128-bit hashes. They are range-partitioned and sorted by hash, document and position, so even a
line that occurs in every document is spread over many tasks, and each task only keeps state for the current hash. The
output is a compressed bitmap per document rather than text.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, lit, regexp_count

from forecourt.llm.arrays import iter_chunks, find_run_starts
from forecourt.llm.documents import (
    KEY,
    KEY_SCHEMA,
    WORD_PATTERN,
    to_keyed_rows,
    to_keyed_texts,
    or_empty,
    with_new_text,
)
from forecourt.llm.workspace import Workspace, store

_HASH_COLUMNS = ["high", "low"]
_LINE_SCHEMA = f"high bigint, low bigint, {KEY_SCHEMA}, line int"
# States emitted per partition: a duplicate line, a line whose hash may first occur in an earlier partition, or the
# first occurrence of the partition's last hash.
_DROPPED, _OPEN, _LAST = range(3)


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return the key and ``keep`` bitmap of each document that has lines to drop.

    Texts are split on line feeds. Lines are compared after stripping ASCII whitespace and lowercasing A-Z. A line of
    at least ``min_chars`` code points is kept only in the documents with the smallest id that contains it; repeats
    within those documents are also kept. See :func:`decode_bitmap` for the format.
    """
    sort_cols = [*_HASH_COLUMNS, *KEY, "line"]
    with Workspace() as workspace:
        lines = workspace.store(
            to_keyed_texts(docs).mapInArrow(
                partial(_hash_lines, min_chars=min_chars), _LINE_SCHEMA
            )
        )
        sorted_lines = lines.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        line_states = workspace.store(
            sorted_lines.mapInArrow(
                _find_duplicates_in_partition, f"{_LINE_SCHEMA}, state tinyint"
            )
        )
        duplicates, unresolved, last_run_starts = (
            line_states.where(col("state") == state)
            for state in (_DROPPED, _OPEN, _LAST)
        )
        first_docs = last_run_starts.groupBy(*_HASH_COLUMNS).agg(
            F.min("doc").alias("first_doc")
        )
        boundary_duplicates = (
            unresolved.join(first_docs, _HASH_COLUMNS)
            .where("doc > first_doc")
            .drop("first_doc")
        )
        dropped_lines = (
            duplicates.unionByName(boundary_duplicates)
            .groupBy(*KEY)
            .agg(collect_set("line").alias("lines"))
        )
        return store(
            dropped_lines.select(
                *KEY, arrow_udf(_encode_bitmaps, "binary")("lines").alias("keep")
            )
        )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return all rows of ``docs`` with dropped lines removed from ``text`` and ``n_chars`` recomputed if present.

    A text with no dropped lines is unchanged, so null stays null. A text with all lines dropped becomes empty.
    """
    return with_new_text(_with_kept_lines(docs, bitmaps), col("kept.text"))


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = 10, keep_wordless: bool = True
) -> DataFrame:
    """Remove lines that occur in a document with a smaller id, and optionally drop documents left with no words."""
    deduplicated = apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_chars))
    return (
        deduplicated
        if keep_wordless
        else deduplicated.where(col("text").rlike(WORD_PATTERN))
    )


def line_dedup_stats(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_dropped`` and deduplicated ``text``.

    A null or empty text counts as one empty line.
    """
    return _with_kept_lines(docs, bitmaps).select(
        "row.doc_id",
        (regexp_count(or_empty("row.text"), lit("\n")).cast("bigint") + 1).alias(
            "n_lines"
        ),
        "kept.n_dropped",
        or_empty("kept.text").alias("text"),
    )


def decode_bitmap(bitmap: bytes) -> np.ndarray:
    """Decode a bitmap into a boolean keep mask indexed by line. All lines past the end of the bitmap are kept.

    A bitmap is a raw DEFLATE stream with one bit per line, most significant bit first.
    """
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, wbits=-15), np.uint8)
    ).astype(bool)


def _encode_bitmaps(dropped_lines: pa.Array) -> pa.Array:
    def encode(line_numbers: list[int]) -> bytes:
        keep_mask = np.ones((max(line_numbers) // 8 + 1) * 8, bool)
        keep_mask[line_numbers] = False
        return zlib.compress(np.packbits(keep_mask), wbits=-15)

    return pa.array(map(encode, dropped_lines.to_pylist()), pa.binary())


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        digests, rows, line_numbers = [], [], []
        for row, text in enumerate(chunk["text"].to_pylist()):
            # On bytes, strip() and lower() only affect ASCII characters.
            for line_number, line in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                if (
                    len(line) >= 4 * min_chars
                    or len(line.decode(errors="replace")) >= min_chars
                ):
                    digests.append(xxhash.xxh3_128_digest(line))
                    rows.append(row)
                    line_numbers.append(line_number)
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        keys = chunk.select(KEY).take(pa.array(rows, pa.int32()))
        yield pa.record_batch(
            [high, low, *keys.columns, pa.array(line_numbers, pa.int32())],
            [*_HASH_COLUMNS, *KEY, "line"],
        )


def _find_duplicates_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag duplicate lines in one sorted partition. Only its first hash can also occur in an earlier partition."""

    def with_state(lines: pa.RecordBatch, state: int) -> pa.RecordBatch:
        return lines.append_column(
            "state", pa.array(np.full(len(lines), state, np.int8))
        )

    first_hash = last_run_start = None
    for batch in filter(len, batches):
        lines = (
            batch
            if last_run_start is None
            else pa.concat_batches([last_run_start, batch])
        )
        high, low, doc_ids = (
            lines[name].to_numpy() for name in (*_HASH_COLUMNS, "doc")
        )
        first_hash = first_hash or (high[0], low[0])
        run_starts = find_run_starts(high, low)
        is_duplicate = doc_ids > np.repeat(
            doc_ids[run_starts], np.diff(run_starts, append=len(lines))
        )
        yield with_state(lines.filter(is_duplicate), _DROPPED)
        yield with_state(
            lines.filter(
                ~is_duplicate & (high == first_hash[0]) & (low == first_hash[1])
            ),
            _OPEN,
        )
        last_run_start = lines.take(run_starts[-1:])
    if last_run_start is not None:
        yield with_state(last_run_start, _LAST)


def _with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    return (
        to_keyed_rows(docs)
        .join(bitmaps, KEY, "left")
        .withColumn("kept", _filter_lines(col("row.text"), col("keep")))
    )


def _filter_lines(text: Column, bitmap: Column) -> Column:
    result_type = pa.struct({"text": pa.binary(), "n_dropped": pa.int64()})

    def filter_text(
        text: bytes | None, bitmap: bytes | None
    ) -> tuple[bytes | None, int]:
        if bitmap is None:
            return text, 0
        keep_mask = decode_bitmap(bitmap).tolist()
        return b"\n".join(
            compress(text.split(b"\n"), chain(keep_mask, repeat(True)))
        ), keep_mask.count(False)

    def filter_batch(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        return pa.array(
            [
                filter_text(text.as_py(), bitmap.as_py())
                for text, bitmap in zip(texts, bitmaps)
            ],
            result_type,
        )

    # Marked nondeterministic only to stop Spark from evaluating the UDF again for a filter on its result.
    filtered = arrow_udf(
        filter_batch, "text binary, n_dropped bigint"
    ).asNondeterministic()(text.cast("binary"), bitmap)
    return filtered.cast("struct<text: string, n_dropped: bigint>")
