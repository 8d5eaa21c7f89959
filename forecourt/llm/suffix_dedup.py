"""Suffix-array deduplication: remove every byte string of a given length that occurs more than once in the corpus.

A single task cannot sort the suffixes of a whole corpus, so the corpus is sharded such that identical windows of
``min_bytes`` bytes are always co-located, and a suffix array is built per shard.

1. Every window has a content-defined anchor. Consecutive windows with the same anchor form a *segment*.
2. A segment with a unique anchor cannot contain a repeat. Identical segments are deduplicated and flagged ``copied``.
3. Segments are hash-partitioned into shards by anchor. Adjacent suffixes with a long enough common prefix are repeats.
4. A hot anchor, with too many distinct segments for one shard, is split: its windows are grouped by anchor offset, and
   the longer substring common to all windows in a group becomes their new anchor. At the finest split that substring is
   the whole window, so every shard ends up small and no window is skipped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from forecourt.functions.hashing import sha256_digest
from forecourt.llm import arrays
from forecourt.llm.documents import (
    KEY,
    KEY_SCHEMA,
    key_to_doc_id,
    to_keyed_texts,
    deduplicate_texts,
    explode_span_bodies,
)
from forecourt.llm.editing import remove_spans
from forecourt.llm.shared_keys import KeysAndColumns, find_shared_keys
from forecourt.llm.suffix_array import build_lcp_array, build_suffix_array
from forecourt.llm.workspace import Workspace, repartition_and_group, store

_SPLIT_FANOUT = 8
_SHARDS_PER_LIMIT = 4
_RESULT_SCHEMA = f"doc bigint, n_bytes bigint, n_removed bigint, spans {arrays.SPANS_TYPE}, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove repeated byte strings and report what was removed from each row.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` bytes that also occurs at another
    position, in any document. All occurrences are removed, including the first. Substrings never cross document
    boundaries and are matched against the original input. Spans are zero-based, end-exclusive byte ranges and may split
    a multi-byte character. Null text is treated as empty.

    ``shard_bytes`` limits how much text one anchor may contribute to a suffix array. It does not affect the result.
    """
    texts = to_keyed_texts(docs)
    spans = _spans_per_document(texts, _SearchSizes(min_bytes, shard_bytes))
    deduplicated = texts.join(spans, KEY, "left").mapInArrow(
        _remove_spans_from_batches, _RESULT_SCHEMA
    )
    return deduplicated.select(key_to_doc_id(), "n_bytes", "n_removed", "spans", "kept")


def drop_repeated_strings(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every character that overlaps a span found by :func:`remove_repeated_bytes`.

    Removing whole characters keeps the text valid UTF-8. All rows, columns and nulls of ``docs`` are preserved.
    """
    spans = _spans_per_document(
        to_keyed_texts(docs), _SearchSizes(min_bytes, shard_bytes)
    )
    return remove_spans(docs, spans, _align_to_char_boundaries)


@dataclass(frozen=True)
class _SearchSizes:
    """Size parameters for a search, in bytes."""

    window: int
    shard: int

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError(f"A repeat has at least one byte, got {self.window}")

    @property
    def anchor(self) -> int:
        """The length of an anchor: long enough to be rare, short enough for many windows to share it."""
        return math.ceil(self.window / 4)

    @property
    def widest_band(self) -> int:
        """The number of anchor offsets per band in the first split. Later splits subdivide these bands."""
        return _SPLIT_FANOUT ** int(
            math.log(self.window - self.anchor + 1, _SPLIT_FANOUT)
        )


def _spans_per_document(texts: DataFrame, sizes: _SearchSizes) -> DataFrame:
    with Workspace() as workspace:
        repeats = _find_repeated_spans(
            workspace, _find_candidate_segments(texts, sizes), sizes, sizes.widest_band
        )
        spans = store(
            repeats.groupBy("owner").agg(
                collect_set(struct("start", "end")).alias("spans")
            )
        )
    return spans.select("owner.*", "spans")


def _find_candidate_segments(texts: DataFrame, sizes: _SearchSizes) -> DataFrame:
    """Return segments whose anchor occurs more than once, fetching their bytes only after that filter.

    Each segment has its document key (``owner``), offset in the document (``start``), bytes (``body``), anchor hash
    (``key``) and anchor offset within the body (``lead``).
    """
    # Hashing uses about 50 bytes of memory per input byte, so split long texts, with each window in exactly one chunk.
    size = lit(arrays.CHUNK_BYTES + sizes.window - 1).alias("size")
    starts = sequence(lit(0), length("text"), lit(arrays.CHUNK_BYTES))
    exploded = texts.select(
        *KEY,
        explode_span_bodies(
            transform(starts, lambda start: struct(start.alias("start"), size))
        ),
    )
    text_chunks = exploded.selectExpr(*KEY, "start", "body AS text")
    candidates = find_shared_keys(
        text_chunks,
        partial(_locate_segments, sizes=sizes),
        f"{KEY_SCHEMA}, start int, size int, lead int",
    )
    # A text's overlapping segments compress well when sorted.
    sorted_spans = sort_array(collect_set(struct("start", "size", "key", "lead")))
    texts_with_spans = deduplicate_texts(texts).join(
        candidates.groupBy(*KEY).agg(sorted_spans.alias("places")), KEY
    )
    return texts_with_spans.select(
        struct(*KEY).alias("owner"), explode_span_bodies("places")
    ).drop("size")


def _find_repeated_spans(
    workspace: Workspace, segments: DataFrame, sizes: _SearchSizes, band_width: int
) -> DataFrame:
    """Return the ``owner``, ``start`` and ``end`` of each span of repeated windows in ``segments``."""
    segments = workspace.store(segments.withColumn("digest", sha256_digest("body")))
    position_hash = xxhash64("owner", "start")
    size = length("body")
    grouped = segments.groupBy("digest", "key", "lead", "body").agg(
        (F.min(position_hash) != F.max(position_hash)).alias("copied")
    )
    distinct_segments, total_bytes = workspace.store_and_measure(grouped, F.sum(size))
    bytes_per_key = distinct_segments.groupBy("key").agg(F.sum(size).alias("load"))
    hot_keys, num_hot_keys = workspace.store_and_measure(
        bytes_per_key.where(col("load") > sizes.shard), count("*")
    )
    # Keep the average shard well below the limit, since several large anchors may hash to the same shard.
    num_shards = total_bytes * _SHARDS_PER_LIMIT // sizes.shard + 1
    if num_hot_keys and band_width:
        subsegments = _split_segments(
            distinct_segments.join(hot_keys, "key", "left_semi"), sizes, band_width
        )
        spans = _search_shards(
            distinct_segments.join(hot_keys, "key", "left_anti"),
            num_shards,
            sizes.window,
        )
        spans = spans.union(
            _find_repeated_spans(
                workspace, subsegments, sizes, band_width // _SPLIT_FANOUT
            )
        )
    else:
        spans = _search_shards(distinct_segments, num_shards, sizes.window)
    duplicate_spans = distinct_segments.where("copied").select("digest", lit(0), size)
    segment_spans = segments.join(
        workspace.store(spans.union(duplicate_spans)), "digest"
    )
    return segment_spans.selectExpr(
        "owner", "start + from_byte AS start", "start + to_byte AS end"
    )


def _split_segments(
    segments: DataFrame, sizes: _SearchSizes, band_width: int
) -> DataFrame:
    """Split segments by grouping their windows into bands of ``band_width`` anchor offsets.

    All windows with an anchor offset between ``near`` and ``far`` contain the ``near`` bytes before the anchor and the
    ``window - far`` bytes starting at it.
    """
    banded = segments.withColumn(
        "least_lead", col("lead") - length("body") + sizes.window
    ).selectExpr(
        "*",
        f"explode(sequence(least_lead - least_lead % {band_width}, lead, {band_width})) AS near",
    )
    bounded = banded.withColumn(
        "far", least(col("near") + band_width - 1, lit(sizes.window - sizes.anchor))
    )
    return bounded.selectExpr(
        "*", "least(far, lead) AS high", "greatest(near, least_lead) AS low"
    ).selectExpr(
        "digest AS owner",
        "lead - high AS start",
        f"xxhash64(key, near, substr(body, lead - near + 1, near + {sizes.window} - far)) AS key",
        "high AS lead",
        f"substr(body, lead - high + 1, high - low + {sizes.window}) AS body",
    )


def _search_shards(segments: DataFrame, num_shards: int, window_size: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, window_size)

    sharded = segments.select(
        pmod(xxhash64("key"), lit(num_shards)).alias("shard"), "digest", "body"
    )
    return repartition_and_group(sharded, "shard").applyInArrow(
        search_shard, "digest binary, from_byte bigint, to_byte bigint"
    )


def _locate_segments(chunk: pa.RecordBatch, sizes: _SearchSizes) -> KeysAndColumns:
    data, offsets = arrays.to_byte_buffer(chunk["text"])
    ngram_hashes = _hash_byte_ngrams(data, sizes.anchor)
    starts, anchors = arrays.winnow(ngram_hashes, offsets, sizes.anchor, sizes.window)
    run_starts = arrays.find_run_starts(anchors)
    window_counts = np.diff(run_starts, append=len(starts))
    keep_mask = ~_is_redundant_segment(
        data,
        starts[run_starts],
        window_counts,
        ngram_hashes[anchors[run_starts]],
        sizes.window,
    )
    starts = starts[run_starts[keep_mask]]
    anchors = anchors[run_starts[keep_mask]]
    row = arrays.find_run_indices(starts, offsets)
    return ngram_hashes[anchors], {
        **{name: chunk[name].take(row) for name in KEY},
        "start": (starts - offsets[row] + chunk["start"].to_numpy()[row]).astype(
            np.int32
        ),
        "size": (window_counts[keep_mask] + sizes.window - 1).astype(np.int32),
        "lead": (anchors - starts).astype(np.int32),
    }


def _is_redundant_segment(
    data: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    keys: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Flag segments that can be skipped because they duplicate both of their neighbours.

    ``counts`` is the number of windows in each segment. Text with a short period, such as a row of dashes, produces the
    same segment once per period. About one segment per window length is retained. These are later detected as
    duplicates and together cover the skipped segments.
    """
    candidates = np.flatnonzero(
        (keys[1:] == keys[:-1])
        & (counts[1:] == counts[:-1])
        & (np.diff(starts) == counts[1:])
    )
    equals_next = np.zeros(len(starts), bool)
    for period in np.unique(counts[candidates]):
        indices = candidates[counts[candidates] == period]
        mismatches = np.flatnonzero(data[period:] != data[:-period])
        lo, hi = np.searchsorted(
            mismatches, [starts[indices], starts[indices] + period + window_size - 1]
        )
        equals_next[indices] = lo == hi
    _, pos_in_run = arrays.expand_runs(
        np.diff(arrays.find_run_starts(equals_next), append=len(starts))
    )
    return equals_next & (pos_in_run % (window_size // counts) > 0)


def _hash_byte_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` bytes at each offset. A collision only puts two anchors in the same shard."""
    hashes = data.astype(np.uint64)
    for step, multiplier in zip(
        arrays.doubling_steps(size), arrays.mix64(np.arange(64)) | 1
    ):
        combined = hashes[:-step] * multiplier
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
    return hashes * np.uint64(0x9E3779B97F4A7C15)


def _find_repeats_in_shard(shard: pa.Table, window_size: int) -> pa.Table:
    data, offsets = arrays.to_byte_buffer(shard["body"].combine_chunks())
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        arrays.concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)
    ] = True
    suffix_array = build_suffix_array(data, window_size)
    group_ids = np.cumsum(
        build_lcp_array(data, suffix_array, window_size) < window_size
    )
    # Windows that cross a segment boundary may sort between identical valid windows, but do not count as occurrences.
    window_starts = suffix_array[is_window_start[suffix_array]]
    group_ids = group_ids[is_window_start[suffix_array]]
    repeat_starts = np.sort(window_starts[np.bincount(group_ids)[group_ids] > 1])
    row, start, end = arrays.merge_spans(
        arrays.find_run_indices(repeat_starts, offsets),
        repeat_starts,
        repeat_starts + window_size,
    )
    return pa.table(
        {
            "digest": shard["digest"].take(row),
            "from_byte": start - offsets[row],
            "to_byte": end - offsets[row],
        }
    )


def _align_to_char_boundaries(
    texts: pa.Array, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert byte spans to buffer offsets, widened to the nearest UTF-8 character boundaries."""
    data, offsets = arrays.to_byte_buffer(texts)
    is_boundary = np.append(data >> 6 != 0b10, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    start_idx = np.searchsorted(boundaries, offsets[row] + start, side="right") - 1
    return (
        boundaries[start_idx],
        boundaries[np.searchsorted(boundaries, offsets[row] + end)],
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        data, offsets = arrays.to_byte_buffer(chunk["text"])
        row, start, end = arrays.merge_spans(*arrays.flatten_spans(chunk["spans"]))
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.bincount(row, end - start, len(chunk)).astype(np.int64),
                "spans": arrays.build_span_lists(len(chunk), row, start, end),
                "kept": arrays.remove_byte_spans(
                    data, offsets, offsets[row] + start, offsets[row] + end
                ),
            }
        )
