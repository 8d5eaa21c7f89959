"""Seed-and-extend substring deduplication: remove passages of at least ``min_words`` words that occurred earlier.

1. Winnowing assigns each window of ``min_words`` words an *anchor*: its n-gram of ``anchor_words`` words with the
   minimum hash.
2. Every later occurrence of an anchor is joined to the first occurrence in the corpus, forming a *seed*. A passage in
   a million documents therefore produces a million seeds rather than a quadratic number of pairs.
3. An excerpt around the first occurrence is joined to the later document, and the seed is extended in both directions.
4. Two later occurrences may match each other even though the first one has a different context. Windows that a seed
   does not cover are therefore reseeded, using the full window as the anchor, and joined to their own first occurrence.

Identical windows have identical anchors, and either all of them match at the anchor's first occurrence or none does,
so no repeat is missed. Words and windows are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    floor,
    greatest,
    lit,
    struct,
)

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
from forecourt.llm.words import WordIndex, hash_word_ngrams
from forecourt.llm.workspace import Workspace, store
from forecourt.operators.joins import lookup

# Seeds share an excerpt only within a source page of this many words, to avoid shuffling text between distant seeds.
_EXCERPT_WORDS = 256
_SOURCE_KEY = ["source_doc", "source_variant"]
_ANCHOR_SCHEMA = f"{KEY_SCHEMA}, word int, from_byte int, to_byte int"
_MATCH_SCHEMA = f"{KEY_SCHEMA}, start bigint, end bigint, source_doc bigint, source_variant bigint, shift bigint"


def find_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Find repeated passages of at least ``min_words`` words.

    Returns ``doc_id``, ``start``, ``end``, ``source_doc_id`` and ``source_start``. Positions are zero-based word
    offsets, and ``end`` is exclusive. The source is an earlier occurrence of the same words, either in a document with
    a smaller id or before ``start`` in the same document. Repeats from different sources may overlap, and together they
    cover exactly the windows that occurred earlier. ``anchor_words`` affects only performance.
    """
    with Workspace() as workspace:
        repeats = store(
            _find_maximal_repeats(
                workspace,
                to_keyed_texts(docs),
                _SeedMatcher(min_words, min(anchor_words, min_words)),
            )
        )
    source_start = (col("start") - col("shift")).alias("source_start")
    return repeats.select(
        key_to_doc_id(), "start", "end", key_to_doc_id("source_doc"), source_start
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove repeated passages and report what was removed from each row.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed word ``spans`` and the remaining ``text``. Each word is
    removed with its trailing whitespace, and all other whitespace is preserved. Windows are matched against the
    original input, not the remaining text. Null text becomes an empty string.
    """
    texts = to_keyed_texts(docs)
    spans = _spans_per_document(texts, min_words, anchor_words)
    schema = f"doc bigint, n_words bigint, n_removed bigint, spans {arrays.SPANS_TYPE}, text binary"
    deduplicated = texts.join(spans, KEY, "left").mapInArrow(_remove_word_spans, schema)
    return deduplicated.select(
        key_to_doc_id(), "n_words", "n_removed", "spans", col("text").cast("string")
    )


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeats`, preserving all rows, columns and nulls of ``docs``."""
    return remove_spans(
        docs,
        _spans_per_document(to_keyed_texts(docs), min_words, anchor_words),
        _locate_word_spans,
    )


@dataclass(frozen=True)
class _SeedMatcher:
    """Per-batch anchor selection and seed extension. ``window`` and ``anchor`` are lengths in words."""

    window: int
    anchor: int

    def __post_init__(self) -> None:
        if self.anchor < 1:
            raise ValueError("Windows and anchors need at least one word")

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend past either side of its anchor."""
        return self.window - self.anchor

    def anchors(self, chunk: pa.RecordBatch) -> KeysAndColumns:
        """Return each anchor's hash and position, and the byte range its windows can cover."""
        words = WordIndex(chunk["text"])
        ngram_hashes = hash_word_ngrams(words.hashes(), self.anchor)
        _, anchors = arrays.winnow(
            ngram_hashes, words.offsets, self.anchor, self.window
        )
        anchors = anchors[arrays.find_run_starts(anchors)]
        row = arrays.find_run_indices(anchors, words.offsets)
        first_word = np.maximum(anchors - self.reach, words.offsets[row])
        last_word = np.minimum(anchors + self.window, words.offsets[row + 1]) - 1
        return ngram_hashes[anchors], {
            **{name: chunk[name].take(row) for name in KEY},
            "word": (anchors - words.offsets[row]).astype(np.int32),
            "from_byte": (words.starts[first_word] - words.byte_offsets[row]).astype(
                np.int32
            ),
            "to_byte": (words.ends[last_word] - words.byte_offsets[row]).astype(
                np.int32
            ),
        }

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extend seeds into matches. Uncovered windows are emitted with hashes instead of a source."""
        for chunk in arrays.iter_chunks(batches):
            words = WordIndex(chunk["text"])
            hashes = words.hashes()
            seeds = _ExtendedSeeds(chunk["excerpts"], hashes, words.offsets, self)
            tables = [
                self._matches(chunk, words.offsets, seeds),
                self._uncovered(chunk, hashes, words.offsets, seeds),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    def _matches(
        self, chunk: pa.RecordBatch, offsets: np.ndarray, seeds: "_ExtendedSeeds"
    ) -> pa.Table:
        """Return extensions at least one window long, merging overlaps with the same excerpt and diagonal (shift)."""
        long_seeds = np.flatnonzero(seeds.end - seeds.start >= self.window)
        _, first_indices, diagonal = np.unique(
            (seeds.excerpt[long_seeds] << 32) + seeds.shift[long_seeds],
            return_index=True,
            return_inverse=True,
        )
        diagonal, start, end = arrays.merge_spans(
            diagonal, seeds.start[long_seeds], seeds.end[long_seeds]
        )
        seed_idx = long_seeds[first_indices[diagonal]]
        row = seeds.row[seed_idx]
        sources = chunk["excerpts"].flatten()
        return pa.table(
            {
                **{name: chunk[name].take(row) for name in KEY},
                "start": start - offsets[row],
                "end": end - offsets[row],
                **{
                    name: sources.field(name).take(seeds.excerpt[seed_idx])
                    for name in _SOURCE_KEY
                },
                "shift": seeds.shift[seed_idx],
            }
        )

    def _uncovered(
        self,
        chunk: pa.RecordBatch,
        hashes: np.ndarray,
        offsets: np.ndarray,
        seeds: "_ExtendedSeeds",
    ) -> pa.Table:
        """Return windows whose anchor has a seed but that are not fully covered by its extension."""
        ngram_hashes = hash_word_ngrams(hashes, self.anchor)
        starts, anchors = arrays.winnow(ngram_hashes, offsets, self.anchor, self.window)
        covered_from = np.zeros(len(hashes), np.int64)
        covered_to = np.full(len(hashes), len(hashes))
        covered_from[seeds.place], covered_to[seeds.place] = seeds.start, seeds.end
        is_uncovered = (starts < covered_from[anchors]) | (
            starts + self.window > covered_to[anchors]
        )
        starts = starts[is_uncovered]
        anchors = anchors[is_uncovered]
        row = arrays.find_run_indices(starts, offsets)
        return pa.table(
            {
                **{name: chunk[name].take(row) for name in KEY},
                "start": starts - offsets[row],
                "end": starts - offsets[row] + self.window,
                "anchor_hash": ngram_hashes[anchors].view(np.int64),
                "window_hash": hash_word_ngrams(hashes, self.window)[starts].view(
                    np.int64
                ),
            }
        )


class _ExtendedSeeds:
    """A batch of seeds, each with a ``row`` and ``excerpt`` index, extended from ``place`` to ``start`` and ``end``.

    ``place``, ``start`` and ``end`` are word offsets within the batch. ``shift`` is a seed's position in its own text
    minus its position in the source text.
    """

    def __init__(
        self,
        excerpt_lists: pa.Array,
        hashes: np.ndarray,
        offsets: np.ndarray,
        matcher: _SeedMatcher,
    ) -> None:
        excerpts = excerpt_lists.flatten()
        source_words = WordIndex(excerpts.field("body"))
        source_hashes = source_words.hashes()
        word_idx, source_word_idx = (
            field.to_numpy().astype(np.int64)
            for field in excerpts.field("seeds").flatten().flatten()
        )
        self.excerpt = pc.list_parent_indices(excerpts.field("seeds")).to_numpy()
        self.row = pc.list_parent_indices(excerpt_lists).to_numpy()[self.excerpt]
        self.shift = word_idx - source_word_idx
        self.place = offsets[self.row] + word_idx
        excerpt_pos = (
            source_word_idx - excerpts.field("first_word").to_numpy()[self.excerpt]
        )
        source_pos = source_words.offsets[self.excerpt] + excerpt_pos

        def count_matching_words(steps: range, limits: np.ndarray) -> np.ndarray:
            counts = np.zeros(len(limits), np.int64)
            active = np.arange(len(limits))
            for num_matched, step in enumerate(steps):
                active = active[limits[active] > num_matched]
                active = active[
                    hashes[self.place[active] + step]
                    == source_hashes[source_pos[active] + step]
                ]
                counts[active] += 1
            return counts

        forward_limits = np.minimum(
            offsets[self.row + 1] - self.place,
            source_words.offsets[self.excerpt + 1] - source_pos,
        )
        self.start = self.place - count_matching_words(
            range(-1, -matcher.reach - 1, -1), np.minimum(word_idx, excerpt_pos)
        )
        self.end = self.place + count_matching_words(
            range(matcher.window), forward_limits
        )


def _spans_per_document(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    with Workspace() as workspace:
        repeats = _find_maximal_repeats(
            workspace, texts, _SeedMatcher(min_words, min(anchor_words, min_words))
        )
        return store(
            repeats.groupBy(*KEY).agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )


def _find_maximal_repeats(
    workspace: Workspace, texts: DataFrame, matcher: _SeedMatcher
) -> DataFrame:
    anchors = workspace.store(find_shared_keys(texts, matcher.anchors, _ANCHOR_SCHEMA))
    seeds = _with_first_occurrence(
        workspace, anchors, ["key"], ["word", "from_byte", "to_byte"]
    )
    texts_with_excerpts = deduplicate_texts(texts).join(
        _collect_source_excerpts(workspace, texts, seeds, matcher.reach), KEY
    )
    results = workspace.store(
        texts_with_excerpts.mapInArrow(
            matcher.extend, f"{_MATCH_SCHEMA}, anchor_hash bigint, window_hash bigint"
        )
    )
    uncovered = results.where("source_doc IS NULL")
    reseeded = _with_first_occurrence(
        workspace, uncovered, ["anchor_hash", "window_hash"], ["start"]
    ).selectExpr(
        *KEY, "start", "end", "first.doc", "first.variant", "start - first.start"
    )
    extended = results.where("source_doc IS NOT NULL").drop(
        "anchor_hash", "window_hash"
    )
    return _merge_diagonal_matches(extended.union(reseeded))


def _with_first_occurrence(
    workspace: Workspace, df: DataFrame, keys: list[str], position_cols: list[str]
) -> DataFrame:
    """Return every row after the first for each key, with the first occurrence in a ``first`` column."""
    occurrence = struct(*KEY, *position_cols)
    return workspace.with_group_figures(df, keys, first=F.min(occurrence)).where(
        occurrence > col("first")
    )


def _collect_source_excerpts(
    workspace: Workspace, texts: DataFrame, seeds: DataFrame, context_words: int
) -> DataFrame:
    """Collect the source ``excerpts`` needed to extend each document's seeds.

    Each excerpt is extracted once, regardless of how many documents reference it.
    """
    seeds_with_source = seeds.selectExpr(
        *KEY,
        "word",
        "first",
        "first.doc AS source_doc",
        "first.variant AS source_variant",
    )
    grouped = seeds_with_source.groupBy(
        *KEY, *_SOURCE_KEY, floor(col("first.word") / _EXCERPT_WORDS).alias("page")
    ).agg(
        greatest(F.min("first.word") - context_words, lit(0)).alias("first_word"),
        F.min("first.from_byte").alias("start"),
        (F.max("first.to_byte") - F.min("first.from_byte")).alias("size"),
        collect_set(struct("word", col("first.word").alias("source_word"))).alias(
            "seeds"
        ),
    )
    requests = workspace.store(grouped)
    source_spans = requests.groupBy(*_SOURCE_KEY).agg(
        collect_set(struct("start", "size")).alias("places")
    )
    sources = (
        deduplicate_texts(texts)
        .toDF(*_SOURCE_KEY, "text")
        .join(source_spans, _SOURCE_KEY)
    )
    excerpts = lookup(
        requests,
        sources.select(*_SOURCE_KEY, explode_span_bodies("places")),
        [*_SOURCE_KEY, "start", "size"],
    )
    excerpt_struct = struct(*_SOURCE_KEY, "first_word", "body", "seeds")
    return excerpts.groupBy(*KEY).agg(collect_list(excerpt_struct).alias("excerpts"))


def _merge_diagonal_matches(matches: DataFrame) -> DataFrame:
    diagonal_keys = [*KEY, *_SOURCE_KEY, "shift"]
    window_spec = Window.partitionBy(*diagonal_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("opens", col("start") > prev_max_end)
    numbered = flagged.withColumn("repeat", count_if("opens").over(window_spec))
    return numbered.groupBy(*diagonal_keys, "repeat").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _word_spans_to_bytes(
    words: WordIndex, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word spans to byte ranges in the buffer, including trailing whitespace."""
    word_starts = np.append(words.starts, len(words.data))
    to_byte = np.minimum(
        word_starts[words.offsets[row] + end], words.byte_offsets[row + 1]
    )
    return word_starts[words.offsets[row] + start], to_byte


def _locate_word_spans(
    texts: pa.Array, *spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _word_spans_to_bytes(WordIndex(texts), *spans)


def _remove_word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        words = WordIndex(chunk["text"])
        row, start, end = arrays.merge_spans(*arrays.flatten_spans(chunk["spans"]))
        from_byte, to_byte = _word_spans_to_bytes(words, row, start, end)
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "n_words": np.diff(words.offsets),
                "n_removed": np.bincount(row, end - start, len(chunk)).astype(np.int64),
                "spans": arrays.build_span_lists(len(chunk), row, start, end),
                "text": arrays.remove_byte_spans(
                    words.data, words.byte_offsets, from_byte, to_byte
                ),
            }
        )
