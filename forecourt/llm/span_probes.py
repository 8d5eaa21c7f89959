"""Span equality and longest common extension queries between any two documents in a corpus, using prefix hashes.

A probe's two texts are never joined to each other. Each document is joined to its requested spans, in pages of bounded
size, and produces one hash per span (see :class:`forecourt.llm.fingerprints.PrefixHashes`). The cost of a probe is
therefore independent of span length, and a document referenced by many probes is not copied for each one.

A probe has ``doc_id``, ``start``, ``other_doc_id`` and ``other_start`` columns. Offsets are zero-based, in code points.
Every probe row, including duplicates, gets a result and keeps its other columns; an existing column with the result's
name is overwritten. The result is null if the probe has a null key or references a missing document. Null text is
treated as empty. If an id has several texts, the first in the order defined by :mod:`forecourt.llm.documents` is used.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from forecourt.functions.expressions import is_true
from forecourt.llm.arrays import iter_chunks, counts_to_offsets, flatten_spans
from forecourt.llm.documents import key_columns, or_empty
from forecourt.llm.fingerprints import PowerTable, PrefixHashes
from forecourt.llm.workspace import Workspace, store
from forecourt.operators.joins import lookup

_PROBE_KEY = ["doc_id", "start", "other_doc_id", "other_start"]
_SPAN = ["doc_id", "start", "length"]
_OTHER_SPAN = ["other_doc_id", "other_start", "length"]


def probe_equality(
    docs: DataFrame, probes: DataFrame, page_spans: int = 1 << 14
) -> DataFrame:
    """Add ``equal``: whether the two spans of ``length`` characters match. False if either is out of bounds.

    ``page_spans`` is a soft limit on the number of spans per page for a document. It does not affect the result.
    """
    keys = [*_PROBE_KEY, "length"]
    with Workspace() as workspace:
        texts, resolved_probes = _resolve_probes(workspace, docs, probes, keys)
        results = store(
            _compare_spans(workspace, texts, resolved_probes, page_spans).select(
                *keys, "equal"
            )
        )
    return _join_probe_results(probes, results, keys, "equal")


def probe_extensions(
    docs: DataFrame, probes: DataFrame, halvings: int = 4, page_spans: int = 1 << 14
) -> DataFrame:
    """Add ``extension``: the length of the longest common prefix at the two offsets. 0 if either is out of bounds.

    Runs a binary search for all probes in parallel. Each pass over the texts performs ``halvings`` bisection steps at
    once by hashing every length those steps could test. Higher values mean fewer passes but more hashes.
    """
    if halvings < 1:
        raise ValueError(f"A pass halves the search at least once, got {halvings}")
    fanout = 1 << halvings
    low = col("low")
    high = col("high")
    lengths = transform(
        sequence(lit(1), lit(fanout - 1)),
        lambda i: low + ceil((high - low) * i / fanout),
    )
    bounds = expr("max(if(equal, length, low)) AS low"), expr(
        "min(if(equal, high, length - 1)) AS high"
    )
    with Workspace() as workspace:
        texts, resolved_probes = _resolve_probes(workspace, docs, probes, _PROBE_KEY)
        initial_ranges = resolved_probes.selectExpr(
            "*", "0L AS low", "greatest(room, 0L) AS high"
        )
        search_ranges, n_active = workspace.store_and_measure(
            initial_ranges, count_if(low < high)
        )
        converged = search_ranges.where(low >= high)
        while n_active:
            with Workspace() as pass_workspace:
                candidates = search_ranges.where(low < high).withColumn(
                    "length", explode(array_distinct(lengths))
                )
                narrowed = (
                    _compare_spans(pass_workspace, texts, candidates, page_spans)
                    .groupBy(*_PROBE_KEY, "room")
                    .agg(*bounds)
                )
                search_ranges, n_active = workspace.store_and_measure(
                    narrowed, count_if(low < high)
                )
            converged = converged.unionByName(search_ranges.where(low >= high))
        results = store(converged.select(*_PROBE_KEY, low.alias("extension")))
    return _join_probe_results(probes, results, _PROBE_KEY, "extension")


def _resolve_probes(
    workspace: Workspace, docs: DataFrame, probes: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the referenced texts and distinct resolvable probes, with ``room``, the longest span both texts allow."""
    unique_probes = workspace.store(
        probes.select(*(col(key).cast("bigint") for key in keys)).dropna().distinct()
    )
    doc_ids = unique_probes.select(
        explode(array("doc_id", "other_doc_id")).alias("doc")
    ).distinct()
    keyed = docs.where("doc_id IS NOT NULL").select(
        *key_columns(), or_empty("text").alias("text")
    )
    first_texts = (
        keyed.join(doc_ids, "doc", "left_semi")
        .groupBy("doc")
        .agg(min_by("text", "variant"))
    )
    texts = workspace.store(
        first_texts.toDF("doc_id", "text").withColumn("size", length("text"))
    )
    sizes = texts.select("doc_id", "size")
    with_sizes = unique_probes.join(sizes, "doc_id").join(
        sizes.toDF("other_doc_id", "other_size"), "other_doc_id"
    )
    max_length_expr = "if(least(start, other_start) < 0, -1, least(size - start, other_size - other_start)) AS room"
    return texts.drop("size"), workspace.store(
        with_sizes.selectExpr(*keys, max_length_expr)
    )


def _compare_spans(
    workspace: Workspace, texts: DataFrame, probes: DataFrame, page_spans: int
) -> DataFrame:
    """Add ``equal`` to each resolved probe by comparing the hashes of its two spans."""
    in_bounds = probes.where("length BETWEEN 0 AND room")
    spans = workspace.store(
        in_bounds.select(*_SPAN).union(in_bounds.select(*_OTHER_SPAN)).distinct()
    )
    with_page_counts = workspace.with_group_figures(
        spans, ["doc_id"], pages=ceil(count("*") / page_spans)
    )
    by_page = with_page_counts.groupBy(
        "doc_id", pmod(xxhash64("start", "length"), "pages").alias("page")
    )
    pages = by_page.agg(
        expr("collect_list(struct(start, start + length AS end)) AS spans")
    )
    schema = "doc_id bigint, start bigint, length bigint, hash bigint"
    hashes = workspace.store(
        pages.join(texts, "doc_id").mapInArrow(_hash_spans, schema)
    )
    with_hashes = lookup(
        lookup(probes, hashes, _SPAN),
        hashes.toDF(*_OTHER_SPAN, "other_hash"),
        _OTHER_SPAN,
    )
    return with_hashes.withColumn("equal", is_true(col("hash") == col("other_hash")))


def _hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = PowerTable()
    for chunk in iter_chunks(batches):
        row_idx, starts, ends = flatten_spans(chunk["spans"])
        split_points = counts_to_offsets(np.bincount(row_idx))[1:-1]
        pages = zip(
            chunk["text"].to_pylist(),
            np.split(starts, split_points),
            np.split(ends, split_points),
        )
        hashes = np.concatenate(
            [PrefixHashes(text, powers).spans(*spans) for text, *spans in pages]
        )
        yield pa.record_batch(
            [chunk["doc_id"].take(row_idx), starts, ends - starts, hashes],
            [*_SPAN, "hash"],
        )


def _join_probe_results(
    probes: DataFrame, results: DataFrame, keys: list[str], result_col: str
) -> DataFrame:
    keyed = probes.select(
        *(col(key).cast("bigint") for key in keys), struct("*").alias("row")
    )
    return (
        lookup(keyed, results, keys)
        .select(col("row").withField(result_col, col(result_col)).alias("row"))
        .select("row.*")
    )
