"""Exact n-gram Jaccard similarity join and near-duplicate clustering.

Similar pairs are found with count-vector R-trees (:mod:`forecourt.llm.count_tree`). This module partitions the corpus
for that search.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Similar sets share signatures (:class:`forecourt.llm.shingles.Signatures`), so sets that share too few are pruned.
   The remaining candidates are grouped into *cells*, such that each similar pair occurs together in at least one.
3. Each cell is split into *blocks* of bounded size, and a task joins one pair of blocks (a *tile*) at a time.
4. Each block is first joined with its cell's first block, which contains the cell's most representative member.
   Members that reach that block's largest component are known to be connected. Only the remaining (*loose*) members
   are joined with the other blocks, so a large near-duplicate cluster takes linear time, even if each copy matches
   only the original. The cost is quadratic only among sets that are highly similar, but not enough to be connected.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from forecourt.llm.arrays import iter_chunks
from forecourt.llm.count_tree import SimilarityGraph
from forecourt.llm.documents import (
    KEY,
    KEY_SCHEMA,
    NULL_ID_SENTINEL,
    key_to_doc_id,
    to_keyed_rows,
    to_keyed_texts,
    deduplicate_texts,
)
from forecourt.llm.shared_keys import KeysAndColumns, find_shared_keys
from forecourt.llm.shingles import ShingleSets, Signatures
from forecourt.llm.workspace import Workspace, repartition_and_group, store
from forecourt.operators.graph import connected_components


class JaccardJoin(NamedTuple):
    """Result of :func:`jaccard_join`. Documents with identical shingle sets form a class, keyed by their smallest id.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``class_id``. ``pairs`` has one row per pair of similar
    classes, with ``class_a`` < ``class_b`` and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 17,
) -> JaccardJoin:
    """Return all similar pairs, with the same matching rules and edge cases as :func:`jaccard_components`.

    The number of pairs can be quadratic in the size of a cluster, so prefer that function if you only need clusters.
    """
    texts = to_keyed_texts(docs)
    matcher = _JaccardMatcher(shingle_words, threshold)
    with Workspace() as workspace:
        set_summaries = workspace.store(_summarize_shingle_sets(texts, matcher))
        classes = _group_identical_sets(workspace, set_summaries)
        members, _ = _build_cell_members(
            workspace, texts, classes, matcher, block_shingles
        )
        with_first_doc = set_summaries.join(
            classes.select(*KEY, "first_doc").distinct(), KEY, "left"
        )
        membership = with_first_doc.withColumn("class", coalesce("first_doc", "doc"))
        return JaccardJoin(
            store(
                membership.select(key_to_doc_id(), "n_shingles", key_to_doc_id("class"))
            ),
            store(_join_all_blocks(members, matcher)),
        )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 17,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents share an edge if their shingle sets have a Jaccard similarity of at least ``threshold``. A text that
    is null or has no words has no shingles and no edges. Edges connect ids, so rows with the same id are in the same
    component. A row with a null id has no edges and a null component. Shingles are compared by 64-bit hashes.

    ``block_shingles`` is the target number of shingles per block. It does not affect the result.
    """
    texts = to_keyed_texts(docs)
    matcher = _JaccardMatcher(shingle_words, threshold)
    set_summaries = store(_summarize_shingle_sets(texts, matcher))
    roots = _find_component_roots(texts, set_summaries, matcher, block_shingles)
    labelled = set_summaries.join(roots, "doc", "left").withColumn(
        "component", coalesce("root", "doc")
    )
    return labelled.select(key_to_doc_id(), "n_shingles", key_to_doc_id("component"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 17,
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in their component (see :func:`jaccard_components`).

    Rows with the same id and text are deduplicated, keeping the first by the JSON encoding of the other columns.
    """
    texts = to_keyed_texts(docs)
    matcher = _JaccardMatcher(shingle_words, threshold)
    with Workspace() as workspace:
        set_summaries = workspace.store(_summarize_shingle_sets(texts, matcher))
        roots = _find_component_roots(texts, set_summaries, matcher, block_shingles)
        duplicate_keys = store(
            set_summaries.join(roots, "doc", "left_semi").select(*KEY).distinct()
        )
    dedup_window = Window.partitionBy(*KEY).orderBy(
        to_json(col("row").withField("text", lit("")))
    )
    deduplicated = (
        to_keyed_rows(docs)
        .withColumn("n", row_number().over(dedup_window))
        .where("n = 1")
    )
    return deduplicated.join(duplicate_keys, KEY, "left_anti").select("row.*")


class _JaccardMatcher:
    """Executor-side operations on a batch of texts or a tile of two blocks."""

    def __init__(self, shingle_words: int, threshold: float) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )
        self._shingle_words = shingle_words
        # Use a fraction so that a pair exactly at the threshold matches.
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.signatures = Signatures(self._threshold)

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size and two hashes of each text's shingle set."""
        for chunk in iter_chunks(batches):
            shingle_sets = ShingleSets(chunk["text"], self._shingle_words)
            columns = [
                *chunk.select(KEY).columns,
                shingle_sets.sizes,
                *shingle_sets.digests(),
            ]
            yield pa.record_batch(columns, [*KEY, "n_shingles", "set_hash", "check"])

    def sign(self, chunk: pa.RecordBatch) -> KeysAndColumns:
        """Compute the signatures of each text's shingle set."""
        shingle_sets = ShingleSets(chunk["text"], self._shingle_words)
        keys, rows, size_classes = self.signatures.of(shingle_sets)
        return keys, {
            "set_hash": shingle_sets.digests()[0][rows],
            "size_class": size_classes.astype(np.int8),
        }

    def join_with_first_block(self, tile: pa.Table) -> pa.Table:
        """Return each member's component ``root`` within the tile and a ``loose`` flag.

        A member is loose if it is outside the first block and not connected to that block's largest component.
        """
        tile = tile.sort_by([(name, "ascending") for name in ("block", *KEY)])
        graph = self._graph(tile)
        rows = np.arange(len(tile))
        first_block_rows, other_rows = np.split(
            rows, [np.count_nonzero(tile["block"].to_numpy() == 0)]
        )
        graph.link(first_block_rows, first_block_rows)
        # All tiles of a cell contain the same first block, so they select the same pivot row.
        pivot = np.bincount(graph.labels[first_block_rows]).argsort(kind="stable")[-1:]
        graph.link(other_rows, rows)
        is_loose = (rows >= len(first_block_rows)) & ~np.isin(
            graph.labels, graph.labels[pivot]
        )
        roots = np.full(len(tile), NULL_ID_SENTINEL)
        np.minimum.at(roots, graph.labels, tile["doc"].to_numpy())
        columns = {name: tile[name] for name in ("cell", *KEY, "n_shingles")}
        return pa.table({**columns, "root": roots[graph.labels], "loose": is_loose})

    def join_across(self, tile: pa.Table) -> pa.Table:
        """Return enough edges to connect each probe row in the tile to all similar non-probe rows."""
        graph = self._graph(tile)
        is_probe = tile["is_probe"].to_numpy()
        graph.link(np.flatnonzero(is_probe), np.flatnonzero(~is_probe))
        non_root_rows = np.flatnonzero(graph.labels != np.arange(len(tile)))
        return pa.table(
            {
                "a": tile["doc"].take(non_root_rows),
                "b": tile["doc"].take(graph.labels[non_root_rows]),
            }
        )

    def list_pairs(self, tile: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the similar pairs between a tile's two blocks, or within the block if there is only one."""
        graph = self._graph(tile)
        doc_ids = tile["doc"].to_numpy()
        block_ids = tile["block"].to_numpy()
        sides = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("low", "high")
        )
        for probe, matches, similarity in graph.pairs(*sides):
            if len(matches):
                pair_ids = np.minimum(doc_ids[matches], doc_ids[probe]), np.maximum(
                    doc_ids[matches], doc_ids[probe]
                )
                yield pa.record_batch(
                    [*pair_ids, similarity], ["class_a", "class_b", "similarity"]
                )

    def _graph(self, tile: pa.Table) -> SimilarityGraph:
        return SimilarityGraph(
            ShingleSets(tile["text"].combine_chunks(), self._shingle_words),
            self._threshold,
        )


def _summarize_shingle_sets(texts: DataFrame, matcher: _JaccardMatcher) -> DataFrame:
    return texts.mapInArrow(
        matcher.describe,
        f"{KEY_SCHEMA}, n_shingles bigint, set_hash bigint, check bigint",
    )


def _find_component_roots(
    texts: DataFrame,
    set_summaries: DataFrame,
    matcher: _JaccardMatcher,
    block_shingles: int,
) -> DataFrame:
    """Map each ``doc`` to its ``root``, the smallest id in its component. Roots themselves are omitted."""
    with Workspace() as workspace:
        classes = _group_identical_sets(workspace, set_summaries)
        members, max_blocks = _build_cell_members(
            workspace, texts, classes, matcher, block_shingles
        )
        first_pass = workspace.store(_join_first_blocks(members, matcher))
        edges = classes.select("doc", "first_doc").union(
            first_pass.select("doc", "root")
        )
        if max_blocks > 2:
            loose = workspace.store(
                _assign_blocks(
                    workspace, first_pass.where("loose"), block_shingles, "doc"
                )
            )
            edges = edges.union(_meet_other_blocks(members, loose, matcher))
        return connected_components(edges.toDF("a", "b")).toDF("doc", "root")


def _group_identical_sets(workspace: Workspace, set_summaries: DataFrame) -> DataFrame:
    """Keep the rows that have an id and shingles, and add ``first_doc``, the smallest id with the same shingle set."""
    eligible = set_summaries.where(
        (col("n_shingles") > 0) & (col("doc") != NULL_ID_SENTINEL)
    )
    return workspace.with_group_figures(
        eligible, ["set_hash", "check"], first_doc=F.min("doc")
    )


def _build_cell_members(
    workspace: Workspace,
    texts: DataFrame,
    classes: DataFrame,
    matcher: _JaccardMatcher,
    block_shingles: int,
) -> tuple[DataFrame, int]:
    """Return the members of non-singleton cells, with their block and text, and the maximum block count per cell."""
    representatives = classes.where("doc = first_doc").select(
        *KEY, "n_shingles", "set_hash"
    )
    with_cells = workspace.store(
        _assign_cells(workspace, texts, matcher)
        .join(representatives, "set_hash")
        .distinct()
    )
    with_blocks = _assign_blocks(workspace, with_cells, block_shingles, "echoes").where(
        "members > 1"
    )
    assignments = with_blocks.groupBy(*KEY).agg(
        collect_list(struct("n_shingles", "cell", "block", "blocks")).alias("seats")
    )
    members = (
        deduplicate_texts(texts)
        .join(assignments, KEY)
        .select(*KEY, "text", inline("seats"))
    )
    return workspace.store_and_measure(members, F.max("blocks"))


def _assign_cells(
    workspace: Workspace, texts: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Assign each candidate ``set_hash`` to cells. ``echoes`` is the total frequency of its shared signatures.

    Each signature maps its sets to one *hub*, their smallest hash. A set can skip its ``quorum - 1`` most frequent
    signatures, which are mostly boilerplate. Each hub is then remapped to its own smallest hub, so that a
    near-duplicate cluster ends up in a single cell. Merging cells never separates a pair.
    """
    shared_keys = workspace.store(
        find_shared_keys(
            texts, matcher.sign, "set_hash bigint, size_class tinyint"
        ).distinct()
    )
    with_key_stats = workspace.with_group_figures(
        shared_keys, ["key"], sharers=F.count("*"), hub=F.min("set_hash")
    )
    by_set = with_key_stats.where("sharers > 1").groupBy("set_hash", "size_class")
    hubs_by_frequency = sort_array(
        collect_list(struct("sharers", "key", "hub")), asc=False
    )["hub"]
    quorum = lit(matcher.signatures.quorums().tolist())[col("size_class")]
    required_hubs = array_distinct(F.slice("hubs", quorum, size("hubs")))
    set_stats = by_set.agg(
        hubs_by_frequency.alias("hubs"), F.sum("sharers").alias("echoes")
    )
    hubs = workspace.store(
        set_stats.select("set_hash", "echoes", explode(required_hubs).alias("hub"))
    )
    remapped = hubs.join(
        workspace.store(
            hubs.groupBy("set_hash").agg(F.min("hub")).toDF("hub", "moved")
        ),
        "hub",
        "left",
    )
    return remapped.groupBy("set_hash", coalesce("moved", "hub").alias("cell")).agg(
        F.max("echoes").alias("echoes")
    )


def _assign_blocks(
    workspace: Workspace, members: DataFrame, block_shingles: int, rank_col: str
) -> DataFrame:
    """Add each member's ``block`` and the number of ``members`` and ``blocks`` in its cell.

    The member with the highest value in ``rank_col`` is assigned to the first block.
    """
    num_blocks = least(ceil(F.sum("n_shingles") / block_shingles), F.count("*"))
    top_doc = max_by("doc", struct(rank_col, "variant"))
    with_cell_stats = workspace.with_group_figures(
        members, ["cell"], members=F.count("*"), blocks=num_blocks, top=top_doc
    )
    return with_cell_stats.withColumn(
        "block", expr("if(doc = top, 0, pmod(xxhash64(doc, variant), blocks))")
    )


def _join_all_blocks(members: DataFrame, matcher: _JaccardMatcher) -> DataFrame:
    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return matcher.list_pairs(pa.Table.from_batches(batches))

    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    tiled = members.withColumn("other", explode(_index_range(0, "blocks"))).withColumns(
        tile_keys
    )
    schema = "class_a bigint, class_b bigint, similarity double"
    pairs = repartition_and_group(tiled, "cell", *tile_keys).applyInArrow(
        list_pairs, schema
    )
    return (
        pairs.where("class_a < class_b")
        .groupBy("class_a", "class_b")
        .agg(F.max("similarity").alias("similarity"))
    )


def _join_first_blocks(members: DataFrame, matcher: _JaccardMatcher) -> DataFrame:
    tile_ids = when(col("block") == 0, _index_range(0, "blocks")).otherwise(
        array("block")
    )
    tiled = repartition_and_group(
        members.withColumn("tile", explode(tile_ids)), "cell", "tile"
    )
    schema = f"cell bigint, {KEY_SCHEMA}, n_shingles bigint, root bigint, loose boolean"
    return tiled.applyInArrow(lambda tile: matcher.join_with_first_block(tile), schema)


def _meet_other_blocks(
    members: DataFrame, loose: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Return the edges between the loose members, split into probe blocks (``lot``), and all blocks but the first."""
    probe_blocks = loose.selectExpr("cell", *KEY, "block AS lot", "blocks AS lots")
    remaining = members.where("blocks > 2 AND block > 0")
    probe_side = remaining.join(probe_blocks, ["cell", *KEY]).withColumn(
        "block", explode(_index_range(1, "blocks"))
    )
    build_side = remaining.join(
        probe_blocks.select("cell", "lots").distinct(), "cell"
    ).withColumn("lot", explode(_index_range(0, "lots")))
    combined = probe_side.withColumn("is_probe", lit(True)).unionByName(
        build_side.withColumn("is_probe", lit(False))
    )
    tiled = repartition_and_group(
        combined.select("cell", "lot", "block", "is_probe", "doc", "text"),
        "cell",
        "lot",
        "block",
    )
    return tiled.applyInArrow(
        lambda tile: matcher.join_across(tile), "a bigint, b bigint"
    )


def _index_range(first: int, count: str) -> Column:
    """Return an array of the integers from ``first`` (inclusive) to the value of column ``count`` (exclusive)."""
    return sequence(lit(first).cast("bigint"), col(count) - 1)
