"""Best-fit packing of documents into training sequences, with a lower bound on the number of sequences required.

Only lengths are shuffled during packing. Pieces are hashed into partitions of bounded size, and each is packed with
best-fit decreasing. A partition that meets its lower bound is provably optimal and is finalized. Partially filled
sequences from the remaining partitions are reshuffled, to combine pieces from different partitions, and repacked.
A new packing replaces the previous one only if it uses no more sequences.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.bin_packing import (
    best_fit_decreasing,
    bin_lower_bound,
    bin_lower_bound_from_counts,
)
from forecourt.llm.tokenizing import tokenize_into_pieces
from forecourt.llm.workspace import Workspace, store

_PLACEMENT_SCHEMA = "item bigint, length bigint, sequence_id bigint, offset bigint, open boolean, gap bigint"


class PackingStats(NamedTuple):
    """The number of ``sequences`` used, its ``lower_bound`` over all packings, and the number of ``padding`` tokens."""

    sequences: int
    lower_bound: int
    padding: int


@dataclass(frozen=True)
class Packer:
    """Packs pieces into sequences of at most ``capacity`` tokens, with up to ``exchanges`` reshuffle rounds.

    ``partition_pieces`` is the target number of pieces that one task packs at a time.
    """

    capacity: int = 2048
    partition_pieces: int = 50_000
    exchanges: int = 2

    def pack_documents(
        self, docs: DataFrame, tokenizer_path: str, end_id: int = 0
    ) -> DataFrame:
        """Tokenize ``docs`` with :func:`forecourt.llm.tokenizing.tokenize_into_pieces` and :meth:`pack` the pieces."""
        return self.pack(
            tokenize_into_pieces(docs, tokenizer_path, self.capacity, end_id)
        )

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence. Offsets are contiguous from 0.

        ``gap`` is the number of sequences that the piece's partition uses above its lower bound; 0 proves that
        partition's packing optimal. These three columns overwrite existing ones with the same names. Every row must
        have a ``length`` between 1 and the capacity, or an error is raised. Duplicate rows are each packed.
        """
        length = col("length").cast("bigint")
        validated_length = when(length.between(1, self.capacity), length).otherwise(
            raise_error("A piece does not fit")
        )
        # Materialize the ids before they are used, so a task retry cannot change them.
        item_cols = [
            monotonically_increasing_id().alias("item"),
            validated_length.alias("length"),
            struct("*").alias("row"),
        ]
        items = store(pieces.select(*item_cols))
        row = col("row")
        for name in ("sequence_id", "offset", "gap"):
            row = row.withField(name, col(name))
        return (
            items.join(self._places(items), "item")
            .select(row.alias("row"))
            .select("row.*")
        )

    def certify(self, packed: DataFrame) -> PackingStats:
        """Compare a complete :meth:`pack` result with the global lower bound. Empty input returns zeros.

        The total can exceed the global optimum even if every partition has a zero gap. This bound holds for any
        partitioning and only requires a histogram of piece lengths, which has at most ``capacity`` rows.
        """
        histogram = (
            packed.groupBy("length")
            .agg(count("*"), count_if(col("offset") == 0))
            .collect()
        )
        lengths, piece_counts, start_counts = (
            np.array(sorted(histogram), np.int64).reshape(-1, 3).T
        )
        num_sequences = int(start_counts.sum())
        padding = num_sequences * self.capacity - int(lengths @ piece_counts)
        return PackingStats(
            num_sequences,
            bin_lower_bound_from_counts(lengths, piece_counts, self.capacity),
            padding,
        )

    def _places(self, items: DataFrame) -> DataFrame:
        with Workspace() as workspace:
            # Start with each piece in its own sequence.
            pending, num_pending = (
                items.selectExpr(
                    "item", "length", "item AS sequence_id", "0L AS offset"
                ),
                items.count(),
            )
            finalized = []
            for round_index in range(self.exchanges + 1):
                placements, num_pending = workspace.store_and_measure(
                    self._repack(pending, num_pending, round_index), count_if("open")
                )
                pending = placements.where("open")
                finalized.append(placements.where("NOT open"))
                if not num_pending:
                    break
            for part in finalized:
                pending = pending.union(part)
            return store(pending.drop("length", "open"))

    def _repack(
        self, placements: DataFrame, num_pieces: int, round_index: int
    ) -> DataFrame:
        """Reshuffle and repack. Sequences stay intact, so a partition can always fall back to its input packing."""
        capacity = self.capacity

        def repack_partition(partition: pa.Table) -> pa.Table:
            return _repack_partition(partition, capacity)

        partition_id = pmod(
            xxhash64("sequence_id", lit(round_index)),
            lit(num_pieces // self.partition_pieces + 1),
        )
        partitioned = placements.select(
            "item", "length", "sequence_id", "offset", partition_id.alias("partition")
        )
        return partitioned.groupBy("partition").applyInArrow(
            repack_partition, _PLACEMENT_SCHEMA
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` in order and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    item, length, sequence_id, offset = (
        column.to_numpy() for column in partition.sort_by("item").columns[:4]
    )
    bins, new_offset = best_fit_decreasing(length, capacity)
    if np.count_nonzero(new_offset == 0) <= np.count_nonzero(offset == 0):
        sequence_id, offset = item[bins], new_offset
    _, sequence_index = np.unique(sequence_id, return_inverse=True)
    sequence_lengths = np.bincount(sequence_index, length)
    gap = len(sequence_lengths) - bin_lower_bound(length, capacity)
    is_open = (sequence_lengths[sequence_index] < capacity) & (gap > 0)
    columns = [item, length, sequence_id, offset, is_open, np.full(len(item), gap)]
    return pa.table(columns, ["item", "length", "sequence_id", "offset", "open", "gap"])
