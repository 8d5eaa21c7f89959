"""Tests for tokenization, best-fit bin packing and its lower bounds."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.bin_packing import best_fit_decreasing, bin_lower_bound
from forecourt.llm.packing import Packer, assemble_sequences
from forecourt.llm.queries import packed_pieces, standard_tokenizer
from forecourt.llm.tokenizing import Encoder
from tests.compare import assert_same_rows
from tests.llm.conftest import read_document_rows
from tests.llm.corpora import make_df


def count_sequences(pieces, capacity):
    """Return the number of packed sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(total <= capacity for total in sequence_lengths.values())
    return len(sequence_lengths)


def optimal_bin_count(lengths, capacity, bins=()):
    if not lengths:
        return len(bins)
    first, *rest = lengths
    choices = {
        (*bins[:i], load + first, *bins[i + 1 :]) for i, load in enumerate((*bins, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


def test_every_token_is_packed_exactly_once(spark, corpus_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(standard_tokenizer(tokenizer_dir))
    expected = []
    for doc in read_document_rows(corpus_dir):
        ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (doc["doc_id"], piece_index, start, len(chunk), zlib.crc32(chunk))
            )
    pieces = packed_pieces(spark, corpus_dir).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert (
        count_sequences(pieces, 2048)
        <= 1.02 * sum(piece.length for piece in pieces) / 2048 + 1
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_tokenizer(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    texts = [
        "",
        " \n",
        "It's ΟΔΟΣ e\u0301 \u0301x İ",
        "a<|endoftext|>b <|startoftext|>",
    ]
    texts += ["1\u00a02\x1c3\x85 \u2003", "x\x00"]
    encoder = Encoder(tokenizer)
    for batch in (texts, texts[:2], texts[::-1]):
        ids, offsets = encoder.encode(pa.array(["skipped", *batch]).slice(1))
        encoded = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=7), st.sampled_from([20, 21, 24])
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert (
        bin_lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
        <= len(set(bins))
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_lower_bound(np.full(30, 34), 100) == 15
    assert bin_lower_bound(np.array([60] * 10 + [45] * 10), 100) == 15


def test_best_fit_picks_fullest_bin_with_enough_space():
    bins, offsets = best_fit_decreasing(np.array([7, 4, 4, 2]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 4, 8])


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    rng = random.Random(1)
    pieces = make_df(
        spark,
        [(doc_id, rng.randint(20, 55)) for doc_id in range(3000)],
        "doc_id bigint, length bigint",
    )
    counts = []
    for exchanges in (0, 3):
        packed = (
            Packer(100, partition_pieces=100, exchanges=exchanges)
            .pack(pieces)
            .collect()
        )
        assert sorted(piece.doc_id for piece in packed) == list(range(3000))
        assert {piece.item for piece in packed} == {"item"}
        counts.append(count_sequences(packed, 100))
    assert counts[1] < counts[0]


def test_duplicate_rows_are_all_packed_with_zero_optimality_gap(spark, tokenizer_dir):
    docs = make_df(
        spark, [(1, "a b c d e"), (1, "a b c d e"), (None, "a"), (2, None), (3, "")]
    )
    packed = Packer(capacity=4).pack_documents(
        docs, standard_tokenizer(tokenizer_dir), end_id=7
    )
    assert count_sequences(packed.collect(), 4) == 4
    assert {piece.gap for piece in packed.collect()} == {0}
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    ]
    assert [len(ids) for ids in sequences] == [4] * 4 and sum(
        ids.count(7) for ids in sequences
    ) == 5


def test_certificate_lower_bound_is_global_across_partitions(spark):
    pieces = make_df(spark, [(34,)] * 60, "length bigint")
    default_packer = Packer(100)
    partitioned_packer = Packer(100, partition_pieces=3, exchanges=0)
    assert default_packer.certify(default_packer.pack(pieces)) == (30, 30, 960)
    packed = partitioned_packer.pack(pieces)
    certificate = partitioned_packer.certify(packed)
    assert (
        certificate.sequences
        == count_sequences(packed.collect(), 100)
        > certificate.lower_bound
        == 30
    )
    assert partitioned_packer.certify(packed.where("false")) == (0, 0, 0)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="does not fit"):
        Packer(capacity=10).pack(make_df(spark, [(length,)], "length bigint"))
