"""Tests for two-stage suffix sorting and suffix-array deduplication, checked against naive sorting and counting."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.queries import repeated_bytes
from forecourt.llm.suffix_array import build_lcp_array, build_suffix_array
from forecourt.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import assert_same_rows
from tests.llm.conftest import read_document_rows
from tests.llm.corpora import make_df, make_overlapping_docs, random_words

BYTE_RUNS = st.tuples(
    st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff", b"cab"]), st.integers(1, 70)
)


def brute_force_dedup(rows, size):
    """Yield each row's ID, byte length, removed byte count, removed span count and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + size])
        for text in texts
        for start in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - size + 1):
            if counts[hash(text[start : start + size])] > 1:
                removed[start : start + size] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        yield doc_id, len(text), int(removed.sum()), n_spans, np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


def summarize_result(result):
    return result.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")


@settings(deadline=None, database=None)
@given(
    st.lists(BYTE_RUNS, min_size=1, max_size=8),
    st.sampled_from([1, 7, 56, 57, 130, 2000]),
)
def test_suffix_array_is_sorted_and_lcp_array_is_exact(runs, depth):
    text = b"".join(pattern * count for pattern, count in runs)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\x00") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes))]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


def test_repeated_bytes_query_matches_brute_force(spark, corpus_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_document_rows(corpus_dir)]
    expected = [
        (*stats, sha256(kept_bytes).hexdigest())
        for *stats, kept_bytes in brute_force_dedup(rows, 400)
    ]
    assert_same_rows(repeated_bytes(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("size", "shard_bytes"), [(130, 1 << 19), (130, 1500), (400, 2500), (1, 1 << 19)]
)
def test_splitting_skewed_anchors_preserves_results(spark, size, shard_bytes):
    rows = make_overlapping_docs(5, 120)
    assert_same_rows(
        summarize_result(
            remove_repeated_bytes(make_df(spark, rows), size, shard_bytes)
        ),
        brute_force_dedup(rows, size),
    )


def test_persistently_skewed_anchors_are_split_into_single_windows(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in range(40)
    ]
    assert_same_rows(
        summarize_result(remove_repeated_bytes(make_df(spark, rows), 16, 40)),
        brute_force_dedup(rows, 16),
    )


def test_periodic_texts_match_brute_force_despite_pruning(spark):
    rng = random.Random(2)

    def make_periodic_text():
        pattern = "".join(
            rng.choices("abc-", k=rng.choice([1, 1, 2, 3, 7, 19, 29, 31, 45]))
        )
        return (pattern * 300)[: rng.choice([39, 40, 41, 60, 300])] + str(rng.random())[
            : rng.randrange(12)
        ]

    rows = [
        (doc_id, "".join(make_periodic_text() for _ in range(rng.randrange(4))))
        for doc_id in range(150)
    ]
    rows.append((-1, "x" * 600_000))
    result = summarize_result(remove_repeated_bytes(make_df(spark, rows * 2), 40))
    assert_same_rows(result, [*brute_force_dedup(rows, 40)] * 2)


def test_matches_do_not_cross_document_boundaries(spark):
    text = " ".join(random_words(1, 100)).replace("é", "e")[:400]
    rows = [
        (1, text[:200]),
        (2, text[200:]),
        (3, text),
        (4, text[:399]),
        (5, "z" * 401),
        (6, "y" * 400),
    ]
    removed = remove_repeated_bytes(make_df(spark, rows)).select("doc_id", "n_removed")
    assert_same_rows(removed, [(1, 0), (2, 0), (3, 0), (4, 0), (5, 401), (6, 0)])


def test_rows_count_as_one_document_only_if_id_and_text_match(spark):
    rows = [
        (1, "abcdefgh"),
        (1, "abcdefgh"),
        (2, "ijklmnop1"),
        (2, "ijklmnop2"),
        (None, "qrstuvwx"),
        (3, "qrstuvwx!"),
    ]
    assert_same_rows(
        remove_repeated_bytes(make_df(spark, rows), 8).select("doc_id", "kept"),
        [
            (1, b"abcdefgh"),
            (1, b"abcdefgh"),
            (2, b"1"),
            (2, b"2"),
            (None, b""),
            (3, b"!"),
        ],
    )
