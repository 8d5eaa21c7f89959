"""Tests for seed-and-extend deduplication, checked against a brute-force sliding-window scan."""

import random

import pytest

from forecourt.llm.substrings import find_repeats, remove_repeats
from tests.compare import as_tuples, assert_same_rows
from tests.llm.corpora import make_df, make_overlapping_docs, random_words


def split_words(text):
    return (text or "").encode().split()


def reference_removed_positions(rows, size):
    seen, removed = set(), {}
    for doc_id, text in sorted(rows):
        words, removed[doc_id] = split_words(text), set()
        for start in range(len(words) - size + 1):
            if (window := tuple(words[start : start + size])) in seen:
                removed[doc_id].update(range(start, start + size))
            seen.add(window)
    return removed


def make_two_word_vocab_texts(count):
    """Generate texts from a two-word vocabulary so that every anchor occurs in many contexts."""
    rng = random.Random(3)
    return [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(50))))
        for doc_id in range(count)
    ]


@pytest.mark.parametrize(
    ("rows", "size", "anchor"),
    [
        (make_overlapping_docs(1, 150), 20, 8),
        (make_overlapping_docs(2, 60), 5, 5),
        (make_two_word_vocab_texts(80), 11, 3),
        (make_two_word_vocab_texts(5), 1, 8),
    ],
)
def test_removes_exactly_the_previously_seen_windows(spark, rows, size, anchor):
    expected = reference_removed_positions(rows, size)
    texts = dict(rows)
    result = remove_repeats(make_df(spark, rows), size, anchor).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        words, removed = split_words(texts[row.doc_id]), expected[row.doc_id]
        assert {
            position for start, end in row.spans for position in range(start, end)
        } == removed
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.text) == [
            word for position, word in enumerate(words) if position not in removed
        ]


def test_every_repeat_references_an_earlier_matching_span(spark):
    rows = make_overlapping_docs(4, 80)
    words = {doc_id: split_words(text) for doc_id, text in rows}
    repeats = as_tuples(find_repeats(make_df(spark, rows)))
    assert repeats
    for doc_id, start, end, source_id, source_start in repeats:
        assert end - start >= 20 and (source_id, source_start) < (doc_id, start)
        assert (
            words[doc_id][start:end]
            == words[source_id][source_start : source_start + end - start]
        )


def test_long_passage_yields_one_maximal_repeat(spark):
    passage = random_words(1, 2000)
    rows = [
        (1, " ".join(["a", "b", *passage, "c"])),
        (2, " ".join(["d", *passage, "e"])),
    ]
    assert as_tuples(find_repeats(make_df(spark, rows))) == [(2, 1, 2001, 1, 2)]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    passage = " ".join(random_words(1, 25))
    rows = [
        (5, passage),
        (5, passage),
        (None, f"Kept\n{passage}\n  as\tit was"),
        (6, passage),
        (6, "other"),
        (7, None),
    ]
    assert_same_rows(
        remove_repeats(make_df(spark, rows)).select("doc_id", "n_removed", "text"),
        [
            (5, 0, passage),
            (5, 0, passage),
            (None, 25, "Kept\nas\tit was"),
            (6, 25, ""),
            (6, 0, "other"),
            (7, 0, ""),
        ],
    )
