"""Tests for the Jaccard similarity join and its helpers, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import jaccard
from forecourt.llm.count_tree import CountTree
from forecourt.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from forecourt.llm.shingles import ShingleSets, Signatures
from tests.compare import assert_same_rows
from tests.llm.corpora import apply_random_edits, make_df, random_words


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def similar_pairs(rows, size, threshold):
    sets = [
        (doc_id, shingles)
        for doc_id, text in rows
        if (shingles := get_shingles(text, size))
    ]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(sets, 2)
        if len(x & y) >= Fraction(str(threshold)) * len(x | y)
    ]


def brute_force_clusters(rows, size, threshold):
    component = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in similar_pairs(rows, size, threshold):
        low, high = sorted([component[a], component[b]])
        component = {
            doc_id: low if label == high else label
            for doc_id, label in component.items()
        }
    return [
        (doc_id, len(get_shingles(text, size)), component[doc_id])
        for doc_id, text in rows
    ]


def make_near_duplicate_docs(seed):
    """Generate near-duplicates above and below any similarity threshold, plus edit chains with dissimilar endpoints."""
    rng, texts = random.Random(seed), []
    for group, length in enumerate([12, 30, 57, 88, 130, 200]):
        original = revision = random_words(seed + group, length)
        for _ in range(25):
            revision = apply_random_edits(revision, rng.randrange(1 << 30), 1)
            texts += [
                revision,
                apply_random_edits(
                    original, rng.randrange(1 << 30), rng.randrange(length // 25 + 2)
                ),
            ]
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("size", "threshold", "block"),
    [(3, 0.9, 1 << 17), (3, 0.9, 500), (5, 0.8, 300), (1, 0.5, 900), (2, 1.0, 500)],
)
def test_components_match_brute_force_for_any_block_size(spark, size, threshold, block):
    rows = make_near_duplicate_docs(size)
    result = jaccard_components(make_df(spark, rows), size, threshold, block)
    assert_same_rows(result, brute_force_clusters(rows, size, threshold))


@pytest.mark.parametrize(
    "rows",
    [[*make_near_duplicate_docs(9), (1000, None), (1001, "")], []],
    ids=["families", "empty"],
)
def test_join_returns_each_similar_pair_of_distinct_sets_once(spark, rows):
    sets = {doc_id: frozenset(get_shingles(text, 3)) for doc_id, text in rows}
    class_ids = {
        doc_id: min(d for d in sets if sets[d] == s) if s else doc_id
        for doc_id, s in sets.items()
    }
    pairs = similar_pairs(
        sorted(row for row in rows if class_ids[row[0]] == row[0]), 3, 0.8
    )
    joined = jaccard_join(make_df(spark, rows), 3, 0.8, block_shingles=900)
    assert_same_rows(
        joined.members,
        [(doc_id, len(sets[doc_id]), class_ids[doc_id]) for doc_id in sets],
    )
    assert_same_rows(
        joined.pairs,
        [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:11]).upper()),
        (3, " ".join(words[2:])),
    ]
    assert_same_rows(
        jaccard_components(make_df(spark, rows), 3, 0.9),
        [(1, 10, 1), (2, 9, 1), (3, 8, 3)],
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    words = random_words(1, 200)
    text = " ".join(words)
    edited = " ".join(apply_random_edits(words, 1, 1))
    docs = make_df(
        spark,
        [
            (3, text),
            (2, edited),
            (2, edited),
            (4, text),
            (None, text),
            (5, None),
            (6, ""),
            (7, "own"),
        ],
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_same_rows(
        deduped.select("doc_id", "root"),
        [(doc_id, "root") for doc_id in (2, None, 5, 6, 7)],
    )
    assert_same_rows(
        jaccard_components(docs).drop("n_shingles"),
        [(3, 2), (2, 2), (2, 2), (4, 2), (None, None), (5, 5), (6, 6), (7, 7)],
    )


def test_texts_with_same_id_share_a_component(spark):
    rows = [(1, "red"), (5, "red"), (5, "blue"), (9, "blue")]
    assert {
        row.component_id for row in jaccard_components(make_df(spark, rows)).collect()
    } == {1}


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 0.9, 0.97])
def test_similar_sets_share_a_quorum_of_signatures(threshold):
    texts = [text for _, text in make_near_duplicate_docs(11)]
    signatures = Signatures(Fraction(str(threshold)))
    doc_keys = [set() for _ in texts]
    for key, row, size_class in zip(*signatures.of(ShingleSets(pa.array(texts), 2))):
        doc_keys[row].add((size_class, key))
    quorums = signatures.quorums()
    for a, b in similar_pairs(list(enumerate(texts)), 2, threshold):
        shared_counts = np.bincount(
            [size_class for size_class, _ in doc_keys[a] & doc_keys[b]],
            minlength=len(quorums),
        )
        assert (shared_counts >= quorums).any()


def test_count_tree_search_matches_brute_force():
    rng = np.random.default_rng(1)
    points = rng.poisson(3, (40, 24))[rng.integers(40, size=3000)] + rng.poisson(
        0.2, (3000, 24)
    )
    tree = CountTree(points)
    for point in points[:50]:
        overlap = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(
            10 * overlap >= 9 * (points.sum(axis=1) + point.sum() - overlap)
        )
        assert sorted(tree.search(point, Fraction(9, 10))) == expected.tolist()


def test_star_shaped_cluster_needs_no_cross_block_comparisons(spark, monkeypatch):
    words = random_words(1, 200)
    rng = random.Random(1)
    rows = [(777, " ".join(words))]
    for doc_id in range(300):
        positions = rng.sample(range(200), 3)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"new{doc_id}" if i in positions else word
                    for i, word in enumerate(words)
                ),
            )
        )
    row_counts = []
    original = jaccard._meet_other_blocks
    monkeypatch.setattr(
        jaccard,
        "_meet_other_blocks",
        lambda *args: row_counts.append(args[1].count()) or original(*args),
    )
    assert {
        row.component_id
        for row in jaccard_components(make_df(spark, rows), 3, 0.9, 2000).collect()
    } == {0}
    assert row_counts == [0]
