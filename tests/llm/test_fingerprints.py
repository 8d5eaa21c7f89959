"""Tests for prefix hashes, checked against direct string comparison."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.fingerprints import (
    PowerTable,
    PrefixHashes,
    common_extensions,
    compare_versions,
    fingerprint,
    fingerprint_similarity,
    spans_equal,
)
from tests.compare import as_tuples, assert_same_rows
from tests.llm.corpora import make_edge_case_docs, make_df, random_words

TEXTS = st.text("ab\x00😀", max_size=40)
PLACES = st.integers(0, 20)
PAIRS = "pair int, text string, other string"


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS, TEXTS, TEXTS, PLACES, PLACES, PLACES)
def test_prefix_hashes_match_string_comparison(
    prefix, shared, suffix, start, other_start, length
):
    text = prefix + shared
    other = shared + suffix
    powers = PowerTable()
    left = PrefixHashes(text, powers)
    right = PrefixHashes(other, powers)
    for left_start, right_start in ((start, other_start), (len(prefix), 0)):
        common_length = len(
            os.path.commonprefix([text[left_start:], other[right_start:]])
        )
        assert left.common_extension(left_start, right, right_start) == common_length
        in_bounds = left_start <= len(text) and right_start <= len(other)
        assert left.span_equals(left_start, right, right_start, length) == (
            in_bounds and length <= common_length
        )


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    rows = [
        *make_edge_case_docs(),
        (None, "one"),
        (1, "\x00"),
        (1, "\x00\x00"),
        (2, "ab"),
        (2, "ba"),
    ]
    result = (
        make_df(spark, rows)
        .select("text", fingerprint("text").alias("print"))
        .collect()
    )
    texts = {row.text or "" for row in result}
    assert (
        len({(row.text or "", row.print) for row in result})
        == len({row.print for row in result})
        == len(texts)
    )
    assert max(len(row.print) for row in result) < 1000


def test_similarity_approximates_common_prefix_and_suffix_fraction(spark):
    text, unrelated = (" ".join(random_words(seed, 900))[:3000] for seed in (1, 2))
    others = [
        text,
        text[:2000] + unrelated[:1000],
        text[:1500],
        text[:1200] + "#" + text[1201:],
        unrelated,
        None,
    ]
    pairs = make_df(
        spark,
        [*((n, text, other) for n, other in enumerate(others)), (9, "", None)],
        PAIRS,
    ).orderBy("pair")
    scores = [
        score
        for (score,) in as_tuples(
            pairs.select(
                fingerprint_similarity(fingerprint("text"), fingerprint("other"))
            )
        )
    ]
    for score, fraction in zip(
        scores, [1, 2 / 3, 1 / 2, 2999 / 3000, 0, 0, 1], strict=True
    ):
        assert 0.8 * fraction <= score <= fraction + 0.001
    assert [score == 1 for score in scores] == [
        True,
        False,
        False,
        False,
        False,
        False,
        True,
    ]


def test_compare_versions_matches_separately_computed_fingerprints(spark):
    rows = [
        (1, "the quick fox", "the quick fix"),
        (2, None, ""),
        (3, "😀", None),
        (None, "same", "same"),
    ] * 2
    pairs = make_df(spark, rows, PAIRS).withColumnRenamed("hub", "near_other")
    result = compare_versions(pairs, "other")
    assert result.columns == [
        *pairs.columns,
        "fingerprint",
        "other_fingerprint",
        "other_common_prefix",
    ]
    fingerprint_cols = fingerprint("text"), fingerprint("other")
    expected = as_tuples(
        pairs.select(
            "pair", *fingerprint_cols, fingerprint_similarity(*fingerprint_cols)
        )
    )
    assert_same_rows(
        result.select("pair", "fingerprint", "other_fingerprint", "near_other"),
        expected,
    )
    assert_same_rows(
        result.select("pair", "other_common_prefix"),
        [(1, 11), (2, 0), (3, 0), (None, 4)] * 2,
    )


def test_probes_are_evaluated_per_row(spark):
    probes = [[4, 2], [0, 0], [99, 0], [-1, 0], [None, 0], None]
    rows = [(1, "the quick fox", "a quick fix", probes), (2, None, "x", None)]
    pairs = make_df(spark, rows, f"{PAIRS}, probes array<array<int>>").orderBy("pair")
    extensions = as_tuples(pairs.select(common_extensions("text", "other", "probes")))
    assert extensions == [([7, 0, 0, 0, None, None],), ([],)]
    span_probes = pairs.selectExpr(
        "text", "other", "array(array(4, 2, 7), array(4, 2, 8)) AS probes"
    )
    assert as_tuples(span_probes.select(spans_equal("text", "other", "probes"))) == [
        ([True, False],),
        ([False, False],),
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert make_df(spark, []).select(fingerprint("text")).collect() == []
    assert compare_versions(make_df(spark, [])).collect() == []
