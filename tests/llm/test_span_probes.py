"""Tests for corpus-wide span probes, checked against direct string comparison."""

import os
import random

import pytest

from forecourt.llm.span_probes import probe_equality, probe_extensions
from tests.compare import assert_same_rows
from tests.llm.corpora import make_edge_case_docs, make_df

POSITION_COLUMNS = ["doc_id", "start", "other_doc_id", "other_start"]
PROBE_SCHEMA = (
    "doc_id bigint, start int, other_doc_id bigint, other_start bigint, length int"
)
EDGE_CASE_PROBES = [
    (1, 0, 999, 0, 1),
    (None, 0, 1, 0, 1),
    (1, None, 1, 0, 0),
    (1, -1, 1, -1, 1),
    (1, 0, 1, 0, -1),
]


def make_corpus_and_probes():
    """Generate short, often-matching texts and probes. A third of the probes hit one document; some are duplicates."""
    rng = random.Random(5)
    rows = [
        (doc_id, "".join(rng.choices("a😀", [12, 1], k=rng.randrange(15))))
        for doc_id in range(12)
    ]
    rows += [(12, None), (None, "aaa"), rows[1]]

    def sample_position():
        return rng.choice([1, rng.randrange(13), rng.randrange(13)]), rng.randrange(8)

    probes = [
        (*sample_position(), *sample_position(), rng.randrange(8)) for _ in range(300)
    ]
    return rows, [*probes, *probes[:5], (12, 0, 12, 0, 0), *EDGE_CASE_PROBES]


def get_probe_suffixes(rows, probe):
    """Return the suffix of each text at its probe offset, or None where the offset is out of bounds."""
    texts = {doc_id: text or "" for doc_id, text in rows}
    return [
        texts[doc][start:] if 0 <= start <= len(texts[doc]) else None
        for doc, start in (probe[:2], probe[2:4])
    ]


def reference_common_prefix_length(rows, probe):
    if None in probe or not {probe[0], probe[2]} <= dict(rows).keys():
        return None
    return len(
        os.path.commonprefix(
            [suffix or "" for suffix in get_probe_suffixes(rows, probe)]
        )
    )


def reference_span_equality(rows, probe):
    prefix_len = reference_common_prefix_length(rows, probe)
    return (
        None
        if prefix_len is None
        else None not in get_probe_suffixes(rows, probe) and 0 <= probe[4] <= prefix_len
    )


def test_span_equality_matches_string_comparison(spark):
    rows, probes = make_corpus_and_probes()
    probes_df = make_df(spark, probes, PROBE_SCHEMA)
    result = probe_equality(make_df(spark, rows), probes_df, page_spans=7)
    assert result.dtypes == [*probes_df.dtypes, ("equal", "boolean")]
    expected = [
        (*probe, "row", reference_span_equality(rows, probe)) for probe in probes
    ]
    assert_same_rows(
        result.select(*POSITION_COLUMNS, "length", "row", "equal"), expected
    )


def test_extensions_match_common_prefix_lengths(spark):
    rows, probes = make_corpus_and_probes()
    result = probe_extensions(
        make_df(spark, rows),
        make_df(spark, probes, PROBE_SCHEMA),
        halvings=1,
        page_spans=7,
    )
    expected = [
        (*probe[:4], reference_common_prefix_length(rows, probe)) for probe in probes
    ]
    assert_same_rows(result.select(*POSITION_COLUMNS, "extension"), expected)


def test_extension_can_span_very_long_text(spark):
    rows = make_edge_case_docs()
    (long_id, long_text), (quoting_id, _) = rows[-2:]
    probes = [
        (long_id, 200_000, quoting_id, 8, 0),
        (long_id, 0, long_id, 0, 0),
        (long_id, 0, quoting_id, 0, 0),
    ]
    result = probe_extensions(
        make_df(spark, rows), make_df(spark, probes, PROBE_SCHEMA), halvings=10
    )
    assert sorted(row.extension for row in result.collect()) == [
        0,
        len(long_text) - 200_000,
        len(long_text),
    ]


def test_duplicate_doc_id_returns_one_result_per_probe(spark):
    docs = make_df(spark, [(1, "abx"), (1, "aby"), (2, "abz")])
    probes = make_df(spark, [(1, 0, 2, 0, 2)], PROBE_SCHEMA)
    assert [row.equal for row in probe_equality(docs, probes).collect()] == [True]


@pytest.mark.parametrize(
    ("rows", "probes"), [([], [(1, 0, 1, 0, 0)]), ([(1, "text")], [])]
)
def test_empty_input_returns_null_extensions_or_no_rows(spark, rows, probes):
    result = probe_extensions(
        make_df(spark, rows), make_df(spark, probes, PROBE_SCHEMA)
    )
    assert [row.extension for row in result.collect()] == [None] * len(probes)
