"""Deduplicated documents that keep their other columns."""

import pytest
from pyspark.sql.functions import lit

from forecourt.llm.substrings import drop_repeated_passages, remove_repeats
from forecourt.llm.suffix_dedup import drop_repeated_strings
from tests.compare import as_tuples, assert_same_rows
from tests.llm.corpora import make_edge_case_docs, make_df, make_overlapping_docs


def test_drop_repeated_passages_matches_remove_repeats_and_preserves_schema(spark):
    rows = make_edge_case_docs() + make_overlapping_docs(3, 30)
    docs_df = make_df(spark, [*rows, rows[-1], (None, rows[-2][1])]).withColumn(
        "n_chars", lit(-1)
    )
    deduped_df = drop_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    result = deduped_df.collect()
    expected = as_tuples(remove_repeats(docs_df).select("doc_id", "text"))
    assert_same_rows([(row.doc_id, row.text or "") for row in result], expected)
    assert [row.n_chars for row in result if row.text is None] == [None, None]
    assert all(
        row.spans == "spans" and row.n_chars == len(row.text)
        for row in result
        if row.text is not None
    )


def test_removes_entire_multibyte_character_on_partial_match(spark):
    # In UTF-8, the characters before "shared" have the same last byte, and those after it have the same first byte.
    rows = [
        (1, "aésharedäb"),
        (2, "cЩsharedöd"),
        (3, None),
        (4, ""),
        (None, "😀"),
        (1, "aésharedäb"),
    ]
    deduped_df = drop_repeated_strings(make_df(spark, rows), min_bytes=8)
    expected = [(1, "ab"), (2, "cd"), (3, None), (4, ""), (None, "😀"), (1, "ab")]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "kept"),
        [(*row, "kept") for row in expected],
    )


@pytest.mark.parametrize("operator", [drop_repeated_passages, drop_repeated_strings])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_df(spark, [])).collect() == []
