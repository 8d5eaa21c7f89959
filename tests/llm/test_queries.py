"""Tests that predefined queries with a SQL equivalent return the same rows as that SQL."""

import pytest

from forecourt.llm import queries
from tests.compare import assert_same_rows
from tests.llm.conftest import run_sql_on_documents
from tests.plans import executed_plan


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
    ],
    ids=["near_duplicate_groups", "repeated_passages", "repeated_lines"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    result = query(spark, corpus_dir)
    expected = run_sql_on_documents(statement, corpus_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin")
        if node in executed_plan(result)
    ]
