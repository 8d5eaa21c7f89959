"""Tests for each built-in query's schema and physical plan, and its results against reference SQL where available."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest

from forecourt.queries.index import QUERIES, get_reference_sql
from tests.compare import assert_matches_sql
from tests.plans import executed_plan

RESULT_SCHEMAS = json.loads(Path(__file__).with_name("result_schemas.json").read_text())


def compare(spark, query, data_dir):
    result_df = query(spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_SCHEMAS[query.__name__]
    if reference_sql := get_reference_sql(query):
        assert_matches_sql(result_df, reference_sql, data_dir)
    plan = executed_plan(result_df)
    assert plan.startswith("== Physical Plan ==")
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since Spark jobs this small leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for name, dataset in ((case["name"], case["tables"]) for case in cases):
        with suppress(pytest.skip.Exception):
            futures[name, dataset] = pool.submit(
                compare, spark, QUERIES[name], request.getfixturevalue(f"{dataset}_dir")
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_query(comparisons, request, name, tables):
    request.getfixturevalue(f"{tables}_dir")
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    ("name", "count"), [("make_year_counts", "cnt"), ("hot_makes", "row_count")]
)
def test_groups_are_sorted_by_count_descending(spark, small_dir, name, count):
    counts = [row[count] for row in QUERIES[name](spark, small_dir).collect()]
    assert counts == sorted(counts, reverse=True)


def test_every_query_has_a_docstring():
    assert not [name for name, query in QUERIES.items() if not query.__doc__]
