"""Tests that every named query has its documented schema and matches its reference SQL, where one exists."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from corkboard.plans import discover_queries
from tests.support import assert_matches_sql, get_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

_QUERY_CATALOGUE = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^- \*\*`(\w+)`\*\*.*\n  `(.*)`$", _QUERY_CATALOGUE, re.MULTILINE)
)

_FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def outcomes(spark, datasets, request):
    """Yield a future per selected test case. Cases run concurrently because one small query leaves most cores idle."""

    def validate_query(name: str, dataset: str) -> None:
        query = QUERIES[name]
        dataset_dir = datasets[dataset]
        result_df = query(spark, dataset_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == DOCUMENTED_COLUMNS[name]
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert [node for node in _FORBIDDEN_PLAN_NODES if node in plan] == []
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(result_df, get_reference_sql(query), dataset_dir)
        else:
            assert result_df.collect() == []

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["dataset"]): pool.submit(validate_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name, dataset):
    outcomes[name, dataset].result()


@pytest.mark.parametrize(
    "name, dataset",
    [(name, "empty") for name in QUERIES if name not in QUERIES_WITH_SQL],
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    outcomes, name, dataset
):
    outcomes[name, dataset].result()


def test_every_query_is_documented():
    assert list(DOCUMENTED_COLUMNS) == [
        name for name, query in QUERIES.items() if query.__doc__
    ]
