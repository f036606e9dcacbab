"""Compare every exact query with its plain SQL equivalent executed in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, connect_duckdb, sort_rows, rows
from wardlake.plain_sql import get_plain_sql
from wardlake.registry import QUERIES

EXACT_QUERIES = [name for name, query in QUERIES.items() if get_plain_sql(query)]
WORKFLOW_QUERIES = (
    "database_change_feed",
    "rebuild_and_report",
    "sql_reads_after_writes",
)
APPROXIMATE_QUERIES = [
    name for name in QUERIES if name not in (*EXACT_QUERIES, *WORKFLOW_QUERIES)
]


def kind(type_name: str) -> str:
    """Normalize a Spark or DuckDB type name to its type family, ignoring width and precision."""
    base_type = type_name.lower().partition("(")[0].removesuffix("_ntz")
    return "integer" if "int" in base_type else base_type.replace("varchar", "string")


def assert_agrees_with_sql(spark, name: str, folder: str) -> None:
    expected = connect_duckdb(folder).sql(get_plain_sql(QUERIES[name]))
    actual = QUERIES[name](spark, folder)
    assert actual.columns == expected.columns
    assert [kind(type_) for _, type_ in actual.dtypes] == [
        kind(str(t)) for t in expected.types
    ]
    assert_same_rows(rows(actual), sort_rows(expected.fetchall()))


@pytest.fixture(scope="module", params=["messy_dir", "sample_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since small Spark jobs are mostly idle."""
    folder = request.getfixturevalue(request.param)
    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(assert_agrees_with_sql, spark, name, folder)
            for name in query_names
        }


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_sql_result_is_not_empty_on_messy_data(messy_dir, name):
    assert connect_duckdb(messy_dir).sql(get_plain_sql(QUERIES[name])).fetchall()


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert rows(QUERIES[name](spark, empty_dir)) == []
