"""Check that every query with a SQL equivalent matches DuckDB, on both ordinary and heavily corrupted data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rungwise import duckdb_sql
from rungwise.catalog import QUERIES
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in duckdb_sql.names()]


@pytest.fixture(scope="module")
def both_results(request, spark, data_root, damaged_archive):
    """Yield a future of the Spark and DuckDB results for each selected test case.

    Four cases run concurrently because a single small query leaves most cores idle.
    """
    archives = {"ordinary": str(data_root / "sf0.01"), "damaged": damaged_archive}

    def run_case(condition: str, name: str):
        data_dir = archives[condition]
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(
            duckdb_sql.statement(name), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "both_results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["condition"], case["name"]): pool.submit(run_case, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("condition", ["ordinary", "damaged"])
def test_query_matches_duckdb_result(both_results, condition, name):
    actual, expected = both_results[condition, name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        ("x DOUBLE", [(1.000001,)]),
        ("x DOUBLE", [(None,)]),
        ("x DOUBLE", [(1.0,)] * 2),
        ("x INT", [(1,)]),
    ],
)
def test_assert_same_rows_detects_small_differences(spark, schema, rows):
    with pytest.raises(AssertionError):
        assert_same_rows(
            make_arrow_table(schema, rows), make_arrow_table("x DOUBLE", [(1.0,)])
        )
