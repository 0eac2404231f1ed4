"""Test that each query with a SQL equivalent returns the same result as that SQL statement."""

import pytest

from colophon.plans import sql
from colophon.plans.directory import get_all_queries
from tests.support import assert_same_rows, run_query_sql, run_concurrently


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_concurrently(
        request, lambda name: get_all_queries()[name](spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql_equivalent(data_dir, results, name):
    actual = results[name].result()
    expected = run_query_sql(data_dir, name)
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
