"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from spindlewatch.queries import catalog
from spindlewatch.queries.statements import list_sql_queries
from tests.support import assert_same_rows, run_named_query

parametrize_named_queries = pytest.mark.parametrize("name", list_sql_queries())


@parametrize_named_queries
def test_matches_sql_on_sample_tables(spark, small_data, name):
    expected = run_named_query(small_data, name)
    assert expected.num_rows > 0
    assert_same_rows(catalog()[name](spark, small_data), expected)


@parametrize_named_queries
def test_matches_sql_on_edge_cases(spark, thin_slices, awkward_data, name):
    expected = run_named_query(awkward_data, name)
    assert expected.num_rows > 0
    assert_same_rows(catalog()[name](spark, awkward_data), expected)


@parametrize_named_queries
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_same_rows(
        catalog()[name](spark, empty_data), run_named_query(empty_data, name)
    )
