"""Check that each query with reference SQL returns the same columns, types and rows as DuckDB."""

import pytest

from faregate.plans.catalog import all_queries, get_reference_sql
from tests.comparing import assert_matches_sql

WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
parametrize_queries = pytest.mark.parametrize("query", WITH_SQL.values(), ids=WITH_SQL)


@parametrize_queries
def test_matches_reference_sql_on_sample_data(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_reference_sql_on_edge_case_data(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), get_reference_sql(query), awkward_dir)
