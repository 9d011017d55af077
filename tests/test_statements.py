"""Tests that every query with reference SQL returns the same result as that SQL in DuckDB."""

import pytest

from rooftree.queries.catalogue import get_all_queries, get_query_sql
from tests.statements import assert_matches_sql, connect_duckdb

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in get_all_queries().items()
    if get_query_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), connect_duckdb(sample_dir), get_query_sql(query)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, awkward_dir, as_if_large, query
):
    assert_matches_sql(
        query(spark, awkward_dir), connect_duckdb(awkward_dir), get_query_sql(query)
    )
