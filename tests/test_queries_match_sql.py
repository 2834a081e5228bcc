"""Test that each query with reference SQL returns the same rows as that SQL on sample, edge-case and empty tables."""

import inspect

import pytest

from footfall.plans.catalog import all_queries
from tests.comparing import assert_matches_sql


def _get_reference_sql(query):
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


WITH_SQL = {
    name: query for name, query in all_queries().items() if _get_reference_sql(query)
}
WITHOUT_SQL = {
    name: query for name, query in all_queries().items() if name not in WITH_SQL
}


@pytest.mark.parametrize("query", WITH_SQL.values(), ids=WITH_SQL)
def test_query_matches_reference_sql(spark, on_every_folder, query):
    on_every_folder(
        lambda data_dir: assert_matches_sql(
            query(spark, data_dir), _get_reference_sql(query), data_dir
        )
    )


@pytest.mark.parametrize("query", WITHOUT_SQL.values(), ids=WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
