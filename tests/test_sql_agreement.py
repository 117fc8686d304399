"""Test that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from hintlens.plans.catalog import discover_queries
from tests.compare import assert_same_rows, run_sql


def _get_sql_statement(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


STATEMENTS = {
    name: sql
    for name, query in discover_queries().items()
    if (sql := _get_sql_statement(query))
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(query_rows, data, name):
    expected = run_sql(data, STATEMENTS[name])
    assert expected
    assert_same_rows(query_rows(name, data), expected)
