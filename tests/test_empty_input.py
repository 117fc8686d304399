"""Test that every query handles empty input tables, as on the first day of a course."""

import pytest

from hintlens.plans.catalog import discover_queries


@pytest.mark.parametrize("name", discover_queries())
def test_empty_input_returns_no_rows(query_rows, empty_data, name):
    assert query_rows(name, empty_data) == []
