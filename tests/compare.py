"""Helpers for reading tables without Spark and comparing results regardless of row order."""

import math
from contextlib import contextmanager
from functools import cache

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hintlens.schema import TABLE_SCHEMAS


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@cache
def table_rows(data: str, name: str) -> list[dict]:
    return pq.read_table(f"{data}/{name}.parquet").to_pylist()


def run_sql(data: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if name in sql:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data}/{name}.parquet'"
                )
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def collect_rows(result: DataFrame | list[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def _sort_key(row: dict) -> tuple[str, str]:
    exact_values = [
        value for value in row.values() if not isinstance(value, (float, list))
    ]
    rounded_floats = [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]
    return repr(exact_values), repr(rounded_floats)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns (in order), types and rows (in any order, including duplicates) match."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as sorted tuples for comparison with hard-coded values."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )
