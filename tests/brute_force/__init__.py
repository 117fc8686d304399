"""Brute-force Python references for queries that SQL cannot express, independent of library code."""

from collections import defaultdict
from collections.abc import Iterable

from tests.compare import table_rows

STUDENT_KEY = ("student_id", "username")
QUESTION_KEY = ("week_no", "problem_no", "part_no")
EPISODE = (*STUDENT_KEY, *QUESTION_KEY)


def pick(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def read_distinct_rows(data: str, table_name: str) -> list[dict]:
    rows = {tuple(row.values()): row for row in table_rows(data, table_name)}.values()
    return [
        {**row, "ts": row["ts"] and row["ts"].replace(microsecond=0)} for row in rows
    ]
