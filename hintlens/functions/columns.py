"""Helpers for building columns from SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` pairs to aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def let(result: str, **bindings: str) -> str:
    """Build SQL for ``result`` with ``bindings`` in scope. Each may reference earlier bindings.

    Each binding is evaluated once per row. If they were separate columns, the optimizer could
    inline them into every lambda that uses them and re-evaluate them for each array element.
    """
    for name, sql in reversed(bindings.items()):
        result = f"transform(array({sql}), {name} -> {result})[0]"
    return result


def as_column(column: Column | str) -> Column:
    """Return a Column given a column or its name, as the built-in functions accept either."""
    return col(column) if isinstance(column, str) else column
