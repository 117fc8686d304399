"""Text report formatting for study results, and substring search over text lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    format_string,
    posexplode,
    regexp_replace,
    row_number,
)

from hintlens.functions.columns import alias_expressions

# Line templates for the attempts report: three lines per cohort.
EPISODES_LINE = "number of problem %s hint is %d"
ATTEMPTS_LINE = "total attempt is %d"
AVERAGE_LINE = "average is %s"

# Default limit on the number of matching lines a search returns.
SEARCH_ROWS = 10


def format_decimal(column_name: str) -> Column:
    """Format a double in its shortest fixed-point form with at least one decimal place: ``3.0``.

    Exact for values of 0.1 and above, which covers every mean attempt count. Smaller values are
    rounded to 18 decimal places.
    """
    decimal_string = col(column_name).cast("decimal(38,18)").cast("string")
    return regexp_replace(decimal_string, r"(\.[0-9]+?)0*$", "$1")


def format_summary_lines(summary: DataFrame, *keys: str) -> DataFrame:
    """Format an attempts summary as ``line_no`` and ``line``: 1-3 unhinted, 4-6 hinted."""
    lines = array(
        format_string(EPISODES_LINE, expr("IF(hinted, 'with', 'without')"), "episodes"),
        format_string(ATTEMPTS_LINE, "attempts"),
        format_string(AVERAGE_LINE, format_decimal("mean_attempts")),
    )
    exploded = summary.select(*keys, "hinted", posexplode(lines).alias("pos", "line"))
    return exploded.select(
        *keys, *alias_expressions(line_no="pos + IF(hinted, 4, 1)"), "line"
    )


def format_summary(rollup: DataFrame) -> DataFrame:
    """Format each rollup row as report lines with a ``scope`` such as ``week 7 problem 6``."""
    scope_expr = "concat_ws(' ', 'week ' || week_no, 'problem ' || problem_no, 'part ' || part_no)"
    scoped_rollup = rollup.select("*", *alias_expressions(scope=scope_expr))
    return format_summary_lines(
        scoped_rollup, "week_no", "problem_no", "part_no", "scope"
    )


def add_scope_headings(report: DataFrame) -> DataFrame:
    """Add each scope's name as a heading row with ``line_no`` 0."""
    headings = report.drop("line_no", "line").distinct()
    return report.unionByName(
        headings.select("*", *alias_expressions(line_no="0", line="scope"))
    )


def format_duration_lines(histogram: DataFrame) -> DataFrame:
    """Format one ``line`` per time study cohort and bucket, with its count, share and mean."""
    line_expr = """
        format_string('%s hint, %d - %d min: %d of %d students, share %.6f, mean %s',
            IF(hinted, 'with', 'without'), lo_s DIV 60, ceil(hi_s / 60), students, resolved, share,
            IF(mean_seconds IS NULL, 'none', format_string('%.1f s', mean_seconds)))"""
    return histogram.select(
        "hinted", "lo_s", "hi_s", *alias_expressions(line=line_expr)
    )


def search_lines(
    lines: DataFrame, substring: str, limit: int = SEARCH_ROWS
) -> DataFrame:
    """Return the first ``limit`` lines containing a literal substring and the total match count."""
    sort_columns = ["sheet_id", "line_no"]
    matches = lines.filter(col("line").contains(substring))
    return (
        matches.orderBy(*sort_columns)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*sort_columns)).alias("position"),
            *sort_columns,
            "line",
            matches.agg(count("*")).scalar().alias("total_matches"),
        )
    )
