"""Test column functions against Python's datetime and numeric behaviour."""

import math
from datetime import datetime, timedelta

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from hintlens.functions import times
from hintlens.functions.marks import GRADE
from hintlens.operators.answers import with_signatures
from hintlens.operators.reports import format_decimal


def evaluate(spark, schema: str, values, expression) -> list:
    df = spark.createDataFrame([(value,) for value in values], schema)
    return [row[0] for row in df.select(expression).collect()]


def test_grade_parses_only_decimal_numbers(spark):
    grades = {
        "0": 0,
        " -0 ": 0,
        ".75": 0.75,
        "5.": 5,
        "+1E2": 100,
        "1e-999": 0,
        "1e999": math.inf,
    }
    grades |= dict.fromkeys(
        [None, "", ".", "NaN", "inf", "1f", "1,0", "1 0", "1\n", "１", "0x1p0"]
    )
    assert evaluate(spark, "score string", grades, expr(GRADE)) == list(grades.values())


def test_timestamps_parse_strictly_and_round_trip(spark):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "1582-10-10 00:00:00"]
    invalid = [
        None,
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-01-01 00:00:00Z",
    ]
    round_trip = times.format_timestamp(times.parse_timestamp("text"))
    assert evaluate(spark, "text string", valid + invalid, round_trip) == valid + [
        None
    ] * len(invalid)


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    start = datetime(2024, 3, 10, 1, 30)
    offsets = [0, 3600, 7200, -86400, 238 * 86400, 2**33]
    shifted = times.shift_timestamp(times.timestamp_literal(str(start)), "s")
    elapsed = times.elapsed_seconds(times.timestamp_literal(str(start)), shifted)
    assert evaluate(spark, "s long", offsets, shifted) == [
        start + timedelta(0, s) for s in offsets
    ]
    assert evaluate(spark, "s long", offsets, elapsed) == offsets


def test_durations_match_timedelta_format_and_round_trip(spark):
    seconds = [
        *range(-200_000, 200_000, 997),
        -86401,
        -86400,
        -1,
        0,
        3599,
        86399,
        86400,
        10**10,
    ]
    formatted = evaluate(spark, "s long", [*seconds, None], times.format_duration("s"))
    assert formatted == [*(str(timedelta(seconds=s)) for s in seconds), None]
    parsed = evaluate(
        spark, "t string", [*formatted, "5:00", "0:61:00"], times.parse_duration("t")
    )
    assert parsed == [*seconds, None, None, None]


def test_format_decimal_uses_shortest_representation(spark):
    means = spark.range(200_000).selectExpr(
        "(id % 997 + 1 + id DIV 7) / (id % 997 + 1) AS mean"
    )
    formatted = means.select("mean", format_decimal("mean")).toArrow()
    assert formatted[1].to_pylist() == [repr(mean) for mean in formatted[0].to_pylist()]
    large_values = evaluate(spark, "x double", [1e7, 1e16], format_decimal("x"))
    assert large_values == ["10000000.0", "10000000000000000.0"]


_EXPRESSIONS = st.recursive(
    st.sampled_from(["0", "1", "2", ".5", "07.", " 3 "]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}+{}", "{} - {}", "{}*{}", "{}/{}", "{}{}", "({})", "[ {} ]", "-{}"]
        ),
        inner,
        inner,
    ),
)


def test_assigns_expected_signature_to_each_answer_type(spark):
    quotient = "(0.3+0.47-0.58)/0.9"
    cases = [
        (quotient, "(0.47+0.3-0.58)/0.9", "['R']"),
        (quotient, "(0.3+0.47-0.58)/0.05", "['R.0']"),
        (quotient, ".05/.9", "['R.1']"),
        (quotient, "(0.3 + 0.47 - 0.58)(0.9)", "['R.0', 'R.1']"),
        (quotient, "[0.3+0.47]/0.58", "['R.0.0', 'R.0.1']"),
        (quotient, "7", "Digits"),
        (quotient, "-0.3*0.47-0.58", "Wrong_Sign"),
        (quotient, "0.05", "No_Match"),
        (quotient, "0.3+*", "Invalid"),
        ("(0.3+0.47)/(0.47+0.3)", "0.05", "Fraction"),
        ("2+3", "(2+3)*4", "['R.0', 'R.1']"),
        ("2+2", "2*7", "['R.0']"),
        (None, "1", "Invalid"),
    ]
    df = spark.createDataFrame(cases, "expected string, attempt string, due string")
    assert [row.signature for row in with_signatures(df).collect()] == [
        c[2] for c in cases
    ]
