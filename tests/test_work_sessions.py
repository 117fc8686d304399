"""Test that spans are merged into sessions in one shuffle, regardless of period boundaries."""

import re

import pytest
from pyspark.sql import DataFrame

from hintlens.operators import activity
from hintlens.schema import EPISODE_SCHEMA
from tests.compare import settings, collect_sorted_tuples
from tests.samples import timestamp_at
from tests.test_scaling import LARGE_DATA_CONF, get_query_plan
from tests.test_task_loads import count_shuffled_rows

SPAN_SCHEMA = (
    f"{EPISODE_SCHEMA}, first_ts timestamp_ntz, last_ts timestamp_ntz, "
    "events bigint, hints bigint, correct_tries bigint"
)

# Seconds from the sample data's base timestamp to the following midnight.
SECONDS_TO_MIDNIGHT = 23 * 3600


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def make_span(
    start_seconds: int,
    end_seconds: int,
    question: tuple = (5, 1, 1),
    student: tuple = (1, "u1"),
) -> tuple:
    return (
        *student,
        *question,
        timestamp_at(start_seconds),
        timestamp_at(end_seconds),
        3,
        2,
        1,
    )


def compute_sessions(spark, *spans: tuple) -> DataFrame:
    return activity.work_sessions(spark.createDataFrame(list(spans), SPAN_SCHEMA))


def make_shared_account_spans(ids_df: DataFrame) -> DataFrame:
    """Build one span per id for a shared account that works on the same 100 questions every hour."""
    return ids_df.selectExpr(
        *("1L AS student_id", "'guest' AS username", "5 AS week_no", "1 AS problem_no"),
        "int(id % 100) AS part_no",
        "TIMESTAMP_NTZ '2024-03-04 00:00:00' + (id DIV 100) * INTERVAL 1 HOUR AS first_ts",
        "first_ts + INTERVAL 30 MINUTE AS last_ts",
        *("3L AS events", "2L AS hints", "1L AS correct_tries"),
    )


def test_shared_account_shuffles_spans_once_plus_one_row_per_day(spark):
    sessions_df = activity.work_sessions(
        make_shared_account_spans(spark.range(24_000)).checkpoint()
    )
    assert count_shuffled_rows(sessions_df) == 24_000 + 10
    totals = collect_sorted_tuples(
        sessions_df, "events", "hints", "correct_tries", "questions"
    )
    assert totals == [(72_000, 48_000, 24_000, 100)]


def test_partition_count_scales_with_span_count(spark):
    plan = get_query_plan(
        activity.work_sessions(make_shared_account_spans(spark.range(1 << 26)))
    )
    assert int(re.search(r"hashpartitioning\(.*period#.*, ([0-9]+)\)", plan)[1]) >= 32


@pytest.mark.parametrize("end", [600, SECONDS_TO_MIDNIGHT - 600])
@pytest.mark.parametrize(("pause", "events"), [(3599, [(6,)]), (3600, [(3,), (3,)])])
def test_session_ends_only_when_gap_reaches_threshold(spark, end, pause, events):
    sessions_df = compute_sessions(
        spark, make_span(end - 60, end), make_span(end + pause, end + pause)
    )
    assert collect_sorted_tuples(sessions_df, "events") == events


def test_gap_is_measured_from_latest_end_of_overlapping_spans(spark):
    sessions_df = compute_sessions(
        spark,
        make_span(0, 3000),
        make_span(0, 5),
        make_span(10, 20),
        make_span(6000, 6001),
    )
    assert collect_sorted_tuples(sessions_df) == [
        (1, "u1", timestamp_at(0), timestamp_at(6001), 12, 8, 4, 1)
    ]


def test_question_spanning_midnight_is_counted_once(spark):
    questions = [(1, 11, 1), (11, 1, 1), (1, 1, 11)]
    spans = [
        make_span(offset, offset, q)
        for q in questions
        for offset in (SECONDS_TO_MIDNIGHT - 1, SECONDS_TO_MIDNIGHT)
    ]
    assert collect_sorted_tuples(
        compute_sessions(spark, *spans), "events", "questions"
    ) == [(18, 3)]


def test_handles_null_keys_duplicate_spans_and_empty_input(spark):
    null_student_spans = [
        make_span(0, 1, student=(None, "u1")),
        make_span(0, 1, student=(1, None)),
    ]
    null_question_spans = [
        make_span(0, 1, (5, None, 1)),
        make_span(9000, 9001, (None, 1, 1)),
    ]
    sessions_df = compute_sessions(
        spark,
        make_span(0, 1),
        make_span(0, 1),
        *null_student_spans,
        *null_question_spans,
    )
    assert collect_sorted_tuples(sessions_df, "student_id", "events", "questions") == [
        (1, 3, 0),
        (1, 9, 1),
    ]
    assert compute_sessions(spark).isEmpty()
