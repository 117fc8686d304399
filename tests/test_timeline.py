"""Test that timelines shuffle most rows once and number them the same with or without skew splitting."""

import re

import pytest

from hintlens.operators import events, skew
from tests import samples
from tests.compare import settings, collect_sorted_tuples
from tests.test_scaling import LARGE_DATA_CONF, get_query_plan
from tests.test_task_loads import make_short_episodes, count_shuffled_rows


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def test_non_skewed_students_are_shuffled_once(spark):
    timeline_df = events.student_timeline(make_short_episodes(spark, 30_000))
    assert count_shuffled_rows(timeline_df) < 40_000
    position_counts_df = timeline_df.groupBy("seq", "position", "position_asc").count()
    assert collect_sorted_tuples(position_counts_df) == [
        (0, 3, 1, 10_000),
        (1, 2, 2, 10_000),
        (2, 1, 3, 10_000),
    ]


def test_deduplication_reuses_sort_and_partitions_window_by_seq(spark):
    plan = get_query_plan(events.student_timeline(make_short_episodes(spark, 30)))
    assert len(re.findall(r"\) Sort\nInput .*attempt#", plan)) == 1
    (partition_spec,) = re.findall(r"Arguments: \[rank\(.*?\], \[(.*?)\]", plan)
    assert "seq#" in partition_spec


def test_rows_are_partially_deduplicated_before_first_shuffle(spark):
    log_df = (
        spark.range(10_000)
        .crossJoin(make_short_episodes(spark, 3).coalesce(1))
        .drop("id")
    )
    timeline_df = events.student_timeline(log_df.checkpoint())
    assert count_shuffled_rows(timeline_df) < 3000
    assert collect_sorted_tuples(timeline_df, "seq", "position") == [
        (0, 3),
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize("cuts", [0, 16], ids=["whole", "divided"])
def test_handles_nulls_duplicates_and_distinct_rows_with_same_key(
    spark, monkeypatch, cuts
):
    def make_row(seq, offset_seconds, attempt="7", student=(1, "u1"), week=5):
        ts = None if offset_seconds is None else samples.timestamp_at(offset_seconds)
        return (*student, week, 1, 1, seq, ts, attempt, None, None)

    monkeypatch.setattr(skew, "CUTS_PER_PARTITION", cuts)
    duplicate_rows = [
        make_row(0, 10, None),
        make_row(0, 10, None),
        make_row(0, 10.75, None),
    ]
    same_key_rows = [
        make_row(1, 20),
        make_row(1, 30),
        make_row(2, 40, "7"),
        make_row(2, 40, "8"),
    ]
    invalid_rows = [
        make_row(4, None),
        make_row(5, 0, student=(None, "u1")),
        make_row(6, 0, student=(1, None)),
    ]
    rows = [
        *duplicate_rows,
        *same_key_rows,
        *invalid_rows,
        make_row(3, 10.5, week=None),
    ]
    timeline_df = events.student_timeline(samples.table(spark, "attempt_log", rows))
    positions = collect_sorted_tuples(timeline_df, "position_asc", "seq")
    assert positions == list(enumerate([3, 0, 1, 1, 2, 2], start=1))
    assert timeline_df.filter("position + position_asc != 7").isEmpty()


def test_empty_log_has_an_empty_timeline(spark):
    assert events.student_timeline(samples.table(spark, "attempt_log", [])).isEmpty()
