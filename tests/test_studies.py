"""Test the attempts and time studies against hand-computed results on a small log."""

import pytest

from hintlens.operators import attempts, durations, views
from hintlens.scope import WHOLE_COURSE, Scope
from tests import samples
from tests.compare import collect_sorted_tuples

EVENT_SEQUENCES = {
    1: "W0 H10 W70 C310",  # duration equals a bucket's upper bound
    2: "W0 W100 C401",  # the time study measures from the latest wrong attempt
    3: "C0",  # no anchor event to measure from
    4: "W0 H20 W50",  # no correct attempt
    5: "W0 C30 H90",  # hint after the correct attempt
    6: "W0 H0 C3600",  # wrong attempt and hint share a timestamp; duration is exactly one hour
    7: "W0 P60 C3599",  # partial credit is the first success, but not the latest
    8: "W0 H40 C100",  # the log fixture adds a second part for this student
    9: "W0 H10 W20 H1000 C2500",  # multiple hints
    10: "W100 W0 C200",  # seq order differs from timestamp order
    11: "C0 W50",  # wrong attempt after the correct one
}


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        row
        for student, spec in EVENT_SEQUENCES.items()
        for row in samples.episode(student, spec)
    ]
    rows += samples.episode(8, "W5000 C5700", (5, 1, 2))
    return samples.table(spark, "attempt_log", rows + rows[::3])


def test_counts_attempts_per_episode(log):
    counts = collect_sorted_tuples(
        attempts.attempts_per_episode(log), "student_id", "hinted", "attempts"
    )
    hinted = {(1, True, 2), (6, True, 2), (8, True, 1), (9, True, 2)}
    assert set(counts) == hinted | {
        (2, False, 3),
        (7, False, 2),
        (8, False, 2),
        (10, False, 2),
    }


def test_attempts_study_reports_unhinted_cohort_first(log):
    summary = attempts.hint_effect_by_attempts(log).collect()
    assert [tuple(row) for row in summary] == [(False, 4, 9, 2.25), (True, 4, 7, 1.75)]


def test_computes_duration_per_student(log):
    actual = dict(
        collect_sorted_tuples(
            durations.student_outcomes(log), "student_id", "duration_s"
        )
    )
    assert actual == {
        1: 300,
        2: 301,
        5: -60,
        6: 3600,
        7: 3599,
        8: 660,
        9: 1500,
        10: 100,
        11: -50,
    }


def test_time_study_shares_use_all_resolved_students_as_denominator(log):
    rows = durations.hint_effect_by_time(log, WHOLE_COURSE).collect()
    hinted, unhinted = (
        [row for row in rows if row.hinted == cohort] for cohort in (True, False)
    )
    assert [row.students for row in hinted] == [1, 0, 1, 1, 0, 3]
    assert [row.students for row in unhinted] == [1, 1, 0, 0, 1, 3]
    assert tuple(hinted[1]) == (True, 301, 600, 0, 5, 0.0, None)
    assert tuple(hinted[5]) == (True, 0, 3599, 3, 5, 0.6, 820.0)


def test_scope_without_events_returns_no_rows(log):
    assert attempts.hint_effect_by_attempts(log, Scope(parts=(3, None))).isEmpty()
    assert durations.hint_effect_by_time(log, Scope(weeks=(6, 4))).isEmpty()


def test_size_matching_returns_no_rows_without_hinted_cohort(log):
    outcomes = durations.student_outcomes(log).filter("NOT hinted")
    assert durations.size_matched_mean(outcomes).isEmpty()


def test_size_matching_selects_students_in_numeric_id_order(log):
    outcomes = durations.student_outcomes(log).filter("student_id != 9")
    assert collect_sorted_tuples(durations.size_matched_mean(outcomes)) == [
        (False, 3, 2, 1950),
        (True, 2, 2, 480),
    ]


def test_invalid_pick_argument_raises_value_error(log):
    with pytest.raises(ValueError, match="pick must be"):
        durations.student_outcomes(log, pick="last")


def test_views_bind_parameters_as_values(log):
    sql = "SELECT id, length FROM hint WHERE username = :name"
    assert collect_sorted_tuples(views.query_views(log, sql, {"name": "u5"})) == [
        ("5", "-1 day, 23:59:00")
    ]
    assert views.query_views(log, sql, {"name": "' OR true --"}).isEmpty()
