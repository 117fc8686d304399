"""Test that sketches, resampling and nearest-neighbour search stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from hintlens.operators import resampling
from hintlens.operators.attempts import attempts_per_episode
from hintlens.plans import answers, attempts_sql, estimates
from hintlens.plans.common_sql import WITH_EVENTS
from hintlens.plans.inputs import read_log
from hintlens.session import materialize
from tests.brute_force import QUESTION_KEY, STUDENT_KEY, group_rows
from tests.brute_force.answers import read_incorrect_submissions
from tests.compare import collect_rows, run_sql, collect_sorted_tuples


def _weeks_with_both_cohorts(data: str) -> dict[int, list[dict]]:
    weeks = group_rows(
        run_sql(data, f"{attempts_sql.ATTEMPTS_PER_EPISODE} ORDER BY ALL"), "week_no"
    )
    return {
        week: rows
        for (week,), rows in weeks.items()
        if len(group_rows(rows, "hinted")) == 2
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    outcomes = run_sql(
        data, f"FROM ({attempts_sql.PAIR_MILESTONES}) WHERE duration_s >= 0"
    )
    exact = group_rows(outcomes, "week_no", "hinted")
    actual = group_rows(
        collect_rows(estimates.approx_duration_quantiles(spark, data)),
        "week_no",
        "hinted",
    )
    assert actual.keys() == exact.keys()
    for group, rows in actual.items():
        durations = sorted(outcome["duration_s"] for outcome in exact[group])
        assert [row["percent"] for row in rows] == [25, 50, 75, 90, 99]
        assert [row["duration_s"] for row in rows] == sorted(
            row["duration_s"] for row in rows
        )
        for row in rows:
            min_rank = bisect_left(durations, row["duration_s"]) + 1
            max_rank = bisect_right(durations, row["duration_s"])
            tolerance = 0.01 * len(durations) + 1
            assert min_rank <= max_rank and row["episodes"] == len(durations)
            assert (
                min_rank - tolerance
                <= row["percent"] / 100 * len(durations)
                <= max_rank + tolerance
            )


def test_approx_active_students_are_close_to_exact_counts(spark, data):
    exact_sql = f"""{WITH_EVENTS}
        SELECT ['problem', 'week', NULL, 'course'][grouping(week_no, problem_no) + 1] AS level,
            week_no, problem_no, count(DISTINCT (student_id, username)) AS students,
            count(DISTINCT (student_id, username)) FILTER (is_hint) AS hinted_students
        FROM event GROUP BY ROLLUP (week_no, problem_no)"""
    key = ("level", "week_no", "problem_no")
    expected = group_rows(run_sql(data, exact_sql), *key)
    actual = group_rows(
        collect_rows(estimates.approx_active_students(spark, data)), *key
    )
    assert actual.keys() == expected.keys()
    for group, (row,) in actual.items():
        for column in ("students", "hinted_students"):
            exact_count = expected[group][0][column]
            assert abs(row[column] - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, data):
    wrong_attempts_sql = (
        f"{WITH_EVENTS} FROM event WHERE is_try AND is_wrong AND attempt IS NOT NULL"
    )
    actual = group_rows(
        collect_rows(estimates.approx_frequent_wrong_answers(spark, data)),
        *QUESTION_KEY,
    )
    for question, attempts in group_rows(
        run_sql(data, wrong_attempts_sql), *QUESTION_KEY
    ).items():
        counts = Counter(row["attempt"] for row in attempts)
        reported = {row["attempt"]: row for row in actual.pop(question, [])}
        assert {
            text for text, n in counts.items() if n >= 0.01 * len(attempts)
        } <= reported.keys()
        for text, row in reported.items():
            assert counts[text] >= 0.005 * len(attempts) and row["wrong_tries"] == len(
                attempts
            )
            assert abs(row["estimated_tries"] - counts[text]) <= 0.005 * len(attempts)
    assert not actual


def _student_totals(episodes: list[dict]) -> np.ndarray:
    """Return per-student totals: hinted episodes and attempts, then unhinted episodes and attempts."""
    students = group_rows(episodes, *STUDENT_KEY)
    totals = np.zeros((len(students), 4))
    for index, rows in enumerate(students.values()):
        for row in rows:
            episode = (1, row["attempts"])
            totals[index] += (*episode, 0, 0) if row["hinted"] else (0, 0, *episode)
    return totals


@pytest.mark.parametrize("shard_size", [resampling.PROFILES_PER_SHARD, 7])
def test_bootstrap_matches_naive_student_resampling(
    spark, data, monkeypatch, shard_size
):
    monkeypatch.setattr(resampling, "PROFILES_PER_SHARD", shard_size)
    weeks = _weeks_with_both_cohorts(data)
    actual = collect_rows(estimates.bootstrap_hint_effect(spark, data))
    assert sorted(row["week_no"] for row in actual) == sorted(weeks)
    rng = np.random.default_rng(5)
    for row in actual:
        totals = _student_totals(weeks[row["week_no"]])
        size, week_totals = len(totals), totals.sum(0)
        assert row["students"] == size and row["ci_low"] <= row["ci_high"]
        assert row["difference"] == pytest.approx(
            week_totals[1] / week_totals[0] - week_totals[3] / week_totals[2]
        )
        sums = np.array(
            [totals[rng.integers(0, size, size)].sum(0) for _ in range(10_000)]
        )
        sums = sums[(sums[:, 0] > 0) & (sums[:, 2] > 0)]
        mean_diffs = sums[:, 1] / sums[:, 0] - sums[:, 3] / sums[:, 2]
        assert row["std_error"] == pytest.approx(mean_diffs.std(), rel=0.15)
        expected_ci = pytest.approx(
            np.percentile(mean_diffs, [2.5, 97.5]), abs=0.5 * mean_diffs.std()
        )
        assert [row["ci_low"], row["ci_high"]] == expected_ci


def test_permutation_test_matches_naive_label_permutation(spark, data):
    weeks = _weeks_with_both_cohorts(data)
    actual = collect_rows(estimates.permutation_test_hint_effect(spark, data))
    assert sorted(row["week_no"] for row in actual) == sorted(weeks)
    rng = np.random.default_rng(5)
    for row in actual:
        observed = 0
        expected = 0
        totals = np.zeros(10_000)
        for episodes in group_rows(weeks[row["week_no"]], *QUESTION_KEY).values():
            attempts = np.array([episode["attempts"] for episode in episodes])
            labels = np.array([episode["hinted"] for episode in episodes])
            observed += attempts @ labels
            expected += labels.sum() * attempts.mean()
            totals += rng.permuted(np.tile(labels, (len(totals), 1)), axis=1) @ attempts
        assert row["hinted_attempts"] == observed
        assert row["expected_attempts"] == pytest.approx(expected)
        assert row["p_value"] == pytest.approx((totals <= observed).mean(), abs=0.04)


@pytest.mark.parametrize("drawn", [10**9, 3 * 10**9, 4 * 10**9])
def test_permutation_totals_have_expected_mean_and_std_for_large_populations(drawn):
    values = np.array([1, 5])
    counts = np.array([3 * 10**9, 10**9])
    totals = resampling.sample_permutation_totals(
        np.random.default_rng(0), values, counts, drawn, 20_000
    )
    expected_std = math.sqrt(drawn * 3 * (1 - drawn / counts.sum()))
    assert totals.mean() == pytest.approx(2 * drawn, abs=0.05 * expected_std)
    assert totals.std() == pytest.approx(expected_std, rel=0.05)


@pytest.mark.parametrize("others", [8, 4 * 10**9 - 2])
def test_permutations_sample_rare_episodes_without_replacement_at_any_size(others):
    values = np.array([0, 1])
    counts = np.array([others, 2])
    sample_size = others // 2 + 1
    totals = resampling.sample_permutation_totals(
        np.random.default_rng(0), values, counts, sample_size, 40_000
    )
    p_both = (sample_size - 1) / (others + 1) / 2
    assert np.bincount(totals) / 40_000 == pytest.approx(
        [p_both, 1 - 2 * p_both, p_both], abs=0.01
    )


def test_balanced_sample_is_unbiased_with_equal_cohort_sizes(spark, data):
    sample = group_rows(
        collect_rows(estimates.balanced_cohort_sample(spark, data)),
        *QUESTION_KEY,
        "hinted",
    )
    cohorts = group_rows(
        run_sql(data, attempts_sql.ATTEMPTS_PER_EPISODE), *QUESTION_KEY, "hinted"
    )
    assert sample.keys() <= cohorts.keys()
    deviation, variance = Counter(), Counter()
    for (*question, hinted), episodes in list(cohorts.items()):
        size = min(len(episodes), len(cohorts[*question, not hinted]))
        sampled_rows = sample[*question, hinted]
        assert len(sampled_rows) == len(group_rows(sampled_rows, *STUDENT_KEY)) == size
        assert all(row in episodes for row in sampled_rows)
        attempts = np.array([row["attempts"] for row in episodes])
        deviation[hinted] += (
            sum(row["attempts"] for row in sampled_rows) - size * attempts.mean()
        )
        finite_population_correction = (len(episodes) - size) / max(
            len(episodes) - 1, 1
        )
        variance[hinted] += size * attempts.var() * finite_population_correction
    assert all(
        abs(deviation[hinted]) <= 5 * math.sqrt(variance[hinted]) + 1e-6
        for hinted in deviation
    )


@pytest.mark.parametrize(
    "draw",
    [
        resampling.bootstrap_hint_effect,
        resampling.permutation_test_hint_effect,
        resampling.balanced_cohort_sample,
    ],
)
def test_resampling_depends_on_seed_but_not_row_order(spark, small_data, draw):
    episodes = materialize(attempts_per_episode(read_log(spark, small_data)))
    result = collect_sorted_tuples(draw(episodes, seed=3))
    assert (
        collect_sorted_tuples(draw(episodes.repartition(5, "attempts"), seed=3))
        == result
    )
    assert collect_sorted_tuples(draw(episodes, seed=4)) != result


def _jaccard_similarity(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def test_approx_nearest_neighbours_are_close_to_brute_force(spark, data):
    actual = group_rows(
        collect_rows(answers.nearest_wrong_answer(spark, data)), *QUESTION_KEY
    )
    questions = group_rows(read_incorrect_submissions(data), *QUESTION_KEY)
    assert actual.keys() == questions.keys()
    within_tolerance = []
    for question, rows in actual.items():
        texts = {row["attempt_text"] for row in questions[question]}
        shingles = {
            text: {text[i : i + 3] for i in range(max(len(text) - 2, 1))}
            for text in texts
        }
        assert sorted(row["attempt_text"] for row in rows) == sorted(texts)
        for row in rows:
            query_text = row["attempt_text"]
            scores = {
                text: _jaccard_similarity(shingles[query_text], shingles[text])
                for text in texts - {query_text}
            }
            assert row["similarity"] == scores.get(row["neighbour"]) != 0
            assert (row["neighbour"] is None) == (row["similarity"] is None)
            if max(scores.values(), default=0) >= 0.6:
                within_tolerance.append(
                    (row["similarity"] or 0) >= max(scores.values()) - 0.1
                )
    assert np.mean(within_tolerance) >= 0.97
