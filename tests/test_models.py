"""Test model convergence, accuracy on held-out weeks, and absence of target leakage."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from hintlens.models import (
    ability,
    hint_choice,
    next_try,
    propensity,
    segments,
    solve_time,
    tracing,
    uplift,
)
from hintlens.plans import attempts_sql, models
from hintlens.plans.common_sql import EPISODE_KEY as EPISODE_SQL
from hintlens.plans.common_sql import WITH_EVENTS
from hintlens.plans.inputs import read_log
from tests import samples
from tests.brute_force import EPISODE, QUESTION_KEY, STUDENT_KEY, group_rows, pick
from tests.compare import assert_same_rows, collect_rows, run_sql, collect_sorted_tuples

GRADED_TRIES_SQL = f"""{WITH_EVENTS}
    SELECT {EPISODE_SQL}, seq, is_correct AS correct FROM event
    WHERE is_try AND grade IS NOT NULL ORDER BY part_no, seq"""

# Maps each synthetic wrong answer to the question 2+3 to its effective hint.
EFFECTIVE_HINTS = {"-(2+3)": "Check the sign", "2.5": "Count whole tiles"}


def area_under_curve(rows: list[dict], label_col: str, score_col: str) -> float:
    pdf = pd.DataFrame(rows)
    positives = pdf[label_col].sum()
    u_statistic = (
        pdf[score_col].rank()[pdf[label_col]].sum() - positives * (positives + 1) / 2
    )
    return u_statistic / (positives * (len(pdf) - positives))


def mean(rows: list[dict], column: str) -> float:
    return float(np.mean([row[column] for row in rows]))


def test_ability_and_difficulty_match_dense_newton_fit(spark, data):
    responses = [
        tries[0]
        for tries in group_rows(run_sql(data, GRADED_TRIES_SQL), *EPISODE).values()
    ]
    groups = {
        **group_rows(responses, *STUDENT_KEY),
        **group_rows(responses, *QUESTION_KEY),
    }
    index_by_key = {key: i for i, key in enumerate(groups)}
    student_idx, question_idx = (
        np.array(
            [index_by_key[tuple(row[column] for column in key)] for row in responses]
        )
        for key in (STUDENT_KEY, QUESTION_KEY)
    )
    correct = np.array([row["correct"] for row in responses])
    coefs = np.zeros(len(groups))
    for _ in range(10):
        p_correct = 1 / (1 + np.exp(coefs[question_idx] - coefs[student_idx]))
        gradient = -coefs
        neg_hessian = np.eye(len(groups))
        for idx, other_idx, sign in (
            (student_idx, question_idx, 1),
            (question_idx, student_idx, -1),
        ):
            np.add.at(gradient, idx, sign * (correct - p_correct))
            np.add.at(neg_hessian, (idx, idx), p_correct * (1 - p_correct))
            np.add.at(neg_hessian, (idx, other_idx), -p_correct * (1 - p_correct))
        coefs = coefs + np.linalg.solve(neg_hessian, gradient)

    fitted = collect_rows(models.fit_ability_difficulty(spark, data))
    assert len(fitted) == len(groups)
    for row in fitted:
        key = tuple(row[column] for column in EPISODE if row[column] is not None)
        assert row["kind"] == ("student" if len(key) == 2 else "question")
        assert row["responses"] == len(groups[key])
        assert row["correct_responses"] == sum(
            response["correct"] for response in groups[key]
        )
        assert row["strength"] == pytest.approx(
            math.exp(coefs[index_by_key[key]]), rel=0.005
        )


def _forward_log_likelihood(
    sequences: list[list[bool]], p_init, p_learn, p_guess, p_slip
) -> float:
    log_likelihood = 0.0
    for sequence in sequences:
        log_known = math.log(p_init)
        log_unknown = math.log(1 - p_init)
        for correct in sequence:
            log_known += math.log(1 - p_slip if correct else p_slip)
            log_unknown += math.log(p_guess if correct else 1 - p_guess)
            log_known = np.logaddexp(log_known, log_unknown + math.log(p_learn))
            log_unknown += math.log(1 - p_learn)
        log_likelihood += np.logaddexp(log_known, log_unknown)
    return log_likelihood


def _assert_local_maxima(fitted: list[dict], data_dir: str) -> None:
    tries = [
        row for row in run_sql(data_dir, GRADED_TRIES_SQL) if row["username"] != "guest"
    ]
    tries_by_problem = group_rows(tries, "week_no", "problem_no")
    assert len(fitted) == len(tries_by_problem)
    for row in fitted:
        student_groups = group_rows(
            tries_by_problem[row["week_no"], row["problem_no"]], *STUDENT_KEY
        ).values()
        sequences = [
            [response["correct"] for response in group] for group in student_groups
        ]
        assert (row["students"], row["tries"]) == (
            len(sequences),
            sum(map(len, sequences)),
        )
        parameters = [row[name] for name in tracing.PARAMETERS]
        fitted_ll = _forward_log_likelihood(sequences, *parameters)
        assert row["log_likelihood"] == pytest.approx(fitted_ll, rel=1e-9)
        for index, upper_bound in enumerate((0.999, 0.999, 0.499, 0.499)):
            assert 0.001 <= parameters[index] <= upper_bound
            for step in (-0.01, 0.01):
                perturbed = list(parameters)
                perturbed[index] = min(max(perturbed[index] + step, 0.001), upper_bound)
                assert (
                    _forward_log_likelihood(sequences, *perturbed) - fitted_ll
                    <= 1e-4 * row["tries"]
                )


def test_knowledge_tracing_converges_to_local_maximum(spark, data):
    _assert_local_maxima(collect_rows(models.knowledge_tracing(spark, data)), data)


def test_knowledge_tracing_is_exact_on_chunked_sequences(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(tracing, "PIECE_TRIES", 4)
    monkeypatch.setattr(tracing, "SECTION_PIECES", 2)
    _assert_local_maxima(
        collect_rows(models.knowledge_tracing(spark, awkward_data)), awkward_data
    )


def test_knowledge_tracing_is_invariant_to_data_replication(
    spark, small_data, monkeypatch
):
    def fit_parameters() -> np.ndarray:
        fitted = models.knowledge_tracing(spark, small_data)
        return np.array(
            collect_sorted_tuples(fitted, "week_no", "problem_no", *tracing.PARAMETERS)
        )

    baseline = fit_parameters()
    original_pieces = tracing._pieces
    copies = col("copies") * 1024
    monkeypatch.setattr(
        tracing,
        "_pieces",
        lambda log: original_pieces(log).withColumn("copies", copies),
    )
    assert fit_parameters() == pytest.approx(baseline, abs=1e-6)


def test_model_fits_raise_on_non_convergence(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(tracing, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        models.knowledge_tracing(spark, awkward_data)
    monkeypatch.setattr(ability, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        ability._estimate_abilities(pa.array([[0.0] * 9]), pa.array([9]))


def test_segments_are_stable_and_explain_most_variance(spark, medium_data):
    rates_sql = f"""{WITH_EVENTS}
        SELECT student_id, username, avg(at_once::INT) AS first_try_rate,
            avg(solved::INT) AS solved_rate, avg(hinted::INT) AS hinted_rate
        FROM (
            SELECT {EPISODE_SQL}, bool_or(is_try AND is_correct) AS solved,
                first(is_correct ORDER BY seq) FILTER (is_try AND grade IS NOT NULL) AS at_once,
                bool_or(is_hint) AS hinted
            FROM event GROUP BY ALL)
        WHERE at_once IS NOT NULL GROUP BY ALL"""
    students = models.student_segments(spark, medium_data)
    assert_same_rows(students.drop("segment"), run_sql(medium_data, rates_sql))
    pdf = students.toPandas()
    points = pdf[["first_try_rate", "solved_rate", "hinted_rate"]].to_numpy()
    centroids = np.array(
        [points[pdf.segment == segment].mean(0) for segment in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.45 * ((points - points.mean(0)) ** 2).sum()


@pytest.mark.parametrize(
    "stories", [["C0"], ["C0", "W0"], ["C0", "W0", "W0 C1", "W0 H1 C2"]]
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, stories):
    rows = [
        row
        for n, event_spec in enumerate(stories * 3)
        for row in samples.episode(n, event_spec)
    ]
    students = segments.student_segments(samples.table(spark, "attempt_log", rows))
    assert collect_sorted_tuples(students.select("segment").distinct()) == [
        (n,) for n in range(len(stories))
    ]


@pytest.mark.parametrize("seed", [0, 2, 4])
def test_unevenly_spaced_points_use_all_four_segments(spark, seed):
    rows = samples.episode(9, "W0")
    for student, num_wrong in enumerate([0, 1, 2, 20]):
        for part in range(200):
            rows += samples.episode(
                student, "W0 C1" if part < num_wrong else "C0", (1, 1, part)
            )
    students = segments.student_segments(
        samples.table(spark, "attempt_log", rows), seed=seed
    )
    assert collect_sorted_tuples(students.select("segment").distinct()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_next_try_model_is_accurate_on_held_out_weeks(spark, medium_data, tmp_path):
    scored = collect_rows(
        models.predict_try_correct(spark, medium_data, output=str(tmp_path))
    )
    holdout = [
        row for row in run_sql(medium_data, GRADED_TRIES_SQL) if row["week_no"] > 6
    ]
    assert_same_rows([pick(row, *EPISODE, "seq", "correct") for row in scored], holdout)
    assert area_under_curve(scored, "correct", "p_correct") >= 0.6
    assert mean(scored, "p_correct") == pytest.approx(mean(scored, "correct"), abs=0.08)
    assert (tmp_path / "next_try_model" / "metadata").is_dir()


def test_next_try_model_has_no_leakage_from_current_or_later_events(
    spark, small_data, tmp_path
):
    event_specs = {1: "W0 H5 W10 W20", 2: "W0 H5 C900", 3: "W0 H5 C11 H12 C13"}
    rows = [
        row
        for n, spec in event_specs.items()
        for row in samples.episode(n, spec, (8, 1, 1))
    ]
    rows += samples.episode(3, "C0", (7, 1, 1))
    log = read_log(spark, small_data).unionByName(
        samples.table(spark, "attempt_log", rows)
    )
    scored = next_try.predict_try_correct(log, str(tmp_path))
    probabilities = collect_sorted_tuples(
        scored.where("student_id <= 3 AND seq = 2"), "p_correct"
    )
    assert len(probabilities) == 3 and len(set(probabilities)) == 1


def test_solve_time_model_beats_mean_baseline_on_held_out_weeks(
    spark, medium_data, tmp_path
):
    scored = collect_rows(
        models.predict_time_to_correct(spark, medium_data, output=str(tmp_path))
    )
    in_range_sql = f"""SELECT {EPISODE_SQL}, hinted, duration_s FROM ({attempts_sql.PAIR_MILESTONES})
                   WHERE duration_s BETWEEN 0 AND 3599"""
    outcomes = run_sql(medium_data, in_range_sql)
    assert_same_rows(
        [pick(row, *EPISODE, "hinted", "duration_s") for row in scored],
        [row for row in outcomes if row["week_no"] > 6],
    )
    assert all(0 <= row["predicted_s"] <= 3599 for row in scored)
    baseline = np.log1p(
        [row["duration_s"] for row in outcomes if row["week_no"] <= 6]
    ).mean()
    actual, predicted = np.log1p(
        [(row["duration_s"], row["predicted_s"]) for row in scored]
    ).T
    assert np.mean((actual - predicted) ** 2) <= 0.97 * np.mean(
        (actual - baseline) ** 2
    )
    assert (tmp_path / "solve_time_model" / "metadata").is_dir()


def test_solve_time_model_has_no_leakage_from_events_after_anchor(
    spark, small_data, tmp_path
):
    event_specs = {1: "W10 H40 C50", 2: "W10 H40 W0 H99 W900 C3000"}
    rows = [
        row
        for n, spec in event_specs.items()
        for row in samples.episode(n, spec, (8, 1, 1))
    ]
    rows += samples.episode(2, "W0 C3500", (7, 1, 1))
    log = read_log(spark, small_data).unionByName(
        samples.table(spark, "attempt_log", rows)
    )
    scored = solve_time.predict_time_to_correct(log, str(tmp_path))
    first, second = collect_sorted_tuples(
        scored.where("student_id <= 2 AND week_no = 8"), "predicted_s"
    )
    assert first == second


def test_propensity_discriminates_cohorts_and_is_calibrated(
    spark, medium_data, tmp_path
):
    weighted = collect_rows(
        models.hint_propensity_weights(spark, medium_data, output=str(tmp_path))
    )
    episodes = [pick(row, *EPISODE, "hinted", "attempts") for row in weighted]
    assert_same_rows(episodes, run_sql(medium_data, attempts_sql.ATTEMPTS_PER_EPISODE))
    assert area_under_curve(weighted, "hinted", "propensity") >= 0.7
    assert mean(weighted, "propensity") == pytest.approx(
        mean(weighted, "hinted"), abs=0.03
    )
    for row in weighted:
        assert 0.02 <= row["propensity"] <= 0.98
        p_assignment = row["propensity"] if row["hinted"] else 1 - row["propensity"]
        assert row["weight"] == pytest.approx(1 / p_assignment)
    report = spark.read.json(str(tmp_path / "weighted_means")).collect()
    assert len(report) == 2
    for summary in report:
        cohort = group_rows(weighted, "hinted")[(summary.hinted,)]
        attempts, weights = np.array(
            [(row["attempts"], row["weight"]) for row in cohort]
        ).T
        assert summary.mean_attempts == pytest.approx(attempts.mean())
        assert summary.weighted_mean_attempts == pytest.approx(
            np.average(attempts, weights=weights)
        )


def test_propensity_finds_no_signal_in_randomly_assigned_hints(spark):
    rng = random.Random(3)
    rows = [
        row
        for student in range(150)
        for part in range(20)
        for row in samples.episode(
            student, rng.choice(["W0 C9", "W0 H5 C9"]), (1, 1, part)
        )
    ]
    weighted = propensity.hint_propensity_weights(
        samples.table(spark, "attempt_log", rows)
    )
    assert area_under_curve(collect_rows(weighted), "hinted", "propensity") < 0.56


@pytest.fixture(scope="module")
def half_helped(spark):
    """Build a log where a hint cuts expected retries from 5 to 1.25 for even student IDs only."""
    rng = random.Random(4)
    rows = []
    for student in range(80):
        for part in range(60):
            event_codes = ["W"]
            while event_codes[-1] != "C" and len(event_codes) < 12:
                if "H" not in event_codes and rng.random() < 0.3:
                    event_codes.append("H")
                has_uplift = "H" in event_codes and student % 2 == 0
                event_codes.append(
                    "C" if rng.random() < (0.8 if has_uplift else 0.2) else "W"
                )
            event_spec = " ".join(
                f"{code}{offset_s}" for offset_s, code in enumerate(event_codes)
            )
            rows += samples.episode(student, event_spec, (1, 1, part))
    return samples.table(spark, "attempt_log", rows).checkpoint()


def test_uplift_recovers_heterogeneous_treatment_effects(half_helped):
    estimates = uplift.hint_uplift(half_helped)
    uplift_by_parity = dict(
        collect_sorted_tuples(
            estimates.groupBy(expr("student_id % 2")).avg("attempts_saved")
        )
    )
    assert estimates.count() == 80 * 60
    assert uplift_by_parity == {
        0: pytest.approx(3.75, abs=0.5),
        1: pytest.approx(0, abs=0.5),
    }


def test_uplift_does_not_cap_predicted_retries(spark):
    event_codes = "W" * 100 + "H" + "W" * 99 + "C"
    event_spec = " ".join(
        f"{code}{offset_s}" for offset_s, code in enumerate(event_codes)
    )
    rows = [
        row for student in range(20) for row in samples.episode(student, event_spec)
    ]
    estimates = uplift.hint_uplift(samples.table(spark, "attempt_log", rows))
    assert estimates.first().attempts_with_hint == pytest.approx(100, rel=0.1)


def test_calibration_recovers_true_uplift_in_top_and_bottom_quintiles(half_helped):
    bands = uplift.hint_uplift_calibration(half_helped).orderBy("band").collect()
    assert [band.episodes for band in bands] == pytest.approx([80 * 60 / 5] * 5, abs=15)
    assert bands[0].observed_saved == pytest.approx(0, abs=1)
    assert bands[-1].observed_saved == pytest.approx(3.75, abs=1)


@pytest.fixture(scope="module")
def one_cure_each(spark):
    """Build a log where each mistake has one hint with an 80% fix rate and two with 30%."""
    rng = random.Random(5)
    rows = []
    for student in range(900):
        attempt = "7" if student == 0 else rng.choice(list(EFFECTIVE_HINTS))
        hint = rng.choice([*EFFECTIVE_HINTS.values(), "Think harder"])
        is_fixed = rng.random() < (0.8 if EFFECTIVE_HINTS.get(attempt) == hint else 0.3)
        events = [
            (attempt, "0", "2+3"),
            (attempt, hint, "Hint"),
            ("x", str(int(is_fixed)), "2+3"),
        ]
        rows += [
            (student, "u", 1, 1, 1, seq, samples.timestamp_at(seq), *event)
            for seq, event in enumerate(events)
            if student > 0 or event[2] != "Hint"
        ]
    return samples.table(spark, "attempt_log", rows)


def test_recommends_most_effective_hint_per_mistake(one_cure_each):
    by_signature = {
        row.signature: row
        for row in hint_choice.recommend_hints(one_cure_each).collect()
    }
    assert by_signature["Wrong_Sign"].hint_content == "Check the sign"
    assert by_signature["Fraction"].hint_content == "Count whole tiles"
    assert by_signature["Fraction"].expected_fix_rate == pytest.approx(0.8, abs=0.08)
    assert (
        by_signature["Digits"].basis == "question"
        and by_signature["Digits"].hint_content in EFFECTIVE_HINTS.values()
    )


def test_replay_recovers_true_fix_rates_on_held_out_students(one_cure_each):
    logged, recommended = (
        hint_choice.replay_hint_choices(one_cure_each).orderBy("policy").collect()
    )
    assert logged.mistakes == 899
    assert logged.fix_rate == pytest.approx((0.8 + 0.3 + 0.3) / 3, abs=0.07)
    assert recommended.fix_rate == pytest.approx(0.8, abs=0.07)


def test_replay_counts_every_hinted_mistake(spark, medium_data):
    log = read_log(spark, medium_data)
    logged, recommended = (
        hint_choice.replay_hint_choices(log).orderBy("policy").collect()
    )
    hinted_count = (
        hint_choice.mistakes_with_context(log).where("hint_content IS NOT NULL").count()
    )
    assert (logged.mistakes, logged.uncovered) == (hinted_count, 0)
    assert 0 < recommended.uncovered < 0.2 * hinted_count
