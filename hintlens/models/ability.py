"""Jointly estimates student ability and question difficulty from first tries (a Rasch model).

A student of ability ``a`` answers a question of difficulty ``d`` correctly with probability
``1 / (1 + exp(d - a))``, and both have a standard normal prior. Each pass solves every student's
ability exactly for the current difficulties, then updates the difficulties by a Newton step. Both
stay in DataFrames throughout. A student has one response per question, so student groups are small.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hintlens.functions.columns import alias_expressions
from hintlens.operators.profiles import graded_episodes
from hintlens.operators.skew import lookup_join
from hintlens.schema import EPISODE_KEY, QUESTION_KEY, STUDENT_KEY
from hintlens.session import materialize

# The fit has converged when every difficulty is guaranteed to be this close to its optimum.
TOLERANCE = 0.002
MAX_PASSES = 1000

# Newton steps on a logistic curve can overshoot unless they are clipped.
_LONGEST_STEP = 1.0


def _estimate_abilities(difficulties: pa.Array, correct: pa.Array) -> pa.Array:
    """Return each student's MAP ability, given question difficulties and the number correct."""
    num_students = len(correct)
    student_idx = np.repeat(
        np.arange(num_students), difficulties.value_lengths().to_numpy()
    )
    difficulty = difficulties.flatten().to_numpy()
    num_correct = correct.to_numpy()
    ability = np.zeros(num_students)
    for _ in range(MAX_PASSES):
        p_correct = 1 / (1 + np.exp(difficulty - ability[student_idx]))
        gradient = (
            num_correct - np.bincount(student_idx, p_correct, num_students) - ability
        )
        step = gradient / (
            1 + np.bincount(student_idx, p_correct * (1 - p_correct), num_students)
        )
        ability += step.clip(-_LONGEST_STEP, _LONGEST_STEP)
        if np.abs(step).max(initial=0) <= 1e-9:
            return pa.array(ability)
    raise RuntimeError(f"some abilities did not settle in {MAX_PASSES} steps")


def _fit_students(responses: DataFrame, questions: DataFrame) -> DataFrame:
    joined = lookup_join(
        responses, questions.select(*QUESTION_KEY, "difficulty"), QUESTION_KEY
    )
    students = joined.groupBy(*STUDENT_KEY).agg(
        *alias_expressions(
            met=f"collect_list(struct({', '.join(QUESTION_KEY)}, difficulty, correct))",
            responses="count(*)",
            correct_responses="count_if(correct)",
        )
    )
    ability_udf = arrow_udf(_estimate_abilities, "double").asNondeterministic()
    return students.withColumn(
        "ability", ability_udf("met.difficulty", "correct_responses")
    )


def _chance(difficulty: str) -> str:
    return f"(1 / (1 + exp({difficulty} - ability)))"


def _variance(difficulty: str) -> str:
    return f"{_chance(difficulty)} * (1 - {_chance(difficulty)})"


def _compute_question_derivatives(students: DataFrame) -> DataFrame:
    """Compute the log posterior's ``slope`` and ``curvature`` per question at the fitted abilities.

    ``drift`` is the rate at which the slope decreases when all difficulties increase together. It
    is small, because abilities then increase too, so that direction needs a separate step.
    """
    precision = f"aggregate(met, 1D, (total, q) -> total + {_variance('q.difficulty')})"
    responses = students.select(
        "ability", "met", *alias_expressions(precision=precision)
    ).selectExpr("ability", "precision", "inline(met)")
    return responses.groupBy(*QUESTION_KEY, "difficulty").agg(
        *alias_expressions(
            responses="count(*)",
            correct_responses="count_if(correct)",
            slope=f"sum({_chance('difficulty')}) - count_if(correct) - difficulty",
            curvature=f"1 + sum({_variance('difficulty')})",
            drift=f"1 + sum({_variance('difficulty')} / precision)",
        )
    )


def _combine_strengths(students: DataFrame, questions: DataFrame) -> DataFrame:
    count_cols = ["responses", "correct_responses"]
    student_rows, question_rows = (
        df.select(
            *keys,
            *count_cols,
            *alias_expressions(kind=f"'{kind}'", strength=f"exp({value})"),
        )
        for kind, df, keys, value in (
            ("student", students, STUDENT_KEY, "ability"),
            ("question", questions, QUESTION_KEY, "difficulty"),
        )
    )
    combined = student_rows.unionByName(question_rows, allowMissingColumns=True)
    return combined.select("kind", *EPISODE_KEY, *count_cols, "strength")


def fit_ability_difficulty(log: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return a row per student and per question; ``strength`` is exp(ability or difficulty)."""
    first_tries = graded_episodes(log).selectExpr(
        *EPISODE_KEY, "first_try_correct AS correct"
    )
    responses = materialize(first_tries)
    failure_log_odds = "ln((count_if(NOT correct) + 2) / (count_if(correct) + 2))"
    questions = responses.groupBy(*QUESTION_KEY).agg(
        *alias_expressions(difficulty=failure_log_odds)
    )
    for _ in range(MAX_PASSES):
        students = _fit_students(responses, questions)
        questions = materialize(_compute_question_derivatives(students))
        # The Hessian is an M-matrix whose rows sum to `drift`, which bounds the remaining error.
        metrics = alias_expressions(
            error="max(abs(slope) / drift)", shift="sum(slope) / sum(drift)"
        )
        error, shift = questions.agg(*metrics).first()
        if error is None or error <= tolerance:
            return _combine_strengths(students, questions)
        step = f"{shift!r}D + (slope - {shift!r}D * drift) / curvature"
        clipped_step = f"least(greatest({step}, -{_LONGEST_STEP}D), {_LONGEST_STEP}D)"
        questions = questions.select(
            *QUESTION_KEY, *alias_expressions(difficulty=f"difficulty + {clipped_step}")
        )
    raise RuntimeError(f"difficulties are still {error} off after {MAX_PASSES} passes")
