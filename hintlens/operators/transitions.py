"""Transitions between answer clusters as students work on a question."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hintlens.functions.columns import alias_expressions
from hintlens.functions.times import epoch_seconds
from hintlens.operators.answers import CORRECT, compute_submission_signatures
from hintlens.operators.skew import SkewSafeWindow, count_before, last_before
from hintlens.schema import QUESTION_KEY, QUESTION_SCHEMA

_WORK_ORDER = SkewSafeWindow(
    keys=[*QUESTION_KEY, "username"], order=["second", "submission_id"]
)

# Markov chains with more signatures are solved by sparse iteration instead of a dense solver.
DENSE_SIGNATURES = 2000
MAX_SWEEPS = 1_000_000

_CHAIN_SCHEMA = (
    f"{QUESTION_SCHEMA}, signature string, visits bigint, "
    "solve_probability double, further_tries double"
)


def _get_orderable_submissions(submissions: DataFrame) -> DataFrame:
    """Return signatures for submissions that have the username and timestamp needed for ordering."""
    signatures = compute_submission_signatures(
        submissions.filter("username IS NOT NULL AND ts IS NOT NULL")
    )
    return signatures.select(
        *_WORK_ORDER.keys,
        "submission_id",
        "signature",
        (col("signature") == CORRECT).alias("correct"),
        epoch_seconds("ts").alias("second"),
    )


def signature_transitions(submissions: DataFrame) -> DataFrame:
    """Compute the count, share and mean time gap of each signature transition, per question."""
    transitions = _WORK_ORDER.scan(
        _get_orderable_submissions(submissions),
        from_signature=last_before("signature"),
        from_second=last_before("second"),
    )
    transition_stats = (
        transitions.filter("from_signature IS NOT NULL")
        .groupBy(
            *QUESTION_KEY, "from_signature", col("signature").alias("to_signature")
        )
        .agg(
            *alias_expressions(moves="count(*)", mean_gap_s="avg(second - from_second)")
        )
    )
    source_window = f"PARTITION BY {', '.join(QUESTION_KEY)}, from_signature"
    return transition_stats.selectExpr(
        *QUESTION_KEY,
        "from_signature",
        "to_signature",
        "moves",
        f"moves / sum(moves) OVER ({source_window}) AS share",
        "mean_gap_s",
    )


def expected_tries_to_correct(submissions: DataFrame) -> DataFrame:
    """Compute each cluster's probability of reaching a correct answer and expected remaining tries.

    Each student's submissions are truncated after the first correct answer. For each question, the
    observed transitions define an absorbing Markov chain that ends when the student answers
    correctly or quits. Spark aggregates the submissions into counts per signature pair, so only
    those counts are shuffled to the solver task.
    """
    transitions = _WORK_ORDER.scan(
        _get_orderable_submissions(submissions),
        previous=last_before("signature"),
        solved=count_before("correct"),
    )
    counts = (
        transitions.filter("solved = 0")
        .groupBy(*QUESTION_KEY, "previous", "signature")
        .count()
    )
    return counts.groupBy(*QUESTION_KEY).applyInArrow(
        _solve_markov_chain, _CHAIN_SCHEMA
    )


def _solve_markov_chain(question: tuple, counts: pa.Table) -> pa.Table:
    """Solve one question's Markov chain from its transition counts.

    ``previous`` is null for a student's first submission.
    """
    states = pa.array(
        sorted(set(counts["signature"].to_pylist()) - {CORRECT}), pa.string()
    )
    num_states = len(states)
    source, target = (
        pc.index_in(counts[column], states).fill_null(-1).to_numpy()
        for column in ("previous", "signature")
    )
    frequencies = counts["count"].to_numpy()
    visits = np.bincount(target[target >= 0], frequencies[target >= 0], num_states)

    has_source = source >= 0
    source, target, share = (
        source[has_source],
        target[has_source],
        frequencies[has_source] / visits[source[has_source]],
    )
    is_correct = target < 0
    one_step_values = np.column_stack(
        [
            np.bincount(source[is_correct], share[is_correct], num_states),
            np.bincount(source, share, num_states),
        ]
    )
    solution = _solve_absorption_equations(
        source[~is_correct],
        target[~is_correct],
        share[~is_correct],
        one_step_values.astype(float),
    )
    return pa.table(
        {
            **{
                name: pa.repeat(value, num_states)
                for name, value in zip(QUESTION_KEY, question)
            },
            "signature": states,
            "visits": visits.astype(np.int64),
            "solve_probability": solution[:, 0].clip(0, 1),
            "further_tries": solution[:, 1].clip(0),
        }
    )


def _solve_absorption_equations(
    source: np.ndarray,
    target: np.ndarray,
    share: np.ndarray,
    one_step_values: np.ndarray,
) -> np.ndarray:
    """Solve ``x = one_step_values + Q @ x`` for the transition matrix ``Q[source, target] = share``.

    Every observed path terminates, so the solution is unique.
    """
    num_states = len(one_step_values)
    if num_states <= DENSE_SIGNATURES:
        coefficients = np.eye(num_states)
        coefficients[source, target] -= share
        return np.linalg.solve(coefficients, one_step_values)
    is_self_loop = source == target
    exit_probs = (
        1 - np.bincount(source[is_self_loop], share[is_self_loop], num_states)[:, None]
    )
    source, target, share = (
        source[~is_self_loop],
        target[~is_self_loop],
        share[~is_self_loop],
    )
    solution = one_step_values
    for _ in range(MAX_SWEEPS):
        successor_sums = [
            np.bincount(source, share * column[target], num_states)
            for column in solution.T
        ]
        solution, previous_solution = (
            one_step_values + np.column_stack(successor_sums)
        ) / exit_probs, solution
        if np.allclose(solution, previous_solution, rtol=1e-13, atol=0):
            return solution
    raise RuntimeError(
        f"a chain of {num_states} signatures did not settle in {MAX_SWEEPS} sweeps"
    )
