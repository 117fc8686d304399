"""Bayesian knowledge tracing (Corbett and Anderson, 1995), fitted per problem.

A student starts in the known state with probability ``p_known``, otherwise transitions to it after
each try with ``p_learn``, and never forgets. A try is correct with probability ``1 - p_slip`` in
the known state and ``p_guess`` otherwise.

Without forgetting, a sequence's only latent variable is its *transition point*: the number of tries
made before reaching the known state. The probability of each transition point depends only on
running counts. A long sequence can therefore be split into chunks (``pieces``) that are summed
independently, so no task holds the whole sequence.

Every iteration scans all tries. Plain EM would need hundreds, so each iteration also computes the
observed information (Louis, 1982), and the next evaluates several Newton steps alongside the EM
step and keeps the best.
"""

from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, lit, struct

from hintlens.functions.columns import alias_expressions
from hintlens.functions.marks import GRADED_TRY
from hintlens.operators.events import events
from hintlens.operators.skew import (
    SkewSafeWindow,
    count_before,
    count_in_group,
    lookup_join,
)
from hintlens.schema import (
    PROBLEM_KEY,
    SHARED_ACCOUNTS,
    STUDENT_KEY,
    STUDENT_PROBLEM_KEY,
)
from hintlens.session import materialize, materialize_with_metrics

PARAMETERS = ("p_known", "p_learn", "p_guess", "p_slip")
_LOWEST = (0.001, 0.001, 0.001, 0.001)
_HIGHEST = (0.999, 0.999, 0.499, 0.499)
_FIRST_GUESS = (0.3, 0.1, 0.2, 0.2)

# A fit has converged when no parameter's log-likelihood gradient per try exceeds this tolerance.
SETTLED_SLOPE = 0.002
MAX_PASSES = 1000

# Long sequences are split into chunks and merged in two stages: per section, then per sequence.
PIECE_TRIES = 128
SECTION_PIECES = 16_384

# Curvature floors for the candidate Newton steps, as fractions of the curvature EM assumes.
_LEAST_CURVATURES = (0.25, 0.06, 0.01)
# Maximum change in a parameter's log odds per Newton step.
_LONGEST_STEP = 2.0

_SEQUENCE = SkewSafeWindow(STUDENT_PROBLEM_KEY, order=["part_no", "seq"])
_SEQUENCE_KEY = [*PROBLEM_KEY, "owner", "pattern"]
_PIECE = ["outcomes", "tries_before", "correct_before", "tries", "correct"]

# Layout of the `expected` array: the log probability, then expectations over transition points of
# each parameter's Bernoulli trial count, the log-odds gradients, and their pairwise products.
_TESTS = range(1, 5)
_SLOPES = range(5, 9)
_PRODUCTS = range(9, 25)
_MEANS = (*_TESTS, *_SLOPES, *_PRODUCTS)


class _Transitions:
    """Per-parameter success and failure counts for every transition point in a batch of chunks."""

    def __init__(self, pieces: pa.Table):
        outcomes = pieces["outcomes"].to_pylist()
        self.sizes = np.array([len(chunk) + 1 for chunk in outcomes], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        tries_before, correct_before, tries, correct = (
            np.repeat(pieces[name].to_numpy(), self.sizes) for name in _PIECE[1:]
        )
        padded_outcomes = "".join(f"0{chunk}" for chunk in outcomes).encode()
        cum_correct = np.cumsum(np.frombuffer(padded_outcomes, np.uint8) == ord("1"))
        offset = np.arange(len(cum_correct)) - np.repeat(self.starts, self.sizes)
        transition = tries_before + offset
        guesses = (
            correct_before
            + cum_correct
            - np.repeat(cum_correct[self.starts], self.sizes)
        )
        known_correct = correct - guesses
        successes = [
            transition == 0,
            (transition > 0) & (transition < tries),
            guesses,
            tries - transition - known_correct,
        ]
        failures = [
            transition > 0,
            np.maximum(transition - 1, 0),
            transition - guesses,
            known_correct,
        ]
        self.counts = np.array(successes + failures, dtype=float)
        # A transition point on a chunk boundary is counted only in the preceding chunk.
        self.excluded = np.where((offset == 0) & (tries_before > 0), -np.inf, 0)

    def expect(self, parameters: np.ndarray) -> np.ndarray:
        """Return one ``expected`` row per chunk, given one column of ``parameters`` per chunk."""
        log_params = np.repeat(
            np.log(np.concatenate([parameters, 1 - parameters])), self.sizes, 1
        )
        log_probs = (log_params * self.counts).sum(0) + self.excluded
        max_log_prob = np.maximum.reduceat(log_probs, self.starts)
        weights = np.exp(log_probs - np.repeat(max_log_prob, self.sizes))
        total_weight = np.add.reduceat(weights, self.starts)

        successes, failures = np.split(self.counts, 2)
        gradients = successes - (successes + failures) * np.repeat(
            parameters, self.sizes, 1
        )
        products = (grad_i * grad_j for grad_i, grad_j in product(gradients, gradients))
        stats = chain(successes + failures, gradients, products)
        means = [
            np.add.reduceat(stat * weights, self.starts) / total_weight
            for stat in stats
        ]
        return np.column_stack([max_log_prob + np.log(total_weight), *means])


def _propose_candidates(
    parameters: np.ndarray, sums: np.ndarray
) -> list[list[float]] | None:
    """Return the next candidate parameters, or None if the projected gradient is within tolerance."""
    counts, gradients, covariance = np.split(
        sums, [len(_TESTS), len(_TESTS) + len(_SLOPES)]
    )
    variance = parameters * (1 - parameters)
    is_free = np.where(gradients < 0, parameters > _LOWEST, parameters < _HIGHEST) & (
        counts > 0
    )
    if np.abs(gradients * is_free / variance).max() <= SETTLED_SLOPE * counts[2:].sum():
        return None

    em_step = np.divide(gradients, counts, out=np.zeros_like(gradients), where=is_free)
    candidates = [parameters + em_step]
    scale = np.divide(
        1, np.sqrt(counts * variance), out=np.zeros_like(gradients), where=is_free
    )
    eigvals, eigvecs = np.linalg.eigh(
        covariance.reshape(len(counts), -1) * np.outer(scale, scale)
    )
    for min_curvature in _LEAST_CURVATURES:
        step = scale * (
            eigvecs
            @ (eigvecs.T @ (scale * gradients) / np.maximum(1 - eigvals, min_curvature))
        )
        odds = (
            parameters
            / (1 - parameters)
            * np.exp(step.clip(-_LONGEST_STEP, _LONGEST_STEP))
        )
        candidates.append(odds / (1 + odds))
    return np.unique(np.clip(candidates, _LOWEST, _HIGHEST), axis=0).tolist()


def _as_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _compute_chunk_expectations(pieces: pa.Array, parameters: pa.Array) -> pa.Array:
    transitions = _Transitions(pa.Table.from_struct_array(pieces))
    return pa.array(list(transitions.expect(_as_matrix(parameters).T)))


def _propose_batch_candidates(parameters: pa.Array, sums: pa.Array) -> pa.Array:
    candidates = map(_propose_candidates, _as_matrix(parameters), _as_matrix(sums))
    return pa.array(candidates, pa.list_(pa.list_(pa.float64())))


def _concat_outcomes_sql(outcomes: str) -> str:
    """Return SQL that concatenates a group's ``outcomes`` in try order."""
    sorted_sql = (
        f"sort_array(collect_list(struct(tries_before, {outcomes} AS outcomes)))"
    )
    return f"array_join({sorted_sql}.outcomes, '')"


def _pieces(log: DataFrame) -> DataFrame:
    """Split sequences into chunks and deduplicate them, counting occurrences in ``copies``.

    A multi-chunk sequence is keyed by its student (``owner``). A single-chunk sequence is keyed by
    its outcome ``pattern``, which many students share.
    """
    student_log = log.filter(~col("username").isin(*SHARED_ACCOUNTS))
    indexed_tries = _SEQUENCE.scan(
        events(student_log, "is_correct", where=GRADED_TRY),
        outline=student_log,
        tries_before=count_before(),
        correct_before=count_before("is_correct"),
        tries=count_in_group(),
        correct=count_in_group("is_correct"),
    )
    pieces = indexed_tries.groupBy(
        *STUDENT_PROBLEM_KEY,
        "tries",
        "correct",
        expr(f"tries_before DIV {PIECE_TRIES}"),
    ).agg(
        *alias_expressions(
            outcomes=_concat_outcomes_sql("IF(is_correct, '1', '0')"),
            tries_before="min(tries_before)",
            correct_before="min(correct_before)",
        )
    )
    sequence_keys = alias_expressions(
        owner=f"IF(tries > {PIECE_TRIES}, struct({', '.join(STUDENT_KEY)}), NULL)",
        pattern=f"IF(tries > {PIECE_TRIES}, NULL, outcomes)",
    )
    return pieces.groupBy(*PROBLEM_KEY, *_PIECE, *sequence_keys).agg(
        *alias_expressions(copies="count(*)")
    )


def _merge_expectations(parts: DataFrame, *keys: str) -> DataFrame:
    """Merge partial results by ``keys`` using log-sum-exp and probability-weighted means."""
    max_log_prob = F.max(col("expected")[0]).over(Window.partitionBy(*keys, "trial"))
    weight = "exp(expected[0] - peak)"
    mean_exprs = (f"sum({weight} * expected[{i}]) / sum({weight})" for i in _MEANS)
    return (
        parts.withColumn("peak", max_log_prob)
        .groupBy(*keys, "trial", "copies", "parameters")
        .agg(
            *alias_expressions(
                expected=f"array(max(peak) + ln(sum({weight})), {', '.join(mean_exprs)})"
            )
        )
    )


def _select_best_candidates(pieces: DataFrame, problems: DataFrame) -> DataFrame:
    """Return each problem's best candidate in ``trials``, its log-likelihood and new candidates."""
    expectations_udf = arrow_udf(
        _compute_chunk_expectations, "array<double>"
    ).asNondeterministic()
    candidates = problems.selectExpr(
        *PROBLEM_KEY, "posexplode(trials) AS (trial, parameters)"
    )
    chunk_stats = lookup_join(pieces, candidates, PROBLEM_KEY).withColumns(
        {
            "expected": expectations_udf(struct(*_PIECE), "parameters"),
            "section": expr(f"tries_before DIV {PIECE_TRIES * SECTION_PIECES}"),
        }
    )
    sequence_stats = _merge_expectations(
        _merge_expectations(chunk_stats, *_SEQUENCE_KEY, "section"), *_SEQUENCE_KEY
    )
    terms = [f"expected[{i}]" for i in (*_TESTS, *_SLOPES)] + [
        f"(expected[{product_index}] - expected[{i}] * expected[{j}])"
        for product_index, (i, j) in zip(_PRODUCTS, product(_SLOPES, _SLOPES))
    ]
    sums = ", ".join(f"sum(copies * {term})" for term in terms)
    fits = sequence_stats.groupBy(*PROBLEM_KEY, "trial", "parameters").agg(
        *alias_expressions(
            log_likelihood="sum(copies * expected[0])", sums=f"array({sums})"
        )
    )
    best_fits = fits.groupBy(*PROBLEM_KEY).agg(
        *alias_expressions(best="max(struct(log_likelihood, parameters, sums))")
    )
    next_candidates = arrow_udf(_propose_batch_candidates, "array<array<double>>")(
        "best.parameters", "best.sums"
    )
    return best_fits.select(
        *PROBLEM_KEY,
        "best.parameters",
        "best.log_likelihood",
        next_candidates.alias("trials"),
    )


def _fit_until_converged(pieces: DataFrame, problems: DataFrame) -> DataFrame:
    """Iterate until every problem converges, skipping converged problems in later iterations."""
    fits = _select_best_candidates(
        pieces, problems.withColumn("trials", array(lit(list(_FIRST_GUESS))))
    )
    for _ in range(MAX_PASSES):
        fits, metrics = materialize_with_metrics(fits, unsettled="count(trials)")
        if not metrics["unsettled"]:
            return fits
        converged = fits.filter("trials IS NULL")
        fits = converged.unionByName(_select_best_candidates(pieces, fits)).repartition(
            *PROBLEM_KEY
        )
    raise RuntimeError(f"some problems are not settled after {MAX_PASSES} passes")


def knowledge_tracing(log: DataFrame) -> DataFrame:
    """Fit each problem's four parameters to a local maximum of the likelihood of all its tries.

    Shared accounts are excluded because their tries don't come from a single student.
    """
    pieces = materialize(_pieces(log))
    problems = (
        pieces.filter("tries_before = 0")
        .groupBy(*PROBLEM_KEY)
        .agg(
            *alias_expressions(students="sum(copies)", all_tries="sum(copies * tries)")
        )
    )
    fits = _fit_until_converged(pieces, problems)
    parameters = {name: f"parameters[{index}]" for index, name in enumerate(PARAMETERS)}
    return problems.join(fits, PROBLEM_KEY).select(
        *PROBLEM_KEY,
        "students",
        *alias_expressions(tries="all_tries", **parameters),
        "log_likelihood",
    )
