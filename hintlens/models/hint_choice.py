"""Learns which of a question's hint texts to recommend for each type of mistake and student.

A *context* (the ``situation`` level) is a question, the wrong answer's signature, and the student's
history in earlier weeks. A hint's *lift* is the increase in next-try success rate over the hints
shown in similar contexts. Lift is estimated per question, then per mistake, then per context. Each
estimate is shrunk towards the previous level's, so small samples have little effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hintlens.functions.columns import alias_expressions
from hintlens.models.features import STUDENT_HALF
from hintlens.operators.answers import look_up_signatures
from hintlens.operators.hints import mistakes_with_next_try
from hintlens.operators.profiles import graded_episodes
from hintlens.operators.skew import LookupTable
from hintlens.schema import QUESTION_KEY, STUDENT_KEY
from hintlens.session import materialize

CONTEXT_KEYS = [*QUESTION_KEY, "signature", "history"]

# Pseudo-count of impressions used to shrink an estimate towards its parent level.
PRIOR_IMPRESSIONS = 50

# Students whose first-try success rate in earlier weeks is below this are classed as struggling.
STRUGGLING_THRESHOLD = 0.4

_LEVELS = {
    "question": QUESTION_KEY,
    "mistake": [*QUESTION_KEY, "signature"],
    "situation": CONTEXT_KEYS,
}


def _classify_student_history(log: DataFrame) -> DataFrame:
    """Label each student and week ``new``, ``struggling`` or ``steady``, based on prior weeks."""
    weekly_stats = (
        graded_episodes(log)
        .groupBy(*STUDENT_KEY, "week_no")
        .agg(
            *alias_expressions(at_once="count_if(first_try_correct)", asked="count(*)")
        )
    )
    prior_weeks = f"""OVER (PARTITION BY {", ".join(STUDENT_KEY)} ORDER BY week_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    history = f"""
        CASE WHEN rate IS NULL THEN 'new'
             WHEN rate < {STRUGGLING_THRESHOLD}D THEN 'struggling'
             ELSE 'steady'
        END"""
    rates = weekly_stats.select(
        "*",
        *alias_expressions(
            rate=f"sum(at_once) {prior_weeks} / sum(asked) {prior_weeks}"
        ),
    )
    return rates.select(*STUDENT_KEY, "week_no", *alias_expressions(history=history))


def mistakes_with_context(log: DataFrame) -> DataFrame:
    """Return each retried wrong try with its context, any hint shown, and whether it was fixed."""
    # Purely numeric hint text is a logging error and must not be recommended.
    valid_hint = expr(
        "IF(try_cast(hint_content AS double) IS NULL, hint_content, NULL)"
    )
    mistakes = materialize(
        mistakes_with_next_try(log).withColumn("hint_content", valid_hint)
    )
    with_signatures = look_up_signatures(mistakes, mistakes).drop(
        "expected", "attempt", "matches"
    )
    return LookupTable(
        _classify_student_history(log), [*STUDENT_KEY, "week_no"]
    ).join_to(with_signatures, outline=mistakes)


def _over_clause(*keys: str) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)})"


def _smoothed_rate_sql(total: str, prior: str, *keys: str) -> str:
    over = _over_clause(*keys)
    weight = PRIOR_IMPRESSIONS
    return (
        f"(sum({total}) {over} + {weight} * {prior}) / (sum(shown) {over} + {weight})"
    )


def choose_hints(mistakes: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Return the best hint for every context in ``mistakes`` whose question has a hint text.

    At each level the candidates are the hints shown there and the parent level's best hint, which
    avoids a cross join of contexts and hints. The windows run over one row per context and text.
    Each group of ``partition_cols`` is estimated independently.
    """
    levels = {level: [*partition_cols, *keys] for level, keys in _LEVELS.items()}
    context_keys = levels["situation"]
    hint_stats = mistakes.groupBy(*context_keys, "hint_content").agg(
        *alias_expressions(
            mistakes="count(*)",
            shown="count(hint_content)",
            fixed="count_if(fixed AND hint_content IS NOT NULL)",
        )
    )
    hint_stats = hint_stats.selectExpr("*", "0.5D AS typical", "0D AS lift")
    for keys in levels.values():
        hint_stats = hint_stats.withColumn(
            "typical", expr(_smoothed_rate_sql("fixed", "typical", *keys))
        )
    for level, keys in levels.items():
        lift = _smoothed_rate_sql(
            "fixed - shown * typical", "lift", *keys, "hint_content"
        )
        candidate = f"""IF(shown > 0, struct(
            lift, sum(shown) {_over_clause(*keys, "hint_content")} AS showings, hint_content,
            '{level}' AS basis), NULL)"""
        best = f"max(candidate) {_over_clause(*keys)}"
        if "best" in hint_stats.columns:
            parent_best_shown = (
                f"bool_or(hint_content <=> best.hint_content) {_over_clause(*keys)}"
            )
            best = f"greatest({best}, IF({parent_best_shown}, NULL, best))"
        for name, sql in {"lift": lift, "candidate": candidate, "best": best}.items():
            hint_stats = hint_stats.withColumn(name, expr(sql))
    return (
        hint_stats.filter("best IS NOT NULL")
        .groupBy(*context_keys, "typical", "best")
        .agg(*alias_expressions(mistakes="sum(mistakes)"))
        .selectExpr(
            *context_keys,
            "mistakes",
            "best.hint_content",
            "least(greatest(typical + best.lift, 0D), 1D) AS expected_fix_rate",
            "best.lift",
            "best.basis",
            "best.showings",
        )
    )


def recommend_hints(log: DataFrame) -> DataFrame:
    """Return the recommended hint text for each context in the log, with supporting statistics."""
    return choose_hints(mistakes_with_context(log))


def replay_hint_choices(log: DataFrame) -> DataFrame:
    """Estimate the fix rate of the recommended hints off-policy, alongside that of the logged hints.

    Students are split into two folds, each using recommendations learned from the other. The
    estimate uses mistakes whose logged hint matches the recommendation, weighted by the inverse of
    that hint's frequency on the question to represent all hinted mistakes. Weights are not clipped.

    A context unseen in the training fold falls back to the mistake level, then the question level.
    If that fold has no hint for the question, the logged hint is kept; ``uncovered`` counts those
    mistakes.
    """
    mistakes = materialize(
        mistakes_with_context(log).select("*", *alias_expressions(half=STUDENT_HALF))
    )
    # These rows have no hint, so they affect no estimate. They only make the other fold score them.
    holdout_contexts = mistakes.select(
        *CONTEXT_KEYS, *alias_expressions(half="NOT half")
    )
    choices = choose_hints(
        mistakes.unionByName(holdout_contexts, allowMissingColumns=True), ["half"]
    )
    choices = choices.select(
        *CONTEXT_KEYS, *alias_expressions(half="NOT half", choice="hint_content")
    )
    inverse_propensity = f"sum(shown) {_over_clause(*QUESTION_KEY)} / sum(shown) {_over_clause(*QUESTION_KEY, 'hint_content')}"
    hint_stats = (
        mistakes.filter("hint_content IS NOT NULL")
        .groupBy("half", *CONTEXT_KEYS, "hint_content")
        .agg(*alias_expressions(shown="count(*)", fixed="count_if(fixed)"))
        .select("*", *alias_expressions(rarity=inverse_propensity))
    )
    replay_weight = "CASE WHEN choice IS NULL THEN 1D WHEN hint_content = choice THEN rarity ELSE 0D END"
    policies = f"stack(2, 'as_given', 1D, true, 'recommended', {replay_weight}, choice IS NOT NULL)"
    return (
        hint_stats.join(choices, ["half", *CONTEXT_KEYS], "left")
        .selectExpr("shown", "fixed", f"{policies} AS (policy, weight, covered)")
        .filter("weight > 0")
        .groupBy("policy")
        .agg(
            *alias_expressions(
                mistakes="sum(shown)",
                uncovered="sum(IF(covered, 0, shown))",
                effective_mistakes="pow(sum(weight * shown), 2) / sum(weight * weight * shown)",
                fix_rate="sum(weight * fixed) / sum(weight * shown)",
            )
        )
        .selectExpr(
            "*", "sqrt(fix_rate * (1 - fix_rate) / effective_mistakes) AS std_error"
        )
    )
