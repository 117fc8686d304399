"""Comparisons of the hinted and unhinted cohorts that adjust for confounding.

Hints are more common on harder questions and among weaker students, which biases the raw means.
These comparisons control for question, student or student skill. ``episodes`` is the output of
``attempts_per_episode``.
"""

from pyspark.sql import DataFrame

from hintlens.functions.columns import alias_expressions
from hintlens.functions.marks import GRADED_TRY
from hintlens.operators.attempts import attempts_per_episode
from hintlens.operators.events import events
from hintlens.operators.skew import lookup_join
from hintlens.schema import EPISODE_KEY, QUESTION_KEY, STUDENT_KEY
from hintlens.session import materialize

_COHORTS = {"hinted": "hinted", "unhinted": "NOT hinted"}


def per_cohort(**aggregates: str) -> dict[str, str]:
    """Expand each SQL aggregate into filtered ``hinted_NAME`` and ``unhinted_NAME`` aggregates."""
    return {
        f"{cohort}_{name}": f"{aggregate} FILTER (WHERE {condition})"
        for name, aggregate in aggregates.items()
        for cohort, condition in _COHORTS.items()
    }


def hint_effect_by_question(episodes: DataFrame) -> DataFrame:
    """Compute the difference in mean attempts per question, with Welch's standard error and t-value."""
    aggregates = per_cohort(
        episodes="count(*)", mean="avg(attempts)", variance="var_samp(attempts)"
    )
    std_error = """sqrt(try_divide(hinted_variance, hinted_episodes)
                      + try_divide(unhinted_variance, unhinted_episodes))"""
    return (
        episodes.groupBy(*QUESTION_KEY)
        .agg(*alias_expressions(**aggregates))
        .select(
            "*",
            *alias_expressions(
                difference="hinted_mean - unhinted_mean", std_error=std_error
            ),
        )
        .select("*", *alias_expressions(t_value="try_divide(difference, std_error)"))
        .drop("hinted_variance", "unhinted_variance")
    )


def hint_effect_stratified(episodes: DataFrame) -> DataFrame:
    """Compute the weekly difference in mean attempts, both crude and stratified by question.

    The stratified estimate is a weighted mean of per-question differences. A question with h hinted
    and u unhinted episodes has weight ``h * u / (h + u)``.
    """
    question_stats = (
        episodes.groupBy(*QUESTION_KEY)
        .agg(
            *alias_expressions(
                **per_cohort(n="count(*)", total="sum(attempts)", mean="avg(attempts)")
            )
        )
        .selectExpr(
            "*", "double(hinted_n) * unhinted_n / (hinted_n + unhinted_n) AS weight"
        )
    )
    crude_diff = """try_divide(sum(hinted_total), sum(hinted_n))
             - try_divide(sum(unhinted_total), sum(unhinted_n))"""
    adjusted_diff = (
        "try_divide(sum(weight * (hinted_mean - unhinted_mean)), sum(weight))"
    )
    return question_stats.groupBy("week_no").agg(
        *alias_expressions(
            crude_difference=crude_diff,
            questions="count_if(weight > 0)",
            adjusted_difference=adjusted_diff,
        )
    )


def hint_effect_within_student(episodes: DataFrame) -> DataFrame:
    """Compare each student's hinted episodes with the same student's unhinted ones.

    ``effort_ratio`` normalizes attempts by each question's mean to adjust for difficulty.
    """
    episodes = materialize(episodes)
    question_means = episodes.groupBy(*QUESTION_KEY).agg(
        *alias_expressions(question_mean="avg(attempts)")
    )
    aggregates = per_cohort(
        episodes="count(*)",
        mean="avg(attempts)",
        effort="avg(attempts / question_mean)",
    )
    return (
        lookup_join(episodes, question_means, QUESTION_KEY)
        .groupBy(*STUDENT_KEY)
        .agg(*alias_expressions(**aggregates))
        .filter("hinted_episodes > 0 AND unhinted_episodes > 0")
        .selectExpr("*", "hinted_effort / unhinted_effort AS effort_ratio")
        .drop("hinted_effort", "unhinted_effort")
    )


def student_skill(log: DataFrame) -> DataFrame:
    """Compute each student's integer ``skill``: correct attempts per 1,000 graded attempts."""
    graded_attempts = events(log, "is_correct", where=GRADED_TRY)
    skill_sql = "int(1000 * count_if(is_correct) DIV count(*))"
    return graded_attempts.groupBy(*STUDENT_KEY).agg(
        *alias_expressions(skill=skill_sql)
    )


def matched_controls(log: DataFrame) -> DataFrame:
    """Match each hinted episode to the unhinted episode with the nearest skill on the same question.

    Ties are broken by lower skill, then lowest student key. Skill has only 1,001 levels, so the
    search runs on one row per question and level instead of comparing episodes pairwise.
    """
    episodes = materialize(
        attempts_per_episode(log).join(student_skill(log), STUDENT_KEY)
    )
    join_key = [*QUESTION_KEY, "skill"]
    candidate_sql = (
        "min(struct(student_id, username, skill, attempts)) FILTER (WHERE NOT hinted)"
    )
    nearest_sql = f"last(candidate, true) OVER (PARTITION BY {', '.join(QUESTION_KEY)} ORDER BY skill {{}})"
    control_sql = (
        "IF(below IS NULL OR above.skill - skill < skill - below.skill, above, below)"
    )
    controls = (
        episodes.groupBy(*join_key)
        .agg(*alias_expressions(candidate=candidate_sql, wanted="bool_or(hinted)"))
        .select(
            "*",
            *alias_expressions(
                below=nearest_sql.format("ASC"), above=nearest_sql.format("DESC")
            ),
        )
        .filter("wanted")
        .select(*join_key, *alias_expressions(control=control_sql))
    )
    control_fields = {
        f"control_{name}": f"control.{name}"
        for name in (*STUDENT_KEY, "skill", "attempts")
    }
    matched = lookup_join(episodes.filter("hinted"), controls, join_key)
    return matched.select(
        *EPISODE_KEY, "attempts", "skill", *alias_expressions(**control_fields)
    )
