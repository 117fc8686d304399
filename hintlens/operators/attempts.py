"""The attempts study: how many attempts it takes to get a question right, with and without a hint.

An episode with a hint is anchored at its first hint, any other at its first wrong event. Its
attempts are the events timed from the anchor to its first correct event, both included; a hinted
episode counts only tries. An episode with at least one attempt is *counted*.

The two cohorts are counted from different anchors, so their gap alone is not a causal effect.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, row_number

from hintlens.functions.columns import alias_expressions
from hintlens.operators.events import events_with_first_values
from hintlens.operators.skew import lookup_join
from hintlens.schema import (
    EPISODE_KEY,
    LOG_COLUMNS,
    PROBLEM_KEY,
    QUESTION_KEY,
    STUDENT_KEY,
)
from hintlens.scope import ATTEMPTS_STUDY_SCOPE, Scope, select_scope, tag_scopes

# Default number of episodes in a preview run.
PREVIEW_UNITS = 9

_IS_ATTEMPT = "anchor_ts <= ts AND ts <= correct_ts AND (is_try OR NOT hinted)"


def _anchored_events(log: DataFrame, *columns: str) -> DataFrame:
    """Return events with their episode's cohort, anchor time, first correct time and first hint."""
    return events_with_first_values(
        log,
        *("ts", "is_try", *columns),
        hint=("struct(score AS content)", "is_hint"),
        hint_ts=("ts", "is_hint"),
        wrong_ts=("ts", "is_wrong"),
        correct_ts=("ts", "is_correct"),
    ).select(
        "*",
        *alias_expressions(
            hinted="hint_ts IS NOT NULL", anchor_ts="coalesce(hint_ts, wrong_ts)"
        ),
    )


def _attempts(log: DataFrame, *columns: str) -> DataFrame:
    # The first predicate is redundant, but can be pushed down to drop episodes before the join.
    return _anchored_events(log, *columns).filter(
        f"anchor_ts <= correct_ts AND {_IS_ATTEMPT}"
    )


def events_between_milestones(log: DataFrame) -> DataFrame:
    """Return the events that count as attempts, with their episode's cohort."""
    return _attempts(log, "attempt", "score", "answer").select(*LOG_COLUMNS, "hinted")


def attempts_per_episode(log: DataFrame) -> DataFrame:
    """Return one row per counted episode, with ``hinted`` and ``attempts``."""
    return (
        _attempts(log)
        .groupBy(*EPISODE_KEY, "hinted")
        .agg(*alias_expressions(attempts="count(*)"))
    )


def episode_status(log: DataFrame) -> DataFrame:
    """Return every episode with its ``status`` (counted or exclusion reason) and first hint text."""
    episodes = (
        _anchored_events(log)
        .groupBy(*EPISODE_KEY, "hinted", "anchor_ts", "correct_ts")
        .agg(
            *alias_expressions(
                events="count(*)",
                attempts=f"nullif(count_if({_IS_ATTEMPT}), 0)",
                hint_content="any_value(hint.content)",
            )
        )
    )
    status_sql = """
        CASE WHEN anchor_ts IS NULL THEN 'no_anchor'
             WHEN correct_ts IS NULL THEN 'never_correct'
             WHEN attempts IS NULL THEN 'zero_count'
             ELSE 'counted'
        END"""
    return episodes.select(
        *EPISODE_KEY,
        "events",
        "hinted",
        "attempts",
        "hint_content",
        *alias_expressions(status=status_sql),
    )


def attempt_summary(episodes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the episode count, total attempts and mean attempts by ``keys`` and cohort."""
    return combine_summaries(episodes.withColumn("episodes", lit(1)), keys)


def combine_summaries(summaries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Roll up finer-grained summaries by ``keys`` and cohort."""
    totals = summaries.groupBy(*keys, "hinted").agg(
        *alias_expressions(episodes="sum(episodes)", attempts="sum(attempts)")
    )
    return totals.filter("episodes > 0").select(
        "*", *alias_expressions(mean_attempts="attempts / episodes")
    )


def hint_effect_by_attempts(
    log: DataFrame, scope: Scope = ATTEMPTS_STUDY_SCOPE
) -> DataFrame:
    """Return the attempt summary for one scope, with the unhinted cohort first."""
    return attempt_summary(attempts_per_episode(select_scope(log, scope))).orderBy(
        "hinted"
    )


def attempt_summary_rollup(episodes: DataFrame) -> DataFrame:
    """Summarize attempts per week, problem and question, with ``level`` identifying the grain."""
    grouping_sets = [
        [*keys, "hinted"] for keys in (["week_no"], PROBLEM_KEY, QUESTION_KEY)
    ]
    level_sql = """
        CASE WHEN grouping(problem_no) = 1 THEN 'week'
             WHEN grouping(part_no) = 1 THEN 'problem'
             ELSE 'part'
        END"""
    totals = (
        attempt_summary(episodes, QUESTION_KEY)
        .groupingSets(grouping_sets, *QUESTION_KEY, "hinted")
        .agg(
            *alias_expressions(
                level=level_sql, episodes="sum(episodes)", attempts="sum(attempts)"
            )
        )
    )
    return totals.selectExpr(
        "level",
        *QUESTION_KEY,
        "hinted",
        "episodes",
        "attempts",
        "attempts / episodes AS mean_attempts",
    )


def attempts_by_scope(log: DataFrame, scopes: Mapping[int, Scope]) -> DataFrame:
    """Summarize attempts per scope. Each episode is computed once, even if scopes overlap."""
    episodes = attempts_per_episode(select_scope(log, *scopes.values()))
    return combine_summaries(
        tag_scopes(attempt_summary(episodes, QUESTION_KEY), scopes), ["scope_id"]
    )


def episode_funnel(log: DataFrame) -> DataFrame:
    """Return the count and share of episodes by status within each week and cohort."""
    counts = episode_status(log).groupBy("week_no", "hinted", "status").count()
    share_sql = "count / sum(count) OVER (PARTITION BY week_no, hinted)"
    return counts.select(
        "week_no",
        "hinted",
        "status",
        *alias_expressions(episodes="count", share=share_sql),
    )


def limit_units(
    log: DataFrame, unit_key: Sequence[str], n: int = PREVIEW_UNITS
) -> DataFrame:
    """Return all rows for the first ``n`` units, in ``unit_key`` order, that have an event."""
    first_keys = (
        log.filter("ts IS NOT NULL")
        .select(*unit_key)
        .distinct()
        .orderBy(*unit_key)
        .limit(n)
    )
    return lookup_join(log, first_keys, unit_key, "left_semi")


def preview_episode_status(log: DataFrame, n: int = PREVIEW_UNITS) -> DataFrame:
    """Return results for the first ``n`` episodes, for a spot check before a full run."""
    sort_keys = [*QUESTION_KEY, *STUDENT_KEY]
    episodes = episode_status(limit_units(log, sort_keys, n))
    position = (
        row_number().over(Window.orderBy(*sort_keys)).alias("position")
    )  # At most n rows
    return episodes.select(position, *EPISODE_KEY, "events", "hinted", "attempts")
