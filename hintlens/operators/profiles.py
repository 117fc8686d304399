"""Question and student profiles, including episodes excluded from both studies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag, product

from hintlens.functions.columns import alias_expressions
from hintlens.functions.marks import CORRECT_TRY, GRADED_TRY
from hintlens.functions.times import elapsed_seconds
from hintlens.operators.events import events_with_first_values, flag_rows
from hintlens.schema import EPISODE_KEY, QUESTION_KEY, STUDENT_KEY

# Rates for a group of episodes, as SQL aggregates over the columns of `episode_results`.
RATES = {
    "first_try_rate": "count_if(first_try_correct) / count(*)",
    "solved_rate": "count_if(solved) / count(*)",
    "hinted_rate": "count_if(hinted) / count(*)",
}


def episode_results(log: DataFrame) -> DataFrame:
    """Return ``hinted``, ``solved`` and ``first_try_correct`` for each episode.

    ``first_try_correct`` is null if the episode has no graded try.
    """
    aggregates = alias_expressions(
        first_try_correct=f"min_by(is_correct, IF({GRADED_TRY}, seq, NULL))",
        solved=f"bool_or({CORRECT_TRY})",
        hinted="bool_or(is_hint)",
    )
    return flag_rows(log).groupBy(*EPISODE_KEY).agg(*aggregates)


def graded_episodes(log: DataFrame) -> DataFrame:
    """Return :func:`episode_results` for episodes with at least one graded try."""
    return episode_results(log).filter("first_try_correct IS NOT NULL")


def question_difficulty(log: DataFrame) -> DataFrame:
    """Compute each question's first-try, solve and hint rates, and median tries to solve.

    The exact median stores one counter per distinct try count rather than buffering every episode.
    """
    graded_tries = events_with_first_values(
        log,
        where=GRADED_TRY,
        solved_seq=("seq", CORRECT_TRY),
        hint_seq=("seq", "is_hint"),
    )
    episodes = (
        graded_tries.groupBy(
            *EPISODE_KEY, *alias_expressions(hinted="hint_seq IS NOT NULL")
        )
        .agg(*alias_expressions(tries="count_if(seq <= solved_seq)"))
        .selectExpr("*", "tries = 1 AS first_try_correct", "tries > 0 AS solved")
    )
    return episodes.groupBy(*QUESTION_KEY).agg(
        *alias_expressions(
            episodes="count(*)", **RATES, median_tries="median(IF(solved, tries, NULL))"
        )
    )


def student_weekly_progress(log: DataFrame) -> DataFrame:
    """Compute each student's solved question counts and hint usage by homework week."""
    weekly_stats = (
        episode_results(log)
        .groupBy(*STUDENT_KEY, "week_no")
        .agg(
            *alias_expressions(
                episodes="count(*)",
                solved="count_if(solved)",
                hinted="count_if(hinted)",
                hinted_share=RATES["hinted_rate"],
            )
        )
    )
    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("week_no")
    return weekly_stats.withColumns(
        {
            "previous_hinted_share": lag("hinted_share").over(student_window),
            "solved_so_far": F.sum("solved").over(student_window),
        }
    )


def time_to_correct_survival(log: DataFrame) -> DataFrame:
    """Compute per-cohort Kaplan-Meier curves of minutes from anchor to first correct event.

    Unsolved episodes are censored at their last event. The windows process one row per minute, so
    their size depends on the length of the course rather than the number of episodes.
    """
    first_ts_exprs = {
        f"{event_type}_ts": f"min_by(ts, IF(is_{event_type}, seq, NULL))"
        for event_type in ("hint", "wrong", "correct")
    }
    episodes = (
        flag_rows(log)
        .groupBy(*EPISODE_KEY)
        .agg(*alias_expressions(**first_ts_exprs, last_ts="max(ts)"))
    )
    duration_seconds = elapsed_seconds(
        coalesce("hint_ts", "wrong_ts"), coalesce("correct_ts", "last_ts")
    )
    minute_counts = (
        episodes.withColumn("seconds", duration_seconds)
        .filter("seconds >= 0")
        .groupBy(
            *alias_expressions(
                hinted="hint_ts IS NOT NULL", end_minute="seconds DIV 60"
            )
        )
        .agg(
            *alias_expressions(
                solved="count(correct_ts)", gave_up="count_if(correct_ts IS NULL)"
            )
        )
    )
    at_risk_expr = (
        "sum(solved + gave_up) OVER (PARTITION BY hinted ORDER BY end_minute DESC)"
    )
    cumulative_window = Window.partitionBy("hinted").orderBy("end_minute")
    return minute_counts.select(
        "hinted",
        "end_minute",
        *alias_expressions(at_risk=at_risk_expr),
        "solved",
        "gave_up",
    ).withColumn(
        "unsolved_share", product(expr("1 - solved / at_risk")).over(cumulative_window)
    )
