"""Hourly activity aggregation and sessionization of student events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, window

from hintlens.functions.columns import alias_expressions
from hintlens.functions.marks import CORRECT_TRY
from hintlens.functions.times import elapsed_seconds
from hintlens.operators.skew import estimate_shuffle_partitions
from hintlens.schema import EPISODE_KEY, PROBLEM_KEY, QUESTION_KEY, STUDENT_KEY

# A session ends after at least this many seconds of inactivity.
SESSION_GAP = 3600

# Sessions are first built within periods of this many gap-sized windows (one day by default).
PERIOD_SLOTS = 24


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count deduplicated, flagged ``events`` per problem and clock hour. Supports streaming."""
    windowed = events.select("*", window("ts", "1 hour").start.alias("hour_start"))
    return windowed.groupBy(*PROBLEM_KEY, "hour_start").agg(
        *alias_expressions(
            events="count(*)",
            tries="count_if(is_try)",
            correct_tries=f"count_if({CORRECT_TRY})",
            hints="count_if(is_hint)",
        )
    )


def work_spans(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Aggregate deduplicated, flagged ``events`` into one span per episode and tumbling window.

    Windows are ``gap_seconds`` long, so a span always lies within a single session.
    """
    windowed = events.select(
        "*", window("ts", f"{gap_seconds} seconds").start.alias("slot")
    )
    spans = windowed.groupBy(*EPISODE_KEY, "slot").agg(
        *alias_expressions(
            first_ts="min(ts)",
            last_ts="max(ts)",
            events="count(*)",
            hints="count_if(is_hint)",
            correct_tries=f"count_if({CORRECT_TRY})",
        )
    )
    return spans.drop("slot")


def work_sessions(spans: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Merge each student's :func:`work_spans`, which may overlap, into sessions.

    Spans are shuffled once, by student and period, and pre-aggregated. This limits skew from shared
    accounts: the final merge task receives only each period's sessions and their question sets.
    Spans without a student are dropped, and a question counts only if all three keys are non-null.
    """
    period = window("first_ts", f"{PERIOD_SLOTS * gap_seconds} seconds").start.alias(
        "period"
    )
    question = alias_expressions(question=" || '.' || ".join(QUESTION_KEY))
    keyed_spans = spans.dropna(subset=STUDENT_KEY).select("*", period, *question)
    partition_keys = [*STUDENT_KEY, "period"]
    repartitioned = keyed_spans.repartition(
        estimate_shuffle_partitions(spans), *partition_keys
    )
    partial_sessions = _merge_spans(
        repartitioned, partition_keys, gap_seconds, questions="collect_set(question)"
    )
    distinct_count_sql = (
        "bigint(size(array_distinct(flatten(collect_list(questions)))))"
    )
    sessions = _merge_spans(
        partial_sessions, STUDENT_KEY, gap_seconds, questions=distinct_count_sql
    )
    return sessions.withColumnsRenamed(
        {"first_ts": "session_start", "last_ts": "session_end"}
    )


def _merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, questions: str
) -> DataFrame:
    """Merge spans less than ``gap_seconds`` apart within each group of ``keys``.

    ``questions`` is the SQL aggregate for the output column of the same name.
    """
    time_window = Window.partitionBy(*keys).orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_break", elapsed_seconds(previous_end, "first_ts") >= gap_seconds
        )
        .withColumn("session", count_if("after_break").over(time_window))
        .groupBy(*keys, "session")
        .agg(
            *alias_expressions(
                first_ts="min(first_ts)",
                last_ts="max(last_ts)",
                events="sum(events)",
                hints="sum(hints)",
                correct_tries="sum(correct_tries)",
                questions=questions,
            )
        )
        .drop("session")
    )
