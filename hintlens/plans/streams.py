"""Queries that run a streaming job over all available input and return its stored results.

A rerun with the same ``output`` resumes the job and processes only new files.
``buckets`` sets the number of student buckets in the stored tables, on the first run only.
"""

from pyspark.sql import DataFrame, SparkSession

from hintlens.plans.inputs import resolve_output_folder
from hintlens.streaming.counts import ClusterSizes, ProblemActivity
from hintlens.streaming.ingest import LogIngest
from hintlens.streaming.students import HintFollowups, StruggleAlerts, WorkSessions
from hintlens.streaming.studies import AttemptsStudy, TimeStudy


def stream_log_ingest(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Ingest the nested log's valid entries, loading each block exactly once."""
    return LogIngest(spark, resolve_output_folder(spark, output)).catch_up(data)


def stream_attempts_study(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """The attempts study for every week, kept current."""
    return AttemptsStudy(spark, resolve_output_folder(spark, output), buckets).catch_up(
        data
    )


def stream_time_study(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally update each student's time to a correct answer per problem."""
    return TimeStudy(spark, resolve_output_folder(spark, output), buckets).catch_up(
        data
    )


def stream_problem_activity(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count tries, correct tries and hints per problem and hour."""
    return ProblemActivity(spark, resolve_output_folder(spark, output)).catch_up(data)


def stream_work_sessions(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Sessionize each student's events to separate time on task from breaks."""
    return WorkSessions(spark, resolve_output_folder(spark, output), buckets).catch_up(
        data
    )


def stream_struggle_alerts(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Flag students who reach three wrong tries on a question before any hint or correct answer."""
    return StruggleAlerts(
        spark, resolve_output_folder(spark, output), buckets
    ).catch_up(data)


def stream_hint_followups(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Report whether each hint was followed by a correct answer within an hour."""
    return HintFollowups(spark, resolve_output_folder(spark, output), buckets).catch_up(
        data
    )


def stream_cluster_sizes(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the size of each answer cluster as submissions arrive."""
    return ClusterSizes(spark, resolve_output_folder(spark, output)).catch_up(data)
