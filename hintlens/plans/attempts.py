"""Queries for the attempts study."""

from pyspark.sql import DataFrame, SparkSession

from hintlens.jobs import studies
from hintlens.operators import attempts, milestones
from hintlens.plans.inputs import resolve_output_folder, read_log
from hintlens.scope import ATTEMPTS_STUDY_SCOPE, Scope
from hintlens.sources.tables import read_table


def hint_effect_by_attempts(
    spark: SparkSession, data: str, scope: Scope = ATTEMPTS_STUDY_SCOPE
) -> DataFrame:
    """The attempts study: episodes, total attempts and mean per cohort, unhinted first."""
    return attempts.hint_effect_by_attempts(read_log(spark, data), scope)


def pair_milestones(spark: SparkSession, data: str) -> DataFrame:
    """Return each resolved episode's anchor, first correct event and the duration between them."""
    return milestones.pair_milestones(read_log(spark, data))


def events_between_milestones(spark: SparkSession, data: str) -> DataFrame:
    """Return the events counted as attempts, showing what students tried up to a correct answer."""
    return attempts.events_between_milestones(read_log(spark, data))


def attempts_per_episode(spark: SparkSession, data: str) -> DataFrame:
    """Return the cohort and attempt count of each counted episode."""
    return attempts.attempts_per_episode(read_log(spark, data))


def attempt_summary(spark: SparkSession, data: str) -> DataFrame:
    """The attempts study over the whole course."""
    return attempts.attempt_summary(attempts_per_episode(spark, data))


def attempt_summary_rollup(spark: SparkSession, data: str) -> DataFrame:
    """The attempts study for every week, problem and question at once."""
    return attempts.attempt_summary_rollup(attempts_per_episode(spark, data))


def format_summary(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the text report for every week, problem and question, and return its lines."""
    return studies.write_rollup_report(
        read_log(spark, data), resolve_output_folder(spark, output)
    )


def attempts_study_by_scope(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Run the attempts study for every saved scope and write the results."""
    scopes = read_table(spark, data, "study_scopes")
    return studies.run_attempts_study_by_scope(
        read_log(spark, data), scopes, resolve_output_folder(spark, output)
    )


def episode_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Count episodes per week and cohort by status: counted, or the reason for exclusion."""
    return attempts.episode_funnel(read_log(spark, data))


def limit_units(
    spark: SparkSession,
    data: str,
    scope: Scope = ATTEMPTS_STUDY_SCOPE,
    units: int = attempts.PREVIEW_UNITS,
) -> DataFrame:
    """Preview the attempts study on the first ``units`` episodes in scope, using all their events."""
    return attempts.preview_episode_status(read_log(spark, data, scope), units)
