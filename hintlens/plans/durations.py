"""Queries for the time study."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hintlens.jobs import studies
from hintlens.operators import durations, views
from hintlens.operators.milestones import Pick
from hintlens.plans.inputs import resolve_output_folder, read_log
from hintlens.schema import PROBLEM_KEY, STUDENT_PROBLEM_KEY
from hintlens.scope import TIME_STUDY_SCOPE, WHOLE_COURSE, Scope
from hintlens.sources import exports
from hintlens.sources.tables import read_table

# Default bind parameters for the default SQL statement of `query_views`.
FIRST_HALF_HOUR = {"lo": "0:00:00", "hi": "0:30:00"}


def _compute_scope_outcomes(spark: SparkSession, data: str, scope: Scope) -> DataFrame:
    return durations.student_outcomes(read_log(spark, data, scope))


def _compute_problem_outcomes(
    spark: SparkSession, data: str, scope: Scope
) -> DataFrame:
    return durations.student_outcomes(read_log(spark, data, scope), STUDENT_PROBLEM_KEY)


def hint_effect_by_time(
    spark: SparkSession,
    data: str,
    scope: Scope = TIME_STUDY_SCOPE,
    pick: Pick = "latest",
) -> DataFrame:
    """Run the time study: student count, share and mean duration per cohort and duration bucket."""
    return durations.hint_effect_by_time(read_log(spark, data), scope, pick)


def hinted_outcomes(
    spark: SparkSession, data: str, scope: Scope = TIME_STUDY_SCOPE
) -> DataFrame:
    """Return the string-formatted outcome of each student who got a hint and answered correctly."""
    return durations.hinted_outcomes(_compute_scope_outcomes(spark, data, scope))


def unhinted_outcomes(
    spark: SparkSession, data: str, scope: Scope = TIME_STUDY_SCOPE
) -> DataFrame:
    """Return the string-formatted outcome of each unhinted student with a wrong and a correct answer."""
    return durations.unhinted_outcomes(_compute_scope_outcomes(spark, data, scope))


def preview_outcomes(
    spark: SparkSession, data: str, scope: Scope = TIME_STUDY_SCOPE
) -> DataFrame:
    """Return up to 100 outcomes per cohort with a duration under one hour."""
    return durations.preview_outcomes(_compute_scope_outcomes(spark, data, scope))


def size_matched_mean(
    spark: SparkSession, data: str, scope: Scope = TIME_STUDY_SCOPE
) -> DataFrame:
    """Compute mean duration per cohort, truncating the unhinted cohort to the hinted cohort's size."""
    return durations.size_matched_mean(_compute_scope_outcomes(spark, data, scope))


def write_outcomes_json(
    spark: SparkSession,
    data: str,
    scope: Scope = TIME_STUDY_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Export each cohort's outcomes under one hour as JSON, then read them back and return them."""
    output_folder = resolve_output_folder(spark, output)
    exports.write_outcomes_json(
        _compute_scope_outcomes(spark, data, scope), output_folder
    )
    return exports.read_outcomes_json(spark, output_folder)


def query_views(
    spark: SparkSession,
    data: str,
    sql: str = views.OUTCOMES_BETWEEN_SQL,
    args: Mapping[str, Any] | None = None,
    scope: Scope = TIME_STUDY_SCOPE,
) -> DataFrame:
    """Run parameterized SQL against the views ``student``, ``hint`` and ``without_hint``."""
    return views.query_views(
        read_log(spark, data, scope), sql, {**FIRST_HALF_HOUR, **(args or {})}
    )


def filter_duration(
    spark: SparkSession, data: str, scope: Scope = WHOLE_COURSE
) -> DataFrame:
    """Return the outcomes per student and problem, filtered to durations under one hour."""
    return durations.filter_duration(_compute_problem_outcomes(spark, data, scope))


def cohort_sizes(
    spark: SparkSession, data: str, scope: Scope = WHOLE_COURSE
) -> DataFrame:
    """Count resolved students per problem and cohort."""
    return durations.cohort_sizes(
        _compute_problem_outcomes(spark, data, scope), PROBLEM_KEY
    )


def mean_duration(
    spark: SparkSession, data: str, scope: Scope = WHOLE_COURSE
) -> DataFrame:
    """Compute each cohort's count, share and mean of durations under one hour, across the scope."""
    return durations.mean_duration(_compute_problem_outcomes(spark, data, scope))


def duration_shares(
    spark: SparkSession, data: str, scope: Scope = WHOLE_COURSE
) -> DataFrame:
    """Compute each duration bucket's share, pivoted by cohort, over all problems in scope."""
    return durations.duration_shares(_compute_problem_outcomes(spark, data, scope))


def duration_histogram(
    spark: SparkSession, data: str, scope: Scope = WHOLE_COURSE
) -> DataFrame:
    """Compute the time study's duration histogram for each problem in scope."""
    return durations.duration_histogram(
        _compute_problem_outcomes(spark, data, scope), PROBLEM_KEY
    )


def milestone_pick_sensitivity(spark: SparkSession, data: str) -> DataFrame:
    """Compare each problem's results using first versus latest milestone events."""
    return durations.milestone_pick_sensitivity(read_log(spark, data))


def time_study_by_scope(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Run the time study for every saved scope and write the results."""
    scopes = read_table(spark, data, "study_scopes")
    return studies.run_time_study_by_scope(
        read_log(spark, data), scopes, resolve_output_folder(spark, output)
    )
