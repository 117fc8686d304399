"""Queries that clean, classify, order and split log events."""

from pyspark.sql import DataFrame, SparkSession

from hintlens.operators import cohorts, events, milestones, quality, reports
from hintlens.plans.inputs import read_log
from hintlens.scope import ATTEMPTS_STUDY_SCOPE, Scope
from hintlens.sources.tables import read_table

# Default search term for worksheet lines.
SEARCH_WORD = "Problem"


def select_scope(
    spark: SparkSession, data: str, scope: Scope = ATTEMPTS_STUDY_SCOPE
) -> DataFrame:
    """Return the cleaned events in ``scope``, which are the input to a study."""
    return events.clean_log(read_log(spark, data, scope))


def classify_events(spark: SparkSession, data: str) -> DataFrame:
    """Return each event's grade and its hint, try, correct and wrong flags."""
    return events.classify_events(read_log(spark, data))


def hint_events(spark: SparkSession, data: str) -> DataFrame:
    """Return all hint events."""
    return events.hint_events(read_log(spark, data))


def submission_events(spark: SparkSession, data: str) -> DataFrame:
    """Return all student submission events."""
    return events.submission_events(read_log(spark, data))


def correct_events(spark: SparkSession, data: str) -> DataFrame:
    """Return the events with a nonzero grade, including partial credit."""
    return events.correct_events(read_log(spark, data))


def wrong_events(spark: SparkSession, data: str) -> DataFrame:
    """Return the events with a grade of zero."""
    return events.wrong_events(read_log(spark, data))


def split_cohorts(spark: SparkSession, data: str) -> DataFrame:
    """Label each event with its cohort at both the episode and the student-problem level."""
    return cohorts.split_cohorts(read_log(spark, data))


def hinted_cohort(spark: SparkSession, data: str) -> DataFrame:
    """Return all events from episodes with at least one hint."""
    return cohorts.hinted_cohort(read_log(spark, data))


def unhinted_cohort(spark: SparkSession, data: str) -> DataFrame:
    """Return all events from episodes with no hints."""
    return cohorts.unhinted_cohort(read_log(spark, data))


def rebase_timestamps(spark: SparkSession, data: str) -> DataFrame:
    """Rebase event timestamps so that every episode starts at a common origin."""
    return events.rebase_timestamps(read_log(spark, data))


def student_timeline(spark: SparkSession, data: str) -> DataFrame:
    """Number each student's events across all questions in ascending and descending time order."""
    return events.student_timeline(read_log(spark, data))


def first_event_per_student(spark: SparkSession, data: str) -> DataFrame:
    """Return the first event for each student and question."""
    return events.first_event_per_student(read_log(spark, data))


def episode_milestones(spark: SparkSession, data: str) -> DataFrame:
    """Return ``seq`` and ``ts`` of each episode's first and latest hint, wrong and correct events."""
    return milestones.episode_milestones(read_log(spark, data))


def first_milestones(spark: SparkSession, data: str) -> DataFrame:
    """Return each episode's first event of each ``kind``, as used by the attempts study."""
    return milestones.list_milestones(
        milestones.first_milestones(read_log(spark, data))
    )


def latest_milestones(spark: SparkSession, data: str) -> DataFrame:
    """Return each episode's latest event of each ``kind``, the candidates for the time study."""
    return milestones.list_milestones(
        milestones.latest_milestones(read_log(spark, data))
    )


def log_quality_report(spark: SparkSession, data: str) -> DataFrame:
    """Count each week's duplicates, null timestamps and other quality issues that bias the studies."""
    return quality.log_quality_report(read_log(spark, data))


def search_lines(spark: SparkSession, data: str, word: str = SEARCH_WORD) -> DataFrame:
    """Return the first ten worksheet lines containing ``word``, with the total match count."""
    return reports.search_lines(read_table(spark, data, "worksheet_lines"), word)
