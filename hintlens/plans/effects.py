"""Drill-down queries for the aggregate results of the attempts and time studies."""

from pyspark.sql import DataFrame, SparkSession

from hintlens.operators import effects, hints, profiles
from hintlens.operators.attempts import attempts_per_episode
from hintlens.plans.inputs import read_log


def hint_effect_by_question(spark: SparkSession, data: str) -> DataFrame:
    """Compute each question's difference in mean attempts between cohorts, with its standard error."""
    return effects.hint_effect_by_question(attempts_per_episode(read_log(spark, data)))


def hint_effect_stratified(spark: SparkSession, data: str) -> DataFrame:
    """Compute each week's hint effect, stratified by question because harder ones get more hints."""
    return effects.hint_effect_stratified(attempts_per_episode(read_log(spark, data)))


def hint_effect_within_student(spark: SparkSession, data: str) -> DataFrame:
    """Compare each student's hinted episodes with their own unhinted episodes."""
    return effects.hint_effect_within_student(
        attempts_per_episode(read_log(spark, data))
    )


def matched_controls(spark: SparkSession, data: str) -> DataFrame:
    """Match each hinted episode to the unhinted episode of the student closest in skill."""
    return effects.matched_controls(read_log(spark, data))


def hint_content_ranking(spark: SparkSession, data: str) -> DataFrame:
    """Rank each question's hint texts by solve rate, then by mean attempts."""
    return hints.hint_content_ranking(read_log(spark, data))


def hint_timing_effect(spark: SparkSession, data: str) -> DataFrame:
    """Compute the submission success rate by number of prior wrong submissions and hints."""
    return hints.hint_timing_effect(read_log(spark, data))


def hint_effect_by_signature(spark: SparkSession, data: str) -> DataFrame:
    """Measure the effect of a hint on the next submission, per mistake signature."""
    return hints.hint_effect_by_signature(read_log(spark, data))


def time_to_correct_survival(spark: SparkSession, data: str) -> DataFrame:
    """Compute each cohort's time-to-correct survival curve, treating unsolved episodes as censored."""
    return profiles.time_to_correct_survival(read_log(spark, data))


def question_difficulty(spark: SparkSession, data: str) -> DataFrame:
    """Compute each question's first-try, solve and hint rates, and the median tries to solve it."""
    return profiles.question_difficulty(read_log(spark, data))


def student_weekly_progress(spark: SparkSession, data: str) -> DataFrame:
    """Summarize solved questions and hint usage per student and week."""
    return profiles.student_weekly_progress(read_log(spark, data))
