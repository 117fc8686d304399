"""Queries that fit a model to the log."""

from pyspark.sql import DataFrame, SparkSession

from hintlens.models import (
    ability,
    hint_choice,
    next_try,
    propensity,
    segments,
    solve_time,
    tracing,
    uplift,
)
from hintlens.plans.inputs import resolve_output_folder, read_log
from hintlens.sources.exports import write_summary


def fit_ability_difficulty(spark: SparkSession, data: str) -> DataFrame:
    """Jointly estimate student ability and question difficulty from first tries."""
    return ability.fit_ability_difficulty(read_log(spark, data))


def knowledge_tracing(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the prior knowledge, learn, guess and slip probabilities for each problem."""
    return tracing.knowledge_tracing(read_log(spark, data))


def student_segments(spark: SparkSession, data: str, seed: int = 0) -> DataFrame:
    """Cluster students into four segments by success, persistence and hint usage."""
    return segments.student_segments(read_log(spark, data), seed=seed)


def predict_try_correct(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Use a saved model to predict the probability that each try in the later weeks is correct."""
    return next_try.predict_try_correct(
        read_log(spark, data), resolve_output_folder(spark, output)
    )


def predict_time_to_correct(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Use a saved model to predict the solve time of each episode in the later weeks."""
    return solve_time.predict_time_to_correct(
        read_log(spark, data), resolve_output_folder(spark, output)
    )


def hint_propensity_weights(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return propensity weights that balance the cohorts.

    Also writes the weighted and unweighted means to ``weighted_means``.
    """
    weighted = propensity.hint_propensity_weights(read_log(spark, data))
    summary = propensity.weighted_attempt_summary(weighted)
    write_summary(summary, resolve_output_folder(spark, output), "weighted_means")
    return weighted


def recommend_hints(spark: SparkSession, data: str) -> DataFrame:
    """Recommend a hint text for each question, mistake type and student history."""
    return hint_choice.recommend_hints(read_log(spark, data))


def hint_uplift(spark: SparkSession, data: str) -> DataFrame:
    """Estimate how many attempts a hint would save in each episode."""
    return uplift.hint_uplift(read_log(spark, data))


def replay_hint_choices(spark: SparkSession, data: str) -> DataFrame:
    """Compare the fix rates of recommended and logged hints on held-out students."""
    return hint_choice.replay_hint_choices(read_log(spark, data))


def hint_uplift_calibration(spark: SparkSession, data: str) -> DataFrame:
    """Compare predicted and observed uplift (attempts saved) on held-out students."""
    return uplift.hint_uplift_calibration(read_log(spark, data))
