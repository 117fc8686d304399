"""Approximate queries based on sketches and random sampling."""

from pyspark.sql import DataFrame, SparkSession

from hintlens.operators import resampling, sketches
from hintlens.operators.attempts import attempts_per_episode
from hintlens.operators.milestones import pair_milestones
from hintlens.plans.inputs import read_log


def approx_duration_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate percentiles of the time to a correct answer, per week and cohort."""
    return sketches.approx_duration_quantiles(pair_milestones(read_log(spark, data)))


def approx_active_students(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct counts of active and hinted students per problem, per week and overall."""
    return sketches.approx_active_students(read_log(spark, data))


def approx_frequent_wrong_answers(spark: SparkSession, data: str) -> DataFrame:
    """Find the answers that account for about 1% or more of a question's wrong submissions."""
    return sketches.approx_frequent_wrong_answers(read_log(spark, data))


def bootstrap_hint_effect(spark: SparkSession, data: str, seed: int = 0) -> DataFrame:
    """Bootstrap a confidence interval for each week's difference in mean attempts between cohorts."""
    return resampling.bootstrap_hint_effect(
        attempts_per_episode(read_log(spark, data)), seed=seed
    )


def permutation_test_hint_effect(
    spark: SparkSession, data: str, seed: int = 0
) -> DataFrame:
    """Run a permutation test of whether hinted episodes need fewer attempts, for each week."""
    episodes = attempts_per_episode(read_log(spark, data))
    return resampling.permutation_test_hint_effect(episodes, seed=seed)


def balanced_cohort_sample(spark: SparkSession, data: str, seed: int = 0) -> DataFrame:
    """Randomly sample an equal number of hinted and unhinted episodes for each question."""
    return resampling.balanced_cohort_sample(
        attempts_per_episode(read_log(spark, data)), seed
    )
