"""Approximate aggregates using mergeable sketches: one pass, fixed memory per group, bounded error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, count, inline, lit, percentile_approx

from hintlens.functions.columns import alias_expressions
from hintlens.functions.marks import WRONG_TRY
from hintlens.operators.events import events, flag_rows
from hintlens.schema import PROBLEM_KEY, QUESTION_KEY

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2**16 HyperLogLog registers give a standard error of 0.4%.
HLL_LG_CONFIG_K = 16

# With this many counters, the count error is under 0.1% of the total. A 0.75% reporting threshold
# therefore includes every answer with a share of at least 1% and none with a share below 0.5%.
MAX_TRACKED_ANSWERS = 3000
MIN_REPORTED_SHARE = 0.0075


def approx_duration_quantiles(
    outcomes: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of non-negative durations per week and cohort, with no one-hour cutoff."""
    duration_quantiles = percentile_approx(
        "duration_s", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        outcomes.filter("duration_s >= 0")
        .groupBy("week_no", "hinted")
        .agg(count("*").alias("episodes"), duration_quantiles.alias("duration_s"))
        .withColumn("percent", lit(list(percentiles)))
        .select(
            "week_no", "hinted", "episodes", inline(arrays_zip("percent", "duration_s"))
        )
        .select("week_no", "hinted", "percent", "episodes", "duration_s")
    )


def approx_active_students(log: DataFrame) -> DataFrame:
    """Estimate distinct active and hinted student counts at the problem, week and course levels.

    HyperLogLog sketches are built once per problem and merged for the higher rollup levels.
    """
    problem_sketches = (
        flag_rows(log)
        .selectExpr(
            *PROBLEM_KEY, "is_hint", "xxhash64(student_id, username) AS student"
        )
        .groupBy(*PROBLEM_KEY)
        .agg(
            *alias_expressions(
                active=f"hll_sketch_agg(student, {HLL_LG_CONFIG_K})",
                hinted=f"hll_sketch_agg(IF(is_hint, student, NULL), {HLL_LG_CONFIG_K})",
            )
        )
    )
    rollup_counts = problem_sketches.rollup(*PROBLEM_KEY).agg(
        *alias_expressions(
            level="CASE grouping_id() WHEN 0 THEN 'problem' WHEN 1 THEN 'week' ELSE 'course' END",
            students="hll_sketch_estimate(hll_union_agg(active))",
            hinted_students="hll_sketch_estimate(hll_union_agg(hinted))",
        )
    )
    return rollup_counts.select("level", *PROBLEM_KEY, "students", "hinted_students")


def approx_frequent_wrong_answers(log: DataFrame) -> DataFrame:
    """Return each question's most frequent wrong answers (heavy hitters) with estimated counts."""
    top_k = int(1 / MIN_REPORTED_SHARE) * 2
    top_answers = (
        events(log, "attempt", where=f"{WRONG_TRY} AND attempt IS NOT NULL")
        .groupBy(*QUESTION_KEY)
        .agg(
            *alias_expressions(
                frequent=f"approx_top_k(attempt, {top_k}, {MAX_TRACKED_ANSWERS})",
                wrong_tries="count(*)",
            )
        )
    )
    return top_answers.selectExpr(
        *QUESTION_KEY, "inline(frequent) AS (attempt, estimated_tries)", "wrong_tries"
    ).filter(f"estimated_tries >= {MIN_REPORTED_SHARE}D * wrong_tries")
