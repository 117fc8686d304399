"""Assigns events to the hinted and unhinted cohorts.

A unit of analysis is hinted if any of its events is a hint. The attempts study uses the episode as
its unit; the time study uses a student's work on a whole problem or scope.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hintlens.operators.events import SLICE, clean_log, flag_rows, with_slice_id
from hintlens.schema import EPISODE_KEY, LOG_COLUMNS, STUDENT_PROBLEM_KEY


def with_cohorts(log: DataFrame, **unit_keys: Sequence[str]) -> DataFrame:
    """Return events with one flag per keyword argument, indicating whether that unit has a hint.

    A unit key is any subset of the episode key. To avoid skew, flags are computed on one row per
    episode slice and joined back by slice, rather than shuffling a unit's events to a single task.
    """
    slices = (
        with_slice_id(flag_rows(log))
        .groupBy(*SLICE)
        .agg(F.max("is_hint").alias("hint"))
    )
    flags = slices.withColumns(
        {
            name: F.max("hint").over(Window.partitionBy(*key))
            for name, key in unit_keys.items()
        }
    )
    return (
        with_slice_id(clean_log(log))
        .join(flags, SLICE)
        .select(*LOG_COLUMNS, *unit_keys)
    )


def split_cohorts(log: DataFrame) -> DataFrame:
    """Return events with cohort flags at the episode and student-problem levels."""
    flagged = with_cohorts(
        log, student_hinted=STUDENT_PROBLEM_KEY, episode_hinted=EPISODE_KEY
    )
    return flagged.select(*LOG_COLUMNS, "episode_hinted", "student_hinted")


def hinted_cohort(log: DataFrame, unit_key: Sequence[str] = EPISODE_KEY) -> DataFrame:
    """Return all events from units with at least one hint."""
    return with_cohorts(log, hinted=unit_key).filter("hinted").drop("hinted")


def unhinted_cohort(log: DataFrame, unit_key: Sequence[str] = EPISODE_KEY) -> DataFrame:
    """Return all events from units with no hints."""
    return with_cohorts(log, hinted=unit_key).filter("NOT hinted").drop("hinted")
