"""Duration analysis: time to a correct answer, with and without a hint.

Each episode is rebased to a common origin, then episodes are aggregated per student. The anchor is
the student's latest hint, or the latest wrong event if there is no hint. Duration is measured from
the anchor to the latest correct event. Shares use all resolved students as the denominator, while
means only include students within the duration range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, inline, lit, row_number

from hintlens.functions.columns import alias_expressions
from hintlens.functions.times import format_duration, format_timestamp
from hintlens.operators import milestones
from hintlens.operators.events import union_parts
from hintlens.operators.milestones import Pick
from hintlens.operators.skew import SkewSafeWindow, count_before, count_in_group
from hintlens.schema import PROBLEM_KEY, STUDENT_KEY, STUDENT_PROBLEM_KEY
from hintlens.scope import TIME_STUDY_SCOPE, Scope, select_scope, tag_scopes

Range = tuple[int, int]

# Inclusive duration buckets, in seconds. The last bucket is the total of the other five.
UNDER_AN_HOUR: Range = (0, 3599)
BUCKETS = ((0, 300), (301, 600), (601, 1200), (1201, 1800), (1801, 3599), UNDER_AN_HOUR)

# Number of outcomes to preview per cohort.
PREVIEW_ROWS = 100

# Output columns of each cohort's outcome records. All are strings.
HINTED_FIELDS = (
    "id username hint_timestamp hint_content wrong_attempt answer first_correct_timestamp length"
).split()
UNHINTED_FIELDS = (
    "id username first_wrong_timestamp wrong_attempt answer first_correct_timestamp length"
).split()


def _in_range_sql(bounds: Range) -> str:
    return f"duration_s BETWEEN {int(bounds[0])} AND {int(bounds[1])}"


def _mean_in_range_sql(bounds: Range) -> str:
    return f"avg(duration_s) FILTER (WHERE {_in_range_sql(bounds)})"


def student_outcomes(
    log: DataFrame, unit_key: Sequence[str] = STUDENT_KEY, pick: Pick = "latest"
) -> DataFrame:
    """Return one outcome per resolved ``unit_key`` group, with rebased timestamps."""
    milestones_df = milestones.pick_milestones(log, pick, milestones.OUTCOME_TEXTS)
    rebased = milestones.rebase_milestones(milestones_df)
    return milestones.to_outcomes(
        milestones.pool_milestones(rebased, unit_key, pick), unit_key
    )


def filter_duration(outcomes: DataFrame, bounds: Range = UNDER_AN_HOUR) -> DataFrame:
    """Return outcomes whose duration is within the inclusive ``bounds``."""
    return outcomes.filter(_in_range_sql(bounds))


def _format_outcomes(outcomes: DataFrame, anchor_column: str) -> DataFrame:
    return outcomes.withColumns(
        {
            "id": col("student_id").cast("string"),
            anchor_column: format_timestamp("anchor_ts"),
            "first_correct_timestamp": format_timestamp("correct_ts"),
            "length": format_duration("duration_s"),
        }
    )


def hinted_outcomes(outcomes: DataFrame) -> DataFrame:
    """Format the hinted cohort's outcomes as the eight string columns in ``HINTED_FIELDS``."""
    return _format_outcomes(outcomes.filter("hinted"), "hint_timestamp").select(
        *HINTED_FIELDS
    )


def unhinted_outcomes(outcomes: DataFrame) -> DataFrame:
    """Format the unhinted cohort's outcomes as the seven string columns in ``UNHINTED_FIELDS``."""
    return _format_outcomes(
        outcomes.filter("NOT hinted"), "first_wrong_timestamp"
    ).select(*UNHINTED_FIELDS)


def cohort_sizes(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count resolved units per cohort, regardless of duration."""
    return outcomes.groupBy(*keys, "hinted").agg(
        *alias_expressions(resolved="count(*)")
    )


def mean_duration(
    outcomes: DataFrame, keys: Sequence[str] = (), bounds: Range = UNDER_AN_HOUR
) -> DataFrame:
    """Return each cohort's resolved and negative counts, and its in-range count, share and mean."""
    return outcomes.groupBy(*keys, "hinted").agg(
        *alias_expressions(
            resolved="count(*)",
            negative="count_if(duration_s < 0)",
            in_range=f"count_if({_in_range_sql(bounds)})",
            share=f"count_if({_in_range_sql(bounds)}) / count(*)",
            mean_seconds=_mean_in_range_sql(bounds),
        )
    )


def duration_histogram(
    outcomes: DataFrame, keys: Sequence[str] = (), buckets: Sequence[Range] = BUCKETS
) -> DataFrame:
    """Compute count, share and mean per cohort and bucket in one pass. Empty buckets count as 0."""
    bucket_structs = ", ".join(
        f"struct({int(lo)} AS lo_s, {int(hi)} AS hi_s, count_if({_in_range_sql((lo, hi))}) AS students,"
        f" {_mean_in_range_sql((lo, hi))} AS mean_seconds)"
        for lo, hi in buckets
    )
    cohort_stats = outcomes.groupBy(*keys, "hinted").agg(
        *alias_expressions(resolved="count(*)", buckets=f"array({bucket_structs})")
    )
    return cohort_stats.select("*", inline("buckets")).select(
        *keys,
        *("hinted", "lo_s", "hi_s", "students", "resolved"),
        *alias_expressions(share="students / resolved"),
        "mean_seconds",
    )


def duration_shares(
    outcomes: DataFrame, keys: Sequence[str] = (), buckets: Sequence[Range] = BUCKETS
) -> DataFrame:
    """Pivot bucket shares into one column per cohort. The share is null for an empty cohort."""
    return (
        duration_histogram(outcomes, keys, buckets)
        .groupBy(*keys, "lo_s", "hi_s")
        .agg(
            *alias_expressions(
                hinted_share="max(share) FILTER (WHERE hinted)",
                unhinted_share="max(share) FILTER (WHERE NOT hinted)",
            )
        )
    )


def hint_effect_by_time(
    log: DataFrame, scope: Scope = TIME_STUDY_SCOPE, pick: Pick = "latest"
) -> DataFrame:
    """Compute the duration histogram for a single scope."""
    return duration_histogram(student_outcomes(select_scope(log, scope), pick=pick))


def durations_by_scope(log: DataFrame, scopes: Mapping[int, Scope]) -> DataFrame:
    """Compute duration statistics per scope, aggregating the log by episode only once."""
    unit_key = ["scope_id", *STUDENT_KEY]
    episodes = milestones.latest_milestones(select_scope(log, *scopes.values()))
    tagged = tag_scopes(milestones.rebase_milestones(episodes), scopes)
    outcomes = milestones.to_outcomes(
        milestones.pool_milestones(tagged, unit_key, "latest"), unit_key
    )
    return mean_duration(outcomes, ["scope_id"]).drop("negative")


def milestone_pick_sensitivity(log: DataFrame) -> DataFrame:
    """Compare each problem's duration statistics using first versus latest milestones."""
    outcomes = union_parts(
        *(
            student_outcomes(log, STUDENT_PROBLEM_KEY, pick).withColumn(
                "pick", lit(pick)
            )
            for pick in milestones.PICKS
        )
    )
    return mean_duration(outcomes, [*PROBLEM_KEY, "pick"]).select(
        *PROBLEM_KEY,
        "hinted",
        "pick",
        "resolved",
        "negative",
        "in_range",
        "mean_seconds",
    )


def preview_outcomes(outcomes: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return each cohort's first ``n`` outcomes under one hour, ordered by student key."""
    in_range = filter_duration(outcomes)
    position = row_number().over(Window.partitionBy("hinted").orderBy(*STUDENT_KEY))
    # Spark pushes the rank filter down to a per-partition top-N before the shuffle.
    ranked = in_range.withColumn("position", position).filter(col("position") <= n)
    return ranked.select(
        "hinted", "position", *STUDENT_KEY, "anchor_ts", "correct_ts", "duration_s"
    )


def size_matched_mean(outcomes: DataFrame) -> DataFrame:
    """Average durations under one hour, limiting the unhinted cohort to the hinted cohort's size.

    Unhinted students are selected in student key order.
    """
    in_range = filter_duration(outcomes).select(*STUDENT_KEY, "hinted", "duration_s")
    ranked = SkewSafeWindow(keys=[], order=STUDENT_KEY).scan(
        in_range,
        unhinted_before=count_before("NOT hinted"),
        hinted_size=count_in_group("hinted"),
    )
    sample_condition = "hinted OR unhinted_before < hinted_size"
    summary = ranked.groupBy("hinted").agg(
        *alias_expressions(
            available="count(*)",
            students=f"count_if({sample_condition})",
            mean_seconds=f"avg(duration_s) FILTER (WHERE {sample_condition})",
        )
    )
    return summary.filter("students > 0")
