"""Temporary views for running ad hoc SQL against the time study."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from hintlens.operators import durations
from hintlens.operators.events import rebase_events
from hintlens.schema import QUESTION_KEY

# Outcomes of both cohorts with a duration between the parameters :lo and :hi (H:MM:SS), joined to
# each student's event count. Durations with a day component cast to null and are filtered out.
OUTCOMES_BETWEEN_SQL = """
    WITH outcomes AS (
        SELECT id, username, true AS hinted, length FROM hint
        UNION ALL
        SELECT id, username, false AS hinted, length FROM without_hint
    ), activity AS (
        SELECT id, username, count(*) AS events FROM student GROUP BY id, username
    )
    SELECT id, username, hinted, length, events
    FROM outcomes JOIN activity USING (id, username)
    WHERE try_cast(length AS INTERVAL HOUR TO SECOND)
        BETWEEN cast(:lo AS INTERVAL HOUR TO SECOND) AND cast(:hi AS INTERVAL HOUR TO SECOND)
"""


def build_study_views(log: DataFrame) -> dict[str, DataFrame]:
    """Build the views ``student`` (rebased events), ``hint`` and ``without_hint`` (outcome records)."""
    outcomes = durations.student_outcomes(log)
    text_columns = ["attempt", "score", "answer"]
    student_events = rebase_events(log, *text_columns).selectExpr(
        "string(student_id) AS id",
        "username",
        "rebased_ts AS timestamp",
        *text_columns,
        *QUESTION_KEY,
        "seq"
    )
    return {
        "student": student_events,
        "hint": durations.hinted_outcomes(outcomes),
        "without_hint": durations.unhinted_outcomes(outcomes),
    }


def query_views(
    log: DataFrame, sql: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the views from :func:`build_study_views` and run ``sql`` with named parameters bound."""
    for name, view in build_study_views(log).items():
        view.createOrReplaceTempView(name)
    return log.sparkSession.sql(sql, args=dict(args or {}))
