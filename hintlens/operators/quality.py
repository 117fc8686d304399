"""Data quality checks for log issues that bias the two studies."""

from pyspark.sql import DataFrame

from hintlens.functions.columns import alias_expressions
from hintlens.operators.events import flag_rows, scan_episodes
from hintlens.operators.skew import last_before
from hintlens.schema import EVENT_KEY, LOG_COLUMNS

_CONTENT = "struct(ts, attempt, score, answer)"

_EVENT_QUALITY_CHECKS = {
    "null_answers": "answer IS NULL",
    "ungraded_tries": "is_try AND grade IS NULL",
    "graded_hints": "is_hint AND grade IS NOT NULL",
    "backward_steps": "ts < previous.ts",
    "double_clicks": f"{_CONTENT} <=> previous",
}


def log_quality_report(log: DataFrame) -> DataFrame:
    """Return row counts and event-level data quality issue counts for each week.

    Raw rows are broken down into duplicates, rows with a missing timestamp, and events. A backward
    step has an earlier timestamp than the episode's previous event; a double click has the same
    timestamp and content as that event.
    """
    log_rows = flag_rows(log).select(*LOG_COLUMNS)
    events_with_previous = flag_rows(
        scan_episodes(log_rows, log, copies=True, previous=last_before(_CONTENT))
    )
    check_exprs = {
        name: f"count_if({condition})"
        for name, condition in _EVENT_QUALITY_CHECKS.items()
    }
    event_counts = events_with_previous.groupBy("week_no").agg(
        *alias_expressions(events="count(*)", **check_exprs)
    )
    missing_ts_counts = (
        log.filter("ts IS NULL")
        .select(*EVENT_KEY)
        .distinct()
        .groupBy("week_no")
        .agg(*alias_expressions(missing_ts="count(*)"))
    )
    raw_counts = log.groupBy("week_no").agg(*alias_expressions(raw_rows="count(*)"))
    return (
        raw_counts.join(missing_ts_counts, "week_no", "left")
        .join(event_counts, "week_no", "left")
        .fillna(0)
        .select(
            "week_no",
            "raw_rows",
            *alias_expressions(repeated_rows="raw_rows - missing_ts - events"),
            "missing_ts",
            "events",
            *_EVENT_QUALITY_CHECKS,
        )
    )
