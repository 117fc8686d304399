"""Per-student streaming jobs: work sessions, struggle alerts and hint follow-ups."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hintlens.functions.marks import CORRECT_TRY
from hintlens.operators import activity, hints
from hintlens.operators.events import flag_rows
from hintlens.schema import (
    EPISODE_KEY,
    EPISODE_SCHEMA,
    LOG_COLUMNS,
    STUDENT_KEY,
    STUDENT_SCHEMA,
)
from hintlens.streaming.base import KeyedStreamJob
from hintlens.streaming.runner import distinct_events


class WorkSessions(KeyedStreamJob):
    """Tracks each student's work sessions, including open ones. Late events can merge sessions."""

    name = "work_sessions"
    results = "sessions"
    schema = (
        f"{STUDENT_SCHEMA}, session_start timestamp_ntz, session_end timestamp_ntz, "
        "events bigint, hints bigint, correct_tries bigint, questions bigint"
    )
    unit = STUDENT_KEY
    # Sessions span homework weeks, so the tables are partitioned only by bucket.
    default_buckets = 16

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return super().start(distinct_events(stream), interval)

    def remember(self, batch_df: DataFrame) -> DataFrame:
        return activity.work_spans(batch_df)

    def compute(self, history_df: DataFrame) -> DataFrame:
        return activity.work_sessions(history_df)


class StruggleAlerts(KeyedStreamJob):
    """Flags episodes where the student needs a hint. A late event can move or retract an alert."""

    name = "struggle_alerts"
    results = "alerts"
    schema = (
        f"{EPISODE_SCHEMA}, alert_seq bigint, alert_ts timestamp_ntz, attempt string, "
        "hinted_later boolean, solved_later boolean"
    )
    unit = EPISODE_KEY

    def remember(self, batch_df: DataFrame) -> DataFrame:
        return hints.struggle_evidence(batch_df).select(*LOG_COLUMNS)

    def compute(self, history_df: DataFrame) -> DataFrame:
        return hints.struggle_alerts(history_df)


class HintFollowups(KeyedStreamJob):
    """Records each hint as soon as it is shown, and updates its row when a correct try follows."""

    name = "hint_followups"
    results = "followups"
    schema = (
        f"{EPISODE_SCHEMA}, seq bigint, hint_ts timestamp_ntz, hint_content string, "
        "correct_seq bigint, wait_s bigint"
    )
    unit = EPISODE_KEY

    def remember(self, batch_df: DataFrame) -> DataFrame:
        return (
            flag_rows(batch_df).filter(f"is_hint OR {CORRECT_TRY}").select(*LOG_COLUMNS)
        )

    def compute(self, history_df: DataFrame) -> DataFrame:
        return hints.hint_followups(history_df)
