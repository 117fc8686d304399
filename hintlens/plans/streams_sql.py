"""Expected final results of the streaming jobs, as DuckDB batch queries over the full tables."""

from hintlens.plans.common_sql import (
    EPISODE_KEY,
    QUESTION_KEY,
    STUDENT_KEY,
    SUMMARY_AGGREGATES,
    WITH_ATTEMPTS,
    WITH_EVENTS,
    build_outcomes_cte,
)
from hintlens.plans.logs_sql import CONFORM_ATTEMPT_LOG

STREAM_LOG_INGEST = (
    f"SELECT * EXCLUDE (fault) FROM ({CONFORM_ATTEMPT_LOG}) WHERE fault IS NULL"
)

STREAM_ATTEMPTS_STUDY = f"""{WITH_ATTEMPTS}
SELECT week_no, hinted, {SUMMARY_AGGREGATES} FROM counted GROUP BY week_no, hinted
"""

STREAM_TIME_STUDY = f"""{build_outcomes_cte(f"{STUDENT_KEY}, week_no, problem_no")}
SELECT {STUDENT_KEY}, week_no, problem_no, hinted, anchor_ts, correct_ts, duration_s FROM outcome
"""

STREAM_PROBLEM_ACTIVITY = f"""{WITH_EVENTS}
SELECT week_no, problem_no, date_trunc('hour', ts) AS hour_start, count(*) AS events,
    count(*) FILTER (is_try) AS tries, count(*) FILTER (is_try AND is_correct) AS correct_tries,
    count(*) FILTER (is_hint) AS hints
FROM event GROUP BY ALL
"""

STREAM_WORK_SESSIONS = f"""{WITH_EVENTS}, gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY {STUDENT_KEY} ORDER BY ts), ts) AS gap
    FROM event
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 3600) OVER (PARTITION BY {STUDENT_KEY} ORDER BY ts) AS sitting
    FROM gaps
)
SELECT {STUDENT_KEY}, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
    count(*) FILTER (is_hint) AS hints, count(*) FILTER (is_try AND is_correct) AS correct_tries,
    count(DISTINCT ({QUESTION_KEY})) AS questions
FROM numbered GROUP BY {STUDENT_KEY}, sitting
"""

STREAM_STRUGGLE_ALERTS = f"""{WITH_EVENTS}
SELECT {EPISODE_KEY}, seq AS alert_seq, ts AS alert_ts, attempt,
    bool_or(is_hint) OVER onward AS hinted_later,
    bool_or(is_try AND is_correct) OVER onward AS solved_later
FROM event
WINDOW so_far AS (PARTITION BY {EPISODE_KEY} ORDER BY seq),
    onward AS (PARTITION BY {EPISODE_KEY} ORDER BY seq DESC)
QUALIFY is_try AND is_wrong AND count(*) FILTER (is_try AND is_wrong) OVER so_far = 3
    AND NOT bool_or(is_hint OR (is_try AND is_correct)) OVER so_far
"""

STREAM_HINT_FOLLOWUPS = f"""{WITH_EVENTS}, shown AS (
    SELECT {EPISODE_KEY}, seq, ts AS hint_ts, score AS hint_content FROM event WHERE is_hint
), followed AS (
    SELECT {EPISODE_KEY}, shown.seq, event.seq AS correct_seq,
        date_diff('second', hint_ts, ts) AS wait_s
    FROM shown JOIN event USING ({EPISODE_KEY})
    WHERE is_try AND is_correct AND wait_s BETWEEN 0 AND 3599
    QUALIFY row_number() OVER (PARTITION BY {EPISODE_KEY}, shown.seq ORDER BY ts, event.seq) = 1
)
SELECT shown.*, correct_seq, wait_s FROM shown LEFT JOIN followed USING ({EPISODE_KEY}, seq)
"""
