"""Shared DuckDB SQL fragments for the ``*_sql`` modules.

They implement the rules as simply as possible, with full-partition windows and joins, and share no
logic with the Spark operators they are used to verify.
"""

STUDENT_KEY = "student_id, username"
QUESTION_KEY = "week_no, problem_no, part_no"
EPISODE_KEY = f"{STUDENT_KEY}, {QUESTION_KEY}"
LOG_COLUMNS = f"{EPISODE_KEY}, seq, ts, attempt, score, answer"

ATTEMPTS_SCOPE_FILTER = (
    "week_no = 5 AND problem_no BETWEEN 1 AND 10 AND part_no BETWEEN 1 AND 10"
)
TIME_SCOPE_FILTER = "week_no = 6 AND problem_no = 1 AND part_no BETWEEN 1 AND 9"

# Defines the `event` CTE: deduplicated rows with a non-null timestamp, plus their grade and flags.
WITH_EVENTS = rf"""
WITH graded AS (
    SELECT DISTINCT {EPISODE_KEY}, seq, date_trunc('second', ts) AS ts, attempt, score, answer,
        CASE WHEN regexp_full_match(score, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN try_cast(trim(score) AS DOUBLE) END AS grade
    FROM attempt_log WHERE ts IS NOT NULL
), event AS (
    SELECT *,
        coalesce(answer = 'Hint', false) AS is_hint, coalesce(answer <> 'Hint', false) AS is_try,
        coalesce(grade <> 0, false) AS is_correct, coalesce(grade = 0, false) AS is_wrong
    FROM graded
)"""

# Adds the CTEs `anchor`, `success` (the first correct event), `attempt_event` and `counted` (episodes).
WITH_ATTEMPTS = f"""{WITH_EVENTS}, anchor AS (
    SELECT *, is_hint AS hinted FROM event WHERE is_hint OR is_wrong
    QUALIFY row_number() OVER (PARTITION BY {EPISODE_KEY} ORDER BY is_hint DESC, seq) = 1
), success AS (
    SELECT * FROM event WHERE is_correct
    QUALIFY row_number() OVER (PARTITION BY {EPISODE_KEY} ORDER BY seq) = 1
), attempt_event AS (
    SELECT event.*, anchor.hinted
    FROM event JOIN anchor USING ({EPISODE_KEY}) JOIN success USING ({EPISODE_KEY})
    WHERE event.ts BETWEEN anchor.ts AND success.ts AND (event.is_try OR NOT anchor.hinted)
), counted AS (
    SELECT {EPISODE_KEY}, hinted, count(*) AS attempts FROM attempt_event GROUP BY ALL
)"""

# Adds the `shifted` CTE: events with their rebased timestamp, `rebased_ts`.
WITH_SHIFTED = f"""{WITH_EVENTS}, offsets AS (
    SELECT *, date_diff('second', first(ts) OVER (PARTITION BY {EPISODE_KEY} ORDER BY seq), ts)
        AS offset_s
    FROM event
), shifted AS (
    SELECT *, TIMESTAMP '2016-11-01 00:00:00' + to_seconds(offset_s) AS rebased_ts FROM offsets
)"""

SUMMARY_AGGREGATES = "count(*) AS episodes, sum(attempts)::BIGINT AS attempts, avg(attempts) AS mean_attempts"

IN_SAVED_SCOPE = " AND ".join(
    f"coalesce({level}_no >= {level}_from, true) AND coalesce({level}_no <= {level}_to, true)"
    for level in ("week", "problem", "part")
)

LATEST_FIRST_ORDER = (
    "rebased_ts DESC, week_no DESC, problem_no DESC, part_no DESC, seq DESC"
)


def build_outcomes_cte(
    group_key: str, source: str = "shifted", order: str = LATEST_FIRST_ORDER
) -> str:
    """Build the CTEs defining ``outcome``: the time study result per ``group_key`` in ``source``."""
    return f"""{WITH_SHIFTED}, pooled AS (
    SELECT * FROM {source}
), anchor AS (
    SELECT * FROM pooled WHERE is_hint OR is_wrong
    QUALIFY row_number() OVER (PARTITION BY {group_key} ORDER BY is_hint DESC, {order}) = 1
), success AS (
    SELECT * FROM pooled WHERE is_correct
    QUALIFY row_number() OVER (PARTITION BY {group_key} ORDER BY {order}) = 1
), outcome AS (
    SELECT {group_key}, anchor.is_hint AS hinted, anchor.rebased_ts AS anchor_ts,
        CASE WHEN anchor.is_hint THEN anchor.score END AS hint_content,
        anchor.attempt AS wrong_attempt,
        CASE WHEN anchor.is_hint THEN success.answer ELSE anchor.answer END AS answer,
        success.rebased_ts AS correct_ts,
        date_diff('second', anchor.rebased_ts, success.rebased_ts) AS duration_s
    FROM anchor JOIN success USING ({group_key})
)"""
