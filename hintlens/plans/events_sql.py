"""DuckDB reference SQL for the event queries."""

from hintlens.plans.common_sql import (
    ATTEMPTS_SCOPE_FILTER,
    EPISODE_KEY,
    LOG_COLUMNS,
    QUESTION_KEY,
    STUDENT_KEY,
    WITH_EVENTS,
    WITH_SHIFTED,
)

_SELECT_EVENTS = f"{WITH_EVENTS} SELECT {LOG_COLUMNS} FROM event"
_MILESTONE_KINDS = ("hint", "wrong", "correct")
_MILESTONE_SORT_ORDERS = {"first": "seq", "latest": "ts DESC, seq DESC"}

SELECT_SCOPE = f"{_SELECT_EVENTS} WHERE {ATTEMPTS_SCOPE_FILTER}"
HINT_EVENTS = f"{_SELECT_EVENTS} WHERE answer = 'Hint'"
SUBMISSION_EVENTS = f"{_SELECT_EVENTS} WHERE answer <> 'Hint'"
CORRECT_EVENTS = f"{_SELECT_EVENTS} WHERE grade <> 0"
WRONG_EVENTS = f"{_SELECT_EVENTS} WHERE grade = 0"
HINTED_COHORT = (
    f"{_SELECT_EVENTS} SEMI JOIN (FROM event WHERE is_hint) USING ({EPISODE_KEY})"
)
UNHINTED_COHORT = (
    f"{_SELECT_EVENTS} ANTI JOIN (FROM event WHERE is_hint) USING ({EPISODE_KEY})"
)

CLASSIFY_EVENTS = f"""{WITH_EVENTS}
SELECT {EPISODE_KEY}, seq, is_hint, is_try, grade, is_correct, is_wrong FROM event
"""

SPLIT_COHORTS = f"""{WITH_EVENTS}
SELECT {LOG_COLUMNS}, bool_or(is_hint) OVER (PARTITION BY {EPISODE_KEY}) AS episode_hinted,
    bool_or(is_hint) OVER (PARTITION BY {STUDENT_KEY}, week_no, problem_no) AS student_hinted
FROM event
"""

REBASE_TIMESTAMPS = f"""{WITH_SHIFTED}
SELECT {EPISODE_KEY}, seq, offset_s, rebased_ts,
    strftime(rebased_ts, '%Y-%m-%d %H:%M:%S') AS rebased_text
FROM shifted
"""

STUDENT_TIMELINE = f"""{WITH_EVENTS}
SELECT {LOG_COLUMNS},
    row_number() OVER (PARTITION BY {STUDENT_KEY} ORDER BY (ts, {QUESTION_KEY}, seq) DESC) AS position,
    row_number() OVER (PARTITION BY {STUDENT_KEY} ORDER BY ts, {QUESTION_KEY}, seq) AS position_asc
FROM event
"""

FIRST_EVENT_PER_STUDENT = f"""{WITH_EVENTS}
SELECT {LOG_COLUMNS}, [student_id::VARCHAR, username] AS student
FROM event QUALIFY row_number() OVER (PARTITION BY {EPISODE_KEY} ORDER BY seq) = 1
"""

_MILESTONE_COLUMNS = ", ".join(
    f"first({field} ORDER BY {order}) FILTER (is_{kind}) AS {pick}_{kind}_{field}"
    for pick, order in _MILESTONE_SORT_ORDERS.items()
    for kind in _MILESTONE_KINDS
    for field in ("seq", "ts")
)

EPISODE_MILESTONES = f"""{WITH_EVENTS}
SELECT {EPISODE_KEY}, count(*) AS events, {_MILESTONE_COLUMNS} FROM event GROUP BY {EPISODE_KEY}
"""


def _build_milestones_sql(pick: str) -> str:
    return WITH_EVENTS + " UNION ALL ".join(
        f"""
        SELECT {EPISODE_KEY}, '{kind}' AS kind, seq, ts, attempt, score, answer
        FROM event WHERE is_{kind}
        QUALIFY row_number() OVER (PARTITION BY {EPISODE_KEY} ORDER BY {_MILESTONE_SORT_ORDERS[pick]}) = 1"""
        for kind in _MILESTONE_KINDS
    )


FIRST_MILESTONES = _build_milestones_sql("first")
LATEST_MILESTONES = _build_milestones_sql("latest")

LOG_QUALITY_REPORT = f"""{WITH_EVENTS}, stepped AS (
    SELECT *, ts < lag(ts) OVER stored AS backward,
        ts = lag(ts) OVER stored
            AND attempt IS NOT DISTINCT FROM lag(attempt) OVER stored
            AND score IS NOT DISTINCT FROM lag(score) OVER stored
            AND answer IS NOT DISTINCT FROM lag(answer) OVER stored AS doubled
    FROM event WINDOW stored AS (PARTITION BY {EPISODE_KEY} ORDER BY seq)
), totals AS (
    SELECT week_no, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeated_rows,
        count(*) FILTER (ts IS NULL) AS missing_ts
    FROM (SELECT *, count(*) AS copies FROM attempt_log GROUP BY ALL) GROUP BY week_no
)
SELECT week_no, raw_rows, repeated_rows, missing_ts, count(seq) AS events,
    count(seq) FILTER (answer IS NULL) AS null_answers,
    count(seq) FILTER (is_try AND grade IS NULL) AS ungraded_tries,
    count(seq) FILTER (is_hint AND grade IS NOT NULL) AS graded_hints,
    count(seq) FILTER (backward) AS backward_steps, count(seq) FILTER (doubled) AS double_clicks
FROM totals LEFT JOIN stepped USING (week_no) GROUP BY ALL
"""

SEARCH_LINES = """
SELECT (row_number() OVER (ORDER BY sheet_id, line_no))::INT AS position, sheet_id, line_no, line,
    count(*) OVER () AS total_matches
FROM worksheet_lines WHERE contains(line, 'Problem') QUALIFY position <= 10
"""
