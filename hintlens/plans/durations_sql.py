"""DuckDB reference SQL for the time study queries."""

from hintlens.plans.common_sql import (
    IN_SAVED_SCOPE,
    STUDENT_KEY,
    TIME_SCOPE_FILTER,
    build_outcomes_cte,
)

_PROBLEM_KEY = "week_no, problem_no"
_WITH_SCOPE_OUTCOMES = build_outcomes_cte(
    STUDENT_KEY, f"shifted WHERE {TIME_SCOPE_FILTER}"
)
_WITH_PROBLEM_OUTCOMES = build_outcomes_cte(f"{STUDENT_KEY}, {_PROBLEM_KEY}")

_IN_RANGE = "duration_s BETWEEN 0 AND 3599"
_IN_RANGE_COUNT = f"count(*) FILTER ({_IN_RANGE})"
_IN_RANGE_MEAN = f"avg(duration_s) FILTER ({_IN_RANGE}) AS mean_seconds"
_NEGATIVE_COUNT = "count(*) FILTER (duration_s < 0) AS negative"

_HISTOGRAM_SQL = """
    hinted, lo_s, hi_s, count(*) FILTER (duration_s BETWEEN lo_s AND hi_s) AS students,
    count(*) AS resolved, count(*) FILTER (duration_s BETWEEN lo_s AND hi_s) / count(*) AS share,
    avg(duration_s) FILTER (duration_s BETWEEN lo_s AND hi_s) AS mean_seconds
FROM (
    SELECT *, unnest([0, 301, 601, 1201, 1801, 0]) AS lo_s,
        unnest([300, 600, 1200, 1800, 3599, 3599]) AS hi_s
    FROM outcome
) GROUP BY ALL
"""

# Adds the `record` CTE: the outcomes in scope with their fields formatted as strings.
_WITH_RECORDS = f"""{_WITH_SCOPE_OUTCOMES}, split AS (
    SELECT *, floor(duration_s / 86400)::BIGINT AS whole_days,
        (duration_s % 86400 + 86400) % 86400 AS rest
    FROM outcome
), record AS (
    SELECT *, student_id::VARCHAR AS id,
        strftime(anchor_ts, '%Y-%m-%d %H:%M:%S') AS anchor_timestamp,
        strftime(correct_ts, '%Y-%m-%d %H:%M:%S') AS first_correct_timestamp,
        CASE abs(whole_days) WHEN 0 THEN '' WHEN 1 THEN whole_days || ' day, '
             ELSE whole_days || ' days, ' END
            || printf('%d:%02d:%02d', rest // 3600, rest // 60 % 60, rest % 60) AS length
    FROM split
)"""

HINT_EFFECT_BY_TIME = f"{_WITH_SCOPE_OUTCOMES} SELECT {_HISTOGRAM_SQL}"

DURATION_HISTOGRAM = f"{_WITH_PROBLEM_OUTCOMES} SELECT {_PROBLEM_KEY}, {_HISTOGRAM_SQL}"

DURATION_SHARES = f"""{_WITH_PROBLEM_OUTCOMES}
SELECT lo_s, hi_s, max(share) FILTER (hinted) AS hinted_share,
    max(share) FILTER (NOT hinted) AS unhinted_share
FROM (SELECT {_HISTOGRAM_SQL}) GROUP BY ALL
"""

HINTED_OUTCOMES = f"""{_WITH_RECORDS}
SELECT id, username, anchor_timestamp AS hint_timestamp, hint_content, wrong_attempt, answer,
    first_correct_timestamp, length
FROM record WHERE hinted
"""

UNHINTED_OUTCOMES = f"""{_WITH_RECORDS}
SELECT id, username, anchor_timestamp AS first_wrong_timestamp, wrong_attempt, answer,
    first_correct_timestamp, length
FROM record WHERE NOT hinted
"""

WRITE_OUTCOMES_JSON = f"""{_WITH_RECORDS}
SELECT id, username, hinted, anchor_timestamp, hint_content, wrong_attempt, answer,
    first_correct_timestamp, length, duration_s
FROM record WHERE {_IN_RANGE}
"""

QUERY_VIEWS = f"""{_WITH_RECORDS}
SELECT id, username, hinted, length, count(*) AS events
FROM record JOIN pooled USING ({STUDENT_KEY}) WHERE duration_s BETWEEN 0 AND 1800 GROUP BY ALL
"""

PREVIEW_OUTCOMES = f"""{_WITH_SCOPE_OUTCOMES}
SELECT hinted, (row_number() OVER (PARTITION BY hinted ORDER BY {STUDENT_KEY}))::INT AS position,
    {STUDENT_KEY}, anchor_ts, correct_ts, duration_s
FROM outcome WHERE {_IN_RANGE} QUALIFY position <= 100
"""

SIZE_MATCHED_MEAN = f"""{_WITH_SCOPE_OUTCOMES}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hinted ORDER BY {STUDENT_KEY})
        <= count(*) FILTER (hinted) OVER () AS kept
    FROM outcome WHERE {_IN_RANGE}
)
SELECT hinted, count(*) AS available, count(*) FILTER (kept) AS students,
    avg(duration_s) FILTER (kept) AS mean_seconds
FROM ranked GROUP BY hinted HAVING students > 0
"""

FILTER_DURATION = f"{_WITH_PROBLEM_OUTCOMES} SELECT * FROM outcome WHERE {_IN_RANGE}"

COHORT_SIZES = f"""{_WITH_PROBLEM_OUTCOMES}
SELECT {_PROBLEM_KEY}, hinted, count(*) AS resolved FROM outcome GROUP BY ALL
"""

MEAN_DURATION = f"""{_WITH_PROBLEM_OUTCOMES}
SELECT hinted, count(*) AS resolved, {_NEGATIVE_COUNT}, {_IN_RANGE_COUNT} AS in_range,
    {_IN_RANGE_COUNT} / count(*) AS share, {_IN_RANGE_MEAN}
FROM outcome GROUP BY hinted
"""

MILESTONE_PICK_SENSITIVITY = f"""
SELECT {_PROBLEM_KEY}, hinted, pick, count(*) AS resolved, {_NEGATIVE_COUNT}, {_IN_RANGE_COUNT} AS in_range,
    {_IN_RANGE_MEAN}
FROM (
    ({_WITH_PROBLEM_OUTCOMES} SELECT *, 'latest' AS pick FROM outcome)
    UNION ALL
    ({build_outcomes_cte(f"{STUDENT_KEY}, {_PROBLEM_KEY}", order="part_no, seq")} SELECT *, 'first' FROM outcome)
) GROUP BY ALL
"""

TIME_STUDY_BY_SCOPE = f"""
{build_outcomes_cte(f"scope_id, {STUDENT_KEY}", f"shifted JOIN study_scopes ON {IN_SAVED_SCOPE}")}
SELECT scope_id, hinted, count(*) AS resolved, {_IN_RANGE_COUNT} AS in_range,
    {_IN_RANGE_COUNT} / count(*) AS share, {_IN_RANGE_MEAN}
FROM outcome GROUP BY ALL
"""
