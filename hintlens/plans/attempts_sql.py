"""The attempts study's queries as DuckDB SQL."""

from hintlens.plans.common_sql import (
    ATTEMPTS_SCOPE_FILTER,
    EPISODE_KEY,
    IN_SAVED_SCOPE,
    LOG_COLUMNS,
    QUESTION_KEY,
    STUDENT_KEY,
    SUMMARY_AGGREGATES,
    WITH_ATTEMPTS,
)

HINT_EFFECT_BY_ATTEMPTS = f"""{WITH_ATTEMPTS}
SELECT hinted, {SUMMARY_AGGREGATES} FROM counted WHERE {ATTEMPTS_SCOPE_FILTER} GROUP BY hinted ORDER BY hinted
"""

PAIR_MILESTONES = f"""{WITH_ATTEMPTS}
SELECT {EPISODE_KEY}, hinted, anchor.ts AS anchor_ts,
    CASE WHEN hinted THEN anchor.score END AS hint_content, anchor.attempt AS wrong_attempt,
    CASE WHEN hinted THEN success.answer ELSE anchor.answer END AS answer,
    success.ts AS correct_ts, date_diff('second', anchor.ts, success.ts) AS duration_s
FROM anchor JOIN success USING ({EPISODE_KEY})
"""

EVENTS_BETWEEN_MILESTONES = (
    f"{WITH_ATTEMPTS} SELECT {LOG_COLUMNS}, hinted FROM attempt_event"
)

ATTEMPTS_PER_EPISODE = f"{WITH_ATTEMPTS} SELECT * FROM counted"

ATTEMPT_SUMMARY = (
    f"{WITH_ATTEMPTS} SELECT hinted, {SUMMARY_AGGREGATES} FROM counted GROUP BY hinted"
)

ATTEMPT_SUMMARY_ROLLUP = f"""{WITH_ATTEMPTS}
SELECT 'part' AS level, {QUESTION_KEY}, hinted, {SUMMARY_AGGREGATES} FROM counted GROUP BY {QUESTION_KEY}, hinted
UNION ALL
SELECT 'problem', week_no, problem_no, NULL, hinted, {SUMMARY_AGGREGATES}
FROM counted GROUP BY week_no, problem_no, hinted
UNION ALL
SELECT 'week', week_no, NULL, NULL, hinted, {SUMMARY_AGGREGATES} FROM counted GROUP BY week_no, hinted
"""

FORMAT_SUMMARY = f"""
SELECT concat('week ' || week_no, ' problem ' || problem_no, ' part ' || part_no) AS scope,
    unnest(CASE WHEN hinted THEN [4, 5, 6] ELSE [1, 2, 3] END) AS line_no,
    unnest([
        'number of problem ' || if(hinted, 'with', 'without') || ' hint is ' || episodes,
        'total attempt is ' || attempts,
        'average is ' || (attempts / episodes)
    ]) AS line
FROM ({ATTEMPT_SUMMARY_ROLLUP})
"""

ATTEMPTS_STUDY_BY_SCOPE = f"""{WITH_ATTEMPTS}
SELECT scope_id, hinted, {SUMMARY_AGGREGATES}
FROM counted JOIN study_scopes ON {IN_SAVED_SCOPE} GROUP BY scope_id, hinted
"""

EPISODE_FUNNEL = f"""{WITH_ATTEMPTS}, episode AS (
    SELECT {EPISODE_KEY}, bool_or(is_hint) AS hinted, bool_or(is_hint OR is_wrong) AS anchored,
        bool_or(is_correct) AS solved
    FROM event GROUP BY ALL
), funnel AS (
    SELECT week_no, episode.hinted,
        CASE WHEN NOT anchored THEN 'no_anchor' WHEN NOT solved THEN 'never_correct'
             WHEN attempts IS NULL THEN 'zero_count' ELSE 'counted' END AS status,
        count(*) AS episodes
    FROM episode LEFT JOIN counted USING ({EPISODE_KEY}) GROUP BY ALL
)
SELECT *, episodes / sum(episodes) OVER (PARTITION BY week_no, hinted) AS share FROM funnel
"""

LIMIT_UNITS = f"""{WITH_ATTEMPTS}, episode AS (
    SELECT {EPISODE_KEY}, count(*) AS events, bool_or(is_hint) AS hinted
    FROM event WHERE {ATTEMPTS_SCOPE_FILTER} GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY {QUESTION_KEY}, {STUDENT_KEY}))::INT AS position,
    {EPISODE_KEY}, events, episode.hinted, attempts
FROM episode LEFT JOIN counted USING ({EPISODE_KEY}) ORDER BY position LIMIT 9
"""
