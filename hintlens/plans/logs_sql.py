"""DuckDB SQL equivalents of the nested log and log update queries."""

from hintlens.plans.attempts_sql import ATTEMPTS_PER_EPISODE
from hintlens.plans.common_sql import EPISODE_KEY, LOG_COLUMNS, QUESTION_KEY

FLATTEN_ATTEMPT_LOG = f"""
SELECT block_id, student_pos, (generate_subscripts(student.entries, 1) - 1)::INT AS seq, {QUESTION_KEY},
    student.id AS id, student.username AS username, unnest(student.entries) AS entry
FROM (
    SELECT block_id, {QUESTION_KEY}, (generate_subscripts(students, 1) - 1)::INT AS student_pos,
        unnest(students) AS student
    FROM (SELECT DISTINCT * FROM nested_log)
)
"""

CONFORM_ATTEMPT_LOG = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN (username IS NOT NULL AND regexp_full_match(id, '0|[1-9][0-9]{{0,17}}')
            AND regexp_full_match(week_no, '0|[1-9][0-9]{{0,8}}')
            AND regexp_full_match(problem_no, '0|[1-9][0-9]{{0,8}}')
            AND regexp_full_match(part_no, '0|[1-9][0-9]{{0,8}}')) IS NOT TRUE THEN 'key'
        WHEN len(entry) IS DISTINCT FROM 4 THEN 'shape'
        WHEN (strftime(try_strptime(entry[1], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = entry[1]
            AND entry[1] >= '0001') IS NOT TRUE THEN 'time'
        END AS fault
    FROM ({FLATTEN_ATTEMPT_LOG})
)
SELECT block_id, student_pos, seq, fault, try_cast(id AS BIGINT) AS student_id, username,
    try_cast(week_no AS INT) AS week_no, try_cast(problem_no AS INT) AS problem_no,
    try_cast(part_no AS INT) AS part_no, try_cast(entry[1] AS TIMESTAMP) AS ts,
    entry[2] AS attempt, entry[3] AS score, entry[4] AS answer
FROM checked WHERE fault IS NULL
UNION ALL BY NAME
SELECT block_id, student_pos, seq, fault FROM checked WHERE fault IS NOT NULL
"""

MERGE_LOG_UPDATES = f"""
SELECT DISTINCT {LOG_COLUMNS} FROM attempt_log ANTI JOIN log_updates USING ({EPISODE_KEY}, seq)
UNION ALL
SELECT {LOG_COLUMNS} FROM log_updates
QUALIFY row_number() OVER (PARTITION BY {EPISODE_KEY}, seq ORDER BY update_id DESC) = 1 AND NOT deleted
"""

REFRESH_EPISODE_ATTEMPTS = f"""
WITH merged_log AS ({MERGE_LOG_UPDATES})
SELECT {EPISODE_KEY},
    CASE WHEN earlier.attempts IS NULL THEN 'added' WHEN later.attempts IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    earlier.hinted AS old_hinted, earlier.attempts AS old_attempts,
    later.hinted AS new_hinted, later.attempts AS new_attempts
FROM ({ATTEMPTS_PER_EPISODE}) earlier
FULL JOIN ({ATTEMPTS_PER_EPISODE.replace("attempt_log", "merged_log")}) later USING ({EPISODE_KEY})
WHERE earlier.hinted IS DISTINCT FROM later.hinted
    OR earlier.attempts IS DISTINCT FROM later.attempts
"""
