"""DuckDB reference SQL for the hint effect drill-down queries."""

from hintlens.plans.common_sql import (
    EPISODE_KEY,
    QUESTION_KEY,
    STUDENT_KEY,
    WITH_ATTEMPTS,
    WITH_EVENTS,
)

_COHORT_AGGREGATES = """
    count(*) FILTER (hinted) AS hinted_episodes, count(*) FILTER (NOT hinted) AS unhinted_episodes,
    avg(attempts) FILTER (hinted) AS hinted_mean, avg(attempts) FILTER (NOT hinted) AS unhinted_mean
"""

HINT_EFFECT_BY_QUESTION = f"""{WITH_ATTEMPTS}
SELECT {QUESTION_KEY}, {_COHORT_AGGREGATES}, hinted_mean - unhinted_mean AS difference,
    sqrt(var_samp(attempts) FILTER (hinted) / hinted_episodes
        + var_samp(attempts) FILTER (NOT hinted) / unhinted_episodes) AS std_error,
    difference / nullif(std_error, 0) AS t_value
FROM counted GROUP BY {QUESTION_KEY}
"""

HINT_EFFECT_STRATIFIED = f"""{WITH_ATTEMPTS}, question AS (
    SELECT {QUESTION_KEY}, {_COHORT_AGGREGATES}, hinted_episodes * unhinted_episodes / count(*) AS weight
    FROM counted GROUP BY {QUESTION_KEY} HAVING weight > 0
), crude AS (
    SELECT week_no, avg(attempts) FILTER (hinted) - avg(attempts) FILTER (NOT hinted)
        AS crude_difference
    FROM counted GROUP BY week_no
)
SELECT week_no, crude_difference, count(weight) AS questions,
    sum(weight * (hinted_mean - unhinted_mean)) / sum(weight) AS adjusted_difference
FROM crude LEFT JOIN question USING (week_no) GROUP BY ALL
"""

HINT_EFFECT_WITHIN_STUDENT = f"""{WITH_ATTEMPTS}
SELECT {STUDENT_KEY}, {_COHORT_AGGREGATES},
    avg(effort) FILTER (hinted) / avg(effort) FILTER (NOT hinted) AS effort_ratio
FROM (SELECT *, attempts / avg(attempts) OVER (PARTITION BY {QUESTION_KEY}) AS effort FROM counted)
GROUP BY {STUDENT_KEY} HAVING hinted_episodes > 0 AND unhinted_episodes > 0
"""

MATCHED_CONTROLS = f"""{WITH_ATTEMPTS}, skills AS (
    SELECT {STUDENT_KEY}, (1000 * count(*) FILTER (is_correct) // count(*))::INT AS skill
    FROM event WHERE is_try AND grade IS NOT NULL GROUP BY ALL
), skilled AS (
    SELECT * FROM counted JOIN skills USING ({STUDENT_KEY})
)
SELECT h.student_id, h.username, {QUESTION_KEY}, h.attempts, h.skill,
    c.student_id AS control_student_id, c.username AS control_username, c.skill AS control_skill,
    c.attempts AS control_attempts
FROM (FROM skilled WHERE hinted) h LEFT JOIN (FROM skilled WHERE NOT hinted) c USING ({QUESTION_KEY})
QUALIFY row_number() OVER (
    PARTITION BY h.student_id, h.username, {QUESTION_KEY}
    ORDER BY abs(h.skill - c.skill), c.skill, c.student_id, c.username) = 1
"""

HINT_CONTENT_RANKING = f"""{WITH_ATTEMPTS}, credited AS (
    SELECT {QUESTION_KEY}, score AS hint_content, count(*) AS episodes, count(attempts) AS solved,
        count(attempts) / count(*) AS solved_share, avg(attempts) AS mean_attempts
    FROM anchor LEFT JOIN counted USING ({EPISODE_KEY}) WHERE anchor.hinted GROUP BY ALL
)
SELECT *, (row_number() OVER (
    PARTITION BY {QUESTION_KEY}
    ORDER BY solved_share DESC, mean_attempts NULLS LAST, hint_content NULLS LAST
))::INT AS hint_rank
FROM credited
"""

HINT_TIMING_EFFECT = f"""{WITH_EVENTS}, history AS (
    SELECT *, count(*) FILTER (is_try AND is_wrong) OVER earlier AS wrong,
        count(*) FILTER (is_hint) OVER earlier AS hints,
        count(*) FILTER (is_try AND is_correct) OVER earlier AS solved
    FROM event WINDOW earlier AS (
        PARTITION BY {EPISODE_KEY} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT least(wrong, 10)::INT AS prior_wrong, least(hints, 3)::INT AS prior_hints, count(*) AS tries,
    count(*) FILTER (is_correct) AS correct_tries, avg(is_correct::INT) AS success_rate
FROM history WHERE is_try AND grade IS NOT NULL AND solved = 0 GROUP BY ALL
"""

TIME_TO_CORRECT_SURVIVAL = f"""{WITH_ATTEMPTS}, ended AS (
    SELECT hinted, success.ts IS NOT NULL AS was_solved,
        date_diff('second', anchor.ts, coalesce(success.ts, last_ts)) AS elapsed
    FROM anchor LEFT JOIN success USING ({EPISODE_KEY})
    JOIN (SELECT {EPISODE_KEY}, max(ts) AS last_ts FROM event GROUP BY ALL) USING ({EPISODE_KEY})
), step AS (
    SELECT hinted, elapsed // 60 AS end_minute,
        (sum(count(*)) OVER (PARTITION BY hinted ORDER BY elapsed // 60 DESC))::BIGINT AS at_risk,
        count(*) FILTER (was_solved) AS solved, count(*) FILTER (NOT was_solved) AS gave_up
    FROM ended WHERE elapsed >= 0 GROUP BY hinted, elapsed // 60
)
SELECT *, product(1 - solved / at_risk) OVER (PARTITION BY hinted ORDER BY end_minute)
    AS unsolved_share
FROM step
"""

QUESTION_DIFFICULTY = f"""{WITH_EVENTS}, episode AS (
    SELECT {EPISODE_KEY}, bool_or(is_hint) AS hinted,
        list(is_correct ORDER BY seq) FILTER (is_try AND grade IS NOT NULL) AS results
    FROM event GROUP BY ALL
)
SELECT {QUESTION_KEY}, count(*) AS episodes, avg(results[1]::INT) AS first_try_rate,
    avg(list_contains(results, true)::INT) AS solved_rate, avg(hinted::INT) AS hinted_rate,
    median(list_position(results, true))::DOUBLE AS median_tries
FROM episode WHERE len(results) > 0 GROUP BY ALL
"""

STUDENT_WEEKLY_PROGRESS = f"""{WITH_EVENTS}, weekly AS (
    SELECT {STUDENT_KEY}, week_no, count(DISTINCT (problem_no, part_no)) AS episodes,
        count(DISTINCT (problem_no, part_no)) FILTER (is_try AND is_correct) AS solved,
        count(DISTINCT (problem_no, part_no)) FILTER (is_hint) AS hinted
    FROM event GROUP BY ALL
)
SELECT *, hinted / episodes AS hinted_share,
    lag(hinted / episodes) OVER by_week AS previous_hinted_share,
    (sum(solved) OVER by_week)::BIGINT AS solved_so_far
FROM weekly WINDOW by_week AS (PARTITION BY {STUDENT_KEY} ORDER BY week_no)
"""
