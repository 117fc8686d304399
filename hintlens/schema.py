"""Key columns and table schemas shared across the library.

A *student* is an (id, username) pair, a *question* is a (week, problem, part) triple, and an
*episode* is one student's work on one question. An *event* is a distinct log row with a timestamp;
``seq`` is its position in the episode's stored list.
"""

STUDENT_KEY = ["student_id", "username"]
PROBLEM_KEY = ["week_no", "problem_no"]
QUESTION_KEY = [*PROBLEM_KEY, "part_no"]
STUDENT_PROBLEM_KEY = [*STUDENT_KEY, *PROBLEM_KEY]
EPISODE_KEY = [*STUDENT_KEY, *QUESTION_KEY]
EVENT_KEY = [*EPISODE_KEY, "seq"]
EVENT_FIELDS = ["ts", "attempt", "score", "answer"]
LOG_COLUMNS = [*EVENT_KEY, *EVENT_FIELDS]

# Usernames shared by many people. They are excluded only from individual-level analyses.
SHARED_ACCOUNTS = ("guest",)

STUDENT_SCHEMA = "student_id bigint, username string"
QUESTION_SCHEMA = "week_no int, problem_no int, part_no int"
EPISODE_SCHEMA = f"{STUDENT_SCHEMA}, {QUESTION_SCHEMA}"
EVENT_FIELDS_SCHEMA = "ts timestamp_ntz, attempt string, score string, answer string"
LOG_SCHEMA = f"{EPISODE_SCHEMA}, seq bigint, {EVENT_FIELDS_SCHEMA}"
FILES_SCHEMA = "file_id bigint, path string, content binary"
MATCHES_TYPE = (
    "array<struct<path:string,value:double,expected_text:string,attempt_text:string>>"
)

TABLE_SCHEMAS = {
    "attempt_log": LOG_SCHEMA,
    "log_updates": f"update_id bigint, deleted boolean, {LOG_SCHEMA}",
    "nested_log": (
        "block_id bigint, week_no string, problem_no string, part_no string, "
        "students array<struct<id:string,username:string,entries:array<array<string>>>>"
    ),
    "log_files": FILES_SCHEMA,
    "submissions": (
        f"submission_id bigint, {QUESTION_SCHEMA}, username string, ts timestamp_ntz, "
        "expected string, attempt string"
    ),
    "cluster_files": FILES_SCHEMA,
    "worksheet_lines": "sheet_id bigint, line_no int, line string",
    "study_scopes": (
        "scope_id bigint, week_from int, week_to int, problem_from int, problem_to int, "
        "part_from int, part_to int"
    ),
}
