"""Small test tables. All names, answers and corrupt files here are synthetic."""

import pickle
import random
from collections import OrderedDict, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hintlens.schema import TABLE_SCHEMAS

# One hour before daylight saving time starts in the test session's time zone.
START_TIME = datetime(2024, 3, 10, 1, 0, 0)

_QUESTION_FIELDS = {name: pa.int32() for name in ("week_no", "problem_no", "part_no")}
_LOG_FIELDS = {
    "student_id": pa.int64(),
    "username": pa.string(),
    **_QUESTION_FIELDS,
    "seq": pa.int64(),
    "ts": pa.timestamp("us"),
    **dict.fromkeys(("attempt", "score", "answer"), pa.string()),
}
_FILE_FIELDS = {"file_id": pa.int64(), "path": pa.string(), "content": pa.binary()}
_STUDENT_FIELDS = {
    "id": pa.string(),
    "username": pa.string(),
    "entries": pa.list_(pa.list_(pa.string())),
}
_BOUND_COLUMNS = [
    f"{level}_{end}" for level in ("week", "problem", "part") for end in ("from", "to")
]
_TABLE_SCHEMAS = {
    "attempt_log": _LOG_FIELDS,
    "log_updates": {"update_id": pa.int64(), "deleted": pa.bool_(), **_LOG_FIELDS},
    "nested_log": {
        "block_id": pa.int64(),
        **dict.fromkeys(_QUESTION_FIELDS, pa.string()),
        "students": pa.list_(pa.struct(_STUDENT_FIELDS)),
    },
    "log_files": _FILE_FIELDS,
    "cluster_files": _FILE_FIELDS,
    "submissions": {
        "submission_id": pa.int64(),
        **_QUESTION_FIELDS,
        "username": pa.string(),
        "ts": pa.timestamp("us"),
        "expected": pa.string(),
        "attempt": pa.string(),
    },
    "worksheet_lines": {
        "sheet_id": pa.int64(),
        "line_no": pa.int32(),
        "line": pa.string(),
    },
    "study_scopes": {
        "scope_id": pa.int64(),
        **dict.fromkeys(_BOUND_COLUMNS, pa.int32()),
    },
}


def _to_arrow_table(name: str, rows: list) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_TABLE_SCHEMAS[name])))


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame with the named input table's schema from tuples or dicts."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_table(path: Path, name: str, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def episode(
    student_id: int, event_spec: str, question: tuple = (5, 1, 1)
) -> list[tuple]:
    """Build attempt log rows from an event spec such as ``"W0 H10 C310"``.

    Each event is W (wrong), H (hint), C (correct) or P (partly correct) plus an offset in seconds.
    """
    fields = {
        "W": ("0", "42"),
        "H": ("Look again", "Hint"),
        "C": ("1", "42"),
        "P": ("0.5", "42"),
    }
    return [
        (
            student_id,
            f"u{student_id}",
            *question,
            seq,
            timestamp_at(int(event[1:])),
            f"try {seq}",
            *fields[event[0]],
        )
        for seq, event in enumerate(event_spec.split())
    ]


_STUDENTS = [(n, f"u{n}") for n in range(2, 32)] + [
    (2, "U2"),
    (-7, "u2"),
    (10**17, ""),
    (9, "é🙂"),
]
_QUESTIONS = [
    (5, 1, 1),
    (5, 10, 10),
    (5, 11, 1),
    (6, 1, 1),
    (6, 1, 2),
    (6, 1, 10),
    (7, 7, 9),
]
_OFFSET_SECONDS = [
    0,
    0,
    1,
    60,
    60.75,
    300,
    301,
    600,
    1801,
    3599,
    3600,
    3601,
    7200,
    86400,
    200_000,
]
_INCORRECT_SCORES = ["0", "0", "0", "0.0", "-0", " 0 ", "0e5"]
_CORRECT_SCORES = ["1", "1", ".75", "-1", "1e0", "+2."]
_UNGRADED_SCORES = [
    None,
    "",
    "NaN",
    "Infinity",
    "1,0",
    "１",
    "1\n",
    "\t1",
    "1d",
    "0x1",
    "pending",
]
_HINTS = ["Check the sign", 'Say "½"\nthen add', "check the sign ", None, "0.5", "0"]
_EXPECTED_ANSWERS = [
    *("(0.3+0.47-0.58)/0.9", "(0.34+0.47-0.58)/0.9", "2+3", "3+2", "2*2+2*2", "1-1"),
    *("x", None),
]
_ATTEMPTS = [
    *(
        "(0.47+0.3-0.58)/0.9",
        "[0.34 + .47 - .58]/.9",
        "(0.3+0.47-0.58)/0.05",
        ".05/.9",
        "0.05",
    ),
    *(
        "(0.3 + 0.47 - 0.58)(0.9)",
        "[0.3+0.47]/0.58",
        "-0.3*0.47-0.58",
        "(2+3)*4",
        "(2 + 3) * 4",
    ),
    *("5", "7", " 7", "007", "5.000000001", "5.00000001", "0", "-0"),
    *("2*--3", "6/2(1+2)", "2*2+4+1"),
    *(
        "1/0",
        "1/(1/0)",
        "2+*",
        "1 2",
        "1.2.3",
        "(1]",
        "+1",
        "7\n",
        "٤٢",
        "1e3",
        "",
        " ",
        None,
    ),
    *("9" * 400, "(" * 499 + "5" + ")" * 499, "+".join("2" * 500), "+".join("2" * 501)),
]


def _random_event_fields(rng: random.Random) -> tuple:
    ts = None if rng.random() < 0.08 else timestamp_at(rng.choice(_OFFSET_SECONDS))
    if rng.random() < 0.14:
        return ts, rng.choice(_ATTEMPTS[:-4]), rng.choice(_HINTS), "Hint"
    scores = rng.choices(
        [_INCORRECT_SCORES, _CORRECT_SCORES, _UNGRADED_SCORES], [6, 3, 1]
    )[0]
    answer = rng.choice([*_EXPECTED_ANSWERS, "hint", "Hint "])
    return ts, rng.choice(_ATTEMPTS[:-4]), rng.choice(scores), answer


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _log(rng: random.Random) -> list[tuple]:
    rows = []
    for student in [*_STUDENTS, (99, "guest")]:
        for question in rng.sample(_QUESTIONS, 5):
            num_events = 40 if student[1] == "guest" else rng.randint(1, 8)
            fields = _random_event_fields(rng)
            for seq in sorted(rng.sample(range(-3, 3 * num_events), num_events)):
                fields = fields if rng.random() < 0.1 else _random_event_fields(rng)
                rows.append((*student, *question, seq, *fields))
    return _with_duplicates(
        rng, [*rows, (2, "u2", 12, 1, 1, 0, None, None, None, None)]
    )


def _random_updates(rng: random.Random, log: list[tuple]) -> list[tuple]:
    keys = [row[:6] for row in rng.sample(log, 120)]
    keys += [(*key[:5], key[5] - 5) for key in keys[:30]] + [(77, "new", 8, 1, 1, 0)]
    updates = [
        (update_id, rng.random() < 0.3, *key, *_random_event_fields(rng))
        for update_id, key in enumerate(keys + rng.choices(keys, k=150), start=-20)
    ]
    return _with_duplicates(
        rng, [*updates, (999, True, 2, "u2", 12, 1, 1, 0, None, None, None, None)]
    )


def _random_entry(rng: random.Random) -> list | None:
    ts, *text_fields = _random_event_fields(rng)
    if rng.random() < 0.08:
        return rng.choice(
            [None, [], text_fields, [str(START_TIME), *text_fields, "extra"]]
        )
    invalid_timestamps = [
        *(
            None,
            "",
            "2024-02-30 10:00:00",
            "2023-02-29 10:00:00",
            "2024-03-10 24:00:00",
        ),
        *(
            "2024-03-10 10:00:60",
            "2024-03-10T10:00:00",
            "2024-3-10 10:00:00",
            f" {START_TIME}",
        ),
        *(f"{START_TIME}\n", "0000-01-01 00:00:00", "２０２４-03-10 10:00:00"),
    ]
    return [str(ts) if ts else rng.choice(invalid_timestamps), *text_fields]


def _random_raw_key(rng: random.Random, values: tuple) -> tuple:
    edge_cases = [None, "", "05", "+5", "5 ", "5\n", "５", "1" * 10, "1" * 19, "0"]
    return tuple(
        rng.choice(edge_cases) if rng.random() < 0.04 else str(value)
        for value in values
    )


def _random_raw_students(rng: random.Random) -> dict:
    return {
        _random_raw_key(rng, student): [
            _random_entry(rng) for _ in range(rng.randint(0, 6))
        ]
        for student in rng.sample(_STUDENTS, 8)
    }


def _blocks(rng: random.Random) -> list[tuple]:
    blocks = [(0, "5", "1", "1", None), (1, "5", "1", "1", [])]
    for block_id in range(2, 40):
        students = [
            (*key, entries) for key, entries in _random_raw_students(rng).items()
        ]
        students[2:2] = [None, ("3", "u3", None)]
        blocks.append(
            (block_id, *_random_raw_key(rng, rng.choice(_QUESTIONS)), students)
        )
    return _with_duplicates(rng, blocks)


def _make_corrupt_pickles(valid_pickle: bytes, malformed: list) -> list[bytes | None]:
    invalid_objects = [OrderedDict(), [1, 2], None, *malformed]
    return [
        None,
        b"",
        valid_pickle[:-1],
        valid_pickle[:40],
        b"try again\n",
        *map(pickle.dumps, invalid_objects),
    ]


def _random_log_files(rng: random.Random) -> list[tuple]:
    contents = [
        pickle.dumps(
            {
                _random_raw_key(rng, question): _random_raw_students(rng)
                for question in rng.sample(_QUESTIONS, 4)
            },
            rng.choice([0, 2, 3]),
        )
        for _ in range(12)
    ]
    question, student = ("5", "1", "1"), ("2", "u2")
    malformed = [
        {"5": {}},
        {question: []},
        {question: {student: [[str(START_TIME), "1", 0, "1"]]}},
    ]
    contents += [
        contents[0],
        pickle.dumps({}),
        *_make_corrupt_pickles(contents[0], malformed),
    ]
    ids = rng.sample(range(-5, 100), len(contents))
    return [
        (n, f"logs/class{n}/export.pkl", content) for n, content in zip(ids, contents)
    ]


def _random_submissions(rng: random.Random) -> list[tuple]:
    usernames = [None, "guest", "guest", *(name for _, name in _STUDENTS[-12:])]
    rows = [
        (
            3 * n - 50,
            *rng.choice(_QUESTIONS[:5]),
            rng.choice(usernames),
            None if rng.random() < 0.1 else timestamp_at(rng.choice(_OFFSET_SECONDS)),
            rng.choice(_EXPECTED_ANSWERS),
            rng.choice(_ATTEMPTS if n % 10 == 0 else _ATTEMPTS[:25]),
        )
        for n in range(900)
    ]
    return _with_duplicates(rng, rows)


def _random_cluster_files(rng: random.Random) -> list[tuple]:
    def make_pickle() -> bytes:
        parts = {part: defaultdict(list, {"Fraction": []}) for part in ("1", "9", "19")}
        for _ in range(40):
            signature = rng.choice(["Digits", "['R']", "['R.1']", "['R.0', 'R.1']"])
            record = (rng.choice(_EXPECTED_ANSWERS[:-1]), rng.choice(_ATTEMPTS[:32]))
            if signature != "Digits":
                matches = [("R.1", 0.9, "0.9", ".9)"), ("R.0", -1.5, "é", "")][
                    : rng.randint(0, 2)
                ]
                username = rng.choice([None, "u2", "é"])
                ts = rng.choice([None, str(timestamp_at(5400))])
                record += (matches, username, [], ts)
            rng.choice(list(parts.values()))[signature].append(record)
        return pickle.dumps(parts, 0)

    filenames = ["Week7_7_cluster.pkl"] * 3 + [
        "Week07_7_cluster.pkl",
        "Week7_17_cluster.pkl",
    ]
    filenames += [
        "week7_7_cluster.pkl",
        "old_Week7_7_cluster.pkl",
        "Week7_7_cluster.pkl\n",
    ]
    files = [
        (f"class{n}/{filename}", make_pickle()) for n, filename in enumerate(filenames)
    ]
    malformed = [{"09": {}}, {9: {}}]
    malformed += [
        {"9": {"Digits": [record]}} for record in (("1", "2", "3"), ("1", None))
    ]
    files += [
        (filenames[0], content)
        for content in (make_pickle(), *_make_corrupt_pickles(make_pickle(), malformed))
    ]
    return [(n, *file) for n, file in enumerate(files)]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    log = _log(rng)
    lines = [None, "", "Problem 1", "problem 2", "Subproblems", "XProblemProblem"]
    lines += ["Probl.m", "Próblem"]
    return {
        "attempt_log": log,
        "log_updates": _random_updates(rng, log),
        "nested_log": _blocks(rng),
        "log_files": _random_log_files(rng),
        "submissions": _random_submissions(rng),
        "cluster_files": _random_cluster_files(rng),
        "worksheet_lines": [
            (n % 11 - 2, n // 11 + 1, rng.choice(lines)) for n in range(130)
        ],
        "study_scopes": [
            (1, 5, 5, 1, 10, 1, 10),
            (2, 5, 5, 1, 10, 1, 10),
            (-3, None, None, None, None, None, None),
            (4, 6, None, None, 1, 2, None),
            (5, 7, 5, None, None, None, None),
            (2**40, 6, 6, 1, 1, 1, 9),
        ],
    }
