"""Sequential reference implementations of the queries on uploaded files."""

import io
import pickle
import re
from collections import Counter, defaultdict
from datetime import datetime

from tests.brute_force import (
    EPISODE,
    QUESTION_KEY,
    arithmetic,
    read_distinct_rows,
    group_rows,
    pick,
)
from tests.compare import table_rows

_TEXT = (str, type(None))
_MATCH_FIELDS = ("path", "value", "expected_text", "attempt_text")


class _RestrictedUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        allowed = {"collections.defaultdict": defaultdict, "builtins.list": list}
        return allowed[f"{module.replace('__builtin__', 'builtins')}.{name}"]


def _parse_integer(text: str | None, max_digits: int) -> int | None:
    is_canonical = text and text.isascii() and text.isdigit() and str(int(text)) == text
    return int(text) if is_canonical and len(text) <= max_digits else None


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None
    return parsed if str(parsed) == text else None


def _parse_episode_key(question: tuple, student: tuple) -> tuple:
    return (
        _parse_integer(student[0], 18),
        student[1],
        *(_parse_integer(field, 9) for field in question),
    )


def _parse_valid_entries(episode_key: tuple, entries: list) -> list[dict]:
    columns = (*EPISODE, "seq", "ts", "attempt", "score", "answer")
    return [
        dict(zip(columns, (*episode_key, seq, _parse_timestamp(entry[0]), *entry[1:])))
        for seq, entry in enumerate(entries)
        if None not in episode_key
        and len(entry or ()) == 4
        and _parse_timestamp(entry[0])
    ]


def _decode_log_file(file: dict) -> list[tuple] | None:
    try:
        episodes = []
        for question, students in (
            _RestrictedUnpickler(io.BytesIO(file["content"])).load().items()
        ):
            assert isinstance(question, tuple)
            for student, entries in students.items():
                assert all(
                    isinstance(field, _TEXT)
                    for entry in entries
                    for field in entry or ()
                )
                episodes.append((_parse_episode_key(question, student), entries))
        return episodes
    except Exception:
        return None


def _decode_cluster_file(file: dict) -> list[dict] | None:
    try:
        filename_match = re.fullmatch(
            r"Week(\d+)_(\d+)_cluster\.pkl", file["path"].split("/")[-1]
        )
        rows = []
        for part, clusters in (
            _RestrictedUnpickler(io.BytesIO(file["content"])).load().items()
        ):
            assert _parse_integer(part, 9) is not None
            question = dict(
                zip(QUESTION_KEY, map(int, (*filename_match.groups(), part)))
            )
            for signature, records in clusters.items():
                for pos, (expected, attempt, *rest) in enumerate(records):
                    assert isinstance(expected, str) and isinstance(attempt, str)
                    matches, username, _, ts = rest or [None] * 4
                    record = dict(
                        signature=signature,
                        pos=pos,
                        expected=expected,
                        attempt=attempt,
                        matches=matches
                        and [dict(zip(_MATCH_FIELDS, match)) for match in matches],
                        username=username,
                        submitted_at=_parse_timestamp(ts),
                    )
                    rows.append({"file_id": file["file_id"], **question, **record})
        return rows
    except Exception:
        return None


def read_attempt_log(data):
    latest_by_episode = {}
    for file in sorted(table_rows(data, "log_files"), key=lambda file: file["file_id"]):
        for episode_key, entries in _decode_log_file(file) or []:
            latest_by_episode[episode_key] = file["file_id"], entries
    for episode_key, (file_id, entries) in latest_by_episode.items():
        for entry in _parse_valid_entries(episode_key, entries):
            yield {**entry, "file_id": file_id}


def union_logs(data):
    for row in read_distinct_rows(data, "attempt_log"):
        if row["ts"]:
            yield {"source": "flat", **row}
    for block, *_ in group_rows(table_rows(data, "nested_log"), "block_id").values():
        for student in filter(None, block["students"] or []):
            question = tuple(block[column] for column in QUESTION_KEY)
            episode_key = _parse_episode_key(
                question, (student["id"], student["username"])
            )
            for entry in _parse_valid_entries(episode_key, student["entries"] or []):
                yield {"source": "nested", **entry}
    for entry in read_attempt_log(data):
        del entry["file_id"]
        yield {"source": "files", **entry}


def audit_source_files(data):
    for source, decode in (
        ("log", _decode_log_file),
        ("cluster", _decode_cluster_file),
    ):
        for file in table_rows(data, f"{source}_files"):
            decoded, record_count, invalid_count = decode(file), None, None
            if decoded is not None and source == "log":
                record_count = sum(len(entries) for _, entries in decoded)
                invalid_count = record_count - sum(
                    len(_parse_valid_entries(*episode)) for episode in decoded
                )
            elif decoded is not None:
                record_count, invalid_count = len(decoded), 0
            audit = dict(
                readable=decoded is not None, records=record_count, faulty=invalid_count
            )
            yield {"source": source, **pick(file, "file_id", "path"), **audit}


def read_answer_clusters(data):
    for file in table_rows(data, "cluster_files"):
        yield from _decode_cluster_file(file) or []


def lookup_cluster(data):
    for row in group_rows(read_answer_clusters(data), *QUESTION_KEY, "signature")[
        7, 7, 9, "['R.1']"
    ]:
        yield {
            name: value
            for name, value in row.items()
            if name not in (*QUESTION_KEY, "signature")
        }


def list_clusters(data):
    for records in group_rows(read_answer_clusters(data), *QUESTION_KEY).values():
        clusters = sorted(
            group_rows(records, "signature").items(), key=lambda c: (-len(c[1]), c[0])
        )
        for rank, (_, members) in enumerate(clusters, start=1):
            attempt_counts = Counter(row["attempt"] for row in members)
            yield dict(
                pick(members[0], *QUESTION_KEY, "signature"),
                members=len(members),
                files=len({row["file_id"] for row in members}),
                students=len({row["username"] for row in members} - {None}),
                share=len(members) / len(records),
                top_attempt=min(
                    (-count, text) for text, count in attempt_counts.items()
                )[1],
                size_rank=rank,
            )


def cluster_archive_audit(data):
    stored_clusters = group_rows(
        read_answer_clusters(data), "week_no", "problem_no", "signature"
    )
    for (week, problem, signature), records in stored_clusters.items():
        recomputed = Counter(
            arithmetic.signature(row["expected"], row["attempt"]) for row in records
        )
        for new_signature, count in recomputed.items():
            yield dict(
                week_no=week,
                problem_no=problem,
                stored_signature=signature,
                new_signature=new_signature,
                records=count,
                agrees=signature == new_signature,
                share=count / len(records),
            )
