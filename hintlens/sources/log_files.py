"""Reads uploaded log files: pickles of ``{(week, problem, part): {(id, username): [entry]}}``.

A class can be exported more than once. All entries of an episode come from the latest file that
contains it (highest ``file_id``), even if that file's entry list is shorter or empty.
"""

from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hintlens.functions.columns import alias_expressions
from hintlens.operators.skew import lookup_join
from hintlens.schema import EPISODE_KEY, EVENT_FIELDS, LOG_COLUMNS
from hintlens.session import materialize
from hintlens.sources import nested
from hintlens.sources.uploads import (
    all_text_or_none,
    chunks,
    decode_files,
    deduplicate_by_identity,
    require,
    size_of,
)

# A student's entries are emitted in chunks of about this many characters, each with its offset.
CHUNK_CHARS = 1 << 20
_CHUNK_TYPE = (
    f"struct<{nested.RAW_KEY_SCHEMA}, offset bigint, entries array<array<string>>>"
)

# The low bits hold a path hash to break ties between files modified in the same millisecond.
FILE_ID_BY_MODIFICATION_TIME = (
    "(unix_millis(modificationTime) << 21) + pmod(xxhash64(path), 1 << 21)"
)

FILE_COLUMNS = ["file_id", "path", "reason"]
ENTRY_COUNT_AGGREGATES = {"records": "count(seq)", "faulty": "count(fault)"}


def assign_log_file_ids(
    listing_df: DataFrame, order_expr: str = FILE_ID_BY_MODIFICATION_TIME
) -> DataFrame:
    """Assign a ``file_id`` to each log file in a folder listing.

    ``order_expr`` is a SQL expression over ``path`` and ``modificationTime``. It must be unique per
    file and higher for newer exports. Derive it from the path if the folder may ever be copied.
    """
    file_id_expr = f"coalesce(try_cast({order_expr} AS bigint), raise_error('no file id for ' || path))"
    return listing_df.select(
        *alias_expressions(file_id=file_id_expr), "path", "version", "content"
    )


def _are_valid_keys(keys: list, key_length: int) -> bool:
    has_valid_shape = all(
        isinstance(key, tuple) and len(key) == key_length for key in keys
    )
    return has_valid_shape and all_text_or_none(chain.from_iterable(keys))


def _iter_log_chunks(log) -> Iterator[tuple[tuple, int]]:
    require(
        isinstance(log, dict) and _are_valid_keys(list(log), 3), "a dict of questions"
    )
    student_maps = deduplicate_by_identity(log.values())
    require(
        all(isinstance(students, dict) for students in student_maps),
        "students under a question",
    )
    require(
        _are_valid_keys(list(chain.from_iterable(student_maps)), 2),
        "students under a question",
    )
    entry_lists = deduplicate_by_identity(
        chain.from_iterable(students.values() for students in student_maps)
    )
    require(
        all(isinstance(entry_list, list) for entry_list in entry_lists),
        "a list under a student",
    )
    entries = deduplicate_by_identity(
        entry for entry_list in entry_lists for entry in entry_list if entry is not None
    )
    require(all(isinstance(entry, list) for entry in entries), "entries that are lists")
    require(all_text_or_none(chain.from_iterable(entries)), "entries of text")
    return chain.from_iterable(
        _chunk_entries((*question_key, *student_key), entries)
        for question_key, students in log.items()
        for student_key, entries in students.items()
    )


def _chunk_entries(key: tuple, entries: list) -> Iterator[tuple[tuple, int]]:
    offset = 0
    for chunk, size in (
        chunks(map(_truncate_and_measure_entry, entries), CHUNK_CHARS)
        if entries
        else [([], 0)]
    ):
        yield (*key, offset, chunk), size_of(key) + size
        offset += len(chunk)


def _truncate_and_measure_entry(entry: list | None) -> tuple[list | None, int]:
    """Return the entry, with any extra fields truncated to one chunk, and its estimated size.

    An entry with extra fields is invalid; the retained fields appear in the quarantine table.
    """
    if entry and len(entry) > len(EVENT_FIELDS):
        extra_fields = (
            (field, size_of([field])) for field in entry[len(EVENT_FIELDS) :]
        )
        entry = entry[: len(EVENT_FIELDS)] + next(chunks(extra_fields, CHUNK_CHARS))[0]
    return entry, size_of(entry or [])


def decode_log_files(files_df: DataFrame) -> DataFrame:
    """Decode files into one row per entry, with file metadata.

    Valid entries have the typed log columns; invalid ones have a ``fault`` and their ``raw`` text.
    Each file and each empty entry list also produces a row with a null ``seq``. The episode columns
    are populated whenever the key is valid, even if the entry is not.
    """
    chunks_df = decode_files(files_df, _iter_log_chunks, _CHUNK_TYPE).select(
        *FILE_COLUMNS, "item.*"
    )
    entries_df = nested.add_episode_key(chunks_df).selectExpr(
        "*", "posexplode_outer(entries) AS (at, entry)"
    )
    typed_exprs = {
        name: sql if name in EPISODE_KEY else f"IF(fault IS NULL, {sql}, NULL)"
        for name, sql in nested.build_typed_column_exprs().items()
    }
    validation_columns = alias_expressions(
        seq="offset + at",
        fault="IF(at IS NULL, NULL, fault)",
        raw=f"IF(fault IS NULL, NULL, struct({', '.join(nested.RAW_COLUMNS)}))",
    )
    return nested.add_timestamp_and_fault(entries_df).select(
        *FILE_COLUMNS, *alias_expressions(**typed_exprs), *validation_columns
    )


def get_latest_entries(decoded_df: DataFrame, placeholders: bool = False) -> DataFrame:
    """Return the valid entries from each episode's latest file as a typed log, with ``file_id``.

    ``decoded_df`` is scanned twice. With ``placeholders``, an entry list that is empty or starts
    with an invalid entry also produces a row with a null timestamp, so that every episode records
    its source file.
    """
    version_key = [*EPISODE_KEY, "file_id"]
    is_first_row = "student_id IS NOT NULL AND coalesce(seq, 0) = 0"
    versions_df = decoded_df.filter(is_first_row).select(*version_key)
    latest_file_id = F.max("file_id").over(Window.partitionBy(*EPISODE_KEY))
    superseded_df = (
        versions_df.withColumn("newest", latest_file_id)
        .filter("file_id < newest")
        .drop("newest")
    )
    candidates_df = decoded_df.filter(
        f"ts IS NOT NULL OR {is_first_row if placeholders else 'false'}"
    )
    return lookup_join(candidates_df, superseded_df, version_key, "left_anti").select(
        *LOG_COLUMNS, "file_id"
    )


def read_attempt_log(files_df: DataFrame) -> DataFrame:
    """Read the typed log from ``files_df`` without writing a table. Unreadable files are skipped."""
    return get_latest_entries(
        materialize(decode_log_files(files_df).select(*LOG_COLUMNS, "file_id"))
    )


def faulty_entries(decoded_df: DataFrame) -> DataFrame:
    """Return all invalid entries from readable files, including superseded ones, as raw text."""
    return decoded_df.filter("fault IS NOT NULL").select(
        "file_id", "path", "seq", "fault", "raw.*"
    )


def audit_log_files(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its total and invalid entry counts, or why it is unreadable."""
    count_exprs = {
        name: f"IF(reason IS NULL, {sql}, NULL)"
        for name, sql in ENTRY_COUNT_AGGREGATES.items()
    }
    audit_df = decoded_df.groupBy(*FILE_COLUMNS).agg(
        *alias_expressions(readable="reason IS NULL", **count_exprs)
    )
    return audit_df.select("file_id", "path", "readable", *count_exprs, "reason")
