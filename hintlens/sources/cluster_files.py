"""Read and write cluster files: pickles of ``{part: defaultdict(list, {signature: [record]})}``.

Files are named ``Week<week>_<problem>_cluster.pkl``. When the signature is an error label, a record
is ``(expected, attempt)``; when it is a list of paths, a record is
``(expected, attempt, [(path, value, expected_text, attempt_text)], username, [], timestamp)``.
"""

import io
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import chain, islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    format_string,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from hintlens.functions.columns import alias_expressions
from hintlens.functions.times import format_timestamp, parse_timestamp
from hintlens.operators.answers import INVALID, NO_MATCH
from hintlens.operators.skew import lookup_join
from hintlens.schema import MATCHES_TYPE, PROBLEM_KEY, QUESTION_SCHEMA
from hintlens.scope import Scope, select_scope
from hintlens.session import materialize
from hintlens.sources.folders import Folder, StagingFolder
from hintlens.sources.uploads import (
    all_text_or_none,
    decode_files,
    deduplicate_by_identity,
    is_text,
    list_folder,
    load_plain,
    require,
    size_of,
)

FILE_NAME = "Week%d_%d_cluster.pkl"
_NAME_PATTERN = r"(?:\A|/)Week([0-9]{1,9})_([0-9]{1,9})_cluster\.pkl\z"
_PART_NUMBER = re.compile(r"0|[1-9][0-9]{0,8}")

MEMBERS_SCHEMA = (
    f"file_id bigint, {QUESTION_SCHEMA}, signature string, pos int, expected string, "
    f"attempt string, matches {MATCHES_TYPE}, username string, submitted_at timestamp_ntz"
)
_RECORD_TYPE = (
    "struct<part_no int, signature string, pos int, expected string, attempt string, "
    f"matches {MATCHES_TYPE}, username string, submitted_at string>"
)

# Each record becomes one row, and a longer record could exceed the 2 GiB row size limit.
_ROW_CHARS = 1 << 28

# Each problem is sharded to keep files to roughly this many records.
RECORDS_PER_FILE = 25_000
_SHARD_NAME = f"shard_%d_of_%d/{FILE_NAME}"
_SHARD_PATTERN = r"/(shard_[0-9]+_of_[0-9]+/Week[0-9]+_[0-9]+_cluster\.pkl)\z"

# Renames are I/O-bound, so run this many concurrently.
_RENAMES_AT_ONCE = 8

# Matches a text pickle that contains only records. It has no length prefixes, memo references or
# nested tuples, and calls only `defaultdict(list)`, so it is safe to load with the C unpickler.
_TEXT = r"V[^\n]*+\n"
_MATCH = rf"\({_TEXT}F[-+.0-9e]++\n{_TEXT}{_TEXT}ta"
_RECORD = rf"\({_TEXT}{_TEXT}(?:\(l(?:{_MATCH})*+(?:{_TEXT}|N)\(l(?:{_TEXT}|N))?+ta"
_NEW_CLUSTERS = r"ccollections\ndefaultdict\n\(c__builtin__\nlist\ntR"
_PART = rf"{_TEXT}{_NEW_CLUSTERS}(?:{_TEXT}\(l(?:{_RECORD})*+s)*+s"
_ONLY_RECORDS = re.compile(rf"\(d(?:{_PART})*+\.".encode())


def assign_cluster_file_ids(listing: DataFrame) -> DataFrame:
    """Convert a folder listing to a table of cluster files, using the path hash as ``file_id``."""
    return listing.selectExpr("xxhash64(path) AS file_id", "path", "version", "content")


def has_cluster_file_name() -> Column:
    """Return a predicate that is true when ``path`` ends in a cluster file name."""
    return col("path").rlike(_NAME_PATTERN)


def add_problem_key(files: DataFrame) -> DataFrame:
    """Add ``week_no`` and ``problem_no`` parsed from the file name, or null if it is invalid."""
    key_columns = (
        regexp_extract("path", _NAME_PATTERN, group).try_cast("int") for group in (1, 2)
    )
    return files.withColumns(dict(zip(PROBLEM_KEY, key_columns)))


def _load_pickle(content: bytes | None):
    """Deserialize like :func:`load_plain`, with a fast path for content verified to be safe."""
    if content and _ONLY_RECORDS.fullmatch(content):
        with suppress(ValueError, OverflowError):
            return pickle.loads(content)
    return load_plain(content)


def _are_tuples(values: list, *sizes: int) -> bool:
    return all(isinstance(value, tuple) and len(value) in sizes for value in values)


def _are_lists(values: list) -> bool:
    return all(isinstance(value, list) for value in values)


def _iter_records(parts) -> Iterator[tuple[tuple, int]]:
    require(isinstance(parts, dict), "a dict of parts")
    require(
        all(is_text(part) and _PART_NUMBER.fullmatch(part) for part in parts),
        "part numbers",
    )
    clusters = deduplicate_by_identity(parts.values())
    require(
        all(isinstance(mapping, dict) for mapping in clusters), "clusters under a part"
    )
    record_lists = deduplicate_by_identity(
        chain.from_iterable(mapping.values() for mapping in clusters)
    )
    require(_are_lists(record_lists), "a list under a signature")
    records = deduplicate_by_identity(chain.from_iterable(record_lists))
    require(_are_tuples(records, 2, 6), "records of two or six fields")

    matched = [record for record in records if len(record) == 6]
    usernames_and_timestamps = chain.from_iterable(record[3::2] for record in matched)
    require(all(record[4] == [] for record in matched), "an empty list before the time")
    require(all_text_or_none(usernames_and_timestamps), "a username and a time")
    match_lists = deduplicate_by_identity(record[2] for record in matched)
    require(_are_lists(match_lists), "a list of matches")
    matches = deduplicate_by_identity(chain.from_iterable(match_lists))
    require(_are_tuples(matches, 4), "matches of four fields")
    require(
        all(isinstance(match[1], float) for match in matches), "a value in each match"
    )
    texts = chain(
        *clusters,
        *(record[:2] for record in records),
        *((m[0], *m[2:]) for m in matches),
    )
    require(
        all(map(is_text, deduplicate_by_identity(texts))),
        "signatures, answers and matches of text",
    )

    sizes = {
        id(match_list): sum(map(size_of, match_list)) for match_list in match_lists
    }
    require(max(sizes.values(), default=0) < _ROW_CHARS, "records that fit in a row")
    rows = (
        (int(part), signature, pos, *_extract_record_fields(record))
        for part, members_by_signature in parts.items()
        for signature, members in members_by_signature.items()
        for pos, record in enumerate(members)
    )
    return ((row, size_of(row) + sizes.get(id(row[-3]), 0)) for row in rows)


def _extract_record_fields(record: tuple) -> tuple:
    """Return ``(expected, attempt, matches, username, timestamp)``, padded with ``None``."""
    return (*record, None, None, None) if len(record) == 2 else (*record[:4], record[5])


def decode_cluster_files(files: DataFrame) -> DataFrame:
    """Return a header row per file and a row per record. Misnamed files are not deserialized."""
    has_valid_name = has_cluster_file_name()
    masked = files.withColumn("content", when(has_valid_name, col("content")))
    reason = when(has_valid_name, col("reason")).otherwise(
        "not named like a cluster file"
    )
    return decode_files(masked, _iter_records, _RECORD_TYPE, _load_pickle).withColumn(
        "reason", reason
    )


def cluster_members(decoded: DataFrame) -> DataFrame:
    """Flatten decoded records to ``MEMBERS_SCHEMA``, keeping their stored cluster assignments."""
    records = add_problem_key(decoded.filter("item IS NOT NULL")).select(
        "file_id", *PROBLEM_KEY, "item.*"
    )
    return records.withColumn("submitted_at", parse_timestamp("submitted_at"))


def read_answer_clusters(files: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Read the records within ``scope`` from a table of files, without storing them.

    Files for other problems are pruned by name before decoding. Unreadable files produce no rows.
    """
    files_in_scope = select_scope(
        add_problem_key(files), Scope(scope.weeks, scope.problems)
    )
    return select_scope(cluster_members(decode_cluster_files(files_in_scope)), scope)


def audit_cluster_files(decoded: DataFrame) -> DataFrame:
    """Report whether each file is readable, with its record count or failure reason."""
    counts = decoded.groupBy("file_id", "path", "reason").agg(
        *alias_expressions(items="count(item.pos)")
    )
    return counts.selectExpr(
        "file_id",
        "path",
        "reason IS NULL AS readable",
        "IF(reason IS NULL, items, NULL) AS records",
        "IF(reason IS NULL, 0L, NULL) AS faulty",
        "reason",
    )


def _arrow_to_list(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert strings or non-null numbers to a list, avoiding slow per-value Arrow scalars."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _build_file_payload(members: pa.Table) -> dict:
    """Build one file's payload, ordered by timestamp (nulls last) and then submission id."""
    members = members.sort_by([("ts", "ascending"), ("submission_id", "ascending")])
    match_lists = members["matches"].combine_chunks()
    matches = zip(*map(_arrow_to_list, match_lists.flatten().flatten()))
    columns = (
        members["part_no"].cast(pa.string()),
        match_lists.value_lengths().fill_null(-1),
        *members.select(["signature", "expected", "attempt", "username", "ts"]).columns,
    )
    parts = defaultdict(lambda: defaultdict(list))
    for part, match_count, signature, expected, attempt, username, ts in zip(
        *map(_arrow_to_list, columns)
    ):
        record = (expected, attempt)
        if match_count >= 0:
            record += (list(islice(matches, match_count)), username, [], ts)
        parts[str(part)][signature].append(record)
    return dict(parts)


def _serialize_pickle(parts: dict) -> bytes:
    """Serialize one file's payload as a text pickle compatible with Python 2."""
    content = io.BytesIO()
    pickler = pickle.Pickler(content, protocol=0)
    pickler.fast = True  # Disabling the memo makes the file smaller and faster to read.
    pickler.dump(parts)
    return content.getvalue()


def _write_files(members: DataFrame, target: Folder) -> None:
    """Write one file per ``name``. A name without members gets an empty payload.

    The pickles are text, so Spark's text writer can stage them using the session's file settings.
    """

    def serialize_group(key: tuple, table: pa.Table) -> pa.Table:
        parts = (
            _build_file_payload(table) if "submission_id" in table.column_names else {}
        )
        return pa.table(
            {"name": pa.repeat(key[0], 1), "content": [_serialize_pickle(parts)]}
        )

    def publish(part_file: str) -> None:
        staging.publish(
            part_file, target / unquote(part_file.split("/")[1].removeprefix("name="))
        )

    serialized = members.groupBy("name").applyInArrow(
        serialize_group, "name string, content binary"
    )
    staging = StagingFolder(target / "_staged")
    try:
        writer = serialized.selectExpr("name", "string(content)").write.partitionBy(
            "name"
        )
        writer.text(f"{staging.uri}/files", compression="none")
        with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
            list(pool.map(publish, staging.glob("files/name=*/part-*")))
    finally:
        staging.discard()


def write_cluster_files(
    submissions: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write submissions as cluster files in ``folder``, skipping invalid and unmatched signatures.

    Submissions map deterministically to file names, so a rerun overwrites the matching shards.
    Stale files that this run will not overwrite are emptied first. Even if a run is interrupted,
    every file is therefore complete and no submission is duplicated across files.
    """
    valid = materialize(submissions.filter(~col("signature").isin(INVALID, NO_MATCH)))
    shard_counts = valid.groupBy(*PROBLEM_KEY).agg(
        ceil(count("*") / records_per_file).alias("shards")
    )
    shard = pmod(xxhash64("submission_id"), "shards") + 1
    members = lookup_join(valid, shard_counts, PROBLEM_KEY).select(
        format_string(_SHARD_NAME, shard, "shards", *PROBLEM_KEY).alias("name"),
        *(
            "submission_id",
            "part_no",
            "signature",
            "expected",
            "attempt",
            "matches",
            "username",
        ),
        format_timestamp("ts").alias("ts"),
    )
    target = Folder(submissions.sparkSession, folder)
    target.create()
    if target.glob("shard_*"):
        name = regexp_extract("path", _SHARD_PATTERN, 1).alias("name")
        existing = (
            list_folder(submissions.sparkSession, target.uri)
            .select(name)
            .filter("name != ''")
        )
        _write_files(
            existing.join(members.select("name").distinct(), "name", "anti"), target
        )
    _write_files(members, target)
