"""Flattens, validates and casts nested logs whose fields are all strings.

A valid *entry* is ``[timestamp, attempt, score, answer]``. Its *fault* is the first failed check:
``key`` (invalid student or question key), ``shape`` (not exactly four fields) or ``time`` (not a
valid ``yyyy-MM-dd HH:mm:ss`` timestamp). Values are never trimmed or repaired.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, struct

from hintlens.functions.columns import alias_expressions
from hintlens.functions.times import parse_timestamp
from hintlens.operators.skew import pre_deduplicate
from hintlens.schema import EPISODE_KEY, EVENT_FIELDS, QUESTION_KEY

POSITION_COLUMNS = ["block_id", "student_pos", "seq"]
RAW_KEY = [*QUESTION_KEY, "id", "username"]
RAW_COLUMNS = [*RAW_KEY, "entry"]
RAW_KEY_SCHEMA = ", ".join(f"{column} string" for column in RAW_KEY)
RAW_SCHEMA = f"{RAW_KEY_SCHEMA}, entry array<string>"


def _parse_integer_sql(column: str, max_digits: int, data_type: str) -> str:
    """Build SQL that parses up to ``max_digits`` ASCII digits without leading zeros, else null."""
    pattern = rf"\A(0|[1-9][0-9]{{0,{max_digits - 1}}})\z"
    return f"IF({column} RLIKE r'{pattern}', try_cast({column} AS {data_type}), NULL)"


def add_episode_key(df: DataFrame) -> DataFrame:
    """Add ``episode``, a struct of the typed student and question keys; null if either is invalid."""
    key_fields = alias_expressions(
        student_id=_parse_integer_sql("id", 18, "bigint"),
        username="username",
        **{column: _parse_integer_sql(column, 9, "int") for column in QUESTION_KEY},
    )
    is_valid_key = " AND ".join(
        f"episode.{column} IS NOT NULL" for column in EPISODE_KEY
    )
    typed_df = df.withColumn("episode", struct(*key_fields))
    return typed_df.withColumn("episode", expr(f"IF({is_valid_key}, episode, NULL)"))


def add_timestamp_and_fault(entries_df: DataFrame) -> DataFrame:
    """Add ``ts`` and ``fault`` to a DataFrame with ``episode`` and ``entry`` columns."""
    fault_expr = """
        CASE WHEN episode IS NULL THEN 'key'
             WHEN NOT array_size(entry) <=> 4 THEN 'shape'
             WHEN ts IS NULL THEN 'time'
        END"""
    timestamped_df = entries_df.withColumn("ts", parse_timestamp(get("entry", 0)))
    return timestamped_df.select("*", *alias_expressions(fault=fault_expr))


def build_typed_column_exprs() -> dict[str, str]:
    """Return SQL expressions for the nine log columns other than ``seq``.

    The expressions apply to the output of :func:`add_timestamp_and_fault`.
    """
    field_exprs = {
        name: f"get(entry, {index})" for index, name in enumerate(EVENT_FIELDS)
    }
    return {
        **{column: f"episode.{column}" for column in EPISODE_KEY},
        **field_exprs,
        "ts": "ts",
    }


def select_valid_entries(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid entries, with ``extra_columns`` followed by the typed columns."""
    return validated_df.filter("fault IS NULL").select(
        *extra_columns, *alias_expressions(**build_typed_column_exprs())
    )


def faulty(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the invalid entries, with ``extra_columns`` followed by ``fault`` and the raw text."""
    return validated_df.filter("fault IS NOT NULL").select(
        *extra_columns, "fault", *RAW_COLUMNS
    )


def explode_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per entry, with its position and raw key. Supports streaming."""
    students_df = blocks_df.selectExpr(
        "block_id", *QUESTION_KEY, "posexplode(students) AS (student_pos, student)"
    )
    entries_df = students_df.selectExpr(
        "*",
        "student.id",
        "student.username",
        "posexplode(student.entries) AS (seq, entry)",
    )
    return entries_df.select(*POSITION_COLUMNS, *RAW_COLUMNS)


def flatten_attempt_log(nested_df: DataFrame) -> DataFrame:
    """Deduplicate blocks and flatten them to one row per entry, including invalid entries."""
    if not nested_df.isStreaming:
        # Spark would otherwise sort all blocks in an input split before shuffling them.
        nested_df = pre_deduplicate(nested_df, ["block_id"]).repartition("block_id")
    return explode_blocks(nested_df.dropDuplicates(["block_id"]))


def validate_entries(entries_df: DataFrame) -> DataFrame:
    """Validate flattened entries, keeping their raw text."""
    return add_timestamp_and_fault(add_episode_key(entries_df))


def conform_attempt_log(validated_df: DataFrame) -> DataFrame:
    """Return all entries with their ``fault``; the typed columns are null for invalid entries."""
    typed_exprs = {
        name: f"IF(fault IS NULL, {sql}, NULL)"
        for name, sql in build_typed_column_exprs().items()
    }
    return validated_df.select(
        *POSITION_COLUMNS, "fault", *alias_expressions(**typed_exprs)
    )
