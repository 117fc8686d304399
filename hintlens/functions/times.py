"""Helpers for timezone-naive timestamps and whole-second durations.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. This module avoids them, so every day has
86,400 seconds regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    when,
)

from hintlens.functions.columns import as_column

# The time study aligns the first event of every episode to this timestamp.
ORIGIN = "2016-11-01 00:00:00"

SECONDS_PER_DAY = 86_400

# Timestamps match "yyyy-MM-dd HH:mm:ss"; durations match "[D day[s], ]H:MM:SS".
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_DURATION_PATTERN = (
    r"\A(?:(-?[0-9]{1,9}) days?, )?([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"
)


def timestamp_literal(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(text).cast("timestamp_ntz")


def parse_timestamp(text: Column | str) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(ts: Column | str) -> Column:
    """Format a whole-second timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return as_column(ts).cast("string")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def shift_timestamp(ts: Column | str, seconds: Column | str) -> Column:
    """Add a signed number of seconds to ``ts``."""
    return as_column(ts) + as_column(seconds).cast("interval second")


def epoch_seconds(ts: Column | str) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return elapsed_seconds(timestamp_literal("1970-01-01"), ts)


def truncate_to_seconds(ts: Column | str) -> Column:
    """Drop the fractional seconds from ``ts``."""
    return shift_timestamp(timestamp_literal("1970-01-01"), epoch_seconds(ts))


def format_duration(seconds: Column | str) -> Column:
    """Write signed seconds as ``0:05:00``, ``2 days, 13:00:00`` or ``-1 day, 23:59:00``.

    Days are floored, so the clock part is never negative.
    """
    seconds = as_column(seconds)
    remainder = pmod(seconds, SECONDS_PER_DAY)
    days = floor(seconds / SECONDS_PER_DAY)
    day_part = (
        when(days == 0, "")
        .when(F.abs(days) == 1, format_string("%d day, ", days))
        .when(days.isNotNull(), format_string("%d days, ", days))
    )
    hours = floor(remainder / 3600)
    minutes = floor(remainder % 3600 / 60)
    return concat(
        day_part, format_string("%d:%02d:%02d", hours, minutes, remainder % 60)
    )


def parse_duration(text: Column | str) -> Column:
    """Parse a :func:`format_duration` string into seconds, returning null for other formats."""
    days, hours, minutes, seconds = (
        regexp_extract(text, _DURATION_PATTERN, group).try_cast("bigint")
        for group in (1, 2, 3, 4)
    )
    return (
        coalesce(days, lit(0)) * SECONDS_PER_DAY + hours * 3600 + minutes * 60 + seconds
    )
