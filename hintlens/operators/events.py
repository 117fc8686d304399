"""Transform raw log rows into events: cleaning, flagging, ordering and unions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

from hintlens.functions import times
from hintlens.functions.columns import alias_expressions
from hintlens.functions.marks import FLAGS, GRADE
from hintlens.operators.skew import (
    MergeableAggregate,
    SkewSafeWindow,
    count_before,
    count_in_group,
    aggregate_small_groups,
    repartition_input_splits,
    pre_deduplicate,
)
from hintlens.schema import (
    EPISODE_KEY,
    EVENT_FIELDS,
    EVENT_KEY,
    LOG_COLUMNS,
    QUESTION_KEY,
    STUDENT_KEY,
)

# Shared accounts can produce arbitrarily long episodes. To limit join skew, ranges of 2**14 seq
# values are hashed into a bounded number of slices. Most episodes have a single slice.
STRETCH_BITS = 14
MAX_SLICES = 16_384
SLICE = [*EPISODE_KEY, "slice"]


def flag_rows(log: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp, truncate timestamps to seconds, and add ``grade`` and flags.

    Duplicates are retained. They don't affect min or max aggregates, which can use this output
    directly and avoid a shuffle. Use :func:`events` for anything that counts rows.
    """
    columns = (
        "window(ts, '1 second').start AS ts" if c == "ts" else c for c in log.columns
    )
    graded = log.filter("ts IS NOT NULL").selectExpr(*columns, f"{GRADE} AS grade")
    return graded.select("*", *alias_expressions(**FLAGS))


def events(log: DataFrame, *columns: str, where: str = "true") -> DataFrame:
    """Return the key and ``columns`` of deduplicated events matching ``where``. Supports streaming.

    Rows with the same key are exact duplicates, so only the requested columns need to be shuffled.
    Most rows are unique, so the shuffle comes first: map-side aggregation would buffer an entire
    input split for no benefit.
    """
    rows = flag_rows(log).filter(where).select(*EVENT_KEY, *columns)
    if not rows.isStreaming:
        rows = with_slice_id(pre_deduplicate(rows, rows.columns)).repartition(*SLICE)
    return deduplicate_rows(rows, EVENT_KEY).drop("slice")


def deduplicate_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return one row per ``key``, assuming rows with the same key are identical.

    For streaming input, only the keys are stored in state.
    """
    return rows.dropDuplicates(key) if rows.isStreaming else rows.distinct()


def with_slice_id(rows: DataFrame) -> DataFrame:
    """Add a ``slice`` column that salts the episode key with a hash of the row's ``seq`` range."""
    return rows.selectExpr(
        "*", f"pmod(hash(seq >> {STRETCH_BITS}), {MAX_SLICES}) AS slice"
    )


def repartition_episodes(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` to bound task size before aggregating by episode.

    The aggregation sorts or hashes a task's entire input, and a file split or row group can contain
    millions of rows. ``_piece`` groups the rows from one input split and one slice, so a skewed
    episode is divided into at most ``MAX_SLICES`` groups, even if all its rows are duplicates.
    """
    partition_key = F.hash(
        *EPISODE_KEY, pmod(F.hash("slice", spark_partition_id()), MAX_SLICES)
    )
    salted = with_slice_id(rows).withColumn("_piece", partition_key).drop("slice")
    return repartition_input_splits(salted, "_piece")


def aggregate_episodes(
    rows: DataFrame, partial_aggs: Mapping[str, str], final_aggs: Mapping[str, str]
) -> DataFrame:
    """Aggregate in two stages: SQL ``partial_aggs`` per ``_piece``, then ``final_aggs`` per episode."""
    partials = (
        repartition_episodes(rows)
        .groupBy("_piece", *EPISODE_KEY)
        .agg(*alias_expressions(**partial_aggs))
    )
    return aggregate_small_groups(partials, EPISODE_KEY, **final_aggs)


def scan_episodes(
    rows: DataFrame,
    log: DataFrame,
    backward: bool = False,
    copies: bool = False,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add window aggregates over each episode's ``rows`` by ``seq``, descending if ``backward``.

    Long episodes are split at boundary keys taken from ``log``, the source of ``rows``, so the
    block count is bounded regardless of gaps in ``seq``. Set ``copies`` to allow duplicate input
    rows, which avoids the shuffle in :func:`events`.
    """
    window = SkewSafeWindow(
        keys=EPISODE_KEY, order=["seq"], descending=backward, copies=copies
    )
    return window.scan(rows, outline=log, **aggregates)


def events_with_first_values(
    log: DataFrame, *columns: str, where: str = "true", **first_values: tuple[str, str]
) -> DataFrame:
    """Return :func:`events` with values from each episode's first matching events in the full log.

    For example, ``hint_ts=("ts", "is_hint")`` adds the timestamp of the first hint. Values are
    computed per slice, merged across the episode's slices, and joined back by slice. Each slice's
    events are collected into a set, so deduplication and the join share a single shuffle.
    """
    slice_aggs, episode_exprs = {}, {}
    for name, (value, condition) in first_values.items():
        slice_aggs[name] = f"min_by({value}, IF({condition}, seq, NULL))"
        slice_aggs[f"{name}_at"] = f"min(IF({condition}, seq, NULL))"
        episode_exprs[name] = (
            f"min_by({name}, {name}_at) OVER (PARTITION BY {', '.join(EPISODE_KEY)})"
        )
    slices = (
        with_slice_id(flag_rows(log))
        .groupBy(*SLICE)
        .agg(*alias_expressions(**slice_aggs))
    )
    distinct_events = collect_set(struct("seq", *columns)).alias("events")
    event_sets = (
        with_slice_id(flag_rows(log).filter(where)).groupBy(*SLICE).agg(distinct_events)
    )
    joined = event_sets.join(
        slices.select(*SLICE, *alias_expressions(**episode_exprs)), SLICE
    )
    return joined.select(*EPISODE_KEY, inline("events"), *first_values)


def classify_events(log: DataFrame) -> DataFrame:
    """Return each event's key and grade with its hint, attempt, correct and wrong flags."""
    return events(log, "is_hint", "is_try", "grade", "is_correct", "is_wrong")


def clean_log(
    log: DataFrame, where: str = "true", extra: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated events matching ``where``, with the log columns plus ``extra``."""
    return events(log, *EVENT_FIELDS, *extra, where=where)


def hint_events(log: DataFrame) -> DataFrame:
    """Return events where a hint was shown."""
    return clean_log(log, "is_hint")


def submission_events(log: DataFrame) -> DataFrame:
    """Return events where the student submitted an answer."""
    return clean_log(log, "is_try")


def correct_events(log: DataFrame) -> DataFrame:
    """Return events with a nonzero grade."""
    return clean_log(log, "is_correct")


def wrong_events(log: DataFrame) -> DataFrame:
    """Return events with a grade of zero."""
    return clean_log(log, "is_wrong")


def union_parts(*logs: DataFrame) -> DataFrame:
    """Union logs with the same columns by name, preserving duplicates."""
    return reduce(DataFrame.unionByName, logs)


def union_logs(**logs: DataFrame) -> DataFrame:
    """Union logs into the flat schema, using each keyword name as that log's ``source``."""
    return union_parts(
        *(
            log.select(lit(name).alias("source"), *LOG_COLUMNS)
            for name, log in logs.items()
        )
    )


def rebase_events(
    log: DataFrame, *columns: str, origin: str = times.ORIGIN
) -> DataFrame:
    """Return events with ``rebased_ts`` and ``offset_s`` from their episode's first event.

    The first event by ``seq`` is aligned to ``origin``. It may not have the earliest timestamp, so
    offsets can be negative.
    """
    with_base_ts = events_with_first_values(log, "ts", *columns, base_ts=("ts", "true"))
    with_offsets = with_base_ts.select(
        *EVENT_KEY, *columns, times.elapsed_seconds("base_ts", "ts").alias("offset_s")
    )
    rebased_ts = times.shift_timestamp(times.timestamp_literal(origin), "offset_s")
    return with_offsets.withColumn("rebased_ts", rebased_ts)


def rebase_timestamps(log: DataFrame, origin: str = times.ORIGIN) -> DataFrame:
    """Rebase every episode to ``origin`` so that episodes from different days can be compared."""
    rebased = rebase_events(log, origin=origin)
    return rebased.withColumn("rebased_text", times.format_timestamp("rebased_ts"))


def student_timeline(log: DataFrame) -> DataFrame:
    """Number each student's events by timestamp: ``position`` descending, ``position_asc`` ascending.

    Events in the same second are ordered by question and ``seq``. For most students, a single
    shuffle handles both sorting and deduplication. Only skewed accounts that are split into blocks
    are deduplicated beforehand, because their blocks need row counts.
    """
    timeline_window = SkewSafeWindow(
        keys=STUDENT_KEY,
        order=["ts", *QUESTION_KEY, "seq"],
        copies=True,
        distinct=lambda skewed_rows: clean_log(
            skewed_rows, extra=skewed_rows.drop(*LOG_COLUMNS).columns
        ),
    )
    rows = flag_rows(log).select(*LOG_COLUMNS)
    with_counts = timeline_window.scan(
        rows, outline=log, earlier=count_before(), total=count_in_group()
    )
    return with_counts.select(
        *LOG_COLUMNS,
        *alias_expressions(position="total - earlier", position_asc="earlier + 1"),
    )


def first_event_per_student(log: DataFrame) -> DataFrame:
    """Return each episode's first event by ``seq``, with the student key as a string array."""
    first_event_sql = f"min_by(struct(seq, {', '.join(EVENT_FIELDS)}), seq)"
    first_events = aggregate_episodes(
        flag_rows(log),
        {"event": first_event_sql},
        {"event": "min_by(event, event.seq)"},
    )
    return first_events.select(
        *EPISODE_KEY,
        "event.*",
        *alias_expressions(student="array(string(student_id), username)"),
    )
