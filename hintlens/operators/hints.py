"""Measure hint effectiveness by content and timing, and detect struggling students."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from hintlens.functions.columns import alias_expressions
from hintlens.functions.marks import CORRECT_TRY, GRADED_TRY, HINT_ANSWER, WRONG_TRY
from hintlens.functions.times import elapsed_seconds
from hintlens.operators.answers import count_answers, with_signatures
from hintlens.operators.attempts import episode_status
from hintlens.operators.durations import UNDER_AN_HOUR
from hintlens.operators.events import events, flag_rows, scan_episodes
from hintlens.operators.skew import SkewSafeWindow, count_before, last_before
from hintlens.schema import EPISODE_KEY, EVENT_KEY, LOG_COLUMNS, QUESTION_KEY

# Counts at or above these caps share the last row or column of the timing table.
WRONG_TRIES_CAP = 10
HINTS_CAP = 3

# Alert threshold: number of wrong attempts before any hint or correct attempt.
STRUGGLE_TRIES = 3

_HINT_OR_GRADED_TRY = f"is_hint OR {GRADED_TRY}"

# Reverse chronological order. Within a second, attempts sort before hints, then by descending seq.
_EPISODE_NEWEST_FIRST = SkewSafeWindow(
    keys=EPISODE_KEY, order=["ts", "is_try", "seq"], descending=True
)


def hint_content_ranking(log: DataFrame) -> DataFrame:
    """Rank each question's hint texts by highest solve rate, then lowest mean attempts.

    An episode is attributed to its first hint, and counts as solved if ``attempts`` is not null.
    """
    hint_stats = (
        episode_status(log)
        .filter("hinted")
        .groupBy(*QUESTION_KEY, "hint_content")
        .agg(
            *alias_expressions(
                episodes="count(*)",
                solved="count(attempts)",
                solved_share="count(attempts) / count(*)",
                mean_attempts="avg(attempts)",
            )
        )
    )
    rank_window = Window.partitionBy(*QUESTION_KEY).orderBy(
        desc("solved_share"),
        asc_nulls_last("mean_attempts"),
        asc_nulls_last("hint_content"),
    )
    return hint_stats.withColumn("hint_rank", F.row_number().over(rank_window))


def hint_timing_effect(log: DataFrame) -> DataFrame:
    """Compute success rate by prior wrong attempts and hints, up to each episode's first success."""
    rows = events(
        log, "is_hint", "is_try", "is_correct", "is_wrong", where=_HINT_OR_GRADED_TRY
    )
    running_counts = scan_episodes(
        rows,
        log,
        wrong=count_before(WRONG_TRY),
        hints=count_before("is_hint"),
        solved=count_before(CORRECT_TRY),
    )
    group_columns = alias_expressions(
        prior_wrong=f"int(least(wrong, {WRONG_TRIES_CAP}))",
        prior_hints=f"int(least(hints, {HINTS_CAP}))",
    )
    return (
        running_counts.filter("is_try AND solved = 0")
        .groupBy(*group_columns)
        .agg(*alias_expressions(tries="count(*)", correct_tries="count_if(is_correct)"))
        .selectExpr("*", "correct_tries / tries AS success_rate")
    )


def mistakes_with_next_try(log: DataFrame) -> DataFrame:
    """Return wrong attempts followed by another graded attempt, with any hint shown in between.

    ``fixed`` indicates whether the next attempt is correct and ``hinted`` whether a hint was shown
    between the two. ``hint_content`` is the text of the first such hint.
    """
    text_columns = alias_expressions(
        attempt=f"IF({WRONG_TRY}, attempt, NULL)",
        score="IF(is_hint, score, NULL)",
        answer=f"IF({WRONG_TRY}, answer, NULL)",
    )
    rows = flag_rows(log).filter(_HINT_OR_GRADED_TRY)
    with_next_event = scan_episodes(
        rows.select(*EVENT_KEY, "is_hint", "is_try", "is_correct", *text_columns),
        log,
        backward=True,
        copies=True,
        fixed=last_before("is_correct", "is_try"),
        hinted=last_before("is_hint"),
        following=last_before("struct(score)"),
    )
    return with_next_event.filter(
        "is_try AND NOT is_correct AND fixed IS NOT NULL"
    ).selectExpr(
        *EVENT_KEY,
        "answer AS expected",
        "attempt",
        "hinted",
        "IF(hinted, following.score, NULL) AS hint_content",
        "fixed",
    )


def hint_effect_by_signature(log: DataFrame) -> DataFrame:
    """Compute the next-attempt fix rate per mistake signature, with and without a hint."""
    answer_counts = count_answers(
        mistakes_with_next_try(log), *QUESTION_KEY, "hinted", fixes="count_if(fixed)"
    )
    return (
        with_signatures(answer_counts)
        .groupBy(*QUESTION_KEY, "signature", "hinted")
        .agg(*alias_expressions(mistakes="sum(count)", fixed_next="sum(fixes)"))
        .selectExpr("*", "fixed_next / mistakes AS fix_rate")
    )


def struggle_evidence(
    log: DataFrame, alert_threshold: int = STRUGGLE_TRIES
) -> DataFrame:
    """Compact the log to each episode's first N wrong attempts, first correct attempt and first hint.

    N is ``alert_threshold``. Only wrong attempts retain their text, and ``score`` and ``answer``
    encode only the event kind. :func:`struggle_alerts` returns the same result on the compacted log
    as on the full log, even after more events are appended.
    """
    row_number = F.row_number().over(Window.partitionBy(*EPISODE_KEY).orderBy("seq"))
    # Spark pushes the rank filter down to a per-partition top-N before the shuffle.
    wrong_attempts = (
        events(log, "ts", "attempt", where=WRONG_TRY)
        .withColumns({"kind": lit("wrong"), "place": row_number})
        .filter(col("place") <= alert_threshold)
    )
    first_hint_and_correct = (
        flag_rows(log)
        .filter(f"is_hint OR {CORRECT_TRY}")
        .groupBy(
            *EPISODE_KEY, *alias_expressions(kind="IF(is_hint, 'hint', 'correct')")
        )
        .agg(
            *alias_expressions(
                seq="min(seq)", ts="min_by(ts, seq)", attempt="string(NULL)", place="1"
            )
        )
    )
    kind_markers = alias_expressions(
        score="CASE kind WHEN 'wrong' THEN '0' WHEN 'correct' THEN '1' END",
        answer=f"IF(kind = 'hint', '{HINT_ANSWER}', '')",
    )
    return (
        wrong_attempts.unionByName(first_hint_and_correct)
        .select("*", *kind_markers)
        .select(*LOG_COLUMNS, "kind", "place")
    )


def struggle_alerts(log: DataFrame, alert_threshold: int = STRUGGLE_TRIES) -> DataFrame:
    """Find episodes that reach ``alert_threshold`` wrong attempts before any hint or correct attempt.

    Each alert also indicates whether the episode was later hinted or solved.
    """
    is_alert = f"kind = 'wrong' AND place = {int(alert_threshold)}"
    alert_aggs = alias_expressions(
        alert=f"first(struct(seq, ts, attempt)) FILTER (WHERE {is_alert})",
        relief_seq="min(seq) FILTER (WHERE kind != 'wrong')",
        hinted_later="bool_or(kind = 'hint')",
        solved_later="bool_or(kind = 'correct')",
    )
    return (
        struggle_evidence(log, alert_threshold)
        .filter(f"kind != 'wrong' OR {is_alert}")
        .groupBy(*EPISODE_KEY)
        .agg(*alert_aggs)
        .filter("alert IS NOT NULL AND (relief_seq IS NULL OR relief_seq > alert.seq)")
        .select(
            *EPISODE_KEY,
            *alias_expressions(
                alert_seq="alert.seq", alert_ts="alert.ts", attempt="alert.attempt"
            ),
            "hinted_later",
            "solved_later",
        )
    )


def hint_followups(log: DataFrame) -> DataFrame:
    """Match each hint to its episode's next correct attempt within one hour, if any.

    This as-of join runs as a single reverse scan over hints and correct attempts, so the cost grows
    with episode length rather than with the number of hint-attempt pairs.
    """
    with_next_correct = _EPISODE_NEWEST_FIRST.scan(
        events(log, "ts", "score", "is_try", where=f"is_hint OR {CORRECT_TRY}"),
        next_seq=last_before("seq", "is_try"),
        next_ts=last_before("ts", "is_try"),
    )
    hints = with_next_correct.filter("NOT is_try").withColumn(
        "wait_s", elapsed_seconds("ts", "next_ts")
    )
    is_within_hour = f"wait_s <= {UNDER_AN_HOUR[1]}"
    return hints.selectExpr(
        *EVENT_KEY,
        "ts AS hint_ts",
        "score AS hint_content",
        f"IF({is_within_hour}, next_seq, NULL) AS correct_seq",
        f"IF({is_within_hour}, wait_s, NULL) AS wait_s",
    )
