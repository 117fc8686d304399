"""Select milestones (hint, wrong and correct events) and pair them into outcomes.

A *unit* is the group being analysed, such as an episode or a student. Its *anchor* is its hint if
it has one, otherwise its wrong event. The unit is *resolved* if it also has a correct event. The
anchor and correct event are selected independently, so a duration can be negative.

Every step is an aggregation with a fixed-size result, merged in tasks of bounded size.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from hintlens.functions import times
from hintlens.functions.columns import alias_expressions
from hintlens.operators.events import events, flag_rows, aggregate_episodes
from hintlens.operators.skew import aggregate_small_groups
from hintlens.schema import EPISODE_KEY, EVENT_FIELDS, QUESTION_KEY

Pick = Literal["first", "latest"]
PICKS: tuple[Pick, ...] = ("first", "latest")
KINDS = ("hint", "wrong", "correct")

# Text columns for each milestone kind, and the subset needed to build outcomes.
Texts = Mapping[str, Sequence[str]]
ALL_TEXTS: Texts = dict.fromkeys(KINDS, ("attempt", "score", "answer"))
OUTCOME_TEXTS: Texts = {
    "hint": ("attempt", "score"),
    "wrong": ("attempt", "answer"),
    "correct": ("answer",),
}


def _pick_value_sql(
    pick: Pick, value: str, condition: str, ts: str, order_key: str
) -> str:
    """Build a SQL aggregate for ``value`` from the first or latest row matching ``condition``.

    ``first`` takes the lowest ``order_key``; ``latest`` takes the highest ``ts``, then ``order_key``.
    """
    if pick not in PICKS:
        raise ValueError(f"pick must be one of {PICKS}, not {pick!r}")
    if pick == "first" and value == order_key:
        return f"min(IF({condition}, {order_key}, NULL))"
    if pick == "first":
        return f"min_by({value}, IF({condition}, {order_key}, NULL))"
    if value == ts:
        return f"max(IF({condition}, {ts}, NULL))"
    return f"max_by({value}, IF({condition}, struct({ts}, {order_key}), NULL))"


def pick_milestones(
    log: DataFrame, pick: Pick, text_columns: Texts = ALL_TEXTS
) -> DataFrame:
    """Select one milestone of each kind per episode, plus ``base_ts`` from its first event by ``seq``.

    Each milestone has the columns ``KIND_seq``, ``KIND_ts`` and ``KIND_text`` (a struct of its
    ``text_columns``). ``first`` takes the lowest ``seq``; ``latest`` takes the highest timestamp,
    breaking ties by ``seq``.
    """
    partial_aggs = {"base_ts": "min_by(ts, seq)", "base_seq": "min(seq)"}
    final_aggs = {"base_ts": "min_by(base_ts, base_seq)"}
    for kind in KINDS:
        ts_column = f"{kind}_ts"
        seq_column = f"{kind}_seq"
        fields = {
            "seq": "seq",
            "ts": "ts",
            "text": f"struct({', '.join(text_columns[kind])})",
        }
        for field, value in fields.items():
            column = f"{kind}_{field}"
            partial_aggs[column] = _pick_value_sql(
                pick, value, f"is_{kind}", "ts", "seq"
            )
            final_aggs[column] = _pick_value_sql(
                pick, column, f"{ts_column} IS NOT NULL", ts_column, seq_column
            )
    return aggregate_episodes(flag_rows(log), partial_aggs, final_aggs)


def first_milestones(log: DataFrame) -> DataFrame:
    """Return each episode's first hint, wrong event and correct event by ``seq``."""
    return pick_milestones(log, "first")


def latest_milestones(log: DataFrame) -> DataFrame:
    """Return each episode's latest hint, wrong event and correct event by timestamp."""
    return pick_milestones(log, "latest")


def list_milestones(milestones: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`pick_milestones` to one row per episode and ``kind``."""
    stack_args = ", ".join(
        f"'{kind}', {kind}_seq, {kind}_ts, {kind}_text" for kind in KINDS
    )
    unpivoted = milestones.selectExpr(
        *EPISODE_KEY, f"stack({len(KINDS)}, {stack_args}) AS (kind, seq, ts, text)"
    )
    return unpivoted.filter("seq IS NOT NULL").select(
        *EPISODE_KEY, "kind", "seq", "ts", "text.*"
    )


def deciding_events(log: DataFrame) -> DataFrame:
    """Compact the log to each episode's first event by ``seq`` and its latest event of each kind.

    :func:`latest_milestones` returns the same result on the compacted log as on the full log, even
    after more events are appended.
    """
    event_struct = f"struct(seq, {', '.join(EVENT_FIELDS)})"
    partial_aggs = {"base": f"min_by({event_struct}, seq)"}
    latest_aggs = []
    for kind in KINDS:
        partial_aggs[kind] = _pick_value_sql(
            "latest", event_struct, f"is_{kind}", "ts", "seq"
        )
        latest_aggs.append(
            _pick_value_sql(
                "latest", kind, f"{kind} IS NOT NULL", f"{kind}.ts", f"{kind}.seq"
            )
        )
    retained_events_sql = f"array_distinct(array_compact(array(min_by(base, base.seq), {', '.join(latest_aggs)})))"
    episodes = aggregate_episodes(
        flag_rows(log), partial_aggs, {"kept": retained_events_sql}
    )
    return episodes.select(*EPISODE_KEY, inline("kept"))


def episode_milestones(log: DataFrame) -> DataFrame:
    """Return each episode's event count and the ``seq`` and ``ts`` of its first and latest milestones."""
    milestone_aggs = {
        f"{pick}_{kind}_{field}": _pick_value_sql(
            pick, field, f"is_{kind}", "ts", "seq"
        )
        for pick in PICKS
        for kind in KINDS
        for field in ("seq", "ts")
    }
    rows = events(log, "ts", "is_hint", "is_wrong", "is_correct")
    return rows.groupBy(*EPISODE_KEY).agg(
        *alias_expressions(events="count(*)", **milestone_aggs)
    )


def rebase_milestones(milestones: DataFrame, origin: str = times.ORIGIN) -> DataFrame:
    """Rebase each episode's milestones so that its first event by ``seq`` aligns with ``origin``.

    Rebasing preserves order within an episode, so rebasing the three milestones is equivalent to
    rebasing every event before selecting them.
    """
    origin_ts = times.timestamp_literal(origin)
    return milestones.withColumns(
        {f"{kind}_ts": origin_ts + expr(f"{kind}_ts - base_ts") for kind in KINDS}
    )


def pool_milestones(
    milestones: DataFrame, unit_key: Sequence[str], pick: Pick
) -> DataFrame:
    """Aggregate episode milestones by ``unit_key``, using the question key in place of ``seq``."""
    order_key = f"struct({', '.join(QUESTION_KEY)})"
    milestone_aggs = {
        column: _pick_value_sql(
            pick, column, f"{kind}_ts IS NOT NULL", f"{kind}_ts", order_key
        )
        for kind in KINDS
        for column in (f"{kind}_ts", f"{kind}_text")
    }
    return aggregate_small_groups(milestones, unit_key, **milestone_aggs)


def to_outcomes(milestones: DataFrame, unit_key: Sequence[str]) -> DataFrame:
    """Return one outcome per resolved unit: cohort, anchor, correct timestamp and signed duration.

    For hinted units, ``answer`` comes from the correct event because a hint's ``answer`` is only a
    sentinel value.
    """
    paired = milestones.select(
        *unit_key,
        *alias_expressions(
            hinted="hint_ts IS NOT NULL",
            anchor_ts="coalesce(hint_ts, wrong_ts)",
            hint_content="hint_text.score",
            wrong_attempt="IF(hint_ts IS NULL, wrong_text.attempt, hint_text.attempt)",
            answer="IF(hint_ts IS NULL, wrong_text.answer, correct_text.answer)",
        ),
        "correct_ts",
    )
    resolved = paired.filter("anchor_ts IS NOT NULL AND correct_ts IS NOT NULL")
    return resolved.withColumn(
        "duration_s", times.elapsed_seconds("anchor_ts", "correct_ts")
    )


def pair_milestones(log: DataFrame, pick: Pick = "first") -> DataFrame:
    """Return the outcome of each resolved episode, without rebasing timestamps."""
    return to_outcomes(pick_milestones(log, pick, OUTCOME_TEXTS), EPISODE_KEY)
