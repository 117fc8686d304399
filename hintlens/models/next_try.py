"""Predicts whether a student's next try will be correct, to decide when to offer a hint.

Features use only information available before the try: the earlier events of its episode, and the
student's performance in the training weeks.
"""

from pyspark.sql import DataFrame

from hintlens.functions.columns import alias_expressions
from hintlens.functions.marks import CORRECT_TRY, GRADED_TRY, WRONG_TRY
from hintlens.models.features import (
    LAST_TRAINING_WEEK,
    GroupMeans,
    fit_logistic,
    logit,
    save_and_load,
    with_prediction,
)
from hintlens.operators.events import events, scan_episodes
from hintlens.operators.hints import HINTS_CAP, WRONG_TRIES_CAP
from hintlens.operators.skew import count_before, last_before
from hintlens.schema import EPISODE_KEY, EVENT_KEY, STUDENT_KEY
from hintlens.session import materialize

# The state of the episode before a try. There are only a few hundred distinct combinations.
_CONTEXT_COLUMNS = {
    "wrong": f"least(wrong, {WRONG_TRIES_CAP})",
    "hints": f"least(hints, {HINTS_CAP})",
    "solved": "solved > 0",
    "after_hint": "after_hint <=> true",
    "after_success": "after_success <=> true",
}
_IS_FIRST_TRY = "wrong = 0 AND NOT solved"

_FEATURES = [
    _IS_FIRST_TRY,
    "ln(1 + wrong)",
    "hints > 0",
    "hints",
    "solved",
    "after_hint",
    "after_success",
    logit("student_success"),
    logit("student_opening"),
]


def _build_try_features(log: DataFrame) -> DataFrame:
    hints_and_tries = events(
        log,
        "is_hint",
        "is_try",
        "is_correct",
        "is_wrong",
        where=f"is_hint OR {GRADED_TRY}",
    )
    history = scan_episodes(
        hints_and_tries,
        log,
        wrong=count_before(WRONG_TRY),
        hints=count_before("is_hint"),
        solved=count_before(CORRECT_TRY),
        after_hint=last_before("is_hint"),
        after_success=last_before("is_correct", "is_try"),
    )
    return history.filter("is_try").select(
        *EVENT_KEY, *alias_expressions(correct="is_correct", **_CONTEXT_COLUMNS)
    )


def predict_try_correct(
    log: DataFrame, folder: str, last_training_week: int = LAST_TRAINING_WEEK
) -> DataFrame:
    """Train, save ``next_try_model`` in ``folder``, reload it and score later weeks."""
    tries = materialize(_build_try_features(log))
    context_counts = (
        tries.filter(f"week_no <= {int(last_training_week)}")
        .groupBy(*EPISODE_KEY, *_CONTEXT_COLUMNS)
        .agg(*alias_expressions(tries="count(*)", successes="count_if(correct)"))
    )
    episodes = materialize(
        context_counts.groupBy(*EPISODE_KEY).agg(
            *alias_expressions(
                all_tries="sum(tries)",
                all_successes="sum(successes)",
                opened_well=f"sum(IF({_IS_FIRST_TRY}, successes, 0))",
                situations=f"collect_list(struct({', '.join(_CONTEXT_COLUMNS)}, tries, successes))",
            )
        )
    )
    measures = {
        "success": ("all_successes", "all_tries"),
        "opening": ("opened_well", "1"),
    }
    student_means = GroupMeans(episodes, STUDENT_KEY, "student", measures)

    examples = student_means.attach(episodes, leave_out="true").selectExpr(
        "*", "inline(situations)"
    )
    fitted = fit_logistic(examples, _FEATURES, "successes", "tries")
    model = save_and_load(fitted, folder, "next_try_model")

    holdout = student_means.attach(tries.filter(f"week_no > {int(last_training_week)}"))
    scored = with_prediction(holdout, model, _FEATURES, "p_correct")
    return scored.select(*EVENT_KEY, "correct", "p_correct")
