"""Predicts the time from an episode's anchor (first hint or wrong answer) to a correct answer.

The model is a linear regression on ``ln(1 + seconds)``. Its features cover the episode up to its
anchor and the student's speed in the training weeks.
"""

from pyspark.sql import DataFrame

from hintlens.functions.columns import alias_expressions
from hintlens.functions.times import elapsed_seconds
from hintlens.models.features import (
    LAST_TRAINING_WEEK,
    GroupMeans,
    fit_linear,
    save_and_load,
    with_prediction,
)
from hintlens.operators.durations import UNDER_AN_HOUR, filter_duration
from hintlens.operators.events import events_with_first_values
from hintlens.schema import EPISODE_KEY, STUDENT_KEY
from hintlens.session import materialize

_MAX_DURATION_SECONDS = UNDER_AN_HOUR[1]

_FEATURES = [
    "hinted",
    "ln(1 + steps)",
    "solved_already",
    "student_time",
    "student_pace",
    "pace IS NULL",
    "coalesce(pace - student_pace, 0)",
]


def _build_outcome_features(log: DataFrame) -> DataFrame:
    """Return outcomes under an hour, with each episode's ``steps`` and ``pace`` up to its anchor."""
    first_value_specs = {
        f"{event_type}_{field}": (field, f"is_{event_type}")
        for event_type in ("hint", "wrong", "correct")
        for field in ("seq", "ts")
    }
    anchor_seq = "coalesce(hint_seq, wrong_seq)"
    episode_columns = alias_expressions(
        hinted="hint_seq IS NOT NULL",
        anchor_ts="coalesce(hint_ts, wrong_ts)",
        solved_already=f"correct_seq <= {anchor_seq}",
    )
    outcomes = (
        events_with_first_values(log, "ts", **first_value_specs)
        .filter(f"correct_ts IS NOT NULL AND seq <= {anchor_seq}")
        .groupBy(*EPISODE_KEY, "correct_ts", *episode_columns)
        .agg(*alias_expressions(steps="count(*) - 1", start_ts="min(ts)"))
        .withColumn("duration_s", elapsed_seconds("anchor_ts", "correct_ts"))
        .withColumn("lead_s", elapsed_seconds("start_ts", "anchor_ts"))
    )
    pace_sql = f"IF(steps > 0 AND lead_s <= {_MAX_DURATION_SECONDS}, log1p(lead_s / steps), NULL)"
    return filter_duration(outcomes).select(
        "*", *alias_expressions(log_time="log1p(duration_s)", pace=pace_sql)
    )


def predict_time_to_correct(
    log: DataFrame, model_dir: str, last_training_week: int = LAST_TRAINING_WEEK
) -> DataFrame:
    """Train and save ``solve_time_model`` in ``model_dir``, then reload it and score later weeks."""
    train_filter = f"week_no <= {int(last_training_week)}"
    outcomes = materialize(_build_outcome_features(log))
    measures = {"time": ("log_time", "1"), "pace": ("pace", "int(pace IS NOT NULL)")}
    student_means = GroupMeans(
        outcomes.filter(train_filter), STUDENT_KEY, "student", measures
    )
    features_df = student_means.attach(outcomes, leave_out=train_filter)

    fitted_model = fit_linear(features_df.filter(train_filter), _FEATURES, "log_time")
    model = save_and_load(fitted_model, model_dir, "solve_time_model")

    predictions = with_prediction(
        features_df.filter(f"NOT {train_filter}"), model, _FEATURES, "predicted"
    )
    seconds_sql = f"least(greatest(expm1(predicted), 0D), {_MAX_DURATION_SECONDS}D)"
    return predictions.select(
        *EPISODE_KEY,
        "hinted",
        "duration_s",
        *alias_expressions(predicted_s=seconds_sql),
    )
