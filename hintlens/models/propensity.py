"""Estimates the propensity to receive a hint, and weights episodes to make cohorts comparable.

Features are leave-one-out means over the *other* episodes of the same student and question.
"""

from pyspark.sql import DataFrame

from hintlens.functions.columns import alias_expressions
from hintlens.models.features import GroupMeans, fit_logistic, logit, with_prediction
from hintlens.operators.attempts import episode_status
from hintlens.schema import EPISODE_KEY, QUESTION_KEY, STUDENT_KEY
from hintlens.session import materialize

# Propensities are clipped to these bounds, which caps episode weights at 50.
PROPENSITY_BOUNDS = (0.02, 0.98)

_MEASURES = {
    "hint_rate": ("int(hinted)", "1"),
    "stuck_hint_rate": ("int(hinted)", "int(status != 'no_anchor')"),
    "counted_hint_rate": (
        "int(hinted AND status = 'counted')",
        "int(status = 'counted')",
    ),
}
_FEATURES = [
    logit(f"{group}_{name}") for group in ("student", "question") for name in _MEASURES
]


def hint_propensity_weights(log: DataFrame) -> DataFrame:
    """Return each counted episode with its hint propensity and inverse-probability weight."""
    episodes = materialize(
        episode_status(log).select(*EPISODE_KEY, "hinted", "attempts", "status")
    )
    counted = episodes.filter("status = 'counted'")
    for prefix, keys in (("student", STUDENT_KEY), ("question", QUESTION_KEY)):
        counted = GroupMeans(episodes, keys, prefix, _MEASURES).attach(
            counted, leave_out="true"
        )
    model = fit_logistic(counted, _FEATURES, successes="int(hinted)", trials="1")
    low, high = PROPENSITY_BOUNDS
    propensity = f"least(greatest(chance, {low}D), {high}D)"
    return (
        with_prediction(counted, model, _FEATURES, "chance")
        .select(
            *EPISODE_KEY,
            "hinted",
            "attempts",
            *alias_expressions(propensity=propensity),
        )
        .selectExpr("*", "1 / IF(hinted, propensity, 1 - propensity) AS weight")
    )


def weighted_attempt_summary(weighted_episodes: DataFrame) -> DataFrame:
    """Return each cohort's unweighted and weighted mean attempts, and its effective sample size."""
    return weighted_episodes.groupBy("hinted").agg(
        *alias_expressions(
            episodes="count(*)",
            mean_attempts="avg(attempts)",
            weighted_mean_attempts="sum(weight * attempts) / sum(weight)",
            effective_episodes="pow(sum(weight), 2) / sum(weight * weight)",
        )
    )
