"""Estimates how many attempts a hint saves each student on each question.

A *retry* is a graded try after a wrong one, up to the first success. One model estimates the
probability that a retry succeeds after a hint, another the probability before any hint; the
expected number of retries is the reciprocal. Modelling retries avoids two biases of comparing whole
episodes: long episodes are more likely to receive a hint, and abandoned ones would be excluded.

The estimate is causal only if hint assignment is random conditional on the student and question.
"""

from pyspark.sql import DataFrame

from hintlens.functions.columns import alias_expressions
from hintlens.functions.marks import CORRECT_TRY, GRADED_TRY
from hintlens.models.features import (
    STUDENT_HALF,
    GroupMeans,
    fit_logistic,
    logit,
    with_prediction,
)
from hintlens.operators.events import events_with_first_values
from hintlens.schema import EPISODE_KEY, QUESTION_KEY, STUDENT_KEY
from hintlens.session import materialize

BANDS = 5

_ARMS = {
    "with_hint": "seq > hint_seq",
    "without_hint": "(hint_seq IS NULL OR seq < hint_seq)",
}
_MEASURES = {
    "opening": ("opened_well", "1"),
    **{arm: (f"solved_{arm}", f"retries_{arm}") for arm in _ARMS},
}
_FEATURES = [
    logit(f"{group}_{name}") for group in ("student", "question") for name in _MEASURES
]


def _count_retries(log: DataFrame) -> DataFrame:
    """Count retries and successes, with and without a hint, for each episode with a graded try."""
    tries = events_with_first_values(
        log,
        where=GRADED_TRY,
        opening_seq=("seq", GRADED_TRY),
        solved_seq=("seq", CORRECT_TRY),
        hint_seq=("seq", "is_hint"),
    ).filter("solved_seq IS NULL OR seq <= solved_seq")
    count_exprs = {"opened_well": "count_if(seq = opening_seq AND seq = solved_seq)"}
    for arm, in_arm in _ARMS.items():
        count_exprs[f"retries_{arm}"] = f"count_if(seq > opening_seq AND {in_arm})"
        count_exprs[f"solved_{arm}"] = (
            f"count_if(seq > opening_seq AND {in_arm} AND seq = solved_seq)"
        )
    return tries.groupBy(
        *EPISODE_KEY, *alias_expressions(hinted="hint_seq IS NOT NULL")
    ).agg(*alias_expressions(**count_exprs))


def _build_episode_features(log: DataFrame) -> DataFrame:
    episodes = features_df = materialize(_count_retries(log))
    for prefix, keys in (("student", STUDENT_KEY), ("question", QUESTION_KEY)):
        means = GroupMeans(episodes, keys, prefix, _MEASURES)
        features_df = means.attach(features_df, leave_out="true")
    return materialize(features_df)


def _fit_and_score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit both models on ``train_df`` and add their expected attempts to ``scoring_df``."""
    for arm in _ARMS:
        model = fit_logistic(train_df, _FEATURES, f"solved_{arm}", f"retries_{arm}")
        scoring_df = with_prediction(scoring_df, model, _FEATURES, f"chance_{arm}")
    expected_attempts = {
        f"attempts_{arm}": f"try_divide(1, chance_{arm})" for arm in _ARMS
    }
    return scoring_df.select("*", *alias_expressions(**expected_attempts)).selectExpr(
        "*", "attempts_without_hint - attempts_with_hint AS attempts_saved"
    )


def hint_uplift(log: DataFrame) -> DataFrame:
    """Estimate each episode's expected retries after a wrong try, with and without a hint.

    ``attempts_saved`` is their difference. An episode's own events are excluded from its features.
    Estimates are not clipped, and are null where the predicted success probability is zero.
    """
    episodes = _build_episode_features(log)
    return _fit_and_score(episodes, episodes).select(
        *EPISODE_KEY,
        "hinted",
        "attempts_with_hint",
        "attempts_without_hint",
        "attempts_saved",
    )


def _observed_uplift_sql(successes_template: str) -> str:
    """Return SQL for a group's retries per success without a hint, minus those with a hint."""
    with_hint, without_hint = (
        f"try_divide(sum(retries_{arm}), sum({successes_template.format(arm=arm)}))"
        for arm in _ARMS
    )
    return f"{without_hint} - {with_hint}"


def hint_uplift_calibration(log: DataFrame, num_bands: int = BANDS) -> DataFrame:
    """Compare predicted and observed uplift on held-out students.

    Students are split into two folds, each scored by models fitted on the other, and episodes are
    bucketed into ``num_bands`` quantiles of predicted uplift. If targeting works, ``observed_saved``
    (the difference in retries per success) increases with the band. It also reflects selection bias
    in who received hints, so compare its level with ``modelled_saved``, the difference the models
    predict for the same retries.
    """
    episodes = _build_episode_features(log)
    fold_a = episodes.filter(STUDENT_HALF)
    fold_b = episodes.filter(f"NOT {STUDENT_HALF}")
    held_out = _fit_and_score(fold_a, fold_b).unionByName(
        _fit_and_score(fold_b, fold_a)
    )
    edges = held_out.approxQuantile(
        "attempts_saved", [n / num_bands for n in range(1, num_bands)], 0.001
    )
    band_sql = " + ".join(
        ["1", *(f"int(attempts_saved > {edge!r}D)" for edge in edges)]
    )
    return held_out.groupBy(*alias_expressions(band=band_sql)).agg(
        *alias_expressions(
            episodes="count(*)",
            predicted_saved="avg(attempts_saved)",
            modelled_saved=_observed_uplift_sql("retries_{arm} * chance_{arm}"),
            observed_saved=_observed_uplift_sql("solved_{arm}"),
        )
    )
