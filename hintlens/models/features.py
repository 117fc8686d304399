"""Feature engineering and training helpers shared by several models."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hintlens.functions.columns import alias_expressions
from hintlens.operators.skew import LookupTable
from hintlens.session import materialize

# Models train on homework weeks up to and including this one, and predict the later ones.
LAST_TRAINING_WEEK = 6

# Splits students into two folds, to cross-validate models that have no later weeks to use as a
# test set.
STUDENT_HALF = "(xxhash64(student_id, username) < 0)"

# Pseudo-count used to shrink a group's mean towards the global mean.
PRIOR_WEIGHT = 4

_REGULARIZATION = 1e-4
_TOLERANCE = 1e-3

# A measure is a pair of SQL expressions: a row's total, and its number of observations.
Measures = Mapping[str, tuple[str, str]]

Model = GeneralizedLinearRegressionModel


def logit(probability: str) -> str:
    """Return SQL for the log odds of a probability, clipped to keep the result finite."""
    clipped = f"least(greatest({probability}, 0.001D), 0.999D)"
    return f"ln({clipped} / (1 - {clipped}))"


class GroupMeans:
    """Smoothed means of episode measures, grouped by student or by question."""

    def __init__(
        self, episodes: DataFrame, keys: Sequence[str], prefix: str, measures: Measures
    ):
        self._prefix, self._measures = prefix, measures
        sums, global_means = {}, {}
        for name, (total, count) in measures.items():
            sums[f"_total_{name}"] = f"double(sum({total}))"
            sums[f"_count_{name}"] = f"double(sum({count}))"
            global_means[name] = (
                f"coalesce(try_divide(sum(_total_{name}), sum(_count_{name})), 0.5D)"
            )
        self._groups = LookupTable(
            episodes.groupBy(*keys).agg(*alias_expressions(**sums)), keys
        )
        self._overall = self._groups.table.agg(
            *alias_expressions(**global_means)
        ).first()

    def attach(self, df: DataFrame, leave_out: str | None = None) -> DataFrame:
        """Add ``PREFIX_MEASURE`` columns. An unseen group gets the global mean.

        The SQL predicate ``leave_out`` identifies rows that contributed to the means. They get
        leave-one-out means, so that an episode's outcome does not leak into its own features.
        """
        means = {}
        for name, (row_total, row_count) in self._measures.items():
            total = (
                f"coalesce(_total_{name}, 0) + {PRIOR_WEIGHT * self._overall[name]!r}D"
            )
            count = f"coalesce(_count_{name}, 0) + {PRIOR_WEIGHT}"
            if leave_out:
                total += f" - IF({leave_out}, coalesce({row_total}, 0), 0)"
                count += f" - IF({leave_out}, {row_count}, 0)"
            means[f"{self._prefix}_{name}"] = f"({total}) / ({count})"
        return self._groups.join_to(df, "left").select(
            *df.columns, *alias_expressions(**means)
        )


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column built from SQL expressions."""
    values = ", ".join(f"double({feature})" for feature in features)
    return df.withColumn("features", array_to_vector(expr(f"array({values})")))


def _fit(
    df: DataFrame, features: Sequence[str], family: str, label: str, weight: str
) -> Model:
    """Fit a GLM by iteratively reweighted least squares, which needs only a few passes."""
    examples = with_features(df.filter(f"{weight} > 0"), features).select(
        "features",
        *alias_expressions(label=f"double({label})", weight=f"double({weight})"),
    )
    # Add two examples with near-zero weight, so a fit exists even for no data or a single label.
    prior = df.sparkSession.range(0, 2, 1, 1).select(
        *alias_expressions(label="double(id)", weight="0.001D")
    )
    examples = materialize(
        examples.unionByName(with_features(prior, ["0"] * len(features)))
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_REGULARIZATION, tol=_TOLERANCE
    )
    return regression.fit(examples)


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> Model:
    """Fit a ridge regression that predicts the SQL expression ``label``."""
    return _fit(df, features, "gaussian", label, weight="1")


def fit_logistic(
    df: DataFrame, features: Sequence[str], successes: str, trials: str
) -> Model:
    """Fit a logistic regression on rows that each aggregate ``trials`` with identical features."""
    return _fit(df, features, "binomial", f"{successes} / {trials}", weight=trials)


def save_and_load(model: Model, folder: str, name: str) -> Model:
    """Overwrite the saved model ``name``, then reload it as any other job would."""
    model.write().overwrite().save(f"{folder}/{name}")
    return Model.load(f"{folder}/{name}")


def with_prediction(
    df: DataFrame, model: Model, features: Sequence[str], name: str
) -> DataFrame:
    """Add the model's predicted value or probability as the column ``name``."""
    scored = model.transform(with_features(df, features))
    return scored.select(*df.columns, col("prediction").alias(name))
