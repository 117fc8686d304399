"""Segments students with k-means on their success, persistence and hint usage rates."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hintlens.functions.columns import let, alias_expressions
from hintlens.models.features import with_features
from hintlens.operators.profiles import RATES, graded_episodes
from hintlens.schema import STUDENT_KEY
from hintlens.session import materialize

SEGMENTS = 4

# k-means only finds a local optimum, so run several initializations and keep the lowest cost.
STARTS = 2
MAX_STEPS = 100

Centroids = list[tuple[float, ...]]


def _fit_centroids(points: DataFrame, num_segments: int, seed: int) -> Centroids:
    sample = points.select(*RATES).take(num_segments + 1)
    if len(sample) <= num_segments:
        return [tuple(point) for point in sample]
    features_df = with_features(points, list(RATES))
    models = [
        KMeans(
            k=num_segments, weightCol="count", seed=seed + run, maxIter=MAX_STEPS
        ).fit(features_df)
        for run in range(STARTS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid.tolist()) for centroid in best_model.clusterCenters()]
    # MLlib may initialize fewer centroids than requested, or leave a cluster empty.
    for _ in range(MAX_STEPS):
        if len(means := _update_centroids(points, centroids)) == num_segments:
            return centroids
        farthest = points.orderBy(
            expr(f"array_min({_squared_distances_sql(means)})").desc(), *RATES
        )
        centroids = [*means, tuple(farthest.select(*RATES).first())]
    raise RuntimeError(f"no {num_segments} segments were found in {MAX_STEPS} steps")


def _squared_distances_sql(centroids: Centroids) -> str:
    distances_sql = ", ".join(
        " + ".join(
            f"pow({rate} - {value!r}D, 2)" for rate, value in zip(RATES, centroid)
        )
        for centroid in sorted(centroids)
    )
    return f"CAST(array({distances_sql}) AS array<double>)"


def _nearest_centroid_sql(centroids: Centroids) -> str:
    argmin_sql = "int(array_position(distances, array_min(distances)) - 1)"
    return let(argmin_sql, distances=_squared_distances_sql(centroids))


def _update_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Return the weighted mean of the points nearest each centroid, omitting empty clusters."""
    mean_exprs = {rate: f"sum({rate} * count) / sum(count)" for rate in RATES}
    means_df = points.groupBy(
        *alias_expressions(segment=_nearest_centroid_sql(centroids))
    ).agg(*alias_expressions(**mean_exprs))
    return [tuple(mean) for mean in means_df.drop("segment").collect()]


def student_segments(
    log: DataFrame, num_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each student's three rates and k-means ``segment``.

    Segments are numbered by ascending first-try rate. Many students have the same rates, so the
    model is fitted on distinct points weighted by their count.
    """
    student_rates = materialize(
        graded_episodes(log).groupBy(*STUDENT_KEY).agg(*alias_expressions(**RATES))
    )
    centroids = _fit_centroids(
        materialize(student_rates.groupBy(*RATES).count()), num_segments, seed
    )
    return student_rates.select(
        "*", *alias_expressions(segment=_nearest_centroid_sql(centroids))
    )
