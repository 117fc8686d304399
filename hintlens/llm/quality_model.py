"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), which makes the fit
linear. Each partition sums the normal equations of its rows and Spark merges the partial sums, so
the system to solve has a fixed size however many rows are labelled. Isotonic regression then maps
ridge scores to probabilities. It is fitted to leave-one-out scores, so no holdout set is needed.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, greatest, least, lit

from hintlens.llm.batches import map_texts
from hintlens.session import materialize, materialize_with_metrics

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "repeated_word_share",
    "top_word_share",
    "repeated_line_share",
    "capital_share",
    "digit_share",
    "stop_share",
    "symbol_share",
)
# Byte classes counted by the last four statistics.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "".join(char for char in string.punctuation if char not in ".,"),
)
_IN_CLASS = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES] for byte in range(256)], float
)
# Smoothing term added to the denominator of byte ratios, to avoid extreme values for short texts.
_PRIOR_BYTES = 40

# Ridge scores are grouped into bins of this width before the isotonic fit.
CALIBRATION_STEP = 0.002


def text_statistics(text: Column | str) -> Column:
    """Compute the ``STATISTICS`` array over the full text. All are 0 for a null or empty text."""
    return map_texts(text, lambda: _compute_batch_statistics, "ARRAY<DOUBLE>")


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    rows = map(_compute_statistics, texts.cast(pa.large_binary()).to_pylist())
    return pa.array(rows, pa.list_(pa.float64()))


def _compute_statistics(text: bytes) -> list[float]:
    word_counts = Counter(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words = word_counts.total()
    line_bytes = sum(map(len, lines))
    class_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _IN_CLASS
    return [
        math.log1p(n_words),
        math.log1p(line_bytes / max(n_words, 1)),
        math.log1p(n_words / max(len(lines), 1)),
        (n_words - len(word_counts)) / max(n_words, 1),
        (max(word_counts.values(), default=1) - 1) / max(n_words, 1),
        (line_bytes - sum(map(len, set(lines)))) / max(line_bytes, 1),
        *(class_counts / (len(text) + _PRIOR_BYTES)).tolist(),
    ]


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel on standardized statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, n_features: int, seed: int
    ):
        """Sample ``n_features`` features for a kernel with per-statistic ``bandwidths``."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(centre), n_features // 2)
        )
        return cls(centre, samples / bandwidths[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        points = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        angles = (points - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a calibration curve mapping ``knots`` to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of label 1 from :func:`text_statistics`.

        Never returns null and does not shuffle.
        """
        return arrow_udf(lambda values: self._chance(values), "double")(statistics)

    def score_text(self, text: Column | str) -> Column:
        """Predict the probability of label 1 directly from the full text."""
        return map_texts(
            text,
            lambda: lambda texts: self._chance(_compute_batch_statistics(texts)),
            "double",
        )

    def _chance(self, statistics: pa.Array) -> pa.Array:
        ridge_scores = self.features(statistics) @ self.weights
        return pa.array(np.interp(ridge_scores, self.knots, self.chances).clip(0, 1))


def with_labels(doc_stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``statistics`` with ``labels`` on ``doc_id``, adding ``quality`` as ``label``.

    A document with several labels gets their mean.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    return doc_stats.select("doc_id", "statistics").join(
        materialize(mean_labels), "doc_id"
    )


def fit_quality(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to ``statistics`` and ``label`` (0 to 1), dropping rows where either is null.

    ``bandwidth`` is the kernel's width in standard deviations. Rows are not deduplicated. If all
    labels are equal, every text scores that label; if there are no labels, every text scores 1.
    """
    indices = range(len(STATISTICS))
    examples, summary = materialize_with_metrics(
        examples.select("statistics", col("label").cast("double")).dropna(),
        rate="avg(label)",
        **{f"mean{i}": f"coalesce(avg(statistics[{i}]), 0)" for i in indices},
        **{
            f"spread{i}": f"greatest(stddev_pop(statistics[{i}]), 0.02)"
            for i in indices
        },
    )
    means, stddevs = np.array(
        [[summary[f"mean{i}"], summary[f"spread{i}"]] for i in indices]
    ).T
    features = FourierFeatures.draw(means, bandwidth * stddevs, n_features, seed)
    if summary["rate"] is None:
        return QualityModel(features, np.zeros(features.size), np.zeros(1), np.ones(1))

    examples = examples.withColumn("target", col("label") - summary["rate"])
    gram, moments = _normal_equations(examples, features)
    # The LU routine behind linalg.inv can deadlock in OpenBLAS once the process has forked a JVM.
    inverse = np.linalg.pinv(gram + penalty * np.eye(features.size), hermitian=True)
    weights = inverse @ moments

    def score_leave_one_out(statistics: pa.Array, target: pa.Array) -> pa.Array:
        design_matrix = features(statistics)
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        return pa.array(
            (design_matrix @ weights - leverage * target.to_numpy()) / (1 - leverage)
        )

    return QualityModel(features, weights, *_calibrate(examples, score_leave_one_out))


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y from per-partition sums, shuffled and merged by matrix row."""
    size = features.size
    schema = "position BIGINT, sums ARRAY<DOUBLE>"

    def to_record_batch(sums: np.ndarray) -> pa.RecordBatch:
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        values = pa.array(list(sums[nonzero_rows]), pa.list_(pa.float64()))
        return pa.record_batch({"position": nonzero_rows, "sums": values})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            design_matrix = features(batch["statistics"])
            sums += design_matrix.T @ np.column_stack(
                [design_matrix, batch["target"].to_numpy()]
            )
        yield to_record_batch(sums)

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            values = batch["sums"].flatten().to_numpy().reshape(-1, size + 1)
            np.add.at(sums, batch["position"].to_numpy(), values)
        return sums

    partial_sums = examples.mapInArrow(sum_partition, schema).repartition("position")
    totals = partial_sums.mapInArrow(
        lambda batches: iter([to_record_batch(merge_sums(batches))]), schema
    )
    sums = merge_sums(totals.toArrow().to_batches())
    return sums[:, :-1], sums[:, -1]


def _calibrate(
    examples: DataFrame, score_leave_one_out: Callable
) -> tuple[np.ndarray, np.ndarray]:
    ridge_score = arrow_udf(score_leave_one_out, "double")("statistics", "target")
    # Targets lie in [-1, 1]. Clamp scores far outside that range to bound the number of bins.
    bin_index = F.round(
        least(greatest(ridge_score, lit(-2)), lit(2)) / CALIBRATION_STEP
    )
    bins = examples.select(bin_index.alias("step"), "label").groupBy("step")
    bin_stats = np.array(sorted(bins.agg(F.sum("label"), count("*")).collect()))
    return fit_isotonic_curve(
        bin_stats[:, 0] * CALIBRATION_STEP, bin_stats[:, 1], bin_stats[:, 2]
    )


def fit_isotonic_curve(
    points: np.ndarray, sums: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to ``sums / counts`` at sorted ``points``.

    Uses the pool adjacent violators algorithm (PAVA).
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(points))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_sums, pool_counts, n_points = np.array(pools).T
    return points, np.repeat(pool_sums / pool_counts, n_points.astype(int))
