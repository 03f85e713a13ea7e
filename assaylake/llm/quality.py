"""Score document quality with a model trained on labelled examples.

The model is kernel ridge regression on the output of ``compute_text_statistics``, with random
Fourier features approximating a Gaussian kernel (Rahimi and Recht, "Random features for
large-scale kernel machines", 2007). Each partition computes its part of the normal equations, and
only their sum is collected to the driver. Isotonic regression then calibrates the ridge scores to
probabilities. It is fitted to leave-one-out scores, which ridge regression gives in closed form,
so no held-out calibration set is needed.

There is no intercept, so out-of-distribution text scores low rather than average.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    stddev_pop,
    xxhash64,
)

from assaylake.llm.text_statistics import STATISTICS, compute_text_statistics
from assaylake.llm.words import make_text_udf
from assaylake.scratch import Staged

_PRIOR_SCORE = 0.5
# Floor on the scale, so that standardisation does not amplify near-constant statistics.
_MIN_SCALE = 0.1
# Ridge regression targets are 0 and 1. Scores are calibrated on a grid with this range and step.
_SCORE_RANGE, _SCORE_STEP = (-1.0, 2.0), 0.002
_BATCH_SIZE = 2048


@dataclass(frozen=True)
class FourierFeatures:
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, n_features: int, seed: int) -> "FourierFeatures":
        """Sample features whose dot product approximates ``exp(-|(x - y) / scales|^2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scales), n_features)) / scales[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge model ``features @ weights``, calibrated by interpolating ``levels`` over ``knots``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, chunk: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(chunk)
        batches = np.array_split(statistics, len(statistics) // _BATCH_SIZE + 1)
        raw_scores = np.concatenate(
            [self.features(batch) @ self.weights for batch in batches]
        )
        return pa.array(np.interp(raw_scores, self.knots, self.levels).round(6))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 250_000,
    n_features: int = 512,
    bandwidth: float = 2.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the texts of at most ``max_labels`` ids that have a ``quality`` in ``labels``.

    The ids are sampled by hash and broadcast, so no text is shuffled. The kernel's ``bandwidth``
    is in standard deviations per statistic. Null ids and labels other than 0 and 1 are ignored.
    Multiple labels for one id are averaged, and duplicate rows count once. With no training
    examples, every text scores 0.5.
    """
    valid = labels.filter(
        col("doc_id").isNotNull() & col("quality").cast("double").isin(0, 1)
    )
    averaged = valid.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    sampled = averaged.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_labels
    )
    stats_udf = make_text_udf(
        lambda chunk: _to_list_array(compute_text_statistics(chunk)), "array<double>"
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    doc_stats = labelled.select(
        "doc_id", "label", stats_udf(col("text")).alias("statistics")
    )
    stddevs = array(*(stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS))))

    with Staged(doc_stats.distinct(), spreads=stddevs) as examples:
        scales = np.array(
            [max(stddev or 0, _MIN_SCALE) for stddev in examples.stats["spreads"]]
        )
        features = FourierFeatures.draw(
            scales * bandwidth * np.sqrt(len(scales)), n_features, seed
        )
        if not examples.n_rows:
            prior = np.array([_PRIOR_SCORE])
            return QualityModel(features, np.zeros(n_features), prior, prior)
        gram, moments = _build_normal_equations(examples.rows, features)
        # Avoid ``inv``: some OpenBLAS builds deadlock in it once the process has forked the JVM.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
        weights = inverse @ moments
        knots, levels = _calibrate(examples.rows, features, weights, inverse)
    return QualityModel(features, weights, knots, levels)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, based only on the full text.

    Null is treated as an empty string and scored normally. Identical texts get identical scores.
    """
    return docs.withColumn("score", make_text_udf(model.score, "double")(col("text")))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter to rows whose text scores at least ``min_score``, leaving them unchanged."""
    return docs.filter(make_text_udf(model.score, "double")(col("text")) >= min_score)


def fit_isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``sums / counts`` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    totals, sizes, widths = np.transpose(pools)
    return np.repeat(totals / sizes, widths.astype(int))


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_features = len(features.phases)
        system = np.zeros((n_features, n_features + 1))
        for feature_matrix, labels in _iter_example_batches(batches, features):
            system += feature_matrix.T @ np.column_stack([feature_matrix, labels])
        if system.any():
            yield pa.record_batch(
                {"equation": np.arange(n_features), "terms": _to_list_array(system)}
            )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        terms = _to_matrix(partial_sums["terms"].combine_chunks()).sum(
            axis=0, keepdims=True
        )
        return pa.table(
            {"equation": partial_sums["equation"][:1], "terms": _to_list_array(terms)}
        )

    schema = "equation long, terms array<double>"
    by_equation = examples.mapInArrow(sum_partition, schema).groupBy("equation")
    summed = (
        by_equation.applyInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("equation")
    )
    system = _to_matrix(summed["terms"].combine_chunks())
    return system[:, :-1], system[:, -1]


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature_matrix, labels in _iter_example_batches(batches, features):
            leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
            scores = (feature_matrix @ weights - leverage * labels) / (1 - leverage)
            bins = np.round(scores.clip(*_SCORE_RANGE) / _SCORE_STEP).astype(np.int64)
            yield pa.record_batch({"step": bins, "label": labels})

    scored = examples.mapInArrow(score_leave_one_out, "step long, label double")
    bin_stats = scored.groupBy("step").agg(F.sum("label"), count("*")).collect()
    bins, sums, counts = np.array(sorted(bin_stats)).T
    return bins * _SCORE_STEP, fit_isotonic(sums, counts)


def _iter_example_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_SIZE):
            chunk = batch.slice(offset, _BATCH_SIZE)
            yield features(_to_matrix(chunk["statistics"])), chunk["label"].to_numpy()


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
