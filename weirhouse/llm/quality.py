"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007). Fitting needs only the normal equations, which are accumulated
per partition, so it uses all labelled rows while collecting a fixed amount of data to the driver.
Keeping the equations per fold gives every row an out-of-fold score at no extra cost. The model is
calibrated by isotonic regression of the labels on those scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.bloom import BloomFilter
from weirhouse.llm.corpus import read_table
from weirhouse.llm.text_statistics import text_statistics
from weirhouse.llm.words import apply_text_udf
from weirhouse.sources.workspace import scratch_store

FOURIER_FEATURES = 256
# Kernel bandwidth, as a multiple of a text's typical distance from the mean.
BANDWIDTH = 3.0
RIDGE = 0.01
NUM_FOLDS = 5
# Bin width for ridge scores during calibration. Bounds the number of rows collected to the driver.
SCORE_STEP = 0.002
MIN_FEATURE_SCALE = 0.01
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class FourierFeatureMap:
    """Features whose dot products approximate a Gaussian kernel of text statistics."""

    center: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, bandwidths: np.ndarray, num_features: int
    ) -> FourierFeatureMap:
        """Sample a feature map, with `bandwidths` as the kernel's standard deviation per statistic."""
        rng = np.random.default_rng(0)
        frequencies = rng.normal(size=(len(center), num_features)) / bandwidths[:, None]
        return cls(center, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Compute each row's features and append a constant 1 for the intercept."""
        cosines = np.cos((statistics - self.center) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Ridge scores at `knots` map to non-decreasing probabilities in `levels`."""

    features: FourierFeatureMap
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self) -> Column:
        """Predict the probability of label 1 using only the full `text`. Null is scored as empty text."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            ridge_scores = self.features(text_statistics(texts)) @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.levels).round(9))

        return apply_text_udf(predict_proba, "double")


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), -1)


def _fit_feature_map(examples: DataFrame, num_features: int) -> FourierFeatureMap:
    num_stats = text_statistics(pa.array([""])).shape[1]
    stat_cols = [F.col("statistics")[index] for index in range(num_stats)]
    moments = examples.agg(
        F.array(*map(F.avg, stat_cols)), F.array(*map(F.stddev_pop, stat_cols))
    ).first()
    center, stddev = np.nan_to_num(np.array(moments, float))
    bandwidths = BANDWIDTH * np.sqrt(num_stats) * np.maximum(stddev, MIN_FEATURE_SCALE)
    return FourierFeatureMap.draw(center, bandwidths, num_features)


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Build the augmented matrix [Z'Z | Z'y] for each fold, from its features Z and labels y."""
    shape = NUM_FOLDS, len(feature_map.phases) + 1, len(feature_map.phases) + 2

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [feature_map(_to_matrix(batch["statistics"])), batch["label"]]
            )
            for fold in range(NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "value": sums.flat[indices]})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), np.prod(shape)).reshape(
        shape
    )


def _solve_ridge(equations: np.ndarray, reg_param: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + reg_param * np.eye(len(equations)), equations[:, -1]
    )


def fit_isotonic_regression(
    means: Iterable[float], counts: Iterable[float]
) -> np.ndarray:
    """Fit the closest non-decreasing sequence to `means` using the pool adjacent violators algorithm."""
    pools = []
    for mean, count in zip(means, counts):
        total, size = mean * count, 1
        while pools and pools[-1][0] * count > total * pools[-1][1]:
            total, count, size = np.add(pools.pop(), (total, count, size))
        pools.append((total, count, size))
    return np.array(
        [total / count for total, count, size in pools for _ in range(int(size))]
    )


def _fit_calibration(
    examples: DataFrame, feature_map: FourierFeatureMap, weights_by_fold: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    @F.arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = (
            feature_map(_to_matrix(statistics)) * weights_by_fold[fold.to_numpy()]
        ).sum(axis=1)
        return pa.array(np.round(scores.clip(-1, 2) / SCORE_STEP) * SCORE_STEP)

    scored = examples.select(
        score_out_of_fold("statistics", "fold").alias("score"), "label"
    )
    bins = scored.groupBy("score").agg(F.avg("label"), F.count("*")).collect()
    knots, means, counts = zip(*sorted(bins or [(0.0, 0.5, 1)]))
    return np.array(knots), fit_isotonic_regression(means, counts)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_features: int = FOURIER_FEATURES,
    reg_param: float = RIDGE,
) -> QualityModel:
    """Train on all documents that have a `quality` of 0 or 1 in `labels`, joined on `doc_id`.

    Labels with a null id or quality are ignored, and multiple labels for one id are averaged.
    Duplicate documents count as separate examples. With no training examples, every text scores 0.5.
    """
    labels_by_id = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    with scratch_store(docs.sparkSession) as store:
        targets = store(labels_by_id.agg(F.avg("quality").alias("label")))
        candidates = (
            BloomFilter(targets.select("doc_id")).screen(docs, "doc_id").possible
        )
        doc_stats = candidates.select(
            "doc_id",
            apply_text_udf(_compute_statistics_array, "array<double>").alias(
                "statistics"
            ),
            # Assign duplicate texts to the same fold to prevent data leakage.
            F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).alias("fold"),
        )
        examples = store(doc_stats.join(targets, "doc_id").drop("doc_id"))
        feature_map = _fit_feature_map(examples, num_features)
        fold_equations = _build_normal_equations(examples, feature_map)
        total_equations = fold_equations.sum(axis=0)
        weights_by_fold = np.stack(
            [
                _solve_ridge(total_equations - held_out, reg_param)
                for held_out in fold_equations
            ]
        )
        knots, levels = _fit_calibration(examples, feature_map, weights_by_fold)
    return QualityModel(
        feature_map, _solve_ridge(total_equations, reg_param), knots, levels
    )


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids as the evaluation holdout. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Fit a model to the labelled rows, and keep the rows that score at least `min_score`."""
    return docs.filter(fit_quality_model(docs, labels).score() >= min_score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the holdout labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter(~is_held_out()))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
