"""Predict a product's category from its weight and dimensions using Gaussian naive Bayes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weirhouse.shop import ShopDataset
from weirhouse.sources.workspace import materialize

FEATURE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
# Pseudo-count that shrinks each category's variance toward the pooled within-category variance.
PRIOR_PRODUCTS = 3
MIN_VARIANCE = 1e-4
# The model is sent to every task in chunks of about this many categories, roughly 50 KB per chunk.
CATEGORIES_PER_PASS = 500


def extract_product_features(products: DataFrame) -> DataFrame:
    """Return each product's `known_category` and log features. Non-positive inputs become null."""
    log_features = (F.ln(F.max(name)).alias(name) for name in FEATURE_COLUMNS)
    known_category = F.min("product_category_name").alias("known_category")
    return products.groupBy("product_id").agg(known_category, *log_features)


def _compute_category_moments(features: DataFrame) -> DataFrame:
    """Compute each category's size and per-feature count, mean and sum of squared deviations."""

    def aggregate_features(aggregate: Callable[[str], Column]) -> Column:
        return F.array(
            *(F.coalesce(aggregate(name), F.lit(0.0)) for name in FEATURE_COLUMNS)
        )

    labeled = features.dropna(subset="known_category")
    return labeled.groupBy("known_category").agg(
        F.count("*").alias("size"),
        aggregate_features(F.count).alias("counts"),
        aggregate_features(F.avg).alias("means"),
        aggregate_features(lambda name: F.var_pop(name) * F.count(name)).alias(
            "squares"
        ),
    )


def _compute_pooled_stats(moments: DataFrame) -> Row:
    """Return the category count and each feature's overall mean and pooled variance."""

    def pool_totals(category_total: Callable[[int], Column]) -> Column:
        feature_indices = range(len(FEATURE_COLUMNS))
        averages = (
            F.try_divide(F.sum(category_total(i)), F.sum(moments.counts[i]))
            for i in feature_indices
        )
        return F.array(*(F.coalesce(average, F.lit(0.0)) for average in averages))

    return moments.agg(
        F.count("*").alias("categories"),
        pool_totals(lambda i: moments.means[i] * moments.counts[i]).alias("means"),
        pool_totals(lambda i: moments.squares[i]).alias("variances"),
    ).first()


def _most_likely_category(category_moments: Sequence[Row], pooled_stats: Row) -> Column:
    """Return a (misfit, category) struct for the most likely of the given categories.

    `misfit` is twice the negative log-likelihood. Missing features are ignored, so a product with
    no features is assigned the most frequent category.
    """
    names, sizes, counts, means, sum_squares = map(
        np.array, zip(*sorted(category_moments))
    )
    means = np.where(counts > 0, means, pooled_stats.means)
    prior_sum_squares = PRIOR_PRODUCTS * np.array(pooled_stats.variances)
    variances = (sum_squares + prior_sum_squares) / (
        counts + PRIOR_PRODUCTS
    ) + MIN_VARIANCE

    @F.arrow_udf("misfit double, category string")
    def predict_batch(*features: pa.Array) -> pa.Array:
        loss = np.tile(-2 * np.log(sizes), (len(features[0]), 1))
        for values, mean, variance in zip(features, means.T, variances.T):
            deviations = values.to_numpy(zero_copy_only=False)[:, None] - mean
            loss += np.nan_to_num(deviations**2 / variance + np.log(variance))
        best = [loss.min(axis=1), pa.array(names).take(loss.argmin(axis=1))]
        return pa.StructArray.from_arrays(best, ["misfit", "category"])

    return predict_batch(*FEATURE_COLUMNS)


def predict_categories(
    training: DataFrame,
    features: DataFrame,
    categories_per_pass: int = CATEGORIES_PER_PASS,
) -> DataFrame:
    """Add `predicted_category`, the most likely of the categories in `training`.

    Catalogs with many categories are scored in multiple passes, each keeping the best prediction
    so far. This bounds how much of the model is collected and sent to tasks at once.
    """
    moments = materialize(_compute_category_moments(training))
    pooled_stats = _compute_pooled_stats(moments)
    num_passes = ceil(pooled_stats.categories / categories_per_pass)
    scored = features.withColumn(
        "best", F.lit(None).cast("struct<misfit double, category string>")
    )
    for pass_index in range(num_passes):
        if chunk := moments.filter(
            F.pmod(F.xxhash64("known_category"), num_passes) == pass_index
        ).collect():
            previous = materialize(scored) if pass_index else scored
            scored = previous.withColumn(
                "best", F.least("best", _most_likely_category(chunk, pooled_stats))
            )
    return scored.withColumn("predicted_category", F.col("best.category")).drop("best")


def impute_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories. A known category that differs from the prediction may be wrong."""
    features = materialize(
        extract_product_features(ShopDataset(spark, data_dir)["products"])
    )
    return predict_categories(features, features).select(
        "product_id",
        "known_category",
        "predicted_category",
        F.coalesce("known_category", "predicted_category").alias("final_category"),
    )
