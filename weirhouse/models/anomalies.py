"""Detect anomalous orders by the Mahalanobis distance of their payment, price and freight totals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.money import cents
from weirhouse.operators.frames import union_all
from weirhouse.shop import ShopDataset
from weirhouse.sources.workspace import materialize

AMOUNT_COLUMNS = ("payment_value", "price", "freight_value")
# Squared distance corresponding to four standard deviations.
ANOMALY_THRESHOLD = 16
# Eigenvalues below this fraction of the largest are treated as floating-point noise.
SINGULAR_RATIO = 1e-12


def squared_mahalanobis(df: DataFrame, columns: Sequence[str]) -> Column:
    """Fit the mean and covariance in one pass and return the squared Mahalanobis distance column.

    The distance is null if the covariance matrix is singular.
    """
    covariances = F.array(
        *(F.covar_pop(left, right) for left in columns for right in columns)
    )
    [(means, cov_values)] = df.agg(F.array(*map(F.avg, columns)), covariances).collect()
    if None in means:
        return F.lit(None).cast("double")
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(cov_values, (len(columns), len(columns)))
    )
    if eigenvalues[0] <= eigenvalues[-1] * SINGULAR_RATIO:
        return F.lit(None).cast("double")
    centered = [F.col(name) - mean for name, mean in zip(columns, means)]
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
    return sum(
        sum(x * weight for x, weight in zip(centered, axis)) ** 2 for axis in whitening
    )


def score_orders(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Compute anomaly scores from log-transformed totals for orders with both payments and items."""
    payment_amount, *item_amounts = (cents(name).alias(name) for name in AMOUNT_COLUMNS)
    order_totals = (
        union_all(
            [
                payments.select("order_id", payment_amount),
                items.select("order_id", *item_amounts),
            ]
        )
        .groupBy("order_id")
        .agg(*(F.sum(name).alias(name) for name in AMOUNT_COLUMNS))
        .dropna()
    )
    log_amounts = {
        name: F.log1p(F.greatest(name, F.lit(0)) / 100) for name in AMOUNT_COLUMNS
    }
    features = materialize(order_totals.withColumns(log_amounts))
    scored = features.select(
        "order_id", squared_mahalanobis(features, AMOUNT_COLUMNS).alias("anomaly_score")
    )
    return scored.withColumn("is_anomaly", F.col("anomaly_score") > ANOMALY_THRESHOLD)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score and whether it exceeds the anomaly threshold."""
    shop = ShopDataset(spark, data_dir)
    return score_orders(shop["payments"], shop["order_items"])
