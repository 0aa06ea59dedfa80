"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.plans.mart import shop_mart
from weirhouse.reports.buyers import recency_frequency_spend
from weirhouse.shop import BUYER_ID, ShopDataset

RFM_COLUMNS = ("recency_days", "order_count", "total_value")
# Fitting stops once no centroid moves further than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02


def segment_buyers(
    buyers: DataFrame, segment_count: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each buyer from `recency_frequency_spend` a k-means `segment`, numbered from 0.

    Features are log-transformed and standardized so that a few outliers do not dominate the
    clustering.
    """
    rfm = buyers.withColumn("total_value", F.col("spend_cents") / 100).select(
        BUYER_ID, *RFM_COLUMNS
    )
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    [stats] = rfm.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).collect()
    scaled_features = [
        (x - mean) / stddev for x, (mean, stddev) in zip(log_features, stats) if stddev
    ]
    if not scaled_features:
        return rfm.withColumn("segment", F.lit(0))
    vectorized = rfm.withColumn("features", array_to_vector(F.array(*scaled_features)))
    kmeans = KMeans(
        k=segment_count, seed=seed, tol=CONVERGENCE_TOLERANCE, predictionCol="segment"
    )
    return (
        kmeans.fit(vectorized.select("features")).transform(vectorized).drop("features")
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and spend, and assign them to one of five segments."""
    return segment_buyers(
        recency_frequency_spend(shop_mart(ShopDataset(spark, data_dir)))
    )
