"""Predict at purchase time which orders will miss their estimated delivery date."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.calendar import day_of
from weirhouse.functions.columns import sum_or_zero
from weirhouse.operators.frames import min_per_key
from weirhouse.operators.skew import lookup_join
from weirhouse.reports.fulfillment import days_late
from weirhouse.shop import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_DATE,
    PURCHASED_AT,
    ShopDataset,
)
from weirhouse.sources.workspace import materialize, materialized, temporary_folder

# All features are available at purchase time.
FEATURES = ["log_promised_days", "purchase_month", "customer_state"]
# L2 regularization strength. Keeps states with few orders close to the overall late rate.
PRIOR_PRECISION = 3.0
NUM_HASHED_FEATURES = 4096


def build_delivery_examples(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build `FEATURES` and the `is_late` label for orders with a unique ID and a known outcome."""
    time_columns = [PURCHASED_AT, ESTIMATED_DELIVERY_DATE, DELIVERED_AT]
    valid_orders = (
        orders.groupBy("order_id")
        .agg(
            F.count("*").alias("rows"),
            *(F.min(c).alias(c) for c in ["customer_id", *time_columns]),
        )
        .filter(F.col("rows") == 1)
        .dropna(subset=time_columns)
    )
    customer_states = min_per_key(customers, "customer_id", "customer_state")
    promised_days = F.greatest(
        F.date_diff(day_of(ESTIMATED_DELIVERY_DATE), day_of(PURCHASED_AT)), F.lit(0)
    )
    return lookup_join(
        valid_orders, customer_states, "customer_id", measured_on=orders
    ).select(
        "order_id",
        day_of(PURCHASED_AT).alias("purchase_date"),
        # Log-transform so decades-long lead times from bad purchase dates do not dominate the fit.
        F.log1p(promised_days).alias("log_promised_days"),
        F.month(day_of(PURCHASED_AT)).cast("string").alias("purchase_month"),
        "customer_state",
        (days_late() > 0).alias("is_late"),
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Return a serializable copy of the model without its training summary.

    A fitted model references the session through its training summary, and a session with observed
    metrics cannot be serialized. Saving and reloading keeps the coefficients and drops the summary.
    """
    with temporary_folder(spark, "model") as folder:
        model.write().session(spark).save(folder.uri)
        return LogisticRegressionModel.read().session(spark).load(folder.uri)


def predict_late(training: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `risk`, the probability of late delivery, to `orders` using logistic regression.

    Identical examples are aggregated into weighted rows, so each training iteration scans a small
    table instead of the order history. If either class is missing, the risk is a constant base rate.
    """
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    label = F.col("is_late").cast("int").alias("label")
    with materialized(training.groupBy(*FEATURES, label).count()) as weighted:
        totals = sum_or_zero("count"), sum_or_zero(F.col("count") * F.col("label"))
        [(num_examples, num_late)] = weighted.agg(*totals).collect()
        if num_late in (0, num_examples):
            return orders.withColumn("risk", F.lit((num_late + 1) / (num_examples + 2)))
        regression = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_PRECISION / num_examples,
            standardization=False,
            tol=1e-4,
        )
        model = _strip_training_summary(
            weighted.sparkSession, regression.fit(hasher.transform(weighted))
        )
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(hasher.transform(orders)).select(*orders.columns, risk)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, learn_before: date = date(2018, 7, 1)
) -> DataFrame:
    """Train on orders before `learn_before` and return the risk and actual outcome for the rest."""
    shop = ShopDataset(spark, data_dir)
    examples = materialize(build_delivery_examples(shop["orders"], shop["customers"]))
    is_training = F.col("purchase_date") < learn_before
    scored = predict_late(examples.filter(is_training), examples.filter(~is_training))
    return scored.select("order_id", "is_late", "risk")
