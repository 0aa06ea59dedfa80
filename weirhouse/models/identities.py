"""Resolve buyer identities through shared accounts, since an account can have multiple buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.components import connected_components
from weirhouse.operators.skew import lookup_join
from weirhouse.shop import BUYER_ID, ShopDataset
from weirhouse.sources.workspace import materialize


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Assign each buyer an identity: the lowest buyer ID connected to it through shared accounts.

    The graph includes only buyers of shared accounts, each with an edge to the account's lowest
    buyer ID. Each account is attributed to that buyer, so it counts toward exactly one identity.
    """
    accounts = customers.select("customer_id", BUYER_ID)
    shared_accounts = materialize(
        accounts.groupBy("customer_id")
        .agg(F.min(BUYER_ID).alias("first_buyer"), F.max(BUYER_ID).alias("last_buyer"))
        .filter(F.col("first_buyer") != F.col("last_buyer"))
        .drop("last_buyer")
    )
    account_buyers = lookup_join(accounts, shared_accounts, "customer_id")
    is_first_buyer = F.coalesce("first_buyer", BUYER_ID) == F.col(BUYER_ID)
    edges = account_buyers.filter(F.col("first_buyer") != F.col(BUYER_ID)).select(
        BUYER_ID, "first_buyer"
    )
    components = connected_components(edges).toDF(BUYER_ID, "identity_id")

    account_count = F.count_distinct(F.when(is_first_buyer, F.col("customer_id")))
    buyers = materialize(
        account_buyers.groupBy(BUYER_ID)
        .agg(account_count.alias("accounts"))
        .join(components, BUYER_ID, "left")
        .withColumn("identity_id", F.coalesce("identity_id", BUYER_ID))
    )
    identity_counts = buyers.groupBy("identity_id").agg(
        F.count("*").alias("buyer_count"), F.sum("accounts").alias("account_count")
    )
    return lookup_join(buyers, identity_counts, "identity_id", "inner").select(
        BUYER_ID, *identity_counts.columns
    )


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's resolved identity with its buyer and account counts."""
    return resolve_identities(ShopDataset(spark, data_dir)["customers"])
