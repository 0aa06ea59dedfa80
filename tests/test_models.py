"""Model tests: valid output on any input, and accuracy on held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    read_dicts,
    collect_sorted_rows,
    run_sql,
    make_shop_df,
)
from weirhouse.models.anomalies import order_anomaly_scores, score_orders
from weirhouse.models.categories import (
    impute_product_categories,
    extract_product_features,
    predict_categories,
)
from weirhouse.models.complaints import review_complaint_scores, score_messages
from weirhouse.models.forecast import forecast_by_state
from weirhouse.models.late_delivery import late_delivery_risk, predict_late
from weirhouse.models.recommendations import (
    CATALOG_WEIGHT,
    product_recommendations,
    build_purchase_histories,
    recommend,
)
from weirhouse.models.segments import buyer_segments
from weirhouse.operators.frames import inline_table
from weirhouse.shop import BUYER_ID, PURCHASED_AT, SCHEMAS, ShopDataset


def brute_force_auc(rows):
    """Compute ROC AUC from (id, label, score) rows by comparing all positive-negative pairs."""
    positive = np.array([score for _, label, score in rows if label])
    negative = np.array([score for _, label, score in rows if not label])
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_late_delivery_risk_scores_all_holdout_orders(spark, any_shop):
    expected_sql = """
        SELECT order_id,
            order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
        FROM shop_orders
        QUALIFY count(*) OVER (PARTITION BY order_id) = 1
            AND late IS NOT NULL AND order_purchase_timestamp >= '2018-07-01'"""
    actual = collect_sorted_rows(late_delivery_risk(spark, any_shop))
    assert [row[:2] for row in actual] == collect_sorted_rows(
        run_sql(expected_sql, any_shop)
    )
    assert all(0 < risk < 1 for *_, risk in actual)


def test_predict_late_works_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    schema = "log_promised_days double, purchase_month string, customer_state string"
    examples = [(1.0, "1", "SP", True), (3.0, "1", "SP", False)]
    orders = inline_table(session, examples * 10, f"{schema}, is_late boolean")
    risks = dict(
        collect_sorted_rows(predict_late(orders, orders).select("is_late", "risk"))
    )
    assert 0 < risks[False] < 0.5 < risks[True] < 1


def test_complaint_model_scores_all_holdout_messages(spark, any_shop):
    expected_sql = """
        SELECT review_id, review_score <= 2
        FROM shop_reviews
        QUALIFY count(*) OVER (PARTITION BY review_id) = 1 AND review_score BETWEEN 1 AND 5
            AND review_message IS NOT NULL AND review_creation_date >= '2018-07-01'"""
    actual = collect_sorted_rows(review_complaint_scores(spark, any_shop))
    assert [row[:2] for row in actual] == collect_sorted_rows(
        run_sql(expected_sql, any_shop)
    )
    assert all(0 <= score <= 1 for *_, score in actual)


@pytest.mark.parametrize("shop", ["sample_shop", "larger_shop"])
@pytest.mark.parametrize(
    ("job", "least"), [(late_delivery_risk, 0.6), (review_complaint_scores, 0.7)]
)
def test_classifiers_meet_minimum_holdout_auc(spark, request, shop, job, least):
    assert (
        brute_force_auc(collect_sorted_rows(job(spark, request.getfixturevalue(shop))))
        >= least
    )


def test_complaint_score_uses_full_message_and_normalizes_case_and_unicode(spark):
    # These messages are synthetic test data.
    examples = [(True, "péssimo"), (False, "ótimo")] * 5
    train_df = inline_table(
        spark, examples, "is_complaint boolean, review_message string"
    )
    filler = "palavra " * 20_000
    messages = ["Péssimo", "PÉSSIMO", filler + "péssimo", filler + "ótimo", ""]
    reviews = inline_table(
        spark, enumerate(messages), "review_id int, review_message string"
    )
    scores = [
        score for _, score in collect_sorted_rows(score_messages(train_df, reviews))
    ]
    assert scores[0] == scores[1] > scores[2] > scores[4] > scores[3]


@pytest.mark.parametrize("shop", ["sample_shop", "larger_shop"])
def test_five_segments_explain_most_variance(spark, request, shop):
    rows = collect_sorted_rows(buyer_segments(spark, request.getfixturevalue(shop)))
    points = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    points, segments = (points - points.mean(0)) / points.std(0), np.array(
        [r[4] for r in rows]
    )
    inertia = sum(
        points[segments == s].var(0).sum() * (segments == s).sum() for s in range(5)
    )
    assert set(segments) == set(range(5)) and inertia <= 0.45 * (points**2).sum()


def test_buyers_with_identical_features_share_a_segment(spark, any_shop):
    rows = collect_sorted_rows(buyer_segments(spark, any_shop))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, any_shop):
    totals_sql = """
        SELECT * FROM (SELECT order_id, sum(payment_value) FROM shop_payments GROUP BY ALL)
        JOIN (SELECT order_id, sum(price), sum(freight_value) FROM shop_order_items GROUP BY ALL)
        USING (order_id)"""
    orders = collect_sorted_rows(run_sql(totals_sql, any_shop))
    expected = []
    if orders:
        points = np.log1p(
            [[max(amount or 0, 0) for amount in row[1:]] for row in orders]
        )
        centered = points - points.mean(0)
        scores = (
            (centered @ np.linalg.inv(np.cov(points.T, bias=True)) * centered)
            .sum(1)
            .tolist()
        )
        expected = [(row[0], score, score > 16) for row, score in zip(orders, scores)]
    assert_same_rows(order_anomaly_scores(spark, any_shop), expected)


@pytest.mark.parametrize("freight", [lambda n: 3.3, lambda n: n * 1.1])
def test_singular_covariance_yields_null_scores(spark, freight):
    payments = [(str(n), 1, "boleto", 1, n * n * 0.7) for n in range(50)]
    items = [(str(n), 1, "p", "s", None, n * 1.1, freight(n)) for n in range(50)]
    scored = score_orders(
        make_shop_df(spark, SCHEMAS["payments"], payments),
        make_shop_df(spark, SCHEMAS["order_items"], items),
    )
    assert [row[1:] for row in collect_sorted_rows(scored)] == [(None, None)] * 50


def test_forecast_extrapolates_trend_and_weekly_seasonality(spark):
    def make_sale(day):
        return datetime(2018, 1, 1) + timedelta(days=day), 500.0 - 2 * day + 30 * (
            day % 7 == 5
        )

    schema = (
        f"customer_state string, {PURCHASED_AT} timestamp_ntz, total_order_value double"
    )
    mart = inline_table(spark, [("ZH", *make_sale(day)) for day in range(31)], schema)
    actual = forecast_by_state(
        mart, date(2018, 1, 1), date(2018, 1, 31), horizon_days=9
    )
    assert_same_rows(
        actual,
        [("ZH", ts.date(), value) for ts, value in map(make_sale, range(31, 40))],
    )


def test_imputation_assigns_known_category_to_every_product(spark, any_shop):
    expected_sql = (
        "SELECT product_id, min(product_category_name) FROM shop_products GROUP BY ALL"
    )
    actual = collect_sorted_rows(impute_product_categories(spark, any_shop))
    categories = {row[1] for row in actual} - {None}
    assert [row[:2] for row in actual] == collect_sorted_rows(
        run_sql(expected_sql, any_shop)
    )
    for _, known, predicted, final in actual:
        assert predicted in categories and final == (
            predicted if known is None else known
        )


def test_holdout_category_predictions_are_accurate_and_independent_of_pass_count(
    spark, larger_shop
):
    catalog = ShopDataset(spark, larger_shop)["products"]
    products = extract_product_features(catalog).dropna(subset="known_category")
    train_df = products.filter("product_id < 'c'")
    test_df = products.filter("product_id >= 'c'")
    columns = "product_id", "known_category", "predicted_category"
    actual = collect_sorted_rows(predict_categories(train_df, test_df).select(*columns))
    assert np.mean([known == predicted for _, known, predicted in actual]) > 0.6
    assert (
        collect_sorted_rows(predict_categories(train_df, test_df, 15).select(*columns))
        == actual
    )


def test_recommendations_match_brute_force_scoring(spark, any_shop):
    purchases_sql = """
        WITH accounts AS (SELECT order_id, min(customer_id) AS id FROM shop_orders GROUP BY ALL),
        buyers (id, buyer) AS (
            SELECT customer_id, min(customer_unique_id) FROM shop_customers GROUP BY ALL)
        SELECT buyer, product_id, min(product_category_name)
        FROM shop_order_items JOIN shop_products USING (product_id)
        JOIN accounts USING (order_id) JOIN buyers USING (id)
        GROUP BY ALL"""
    purchases = collect_sorted_rows(run_sql(purchases_sql, any_shop))
    history = defaultdict(dict)
    for buyer, product, category in purchases:
        history[buyer][product] = category
    popularity = Counter((product, category) for _, product, category in purchases)
    category_counts = Counter(category for *_, category in purchases)
    expected = []
    for buyer in {row[BUYER_ID] for row in read_dicts(any_shop, "shop_customers")}:
        affinity = Counter(
            category for category in history[buyer].values() if category is not None
        )
        ranked = sorted(
            (
                -n
                * (
                    affinity[category] / category_counts[category]
                    + CATALOG_WEIGHT / len(purchases)
                ),
                product,
            )
            for (product, category), n in popularity.items()
            if product not in history[buyer]
        )
        expected += [
            (buyer, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(ranked[:10], 1)
        ]
    assert_same_rows(product_recommendations(spark, any_shop).drop("reason"), expected)


def test_recommendations_outperform_best_seller_baseline(spark, larger_shop):
    shop = ShopDataset(spark, larger_shop)
    is_train = F.col(PURCHASED_AT) < "2018-07-01"
    train_df, test_df = (
        build_purchase_histories(
            shop["order_items"], orders, shop["customers"], shop["products"]
        )
        for orders in (
            shop["orders"].filter(is_train),
            shop["orders"].filter(~is_train),
        )
    )
    next_purchases = test_df.join(train_df, BUYER_ID, "left_semi")
    best_sellers = (
        train_df.groupBy("product_id").count().orderBy(F.desc("count")).limit(10)
    )

    def count_buyers_with_hits(recommendations, *join_keys):
        return (
            next_purchases.join(recommendations, list(join_keys))
            .select(BUYER_ID)
            .distinct()
            .count()
        )

    personalized_hits = count_buyers_with_hits(
        recommend(train_df, train_df), BUYER_ID, "product_id"
    )
    assert personalized_hits > 1.5 * count_buyers_with_hits(best_sellers, "product_id")
