-- Each seller's sales, cancellations, late handovers and review score.
WITH seller_orders AS (
    SELECT seller_id, order_id, count(*) AS items, sum(coalesce(price, 0)) AS sales,
           min(shipping_limit_date) AS deadline
    FROM shop_order_items WHERE seller_id IS NOT NULL GROUP BY ALL
),
outcomes AS (
    SELECT order_id, bool_or(order_status = 'canceled') AS canceled,
           min(order_delivered_carrier_date) AS handover
    FROM shop_orders GROUP BY ALL
),
scores AS (
    SELECT order_id, avg(review_score) AS score
    FROM shop_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT seller_id, sum(items)::BIGINT AS item_count, sum(sales) AS revenue, count(*) AS order_count,
       count(*) FILTER (WHERE canceled) AS canceled_orders,
       count(*) FILTER (WHERE handover > deadline) AS late_handover_orders,
       avg(score) AS mean_review_score
FROM seller_orders LEFT JOIN outcomes USING (order_id) LEFT JOIN scores USING (order_id)
GROUP BY seller_id
