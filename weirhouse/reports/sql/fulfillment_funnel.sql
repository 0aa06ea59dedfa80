-- How many of each month's orders reach each milestone, and how soon.
WITH timelines AS (
    SELECT min(order_purchase_timestamp) AS purchased, min(order_approved_at) AS approved,
           min(order_delivered_carrier_date) AS handed_over,
           min(order_delivered_customer_date) AS delivered
    FROM shop_orders GROUP BY order_id
),
stages (purchased, stage, own_time, reached) AS (
    SELECT purchased, 'purchase', purchased, purchased FROM timelines
    UNION ALL SELECT purchased, 'approval', approved, coalesce(approved, handed_over, delivered)
    FROM timelines
    UNION ALL SELECT purchased, 'handover', handed_over, coalesce(handed_over, delivered)
    FROM timelines
    UNION ALL SELECT purchased, 'delivery', delivered, delivered FROM timelines
)
SELECT strftime(purchased, '%Y-%m') AS purchase_month, stage, count(reached) AS reached_orders,
       count(reached) / count(*) AS reached_share,
       median((epoch_us(own_time) - epoch_us(purchased)) / 3600e6)
           FILTER (WHERE own_time >= purchased) AS median_hours
FROM stages
WHERE purchased IS NOT NULL
GROUP BY ALL
