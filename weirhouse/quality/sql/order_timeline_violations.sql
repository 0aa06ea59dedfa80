-- Milestones that are too early or missing.
WITH milestones (order_id, order_status, milestone, reached, latest_before) AS (
    SELECT order_id, order_status, 'purchase', order_purchase_timestamp, NULL::TIMESTAMP
    FROM shop_orders
    UNION ALL
    SELECT order_id, order_status, 'approval', order_approved_at, order_purchase_timestamp
    FROM shop_orders
    UNION ALL
    SELECT order_id, order_status, 'handover', order_delivered_carrier_date,
           greatest(order_purchase_timestamp, order_approved_at)
    FROM shop_orders
    UNION ALL
    SELECT order_id, order_status, 'delivery', order_delivered_customer_date,
           greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date)
    FROM shop_orders
)
SELECT order_id, milestone, if(reached IS NULL, 'missing', 'too_early') AS problem,
       max((epoch_us(latest_before) - epoch_us(reached)) // 1000000) AS seconds_early
FROM milestones
WHERE reached < latest_before OR (reached IS NULL AND order_status = 'delivered')
GROUP BY ALL
