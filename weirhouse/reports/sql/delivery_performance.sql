-- Delivery times and late deliveries by month and state.
WITH deliveries AS (
    SELECT customer_id, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6
               AS days,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM shop_orders
    WHERE order_status = 'delivered' AND order_estimated_delivery_date IS NOT NULL
      AND order_delivered_customer_date >= order_purchase_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_delivered_customer_date, order_purchase_timestamp,
                 order_estimated_delivery_date, customer_id NULLS LAST) = 1
),
states AS (
    SELECT customer_id, min(customer_state) AS customer_state FROM shop_customers GROUP BY ALL
)
SELECT purchase_month, customer_state, count(*) AS order_count, avg(days) AS mean_days,
       median(days) AS median_days, count(*) FILTER (WHERE is_late) AS late_orders,
       avg(is_late::INT) AS late_share
FROM deliveries LEFT JOIN states USING (customer_id)
GROUP BY ALL
