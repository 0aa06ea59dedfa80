-- The mart with exactly one row per order.
WITH accounts AS (
    SELECT *
    FROM shop_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY customer_unique_id, customer_state NULLS LAST) = 1
),
totals AS (
    SELECT order_id, sum(payment_value) AS total_order_value
    FROM (SELECT DISTINCT * FROM shop_payments)
    GROUP BY order_id
)
SELECT order_id, customer_id, order_purchase_timestamp,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
       customer_unique_id, customer_state, total_order_value
FROM shop_orders
JOIN accounts USING (customer_id)
JOIN totals USING (order_id)
WHERE order_status = 'delivered'
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY order_purchase_timestamp NULLS LAST, customer_id) = 1
