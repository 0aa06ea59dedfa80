-- Delivered order rows joined to their payment totals.
WITH totals AS (
    SELECT order_id, sum(payment_value) AS total_order_value FROM shop_payments GROUP BY ALL
)
SELECT order_id, customer_id, order_purchase_timestamp, total_order_value
FROM shop_orders JOIN totals USING (order_id)
WHERE order_status = 'delivered'
