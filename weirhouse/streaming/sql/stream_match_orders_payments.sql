-- Order ids that occur in only one of orders and payments.
SELECT order_id, 'no_payment' AS problem, count(*) AS row_count, NULL::DOUBLE AS paid_value
FROM shop_orders ANTI JOIN shop_payments USING (order_id)
GROUP BY order_id
UNION ALL
SELECT order_id, 'no_order', count(*), sum(payment_value)
FROM shop_payments ANTI JOIN shop_orders USING (order_id)
GROUP BY order_id
