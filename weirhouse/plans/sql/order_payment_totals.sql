-- The number and total of each order's payments.
SELECT order_id, count(*) AS payment_count, sum(payment_value) AS total_order_value
FROM shop_payments
GROUP BY order_id
