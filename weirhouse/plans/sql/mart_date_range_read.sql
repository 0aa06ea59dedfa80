-- The mart rows purchased in the peak season of 2017.
WITH totals AS (
    SELECT order_id, sum(payment_value) AS total_order_value
    FROM shop_payments
    GROUP BY order_id
),
mart AS (
    SELECT order_id, customer_id, order_purchase_timestamp,
           strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
           customer_unique_id, customer_state, total_order_value
    FROM shop_orders
    JOIN totals USING (order_id)
    JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered'
)
SELECT *
FROM mart
WHERE order_purchase_timestamp >= '2017-11-15' AND order_purchase_timestamp < '2018-02-15'
