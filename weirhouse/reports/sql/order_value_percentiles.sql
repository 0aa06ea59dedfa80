-- Exact percentiles of order values per year and state.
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
SELECT year(order_purchase_timestamp)::INT AS purchase_year, customer_state,
       count(*) AS value_count,
       quantile_cont(total_order_value, 0.25) AS p25, quantile_cont(total_order_value, 0.5) AS p50,
       quantile_cont(total_order_value, 0.9) AS p90, quantile_cont(total_order_value, 0.99) AS p99,
       max(total_order_value) AS max_value
FROM mart
WHERE total_order_value IS NOT NULL
GROUP BY ALL
