-- What readers find before, during and after a refresh that is stopped once.
WITH totals AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS value
    FROM shop_payments
    GROUP BY order_id
),
mart AS (
    SELECT order_id, customer_id, order_purchase_timestamp,
           strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
           customer_unique_id, customer_state, value
    FROM shop_orders
    JOIN totals USING (order_id)
    JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered'
),
earlier AS (SELECT * FROM mart WHERE order_purchase_timestamp < '2018-01-01'),
published AS (
    SELECT 'before' AS phase, * FROM earlier
    UNION ALL SELECT 'stopped', * FROM earlier
    UNION ALL SELECT 'resumed', * FROM mart
)
SELECT phase, year(order_purchase_timestamp)::INT AS purchase_year,
       count(*) AS mart_rows, sum(value) AS total_value
FROM published
GROUP BY ALL
