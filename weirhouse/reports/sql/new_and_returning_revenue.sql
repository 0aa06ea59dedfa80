-- Each month's new, retained and reactivated buyers.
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
dated AS (
    SELECT *, date_trunc('month', order_purchase_timestamp) AS start
    FROM mart WHERE order_purchase_timestamp IS NOT NULL
),
typed AS (
    SELECT *, CASE
        WHEN start = min(start) OVER (PARTITION BY customer_unique_id) THEN 'new'
        WHEN EXISTS (
            SELECT 1 FROM dated earlier
            WHERE earlier.customer_unique_id = own.customer_unique_id
              AND earlier.start = own.start - INTERVAL 1 MONTH
        ) THEN 'retained'
        ELSE 'reactivated' END AS buyer_type
    FROM dated own
)
SELECT order_year_month, buyer_type, count(DISTINCT customer_unique_id) AS buyer_count,
       count(*) AS mart_rows, sum(value) AS revenue
FROM typed
GROUP BY ALL
