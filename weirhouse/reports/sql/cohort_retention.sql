-- Active buyers and revenue per first-purchase month and month since.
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
    SELECT *, min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id)
               AS first_purchase,
           min(order_year_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM mart WHERE order_purchase_timestamp IS NOT NULL
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', first_purchase, order_purchase_timestamp)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_buyers, cohort_size,
       count(DISTINCT customer_unique_id) / cohort_size AS retention, sum(value) AS revenue
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
