-- One record per buyer.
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
gaps AS (
    SELECT customer_unique_id,
           day - lag(day) OVER (PARTITION BY customer_unique_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_unique_id, order_purchase_timestamp::DATE AS day FROM mart)
),
rhythm AS (SELECT customer_unique_id, median(gap) AS median_gap_days FROM gaps GROUP BY ALL)
SELECT customer_unique_id, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS account_count, sum(value) AS lifetime_value,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       median_gap_days,
       first(customer_state ORDER BY order_purchase_timestamp DESC NULLS LAST, customer_state)
           FILTER (WHERE customer_state IS NOT NULL) AS latest_state
FROM mart JOIN rhythm USING (customer_unique_id)
GROUP BY ALL
