-- Each state's monthly revenue against earlier months.
WITH totals AS (
    SELECT order_id, coalesce(sum(round(payment_value * 100)), 0)::BIGINT AS cents
    FROM shop_payments
    GROUP BY order_id
),
mart AS (
    SELECT order_id, customer_id, order_purchase_timestamp,
           strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
           customer_unique_id, customer_state, cents
    FROM shop_orders
    JOIN totals USING (order_id)
    JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered'
),
monthly AS (
    SELECT customer_state, date_trunc('month', order_purchase_timestamp) AS start,
           sum(cents)::BIGINT AS cents
    FROM mart WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
SELECT m.customer_state, strftime(m.start, '%Y-%m') AS order_year_month, m.cents AS revenue_cents,
       coalesce(p.cents, 0) AS previous_month_cents, coalesce(y.cents, 0) AS year_ago_cents,
       m.cents / nullif(p.cents, 0) AS month_ratio, m.cents / nullif(y.cents, 0) AS year_ratio,
       (sum(m.cents) OVER (PARTITION BY m.customer_state, year(m.start) ORDER BY m.start))::BIGINT
           AS year_to_date_cents
FROM monthly m
LEFT JOIN monthly p
    ON p.customer_state IS NOT DISTINCT FROM m.customer_state
    AND p.start = m.start - INTERVAL 1 MONTH
LEFT JOIN monthly y
    ON y.customer_state IS NOT DISTINCT FROM m.customer_state
    AND y.start = m.start - INTERVAL 1 YEAR
