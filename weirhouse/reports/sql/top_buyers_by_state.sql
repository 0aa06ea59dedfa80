-- The ten highest-spending buyers of each year and state.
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
buyers AS (
    SELECT year(order_purchase_timestamp)::INT AS purchase_year, customer_state, customer_unique_id,
           sum(cents)::BIGINT AS spend_cents, count(DISTINCT order_id) AS order_count
    FROM mart WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
SELECT purchase_year, customer_state,
       (row_number() OVER (
           PARTITION BY purchase_year, customer_state ORDER BY spend_cents DESC, customer_unique_id
       ))::INT AS buyer_rank,
       customer_unique_id, spend_cents, order_count
FROM buyers
QUALIFY buyer_rank <= 10
