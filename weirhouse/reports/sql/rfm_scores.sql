-- Recency, frequency and spend of each buyer, scored by the share of worse buyers.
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
    SELECT customer_unique_id,
           ((SELECT max(order_purchase_timestamp)::DATE FROM mart)
            - max(order_purchase_timestamp)::DATE)::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(cents)::BIGINT AS spend_cents
    FROM mart WHERE order_purchase_timestamp IS NOT NULL GROUP BY customer_unique_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
