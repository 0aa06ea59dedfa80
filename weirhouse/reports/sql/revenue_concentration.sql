-- Buyers in order of spend, classed by their place in cumulative revenue.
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
    SELECT customer_unique_id, sum(cents)::BIGINT AS spend_cents
    FROM mart GROUP BY ALL HAVING sum(cents) > 0
),
ranked AS (
    SELECT *, row_number() OVER by_spend AS buyer_rank,
           (sum(spend_cents) OVER by_spend)::BIGINT AS cumulative_cents,
           sum(spend_cents) OVER () AS total
    FROM buyers
    WINDOW by_spend AS (ORDER BY spend_cents DESC, customer_unique_id)
)
SELECT * EXCLUDE (total), cumulative_cents / total AS cumulative_share,
       CASE WHEN (cumulative_cents - spend_cents) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_cents - spend_cents) * 100 < total * 95 THEN 'B' ELSE 'C' END
                AS abc_class
FROM ranked
