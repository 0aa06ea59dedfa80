-- Six row-level rules that each tolerate one bad row in 500.
WITH rules (rule_id, checked_rows, unexpected_rows) AS (
    SELECT 1, count(*), count(*) - count(customer_id) FROM shop_orders
    UNION ALL
    SELECT 2, count(order_id),
           count(*) FILTER (WHERE NOT regexp_full_match(order_id, '[0-9a-f]{32}'))
    FROM shop_orders
    UNION ALL
    SELECT 3, count(customer_state),
           count(*) FILTER (WHERE NOT regexp_full_match(customer_state, '[A-Z]{2}'))
    FROM shop_customers
    UNION ALL
    SELECT 4, count(payment_installments),
           count(*) FILTER (WHERE payment_installments NOT BETWEEN 1 AND 24)
    FROM shop_payments
    UNION ALL
    SELECT 5, count(review_score), count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5)
    FROM shop_reviews
    UNION ALL
    SELECT 6, count(freight_value), count(*) FILTER (WHERE freight_value < 0) FROM shop_order_items
)
SELECT *, 100 * unexpected_rows / nullif(checked_rows, 0) AS unexpected_percent,
       unexpected_rows * 500 <= checked_rows AS success
FROM rules
