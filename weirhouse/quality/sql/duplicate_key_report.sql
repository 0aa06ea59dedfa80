-- Repeated key values, and how many different rows carry each.
WITH variants (table_name, key_value, copies) AS (
    SELECT 'shop_orders', order_id, n FROM (SELECT *, count(*) AS n FROM shop_orders GROUP BY ALL)
    UNION ALL
    SELECT 'shop_customers', customer_id, n
    FROM (SELECT *, count(*) AS n FROM shop_customers GROUP BY ALL)
    UNION ALL
    SELECT 'shop_payments', order_id || ':' || payment_sequential, n
    FROM (SELECT *, count(*) AS n FROM shop_payments GROUP BY ALL)
)
SELECT table_name, key_value, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       count(*) > 1 AS conflicting
FROM variants
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING sum(copies) > 1
